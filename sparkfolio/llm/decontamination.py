"""Finds benchmark items inside training documents.

The items form an inverted index with BM25 impacts. An item's impacts are divided
by their sum, so a passage that holds all its words scores 1. Every training
passage is a query. As in block-max WAND, each term knows its largest impact in the
whole index and in every block of items, and only blocks whose largest impacts can
together reach the threshold are scored. The tests are made for all passages of a
batch at once. Items that reach the threshold are then compared word by word.
Long items are indexed in parts, which only find places; the comparison is always with
the whole item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.text_arrays import code_points, groups, letter_runs, shingle_hashes, span_hashes

#: Words in a shingle, and the share of an item's words that shared shingles must cover.
SHINGLE_WORDS, OVERLAP = 5, 0.8
#: The least share of the question and of the answer, each by itself.
PART_OVERLAP = 0.5
#: An answer may stand so many words before or after its question.
NEAR_WORDS = 32
#: Share of its own BM25 score that an item must reach to be compared.
SCORE = 0.5
#: Longer items are indexed in even parts of at most so many words.
ENTRY_WORDS = 64
#: An index holds about so many entries; a larger benchmark takes several, each with its own pass.
ENTRIES_PER_INDEX = 4000
#: What names an entry: its item's id, which may be null or repeated, the item's hash, and its first word.
_KEY = ["item_id", "item", "first"]
_BLOCK = 8
_K1, _B = 1.2, 0.75

RESULT = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and how many words end before each text's end."""
    points, ends = code_points([t.lower() for t in texts])
    starts, stops = letter_runs(points)
    return span_hashes(points, starts, stops), np.searchsorted(starts, ends)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split every item into entries: its words in order and the number that belong to the question.

    ``item`` is a hash of the whole item, which tells items with the same id apart.
    """
    for batch in batches:
        out = []
        for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
            parts = re.fullmatch(r"(?s)(.*[.?!])\s+(\S.*)", text.strip())
            words, _ = _words([text])
            question = len(_words([parts[1]])[0]) if parts else len(words)
            count = -(-len(words) // ENTRY_WORDS)
            item = int(shingle_hashes(np.r_[words, np.uint64(question)], len(words) + 1)[0].astype(np.int64))
            for own in np.array_split(np.arange(len(words)), count) if count else []:
                asked = int(np.clip(question - own[0], 0, len(own)))
                out.append((item_id, item, int(own[0]), words[own].astype(np.int64).tolist(), asked))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("item_id", "item", "first", "words", "question_words"), x)) for x in out],
            pa.schema([*((name, pa.int64()) for name in ("item_id", "item", "first")), ("words", pa.list_(pa.int64())), ("question_words", pa.int64())]),
        )


@dataclass(frozen=True)
class ItemIndex:
    """Postings of one index, sorted by term and entry, with the largest impacts per term and block.

    ``item`` is the number of each entry's item; ``words`` and ``question_words`` are those of whole items.
    """

    item_ids: list[int]
    words: list[np.ndarray]
    question_words: list[int]
    item: np.ndarray
    stride: int
    terms: np.ndarray
    starts: np.ndarray
    entry: np.ndarray
    impact: np.ndarray
    largest: np.ndarray
    block_starts: np.ndarray
    block: np.ndarray
    block_largest: np.ndarray

    def search(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of every item found.

        Passages are two strides long and start one stride apart, so each entry fits into one.
        """
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        begins = np.r_[0, ends[:-1]]
        first_passage = np.r_[0, np.cumsum(-(-(ends - begins) // self.stride) + 1)]
        text = np.searchsorted(ends, known, side="right")
        own = first_passage[text] + (known - begins[text]) // self.stride
        # Passage p of a text starts at stride p - 1, so every word is in two of them.
        key = np.unique(np.concatenate([own, own + 1]) * len(self.terms) + np.tile(at[known], 2))
        passage, term = np.divmod(key, len(self.terms))
        count = int(first_passage[-1]) + 1
        able = np.bincount(passage, self.largest[term], count) >= SCORE
        passage, term = passage[able[passage]], term[able[passage]]
        blocks = -(-len(self.item) // _BLOCK)
        row, posting = _expanded(passage, term, self.block_starts)
        open_blocks = np.bincount(row * blocks + self.block[posting], self.block_largest[posting], count * blocks) >= SCORE
        able = open_blocks.reshape(count, blocks).any(axis=1)[passage]
        row, posting = _expanded(passage[able], term[able], self.starts)
        able = open_blocks[row * blocks + self.entry[posting] // _BLOCK]
        pair, where = np.unique(row[able] * len(self.item) + self.entry[posting[able]], return_inverse=True)
        score = np.bincount(where, self.impact[posting[able]], len(pair))
        places: dict[tuple[int, int], list[tuple[int, int, float]]] = {}
        for found, value in zip(pair[score >= SCORE].tolist(), score[score >= SCORE].tolist()):
            place, entry = divmod(found, len(self.item))
            text = int(np.searchsorted(first_passage, place, side="right")) - 1
            start = int(begins[text]) + (place - int(first_passage[text]) - 1) * self.stride
            item = int(self.item[entry])
            reach = len(self.words[item]) + NEAR_WORDS
            span = max(start - reach, int(begins[text])), min(start + 2 * self.stride + reach, int(ends[text]))
            places.setdefault((text, item), []).append((*span, value))
        for (text, item), spans in places.items():
            covered = np.zeros(len(self.words[item]), bool)
            for start, stop in _merged(spans):
                covered |= _covered(self.words[item], self.question_words[item], words[start:stop])
            question, answer = (float(x.mean()) if len(x) else 1.0 for x in np.split(covered, [self.question_words[item]]))
            if covered.mean() >= OVERLAP and min(question, answer) >= PART_OVERLAP:
                yield text, item, min(max(value for *_, value in spans), 1.0), question, answer


def _merged(spans: list[tuple[int, int, float]]) -> list[list[int]]:
    """Start and end of the stretches that the spans cover together."""
    out: list[list[int]] = []
    for start, stop, _ in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def _shared(own: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words of ``own`` lie in shingles shared with the passage, and where those start in the passage."""
    size = min(SHINGLE_WORDS, len(own))
    if not size or len(passage) < size:
        return np.zeros(len(own), bool), np.zeros(0, np.int64)
    ours, theirs = shingle_hashes(own, size), shingle_hashes(passage, size)
    return np.convolve(np.isin(ours, theirs), np.ones(size)) > 0.5, np.flatnonzero(np.isin(theirs, ours))


def _covered(own: np.ndarray, question_words: int, passage: np.ndarray) -> np.ndarray:
    """Which words of an item the passage holds.

    Shingles may run across the end of the question. Question and answer also have shingles
    of their own, so that an answer counts when other words stand between the two.
    """
    covered, _ = _shared(own, passage)
    question, answer = np.split(own, [question_words])
    asked, places = _shared(question, passage)
    if len(answer) and len(places):
        reach = NEAR_WORDS + len(answer)
        near = passage[max(0, places[0] - reach) : places[-1] + min(SHINGLE_WORDS, len(question)) + reach]
        covered |= np.r_[asked, _shared(answer, near)[0]]
    return covered


def _expanded(rows: np.ndarray, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat every row for each posting of its term."""
    sizes = starts[terms + 1] - starts[terms]
    offsets = np.repeat(starts[terms] - np.r_[0, np.cumsum(sizes)[:-1]] if len(sizes) else sizes, sizes)
    return np.repeat(rows, sizes), np.arange(len(offsets)) + offsets


def _index(entries: pa.Table, terms: pa.Table) -> ItemIndex:
    """``terms`` has the word, entry and BM25 impact of every posting; ``entries`` are in order, all parts of an item together."""
    term, at = np.unique(terms["word"].to_numpy().astype(np.uint64), return_inverse=True)
    numbers = {key: i for i, key in enumerate(zip(*(entries[c].to_pylist() for c in _KEY)))}
    entry = np.array([numbers[k] for k in zip(*(terms[c].to_pylist() for c in _KEY))])
    order = np.lexsort((entry, at))
    at, entry = at[order], entry[order]
    impact = terms["impact"].to_numpy()[order]
    impact = impact / np.bincount(entry, impact, len(numbers))[entry]
    largest = np.zeros(len(term))
    np.maximum.at(largest, at, impact)
    blocks = len(numbers) // _BLOCK + 1
    block_key, where = np.unique(at * blocks + entry // _BLOCK, return_inverse=True)
    block_largest = np.zeros(len(block_key))
    np.maximum.at(block_largest, where, impact)
    parts = [np.array(w, np.int64).astype(np.uint64) for w in entries["words"].to_pylist()]
    firsts = np.flatnonzero(entries["first"].to_numpy() == 0)
    return ItemIndex(
        [entries["item_id"][int(i)].as_py() for i in firsts],
        [np.concatenate(parts[a:b]) for a, b in zip(firsts, [*firsts[1:], len(parts)])],
        np.add.reduceat(entries["question_words"].to_numpy(), firsts).tolist(),
        np.cumsum(entries["first"].to_numpy() == 0) - 1,
        max(map(len, parts)),
        term,
        np.searchsorted(at, np.arange(len(term) + 1)),
        entry,
        impact,
        largest,
        np.searchsorted(block_key // blocks, np.arange(len(term) + 1)),
        block_key % blocks,
        block_largest,
    )


def item_indexes(items: DataFrame) -> list[ItemIndex]:
    """Index the benchmark in pieces of bounded size; term statistics cover all items."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    entries = items.where("text is not null").distinct().mapInArrow(
        _entries, "item_id long, item long, first long, words array<long>, question_words long"
    )
    entries = entries.dropDuplicates(_KEY)
    sizes = entries.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("words")).first()
    pieces = -(-sizes["n"] // ENTRIES_PER_INDEX)
    postings = entries.select(*_KEY, F.size("words").alias("size"), F.explode("words").alias("word"))
    postings = postings.groupBy(*_KEY, "size", "word").agg(F.count("*").alias("times"))
    seen = postings.groupBy("word").agg(F.count("*").alias("entries"))
    rarity = F.log(1 + (sizes["n"] - F.col("entries") + 0.5) / (F.col("entries") + 0.5))
    length = 1 - _B + _B * F.col("size") / F.lit(sizes["words"] or 1)
    impact = rarity * F.col("times") * (_K1 + 1) / (F.col("times") + _K1 * length)
    postings = postings.join(seen, "word").select(*_KEY, "word", impact.alias("impact"))
    found = []
    for piece in range(pieces):
        own = F.pmod(F.xxhash64(*_KEY[:-1]), F.lit(pieces)) == piece
        rows = entries.where(own).orderBy(*_KEY).toArrow()
        if len(rows):
            found.append(_index(rows, postings.where(own).toArrow()))
    return found


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds.

    ``items`` has item_id and text. The last sentence of an item counts as its
    answer and what comes before as its question; an item of one sentence is all
    question. Case, punctuation and white space don't matter. Returns doc_id,
    item_id, score (share of the item's BM25 score), question_overlap and
    answer_overlap (shares of words in shared shingles), over all matching places of
    the document. The score of a long item is that of its best part. Null and empty texts match nothing, and
    items without words are left out. Different items that share an id, or have none,
    are searched each for itself, and so are rows of documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def searched(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t or "" for t in batch["text"].to_pylist()]
                ids = batch["doc_id"].to_pylist()
                rows = [
                    (ids[part.start + text], index.item_ids[item], *measures)
                    for part in groups(texts)
                    for text, item, *measures in index.search(*_words(texts[part]))
                ]
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        return run

    found = docs.sparkSession.createDataFrame([], RESULT)
    for index in item_indexes(items):
        found = found.union(docs.mapInArrow(searched(index), RESULT))
    return found
