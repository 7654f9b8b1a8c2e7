"""A lexicon of frequent words with their token ids, as a minimal acyclic transducer.

Words that end alike share states. Every edge says how many words of the lexicon
come before those that pass through it, so the sum along a word's path is its
number, which leads to its ids. The transducer is a few flat arrays that workers
map into memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfolio.llm.storage import mapped, stored, write_file
from sparkfolio.llm.subwords import PieceEncoder, RunningText, load_tokenizer
from sparkfolio.llm.text_arrays import text_groups
from sparkfolio.session import fresh_folder

#: The lexicon holds at most so many of the most frequent words.
FREQUENT_WORDS = 100_000
_FILES = {"edges": "int64", "targets": "int32", "skips": "int32", "final": "bool", "id_starts": "int64", "ids": "uint32"}
_SHIFT = 21  # bits of a code point


def frequent_words(docs: DataFrame, limit: int = FREQUENT_WORDS) -> list[str]:
    """Frequent runs without ASCII white space over all documents, in order of code points.

    These are all words that occur at least so often that no more than ``limit`` do, and
    at least twice. How often that is follows from a histogram, so no other words travel.
    """
    words = docs.select(F.explode(F.split(F.col("text").cast("string"), r"[\x20\x09-\x0D]+")).alias("word"))
    counts = words.where("word <> ''").groupBy("word").agg(F.count("*").alias("times")).where("times > 1")
    # Eight steps for every doubling; up to eight occurrences each number has a step of its own.
    counts = stored(counts.select("word", F.floor(F.log2("times") * 8).alias("step")), "word-counts")
    least, total = None, 0
    for row in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["step"]
    return [] if least is None else sorted(row["word"] for row in counts.where(F.col("step") >= least).select("word").collect())


def compile_lexicon(words: Sequence[str], ids: Sequence[Sequence[int]]) -> dict[str, np.ndarray]:
    """Arrays of the minimal transducer for sorted, distinct words.

    A state is (final, edges); states with equal contents are the same one. The
    states of the current word's path stay open until a word leaves the path.
    """
    numbers: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            key = final, tuple(edges)
            if key not in numbers:
                numbers[key] = len(sizes)
                sizes.append(final + sum(sizes[target] for _, target in edges))
            if path:
                path[-1][1][-1] = path[-1][1][-1], numbers[key]

    previous = ""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        close(shared + 1)
        for character in word[shared:]:
            path[-1][1].append(ord(character))
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    edges, targets, skips = [], [], []
    root = len(numbers) - 1
    for (final, own), state in numbers.items():
        before = int(final)
        for label, target in own:
            # The root is named 0 and changes places with the state that had this name.
            edges.append((0 if state == root else root if state == 0 else state) << _SHIFT | label)
            targets.append(0 if target == root else root if target == 0 else target)
            skips.append(before)
            before += sizes[target]
    final = np.array([key[0] for key in numbers])
    final[[0, root]] = final[[root, 0]]
    order = np.argsort(edges)
    arrays = {
        "edges": np.array(edges)[order], "targets": np.array(targets)[order], "skips": np.array(skips)[order],
        "final": final, "id_starts": np.r_[0, np.cumsum([len(x) for x in ids])],
        "ids": np.array([i for x in ids for i in x]),
    }
    return {name: arrays[name].astype(kind) for name, kind in _FILES.items()}


def look_up(
    lexicon: dict[str, np.ndarray], points: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk all spans at once, a character a step: which are known, where the ids of each end, and the ids."""
    edges = lexicon["edges"]
    state, number = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    active, done = np.arange(len(starts)), []
    at = starts.copy()
    while len(active) and len(edges):
        ended = at[active] == stops[active]
        done.append(active[ended])
        active = active[~ended]
        key = state[active] << _SHIFT | points[at[active]]
        edge = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
        exists = edges[edge] == key
        active, edge = active[exists], edge[exists]
        state[active] = lexicon["targets"][edge]
        number[active] += lexicon["skips"][edge]
        at[active] += 1
    found = np.sort(np.concatenate([np.empty(0, np.int64), *done]))
    found = found[lexicon["final"][state[found]]]
    begins, ends = (lexicon["id_starts"][number[found] + k] for k in (0, 1))
    sizes = ends - begins
    stops_out = np.cumsum(sizes)
    return found, stops_out, lexicon["ids"][np.arange(sizes.sum()) + np.repeat(begins - stops_out + sizes, sizes)]


def save_lexicon(docs: DataFrame, tokenizer_file: str) -> str:
    """Compile the frequent words of ``docs`` and write the transducer to the shared folder."""
    words = frequent_words(docs)
    encodings = load_tokenizer(tokenizer_file).encode_batch_fast(words, add_special_tokens=False)
    folder = fresh_folder(docs.sparkSession, "lexicon")
    for name, array in compile_lexicon(words, [e.ids for e in encodings]).items():
        write_file(f"{folder}/{name}", array.tobytes())
    return folder


def encoded_text(tokenizer_file: str, lexicon: str, text: str = "text") -> Column:
    """Token ids of a text, as the tokenizer gives them without added special tokens.

    For tokenizers that drop white space. Words of the lexicon take their ids from
    the transducer, and the tokenizer merges all others. A null text has no ids.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Made anew for every task, so that a worker that waits for the next job holds no memory.
        arrays = {name: mapped(f"{lexicon}/{name}", kind) for name, kind in _FILES.items()}
        tokenizer = load_tokenizer(tokenizer_file)
        encoder = PieceEncoder(
            tokenizer, known=lambda *spans: look_up(arrays, *spans), encode_pieces=RunningText(tokenizer, words=True)
        )
        for batch in batches:
            # Handed over group by group, so that memory doesn't grow with the batch.
            for texts in text_groups(batch):
                ids, ends = encoder.encode(texts)
                yield pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), pa.array(ids.view(np.int32)))

    return encoded(F.col(text).cast("string"))


def _decoded(tokenizer: Tokenizer, tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The text of every list of ids. ``tokens`` has the token of each id, null where there is none."""
    flat = ids.flatten()
    if tokenizer.decoder is None and (not len(flat) or 0 <= pc.min(flat).as_py() <= pc.max(flat).as_py() < len(tokens)):
        own = tokens.take(flat)
        if not own.null_count:
            # Without a decoder of its own, a tokenizer puts a blank between tokens.
            ends = np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))
            return pc.binary_join(pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), own), " ")
    return pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())


def decoded_text(tokenizer_file: str, ids: str = "ids") -> Column:
    """The text that the tokenizer makes of token ids, special tokens included."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_file)
        vocabulary = tokenizer.get_vocab()
        tokens = pa.array(map(tokenizer.id_to_token, range(max(vocabulary.values()) + 1)), pa.string())
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield _decoded(tokenizer, tokens, batch.slice(start, 500))

    # With an expression in between, Spark encodes only once when both ids and text are selected.
    return decoded(F.coalesce(F.col(ids), F.array().cast("array<int>")))
