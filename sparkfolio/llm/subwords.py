"""Encoding of whole texts that asks the tokenizer only once for every repeated piece."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import partial

import numpy as np
from tokenizers import Tokenizer

from sparkfolio.llm.text_arrays import BETWEEN, code_points, runs, slices, space_separated, span_hashes

#: A worker remembers the ids of about so many pieces and forgets those that it has not met for longest.
#: They take some 50 bytes each.
REMEMBERED = 500_000

#: White space beyond ASCII, by the widest definition in use.
_MAYBE_WHITE = [0x7F, 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x202F, 0x205F, 0x2060, 0x3000]

Spans = tuple[np.ndarray, np.ndarray]
#: Known ids of some spans: which spans, where the ids of each end, and all ids.
Lookup = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without the truncation and padding it may ask for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _white(points: np.ndarray) -> np.ndarray:
    return np.isin(points, _MAYBE_WHITE) | (points <= 32)


def blank_led_pieces(points: np.ndarray) -> Spans:
    """Cut before a blank that leads a word, and after a line break that stands alone.

    A byte-level tokenizer that keeps white space never joins characters across
    these places, nor does it look across them.
    """
    white = _white(points)
    word, text = ~white & (points != BETWEEN), points != BETWEEN
    begins = text & np.r_[True, ~text[:-1]]
    leading_blank = (points == 32) & np.r_[word[1:], False]
    after_break = np.zeros(len(points), bool)
    after_break[2:] = word[:-2] & (points[1:-1] == 10) & word[2:]
    starts = np.flatnonzero(begins | leading_blank | after_break)
    text_ends = np.append(runs(text)[1], len(points))
    next_end = text_ends[np.searchsorted(text_ends, starts, side="right")]
    return starts, np.minimum(np.append(starts[1:], len(points))[: len(starts)], next_end)


def one_by_one(tokenizer: Tokenizer, pieces: list[str]) -> list[bytes]:
    """The ids of every piece, as bytes."""
    return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


class RunningText:
    """Encodes pieces many at a time, as running text, which is faster than one by one.

    Every token of a byte-level tokenizer stands for a known number of bytes, so the
    bytes of the pieces tell whose ids are whose. Blank-led pieces follow each other
    as they are. With ``words``, for tokenizers that drop white space, a blank parts them.
    """

    #: Pieces in one running text.
    TOGETHER = 1024

    def __init__(self, tokenizer: Tokenizer, words: bool = False):
        vocabulary, suffix = tokenizer.get_vocab(), tokenizer.model.end_of_word_suffix or ""
        self._tokenizer, self._words = tokenizer, words
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token.removesuffix(suffix)) for token in vocabulary]

    def __call__(self, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        points, stops = code_points(pieces)
        starts = np.r_[0, stops[:-1] + 1]
        white = _white(points)
        if self._words:
            whites = np.r_[0, np.cumsum(white)]
            joined = (stops > starts) & (whites[stops] == whites[starts])
        else:
            joined = (stops > starts + 1) & (points[starts] == 32) & ~white[np.minimum(starts + 1, stops)]
        together, between = np.flatnonzero(joined).tolist(), " " * self._words
        texts = [between.join([pieces[i] for i in together[at : at + self.TOGETHER]]) for at in range(0, len(together), self.TOGETHER)]
        ids = array("I")
        for encoding in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids.extend(encoding.ids)
        ends = self._word_ends(texts) if self._words else np.cumsum([len(pieces[i].encode()) for i in together])
        read = np.cumsum(self._bytes[np.frombuffer(ids, np.uint32)]) if ids else np.empty(0, np.int64)
        cuts = np.searchsorted(read, ends)
        if len(ends) != len(together) or not np.array_equal(read[cuts[cuts < len(read)]], ends):
            return one_by_one(self._tokenizer, pieces)  # the tokenizer changed the length of some piece
        lists: list[bytes] = [b""] * len(pieces)
        flat, start = ids.tobytes(), 0
        for i, stop in zip(together, ((cuts + 1) * 4).tolist()):
            lists[i], start = flat[start:stop], stop
        alone = np.flatnonzero(~joined).tolist()
        for i, own in zip(alone, one_by_one(self._tokenizer, [pieces[i] for i in alone])):
            lists[i] = own
        return lists

    def _word_ends(self, texts: list[str]) -> np.ndarray:
        """How many bytes other than blanks come before the end of each word, once normalized."""
        text = " ".join(texts) + " " if texts else ""
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        blank = np.frombuffer(text.encode(), np.uint8) == 32
        return np.cumsum(~blank)[blank]


class PieceEncoder:
    """Encodes texts as the tokenizer does, by pieces between which it never looks."""

    def __init__(
        self, tokenizer: Tokenizer, pieces: Callable[[np.ndarray], Spans] = space_separated, known: Lookup | None = None,
        encode_pieces: Callable[[list[str]], list[bytes]] | None = None,
    ):
        self._pieces, self._known = pieces, known
        self._encode_pieces = encode_pieces or partial(one_by_one, tokenizer)
        # Remembered pieces by ascending hash: where their ids begin, how many they are, and when they were last met.
        # The highest hash stands at the end for no piece, so that every search ends at an entry.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._begins, self._sizes, self._met = np.zeros((3, 1), np.int64)
        self._ids = np.empty(0, np.uint32)
        self._calls = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where the ids of each text end."""
        points, ends = code_points(texts)
        starts, stops = self._pieces(points)
        hashes, first, piece = np.unique(span_hashes(points, starts, stops), return_index=True, return_inverse=True)
        place = self._remembered("\n".join(texts), points, hashes, starts[first], stops[first])[piece]
        sizes = self._sizes[place]
        before = np.r_[0, np.cumsum(sizes)]
        return slices(self._ids, self._begins[place], sizes), before[np.searchsorted(starts, ends)]

    def _remembered(self, text: str, points: np.ndarray, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The place of every piece among those remembered; only new ones are looked up or encoded."""
        if len(self._hashes) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self._hashes, hashes)
        new = self._hashes[place] != hashes
        starts, stops = starts[new], stops[new]
        begins, sizes, others = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), np.arange(len(starts))
        ids = np.empty(0, np.uint32)
        if self._known:
            found, found_ends, ids = self._known(points, starts, stops)
            sizes[found] = np.diff(found_ends, prepend=0)
            begins[found] = found_ends - sizes[found]
            others = np.delete(others, found)
        lists = self._encode_pieces([text[a:b] for a, b in zip(starts[others].tolist(), stops[others].tolist())])
        sizes[others] = np.fromiter(map(len, lists), np.int64, len(lists)) // 4
        begins[others] = len(ids) + np.cumsum(sizes[others]) - sizes[others]
        at = place[new]
        self._hashes = np.insert(self._hashes, at, hashes[new])
        self._begins = np.insert(self._begins, at, len(self._ids) + begins)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._met = np.insert(self._met, at, 0)
        self._ids = np.concatenate([self._ids, ids, np.frombuffer(b"".join(lists), np.uint32)])
        place += np.cumsum(new) - new
        self._calls += 1
        self._met[place] = self._calls
        return place

    def _forget(self) -> None:
        """Keep the half of the pieces that were met last."""
        keep = self._met > np.median(self._met)
        keep[-1] = True
        self._hashes, self._sizes, self._met = self._hashes[keep], self._sizes[keep], self._met[keep]
        self._ids = slices(self._ids, self._begins[keep], self._sizes)
        self._begins = np.cumsum(self._sizes) - self._sizes
