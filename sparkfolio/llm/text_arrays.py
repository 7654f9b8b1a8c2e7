"""Texts of an Arrow batch as numpy arrays, so that words are found and hashed in bulk."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands between two texts. It lies above the last code point, so no text holds it.
BETWEEN = 0x110000

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD = 2**64


def groups(texts: list[str], chars: int = 1 << 19) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``chars`` characters each."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= chars:
            yield slice(first, i + 1)
            first, total = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def text_groups(texts: pa.Array, chars: int = 1 << 19) -> Iterator[list[str]]:
    """The texts in runs of about ``chars`` bytes, so that few of them are Python strings at a time; null is empty."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes) // chars
    cuts = [0, *(np.flatnonzero(run[1:] != run[:-1]) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield [t or "" for t in texts.slice(start, stop - start).to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, ``BETWEEN`` after each, and where each ends."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    points[ends] = BETWEEN
    return points, ends


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def slices(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given slices of ``values``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(begins - ends + sizes, sizes)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(factor: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, factor, np.uint64)])


def powers(size: int, factor: int = _FACTOR) -> np.ndarray:
    """The first ``size`` powers of ``factor`` modulo 2**64."""
    return _powers(factor, 1 << max(10, int(size - 1).bit_length()))[:size]


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, the same wherever the span stands."""
    size = len(points) + 1
    sums = np.zeros(size, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * powers(size)[:-1], out=sums[1:])
    back = powers(size, pow(_FACTOR, -1, _WORD))
    return mix((sums[ends] - sums[starts]) * back[starts])


def space_separated(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run without ASCII white space."""
    space = (points == 32) | ((points >= 9) & (points <= 13)) | (points == BETWEEN)
    return runs(~space)


def rolling_hashes(points: np.ndarray, lengths: tuple[int, ...]) -> Iterator[np.ndarray]:
    """For each length, a 64-bit hash of the run of that many points from every position."""
    scattered = mix(points.astype(np.uint64) + np.uint64(1))
    total, done = np.zeros(len(points), np.uint64), 0
    for length in lengths:
        for step in range(done, length):
            factor = np.uint64(pow(_FACTOR, step, _WORD))
            total = total[: max(0, len(points) - step)] + scattered[step:] * factor
        done = length
        yield mix(total)


@cache
def _alphanumeric() -> np.ndarray:
    table = np.array([chr(point).isalnum() for point in range(0x10000)] + [True])
    return table


def letter_runs(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of letters and digits."""
    return runs(_alphanumeric()[np.minimum(points, 0x10000)] & (points != BETWEEN))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes; all words together if there are fewer."""
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for step in range(size):
        total += words[step : len(words) - size + 1 + step] * np.uint64(pow(_FACTOR, 2 * step + 1, _WORD))
    return mix(total)
