"""Document quality learned from trusted good texts and unlabelled web text.

No text is ever labelled as bad. The risk of calling text bad is measured on the
unlabelled text, and the share that good texts have in it is subtracted by means
of the class prior. Where the difference turns negative the model has begun to
learn single texts by heart, so it is held at zero (non-negative risk) and the
step that made it negative is undone.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.samples import bounded_sample
from sparkfolio.llm.text_arrays import code_points, groups, space_separated, span_hashes

#: At most so many texts of either kind are used to fit the model.
SAMPLE_ROWS = 6000
#: The prior is lowered by this share. Too high a prior explains all bad texts away;
#: one that is a little too low only makes the scores of good texts less sure.
PRIOR_MARGIN = 0.03
_BINS = 12
_KINDS = ("upper", "lower", "digit", "punctuation", "symbol", "space", "break")


@cache
def _kind_of_point() -> np.ndarray:
    """The index in ``_KINDS`` of every code point of the basic plane; letters without case count as lower."""
    kinds = np.ones(0x10001, np.int8)
    for point in range(0x10000):
        category = unicodedata.category(chr(point))
        if category in ("Lu", "Lt"):
            kinds[point] = 0
        elif category[0] == "N":
            kinds[point] = 2
        elif chr(point) in ".,;:'-?!\"()" or category in ("Pi", "Pf", "Pd"):
            kinds[point] = 3
        elif category[0] in "PSC":
            kinds[point] = 4
        elif category[0] == "Z":
            kinds[point] = 5
    kinds[10] = 6
    kinds[0x10000] = 5
    return kinds


def text_statistics(texts: list[str]) -> np.ndarray:
    """Per text: length, shares of kinds of characters, word lengths and how far words repeat."""
    points, ends = code_points(texts)
    begins = np.r_[0, ends[:-1] + 1]
    length = ends - begins
    kinds = _kind_of_point()[np.minimum(points, 0x10000)]
    per_char = np.maximum(length, 1)
    shares = [np.diff(np.r_[0, np.cumsum(kinds == k)[ends]]) / per_char for k in range(len(_KINDS))]
    starts, stops = space_separated(points)
    owner = np.searchsorted(ends, starts)
    count = np.bincount(owner, minlength=len(texts))
    per_word = np.maximum(count, 1)

    def share(hits: np.ndarray) -> np.ndarray:
        return np.bincount(owner, hits, len(texts)) / per_word

    words = span_hashes(points, starts, stops)
    same_text = np.r_[False, owner[1:] == owner[:-1]]
    order = np.lexsort((words, owner))
    again = np.zeros(len(words))
    again[order[1:]] = (words[order[1:]] == words[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    size = (stops - starts).astype(float)
    return np.column_stack(
        [
            np.log1p(length),
            *shares,
            share(size),
            share(size == 1),
            share(size > 20),
            share(same_text & np.r_[False, words[1:] == words[:-1]]),
            share(again),
            share(again) * np.sqrt(per_word),
            share(np.isin(kinds[stops - 1], (3, 4)) if len(stops) else size),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Edges that cut each statistic into bins, and one weight per bin."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        total = self.bias + self.weights[_binned(statistics, self.edges)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def _binned(statistics: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Index of each statistic's bin in one shared row of weights."""
    bins = [np.searchsorted(e, column, side="right") for e, column in zip(edges, statistics.T)]
    return np.column_stack(bins) + np.arange(len(edges)) * (edges.shape[1] + 1)


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss by stochastic gradient steps."""
    both = np.vstack([positive, unlabelled])
    cuts = np.r_[0.002, 0.01, np.linspace(0.04, 0.96, _BINS - 4), 0.99, 0.998]
    edges = np.quantile(both, cuts, axis=0).T
    rows_p, rows_u = _binned(positive, edges), _binned(unlabelled, edges)
    size = edges.shape[0] * (edges.shape[1] + 1)
    weights, bias = np.zeros(size), 0.0
    moment, spread, rng, step = np.zeros(size + 1), np.zeros(size + 1), np.random.default_rng(7), 0
    batches = max(1, min(len(rows_p), len(rows_u)) // 400)
    while step < steps:
        parts_p = np.array_split(rng.permutation(len(rows_p)), batches)
        parts_u = np.array_split(rng.permutation(len(rows_u)), batches)
        for p, u in zip(parts_p, parts_u):
            step += 1
            score_p, score_u = (bias + weights[r].sum(axis=1) for r in (rows_p[p], rows_u[u]))
            good_p, good_u = 1 / (1 + np.exp(-score_p)), 1 / (1 + np.exp(-score_u))
            bad_risk = np.logaddexp(0, score_u).mean() - prior * np.logaddexp(0, score_p).mean()
            as_bad_p, as_bad_u = -prior * good_p / len(p), good_u / len(u)
            if bad_risk >= 0:
                slope_p, slope_u = prior * (good_p - 1) / len(p) + as_bad_p, as_bad_u
            else:
                slope_p, slope_u = -as_bad_p, -as_bad_u
            slope = np.bincount(rows_p[p].ravel(), np.repeat(slope_p, len(edges)), size)
            slope += np.bincount(rows_u[u].ravel(), np.repeat(slope_u, len(edges)), size) + 1e-4 * weights
            slope = np.r_[slope, slope_p.sum() + slope_u.sum()]
            moment = 0.9 * moment + 0.1 * slope
            spread = 0.999 * spread + 0.001 * slope**2
            change = 0.02 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
            weights, bias = weights - change[:-1], bias - change[-1]
    return QualityModel(edges, weights, float(bias))


def _statistics_of(docs: DataFrame, rows: int) -> np.ndarray:
    @F.arrow_udf("array<double>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(text_statistics([t or "" for t in batch.to_pylist()]).tolist(), pa.list_(pa.float64()))

    table = docs.select(measured("text").alias("statistics")).limit(2 * rows).toArrow()
    return np.array(table["statistics"].to_pylist(), float)


def train_quality(
    docs: DataFrame, positive_ids: DataFrame, unlabelled_ids: DataFrame, prior: float, rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit a model on at most ``rows`` trusted and ``rows`` unlabelled documents.

    ``prior`` estimates the share of good texts among unlabelled ones. It is lowered
    by ``PRIOR_MARGIN`` and held between 0.01 and 0.99. Without any trusted or any unlabelled text there is
    nothing to learn, and every text then scores the prior.
    """
    prior = min(max(prior * (1 - PRIOR_MARGIN), 0.01), 0.99)
    positive = _statistics_of(bounded_sample(docs, positive_ids, rows), rows)
    unlabelled = _statistics_of(bounded_sample(docs, unlabelled_ids, rows), rows)
    if not len(positive) or not len(unlabelled):
        width = text_statistics([""]).shape[1]
        return QualityModel(np.zeros((width, 1)), np.zeros(2 * width), float(np.log(prior / (1 - prior))))
    return fit_non_negative(positive, unlabelled, prior)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The chance, from 0 to 1, that a text is good; a null text counts as an empty one."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            parts = [model.score(text_statistics(texts[part])) for part in groups(texts)]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    return scored(F.col(text).cast("string"))
