"""Toxic text found by a linear model over character n-grams.

Every n-gram counts once per text, scaled by its naive Bayes log-count ratio: how
much more often toxic texts hold it than clean ones. A regularised logistic
regression over these scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.samples import bounded_sample
from sparkfolio.llm.storage import stored
from sparkfolio.llm.text_arrays import code_points, groups, rolling_hashes

#: At most so many labelled texts of either class are used to fit the model.
SAMPLE_ROWS = 6000
#: Lengths of the n-grams, and how many of them the model keeps.
LENGTHS, FEATURES = (4, 5, 7), 20_000
_BITS = 22


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hash of every n-gram and the text that holds it.

    Letters are lower-cased, and every run of other characters is one blank, so that
    an n-gram shows where words begin and end.
    """
    points, _ = code_points([f" {t.lower()} " for t in texts])
    letter = (points >= 97) & (points <= 122) | (points >= 0xAA) & (points < 0x110000)
    points = np.where(letter, points, np.where(points == 0x110000, points, 32))
    keep = np.r_[True, ~((points[1:] == 32) & (points[:-1] == 32))]
    points = points[keep]
    owner = np.cumsum(points == 0x110000)
    for length, hashes in zip(LENGTHS, rolling_hashes(points, LENGTHS)):
        inside = owner[: len(hashes)] == owner[length - 1 :]
        yield hashes[inside], owner[: len(hashes)][inside]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes, the weight of each, and the constant term."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def matches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature) for every known n-gram that a text holds, each once."""
        known = np.zeros(1 << _BITS, bool)
        known[self.grams >> np.uint64(64 - _BITS)] = True
        found = [np.empty(0, np.int64)]
        for hashes, owner in _grams(texts):
            maybe = known[hashes >> np.uint64(64 - _BITS)]
            hashes, owner = hashes[maybe], owner[maybe]
            at = np.minimum(np.searchsorted(self.grams, hashes), len(self.grams) - 1)
            same = self.grams[at] == hashes if len(self.grams) else np.zeros(0, bool)
            found.append(owner[same] * len(self.grams) + at[same])
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.grams)))

    def score(self, texts: list[str]) -> np.ndarray:
        text, feature = self.matches(texts)
        total = self.bias + np.bincount(text, self.weights[feature], len(texts))
        return np.exp(-np.logaddexp(0, -total))


def _gram_counts(sample: DataFrame) -> DataFrame:
    """How many toxic and clean texts hold each n-gram; each task first adds up its own."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = batch["text"].to_pylist(), batch["toxic"].to_numpy(zero_copy_only=False)
            for part in groups(texts):
                for hashes, owner in _grams(texts[part]):
                    order = np.lexsort((owner, hashes))
                    hashes, owner = hashes[order], owner[order]
                    first = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][: len(hashes)]
                    hashes, is_toxic = hashes[first], toxic[part][owner[first]]
                    grams, at = np.unique(hashes, return_inverse=True)
                    found = np.bincount(at, is_toxic, len(grams)).astype(np.int64)
                    yield pa.record_batch(
                        [grams.astype(np.int64), found, np.bincount(at, minlength=len(grams)) - found],
                        names=["gram", "toxic", "clean"],
                    )

    rows = sample.mapInArrow(counted, "gram bigint, toxic bigint, clean bigint")
    return rows.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit_logistic(
    rows: np.ndarray, features: np.ndarray, ratios: np.ndarray, toxic: np.ndarray, steps: int = 200, penalty: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Weights of the scaled features, times their scale, and the constant term; both classes count alike."""
    weights, bias = np.zeros(len(ratios)), 0.0
    scale = ratios[features]
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    moment, spread = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    for step in range(1, steps + 1):
        total = bias + np.bincount(rows, scale * weights[features], len(toxic))
        gap = (np.exp(-np.logaddexp(0, -total)) - toxic) * share
        slope = np.r_[np.bincount(features, gap[rows] * scale, len(ratios)) + penalty * weights, gap.sum()]
        moment, spread = 0.9 * moment + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        change = 0.02 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights * ratios, float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on at most ``rows`` toxic and ``rows`` clean documents.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are left
    out. Without labelled texts of both classes no n-gram tells them apart: every
    text then scores the share of toxic labels, or 0 without any label.
    """
    picked = [
        bounded_sample(docs, labels.where(F.col("toxic") == value), rows)
        .select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.lit(value).alias("toxic"))
        for value in (1, 0)
    ]
    sample = stored(picked[0].union(picked[1]), "toxicity-sample")
    by_class = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = by_class.get(1, 0), by_class.get(0, 0)
    nothing = np.empty(0, np.uint64), np.empty(0)
    if not n_toxic or not n_clean:
        return ToxicityModel(*nothing, np.inf if n_toxic else -np.inf)
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("clean") + 1) / (n_clean + 2))
    kept = (
        _gram_counts(sample)
        .where("toxic + clean >= 5")
        .withColumn("ratio", ratio)
        .orderBy(F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("clean")), "gram", ascending=False)
        .limit(FEATURES)
        .toArrow()
    )
    grams = kept["gram"].to_numpy().astype(np.uint64)
    order = np.argsort(grams)
    ratios = kept["ratio"].to_numpy()[order]
    model = ToxicityModel(grams[order], ratios, 0.0)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in groups(texts):
                row, feature = model.matches(texts[part])
                size = part.stop - part.start
                ends = np.searchsorted(row, np.arange(size + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32)))
                yield pa.record_batch([lists, batch["toxic"].slice(part.start, size)], names=["features", "toxic"])

    found = sample.mapInArrow(matched, "features array<int>, toxic int").toArrow()
    features = found["features"].combine_chunks()
    sizes = np.diff(np.r_[0, np.cumsum([len(x) for x in features])])
    rows_of = np.repeat(np.arange(len(features)), sizes)
    weights, bias = _fit_logistic(
        rows_of, features.flatten().to_numpy(), ratios, found["toxic"].to_numpy().astype(float)
    )
    return ToxicityModel(grams[order], weights, bias)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The chance, from 0 to 1, that a text is toxic; a null text counts as an empty one."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            parts = [model.score(texts[part]) for part in groups(texts)]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    return scored(F.col(text).cast("string"))
