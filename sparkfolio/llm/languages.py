"""The language of texts, spelled out bit by bit with an error-correcting code.

Every language has a codeword. Each of its bits splits the languages into two camps, and
a naive Bayes classifier over character n-grams tells the camps apart. A text's answers
rarely spell a codeword exactly, so the nearest one wins: the one with the least loss,
where a bit weighs more the more often it was right for that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.storage import stored
from sparkfolio.llm.text_arrays import BETWEEN, code_points, groups, rolling_hashes

#: About so many texts of each language are used to fit the model.
SAMPLE_ROWS = 1000
#: A text is ambiguous if the best language is less likely than this.
CLEAR = 0.8
#: The answer for texts without letters.
UNDETERMINED = "und"

_LENGTHS, _BITS = (1, 2, 3), 14
_NO_GRAM = 1 << _BITS


@cache
def _is_letter() -> np.ndarray:
    """Whether each code point is a letter, with a last entry for the mark between texts."""
    return np.array([*(chr(point).isalpha() for point in range(BETWEEN)), False])


def _gram_buckets(texts: list[str]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Which texts have letters, and for each n-gram length the bucket of every n-gram and where texts start.

    Letters are lower-cased and all other characters between them count as one blank.
    Runs that reach into the next text have the bucket ``_NO_GRAM``.
    """
    points, ends = code_points([f" {t.lower()} " for t in texts])
    letter = _is_letter()[points]
    with_letters = np.logical_or.reduceat(letter, np.r_[0, ends[:-1] + 1])
    points[~letter & (points != BETWEEN)] = 32
    points = points[np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]]
    ends = np.flatnonzero(points == BETWEEN)

    def by_length() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for length, hashes in zip(_LENGTHS, rolling_hashes(points, _LENGTHS)):
            buckets = np.full(len(points), _NO_GRAM)
            buckets[: len(hashes)] = hashes >> np.uint64(64 - _BITS)
            for back in range(length):
                buckets[np.maximum(ends - back, 0)] = _NO_GRAM
            yield buckets, np.r_[0, ends[:-1] + 1]

    return with_letters, by_length()


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language; every column splits the languages differently.

    Up to five languages use all possible splits. More use ten bits per doubling of
    their number: of many random codes, the one whose nearest rows lie farthest apart.
    """
    if languages <= 5:
        splits = np.arange(1, 2 ** max(0, languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(languages)
    size = int(np.ceil(10 * np.log2(languages)))
    best, apart = None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, size))
        agreement = code @ code.T - 2 * size * np.eye(languages, dtype=int)
        distance = (size - agreement.max()) // 2
        if distance > apart and np.all(np.abs(code.sum(0)) < languages):
            best, apart = code, distance
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, n-gram weights per bit, and how to read the classifiers' answers."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    slope: np.ndarray
    trust: np.ndarray

    def answers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which texts have letters, and the mean n-gram weight of every text for every bit."""
        with_letters, lengths = _gram_buckets(texts)
        total, count = np.zeros((len(texts), self.codes.shape[1])), np.zeros(len(texts))
        for buckets, starts in lengths:
            total += np.stack([np.add.reduceat(weight[buckets], starts) for weight in self.weights], 1)
            count += np.add.reduceat(buckets != _NO_GRAM, starts, dtype=np.int64)
        return with_letters, total / np.maximum(count, 1)[:, None]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The place of each text's language in ``languages`` (-1: undetermined) and its likelihood."""
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        if len(self.languages) == 1:
            only = _gram_buckets(texts)[0]
            return np.where(only, 0, -1), only.astype(float)
        with_letters, answers = self.answers(texts)
        odds = (answers - self.middle) * self.slope
        likely = np.stack([-np.logaddexp(0, -odds * code) @ trust for code, trust in zip(self.codes, self.trust)], 1)
        likely = np.exp(likely - likely.max(1, keepdims=True))
        best = likely.argmax(1)
        return np.where(with_letters, best, -1), np.where(with_letters, 1 / likely.sum(1), 0)


def _sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` texts of each language, drawn at random; all of them if there are fewer."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = known.groupBy("lang").agg(F.count("*").alias("texts"))  # one row per language
    return known.join(F.broadcast(counts), "lang").where(F.rand(1) * F.col("texts") < rows).select("lang", "text")


def _gram_shares(sample: DataFrame) -> DataFrame:
    """For each language the summed share of every n-gram bucket in its texts; long texts count like short ones."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, languages = batch["text"].to_pylist(), batch["lang"].to_pylist()
            for part in groups(texts):
                for buckets, starts in _gram_buckets(texts[part])[1]:
                    for language, grams in zip(languages[part], np.split(buckets, starts[1:])):
                        counts = np.bincount(grams, minlength=_NO_GRAM + 1)[:_NO_GRAM]
                        total.setdefault(language, np.zeros(_NO_GRAM))
                        total[language] += counts / max(1, counts.sum())
        for language, share in total.items():
            used = np.flatnonzero(share)
            yield pa.record_batch([pa.array([language] * len(used), pa.string()), used, share[used]],
                                  names=["lang", "bucket", "share"])

    found = sample.mapInArrow(shares, "lang string, bucket long, share double")
    return found.groupBy("lang", "bucket").agg(F.sum("share").alias("share"))


def train_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model to the languages of ``docs`` (doc_id, text, lang), from about ``rows`` texts of each.

    Rows with a null text or language teach nothing; repeated rows count as often as
    they occur. With one language, every text with letters is in that language; with
    none, every text is undetermined.
    """
    sample = stored(_sample(docs, rows), "language-sample")
    found = _gram_shares(sample).toArrow()  # bounded by languages times buckets
    languages, owner = np.unique(found["lang"].to_numpy().astype(str), return_inverse=True)
    share = np.zeros((len(languages), _NO_GRAM))
    share[owner, found["bucket"].to_numpy()] = found["share"].to_numpy()
    share = share / np.maximum(share.sum(1, keepdims=True), 1e-300) + 0.01 / _NO_GRAM
    codes = codewords(len(languages))
    bits = codes.shape[1]
    weights = np.zeros((bits, _NO_GRAM + 1))
    for weight, code in zip(weights, codes.T):
        weight[:-1] = np.log(share[code == 1].mean(0)) - np.log(share[code == -1].mean(0))
    model = LanguageModel(languages.tolist(), codes, weights, np.zeros(bits), np.ones(bits), np.ones(codes.shape))
    return _calibrated(model, sample) if bits else model


def _calibrated(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Turn mean weights into log odds, and trust each bit as far as it was right for each language."""

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in groups(texts):
                values = pa.array(model.answers(texts[part])[1].astype(np.float32).ravel())
                answers = pa.FixedSizeListArray.from_arrays(values, model.codes.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.record_batch([batch["lang"].slice(part.start, part.stop - part.start), answers],
                                      names=["lang", "answers"])

    found = sample.mapInArrow(answered, "lang string, answers array<float>").toArrow()
    language = np.searchsorted(model.languages, found["lang"].to_numpy().astype(str))
    answers = found["answers"].combine_chunks().flatten().to_numpy().reshape(len(language), -1).astype(float)
    each = range(len(model.languages))
    mean = np.stack([answers[language == i].mean(0) for i in each])
    spread = np.stack([answers[language == i].var(0) for i in each]).mean(0)
    yes = np.stack([mean[code == 1].mean(0)[bit] for bit, code in enumerate(model.codes.T)])
    no = np.stack([mean[code == -1].mean(0)[bit] for bit, code in enumerate(model.codes.T)])
    gap, middle = yes - no, (yes + no) / 2
    # The last term keeps odds finite where the sample's two camps lie wholly apart.
    slope = gap / (spread + gap**2 / 36 + 1e-12)
    right = np.stack([((answers[language == i] - middle) * slope * model.codes[i] > 0).mean(0) for i in each])
    trust = right * right.shape[1] / np.maximum(right.sum(1, keepdims=True), 1e-12)
    return LanguageModel(model.languages, model.codes, model.weights, middle, slope, trust)


def language(model: LanguageModel, text: str = "text") -> Column:
    """A text's language, how likely it is (0 to 1), and whether another one is nearly as likely.

    A null text or one without letters is ``und``, with a likelihood of 0.
    """

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            parts = [model.predict(texts[part]) for part in groups(texts)]
            best = np.concatenate([np.empty(0, np.int64), *(p[0] for p in parts)])
            score = np.concatenate([np.empty(0), *(p[1] for p in parts)])
            columns = [pa.array(names[best], pa.string()), pa.array(score), pa.array((best >= 0) & (score < CLEAR))]
            yield pa.StructArray.from_arrays(columns, names=["lang", "score", "ambiguous"])

    return found(F.col(text).cast("string"))
