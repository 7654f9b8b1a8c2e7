"""The texts below are made up for the tests."""

import random

import numpy as np
import pytest

from sparkfolio.llm.quality_classifier import (
    PRIOR_MARGIN,
    fit_non_negative,
    quality_score,
    text_statistics,
    train_quality,
)
from sparkfolio.llm.queries import document_quality, document_toxicity
from sparkfolio.llm.toxicity import toxicity_score, train_toxicity
from tests.llm.frames import documents

WORDS = "the river runs slowly past old houses where people sit and talk about rain or bread".split()


def _prose(rng, extra=()):
    words = [*rng.choices(WORDS, k=rng.randint(20, 60)), *extra]
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def held_out(spark, data_root):
    def measure(query, label):
        source = str(data_root / "sf0.1")
        labels = spark.read.parquet(f"{source}/labels.parquet")
        found = query(spark, source).where("held_out").join(labels, "doc_id").toPandas()
        hit = found["predicted"] == found[label]
        return hit[found[label] == 1].mean(), hit[found[label] == 0].mean()

    return measure


def test_quality_on_held_out_labels(held_out):
    good, bad = held_out(document_quality, "quality")
    assert good > 0.98 and bad > 0.85


def test_toxicity_on_held_out_labels(held_out):
    toxic, clean = held_out(document_toxicity, "toxic")
    assert toxic > 0.8 and clean > 0.98


def test_statistics_see_repeats_and_symbols():
    plain, same, odd, empty = text_statistics(["one two three", "one one one", "one### two%%% three$$$", ""])
    assert same[11] > plain[11] == 0 and odd[5] > plain[5] == 0 and not np.isnan(empty).any()


def test_risk_without_negatives_separates_the_classes():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(0, 1, (3000, 2)), rng.normal(4, 1, (300, 2))
    model = fit_non_negative(good[:1000], np.vstack([good[1000:], bad]), 2000 / 2300 * (1 - PRIOR_MARGIN))
    assert model.score(good).mean() > 0.8 and model.score(bad).mean() < 0.3


def test_classifiers_score_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, _prose(rng)) for i in range(60)] + [(100 + i, _prose(rng, ["blockhead"])) for i in range(60)]
    rows += [(None, "x"), (500, None), (501, ""), (502, "word " * 200_000), (502, "word")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i >= 100)) for i, _ in rows[:120]] + [(None, 1)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    scores = docs.select("doc_id", "score", toxicity_score(model).alias("toxicity")).collect()
    assert len(scores) == len(rows) and all(0 <= r["toxicity"] <= 1 for r in scores)
    assert all((r["toxicity"] > 0.5) == (r["doc_id"] >= 100) for r in scores[:120])
    ids = docs.select("doc_id")
    quality = train_quality(docs, ids.where("doc_id < 50"), ids.where("doc_id >= 50"), 0.9)
    assert all(0 <= r[0] <= 1 for r in docs.select(quality_score(quality)).collect())


def test_classifiers_without_labels_or_documents(spark):
    docs, labels = documents(spark, [(1, "some text")]), documents(spark, []).selectExpr("doc_id", "1 as toxic")
    assert docs.select(toxicity_score(train_toxicity(docs, labels))).first()[0] == 0
    nothing = documents(spark, [])
    model = train_quality(nothing, nothing, nothing, 0.5)
    assert nothing.select(quality_score(model)).count() == 0
    assert 0.4 < docs.select(quality_score(model)).first()[0] < 0.6
