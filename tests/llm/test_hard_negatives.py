"""Hard negatives against a search through all pairs. The vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfolio.llm.hard_negatives import AnchorTree, hard_negatives


def _all_pairs(rows, every):
    rows = [(i, label, np.floor(256 * np.array(x, float))) for i, label, x in rows
            if None not in (i, label, x) and None not in x and np.isfinite(np.array(x, float)).all()]
    width = max(len(x) for *_, x in rows)
    rows = [(i, label, np.pad(x, (0, width - len(x))).astype(int)) for i, label, x in rows]
    found = []
    for a, label, x in rows:
        if a % every == 0:
            scored = sorted((-int(x @ y), i, other == label) for i, other, y in rows if i != a)
            for p_score, p, _ in [s for s in scored if s[2]][:5]:
                fits = [s for s in scored if not s[2] and 80 * -p_score <= 100 * -s[0] <= 100 * -p_score]
                found += [(a, p, rank, i, -p_score, -score) for rank, (score, i, _) in enumerate(fits[:5], 1)]
    return sorted(found)


def _clusters(seed, size=400, groups=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, 8))
    x = centres[rng.integers(groups, size=size)] + rng.normal(scale=0.1, size=(size, 8))
    return [(i, int(label), row) for i, (label, row) in enumerate(zip(rng.integers(3, size=size), x.round(3).tolist()))]


@pytest.mark.parametrize("block", [3, 512])
def test_equals_all_pairs(spark, block):
    rows = _clusters(1)
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(60)]  # many copies of one vector tie
    rows += [(2000, None, [1.0] * 8), (2001, 1, None), (2002, 1, [None] * 8), (2003, 1, [float("nan")] * 8),
             (2004, 1, [float("inf")] * 8), (None, 1, [1.0] * 8), (2010, 2, [1.0, 2.0]), (2020, 2, []), (2030, 9, [1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr(
        "*", "'x' as target", "'y' as score", "'z' as vector", "0 as rank")
    found = hard_negatives(frame.repartition(3), F.col("vec_id") % 10 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == _all_pairs(rows, 10)


def test_a_repeated_anchor_counts_once(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [2.0]), (2, 5, [1.9]), (2, 5, [1.9])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = sorted(map(tuple, hard_negatives(frame, F.col("vec_id") == 0).collect()))
    score = 256 * int(np.floor(np.float32(1.9) * 256))
    assert found == [(0, 1, 1, 2, 256 * 512, score), (0, 1, 2, 2, 256 * 512, score)]


def test_bounds_spare_most_scores_and_lose_none():
    rows = np.floor(256 * np.array([x for *_, x in _clusters(2, 3000)]))
    anchors = rows[:60]
    tree, scores = AnchorTree(anchors), anchors @ rows.T
    low, high = np.partition(scores, -20, 1)[:, -20], np.full(60, 1e300)
    found = {(a, r): s for part in tree.scores_between(low, high, rows) for a, r, s in zip(*part)}
    assert found == {(a, r): scores[a, r] for a, r in zip(*np.nonzero(scores >= low[:, None]))}
    assert tree.scored < scores.size / 2


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(nothing, F.col("vec_id") % 100 == 0).collect() == []
