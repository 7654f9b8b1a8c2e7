import numpy as np
import pytest

from sparkfolio.operators.profile import describe
from sparkfolio.operators.quantiles import exact_quantiles


def test_quantiles_equal_those_of_sorted_values(spark):
    rng = np.random.default_rng(5)
    groups = {"large": rng.integers(0, 700, 5000) / 4, "two": [1.0, 4.0], "one": [7.0], None: rng.normal(size=31), "same": [2.0] * 40}
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [("large", None), ("nothing", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    found = {r.k: (r.low, r.mid, r.top) for r in exact_quantiles(df, ["k"], "v", low=0.1, mid=0.5, top=1).collect()}
    assert set(found) == set(groups)
    for key, values in groups.items():
        assert found[key] == pytest.approx(np.quantile(values, [0.1, 0.5, 1]))


def test_describe_covers_all_measures(spark):
    df = spark.createDataFrame([(1, None, 2.0), (3, None, 2.5), (8, None, None)], "a int, b double, c double")
    found = {r.statistic: tuple(r)[1:] for r in describe(df, ["a", "b", "c"]).collect()}
    assert found["count"] == (3, 0, 2) and found["50%"] == (3, None, 2.25) and found["25%"] == (2, None, 2.125)
    assert found["mean"] == (4, None, 2.25) and found["max"] == (8, None, 2.5)
    assert found["std"] == (pytest.approx(np.std([1, 3, 8], ddof=1)), None, pytest.approx(np.std([2, 2.5], ddof=1)))
