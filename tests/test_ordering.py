import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkfolio.operators.ordering import global_ranks


def test_matches_plain_window_ranks(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 40), rnd.choice(["a", "b", None]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string, i int")
    order = [F.col("k").desc(), F.col("s").asc_nulls_last()]
    got = global_ranks(df, order, num_partitions=7, rn="row_number", rk="rank", dr="dense_rank")
    w = Window.orderBy(*order)
    want = df.select("i", F.rank().over(w).alias("rk"), F.dense_rank().over(w).alias("dr"))
    g = {r.i: (r.rk, r.dr) for r in got.collect()}
    e = {r.i: (r.rk, r.dr) for r in want.collect()}
    assert g == e
    rns = sorted(r.rn for r in got.collect())
    assert rns == list(range(1, 3001))
    # row numbers follow the order: a larger key never gets a smaller number
    by_rn = sorted(got.collect(), key=lambda r: r.rn)
    assert all(a.rk <= b.rk for a, b in zip(by_rn, by_rn[1:]))


def _plain(df, order):
    w = Window.orderBy(*order)
    return {r.i: (r.rk, r.dr) for r in df.select("i", F.rank().over(w).alias("rk"),
                                                  F.dense_rank().over(w).alias("dr")).collect()}


def test_hot_tie_group_spread_over_partitions(spark):
    # Two thirds of the rows share one key, so whole partitions hold nothing else.
    rnd = random.Random(11)
    rows = [(5 if i % 3 else rnd.randint(0, 9), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, i int")
    order = [F.col("k").asc()]
    got = global_ranks(df, order, num_partitions=9, rn="row_number", rk="rank", dr="dense_rank").collect()
    assert {r.i: (r.rk, r.dr) for r in got} == _plain(df, order)
    assert sorted(r.rn for r in got) == list(range(1, 3001))
    by_rn = sorted(got, key=lambda r: r.rn)
    assert all(a.k <= b.k for a, b in zip(by_rn, by_rn[1:]))


def test_nulls_and_copies(spark):
    rows = [(None, i) for i in range(40)] + [(1, i) for i in range(40, 45)] + [(None, 99)] * 30
    df = spark.createDataFrame(rows, "k int, i int")
    order = [F.col("k").desc_nulls_first()]
    got = global_ranks(df, order, num_partitions=4, rn="row_number", rk="rank", dr="dense_rank").collect()
    assert sorted(r.rn for r in got) == list(range(1, 76))
    assert {(r.k, r.rk, r.dr) for r in got} == {(None, 1, 1), (1, 71, 2)}


def test_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert global_ranks(df, [F.col("k")], rn="row_number").count() == 0
