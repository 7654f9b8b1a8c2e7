"""Repeated rows are found exactly, and only they are shuffled whole. The rows are made up."""

import pytest
from pyspark.sql import functions as F

from sparkfolio.operators.repeats import distinct_rows, split_repeated
from sparkfolio.plans import liquor

ROWS = [(1, None, "a"), (1, None, "a"), (1, "a", None), (1, "", "a"), (2, "b", "b"), (None, None, None), (None, None, None)]


def test_distinct_rows(spark):
    df = spark.createDataFrame(ROWS, "k int, s string, t string")
    assert sorted(map(repr, distinct_rows(df).collect())) == sorted(map(repr, df.distinct().collect()))
    assert distinct_rows(df.limit(0)).count() == 0
    renamed = distinct_rows(df.select(*[F.lit(i).alias(f"c{i}") for i in range(30)])).toDF(*[f"d{i}" for i in range(30)])
    assert renamed.where("d0 is not null").count() == 1


def test_rows_that_share_no_value_stay_apart(spark):
    shared, single = split_repeated(spark.createDataFrame(ROWS, "k int, s string, t string"), ["k"])
    assert single.select("k").collect() == [(2,)] and shared.count() == len(ROWS) - 1


@pytest.mark.parametrize("job", [liquor.repeated_invoices, liquor.one_line_per_invoice, liquor.yearly_statement, liquor.standardise])
def test_lines_without_a_copy_are_not_shuffled_whole(spark, sf, job, capsys):
    job(spark.read.parquet(f"{sf}/liquor_lines.parquet")).explain()
    assert "bitmap_construct_agg" in capsys.readouterr().out
