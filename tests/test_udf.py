from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from sparkfolio.functions.udf import apply_python


def test_per_value_function_matches_python(spark):
    rows = [(3,), (None,), (-4,), (0,), (2**31 - 1,), (None,)]
    df = spark.createDataFrame(rows, "x int")
    got = [r.y for r in df.select(apply_python(F.col("x"), lambda v: int(v) * int(v), LongType()).alias("y")).collect()]
    assert got == [None if v is None else v * v for (v,) in rows]


def test_vectorized_function_and_text(spark):
    rows = [("a b",), (None,), ("",), ("Ünïcode  x",)]
    df = spark.createDataFrame(rows, "s string")
    words = apply_python(F.col("s"), lambda s: s.str.split().str.len().astype(float), DoubleType(), vectorized=True)
    upper = apply_python(F.col("s"), str.upper, StringType())
    got = df.select(words.alias("n"), upper.alias("u")).collect()
    assert [r.n for r in got] == [2.0, None, 0.0, 2.0]
    assert [r.u for r in got] == ["A B", None, "", "ÜNÏCODE  X"]


def test_all_null_batch(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    assert [r.y for r in df.select(apply_python(F.col("x"), lambda v: v + 1, LongType()).alias("y")).collect()] == [
        None,
        None,
    ]
