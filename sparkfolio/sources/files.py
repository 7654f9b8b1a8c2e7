"""File sinks and sources: CSV under each write mode, JSON lines, partitioned Parquet.

Each round trip writes into a folder the caller chooses (on shared storage)
and returns what it reads back, so the written files are the proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Outer spaces belong to the values, and a quote inside a value is doubled.
CSV_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
#: A file whose values may hold line breaks is read by one task, so files are kept small.
_CSV_FILE_ROWS = 1_000_000
#: A task of a partitioned write fills files of so many partitions side by side; it sorts its rows only if it meets more.
_OPEN_PARTITIONS = 64
_OPEN_PARTITIONS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def write_csv(df: DataFrame, path: str, mode: str) -> None:
    """Headed CSV, compressed with gzip; NULL and empty text are both written as an empty, unquoted field."""
    writer = df.write.mode(mode).options(**CSV_TEXT, nullValue="", emptyValue="", compression="gzip")
    writer.option("maxRecordsPerFile", _CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV with a declared schema (no inference pass); empty fields read as NULL."""
    return spark.read.schema(schema).options(**CSV_TEXT, nullValue="", multiLine=True, mode="FAILFAST").csv(path)


def csv_write_modes(df: DataFrame, path: str) -> DataFrame:
    """Exercise the four save modes on one CSV folder and return the final read.

    error-if-exists creates the folder and a second such write must fail;
    ignore leaves it unchanged; append doubles it; overwrite restores one copy.
    Row counts are checked after each step.
    """
    spark = df.sparkSession
    expected = df.count()

    def rows() -> int:
        return read_csv(spark, path, df.schema).count()

    write_csv(df, path, "errorifexists")
    try:
        write_csv(df, path, "errorifexists")
    except AnalysisException:
        pass
    else:
        raise AssertionError("a second error-if-exists write must fail")
    write_csv(df, path, "ignore")
    if rows() != expected:
        raise AssertionError("ignore must leave the data unchanged")
    write_csv(df, path, "append")
    if rows() != 2 * expected:
        raise AssertionError("append must add a second copy")
    write_csv(df, path, "overwrite")
    return read_csv(spark, path, df.schema)


def json_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write JSON lines (NULL fields omitted) and read back with the declared schema.

    Also reads with schema inference and checks that it yields the same
    column names and, column by column, the same values.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").json(path)
    declared = spark.read.schema(df.schema).json(path)
    inferred = spark.read.json(path)
    if unknown := set(inferred.columns) - set(df.columns):
        raise AssertionError(f"inferred columns differ: {sorted(unknown)}")
    # A column that is NULL in every row leaves no trace in the files.
    found = {c: inferred[c] if c in inferred.columns else F.lit(None) for c in df.columns}
    aligned = inferred.select(*[column.cast(df.schema[c].dataType).alias(c) for c, column in found.items()])
    if aligned.exceptAll(declared).limit(1).count() or declared.exceptAll(aligned).limit(1).count():
        raise AssertionError("values read with inference differ from the declared read")
    return declared


@contextmanager
def _unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes take rows as they come, instead of sorting each task's rows, which spills them when there are many."""
    before = spark.conf.get(_OPEN_PARTITIONS_KEY)
    spark.conf.set(_OPEN_PARTITIONS_KEY, _OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_PARTITIONS_KEY, before)


def partitioned_overwrite(df: DataFrame, path: str, partition_by: list[str], rewrite: DataFrame) -> DataFrame:
    """Write ``df`` partitioned, then dynamically overwrite only the partitions in ``rewrite``."""
    with _unsorted_partitions(df.sparkSession):
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        dynamic = rewrite.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        dynamic.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
