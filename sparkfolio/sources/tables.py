"""Reading the source tables of a job from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Attribute access to the tables of one source folder: ``Tables(spark, d).leads``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self._spark, self._dir, name)
