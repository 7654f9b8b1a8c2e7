"""sparkfolio: analytics jobs on Spark DataFrames.

Time-series trends, cohort retention, sales and pay-history reports, survey
statistics, data profiling and cleaning, and record extraction from stored web
pages, written as plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``.  Each domain module in :mod:`sparkfolio.plans` also
exposes job functions of ``(spark, source_dir)`` that read the source tables
from a folder of Parquet files and return the result DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
