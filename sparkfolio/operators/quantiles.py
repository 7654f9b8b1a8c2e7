"""Exact quantiles of groups of any size.

Spark's exact percentile holds a group's distinct values in one buffer. Here every value
is counted first, the counts are added up in order over range partitions, and the values
at the wanted positions are picked from the running counts. A large group spreads over
several tasks, and none of them holds all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.operators.joins import null_safe_join
from sparkfolio.operators.ordering import global_running_sum
from sparkfolio.session import checkpoint_dir


def exact_quantiles(df: DataFrame, keys: list[str], value: str, **quantiles: float) -> DataFrame:
    """One row per group with the named quantiles of ``value``, for example ``median=0.5``.

    A quantile p of n sorted values lies at position p * (n - 1), between two values in
    proportion. NULLs are skipped, and a group without values has no row.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_value"))
    checkpoint_dir(df.sparkSession)
    counts = counts.agg(F.count("*").alias("_n")).checkpoint()  # so that ``df`` is read only once
    running = global_running_sum(counts, [*map(F.col, keys), F.col("_value")], "_n", "_upto")
    groups = running.groupBy(*keys).agg(F.sum("_n").alias("_size"), F.min(F.col("_upto") - F.col("_n")).alias("_before"))
    upto = F.col("_upto") - F.col("_before")

    def at(position):
        """The value at a position that counts from 0 within the group."""
        return F.max(F.when((position >= upto - F.col("_n")) & (position < upto), F.col("_value")))

    picked = []
    for name, p in quantiles.items():
        place = (F.col("_size") - 1) * F.lit(float(p))
        picked += [at(F.floor(place)).alias(f"{name}|low"), at(F.ceil(place)).alias(f"{name}|high"),
                   F.max(place - F.floor(place)).alias(f"{name}|part")]
    found = null_safe_join(running, groups, keys).groupBy(*keys).agg(*picked)
    low, high, part = (lambda n, end=end: F.col(f"`{n}|{end}`") for end in ("low", "high", "part"))
    return found.select(*keys, *[(low(n) + (high(n) - low(n)) * part(n)).alias(n) for n in quantiles])


def column_quantiles(df: DataFrame, cols: list[str], **quantiles: float) -> DataFrame:
    """Quantiles of several columns, one row for each: (column_name, quantiles)."""
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
    return exact_quantiles(values, ["column_name"], "value", **quantiles)
