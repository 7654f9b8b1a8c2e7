"""Join helpers: NULL-safe equi-joins and positional pairing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the right side's key columns are dropped.

    ``<=>`` conditions still plan as hash or sort-merge equi-joins.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def pair_by_position(left: DataFrame, left_order: list[Column], right: DataFrame, right_order: list[Column],
                     how: str = "right") -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right`` in the given orders.

    Meant for small summaries (one row per month); each side is numbered
    with ``row_number`` over its own order.
    """
    ln = left.withColumn("_n", F.row_number().over(Window.orderBy(*left_order)))
    rn = right.withColumn("_n", F.row_number().over(Window.orderBy(*right_order)))
    return ln.join(rn, "_n", how).drop("_n")
