"""Turning a small table of statistics on its side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transpose(table: DataFrame, header: str, columns: dict[str, object], name: str, measures: list[str]) -> DataFrame:
    """One row per measure and one column per value of ``header``.

    ``columns`` maps each new column to the ``header`` value whose row it shows, and
    ``name`` is the column that holds the measures' names. A value without a row gives a
    column of NULLs. Measures are returned as doubles, since they share columns.
    """
    cells = {(m, c): F.max(F.when(F.col(header) == value, F.col(f"`{m}`"))) for m in measures for c, value in columns.items()}
    one_row = table.agg(*[cell.cast("double").alias(f"{m}|{c}") for (m, c), cell in cells.items()])
    return one_row.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias(name), *[F.col(f"`{m}|{c}`").alias(c) for c in columns]) for m in measures]))
    )
