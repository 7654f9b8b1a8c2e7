"""Date expressions shared by the cohort, time-series and history jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_months(start: Column, end: Column) -> Column:
    """Completed months from ``start`` to ``end``.

    ``12 * (year difference) + month difference``, less one when the end's day
    of month is smaller than the start's; so 31 January to 28 February is 0.
    """
    raw = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return (raw - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast("int")


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (whole months integer-divided by 12)."""
    return F.floor(whole_months(start, end) / 12).cast("int")


def century(d: Column) -> Column:
    """``floor(year / 100) + 1``: the year 2000 falls in century 21."""
    return (F.floor(F.year(d) / 100) + 1).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(d, "MMMM")


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def with_date_parts(df, date_col: str, prefix: str):
    """Add ``<prefix>Year``, ``Month``, ``Day`` and ``Quarter`` integer columns of a date."""
    d = F.col(date_col)
    return df.withColumns(
        {
            f"{prefix}Year": F.year(d),
            f"{prefix}Month": F.month(d),
            f"{prefix}Day": F.dayofmonth(d),
            f"{prefix}Quarter": F.quarter(d),
        }
    )
