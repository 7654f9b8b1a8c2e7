"""Null-safe arithmetic for ratios, percentages and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    return F.when(den != 0, num / den)


def pct_change(new, old) -> Column:
    """``(new / old - 1) * 100``; NULL when either is NULL or ``old`` is 0."""
    return (ratio(new, old) - 1) * 100


def percent_of(part, whole) -> Column:
    """``100 * part / whole``; NULL when either is NULL or ``whole`` is 0."""
    return ratio(part, whole) * 100


def round_half_up(x, places: int) -> Column:
    """Round half away from zero on the decimal value (Spark's ``round``)."""
    return F.round(_col(x), places)


def round_half_even(x, places: int) -> Column:
    """Round half to even (banker's rounding, as pandas does)."""
    return F.bround(_col(x), places)


def rounded_quotient(num: str, den: str) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly.

    ``num`` and ``den`` name integral columns with ``den > 0``.  Integer
    arithmetic avoids the double rounding that a decimal division to a fixed
    scale followed by ``round`` can cause on very large groups.
    """
    return F.expr(
        f"CASE WHEN {num} >= 0 THEN (2 * {num} + {den}) div (2 * {den}) "
        f"ELSE -((2 * -{num} + {den}) div (2 * {den})) END"
    )


def decimal_mean_half_up(sum_units: str, count: str, places: int = 2) -> Column:
    """Mean from an integral sum of ``10^-places`` units and a count, rounded half-up, as a decimal."""
    q = rounded_quotient(sum_units, count).cast("decimal(38,0)")
    return q / (10**places)
