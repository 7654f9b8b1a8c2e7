"""Statistics over a whole frame: pairwise correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, each pair over its own complete rows.

    ``corr = sxy / sqrt(sxx * syy)`` from the ``regr_*`` aggregates, which
    skip rows where either side is NULL; a constant side or fewer than two
    rows gives NULL instead of a division error.  All pairs come from one
    aggregate; the diagonal is exactly 1 where defined.
    """
    aggs, structs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            y, x = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.regr_count(y, x).alias(f"n_{i}_{j}"),
                F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
            ]
    wide = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            n, sxy = F.col(f"n_{lo}_{hi}"), F.col(f"sxy_{lo}_{hi}")
            sxx, syy = F.col(f"sxx_{lo}_{hi}"), F.col(f"syy_{lo}_{hi}")
            ok = (n >= 2) & (sxx > 0) & (syy > 0)
            value = F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy)
            structs.append(
                F.struct(
                    F.lit(a).alias("measure_a"),
                    F.lit(b).alias("measure_b"),
                    F.when(ok, value).cast("double").alias("corr"),
                    n.cast("bigint").alias("pairs"),
                )
            )
    return wide.select(F.inline(F.array(*structs)))
