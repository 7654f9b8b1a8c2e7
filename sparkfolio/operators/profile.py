"""Profiling: per-column counts, null distributions, summary statistics and type inference.

Each profile is one aggregate over the table (so one scan, with partial
aggregation), reshaped afterwards with ``inline`` over an array of structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.operators.cleaning import null_count
from sparkfolio.operators.quantiles import column_quantiles
from sparkfolio.operators.reshape import transpose


def _long_form(wide_row: DataFrame, structs) -> DataFrame:
    return wide_row.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, simple type, row count and non-NULL count."""
    aggs = [F.count("*").alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _long_form(wide, structs)


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: position, name, NULL count and row count (empty strings are not NULL)."""
    aggs = [F.count("*").alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("nulls"),
            F.col("_rows").alias("rows"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _long_form(wide, structs)


def nulls_per_row(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distribution of the number of NULL fields per row: ``(nulls_in_row, lines)``."""
    cols = cols or df.columns
    return df.groupBy(null_count(cols).alias("nulls_in_row")).agg(F.count("*").alias("lines"))


_QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
STATISTICS = ["count", "mean", "std", "min", *_QUARTILES, "max"]


def describe(df: DataFrame, cols: list[str], statistics=STATISTICS) -> DataFrame:
    """Summary table, one row per statistic and one double column per measure.

    Quartiles are exact, interpolating linearly at position ``p * (n - 1)``;
    NULLs are skipped; ``std`` is the sample deviation.
    """
    fns = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    plain = [s for s in statistics if s in fns]
    wide = df.agg(*[fns[s](F.col(c).cast("double")).cast("double").alias(f"{s}|{c}") for s in plain for c in cols])
    per_column = _long_form(
        wide, [F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{s}|{c}`").alias(s) for s in plain]) for c in cols]
    )
    quartiles = column_quantiles(df, cols, **{s: _QUARTILES[s] for s in statistics if s in _QUARTILES})
    table = per_column.join(quartiles, "column_name", "left")
    return transpose(table, "column_name", {c: c for c in cols}, "statistic", list(statistics))


_INT_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def infer_value_types(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Narrowest type holding every non-NULL value of each text column: bigint, double or string.

    One pass counts, per column, the values that parse as a 64-bit integer
    and as a finite double (after trimming); a column is the narrowest type
    whose count equals its non-NULL count.  A column with no values is string.
    """
    cols = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for i, c in enumerate(cols):
        v = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
        as_long = F.when(v.rlike(_INT_PATTERN), v.try_cast("bigint"))
        as_double = F.when(v.rlike(_DECIMAL_PATTERN), v.try_cast("double"))
        finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) != float("inf"))
        aggs += [
            F.count(F.col(c)).alias(f"_nn{i}"),
            F.count(as_long).alias(f"_l{i}"),
            F.count_if(finite).alias(f"_d{i}"),
        ]
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        nn = F.col(f"_nn{i}")
        kind = (
            F.when(nn == 0, "string")
            .when(F.col(f"_l{i}") == nn, "bigint")
            .when(F.col(f"_d{i}") == nn, "double")
            .otherwise("string")
        )
        structs.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"), nn.alias("non_null")))
    return _long_form(wide, structs)
