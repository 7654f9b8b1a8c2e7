"""Cleaning operators: names, nulls, lookup fills, header promotion, recoding, renumbering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.operators.ordering import global_row_numbers


def title_case(name: str) -> str:
    """Capitalise each underscore-separated word: ``bottle_volume_ml`` -> ``Bottle_Volume_Ml``."""
    return "_".join(w[:1].upper() + w[1:].lower() for w in name.split("_"))


def title_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[title_case(c) for c in df.columns])


def null_count(cols: Iterable[str]) -> Column:
    """Number of NULL values among ``cols`` in a row."""
    terms = [F.col(c).isNull().cast("int") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def drop_sparse_rows(df: DataFrame, max_nulls: int, cols: Iterable[str] | None = None) -> DataFrame:
    """Remove rows with more than ``max_nulls`` NULLs among ``cols`` (default: all columns)."""
    cols = list(cols) if cols is not None else df.columns
    return df.filter(null_count(cols) <= max_nulls)


def patch_lookup(lookup: DataFrame, overrides: DataFrame, key: str) -> DataFrame:
    """Add or replace lookup entries: overriding keys replace existing ones."""
    return lookup.join(overrides.select(key), key, "left_anti").unionByName(overrides.select(*lookup.columns))


def fill_from_lookup(df: DataFrame, target: str, key: str, lookup: DataFrame, lookup_key: str,
                     lookup_value: str) -> DataFrame:
    """Fill NULLs of ``target`` from a key-unique lookup where ``key`` equals ``lookup_key``.

    A left join, so the row count is unchanged and non-NULL values never
    change.  The lookup is not broadcast by hint: adaptive execution turns
    the join into a broadcast when the lookup is small at run time.
    """
    lk = lookup.select(F.col(lookup_key).alias("_lk"), F.col(lookup_value).alias("_lv"))
    joined = df.join(lk, df[key] == lk["_lk"], "left")
    filled = F.coalesce(F.col(target), F.col("_lv").cast(df.schema[target].dataType))
    return joined.withColumn(target, filled).drop("_lk", "_lv")


def promote_header(grid: DataFrame, order: list[str], cells: list[str]) -> tuple[DataFrame, list[str]]:
    """Name a stacked cell grid's columns from its first line and drop every line equal to it.

    Only the first line (one row) is fetched to the driver.  Returns the
    renamed frame (order columns kept) and the header names.
    """
    first = grid.orderBy(*order).select(*cells).first()
    if first is None:
        return grid.select(*order, *cells), list(cells)
    header = [first[c] for c in cells]
    is_header = F.lit(True)
    for c, h in zip(cells, header):
        is_header = is_header & F.col(c).eqNullSafe(F.lit(h))
    body = grid.filter(~is_header).select(*order, *[F.col(c).alias(h) for c, h in zip(cells, header)])
    return body, header


def upper_strings(df: DataFrame) -> DataFrame:
    """Upper-case every text column, leaving other types alone."""
    return df.select(
        *[F.upper(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
          for f in df.schema.fields]
    )


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value, many-to-one recoding; unmapped values and NULL pass through."""
    return df.replace(dict(mapping), subset=[col]) if mapping else df


def to_number(col: str, labels: Mapping[str, float], null_as: float | None = None) -> Column:
    """Labels become the given numbers, other text is cast to double; NULL becomes ``null_as``."""
    c = F.col(col)
    expr = F.when(c.isNull(), F.lit(null_as).cast("double"))
    for label, number in labels.items():
        expr = expr.when(c == label, F.lit(float(number)))
    return expr.otherwise(c.try_cast("double"))


def renumber(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Gap-free ids 1..N in ``order`` across the whole table (range-partitioned, no single task)."""
    return global_row_numbers(df, order, name)
