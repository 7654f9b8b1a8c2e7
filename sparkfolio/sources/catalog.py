"""Catalog tables: a job database, typed tables, and stage-then-swap publishing.

Parquet catalog tables cannot drop, rename or retype a column in place and
cannot be overwritten while being read, so a changed table is written to a
staging name first and then swapped in by renaming.  The swap is two catalog
operations and is not atomic.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import fresh_folder


def job_database(spark: SparkSession, purpose: str) -> str:
    """Create a new database stored under the shared checkpoint folder and return its name."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    location = fresh_folder(spark, f"db-{purpose}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def save_table(df: DataFrame, qualified_name: str, mode: str = "errorifexists") -> None:
    """Store ``df`` as a managed Parquet table."""
    df.write.format("parquet").mode(mode).saveAsTable(qualified_name)


@contextmanager
def intermediate_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` stored for steps that read it several times; its files are dropped at the end of the block."""
    database = job_database(df.sparkSession, purpose)
    save_table(df, f"{database}.rows")
    try:
        yield df.sparkSession.table(f"{database}.rows")
    finally:
        df.sparkSession.sql(f"DROP DATABASE {database} CASCADE")


def create_typed_table(
    spark: SparkSession,
    qualified_name: str,
    ddl: str,
    key: list[str] | None = None,
    references: dict[str, str] | None = None,
) -> None:
    """``CREATE TABLE ... (ddl) USING parquet``: a typed, empty table.

    Parquet tables enforce no keys, so ``key`` and ``references`` (column to table) are
    declared as table properties, for the jobs that check rows before they insert them.
    """
    declared = {"primary_key": ",".join(key or [])} | {f"references.{c}": t for c, t in (references or {}).items()}
    properties = ", ".join(f"'{name}' = '{value}'" for name, value in declared.items() if value)
    suffix = f" TBLPROPERTIES ({properties})" if properties else ""
    spark.sql(f"CREATE TABLE {qualified_name} ({ddl}) USING parquet{suffix}")


def swap_in(spark: SparkSession, staged: str, published: str) -> None:
    """Replace ``published`` by ``staged``; the old table is set aside until the new one has its name."""
    aside = f"{published}_replaced_{uuid.uuid4().hex[:10]}"
    replaces = spark.catalog.tableExists(published)
    if replaces:
        spark.sql(f"ALTER TABLE {published} RENAME TO {aside}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {published}")
    if replaces:
        spark.sql(f"DROP TABLE {aside}")


def change_column(spark: SparkSession, table: str, column: str, new_name: str, new_type: str) -> DataFrame:
    """Rename and retype a column of a stored table; return the republished table.

    The table is written once, to a staging name, and swapped in only if the new type holds
    every value exactly. Otherwise the stored table stays as it is and an error says how
    many values would have changed.
    """
    stored = spark.table(table)
    new = F.col(column).try_cast(new_type)
    # A rounded decimal or a shortened number differs from the value read at full width.
    exact = F.coalesce(new.try_cast("decimal(38,18)") == F.col(column).try_cast("decimal(38,18)"), new.isNotNull())
    changed = Observation("changed values")
    checked = stored.observe(changed, F.count_if(F.col(column).isNotNull() & ~exact).alias("rows"))
    staged = f"{table}_staged"
    save_table(checked.select(*[new.alias(new_name) if c == column else F.col(c) for c in stored.columns]), staged, "overwrite")
    if changed.get["rows"]:
        spark.sql(f"DROP TABLE {staged}")
        raise ValueError(f"{changed.get['rows']} values of {table}.{column} don't fit {new_type}")
    swap_in(spark, staged, table)
    return spark.table(table)
