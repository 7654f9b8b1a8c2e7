"""Global row numbers and ranks without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned on the sort keys, ranked within each
partition, and shifted by what all earlier partitions hold.  A hash of the
whole row is added to the range key, so rows tied on the sort keys (a hot
value holding a large share of the table) are spread over several
partitions instead of one; ranks of a tie group that crosses a partition
boundary are repaired from the first and last row of each partition.  Those
edge rows and the offset table have at most two rows per partition, so they
are bounded by the partition count, not by the data.  The ranked rows are
checkpointed to the shared checkpoint folder so that the partition tags
cannot change between the offset pass and the final pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from sparkfolio.session import checkpoint_dir

def _row_hash(df: DataFrame) -> Column:
    """A hash of every hashable column, used to break ties between rows."""
    cols = [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    return F.xxhash64(*cols) if cols else F.lit(0)


def global_ranks(df: DataFrame, order: list[Column], num_partitions: int | None = None, **outputs: str) -> DataFrame:
    """Add whole-table ranking columns.

    ``outputs`` maps a new column name to ``"row_number"``, ``"rank"`` or
    ``"dense_rank"``, for example ``global_ranks(df, [F.col("d").asc()], row_id="row_number")``.
    Row numbers among tied rows follow the row hash, an arbitrary but
    repeatable order.  Only exact copies of a whole row always share a
    partition, so a very large group of copies should be deduplicated first.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tie = "_tie"
    by_range = [*order, F.col(tie).asc()]
    hashed = df.withColumn(tie, _row_hash(df))
    parts = (
        hashed.repartitionByRange(num_partitions, *by_range) if num_partitions else hashed.repartitionByRange(*by_range)
    )
    tagged = parts.withColumn("_pid", F.spark_partition_id())
    w_rows = Window.partitionBy("_pid").orderBy(*by_range)
    w_keys = Window.partitionBy("_pid").orderBy(*order)
    local = tagged.withColumns(
        {
            "_rn": F.row_number().over(w_rows),
            "_rk": F.rank().over(w_keys),
            "_dr": F.dense_rank().over(w_keys),
            "_last": F.lead(F.lit(1)).over(w_rows).isNull(),
        }
    ).checkpoint(eager=True)

    # First and last row of every partition; equal sort keys get equal edge ranks.
    edges = local.filter((F.col("_rn") == 1) | F.col("_last")).withColumn(
        "_edge", F.dense_rank().over(Window.orderBy(*order))
    )
    per_part = edges.groupBy("_pid").agg(
        F.max("_rn").alias("_rows"),
        F.max("_dr").alias("_keys"),
        F.max_by("_rk", "_rn").alias("_last_rank"),
        F.min_by("_edge", "_rn").alias("_first_edge"),
        F.max_by("_edge", "_rn").alias("_last_edge"),
    )
    seq = Window.orderBy("_pid")
    before = seq.rowsBetween(Window.unboundedPreceding, -1)
    upto = seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A partition continues the previous one when its first key equals the previous last key.
    cont = per_part.withColumns(
        {
            "_cont": F.coalesce(F.col("_first_edge") == F.lag("_last_edge").over(seq), F.lit(False)),
            "_row_off": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
        }
    )
    whole_tie = F.col("_cont") & (F.col("_first_edge") == F.col("_last_edge"))
    chained = cont.withColumns(
        {
            # Distinct keys up to and including this partition.
            "_keys_upto": F.sum(F.col("_keys") - F.col("_cont").cast("long")).over(upto),
            # Global rank of this partition's last key group: set where that group starts.
            "_last_group_rank": F.last(
                F.when(~whole_tie, F.col("_row_off") + F.col("_last_rank")), ignorenulls=True
            ).over(upto),
        }
    )
    offsets = chained.select(
        "_pid",
        "_cont",
        "_row_off",
        (F.col("_keys_upto") - F.col("_keys")).alias("_key_off"),
        F.lag("_last_group_rank").over(seq).alias("_first_group_rank"),
    )
    joined = local.join(F.broadcast(offsets), "_pid")  # one row per partition
    in_first_group = F.col("_cont") & (F.col("_dr") == 1)
    values = {
        "row_number": F.col("_rn") + F.col("_row_off"),
        "rank": F.when(in_first_group, F.col("_first_group_rank")).otherwise(F.col("_rk") + F.col("_row_off")),
        "dense_rank": F.col("_dr") + F.col("_key_off"),
    }
    shifted = {name: values[kind].cast("bigint") for name, kind in outputs.items()}
    helpers = [tie, "_pid", "_rn", "_rk", "_dr", "_last", "_cont", "_row_off", "_key_off", "_first_group_rank"]
    return joined.withColumns(shifted).drop(*helpers)


def global_row_numbers(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add gap-free numbers 1..N in ``order`` with a single shuffle; tied rows follow a hash of the row.

    The rows are sorted within range partitions, where Spark's increasing ids already
    hold each row's partition and position. Only one row count per partition is missing.
    """
    checkpoint_dir(df.sparkSession)
    by_range = [*order, F.col("_tie").asc()]
    parts = df.withColumn("_tie", _row_hash(df)).repartitionByRange(*by_range).sortWithinPartitions(*by_range)
    local = parts.drop("_tie").withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_at", 33)  # the lower 33 bits are the position
    sizes = local.groupBy(part.alias("_pid")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    joined = local.withColumn("_pid", part).join(F.broadcast(offsets), "_pid")  # one row per partition
    number = F.col("_at") - F.shiftleft(F.col("_pid"), 33) + F.col("_before") + 1
    return joined.withColumn(name, number).drop("_pid", "_at", "_before")


def global_running_sum(df: DataFrame, order: list[Column], value: str, name: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Add the running sum of ``value`` in ``order`` across the whole table.

    Same scheme as :func:`global_ranks`: range partitions, a running sum
    inside each, and the totals of earlier partitions added on.  Rows tied
    on the order keys are peers and share one running total.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = (
        df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    )
    tagged = parts.withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn(name, F.sum(value).over(w)).checkpoint(eager=True)
    totals = local.groupBy("_pid").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_off"))
    joined = local.join(F.broadcast(offsets), "_pid")  # one row per partition
    return joined.withColumn(name, F.col(name) + F.col("_off")).drop("_pid", "_off")
