"""Repeated rows of wide tables, found without moving the rows that have no copy.

A shuffle of whole rows costs many times what the table takes on disk. Here only
hashes are shuffled first. They tell which rows may have a partner, and only these
rows are then moved and compared in full, so the results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter that is sent to every task: 8 MB at any number of rows.
_FILTER_BITS = 1 << 26


def split_by_hash(df: DataFrame, key: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be among ``hashes``, and those whose key is surely not.

    ``key`` is a 64-bit hash and ``hashes`` has one column of such. Each sets one bit of a filter
    of fixed size. The more hashes there are, the more other rows come with the first part.
    ``df`` is read for each part and must give the same rows every time.
    """

    def bit(of: Column) -> Column:
        return F.pmod(of, F.lit(_FILTER_BITS))

    bits = hashes.select(bit(F.col(hashes.columns[0])).alias("_bit"))
    pages = bits.groupBy(F.bitmap_bucket_number("_bit").alias("_page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits")
    )
    # Exploded, because a computed column makes the optimizer derive a condition for each
    # combination of columns that are renamed later.
    keyed = df.select("*", F.explode(F.array(key)).alias("_hash"))
    place = F.bitmap_bit_position(bit(F.col("_hash")))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    page = F.bitmap_bucket_number(bit(F.col("_hash")))
    found = keyed.join(F.broadcast(pages), page == F.col("_page"), "left")  # of fixed size
    return found.where(is_set).select(df.columns), found.where(~is_set).select(df.columns)


def split_repeated(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that may share their values of ``columns`` with another row, and rows that surely don't."""
    key = F.xxhash64(*columns)
    counts = df.select(key.alias("_hash")).groupBy("_hash").agg(F.count("*").alias("_rows"))
    return split_by_hash(df, key, counts.where("_rows > 1").select("_hash"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every different row once (NULLs compare equal), like ``distinct``."""
    repeated, single = split_repeated(df, df.columns)
    return repeated.distinct().union(single)
