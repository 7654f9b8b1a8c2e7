"""Bounded training samples of a document table, and the fold that models never learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_held_out_fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the documents whose labels are kept for testing; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def bounded_sample(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """The documents of at most ``rows`` of the ``ids``, picked by a hash of the id.

    Only ids are ranked, so no text travels before the choice is made, and the
    chosen ids are few enough to broadcast.
    """
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")
