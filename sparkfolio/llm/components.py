"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.storage import stored


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only the larger or only the smaller ones) to the least of them all."""
    both = edges if not larger else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    linked = both.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as (node, component).

    ``edges`` has columns a and b of one orderable type; edges from a node to
    itself are allowed and direction doesn't matter. Each round first links the
    larger neighbours of every node to its least neighbour, then the smaller
    ones, until all nodes point at the least node of their component. The
    number of rounds grows with the logarithm of the longest path. An empty
    table gives an empty table.
    """
    loops = edges.where("a = b").select("a", "b").distinct()
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        edges = stored(_hooked(_hooked(edges, larger=True), larger=False), "edges")
    roots = edges.select("b").union(loops.select("b")).distinct()
    return (
        edges.union(roots.select("b", "b"))
        .groupBy(F.col("a").alias("node"))
        .agg(F.min("b").alias("component"))
    )
