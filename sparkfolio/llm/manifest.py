"""A Merkle tree over a dataset: one digest stands for all rows, and every row can prove that it belongs.

Each row's digest is a leaf. The leaves of one part (such as a language) form a tree in
which every two neighbours become one node, and the parts' roots form a tree of the same
kind above them. A row's proof is the list of neighbours on its way to the root.

The trees are cut into blocks of neighbouring nodes. Every block is first reduced to its
top node, the tops to theirs, and so on, until one node per tree is left. Then, from the
top down, each block's nodes meet the proof of their own top in one cogrouped step that
rebuilds the block and extends the proof to its nodes. No task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.storage import stored
from sparkfolio.operators.ordering import global_row_numbers

#: Nodes in a block; a power of two, so that blocks end where subtrees do.
BLOCK_NODES = 1 << 12
#: Up to so many parts, their sizes are broadcast to the rows; beyond it they are joined by shuffle.
_FEW_PARTS = 100_000


def record_digest(*values: Column) -> Column:
    """The SHA-256 of a row: each value's UTF-8 length, a colon and the value; a single ``-`` for a null."""
    parts = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*(F.coalesce(part, F.lit("-")) for part in parts)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], tree_size: int, block: int) -> list[list[str]]:
    """The nodes of a block and of every level above them, up to the block's top node.

    A last node without a neighbour is hashed alone for as long as its tree has other nodes.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or tree_size > block and 1 << len(levels) <= block:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _proofs(levels: list[list[str]], above: str) -> list[str]:
    """The proof of every node at the lowest level, given that of the top one.

    A proof has a mark for each level: ``L`` or ``R`` and the digest of the neighbour on
    that side, or ``-`` where there is none.
    """
    proofs = [above]
    for level in reversed(levels[:-1]):
        sides = ["R" + level[i + 1] if i + 1 < len(level) else "-" for i in range(0, len(level), 2)]
        proofs = [("L" + level[i - 1] if i % 2 else sides[i // 2]) + proofs[i // 2] for i in range(len(level))]
    return proofs


def fold(leaf: str, proof: str) -> str:
    """The root that follows from a leaf and its proof."""
    at = 0
    while at < len(proof):
        side, other = proof[at], proof[at + 1 : at + 65]
        if side == "-":
            leaf, at = _digest(leaf), at + 1
        else:
            leaf, at = _digest(other + leaf if side == "L" else leaf + other), at + 65
    return leaf


def _blocks(nodes: DataFrame, block: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / block))


def _tops(nodes: DataFrame, block: int) -> DataFrame:
    """The top node of every block, as a node of the next round."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        digest = _levels(rows.sort_values("place")["digest"].tolist(), size, block)[-1][0]
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": rows["block"].iloc[0], "size": -(-size // block),
                             "digest": digest})

    return _blocks(nodes, block).groupBy("tree", "block").applyInPandas(
        top, "tree string, place long, size long, digest string"
    )


def _with_proofs(nodes: DataFrame, tops: DataFrame, block: int) -> DataFrame:
    """``nodes`` with their proofs, from those of the blocks' tops; a ``claimed`` leaf is folded up to its root."""
    folds = "claimed" in nodes.columns

    def joined(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place").drop(columns="block")
        levels = _levels(rows["digest"].tolist(), int(rows["size"].iloc[0]), block)
        rows = rows.assign(subroot=top["subroot"].iloc[0], root=top["root"].iloc[0],
                           proof=_proofs(levels, top["proof"].iloc[0]))
        return rows.assign(folded_root=list(map(fold, rows["claimed"], rows["proof"]))) if folds else rows

    schema = nodes.schema.add("subroot", "string").add("root", "string").add("proof", "string")
    above = tops.select("tree", F.col("place").alias("block"), "subroot", "root", "proof")
    return (
        _blocks(nodes, block).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
        .applyInPandas(joined, schema.add("folded_root", "string") if folds else schema)
    )


def _prove(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame], block: int) -> DataFrame:
    """``nodes`` with proofs; ``crown`` gives the one node left of each tree its subroot, root and proof."""
    rounds = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1 or len(rounds) == 1:
        rounds.append(stored(_tops(rounds[-1], block), "tree-tops"))
        size = -(-size // block)
    found = crown(rounds.pop())
    for level in reversed(rounds):
        found = _with_proofs(level, found, block)
    return found


def prove_records(records: DataFrame, part: str, order: str, block: int = BLOCK_NODES) -> DataFrame:
    """Every row's proof, and the root that its claimed digest leads to.

    ``records`` has the columns ``part`` and ``order``, ``digest`` (the row as it was) and
    ``claimed`` (the row as it is now). The result adds ``subroot`` (of the part's tree),
    ``root``, ``proof`` and ``folded_root``, which equals ``root`` only if the row is unchanged.

    Rows are leaves in ascending ``order``, nulls first; equal keys, also in repeated rows,
    follow their digests. Parts are sorted by their UTF-8 bytes, and null is the first part.
    A table without rows has no proofs.
    """
    # A text that sorts like the part, with null first.
    tree = F.when(F.col(part).isNull(), "").otherwise(F.concat(F.lit("="), F.col(part).cast("string")))
    rows = stored(records.select(tree.alias("tree"), part, order, "digest", "claimed"), "row-digests")
    rows = global_row_numbers(rows, [F.col("tree"), F.col(order).asc_nulls_first(), F.col("digest")], "row")
    trees = stored(rows.groupBy("tree").agg(F.min("row").alias("first"), F.count("*").alias("size")), "trees")
    few = trees.limit(_FEW_PARTS + 1).count() <= _FEW_PARTS
    leaves = rows.join(F.broadcast(trees) if few else trees, "tree").withColumn("place", F.col("row") - F.col("first"))

    def forest(subroots: DataFrame) -> DataFrame:
        """The parts' roots with their proofs in the tree above them."""
        numbered = global_row_numbers(subroots.select(F.col("tree").alias("part"), "digest"), [F.col("part")], "row")
        nodes = numbered.select(F.lit("all").alias("tree"), (F.col("row") - 1).alias("place"), "part", "digest",
                                F.lit(subroots.count()).cast("long").alias("size"))
        root = {"subroot": F.col("digest"), "root": F.col("digest"), "proof": F.lit("")}
        proved = _prove(nodes, lambda top: top.withColumns(root), block)
        return stored(proved.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"),
                                 F.col("digest").alias("subroot"), "root", "proof"), "part-proofs")

    return _prove(leaves.drop("row", "first"), forest, block).drop("tree", "place", "size")
