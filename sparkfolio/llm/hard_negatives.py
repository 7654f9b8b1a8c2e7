"""Hard negatives for training embeddings: vectors of other labels that score almost as high as a true match.

Every anchor is compared with all rows, block by block. The anchors of a block hang in a
spanning tree that starts at the origin, where every score is 0. A score can change along
an edge by no more than the edge's length times the candidate's norm, so the scores at a
parent bound those of its children. Only candidates whose bounds reach into the range
that an anchor looks for are scored at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sparkfolio.llm.storage import open_filesystem, stored
from sparkfolio.session import fresh_folder

#: Anchors in one tree, rows held at a time, and rows scored at a time.
ANCHORS, ROWS, STEP = 512, 1 << 17, 1 << 13
#: Every component is multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256

_ANY = 1e300
_FOUND = "anchor_id long, target long, vec_id long, score long"


def _matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Whole-numbered vectors as rows of equal length; missing components are 0."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes)[at < width], at[at < width]] = values[at < width]
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The shortest tree that joins all vectors to the origin.

    Returns each vector's parent (-1: the origin), the length of the edge to it, and the
    order in which the vectors were joined, parents first.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    nearest, parent = squares.copy(), np.full(len(vectors), -1)
    edge, order, left = np.zeros(len(vectors)), [], np.ones(len(vectors), bool)
    for _ in range(len(vectors)):
        new = int(np.where(left, nearest, np.inf).argmin())
        left[new] = False
        edge[new] = np.sqrt(max(0.0, nearest[new]))
        order.append(new)
        distance = squares + squares[new] - 2 * (vectors @ vectors[new])
        closer = left & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], new
    return parent, edge, order


class AnchorTree:
    """Anchors that are scored against candidates together, as far as the bounds leave the outcome open."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        parent, self.edge, order = spanning_tree(vectors)
        self.families = [(p, np.flatnonzero(parent == p)) for p in [-1, *order]]
        self.scored = 0

    def scores_between(self, low: np.ndarray, high: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(anchor, row, score) of every score that lies between its anchor's ``low`` and ``high``."""
        norms = np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=float)).astype(rows.dtype)
        bounds = {-1: (np.zeros(len(rows), rows.dtype),) * 2}
        for parent, children in self.families:
            least, most = bounds.pop(parent)
            if not len(children):
                continue
            # Scores are whole numbers, so half a point covers all rounding of the bounds.
            reach = self.edge[children, None].astype(rows.dtype) * norms * 1.000001 + 0.5
            least, most = least - reach, most + reach
            open_rows = ((most >= low[children, None]) & (least <= high[children, None])).any(0).nonzero()[0]
            score = self.vectors[children].astype(rows.dtype) @ rows[open_rows].T
            least[:, open_rows] = most[:, open_rows] = score
            bounds |= {child: (least[i], most[i]) for i, child in enumerate(children)}
            self.scored += score.size
            child, row = ((score >= low[children, None]) & (score <= high[children, None])).nonzero()
            yield children[child], open_rows[row], score[child, row].astype(float)


def _best(owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The order of hits by owner, then falling score, then id."""
    return np.lexsort((ids, -score, owner))


def _first_in_ranges(
    anchor: np.ndarray, score: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """(target, hit) for the first ``count`` hits between each target's ``low`` and ``high``.

    Hits are sorted by anchor and falling score; ``owner`` is the anchor of each target.
    """
    # Complex numbers sort by their first part, then by the second.
    start = np.searchsorted(anchor - 1j * score, owner - 1j * high)
    target = np.repeat(np.arange(len(owner)), count)
    hit = (start[:, None] + np.arange(count)).ravel()
    target, hit = target[hit < len(anchor)], hit[hit < len(anchor)]
    fits = (anchor[hit] == owner[target]) & (score[hit] >= low[target])
    return target[fits], hit[fits]


def _nearest_in_ranges(anchors: pa.RecordBatch, chunk: pa.Table, same_label: bool, count: int) -> pa.RecordBatch:
    """For each anchor's targets, the first ``count`` rows of the chunk whose scores lie in the target's range."""
    rows = _matrix(chunk["vector"].combine_chunks())
    tree = AnchorTree(_matrix(anchors["vector"], rows.shape[1]))
    largest = max(np.abs(rows).max(initial=0), np.abs(tree.vectors).max(initial=0))
    if largest**2 * rows.shape[1] < 2**24:  # single precision holds every such sum exactly
        rows = rows.astype(np.float32)
    ids, labels = chunk["vec_id"].to_numpy(), chunk["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    owner = np.repeat(np.arange(len(anchors)), anchors["targets"].value_lengths().to_numpy())
    targets = anchors["targets"].flatten()
    low, high = targets.field("low").to_numpy(), targets.field("high").to_numpy()

    nothing = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    kept = nothing  # (target, row, score) of at most ``count`` hits for each target
    least = low.copy()  # rises to the last kept score once a target has enough hits
    for first in range(0, len(rows), STEP):
        lowest, highest = np.full(len(anchors), _ANY), np.full(len(anchors), -_ANY)
        np.minimum.at(lowest, owner, least)
        np.maximum.at(highest, owner, high)
        found = tree.scores_between(lowest, highest, rows[first : first + STEP])
        anchor, row, score = (np.concatenate(part) for part in zip(nothing, *found))
        row += first
        fits = ((labels[row] == anchor_labels[anchor]) == same_label) & (ids[row] != anchor_ids[anchor])
        order = np.flatnonzero(fits)
        order = order[_best(anchor[order], score[order], ids[row[order]])]
        target, hit = _first_in_ranges(anchor[order], score[order], owner, low, high, count)
        hit = order[hit]
        target, row, score = (np.concatenate(pair) for pair in zip(kept, (target, row[hit], score[hit])))
        order = _best(target, score, ids[row])
        place = np.arange(len(order)) - np.searchsorted(target[order], target[order])
        kept = tuple(part[order[place < count]] for part in (target, row, score))
        last = order[place == count - 1]
        least[target[last]] = score[last]
    target, row, score = kept
    return pa.record_batch(
        [anchor_ids[owner[target]], targets.field("target").take(target), ids[row], score.astype(np.int64)],
        names=["anchor_id", "target", "vec_id", "score"],
    )


def _in_chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int, block: int) -> DataFrame:
    """The first ``count`` rows for every anchor and target: (anchor_id, target, vec_id, score, rank).

    The anchors are written to the shared folder, and each task reads them block by
    block, so that neither the driver nor a task ever holds all of them.
    """
    folder = fresh_folder(rows.sparkSession, "anchors")
    anchors.write.parquet(folder)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_filesystem(folder)
        for chunk in _in_chunks(batches, ROWS):
            parts = ds.dataset(path, filesystem=files, format="parquet").to_batches(batch_size=block, use_threads=False)
            for some in _in_chunks(parts, block):
                yield _nearest_in_ranges(some.combine_chunks().to_batches()[0], chunk, same_label, count)

    found = rows.mapInArrow(compared, _FOUND)
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


@F.arrow_udf(LongType())
def _direction(vectors: pa.Array) -> pa.Array:
    """On which sides of 16 fixed planes a vector lies, so that similar vectors sort near each other."""
    rows = _matrix(vectors)
    sides = rows @ np.random.default_rng(0).standard_normal((16, rows.shape[1])).T > 0
    return pa.array(sides @ (1 << np.arange(16)))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, block: int = ANCHORS
) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``vectors`` has vec_id, label (whole numbers) and embedding. An anchor's positives are
    the ``positives`` other rows of its label that score highest; ties go to the smaller
    vec_id. The negatives are the first rows of other labels that score no more than the
    positive and at least ``percent`` percent of it. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null in vec_id, label or embedding, or with a component that is null or
    not finite, take no part. In a shorter vector the missing components are 0. Repeated
    rows each count as partners, but an anchor is never its own partner, and a repeated
    anchor counts once, with its smallest label and vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label")
    first = F.min(F.struct("label", "vector"))
    anchors = rows.where(is_anchor).select(*columns, F.col("embedding").alias("vector"))
    anchors = anchors.groupBy("vec_id").agg(first.alias("row")).select("vec_id", "row.*")
    anchors = stored(anchors.withColumn("direction", _direction("vector")), "anchor-vectors")
    files = 1 + anchors.count() // 100_000
    rows = rows.select(*columns, F.col("embedding").alias("vector"))

    def with_targets(found: DataFrame) -> DataFrame:
        return found.orderBy("direction", "vec_id").select("vec_id", "label", "vector", "targets").coalesce(files)

    anything = F.array(F.struct(F.lit(None).cast("long").alias("target"), F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    matches = _search(rows, with_targets(anchors.withColumn("targets", anything)), True, positives, block)
    matches = stored(matches.select("anchor_id", F.col("vec_id").alias("target"), "score"), "positives")
    ranges = F.collect_list(F.struct("target", (F.col("score") * percent / 100).alias("low"), F.col("score").cast("double").alias("high")))
    wanted = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranges.alias("targets"))  # at most ``positives`` each
    found = _search(rows, with_targets(anchors.join(wanted, "vec_id")), False, negatives, block)
    return found.join(matches.withColumnRenamed("score", "positive_score"), ["anchor_id", "target"]).select(
        "anchor_id", F.col("target").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
