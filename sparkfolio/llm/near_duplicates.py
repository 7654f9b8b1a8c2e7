"""Near-duplicate groups from similarity sketches, banding and exact comparison.

Every text is a set of word shingles. Its sketch has one value per bin: in each
round every shingle is thrown into one hashed bin with a value that is larger
than all values of earlier rounds, and a bin keeps its least value. After as
many rounds as there are bins, one more round per bin puts all shingles into
that bin, so no bin stays empty however small the set is. Sets agree in a bin
with a probability equal to their Jaccard similarity, and the bins of one
sketch are spread evenly enough for concentration bounds to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.components import connected_components
from sparkfolio.llm.storage import stored
from sparkfolio.llm.text_arrays import code_points, groups, mix, powers, space_separated, span_hashes

#: A pair with a similarity of 0.8 shares none of 25 bands of 5 bins once in 20,000 times.
BANDS, BAND_BINS = 25, 5
#: Texts are compared in blocks of about so many shingles, or so many texts if they are short.
_BLOCK_SHINGLES, _BLOCK_TEXTS = 30_000, 200
#: Bits of the filter that keeps most texts without a partner out of the shuffle: 8 MB at any number of texts.
_FILTER_BITS = 1 << 26

_NODE = "struct<no_id:boolean,doc_id:bigint,text_key:bigint>"


def sketch(shingles: np.ndarray, owner: np.ndarray, sets: int, bins: int) -> np.ndarray:
    """Sketches of many sets at once: ``shingles[i]`` belongs to set ``owner[i]``."""
    empty = np.uint64(2**64 - 1)
    out = np.full((sets, bins), empty)
    flat = out.reshape(-1)
    low = np.uint64(0xFFFFFFFF)
    for turn in range(2 * bins):
        hashed = mix(shingles + np.uint64((turn + 1) * 0x632BE59BD9B4E019 % 2**64))
        value = (hashed & low) | np.uint64(turn << 32)
        if turn < bins:
            place = ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - bins
        np.minimum.at(flat, owner * bins + place, value)
        open_sets = (out == empty).any(axis=1)
        left = open_sets[owner]
        if not left.any():
            break
        if not left.all():
            shingles, owner = shingles[left], owner[left]
    return out


def _shingles(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, the text of each, and two hashes of each text's whole word sequence."""
    points, ends = code_points(texts)
    points[(points >= 65) & (points <= 90)] += 32
    starts, stops = space_separated(points)
    hashes = span_hashes(points, starts, stops)
    bounds = np.r_[0, np.searchsorted(starts, ends)]
    counts = np.diff(bounds)
    factors = powers(max(2, int(counts.max(initial=0)) + 1))
    others = mix(factors + np.uint64(1))
    keys = np.zeros((2, len(texts)), np.uint64)
    for i in np.flatnonzero(counts):
        own = hashes[bounds[i] : bounds[i + 1]]
        keys[0, i] = (own * factors[: len(own)]).sum() + np.uint64(len(own))
        keys[1, i] = (own * others[: len(own)]).sum()
    padded = np.r_[hashes, np.zeros(words, np.uint64)]
    joined = sum(padded[k : k + len(hashes)] * np.uint64(2 * k + 3) ** np.uint64(19) for k in range(words))
    owner = np.repeat(np.arange(len(texts)), counts)
    whole = np.arange(len(hashes)) + words <= bounds[1:][owner]
    short = np.flatnonzero((counts > 0) & (counts < words))
    joined[bounds[short]] = keys[1, short]
    whole[bounds[short]] = True
    return mix(joined[whole]), owner[whole], *mix(keys)


def _sketches(words: int, bands: int, band_bins: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("key_1", pa.int64()), ("key_2", pa.int64()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in groups(texts):
                shingles, owner, key_1, key_2 = _shingles(texts[part], words)
                size = part.stop - part.start
                own = np.searchsorted(owner, np.arange(size + 1))
                distinct = [len(np.unique(shingles[a:b])) for a, b in zip(own, own[1:])]
                bins = sketch(shingles, owner, size, bands * band_bins).reshape(size, bands, band_bins)
                banded = mix((bins * powers(band_bins)).sum(axis=2)).astype(np.int64)
                some = np.diff(own) > 0
                offsets = np.r_[0, np.cumsum(np.where(some, bands, 0))].astype(np.int32)
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(part.start, size).cast(pa.int64()),
                        pa.array(key_1.astype(np.int64)),
                        pa.array(key_2.astype(np.int64)),
                        pa.array(distinct, pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(banded[some].reshape(-1))),
                    ],
                    schema=schema,
                )

    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in groups(texts):
                shingles, owner, key_1, _ = _shingles(texts[part], words)
                size = part.stop - part.start
                own = np.searchsorted(owner, np.arange(size + 1))
                sets = [np.unique(shingles[a:b]).astype(np.int64) for a, b in zip(own, own[1:])]
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(part.start, size).cast(pa.int64()),
                        pa.array(key_1.astype(np.int64)),
                        pa.array(sets, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_key", "shingles"],
                )

    return run


def _text_node(doc_id: str = "doc_id", key: str = "key_1") -> F.Column:
    """Names one distinct text: its smallest document, and a hash in case that id is used twice."""
    return F.struct(
        F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"), F.col(key).alias("text_key")
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(left, "a").join(right, "b")
    sizes = F.size("set_a") + F.size("set_b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (sizes - shared)).select("a", "b")


def _shared_buckets(banded: DataFrame) -> DataFrame:
    """The rows of buckets that hold several texts; of buckets that hold the same texts, one is enough."""
    one, two = F.bit_xor(F.xxhash64("node")), F.bit_xor(F.xxhash64(F.lit(1), "node"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("size"), one.alias("one"), two.alias("two"))
    kept = buckets.where("size > 1").groupBy("size", "one", "two").agg(F.min("bucket").alias("bucket"))
    return banded.join(kept.select("bucket", "size"), "bucket")


def _probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids``, and some others.

    Every id sets one bit of a filter of fixed size, which is therefore safe to
    broadcast. The more ids there are, the more other rows pass; none is ever lost.
    """

    def bit(of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(_FILTER_BITS))

    pages = ids.select(bit("doc_id").alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("page"))
    pages = pages.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    place = F.bitmap_bit_position(bit("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(pages), F.bitmap_bucket_number(bit("doc_id")) == F.col("page"))
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(docs.columns)


def _block_links(percent: int):
    """Compare all texts of two blocks at once; of the links to one component, each text reports the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for row in range(len(batch)):
                # One pair of blocks at a time, so that memory doesn't grow with the batch.
                sides = [batch[side][row].values.flatten() for side in ("texts", "others")]
                sizes = [pc.list_value_length(shingles).to_numpy() for _, _, shingles in sides]
                flat = [shingles.flatten().to_numpy() for _, _, shingles in sides]
                both = np.intersect1d(*map(np.unique, flat))
                if not len(both):
                    continue
                tables = []
                for size, values in zip(sizes, flat):
                    at = np.minimum(np.searchsorted(both, values), len(both) - 1)
                    known = both[at] == values
                    table = np.zeros((len(size), len(both)), np.float32)
                    table[np.repeat(np.arange(len(size)), size)[known], at[known]] = 1
                    tables.append(table)
                shared = (tables[0] @ tables[1].T).astype(np.int64)
                union = np.add.outer(*sizes) - shared
                (nodes, components, _), (other_nodes, other_components, _) = sides
                seen = set()
                for i, j in np.argwhere(100 * shared >= percent * union).tolist():
                    component, other = components[i].as_py(), other_components[j].as_py()
                    key = i, tuple(other.values())
                    if component != other and key not in seen:
                        seen.add(key)
                        links.append({"a": nodes[i].as_py(), "b": other_nodes[j].as_py()})
            node = pa.struct([("no_id", pa.bool_()), ("doc_id", pa.int64()), ("text_key", pa.int64())])
            yield pa.RecordBatch.from_pylist(links, pa.schema([("a", node), ("b", node)]))

    return run


def _linked_texts(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all texts that are linked with another one.

    ``members`` has the texts of every bucket that holds several, with their number of
    shingles and the bucket's size. First each bucket's hub is compared with the others:
    the text that shares most buckets with most texts, so the centre of a large group
    links nearly all of it at once. In buckets that still hold several components, the
    texts outside the hub's component are then compared with all others, in blocks of
    bounded size. So no link between components is lost, and pairs within a component
    are never formed.
    """
    fame = members.groupBy("node").agg(F.sum("size").alias("fame"))
    hubs = members.join(fame, "node").groupBy("bucket").agg(F.max(F.struct("fame", "node", "n_shingles")).alias("hub"))
    hubs = hubs.select("bucket", F.col("hub.node").alias("hub"), F.col("hub.n_shingles").alias("hub_shingles"))
    members = stored(members.join(hubs, "bucket").where("node <> hub"), "members-and-hubs")
    fewer, more = F.least("n_shingles", "hub_shingles"), F.greatest("n_shingles", "hub_shingles")
    pairs = members.where(100 * fewer >= percent * more)
    pairs = pairs.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    links = stored(_similar(pairs, sets, percent), "links")
    linked = stored(connected_components(links), "components")

    hub_component = linked.select(F.col("node").alias("hub"), F.col("component").alias("main"))
    current = members.join(linked, "node", "left").join(hub_component, "hub", "left").select(
        "bucket",
        "node",
        "n_shingles",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("component", "node") != F.coalesce("main", "hub")).alias("outside"),
    )
    several = current.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    current = stored(current.join(several.where("low <> high").select("bucket"), "bucket"), "open-buckets")
    blocks = current.groupBy("bucket", "outside").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / _BLOCK_SHINGLES, F.count("*") / _BLOCK_TEXTS)).alias("blocks")
    )
    blocks = (
        current.join(blocks, ["bucket", "outside"])
        .join(sets, "node")
        .groupBy("bucket", "outside", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("node", "component", "shingles")).alias("texts"))
    )
    outside = blocks.where("outside").select("bucket", "texts")
    others = blocks.select("bucket", F.col("texts").alias("others"))
    more = outside.join(others, "bucket").select("texts", "others")
    more = stored(more.mapInArrow(_block_links(percent), f"a {_NODE}, b {_NODE}"), "more-links")
    return linked if more.isEmpty() else stored(connected_components(links.union(more)), "components")


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS, band_bins: int = BAND_BINS
) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Words are runs without ASCII white space, with A-Z in lower case. A text with
    fewer than ``words`` words is one shingle. Returns doc_id, n_shingles (distinct
    shingles), component_id (the smallest doc_id reached over links, its own
    included) and kept (doc_id = component_id), one row per row of ``docs``.

    Equal texts are one node from the start, so copies cost one row each. A null or
    blank text has no shingles and is linked with nothing. Rows that share a doc_id
    keep their own texts and results. Rows without a doc_id take the component of
    their text; it is null, and they are kept, if no member has an id. Other columns
    of ``docs`` are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(
        docs.mapInArrow(
            _sketches(words, bands, band_bins),
            "doc_id bigint, key_1 bigint, key_2 bigint, n_shingles bigint, bands array<bigint>",
        ),
        "sketches",
    )
    filled = rows.where("n_shingles > 0")
    texts = stored(
        filled.groupBy("key_1", "key_2").agg(
            F.min(_text_node()).alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
        ),
        "texts",
    )
    banded = texts.select("node", "n_shingles", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "node", "n_shingles"
    )
    members = stored(_shared_buckets(banded), "members")
    wanted = stored(members.select("node").distinct(), "candidates")
    ids = wanted.select(F.col("node.doc_id").alias("doc_id")).distinct()
    # An inner join, since Spark would carry out a semi-join before the filter.
    found = _probably_in(docs.where("doc_id is not null"), ids).join(ids, "doc_id").select(docs.columns)
    nameless = docs.where("doc_id is null")
    sets = found.union(nameless).mapInArrow(
        _shingle_sets(words), "doc_id bigint, text_key bigint, shingles array<bigint>"
    )
    sets = sets.select(_text_node(key="text_key").alias("node"), "shingles")
    sets = stored(sets.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")
    linked = _linked_texts(members, sets, percent)
    named = texts.join(linked, "node", "left").select(
        "key_1", "key_2", F.coalesce("component", "node")["doc_id"].alias("component_id")
    )
    return rows.join(named, ["key_1", "key_2"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
