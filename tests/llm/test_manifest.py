"""Proofs against trees built in one piece. The rows are made up."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparkfolio.llm.manifest import fold, prove_records, record_digest


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root, and every leaf's neighbours from the bottom up."""
    below, neighbours = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in below[i]:
                    neighbours[leaf] += [nodes[j] for j in pair if j != i]
        below = [sum((below[i] for i in pair), []) for pair in pairs]
        nodes = [_hash("".join(nodes[i] for i in pair)) for pair in pairs]
    return nodes[0], neighbours


def _expected(rows):
    parts = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        parts.setdefault(row[1], []).append(row)
    trees = [_tree([row[2] for row in part]) for part in parts.values()]
    root, above = _tree([subroot for subroot, _ in trees])
    return sorted(
        ((*row, subroot, root, "".join(own + up))
         for part, (subroot, proofs), up in zip(parts.values(), trees, above) for row, own in zip(part, proofs)), key=str)


@pytest.mark.parametrize("block", [2, 4, 4096])
def test_proofs_equal_whole_trees(spark, block):
    rng = random.Random(block)
    rows = [(i, part, _hash(f"{part}{i}")) for part, n in [("en", 37), ("é", 1), (None, 16), ("", 2), ("de", 5)] for i in range(n)]
    rows += [(None, "en", _hash("no id")), (3, "en", rows[3][2]), (3, "en", _hash("same id"))]
    rng.shuffle(rows)
    changed = {rows[5][2], rows[20][2]}
    frame = spark.createDataFrame(rows, "doc_id long, lang string, digest string").withColumns(
        {"claimed": F.when(F.col("digest").isin(*changed), F.lit(_hash("changed"))).otherwise(F.col("digest")),
         "tree": F.lit("x"), "root": F.lit("y"), "block": F.lit(1), "size": F.lit(None)}
    )
    found = prove_records(frame, "lang", "doc_id", block).collect()
    assert sorted(
        ((r.doc_id, r.lang, r.digest, r.subroot, r.root, r.proof.translate(dict.fromkeys(map(ord, "LR-")))) for r in found),
        key=str,
    ) == _expected(rows)
    for r in found:
        assert fold(r.digest, r.proof) == r.root and r.folded_root == fold(r.claimed, r.proof)
        assert (r.folded_root == r.root) == (r.digest not in changed)


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(12, None, "é:"), (None, "", None)], "a long, b string, c string")
    assert [r[0] for r in row.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()] == [
        _hash("2:12-3:é:"), _hash("-0:-"),
    ]


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, lang string, digest string, claimed string")
    assert prove_records(nothing, "lang", "doc_id").collect() == []
