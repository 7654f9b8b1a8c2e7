"""Near-duplicate groups against a comparison of all pairs. The texts are made up."""

import random
import re

import pytest

from sparkfolio.llm.near_duplicates import near_duplicate_groups
from tests.llm.frames import documents


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def all_pairs(rows, size, percent):
    """(doc_id, n_shingles, component_id, kept) of every row, from all pairs of rows."""
    sets = [_shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        component = least.get(root(i)) if sets[i] else doc_id
        out.append((doc_id, len(sets[i]), component, doc_id == component))
    return sorted(out, key=str)


def _corpus(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(3, 90))
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
            base = copy if rng.random() < 0.3 else base
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_all_pairs(spark, size):
    rows = _corpus(size) + [
        (1, ""), (2, None), (3, " \n"), (900, "A b"), (901, "a B"), (902, "A b C"), (None, "a b"), (None, "only here"),
        (903, "Ä b c d e f"), (904, "ä b c d e f"), (5, "a repeated id"), (905, "long text " * 60_000),
        (906, "long text " * 50_000), (907, "wide word"), (908, "wide word"),
    ]
    found = near_duplicate_groups(documents(spark, rows), size, 80)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == all_pairs(rows, size, 80)


def test_a_large_group_with_a_shared_core_loses_no_link(spark):
    rng = random.Random(9)
    core = [f"c{i}" for i in range(120)]
    rows = []
    for i in range(300):
        text = list(core)
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(120)] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(text)))
    found = near_duplicate_groups(documents(spark, rows), 4, 80)
    assert sorted(map(tuple, found.collect()), key=str) == all_pairs(rows, 4, 80)


def test_no_documents(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
