import random

from sparkfolio.llm.decontamination import benchmark_matches
from tests.llm.frames import documents


def test_items_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    common = [f"c{i}" for i in range(60)]
    rare = [f"r{i}" for i in range(3000)]

    def prose(size):
        return " ".join(rng.choice(common if rng.random() < 0.6 else rare) for _ in range(size))

    items = [(i, f"{prose(rng.randint(6, 80))}. {prose(rng.randint(1, 9))}.") for i in range(60)] + [(60, prose(400))]
    rows, expected = [(1000 + i, prose(rng.randint(1, 900))) for i in range(60)], set()
    for item_id, text in items:
        loud = text.upper().replace(" ", " -- ") if item_id % 2 else text
        rows.append((item_id, f"{prose(rng.randint(0, 300))} {loud} {prose(rng.randint(0, 300))}"))
        expected.add((item_id, item_id))
    words = items[10][1].split()
    rows.append((500, " ".join(words[: len(words) // 2])))
    rows += [(None, items[0][1]), (600, None), (601, ""), (602, items[1][1]), (602, items[1][1]), (603, "c1 " * 300_000)]
    expected |= {(None, 0), (602, 1)}
    table = spark.createDataFrame([*items, (None, "x y"), (61, None), (62, "?!"), (0, "~" + items[0][1])], "item_id long, text string")
    found = benchmark_matches(documents(spark, rows), table.selectExpr("*", "1 as doc_id", "2 as word")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert len(found) == len(expected) + 1 and all(0.5 <= r["score"] <= 1 for r in found)


def test_without_items_or_documents(spark):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert benchmark_matches(documents(spark, []), items).count() == 0
    assert benchmark_matches(documents(spark, [(1, "one two")]), items.limit(0)).count() == 0


def test_short_answers_are_found_apart_from_their_question(spark):
    question = "Which river runs through the old town of the northern valley?"
    items = spark.createDataFrame([(1, f"{question} The Arle.")], "item_id long, text string")
    rows = [
        (1, f"{question} Answer: the Arle."),
        (2, f"{question} (a) the Bourne (b) the Cole (c) the Arle"),
        (3, f"{question} Nobody knows."),
        (4, f"{question} " + "word " * 60 + "the Arle"),
        (5, "They walked along the Arle."),
    ]
    found = benchmark_matches(documents(spark, rows), items).collect()
    assert sorted((r["doc_id"], r["answer_overlap"]) for r in found) == [(1, 1.0), (2, 1.0)]


def test_long_items_are_judged_as_a_whole(spark):
    passage = " ".join(f"p{i}" for i in range(150))
    items = spark.createDataFrame([(1, f"{passage}? The answer is seven green boats.")], "item_id long, text string")
    rows = [
        (1, f"{passage}? The answer is seven green boats."),
        (2, passage),
        (3, " ".join(passage.split()[:60])),
        (4, f"{passage}? So they say: the answer is seven green boats."),
    ]
    found = benchmark_matches(documents(spark, rows), items).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 4]


def test_items_that_share_an_id_or_have_none(spark):
    texts = [" ".join(f"{name}{i}" for i in range(12)) for name in "abcd"]
    items = spark.createDataFrame([*zip([0, 0, None, None], texts), (0, texts[0] + "!")], "item_id long, text string")
    found = benchmark_matches(documents(spark, [*enumerate(texts)]), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 0), (2, None), (3, None)} and len(found) == 4
