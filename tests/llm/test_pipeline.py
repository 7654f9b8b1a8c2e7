"""The whole pipeline; the odd texts are made up for the test."""

import corpus_pipeline
from sparkfolio.llm.queries import benchmark_leaks
from tests.llm.frames import documents


def test_every_stage_keeps_its_promise(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    ids = [{r[0] for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf)
        if name != "encoding":
            assert out.columns == docs.columns and out.dtypes == docs.dtypes
        docs = corpus_pipeline.stored(out, name)
        ids.append({r[0] for r in docs.select("doc_id").collect()})
        assert ids[-1] <= ids[-2] and docs.count() == len(ids[-1])
    leaks = {r["doc_id"] for r in benchmark_leaks(spark, sf).collect()}
    assert leaks & ids[2] and ids[3] == ids[2] - leaks and ids[3] == ids[4] == ids[5]


def test_odd_documents_pass_through(spark, data_root):
    source = str(data_root / "odd")
    assert corpus_pipeline.run(spark, source).count() > 0
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, source)
        assert docs.count() == 0


def test_rows_without_an_id_or_with_the_same_one_are_judged_each_for_itself(spark, sf):
    leak = spark.read.parquet(f"{sf}/benchmark.parquet").first()["text"]
    one, two = (" ".join(f"{name}{i}" for i in range(30)) for name in "ab")
    rows = [(None, leak), (None, one), (None, one), (None, two), (7, leak), (7, two), (7, two), (3, two)]
    docs = documents(spark, rows)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in clean) == sorted((i or 0, t) for i, t in rows if t != leak)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, one), (3, two), (7, leak)])


def test_columns_of_any_name_pass_through(spark, sf):
    docs = spark.createDataFrame([(1, "some text to keep", 70), (2, "another text to keep", 71)], "doc_id long, text string, row_number long")
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.mask_personal_data):
        assert sorted(map(tuple, stage(spark, docs, sf).collect())) == sorted(map(tuple, docs.collect()))
