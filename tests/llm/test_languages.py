"""The texts below are made up for the tests."""

import random

import numpy as np
import pytest

from sparkfolio.llm.languages import codewords, language, train_languages
from sparkfolio.llm.queries import document_languages

WORDS = {
    "en": "the of and house with which there thing would should through brown night".split(),
    "de": "der und nicht haus mit welche durch schön über straße müde zwischen nacht".split(),
    "fi": "ja on ei talo kanssa mikä yö kaunis välillä joka päivä metsä järvi".split(),
}


def _documents(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return frame.selectExpr("*", "'x' as score", "1 as bucket", "'y' as place")


def _texts(per_language, length=30):
    rng = random.Random(4)
    return [(100 * at + i, name, " ".join(rng.choices(words, k=length)))
            for at, (name, words) in enumerate(WORDS.items()) for i in range(per_language)]


@pytest.mark.parametrize("languages", [2, 3, 5, 6, 40])
def test_codewords_lie_apart(languages):
    code = codewords(languages)
    apart = (code[:, None] != code[None]).sum(2) + 1000 * np.eye(languages, dtype=int)
    assert apart.min() >= max(1, code.shape[1] // 4)
    assert np.all(np.abs(code.sum(0)) < languages)


def test_held_out_documents(spark, data_root):
    source = str(data_root / "sf0.1")
    truth = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, source).where("held_out").join(truth, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.995 and found["score"].between(0, 1).all()


def test_odd_rows_and_ambiguous_texts(spark):
    model = train_languages(_documents(spark, [*_texts(40), (None, "en", "the"), (7, None, "und"), (8, "de", None)]))
    half = " ".join(WORDS["en"][:8] + WORDS["de"][:8])
    rows = [(1, None, None), (2, None, ""), (3, None, "12 -- 34\n"), (None, None, "THE NIGHT WOULD"), (5, None, half),
            (6, None, "joka päivä järvi " * 100_000), (6, None, "metsä"), (9, None, "\U0001d538")]
    docs = _documents(spark, rows)
    found = [r[0] for r in docs.select(language(model)).collect()]
    assert [f.lang for f in found[:4]] == ["und", "und", "und", "en"]
    assert [f.score for f in found[:3]] == [0, 0, 0] and not any(f.ambiguous for f in found[:3])
    assert [f.lang for f in found[5:7]] == ["fi", "fi"] and found[7].lang != "und"
    assert found[4].score < found[5].score and found[5].score > 0.99


def test_few_languages(spark):
    nothing = train_languages(_documents(spark, []))
    one = train_languages(_documents(spark, _texts(3)[:3]))
    docs = _documents(spark, [(1, None, "some text"), (2, None, "1 2")])
    assert [r[0].lang for r in docs.select(language(nothing)).collect()] == ["und", "und"]
    assert [tuple(r[0]) for r in docs.select(language(one)).collect()] == [("en", 1, False), ("und", 0, False)]
    assert _documents(spark, []).select(language(one)).collect() == []
