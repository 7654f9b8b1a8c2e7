"""Encoders against the tokenizers library on whole texts. The texts are made up."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkfolio.llm import lexicon, subwords
from sparkfolio.llm.lexicon import compile_lexicon, decoded_text, encoded_text, look_up, save_lexicon
from sparkfolio.llm.queries import token_id_files, word_tokens
from sparkfolio.llm.subwords import PieceEncoder, RunningText, blank_led_pieces, load_tokenizer, one_by_one
from sparkfolio.llm.text_arrays import code_points, space_separated
from sparkfolio.llm.token_files import read_token_files, token_set, write_token_files
from tests.llm.frames import documents

WORD, BYTE = (f"{os.environ['TOKENIZER_DIR']}/{name}.json" for name in ("word_bpe_49k", "byte_bpe_50k"))
SIGNS = "aB1'. \n\t\r\x1c\x85\xa0　​́éİςΣ-s\x00" + "    \n\nxyz't "


@pytest.mark.parametrize("path, pieces", [(WORD, space_separated), (BYTE, blank_led_pieces)])
def test_pieces_give_the_ids_of_whole_texts(path, pieces):
    rng = random.Random(4)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 30))) for _ in range(20_000)]
    texts += ["", " ", "<|endoftext|>a <|endoftext|> b<|startoftext|>", "x" * 50_000, "ab " * 50_000]
    tokenizer = load_tokenizer(path)
    ids, ends = PieceEncoder(tokenizer, pieces).encode(texts)
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [e.ids for e in expected]


def test_transducer_knows_its_words_and_no_others():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abcdé", k=rng.randint(1, 7))) for _ in range(2000)})
    ids = [[i] * (i % 4) for i in range(len(words))]
    lexicon = compile_lexicon(words, ids)
    assert len(lexicon["final"]) < len(words)
    points, _ = code_points([*words, "x", "abcdeabcdeabcde"])
    found, ends, got = look_up(lexicon, points, *space_separated(points))
    assert found.tolist() == list(range(len(words)))
    assert [x.tolist() for x in np.split(got, ends[:-1])] == ids
    assert [len(x) for x in look_up(compile_lexicon([], []), points, *space_separated(points))] == [0, 0, 0]


def test_round_trip_of_odd_rows(spark):
    texts = ["Hello hello, World!", None, "", "hello world " * 40_000, "<|endoftext|> É"]
    docs = documents(spark, [*enumerate(texts), (None, "hello"), (1, "again hello")])
    rows = docs.select("text", encoded_text(WORD, save_lexicon(docs, WORD)).alias("ids"))
    tokenizer = load_tokenizer(WORD)
    for row in rows.withColumn("back", decoded_text(WORD)).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["back"] == tokenizer.decode(ids, skip_special_tokens=False)
    nothing = documents(spark, [])
    assert nothing.select(encoded_text(WORD, save_lexicon(nothing, WORD))).count() == 0


def test_digests_of_the_corpus(spark, sf):
    tokenizer = load_tokenizer(WORD)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = word_tokens(spark, sf).collect()
    assert len(rows) == len(texts)
    for row in rows[::20]:
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), back)]
        assert list(row)[1:] == [len(ids), *digests]


def _expected(tokenizer, rows):
    start = 0
    for doc_id, text in sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_read_back(spark, sf, tmp_path):
    tokenizer = load_tokenizer(BYTE)
    rows = [(i * 7 % 50, f"text {i}\n\n  of  ten") for i in range(60)] + [(-5, None), (99, ""), (None, "x"), (98, "ab " * 90_000)]
    write_token_files(documents(spark, rows), str(tmp_path / "set"), BYTE, end_id=2)
    assert sorted(map(tuple, read_token_files(spark, str(tmp_path / "set"), 7).collect()), key=lambda r: r[1]) == list(_expected(tokenizer, rows))
    write_token_files(documents(spark, []), str(tmp_path / "none"), BYTE, end_id=2)
    assert token_set(str(tmp_path / "none")) == [] and read_token_files(spark, str(tmp_path / "none")).count() == 0
    corpus = [tuple(r) for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, token_id_files(spark, sf).collect())) == sorted(_expected(tokenizer, corpus))


def test_running_text_splits_like_single_pieces():
    tokenizer = load_tokenizer(BYTE)
    pieces = [" word", " it's", " a\n", " tail  ", " <|endoftext|>", "start", " ", "", " été", " 漢字\t", " 12,5", "\n", " x"] * 60
    assert RunningText(tokenizer)(pieces) == one_by_one(tokenizer, pieces)
    assert RunningText(tokenizer)([]) == []


def test_running_text_gives_the_ids_of_whole_texts():
    rng, tokenizer = random.Random(6), load_tokenizer(BYTE)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 30))) for _ in range(20_000)]
    ids, ends = PieceEncoder(tokenizer, blank_led_pieces, encode_pieces=RunningText(tokenizer)).encode(texts)
    expected = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected


def test_encoding_and_decoding_workers_never_run_together(spark, sf, capsys):
    word_tokens(spark, sf).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_results_leave_a_worker_before_its_batch_ends(spark, monkeypatch):
    made, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda f: made.append(f) or arrow_udf(kind)(f))
    texts = ["some words " * 100] * 1200 + [None]
    encoded_text(WORD, save_lexicon(documents(spark, [(1, "some some words words")]), WORD))
    decoded_text(WORD)
    ids = list(made[0](iter([pa.array(texts)])))
    back = list(made[1](iter([pa.concat_arrays(ids)])))
    assert len(ids) > 1 and len(back) > 1
    assert sum(map(len, ids)) == sum(map(len, back)) == len(texts)


def test_words_as_running_text_give_the_ids_of_single_words():
    tokenizer = load_tokenizer(WORD)
    words = ["word", "It's", "", "a\xa0b", "\u3000", "É", "E\u0301", "İx", "ΑΣ", "<|endoftext|>", "x<|startoftext|>y", "12,5", "漢字", "\x00", "</w>", "\u0301a"] * 70
    assert RunningText(tokenizer, words=True)(words) == one_by_one(tokenizer, words)
    rng = random.Random(7)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 30))) for _ in range(20_000)]
    ids, ends = PieceEncoder(tokenizer, encode_pieces=RunningText(tokenizer, words=True)).encode(texts)
    expected = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected


def test_pieces_met_lately_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED", 40)
    tokenizer, asked = load_tokenizer(WORD), []
    encoder = PieceEncoder(tokenizer, encode_pieces=lambda pieces: asked.extend(pieces) or one_by_one(tokenizer, pieces))
    for turn in range(30):
        text = " ".join(["often", "again", *(f"rare{turn}x{i}" for i in range(10))])
        assert encoder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert asked.count("often") == asked.count("again") == 1 and len(asked) == 302
    encoder.encode(["rare0x0"])
    assert len(asked) == 303


def test_many_different_pieces_are_encoded_only_once():
    asked = []
    encoder = PieceEncoder(load_tokenizer(WORD), encode_pieces=lambda pieces: asked.extend(pieces) or [b"\1\0\0\0"] * len(pieces))
    for _ in range(2):
        for first in range(0, 300_000, 50_000):
            assert len(encoder.encode([" ".join(map(str, range(first, first + 50_000)))])[0]) == 50_000
    assert len(asked) == 300_000


def _decoded_by(udfs, path, lists):
    decoded_text(path)
    return pa.concat_arrays(list(udfs[-1](iter([pa.array(lists, pa.list_(pa.int32()))])))).to_pylist()


def test_known_tokens_are_decoded_without_the_tokenizer(spark, monkeypatch):
    made, arrow_udf, asked = [], F.arrow_udf, []
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda f: made.append(f) or arrow_udf(kind)(f))

    class Watched:
        def __init__(self, path):
            self._own = load_tokenizer(path)

        def __getattr__(self, name):
            return getattr(self._own, name)

        def decode_batch(self, lists, **options):
            asked.extend(lists)
            return self._own.decode_batch(lists, **options)

    monkeypatch.setattr(lexicon, "load_tokenizer", Watched)
    lists = [[320, 49407, 0], [], [5], *([i, i + 1] for i in range(0, 49_406, 40))]
    for path, more, by_tokenizer in ((WORD, [], False), (WORD, [[1, 60_000, 2]], True), (BYTE, [], True)):
        asked.clear()
        expected = load_tokenizer(path).decode_batch(lists + more, skip_special_tokens=False)
        assert _decoded_by(made, path, lists + more) == expected
        assert bool(asked) == by_tokenizer
