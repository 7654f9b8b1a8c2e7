import io

import pytest

from sparkfolio.llm.queries import archived_pages
from sparkfolio.llm.web_archives import (
    InvalidArchive,
    build_record,
    parse_record,
    payload_digest,
    read_archive,
    read_archives,
    write_archive,
    write_archives,
)


def expected(rows, revisit_bytes=0):
    """(page_id, length, digest, type, refers_to) by comparing all payloads."""
    first = {}
    for page, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, html in rows:
        payload = (html or "").encode()
        link = first.get(html or "") if len(payload) >= revisit_bytes else None
        revisit = link is not None and link != page
        kind = ("revisit", link) if revisit else ("response", None)
        out.append((page, len(payload), payload_digest(payload), *kind))
    return sorted(out, key=str)


def _result(frame):
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return sorted(map(tuple, frame.select(columns).collect()), key=str)


@pytest.mark.parametrize("revisit_bytes", [0, 4])
def test_odd_pages_survive_the_round_trip(spark, tmp_path, revisit_bytes):
    rows = [(i, f"<p>{i % 9} é</p>" * (i % 5)) for i in range(80, 0, -1)]
    rows += [(200, None), (201, ""), (None, "<p>1 é</p>"), (None, "alone"), (300, "x" * 3_000_000), (-1, "x" * 3_000_000), (5, "again"), (5, "again"), (301, "ab"), (302, "ab")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "page_id", "if(page_id = 3, null, 'http://a b\r\n/') as url", "html", "1 as digest", "2 as payload", "3 as first_page"
    )
    back = read_archives(spark, write_archives(pages, str(tmp_path / "set"), revisit_bytes))
    assert _result(back) == expected(rows, revisit_bytes)
    stored = {(r["page_id"], bytes(r["payload"])) for r in back.where("record_type = 'response'").collect()}
    assert stored == {(page, (html or "").encode()) for page, html in rows if (page, (html or "").encode()) in stored}


def test_all_pages_of_the_corpus(spark, sf):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf}/pages.parquet").select("page_id", "html").collect()]
    assert _result(archived_pages(spark, sf)) == expected(rows)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(spark, write_archives(pages, str(tmp_path / "set"))).count() == 0


def test_broken_archives_are_refused():
    record = build_record(1, "http://a/", b"hello", None, False)
    out = io.BytesIO()
    write_archive(out, [record, record], b"")
    assert [parse_record(r)["payload"] for r in read_archive(io.BytesIO(out.getvalue()))] == [b"hello"] * 2
    for broken in (out.getvalue()[8:], out.getvalue()[:-3], b"abc"):
        with pytest.raises(InvalidArchive):
            list(read_archive(io.BytesIO(broken)))
    for old, new in ((b"hello", b"hullo"), (b"hello", b"hell"), (b"WARC-Date", b"Date"), (b"WARC/1.1", b"WORK/1.1")):
        with pytest.raises(InvalidArchive):
            parse_record(record.replace(old, new))
