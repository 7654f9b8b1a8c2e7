import datetime as dt
import re

from sparkfolio.operators.html import card_records, element_texts, extract_cards, select_text
from sparkfolio.plans import listings

# Made-up listing markup for the tests, with the awkward parts of real pages:
# a script string holding card markup, entities, padded text, an unclosed tag,
# a card without a location, a footer span whose class only starts with the token.
PAGE = """<html><head><script>var t = "<div class=\\"job-card\\" data-job-id=\\"99\\"><h3 class=\\"card-title\\">X</h3>";</script></head>
<body><ul>
<li><div class="job-card" data-job-id="7">
  <h3 class="card-title">
     Data &amp; Analytics Lead </h3>
  <h4 class="card-company"><a href="/c/1">Acme <b>Group</b></a></h4>
  <span class="card-location"> Springfield, IL </span>
  <time class="posted posted--new" datetime="2026-01-01">3 hours ago</time>
  <p class="card-snippet">unclosed paragraph
</div></li>
<li><div class="job-card extra" data-job-id="8">
  <h3 class="card-title">Analyst</h3>
  <h4 class="card-company"><a>Beta</a></h4>
  <time class="posted" datetime="2026-01-02">2 days ago</time>
</div></li>
</ul><footer><span class="card-location-note">Locations are approximate</span>
<SPAN class="note card-location">Elsewhere</SPAN></footer></body></html>"""


def test_card_records_in_document_order():
    recs = card_records(PAGE)
    assert [r["job_id"] for r in recs] == [7, 8]
    first, second = recs
    assert first["Job_Title"] == "Data & Analytics Lead"
    assert first["Company"] == "Acme Group"
    assert first["Location"] == "Springfield, IL"
    assert first["Job_Recency"] == "3 hours ago" and first["is_new"] is True
    assert second["Location"] is None and second["is_new"] is False


def test_element_text_matches_whole_class_tokens():
    assert element_texts(PAGE, "span", "card-location") == ["Springfield, IL", "Elsewhere"]
    assert element_texts(PAGE, "H3", "card-title") == ["Data & Analytics Lead", "Analyst"]
    assert element_texts(None, "span", "x") == []


def test_spark_extraction(spark):
    pages = spark.createDataFrame(
        [(1, "u", dt.datetime(2026, 1, 1), PAGE), (2, "u", dt.datetime(2026, 1, 3), PAGE), (3, "u", dt.datetime(2026, 1, 2), "")],
        "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    )
    rows = extract_cards(pages).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position, r.job_id) for r in rows] == [(1, 1, 7), (1, 2, 8), (2, 1, 7), (2, 2, 8)]
    texts = select_text(pages).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position, r.text) for r in texts][:2] == [(1, 1, "Springfield, IL"), (1, 2, "Elsewhere")]
    latest = {r.job_id: r for r in listings.latest_per_job(extract_cards(pages, keep=("fetched_at",))).collect()}
    assert latest[7].seen_pages == 2 and latest[7].last_seen == dt.datetime(2026, 1, 3)
    counts = listings.company_counts(extract_cards(pages)).orderBy("rank_no").collect()
    assert [(r.rank_no, r.Company, r.jobs) for r in counts] == [(1, "Acme Group", 1), (2, "Beta", 1)]


def test_cards_per_page_match_markup_count(spark, sf):
    pages = spark.read.parquet(f"{sf}/job_pages.parquet")
    got = {r.page_id: r.n for r in extract_cards(pages).groupBy("page_id").count().withColumnRenamed("count", "n").collect()}
    for r in pages.collect():
        body = re.sub(r"<script.*?</script>", "", r.html, flags=re.S)
        assert got.get(r.page_id, 0) == len(re.findall(r'class="job-card"', body))


def test_extract_job_appends(spark, sf):
    out = listings.job_listings_extract(spark, sf)
    assert out.columns == listings.LISTING_COLUMNS
    assert out.count() == extract_cards(spark.read.parquet(f"{sf}/job_pages.parquet")).count()


def _page(page_id, url, hour, *jobs):
    """A made-up results page with a card for each (job id, title)."""
    cards = "".join(
        f'<div class="job-card" data-job-id="{job}"><h3 class="card-title">{title}</h3>'
        f'<h4 class="card-company"><a>C{job}</a></h4></div>' for job, title in jobs
    )
    return page_id, url, dt.datetime(2026, 1, 1, hour), f"<html>{cards}</html>"


def test_changes_between_fetches_of_a_page(spark):
    pages = [
        _page(5, "a", 9, (1, "new title"), (3, "x"), (3, "twice")),
        _page(9, "a", 1, (1, "old title"), (2, "gone")),
        _page(4, "a", 9),  # the same hour as page 5, so it comes first by its id
        _page(1, "b", 0, (2, "elsewhere")),
        _page(7, "b", 3, (2, "elsewhere"), ("", "no id")),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, html string")
    found = sorted((r.page_id, r.job_id, r.change, r.url, r.Job_Title, r.Company) for r in listings.page_changes(frame).collect())
    assert found == [
        (1, 2, "added", "b", "elsewhere", "C2"),
        (4, 1, "removed", "a", "old title", "C1"), (4, 2, "removed", "a", "gone", "C2"),
        (5, 1, "added", "a", "new title", "C1"), (5, 3, "added", "a", "x", "C3"),
        (9, 1, "added", "a", "old title", "C1"), (9, 2, "added", "a", "gone", "C2"),
    ]
