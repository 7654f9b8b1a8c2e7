"""Job listings extracted from stored search-result pages.

Extraction runs per page inside Spark tasks (:mod:`sparkfolio.operators.html`);
everything after it - the latest record per job and company rankings - is a
grouped aggregate with partial aggregation, so a job repeated on many pages
or a company with many listings is combined across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.operators.html import CARD_FIELDS, extract_cards, select_text
from sparkfolio.operators.ordering import global_row_numbers
from sparkfolio.session import fresh_folder
from sparkfolio.sources.tables import read_table

LISTING_COLUMNS = ["page_id", "position", "job_id", *CARD_FIELDS, "is_new"]


def append_listings(listings: DataFrame, table_path: str) -> DataFrame:
    """Append extracted listings to a Parquet table, creating it on first use; return the table."""
    listings.write.mode("append").parquet(table_path)
    return listings.sparkSession.read.parquet(table_path)


def latest_per_job(listings_with_time: DataFrame) -> DataFrame:
    """One current record per job id: the listing on the most recently fetched page
    (ties: larger page id, then smaller position), with page counts and first/last seen."""
    rows = listings_with_time.filter(F.col("job_id").isNotNull())
    rank_key = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("position")).alias("neg_position"))
    record = F.struct(*[F.col(c) for c in [*CARD_FIELDS, "is_new"]])
    g = rows.groupBy("job_id").agg(
        F.max_by(record, rank_key).alias("_r"),
        F.count_distinct("page_id").alias("seen_pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return g.select("job_id", *[F.col(f"_r.{c}").alias(c) for c in [*CARD_FIELDS, "is_new"]],
                    "seen_pages", "first_seen", "last_seen")


def company_counts(listings: DataFrame) -> DataFrame:
    """Companies (trimmed text, NULL its own group) by number of distinct job ids, numbered in rank order."""
    company = F.regexp_replace(F.col("Company"), r"^\s+|\s+$", "")
    g = listings.groupBy(company.alias("Company")).agg(F.count_distinct("job_id").alias("jobs"))
    ranked = global_row_numbers(g, [F.col("jobs").desc(), F.col("Company").asc_nulls_last()], "rank_no")
    return ranked.select(F.col("rank_no").cast("int"), "Company", "jobs")


def page_changes(pages: DataFrame) -> DataFrame:
    """Jobs that appeared on a page or vanished from it since the same URL was fetched before.

    Every page's jobs are sent to the page itself and to the next fetch of its URL. A job
    that arrives only from the page is new there, and one that arrives only from the
    previous fetch is gone. Fetches are numbered over all URLs at once, so that a URL
    fetched very often doesn't fill one task.
    """
    order = [F.col(c).asc() for c in ("url", "fetched_at", "page_id")]
    fetches = global_row_numbers(pages.select("url", "fetched_at", "page_id"), order, "fetch")
    following = fetches.select(F.col("url").alias("_url"), F.col("page_id").alias("next_page"), (F.col("fetch") - 1).alias("fetch"))
    pairs = fetches.join(following, "fetch", "left").select(
        "page_id", F.when(F.col("url") == F.col("_url"), F.col("next_page")).alias("next_page")
    )
    jobs = extract_cards(pages).filter(F.col("job_id").isNotNull()).groupBy("page_id", "job_id").agg(
        F.min(F.struct("position", "Job_Title", "Company")).alias("card")
    )
    sent = F.array(F.struct("page_id", F.lit("added").alias("change")), F.struct(F.col("next_page").alias("page_id"), F.lit("removed").alias("change")))
    arrived = jobs.join(pairs, "page_id").select("job_id", "card", F.inline(sent)).filter(F.col("page_id").isNotNull())
    changed = arrived.groupBy("page_id", "job_id").agg(
        F.count("*").alias("sides"), F.first("change").alias("change"), F.first("card").alias("card")
    ).filter("sides = 1")
    return changed.join(fetches, "page_id").select(
        "page_id", "job_id", "change", "url", "fetched_at", "card.Job_Title", "card.Company"
    )


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "job_pages")


def job_listings_extract(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Extract one record per job card from every page and append them to a listings table.

    ``table_path`` names the table, which is made if it isn't there; without it the run gets a new one.
    """
    listings = extract_cards(_pages(spark, source_dir))
    return append_listings(listings, table_path or fresh_folder(spark, "listings"))


def job_page_element_text(spark: SparkSession, source_dir: str, tag: str = "span",
                          css_class: str = "card-location") -> DataFrame:
    """Position and stripped text of each element matching a tag and class, per page."""
    return select_text(_pages(spark, source_dir), tag, css_class)


def job_listings_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current record per job from the most recently fetched page listing it."""
    return latest_per_job(extract_cards(_pages(spark, source_dir), keep=("fetched_at",)))


def job_company_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies ranked by distinct job listings."""
    return company_counts(extract_cards(_pages(spark, source_dir)))


def job_page_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs added to and removed from every search page since its previous fetch."""
    return page_changes(_pages(spark, source_dir))
