import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkfolio.functions.geo import parse_point
from sparkfolio.plans import liquor
from tests.oracle import assert_matches

CASES = [
    (liquor.liquor_yearly_statement, liquor.YEARLY_STATEMENT_SQL),
    (liquor.liquor_store_activity, liquor.STORE_ACTIVITY_SQL),
    (liquor.city_county_lookup_job, liquor.CITY_COUNTY_LOOKUP_SQL),
    (liquor.liquor_lookup_gaps, liquor.LOOKUP_GAPS_SQL),
    (liquor.liquor_county_monthly_trend, liquor.COUNTY_MONTHLY_TREND_SQL),
    (liquor.liquor_partitioned_export, liquor.PARTITIONED_EXPORT_SQL),
    (liquor.liquor_county_code_coverage, liquor.COUNTY_CODE_COVERAGE_SQL),
    (liquor.liquor_nulls_per_column, liquor.NULLS_PER_COLUMN_SQL),
    (liquor.liquor_nulls_per_row, liquor.NULLS_PER_ROW_SQL),
    (liquor.liquor_top_stores, liquor.TOP_STORES_SQL),
    (liquor.liquor_item_price_ranks, liquor.ITEM_PRICE_RANKS_SQL),
    (liquor.liquor_daily_running_sales, liquor.DAILY_RUNNING_SALES_SQL),
    (liquor.liquor_vendor_items, liquor.VENDOR_ITEMS_SQL),
    (liquor.liquor_category_year_pivot, liquor.CATEGORY_YEAR_PIVOT_SQL),
    (liquor.liquor_store_points, liquor.STORE_POINTS_SQL),
    (liquor.liquor_points_in_box, liquor.POINTS_IN_BOX_SQL),
    (liquor.liquor_whisky_recent, liquor.WHISKY_RECENT_SQL),
    (liquor.liquor_repeated_invoices, liquor.REPEATED_INVOICES_SQL),
    (liquor.liquor_csv_roundtrip, liquor.LINES_SQL),
    (liquor.liquor_bottles_squared, liquor.BOTTLES_SQUARED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, odd, job, sql):
    assert_matches(job(spark, sf), sql, sf)
    assert_matches(job(spark, odd), sql, odd)


def test_cleaned_lines_are_numbered_in_order(spark, sf, odd):
    """Rows that are equal in all four sort columns may take their numbers in any order."""
    for source in (sf, odd):
        found = liquor.liquor_clean(spark, source)
        assert_matches(found.drop("Row_Id"), f"SELECT * EXCLUDE (Row_Id) FROM ({liquor.CLEANED_SQL})", source)
        rows = found.select("Row_Id", *[F.coalesce(F.col(c), F.lit(low)) for c, low in
                            zip(liquor.ROW_ORDER, (dt.date(1900, 1, 1), "", -10**9, -1e18))]).orderBy("Row_Id").collect()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


def test_points(spark):
    df = spark.createDataFrame(
        [("POINT(-1.5 2)",), ("POINT (-1.5 2)",), ("junk",), (None,), ("point (1 2)",), ("POINT (0 0)",)], "t string"
    )
    got = [(r.p.longitude, r.p.latitude) for r in df.select(parse_point(F.col("t")).alias("p")).collect()]
    assert got == [(-1.5, 2.0), (-1.5, 2.0), (None, None), (None, None), (None, None), (0.0, 0.0)]


def test_profile_and_describe(spark, sf):
    prof = liquor.liquor_table_profile(spark, sf).collect()
    assert [r.column_name for r in prof] == liquor.LINE_COLUMNS
    assert {r.data_type for r in prof} == {"string", "double", "int"}
    desc = {r.statistic: r for r in liquor.liquor_numeric_describe(spark, sf).collect()}
    import pandas as pd

    pdf = pd.read_parquet(f"{sf}/liquor_lines.parquet")
    want = pdf["sale_dollars"].describe()
    for stat in ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]:
        assert desc[stat].sale_dollars == pytest.approx(float(want[stat]))


def test_one_line_per_invoice(spark, odd):
    lines = spark.read.parquet(f"{odd}/liquor_lines.parquet")
    kept = liquor.liquor_one_line_per_invoice(spark, odd)
    assert kept.count() == lines.select("invoice_and_item_number").distinct().count()
    # every kept row is a real line
    real = {tuple(r) for r in lines.collect()}
    assert all(tuple(r) in real for r in kept.collect())


def test_distinct_items_approx_error(spark, sf):
    lines = spark.read.parquet(f"{sf}/liquor_lines.parquet")
    exact = {r.store_number: r.n for r in lines.groupBy("store_number").agg(F.count_distinct("item_number").alias("n")).collect()}
    approx = {r.store_number: r.approx_items for r in liquor.liquor_distinct_items_approx(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        tol = 0.02 if n < 100 else 0.05
        assert abs(approx[k] - n) <= tol * n


def test_clean_keeps_existing_values(spark, sf):
    cleaned = liquor.liquor_clean(spark, sf)
    assert sorted(r.Row_Id for r in cleaned.select("Row_Id").collect()) == list(range(1, cleaned.count() + 1))
    assert cleaned.columns == liquor.CLEAN_COLUMNS


def test_cleaning_reports(spark, odd, tmp_path):
    lines, grid, codes = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("liquor_lines", "city_county_grid", "county_codes"))
    liquor.clean(lines, grid, codes, str(tmp_path))
    distinct = lines.toPandas().drop_duplicates()
    repeats = spark.read.parquet(f"{tmp_path}/repeats").first()
    assert tuple(repeats) == (lines.count(), len(distinct), lines.count() - len(distinct))
    nulls = {(r.stage, r.column_name): r.nulls for r in spark.read.parquet(f"{tmp_path}/fill_nulls").collect()}
    county = [nulls[stage, "County"] for stage in ("before_fills", "after_city_fill", "after_code_fill")]
    number = [nulls[stage, "County_Number"] for stage in ("before_fills", "after_city_fill", "after_code_fill")]
    assert county[0] == distinct["county"].isna().sum() > county[1] == county[2]
    assert number[0] == number[1] == distinct["county_number"].isna().sum() > number[2]
    assert_matches(spark.read.parquet(f"{tmp_path}/gaps"), liquor.LOOKUP_GAPS_SQL, odd)
    assert not [d.name for d in spark.catalog.listDatabases() if d.name.startswith("filled")]
