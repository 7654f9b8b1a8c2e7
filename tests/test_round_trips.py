"""Values that are easily lost between a table and its files. They are made up for the tests."""

from pyspark.sql import functions as F

from sparkfolio.operators.cleaning import upper_strings
from sparkfolio.operators.html import extract_cards
from sparkfolio.operators.ordering import global_row_numbers
from sparkfolio.operators.profile import infer_value_types
from sparkfolio.plans import liquor
from sparkfolio.plans.listings import job_listings_extract
from sparkfolio.sources import files


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    rows = [(1, " pad "), (2, "a\nb"), (3, 'say "x", \\ "'), (4, None), (5, "\t,")]
    df = spark.createDataFrame(rows, "k int, t string")
    assert sorted(map(tuple, files.csv_write_modes(df, str(tmp_path / "csv")).collect())) == rows
    assert list(tmp_path.glob("csv/*.csv.gz")) and not list(tmp_path.glob("csv/*.csv"))


def test_json_with_a_column_of_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, t string")
    assert sorted(map(tuple, files.json_round_trip(df, str(tmp_path / "json")).collect())) == [(1, None), (2, None)]


def test_only_plain_decimals_are_numbers(spark):
    df = spark.createDataFrame([("5d", "\t7", "1.5", "1e3", "x"), ("1f", " 8\u00a0", ".5", "-2.", None)], "a string, b string, c string, d string, e string")
    got = {r.column_name: r.inferred_type for r in infer_value_types(df).collect()}
    assert got == {"a": "string", "b": "bigint", "c": "double", "d": "double", "e": "string"}


def test_large_job_ids_beside_a_missing_one(spark):
    cards = "".join(f'<div class="job-card"{i}><h3 class="card-title">t</h3></div>' for i in (' data-job-id="9007199254740993"', ""))
    pages = spark.createDataFrame([(1, cards)], "page_id long, html string")
    assert [r.job_id for r in extract_cards(pages).orderBy("position").collect()] == [9007199254740993, None]


def test_a_second_extraction_appends(spark, sf, tmp_path):
    table = str(tmp_path / "listings")
    once = job_listings_extract(spark, sf, table).count()
    assert once > 0 and job_listings_extract(spark, sf, table).count() == 2 * once


def test_county_overrides_reach_the_cleaned_table(spark, sf):
    named = liquor.liquor_clean(spark, sf).filter("County_Number is null and County is not null")
    county = named.groupBy("County").count().orderBy("County").first().County
    overrides = spark.createDataFrame([(county, 99)], "county string, county_number int")
    found = liquor.liquor_clean(spark, sf, overrides).filter(F.col("County") == county)
    assert found.filter("County_Number = 99").count() > 0 and found.filter("County_Number is null").count() == 0


def test_row_numbers_take_one_range_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    rows = global_row_numbers(df, [F.col("k")], "n").orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, 1001)) and [r.k for r in rows] == sorted(r.k for r in rows)
    assert global_row_numbers(df.limit(0), [F.col("k")], "n").count() == 0


def test_upper_case_text_only(spark):
    assert tuple(upper_strings(spark.createDataFrame([("é b", 1)], "t string, n int")).first()) == ("É B", 1)


def test_partitioned_rows_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    df = spark.range(1000).selectExpr("id AS n", "nullif(id % 70, 0) AS k").coalesce(1)  # more values than files are open at a time
    spark.sql(f"CREATE TABLE by_k (n BIGINT, k BIGINT) USING parquet PARTITIONED BY (k) LOCATION '{tmp_path}/by_k'")
    plans, write = [], type(df.write).parquet

    def planned(writer, path):
        plans.append(spark.sql("EXPLAIN INSERT INTO by_k SELECT id, id % 70 FROM range(1000)").first()[0])
        write(writer, path)

    monkeypatch.setattr(type(df.write), "parquet", planned)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rewrite = df.where("k = 1").withColumn("n", -F.col("n"))
    back = files.partitioned_overwrite(df, str(tmp_path / "table"), ["k"], rewrite)
    spark.sql("DROP TABLE by_k")
    assert len(plans) == 2 and not any("Sort" in plan for plan in plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    expected = [(-n if n % 70 == 1 else n, n % 70 or None) for n in range(1000)]
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, expected))
