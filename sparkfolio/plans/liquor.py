"""Liquor invoice lines: cleaning with lookup fills, quality reports and sales analyses.

The cleaning pipeline deduplicates whole rows, renames to title case, parses
the order date and its parts, fills missing counties from a city lookup and
missing county numbers from a code list, drops sparse rows and numbers the
remaining lines without gaps.  Lookups are joined without broadcast hints;
adaptive execution broadcasts them when they are small at run time, and its
skew-join handling splits the hot store's partitions otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sparkfolio.functions.dates import month_start, with_date_parts
from sparkfolio.functions.geo import POINT_PATTERN, boxes_containing, parse_point
from sparkfolio.functions.numbers import pct_change
from sparkfolio.functions.udf import apply_python
from sparkfolio.operators import profile
from sparkfolio.operators.cleaning import (
    drop_sparse_rows,
    fill_from_lookup,
    patch_lookup,
    promote_header,
    renumber,
    title_case_columns,
)
from sparkfolio.operators.ordering import global_running_sum
from sparkfolio.operators.repeats import distinct_rows, split_repeated
from sparkfolio.operators.reshape import transpose
from sparkfolio.session import fresh_folder
from sparkfolio.sources import files
from sparkfolio.sources.catalog import intermediate_table
from sparkfolio.sources.tables import read_table

# Columns of the cleaned table, in order; the 24 after Row_Id are checked for sparseness.
CLEAN_COLUMNS = [
    "Row_Id", "Bill_Number", "Order_Date", "Order_Year", "Order_Month", "Order_Day", "Order_Quarter",
    "Store_Number", "Store_Name", "City", "Zip_Code", "Store_Location", "County_Number", "County",
    "Category_Name", "Vendor_Name", "Item_Number", "Item_Description", "Pack", "Bottle_Volume_Ml",
    "State_Bottle_Cost", "State_Bottle_Retail", "Bottles_Sold", "Sale_Dollars", "Volume_Sold_Liters",
]
DROPPED = ["Address", "Category", "Vendor_Number", "Volume_Sold_Gallons"]
MAX_NULLS = 4
ROW_ORDER = ["Order_Date", "Bill_Number", "Bottles_Sold", "Sale_Dollars"]

# Substrings (case-sensitive) marking a whisky-type item description.
WHISKY_WORDS = ["WHISKY", "WHISKEY", "SCOTCH", "MALT", "BOURBON"]
DEFAULT_BOXES = [("core", -96.0, -91.0, 40.6, 43.3)]
PIVOT_YEARS = [2022, 2023, 2024]


# --------------------------------------------------------------------------
# Lookups
# --------------------------------------------------------------------------


def city_county_lookup(grid: DataFrame) -> DataFrame:
    """One row per upper-cased city with its upper-cased county, from the stacked cell grid.

    The first grid line names the columns (Name, County, Date of Incorporation)
    and is removed with any later copy of it; the last line for a city wins.
    """
    order = ["page_no", "line_no"]
    body, header = promote_header(grid, order, ["cell_1", "cell_2", "cell_3"])
    name, county = header[0], header[1]
    cities = body.select(
        *order, F.upper(F.col(f"`{name}`")).alias("CityName"), F.upper(F.col(f"`{county}`")).alias("CityCounty")
    ).filter(F.col("CityName").isNotNull())
    return cities.groupBy("CityName").agg(F.max_by("CityCounty", F.struct(*order)).alias("CityCounty"))


def county_code_lookup(codes: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """County name to number, with optional override entries that add or replace."""
    lookup = codes.select("county", F.col("county_number").cast("double").alias("county_number"))
    if overrides is not None:
        lookup = patch_lookup(lookup, overrides.select("county", F.col("county_number").cast("double")), "county")
    return lookup


# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------


def standardise(lines: DataFrame) -> DataFrame:
    """Whole-row repeats kept once; title-case names; Bill_Number; parsed Order_Date and its parts."""
    df = title_case_columns(distinct_rows(lines))
    df = df.withColumnRenamed("Invoice_And_Item_Number", "Bill_Number")
    df = df.withColumn("Order_Date", F.try_to_date(F.col("Date"), "yyyy-MM-dd")).drop("Date")
    df = with_date_parts(df, "Order_Date", "Order_")
    return df.drop(*DROPPED)


def fill_counties(df: DataFrame, cities: DataFrame, codes: DataFrame) -> DataFrame:
    """Fill County from the city lookup, then County_Number from the code lookup."""
    df = fill_from_lookup(df, "County", "City", cities, "CityName", "CityCounty")
    return fill_from_lookup(df, "County_Number", "County", codes, "county", "county_number")


def cleaned_rows(lines: DataFrame, grid: DataFrame, codes: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Filled, deduplicated lines with sparse rows dropped, not yet numbered."""
    filled = fill_counties(standardise(lines), city_county_lookup(grid), county_code_lookup(codes, overrides))
    return drop_sparse_rows(filled, MAX_NULLS, CLEAN_COLUMNS[1:])


def number_rows(df: DataFrame) -> DataFrame:
    """Row_Id 1..N by order date, bill number, bottles and dollars; tied rows come in any order."""
    return renumber(df, [F.col(c).asc_nulls_first() for c in ROW_ORDER], "Row_Id").select(*CLEAN_COLUMNS)


def _null_stages() -> dict[str, tuple[str, str, str]]:
    """For each count of NULLs: the stage, the column, and the column that holds its values at that stage."""
    stages = {
        "before_fills": {"County": "_County_0", "County_Number": "_County_Number_0"},
        "after_city_fill": {"County_Number": "_County_Number_0"},
        "after_code_fill": {},
    }
    return {f"{stage}|{c}": (stage, c, kept.get(c, c)) for stage, kept in stages.items() for c in CLEAN_COLUMNS[1:]}


def clean(lines: DataFrame, grid: DataFrame, codes: DataFrame, out_dir: str,
          overrides: DataFrame | None = None) -> DataFrame:
    """Run the cleaning pipeline, write the table and its reports under ``out_dir``, return the table.

    Reports written beside the table: ``fill_nulls`` (NULL counts per column
    before and after each fill), ``repeats`` (whole-row repeats removed) and
    ``gaps`` (cities and counties the lookups could not resolve). The counts are
    taken while the filled lines are stored, so they need no pass of their own.
    """
    spark = lines.sparkSession
    std = standardise(lines)
    staged = std.withColumn("_County_0", F.col("County")).withColumn("_County_Number_0", F.col("County_Number"))
    filled = fill_counties(staged, city_county_lookup(grid), county_code_lookup(codes, overrides))
    stages, seen = _null_stages(), Observation("filled lines")
    nulls = [F.count_if(F.col(source).isNull()).alias(key) for key, (_, _, source) in stages.items()]
    with intermediate_table(filled.observe(seen, F.count("*").alias("rows"), *nulls), "filled") as stored:
        found, raw_rows = seen.get, lines.count()
        report = [(stage, column, found[key]) for key, (stage, column, _) in stages.items()]
        spark.createDataFrame(report, "stage string, column_name string, nulls long").write.parquet(f"{out_dir}/fill_nulls")
        repeats = spark.createDataFrame([(raw_rows, found["rows"], raw_rows - found["rows"])],
                                        "raw_rows long, distinct_rows long, repeats_removed long")
        repeats.write.parquet(f"{out_dir}/repeats")
        gaps(stored).write.parquet(f"{out_dir}/gaps")
        kept = drop_sparse_rows(stored.drop("_County_0", "_County_Number_0"), MAX_NULLS, CLEAN_COLUMNS[1:])
        number_rows(kept).write.parquet(f"{out_dir}/cleaned")
    return spark.read.parquet(f"{out_dir}/cleaned")


def gaps(filled: DataFrame) -> DataFrame:
    """Cities still without a county and counties still without a number, with line counts, in one pass."""

    def gap(kind: str, key: str, target: str) -> Column:
        return F.when(F.col(target).isNull(), F.struct(F.lit(kind).alias("gap_kind"), F.col(key).alias("value")))

    kinds = F.array_compact(F.array(gap("city_without_county", "City", "County"),
                                    gap("county_without_number", "County", "County_Number")))
    found = filled.select(F.inline(kinds)).filter(F.col("value").isNotNull())
    return found.groupBy("gap_kind", "value").agg(F.count("*").alias("lines"))


# --------------------------------------------------------------------------
# Analyses on raw lines
# --------------------------------------------------------------------------


def sale_date(col: str = "date"):
    return F.try_to_date(F.col(col), "yyyy-MM-dd")


def county_code_coverage(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Counties on lines but not in the code list (with line counts) and codes no line uses."""
    used = lines.filter(F.col("county").isNotNull()).groupBy("county").agg(F.count("*").alias("lines"))
    listed = codes.select("county").distinct()
    lines_only = used.join(listed, "county", "left_anti").select(F.lit("lines_only").alias("side"), "county", "lines")
    codes_only = listed.join(used.select("county"), "county", "left_anti").select(
        F.lit("codes_only").alias("side"), "county", F.lit(0).cast("bigint").alias("lines")
    )
    return lines_only.unionByName(codes_only)


def union_labelled(frames: dict[str, DataFrame], label_col: str = "source",
                   columns: list[str] | None = None) -> DataFrame:
    """Stack frames by column name (never by position), tagging each row with its frame's label."""
    items = list(frames.items())
    columns = columns or items[0][1].columns
    out = None
    for label, df in items:
        tagged = df.select(*columns).withColumn(label_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def top_stores(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with most lines (ties by store number), with dollar totals."""
    per_store = lines.groupBy("store_number").agg(
        F.count("*").alias("lines"), F.sum("sale_dollars").alias("sale_dollars")
    )
    top = per_store.orderBy(F.col("lines").desc(), F.col("store_number").asc()).limit(k)
    # At most k rows: numbering them in one task is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("store_number").asc()))
    return top.select(rank.cast("int").alias("rank_no"), "store_number", "lines", "sale_dollars")


def item_price_ranks(lines: DataFrame) -> DataFrame:
    """Per category, items by shelf price descending: gapped, dense and row-number ranks."""
    items = (
        lines.select("category_name", "item_number", "state_bottle_retail")
        .filter(F.col("category_name").isNotNull() & F.col("state_bottle_retail").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("category_name").orderBy(F.col("state_bottle_retail").desc())
    w_rn = Window.partitionBy("category_name").orderBy(F.col("state_bottle_retail").desc(), F.col("item_number").asc())
    return items.select(
        "category_name",
        "item_number",
        "state_bottle_retail",
        F.rank().over(w).cast("int").alias("price_rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
        F.row_number().over(w_rn).cast("int").alias("row_no"),
    )


def daily_running_sales(lines: DataFrame) -> DataFrame:
    """Daily dollar totals, running total across the whole span, and share of the grand total."""
    daily = lines.groupBy(sale_date().alias("sale_date")).agg(F.sum("sale_dollars").alias("day_sales"))
    running = global_running_sum(daily, [F.col("sale_date").asc()], "day_sales", "running_sales")
    grand = daily.agg(F.sum("day_sales").alias("_grand"))
    return running.crossJoin(F.broadcast(grand)).select(  # one-row total
        "sale_date", "day_sales", "running_sales", F.try_divide("day_sales", "_grand").alias("share")
    )


def vendor_items(lines: DataFrame) -> DataFrame:
    """Per vendor (NULL vendors together), the ascending distinct item numbers sold and their count.

    ``collect_set`` merges partial sets per task, so a vendor's buffer is
    bounded by its distinct items, which is the output row itself.
    """
    per_vendor = lines.groupBy("vendor_name").agg(F.sort_array(F.collect_set("item_number")).alias("items"))
    return per_vendor.select("vendor_name", "items", F.size("items").cast("int").alias("item_count"))


def category_year_pivot(lines: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    """Dollar sales per category and year as fixed zero-filled columns, plus their total."""
    yr = F.year(sale_date())
    cells = [F.coalesce(F.sum(F.when(yr == y, F.col("sale_dollars"))), F.lit(0.0)).alias(f"y{y}") for y in years]
    out = lines.groupBy("category_name").agg(*cells)
    total = F.col(f"y{years[0]}")
    for y in years[1:]:
        total = total + F.col(f"y{y}")
    return out.withColumn("total", total)


def county_monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Monthly dollar sales per (filled) county and change from the county's previous month present."""
    monthly = cleaned.groupBy("County", month_start(F.col("Order_Date")).alias("month")).agg(
        F.sum("Sale_Dollars").alias("sales")
    )
    w = Window.partitionBy("County").orderBy("month")  # one row per month of a county
    out = monthly.select(
        "County", "month", "sales", F.lag("month").over(w).alias("prev_month"), F.lag("sales").over(w).alias("prev_sales")
    )
    return out.withColumn("pct_change", pct_change(F.col("sales"), F.col("prev_sales")))


def distinct_items_approx(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct items per store from a mergeable sketch.

    ``hll_sketch_agg`` keeps an exact coupon list while a group is small and
    switches to a ``2^lg_config_k``-register sketch as it grows (about 0.8%
    standard error at 14), so small stores come out essentially exact and a
    hot store costs a fixed-size buffer per task.
    """
    sketch = F.hll_sketch_agg("item_number", lg_config_k)
    return lines.groupBy("store_number").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_items"))


def store_points(lines: DataFrame) -> DataFrame:
    """Distinct (store, location text) pairs with the parsed longitude and latitude."""
    pairs = lines.select("store_number", "store_location").distinct()
    p = parse_point(F.col("store_location"))
    return pairs.select("store_number", "store_location", p.longitude.alias("longitude"), p.latitude.alias("latitude"))


def points_in_boxes(lines: DataFrame, boxes=DEFAULT_BOXES) -> DataFrame:
    """Stores whose parsed point lies in a named box (bounds inclusive), with line counts.

    Lines are counted per (store, point) first, so only the aggregate is tested against the boxes.
    """
    p = parse_point(F.col("store_location"))
    per_point = lines.select("store_number", p.longitude.alias("longitude"), p.latitude.alias("latitude")).groupBy(
        "store_number", "longitude", "latitude"
    ).agg(F.count("*").alias("lines"))
    tagged = per_point.withColumn("_boxes", boxes_containing(F.col("longitude"), F.col("latitude"), boxes))
    return tagged.select(F.explode("_boxes").alias("box_name"), "store_number", "longitude", "latitude", "lines")


def whisky_recent(lines: DataFrame, after: dt.date = dt.date(2024, 1, 31), words=WHISKY_WORDS) -> DataFrame:
    """Whisky-type lines (case-sensitive substrings) sold strictly after a date; whole-row repeats once."""
    desc = F.col("item_description")
    match = F.lit(False)
    for w in words:
        match = match | desc.contains(w)
    # The text comparison prunes at the scan; dates are stored as yyyy-MM-dd.
    recent = (F.col("date") > after.isoformat()) & (sale_date() > F.lit(after))
    picked = lines.filter(match & recent).distinct()
    return picked.select(
        F.col("invoice_and_item_number").alias("Bill_Number"),
        sale_date().alias("Order_Date"),
        F.col("item_description").alias("Item_Description"),
        F.col("volume_sold_liters").alias("Volume_Sold_Liters"),
        F.col("sale_dollars").alias("Sale_Dollars"),
    )


def repeated_invoices(lines: DataFrame) -> DataFrame:
    """Invoice numbers on more than one line: line count and number of distinct whole lines.

    Only lines that may share their number are shuffled. Identical ones are collapsed with counts
    first (partial aggregation, NULLs equal), so a heavily repeated invoice is never buffered whole.
    """
    shared, _ = split_repeated(lines, ["invoice_and_item_number"])
    versions = shared.groupBy(*lines.columns).agg(F.count("*").alias("_n"))
    per_invoice = versions.groupBy("invoice_and_item_number").agg(
        F.sum("_n").alias("lines"), F.count("*").alias("versions")
    )
    return per_invoice.filter(F.col("lines") > 1)


def store_activity(lines: DataFrame, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Every store's latest details, first and last order, longest pause, idle days and follow-up date.

    Lines are first reduced to one row per store and date, so the window that finds the
    pauses holds at most one row per day however busy the store is.
    """
    details = ["store_name", "city", "county"]
    days = lines.groupBy("store_number", sale_date().alias("_day")).agg(*[F.max(c).alias(c) for c in details])
    previous = F.lag("_day").over(Window.partitionBy("store_number").orderBy("_day"))
    stores = days.withColumn("_gap", F.date_diff("_day", previous)).groupBy("store_number").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_day"))).alias(c) for c in details],
        F.min("_day").alias("first_order"),
        F.max("_day").alias("last_order"),
        F.count("_day").alias("order_dates"),
        F.max("_gap").alias("longest_gap_days"),
    )
    return stores.select(
        "store_number", *details, "first_order", "last_order",
        F.date_diff("last_order", "first_order").alias("active_days"),
        "order_dates", "longest_gap_days",
        F.date_diff(F.lit(as_of), "last_order").alias("idle_days"),
        F.date_format(F.date_add("last_order", 7), "dd-MM-yyyy").alias("follow_up"),
    )


def yearly_statement(lines: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    """Business figures with one row per measure, one column per year and one for all lines.

    Repeated lines count once. Stores and items are counted anew over all years, since one
    that sold in two years is still one. Stores and items are grouped each on their own, so
    that a task holds one group per store or item and year, not one per pair of them.
    """
    measures = {"bottles": "bottles_sold", "liters": "volume_sold_liters", "dollars": "sale_dollars"}
    sides = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("number"))
                      for kind, column in (("store", "store_number"), ("item", "item_number"))])
    sold = distinct_rows(lines).select(F.year(sale_date()).alias("year"), *measures.values(), F.inline(sides))
    once = F.col("kind") == "store"  # every line comes once for its store and once for its item
    sold = sold.groupBy("year", "kind", "number").agg(
        F.count_if(once).alias("lines"), *[F.sum(F.when(once, F.col(column))).alias(m) for m, column in measures.items()]
    )
    yearly = sold.rollup("year").agg(
        F.when(F.grouping("year") == 1, "all").otherwise(F.col("year").cast("string")).alias("span"),
        F.sum("lines").alias("lines"),
        F.count_distinct(F.when(once, F.col("number"))).alias("stores"),
        F.count_distinct(F.when(~once, F.col("number"))).alias("items"),
        *[F.sum(m).alias(m) for m in measures],
    )
    columns = {f"y{year}": str(year) for year in years} | {"all_years": "all"}
    return transpose(yearly, "span", columns, "measure", ["lines", "stores", "items", *measures]).na.fill(0)


def one_line_per_invoice(lines: DataFrame) -> DataFrame:
    """One line per invoice number (an arbitrary one when versions differ)."""
    shared, single = split_repeated(lines, ["invoice_and_item_number"])
    return shared.dropDuplicates(["invoice_and_item_number"]).union(single)


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------


def bottles_squared(lines: DataFrame) -> DataFrame:
    """Each line's bottles sold and its square, computed by a Python function over Arrow batches."""
    square = apply_python(F.col("bottles_sold"), lambda s: s.astype("int64") ** 2, LongType(), vectorized=True)
    return lines.select("invoice_and_item_number", "bottles_sold", square.alias("bottles_squared"))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "liquor_lines")


def _lookups(spark: SparkSession, source_dir: str):
    return read_table(spark, source_dir, "city_county_grid"), read_table(spark, source_dir, "county_codes")


def liquor_clean(spark: SparkSession, source_dir: str, overrides: DataFrame | None = None) -> DataFrame:
    """Clean raw liquor lines into the typed, filled, renumbered table and write it with its reports.

    ``overrides`` (county, county_number) adds entries to the county codes or replaces them.
    """
    grid, codes = _lookups(spark, source_dir)
    return clean(_lines(spark, source_dir), grid, codes, fresh_folder(spark, "liquor-clean"), overrides)


def city_county_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stacked city grid as a one-row-per-city lookup."""
    return city_county_lookup(read_table(spark, source_dir, "city_county_grid"))


def liquor_store_activity(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Order activity of every store up to a date."""
    return store_activity(_lines(spark, source_dir), as_of)


def liquor_lookup_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities and counties the two lookups cannot resolve, with the lines each affects."""
    grid, codes = _lookups(spark, source_dir)
    filled = fill_counties(standardise(_lines(spark, source_dir)), city_county_lookup(grid), county_code_lookup(codes))
    return gaps(filled)


def liquor_county_code_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counties present on lines but not coded, and codes never used."""
    return county_code_coverage(_lines(spark, source_dir), read_table(spark, source_dir, "county_codes"))


def liquor_nulls_per_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in every column of the liquor table."""
    return profile.null_counts(_lines(spark, source_dir))


def liquor_nulls_per_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many fields are missing per line, as a distribution."""
    return profile.nulls_per_row(_lines(spark, source_dir))


def liquor_numeric_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of the main measures, one row per statistic."""
    cols = ["sale_dollars", "bottles_sold", "volume_sold_liters", "state_bottle_retail"]
    return profile.describe(_lines(spark, source_dir), cols)


def liquor_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, type, row count and non-NULL count of every column."""
    return profile.column_profile(_lines(spark, source_dir))


def liquor_top_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten stores with most lines."""
    return top_stores(_lines(spark, source_dir), 10)


def liquor_item_price_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items ranked by shelf price within each category."""
    return item_price_ranks(_lines(spark, source_dir))


def liquor_daily_running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals with running total and share of the grand total."""
    return daily_running_sales(_lines(spark, source_dir))


def liquor_vendor_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct item numbers per vendor."""
    return vendor_items(_lines(spark, source_dir))


def liquor_category_year_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dollar sales per category by year, zero-filled."""
    return category_year_pivot(_lines(spark, source_dir))


def liquor_county_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per filled county with change from the previous month present."""
    grid, codes = _lookups(spark, source_dir)
    return county_monthly_trend(cleaned_rows(_lines(spark, source_dir), grid, codes))


def liquor_distinct_items_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct items per store."""
    return distinct_items_approx(_lines(spark, source_dir))


def liquor_store_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store location text parsed to longitude and latitude."""
    return store_points(_lines(spark, source_dir))


def liquor_points_in_box(spark: SparkSession, source_dir: str, boxes=DEFAULT_BOXES) -> DataFrame:
    """Stores inside named bounding boxes, with line counts."""
    return points_in_boxes(_lines(spark, source_dir), boxes)


def liquor_whisky_recent(spark: SparkSession, source_dir: str, after: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Whisky-type lines sold after a cut-off date."""
    return whisky_recent(_lines(spark, source_dir), after)


def liquor_bottles_squared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bottles sold per line with its square from a user function."""
    return bottles_squared(_lines(spark, source_dir))


def liquor_yearly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly business statement, one row per measure."""
    return yearly_statement(_lines(spark, source_dir))


def liquor_repeated_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice numbers occurring more than once, with their number of distinct versions."""
    return repeated_invoices(_lines(spark, source_dir))


def liquor_one_line_per_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per invoice number."""
    return one_line_per_invoice(_lines(spark, source_dir))


def liquor_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headed CSV written under each save mode and read back with the declared schema."""
    return files.csv_write_modes(_lines(spark, source_dir), fresh_folder(spark, "liquor-csv"))


def liquor_partitioned_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lines as a table partitioned by order year and month; the 2024 partitions are
    then overwritten dynamically with the 2024 rows and the table is read back."""
    cleaned = liquor_clean(spark, source_dir)
    path = fresh_folder(spark, "liquor-partitioned")
    back = files.partitioned_overwrite(
        cleaned, path, ["Order_Year", "Order_Month"], cleaned.filter(F.col("Order_Year") == 2024)
    )
    return back.select("Row_Id", "Bill_Number", "Order_Date", "Order_Year", "Order_Month", "Sale_Dollars")


# --------------------------------------------------------------------------
# Expected results as SQL (DuckDB)
# --------------------------------------------------------------------------

_CITY_LOOKUP_SQL = """
WITH g AS (SELECT * FROM city_county_grid),
h AS (SELECT cell_1 AS h1, cell_2 AS h2, cell_3 AS h3 FROM g ORDER BY page_no, line_no LIMIT 1),
body AS (
  SELECT g.* FROM g, h
  WHERE NOT (g.cell_1 IS NOT DISTINCT FROM h.h1 AND g.cell_2 IS NOT DISTINCT FROM h.h2
             AND g.cell_3 IS NOT DISTINCT FROM h.h3)
)
SELECT upper(cell_1) AS CityName, arg_max(upper(cell_2), page_no * 1000000 + line_no) AS CityCounty
FROM body WHERE cell_1 IS NOT NULL GROUP BY upper(cell_1)
"""

CITY_COUNTY_LOOKUP_SQL = _CITY_LOOKUP_SQL

_FILLED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM liquor_lines),
cities AS ({_CITY_LOOKUP_SQL}),
c1 AS (
  SELECT d.* REPLACE (coalesce(d.county, cities.CityCounty) AS county)
  FROM d LEFT JOIN cities ON d.city = cities.CityName
),
filled AS (
  SELECT c1.* REPLACE (coalesce(c1.county_number, CAST(cc.county_number AS DOUBLE)) AS county_number)
  FROM c1 LEFT JOIN county_codes cc ON c1.county = cc.county
)
"""

LOOKUP_GAPS_SQL = f"""
{_FILLED_SQL}
SELECT 'city_without_county' AS gap_kind, city AS value, count(*) AS lines
FROM filled WHERE city IS NOT NULL AND county IS NULL GROUP BY city
UNION ALL
SELECT 'county_without_number', county, count(*) FROM filled
WHERE county IS NOT NULL AND county_number IS NULL GROUP BY county
"""

_CLEAN_COLS_SQL = """
invoice_and_item_number AS Bill_Number, strptime(date, '%Y-%m-%d')::DATE AS Order_Date,
CAST(year(strptime(date, '%Y-%m-%d')) AS INTEGER) AS Order_Year,
CAST(month(strptime(date, '%Y-%m-%d')) AS INTEGER) AS Order_Month,
CAST(day(strptime(date, '%Y-%m-%d')) AS INTEGER) AS Order_Day,
CAST(quarter(strptime(date, '%Y-%m-%d')) AS INTEGER) AS Order_Quarter,
store_number AS Store_Number, store_name AS Store_Name, city AS City, zip_code AS Zip_Code,
store_location AS Store_Location, county_number AS County_Number, county AS County,
category_name AS Category_Name, vendor_name AS Vendor_Name, item_number AS Item_Number,
item_description AS Item_Description, pack AS Pack, bottle_volume_ml AS Bottle_Volume_Ml,
state_bottle_cost AS State_Bottle_Cost, state_bottle_retail AS State_Bottle_Retail,
bottles_sold AS Bottles_Sold, sale_dollars AS Sale_Dollars, volume_sold_liters AS Volume_Sold_Liters
"""

_ROW_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS FIRST" for c in ROW_ORDER + [c for c in CLEAN_COLUMNS[1:] if c not in ROW_ORDER]
)
_NULLS_SQL = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in CLEAN_COLUMNS[1:])

CLEANED_SQL = f"""
{_FILLED_SQL},
typed AS (SELECT {_CLEAN_COLS_SQL} FROM filled),
kept AS (SELECT * FROM typed WHERE {_NULLS_SQL} <= {MAX_NULLS})
SELECT row_number() OVER (ORDER BY {_ROW_ORDER_SQL}) AS Row_Id, * FROM kept
"""

COUNTY_MONTHLY_TREND_SQL = f"""
WITH c AS ({CLEANED_SQL}),
m AS (SELECT County, CAST(date_trunc('month', Order_Date) AS DATE) AS month, sum(Sale_Dollars) AS sales
      FROM c GROUP BY ALL)
SELECT *, (sales / NULLIF(prev_sales, 0) - 1) * 100 AS pct_change FROM (
  SELECT County, month, sales, lag(month) OVER w AS prev_month, lag(sales) OVER w AS prev_sales
  FROM m WINDOW w AS (PARTITION BY County ORDER BY month)
)
"""

PARTITIONED_EXPORT_SQL = f"""
SELECT Row_Id, Bill_Number, Order_Date, Order_Year, Order_Month, Sale_Dollars FROM ({CLEANED_SQL})
"""

COUNTY_CODE_COVERAGE_SQL = """
WITH used AS (SELECT county, count(*) AS lines FROM liquor_lines WHERE county IS NOT NULL GROUP BY county)
SELECT 'lines_only' AS side, county, lines FROM used WHERE county NOT IN (SELECT county FROM county_codes)
UNION ALL
SELECT DISTINCT 'codes_only', county, CAST(0 AS BIGINT) FROM county_codes WHERE county NOT IN (SELECT county FROM used)
"""

# The 24 raw columns of a liquor line, in table order.
LINE_COLUMNS = [
    "invoice_and_item_number", "date", "store_number", "store_name", "address", "city", "zip_code",
    "store_location", "county_number", "county", "category", "category_name", "vendor_number", "vendor_name",
    "item_number", "item_description", "pack", "bottle_volume_ml", "state_bottle_cost", "state_bottle_retail",
    "bottles_sold", "sale_dollars", "volume_sold_liters", "volume_sold_gallons",
]

NULLS_PER_ROW_SQL = f"""
SELECT nulls_in_row, count(*) AS lines FROM (
  SELECT CAST({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in LINE_COLUMNS)} AS INTEGER) AS nulls_in_row
  FROM liquor_lines
) GROUP BY nulls_in_row
"""

NULLS_PER_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) AS rows FROM liquor_lines"
    for i, c in enumerate(LINE_COLUMNS)
)

TOP_STORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, store_number) AS INTEGER) AS rank_no, * FROM (
  SELECT store_number, count(*) AS lines, sum(sale_dollars) AS sale_dollars FROM liquor_lines
  GROUP BY store_number ORDER BY lines DESC, store_number LIMIT 10
)
"""

ITEM_PRICE_RANKS_SQL = """
SELECT category_name, item_number, state_bottle_retail,
       CAST(rank() OVER (PARTITION BY category_name ORDER BY state_bottle_retail DESC) AS INTEGER) AS price_rank,
       CAST(dense_rank() OVER (PARTITION BY category_name ORDER BY state_bottle_retail DESC) AS INTEGER) AS dense_rank,
       CAST(row_number() OVER (PARTITION BY category_name ORDER BY state_bottle_retail DESC, item_number)
            AS INTEGER) AS row_no
FROM (SELECT DISTINCT category_name, item_number, state_bottle_retail FROM liquor_lines
      WHERE category_name IS NOT NULL AND state_bottle_retail IS NOT NULL)
"""

DAILY_RUNNING_SALES_SQL = """
SELECT sale_date, day_sales, sum(day_sales) OVER (ORDER BY sale_date) AS running_sales,
       day_sales / sum(day_sales) OVER () AS share
FROM (SELECT CAST(date AS DATE) AS sale_date, sum(sale_dollars) AS day_sales FROM liquor_lines GROUP BY 1)
"""

VENDOR_ITEMS_SQL = """
SELECT vendor_name, list_sort(list(DISTINCT item_number) FILTER (WHERE item_number IS NOT NULL)) AS items,
       CAST(count(DISTINCT item_number) AS INTEGER) AS item_count
FROM liquor_lines GROUP BY vendor_name
"""

CATEGORY_YEAR_PIVOT_SQL = """
SELECT category_name,
       coalesce(sum(sale_dollars) FILTER (WHERE year(CAST(date AS DATE)) = 2022), 0) AS y2022,
       coalesce(sum(sale_dollars) FILTER (WHERE year(CAST(date AS DATE)) = 2023), 0) AS y2023,
       coalesce(sum(sale_dollars) FILTER (WHERE year(CAST(date AS DATE)) = 2024), 0) AS y2024,
       coalesce(sum(sale_dollars) FILTER (WHERE year(CAST(date AS DATE)) = 2022), 0)
       + coalesce(sum(sale_dollars) FILTER (WHERE year(CAST(date AS DATE)) = 2023), 0)
       + coalesce(sum(sale_dollars) FILTER (WHERE year(CAST(date AS DATE)) = 2024), 0) AS total
FROM liquor_lines GROUP BY category_name
"""

_POINT_RE = POINT_PATTERN

STORE_POINTS_SQL = f"""
SELECT store_number, store_location,
       CASE WHEN regexp_matches(store_location, '{_POINT_RE}')
            THEN TRY_CAST(regexp_extract(store_location, '{_POINT_RE}', 1) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(store_location, '{_POINT_RE}')
            THEN TRY_CAST(regexp_extract(store_location, '{_POINT_RE}', 2) AS DOUBLE) END AS latitude
FROM (SELECT DISTINCT store_number, store_location FROM liquor_lines)
"""

POINTS_IN_BOX_SQL = f"""
SELECT 'core' AS box_name, store_number, longitude, latitude, count(*) AS lines FROM (
  SELECT store_number,
         CASE WHEN regexp_matches(store_location, '{_POINT_RE}')
              THEN TRY_CAST(regexp_extract(store_location, '{_POINT_RE}', 1) AS DOUBLE) END AS longitude,
         CASE WHEN regexp_matches(store_location, '{_POINT_RE}')
              THEN TRY_CAST(regexp_extract(store_location, '{_POINT_RE}', 2) AS DOUBLE) END AS latitude
  FROM liquor_lines
) WHERE longitude BETWEEN -96.0 AND -91.0 AND latitude BETWEEN 40.6 AND 43.3
GROUP BY ALL
"""

WHISKY_RECENT_SQL = """
SELECT invoice_and_item_number AS Bill_Number, CAST(date AS DATE) AS Order_Date,
       item_description AS Item_Description, volume_sold_liters AS Volume_Sold_Liters, sale_dollars AS Sale_Dollars
FROM (SELECT DISTINCT * FROM liquor_lines)
WHERE (contains(item_description, 'WHISKY') OR contains(item_description, 'WHISKEY')
       OR contains(item_description, 'SCOTCH') OR contains(item_description, 'MALT')
       OR contains(item_description, 'BOURBON'))
  AND CAST(date AS DATE) > DATE '2024-01-31'
"""

REPEATED_INVOICES_SQL = """
SELECT invoice_and_item_number, sum(n) AS lines, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM liquor_lines GROUP BY ALL) GROUP BY invoice_and_item_number
HAVING sum(n) > 1
"""

LINES_SQL = "SELECT * FROM liquor_lines"

BOTTLES_SQUARED_SQL = """
SELECT invoice_and_item_number, bottles_sold, CAST(bottles_sold AS BIGINT) * bottles_sold AS bottles_squared
FROM liquor_lines
"""

STORE_ACTIVITY_SQL = """
WITH lines AS (SELECT *, CAST(date AS DATE) AS day FROM liquor_lines),
days AS (
  SELECT store_number, day, day - lag(day) OVER (PARTITION BY store_number ORDER BY day) AS gap
  FROM (SELECT DISTINCT store_number, day FROM lines)
),
gaps AS (SELECT store_number, count(*) AS order_dates, max(gap) AS longest FROM days GROUP BY store_number)
SELECT l.store_number,
       arg_max(store_name, (day, store_name)) FILTER (WHERE store_name IS NOT NULL) AS store_name,
       arg_max(city, (day, city)) FILTER (WHERE city IS NOT NULL) AS city,
       arg_max(county, (day, county)) FILTER (WHERE county IS NOT NULL) AS county,
       min(day) AS first_order, max(day) AS last_order, max(day) - min(day) AS active_days,
       any_value(order_dates) AS order_dates, any_value(longest) AS longest_gap_days,
       DATE '2024-06-30' - max(day) AS idle_days, strftime(max(day) + 7, '%d-%m-%Y') AS follow_up
FROM lines l JOIN gaps USING (store_number) GROUP BY l.store_number
"""

_STATEMENT_MEASURES = {
    "lines": "count(*)", "stores": "count(DISTINCT store_number)", "items": "count(DISTINCT item_number)",
    "bottles": "sum(bottles_sold)", "liters": "sum(volume_sold_liters)", "dollars": "sum(sale_dollars)",
}
YEARLY_STATEMENT_SQL = "WITH l AS (SELECT DISTINCT * FROM liquor_lines)\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS measure, "
    + ", ".join(f"coalesce({value} FILTER (WHERE year(CAST(date AS DATE)) = {y}), 0)::DOUBLE AS y{y}" for y in (2022, 2023, 2024))
    + f", coalesce({value}, 0)::DOUBLE AS all_years FROM l"
    for name, value in _STATEMENT_MEASURES.items()
)
