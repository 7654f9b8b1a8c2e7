"""Monthly time-series analysis in long form: ``(series keys, month, value)``.

Every function takes the series keys so that any number of series run side
by side.  Windows are partitioned by series (or series and calendar month),
so a partition holds at most one row per month of one series however large
the table grows; aggregates to years use partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.dates import month_name
from sparkfolio.functions.numbers import pct_change, percent_of, ratio
from sparkfolio.sources.tables import read_table

SERIES = ["area", "kind_of_business"]
MONTH = "sales_month"
VALUE = "sales"
TOTAL = "decimal(28,2)"


# --------------------------------------------------------------------------
# DataFrame functions
# --------------------------------------------------------------------------


def yearly_totals(df: DataFrame, keys=SERIES) -> DataFrame:
    """Sum of non-NULL values per series and calendar year, and the number of month rows."""
    return df.groupBy(*keys, F.year(MONTH).alias("sales_year")).agg(
        F.sum(VALUE).cast(TOTAL).alias("total_sales"), F.count("*").alias("months")
    )


def compare_series(df: DataFrame, kind_a: str, kind_b: str, until: dt.date, by=("area",)) -> DataFrame:
    """Yearly totals of two kinds side by side with gaps, ratio and percent difference."""
    kind = F.col("kind_of_business")
    picked = df.filter(kind.isin(kind_a, kind_b) & (F.col(MONTH) <= F.lit(until)))
    wide = picked.groupBy(*by, F.year(MONTH).alias("sales_year")).agg(
        F.sum(F.when(kind == kind_a, F.col(VALUE))).cast(TOTAL).alias("a_sales"),
        F.sum(F.when(kind == kind_b, F.col(VALUE))).cast(TOTAL).alias("b_sales"),
    )
    a, b = F.col("a_sales"), F.col("b_sales")
    return wide.select(
        *by,
        "sales_year",
        "a_sales",
        "b_sales",
        (a - b).cast(TOTAL).alias("a_minus_b"),
        (b - a).cast(TOTAL).alias("b_minus_a"),
        ratio(a, b).alias("ratio"),
        pct_change(a, b).alias("pct_difference"),
    )


def share_of_month(df: DataFrame, kinds, by=("area",)) -> DataFrame:
    """Each chosen kind's percent of the month's total over the chosen kinds."""
    picked = df.filter(F.col("kind_of_business").isin(*kinds))
    w = Window.partitionBy(*by, MONTH)
    return picked.select(
        *by, MONTH, "kind_of_business", VALUE, percent_of(F.col(VALUE), F.sum(VALUE).over(w)).alias("pct_of_month")
    )


def share_of_year(df: DataFrame, keys=SERIES) -> DataFrame:
    """Each month's value as a percent of its series' total for that calendar year."""
    w = Window.partitionBy(*keys, F.year(MONTH))
    return df.select(*keys, MONTH, VALUE, percent_of(F.col(VALUE), F.sum(VALUE).over(w)).alias("pct_of_year"))


def index_to_base(df: DataFrame, keys=SERIES) -> DataFrame:
    """Yearly totals with the first year's total and ``(total / base - 1) * 100``."""
    years = yearly_totals(df, keys)
    w = Window.partitionBy(*keys).orderBy("sales_year")
    return years.select(
        *keys,
        "sales_year",
        "total_sales",
        F.first("total_sales").over(w).alias("base_total"),
    ).withColumn("index_pct", pct_change(F.col("total_sales"), F.col("base_total")))


def moving_avg_calendar(df: DataFrame, months: int = 12, start: dt.date | None = None, keys=SERIES) -> DataFrame:
    """Mean and count of non-NULL values over this and the ``months - 1`` earlier calendar months.

    The frame is a range on a month number, so missing months shrink the
    window instead of reaching further back.  The ``months - 1`` months before
    ``start`` feed the windows but are not returned; older ones are not read.
    """
    if start is not None:
        df = df.filter(F.col(MONTH) >= F.add_months(F.lit(start), 1 - months))
    month_no = F.year(MONTH) * 12 + F.month(MONTH)
    w = Window.partitionBy(*keys).orderBy(month_no).rangeBetween(-(months - 1), 0)
    v = F.col(VALUE).cast("double")
    out = df.select(
        *keys, MONTH, F.avg(v).over(w).alias("moving_avg"), F.count(v).over(w).alias("window_months")
    )
    return out.filter(F.col(MONTH) >= F.lit(start)) if start is not None else out


def moving_avg_rows(df: DataFrame, rows: int = 12, keys=SERIES) -> DataFrame:
    """Mean of non-NULL values over this row and the ``rows - 1`` before it; partial windows kept."""
    w = Window.partitionBy(*keys).orderBy(MONTH).rowsBetween(-(rows - 1), 0)
    v = F.col(VALUE).cast("double")
    return df.select(*keys, MONTH, F.avg(v).over(w).alias("moving_avg"), F.count("*").over(w).alias("window_rows"))


def year_to_date(df: DataFrame, keys=SERIES) -> DataFrame:
    """Cumulative sum within each series and calendar year, resetting every January."""
    w = Window.partitionBy(*keys, F.year(MONTH)).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*keys, MONTH, VALUE, F.sum(VALUE).over(w).cast(TOTAL).alias("ytd_sales"))


def change_from_previous(df: DataFrame, keys=SERIES) -> DataFrame:
    """Previous row's month and value in each series, and the percent growth."""
    w = Window.partitionBy(*keys).orderBy(MONTH)
    out = df.select(
        *keys,
        MONTH,
        VALUE,
        F.lag(MONTH).over(w).alias("prev_month"),
        F.lag(VALUE).over(w).alias("prev_sales"),
    )
    return out.withColumn("pct_growth", pct_change(F.col(VALUE), F.col("prev_sales")))


def year_over_year(df: DataFrame, keys=SERIES) -> DataFrame:
    """Yearly totals with the previous year present and the percent growth."""
    years = yearly_totals(df, keys).drop("months")
    w = Window.partitionBy(*keys).orderBy("sales_year")
    out = years.select(
        *keys,
        "sales_year",
        "total_sales",
        F.lag("sales_year").over(w).alias("prev_year"),
        F.lag("total_sales").over(w).alias("prev_total"),
    )
    return out.withColumn("pct_growth", pct_change(F.col("total_sales"), F.col("prev_total")))


def same_month_last_year(df: DataFrame, keys=SERIES) -> DataFrame:
    """Each month against the same calendar month in the previous year present."""
    w = Window.partitionBy(*keys, F.month(MONTH)).orderBy(MONTH)
    out = df.select(
        *keys,
        MONTH,
        VALUE,
        F.lag(MONTH).over(w).alias("prev_month"),
        F.lag(VALUE).over(w).alias("prev_sales"),
    )
    return out.withColumns(
        {
            "diff": (F.col(VALUE) - F.col("prev_sales")).cast("decimal(19,2)"),
            "pct_growth": pct_change(F.col(VALUE), F.col("prev_sales")),
        }
    )


def seasonal_table(df: DataFrame, years=(1992, 1993, 1994), keys=SERIES) -> DataFrame:
    """Month-by-year table: one row per series and month number, a max-value column per year."""
    yr = F.year(MONTH)
    span = F.col(MONTH).between(F.lit(dt.date(min(years), 1, 1)), F.lit(dt.date(max(years), 12, 31)))
    picked = df.filter(span & yr.isin(*years))
    cells = [F.max(F.when(yr == y, F.col(VALUE))).alias(f"y{y}") for y in years]
    table = picked.groupBy(*keys, F.month(MONTH).alias("month_no")).agg(*cells)
    return table.select(
        *keys,
        "month_no",
        month_name(F.make_date(F.lit(2000), F.col("month_no"), F.lit(1))).alias("month_name"),
        *[f"y{y}" for y in years],
    )


def vs_prior_years(df: DataFrame, n: int = 3, strict: bool = True, keys=SERIES) -> DataFrame:
    """Each month against the mean of the same month in up to ``n`` previous years present.

    ``strict``: percent of the mean of exactly ``n`` previous non-NULL values,
    NULL unless all exist.  Otherwise a plain ratio to the mean of the
    non-NULL values among up to ``n`` previous rows.
    """
    w = Window.partitionBy(*keys, F.month(MONTH)).orderBy(MONTH)
    v = F.col(VALUE).cast("double")
    if strict:
        lags = [F.lag(v, i).over(w) for i in range(1, n + 1)]
        total = lags[0]
        for lag in lags[1:]:
            total = total + lag
        return df.select(*keys, MONTH, percent_of(v, total / n).alias("pct_of_prior"))
    prior = F.avg(v).over(w.rowsBetween(-n, -1))
    return df.select(*keys, MONTH, ratio(v, prior).alias("ratio_to_prior"))


def complete_series(df: DataFrame, keys=SERIES) -> DataFrame:
    """Every series with one row per calendar month from its first to its last, gaps interpolated.

    ``status`` tells a reported value from a suppressed one (a row without a value) and an
    absent month (no row). ``filled_sales`` runs in a straight line between the nearest
    reported months, and is NULL before the first and after the last of them.
    Each row brings forth the months up to the next one, so no calendar is joined.
    """
    by_month = Window.partitionBy(*keys).orderBy(MONTH)
    until = F.coalesce(F.add_months(F.lead(MONTH).over(by_month), -1), F.col(MONTH))
    months = F.sequence(F.col(MONTH), until, F.expr("INTERVAL 1 MONTH"))
    rows = df.select(*keys, VALUE, months.alias("_months")).select(*keys, VALUE, F.posexplode("_months").alias("_gap", MONTH))
    own = F.col("_gap") == 0
    value = F.when(own, F.col(VALUE))
    status = F.when(~own, "absent").when(value.isNull(), "suppressed").otherwise("reported")
    month_no = F.year(MONTH) * 12 + F.month(MONTH)
    point = F.when(value.isNotNull(), F.struct(month_no.alias("at"), value.cast("double").alias("sales")))
    before = F.last(point, ignorenulls=True).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(point, ignorenulls=True).over(by_month.rowsBetween(0, Window.unboundedFollowing))
    found = rows.select(*keys, MONTH, value.alias(VALUE), status.alias("status"), before.alias("_b"), after.alias("_a"))
    slope = (F.col("_a.sales") - F.col("_b.sales")) / (F.col("_a.at") - F.col("_b.at"))
    line = F.when(F.col("_a.at") == F.col("_b.at"), F.col("_b.sales")).otherwise(
        F.col("_b.sales") + slope * (month_no - F.col("_b.at"))
    )
    return found.withColumn("filled_sales", line).drop("_a", "_b")


def seasonal_adjustment(complete: DataFrame) -> DataFrame:
    """Trend, seasonal index and seasonally adjusted value of complete monthly series.

    The trend is the mean of the 13 months around each month, the outer two with half
    weight. A calendar month's index is its mean ratio to the trend, scaled so that the
    twelve average 1; a series that lacks the ratio of any calendar month has none.
    """
    by_series = Window.partitionBy(SERIES)
    in_order = by_series.orderBy(MONTH)
    inner = in_order.rowsBetween(-5, 5)
    outer = F.lag("filled_sales", 6).over(in_order) + F.lead("filled_sales", 6).over(in_order)
    trend = F.when(F.count("filled_sales").over(inner) == 11, F.sum("filled_sales").over(inner) / 12 + outer / 24)
    to_trend = complete.withColumn("trend", trend).withColumn("to_trend", F.try_divide("filled_sales", "trend"))
    months = [F.avg(F.when(F.month(MONTH) == month, F.col("to_trend"))).over(by_series) for month in range(1, 13)]
    indexed = to_trend.withColumn("months", F.array(*months))
    total = F.aggregate("months", F.lit(0.0), lambda done, month: done + month)
    index = F.try_divide(F.element_at("months", F.month(MONTH)), total / 12)
    return indexed.withColumn("seasonal_index", index).select(
        *SERIES, MONTH, "filled_sales", "trend", "seasonal_index",
        F.try_divide("filled_sales", "seasonal_index").alias("adjusted_sales"),
    )


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------


def _monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "retail_monthly").select(*SERIES, MONTH, VALUE)


def retail_yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales total of every retail series."""
    return yearly_totals(_monthly(spark, source_dir))


def retail_series_comparison(
    spark: SparkSession,
    source_dir: str,
    kind_a: str = "Women's clothing stores",
    kind_b: str = "Men's clothing stores",
    until: dt.date = dt.date(2019, 12, 1),
) -> DataFrame:
    """Two kinds of business per area and year: totals, gaps, ratio and percent difference."""
    return compare_series(_monthly(spark, source_dir), kind_a, kind_b, until)


def retail_share_of_month(
    spark: SparkSession, source_dir: str, kinds=("Men's clothing stores", "Women's clothing stores")
) -> DataFrame:
    """Each chosen kind's percent of the month's total over the chosen kinds."""
    return share_of_month(_monthly(spark, source_dir), kinds)


def retail_share_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales as a percent of its series' yearly total."""
    return share_of_year(_monthly(spark, source_dir))


def retail_index_to_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly totals indexed to each series' first year."""
    return index_to_base(_monthly(spark, source_dir))


def retail_moving_avg_calendar(
    spark: SparkSession, source_dir: str, start: dt.date = dt.date(1993, 1, 1)
) -> DataFrame:
    """Twelve-calendar-month moving average and count per series."""
    return moving_avg_calendar(_monthly(spark, source_dir), 12, start)


def retail_moving_avg_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moving average over the last twelve rows of each series."""
    return moving_avg_rows(_monthly(spark, source_dir), 12)


def retail_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date cumulative sales per series."""
    return year_to_date(_monthly(spark, source_dir))


def retail_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change from the previous month present in each series."""
    return change_from_previous(_monthly(spark, source_dir))


def retail_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of yearly totals from the previous year present."""
    return year_over_year(_monthly(spark, source_dir))


def retail_same_month_last_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month against the same calendar month of the previous year present."""
    return same_month_last_year(_monthly(spark, source_dir))


def retail_seasonal_table(spark: SparkSession, source_dir: str, years=(1992, 1993, 1994)) -> DataFrame:
    """Month-by-year table of sales per series for chosen years."""
    return seasonal_table(_monthly(spark, source_dir), years)


def retail_vs_prior_years_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of the mean of the same month in the three previous years, all three required."""
    return vs_prior_years(_monthly(spark, source_dir), 3, strict=True)


def retail_vs_prior_years_partial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratio to the mean of up to three previous same-month values."""
    return vs_prior_years(_monthly(spark, source_dir), 3, strict=False)


def retail_complete_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every monthly series without gaps, suppressed and absent months interpolated."""
    return complete_series(_monthly(spark, source_dir))


def retail_seasonal_adjustment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of every monthly series with the season taken out, beside trend and season."""
    return seasonal_adjustment(complete_series(_monthly(spark, source_dir)))


# --------------------------------------------------------------------------
# Expected results as SQL (DuckDB)
# --------------------------------------------------------------------------

_S = "area, kind_of_business"
_YEARLY = f"""
SELECT {_S}, CAST(year(sales_month) AS INTEGER) AS sales_year,
       sum(sales) AS total_sales, count(*) AS months
FROM retail_monthly GROUP BY ALL
"""

YEARLY_TOTALS_SQL = _YEARLY

SERIES_COMPARISON_SQL = """
WITH w AS (
  SELECT area, CAST(year(sales_month) AS INTEGER) AS sales_year,
         sum(sales) FILTER (WHERE kind_of_business = 'Women''s clothing stores') AS a_sales,
         sum(sales) FILTER (WHERE kind_of_business = 'Men''s clothing stores') AS b_sales
  FROM retail_monthly
  WHERE kind_of_business IN ('Women''s clothing stores', 'Men''s clothing stores')
    AND sales_month <= DATE '2019-12-01'
  GROUP BY ALL
)
SELECT area, sales_year, a_sales, b_sales, a_sales - b_sales AS a_minus_b, b_sales - a_sales AS b_minus_a,
       CAST(a_sales AS DOUBLE) / NULLIF(CAST(b_sales AS DOUBLE), 0) AS ratio,
       (CAST(a_sales AS DOUBLE) / NULLIF(CAST(b_sales AS DOUBLE), 0) - 1) * 100 AS pct_difference
FROM w
"""

SHARE_OF_MONTH_SQL = """
SELECT area, sales_month, kind_of_business, sales,
       100 * CAST(sales AS DOUBLE) / NULLIF(CAST(sum(sales) OVER (PARTITION BY area, sales_month) AS DOUBLE), 0)
         AS pct_of_month
FROM retail_monthly
WHERE kind_of_business IN ('Men''s clothing stores', 'Women''s clothing stores')
"""

SHARE_OF_YEAR_SQL = f"""
SELECT {_S}, sales_month, sales,
       100 * CAST(sales AS DOUBLE)
         / NULLIF(CAST(sum(sales) OVER (PARTITION BY {_S}, year(sales_month)) AS DOUBLE), 0) AS pct_of_year
FROM retail_monthly
"""

INDEX_TO_BASE_SQL = f"""
WITH y AS ({_YEARLY}),
b AS (SELECT *, first_value(total_sales) OVER (PARTITION BY {_S} ORDER BY sales_year) AS base_total FROM y)
SELECT {_S}, sales_year, total_sales, base_total,
       (CAST(total_sales AS DOUBLE) / NULLIF(CAST(base_total AS DOUBLE), 0) - 1) * 100 AS index_pct
FROM b
"""

MOVING_AVG_CALENDAR_SQL = f"""
SELECT * FROM (
  SELECT {_S}, sales_month,
         avg(CAST(sales AS DOUBLE)) OVER w AS moving_avg,
         count(sales) OVER w AS window_months
  FROM retail_monthly
  WINDOW w AS (PARTITION BY {_S} ORDER BY year(sales_month) * 12 + month(sales_month)
               RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
) WHERE sales_month >= DATE '1993-01-01'
"""

MOVING_AVG_ROWS_SQL = f"""
SELECT {_S}, sales_month,
       avg(CAST(sales AS DOUBLE)) OVER w AS moving_avg,
       count(*) OVER w AS window_rows
FROM retail_monthly
WINDOW w AS (PARTITION BY {_S} ORDER BY sales_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

YEAR_TO_DATE_SQL = f"""
SELECT {_S}, sales_month, sales,
       sum(sales) OVER (PARTITION BY {_S}, year(sales_month) ORDER BY sales_month
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_sales
FROM retail_monthly
"""

MONTH_OVER_MONTH_SQL = f"""
SELECT *, (CAST(sales AS DOUBLE) / NULLIF(CAST(prev_sales AS DOUBLE), 0) - 1) * 100 AS pct_growth
FROM (
  SELECT {_S}, sales_month, sales,
         lag(sales_month) OVER w AS prev_month, lag(sales) OVER w AS prev_sales
  FROM retail_monthly WINDOW w AS (PARTITION BY {_S} ORDER BY sales_month)
)
"""

YEAR_OVER_YEAR_SQL = f"""
SELECT *, (CAST(total_sales AS DOUBLE) / NULLIF(CAST(prev_total AS DOUBLE), 0) - 1) * 100 AS pct_growth
FROM (
  SELECT {_S}, sales_year, total_sales,
         lag(sales_year) OVER w AS prev_year, lag(total_sales) OVER w AS prev_total
  FROM ({_YEARLY}) WINDOW w AS (PARTITION BY {_S} ORDER BY sales_year)
)
"""

SAME_MONTH_LAST_YEAR_SQL = f"""
SELECT *, sales - prev_sales AS diff,
       (CAST(sales AS DOUBLE) / NULLIF(CAST(prev_sales AS DOUBLE), 0) - 1) * 100 AS pct_growth
FROM (
  SELECT {_S}, sales_month, sales,
         lag(sales_month) OVER w AS prev_month, lag(sales) OVER w AS prev_sales
  FROM retail_monthly WINDOW w AS (PARTITION BY {_S}, month(sales_month) ORDER BY sales_month)
)
"""

SEASONAL_TABLE_SQL = f"""
SELECT {_S}, CAST(month(sales_month) AS INTEGER) AS month_no, strftime(sales_month, '%B') AS month_name,
       max(sales) FILTER (WHERE year(sales_month) = 1992) AS y1992,
       max(sales) FILTER (WHERE year(sales_month) = 1993) AS y1993,
       max(sales) FILTER (WHERE year(sales_month) = 1994) AS y1994
FROM retail_monthly WHERE year(sales_month) IN (1992, 1993, 1994)
GROUP BY {_S}, month(sales_month), strftime(sales_month, '%B')
"""

VS_PRIOR_YEARS_STRICT_SQL = f"""
SELECT {_S}, sales_month,
       100 * CAST(sales AS DOUBLE) / NULLIF((l1 + l2 + l3) / 3, 0) AS pct_of_prior
FROM (
  SELECT *, lag(CAST(sales AS DOUBLE), 1) OVER w AS l1, lag(CAST(sales AS DOUBLE), 2) OVER w AS l2,
         lag(CAST(sales AS DOUBLE), 3) OVER w AS l3
  FROM retail_monthly WINDOW w AS (PARTITION BY {_S}, month(sales_month) ORDER BY sales_month)
)
"""

VS_PRIOR_YEARS_PARTIAL_SQL = f"""
SELECT {_S}, sales_month, CAST(sales AS DOUBLE) / NULLIF(prior, 0) AS ratio_to_prior
FROM (
  SELECT *, avg(CAST(sales AS DOUBLE)) OVER (PARTITION BY {_S}, month(sales_month) ORDER BY sales_month
                                             ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior
  FROM retail_monthly
)
"""

COMPLETE_SERIES_SQL = """
WITH months AS (
  SELECT area, kind_of_business, CAST(unnest(generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH)) AS DATE)
         AS sales_month
  FROM retail_monthly GROUP BY area, kind_of_business
),
filled AS (
  SELECT m.*, r.sales, r.area IS NOT NULL AS present, 12 * year(m.sales_month) + month(m.sales_month) AS n
  FROM months m LEFT JOIN retail_monthly r USING (area, kind_of_business, sales_month)
),
reported AS (SELECT area, kind_of_business, n, CAST(sales AS DOUBLE) AS sales FROM filled WHERE sales IS NOT NULL)
SELECT f.area, f.kind_of_business, f.sales_month, f.sales,
       CASE WHEN f.sales IS NOT NULL THEN 'reported' WHEN present THEN 'suppressed' ELSE 'absent' END AS status,
       CASE WHEN f.sales IS NOT NULL THEN CAST(f.sales AS DOUBLE)
            ELSE b.sales + (a.sales - b.sales) * (f.n - b.n) / (a.n - b.n) END AS filled_sales
FROM filled f
ASOF LEFT JOIN reported b ON f.area = b.area AND f.kind_of_business = b.kind_of_business AND f.n >= b.n
ASOF LEFT JOIN reported a ON f.area = a.area AND f.kind_of_business = a.kind_of_business AND f.n <= a.n
"""

SEASONAL_ADJUSTMENT_SQL = f"""
WITH complete AS ({COMPLETE_SERIES_SQL}),
numbered AS (SELECT *, 12 * year(sales_month) + month(sales_month) AS n FROM complete),
trends AS (
  SELECT c.area, c.kind_of_business, c.n,
         sum(o.filled_sales * CASE WHEN abs(o.n - c.n) = 6 THEN 1 ELSE 2 END) / 24 AS trend
  FROM numbered c JOIN numbered o
    ON o.area = c.area AND o.kind_of_business = c.kind_of_business AND o.n BETWEEN c.n - 6 AND c.n + 6
  GROUP BY ALL HAVING count(o.filled_sales) = 13
),
raw AS (
  SELECT area, kind_of_business, month(sales_month) AS m, avg(filled_sales / nullif(trend, 0)) AS raw_index
  FROM numbered JOIN trends USING (area, kind_of_business, n) GROUP BY ALL
),
scale AS (SELECT area, kind_of_business, avg(raw_index) AS mean_index FROM raw GROUP BY ALL HAVING count(raw_index) = 12),
indexed AS (
  SELECT c.*, t.trend, r.raw_index / nullif(s.mean_index, 0) AS seasonal_index
  FROM numbered c
  LEFT JOIN trends t USING (area, kind_of_business, n)
  LEFT JOIN scale s USING (area, kind_of_business)
  LEFT JOIN raw r ON r.area = s.area AND r.kind_of_business = s.kind_of_business AND r.m = month(c.sales_month)
)
SELECT area, kind_of_business, sales_month, filled_sales, trend, seasonal_index,
       filled_sales / nullif(seasonal_index, 0) AS adjusted_sales
FROM indexed
"""
