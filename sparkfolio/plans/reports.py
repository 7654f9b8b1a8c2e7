"""Sales reports over leads and their orders.

Orders link to leads by customer name.  Every report aggregates with
partial (map-side) aggregation; per-group extremes and attributes come from
``max`` over structs in the same pass rather than from a window that would
hold a whole month in one task.  Month-level summaries are bounded by the
number of months, so ordering them needs no care.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.dates import month_start
from sparkfolio.functions.numbers import decimal_mean_half_up, percent_of, rounded_quotient
from sparkfolio.operators.joins import null_safe_join, pair_by_position
from sparkfolio.operators.ordering import global_ranks
from sparkfolio.sources import catalog
from sparkfolio.sources.tables import read_table

log = logging.getLogger(__name__)

MONTH_COLS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
ATTRS = [("category", "category"), ("sp", "sp_assigned"), ("city", "city"), ("state", "state"), ("region", "region")]


# --------------------------------------------------------------------------
# DataFrame functions
# --------------------------------------------------------------------------


def orders_with_leads(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders joined (inner) to their lead by exact customer name; the lead's id and geography."""
    geo = leads.select("cust_name", F.col("cust_id").alias("lead_cust_id"), "city", "state", "region")
    return orders.join(geo, "cust_name")


def region_rollup(joined: DataFrame) -> DataFrame:
    """Sales and order counts by region and state, with labelled subtotals and a grand total.

    ``grouping()`` tells a subtotal from a real NULL state, which stays a state row.
    """
    g = joined.rollup("region", "state").agg(
        F.sum("sales_amt").cast("decimal(20,2)").alias("sales"),
        F.count("*").alias("orders"),
        F.grouping("region").alias("_gr"),
        F.grouping("state").alias("_gs"),
    )
    return g.select(
        F.when(F.col("_gr") == 1, "total").when(F.col("_gs") == 1, "region").otherwise("state").alias("level"),
        F.when(F.col("_gr") == 1, "All regions").otherwise(F.col("region")).alias("region"),
        F.when(F.col("_gs") == 1, "All states").otherwise(F.col("state")).alias("state"),
        "sales",
        "orders",
    )


def lead_growth(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Leads per month (counting joined order rows, so a lead with k orders counts k times)
    and percent growth over the previous month, 0 for the first month."""
    joined = leads.select("cust_name", "lead_date").join(orders.select("cust_name"), "cust_name", "left")
    monthly = joined.groupBy(
        F.year("lead_date").alias("lead_year"), F.month("lead_date").alias("lead_month")
    ).agg(F.count("*").alias("leads"))
    # One row per month: the ordered window runs over a bounded summary.
    prev = F.lag("leads").over(Window.orderBy("lead_year", "lead_month"))
    steps = monthly.withColumns({"_prev": prev, "_diff": (F.col("leads") - prev) * 10000})
    # Percent to two places, half-up: (diff * 100 * 100 / prev) rounded, then / 100.
    growth = (rounded_quotient("_diff", "_prev").cast("decimal(38,0)") / 100).cast("double")
    return steps.select("lead_year", "lead_month", "leads", F.coalesce(growth, F.lit(0.0)).alias("growth_pct"))


def geo_averages(joined: DataFrame) -> DataFrame:
    """Each order beside its month's mean amount in its city, state and region (2 places, half-up)."""
    base = joined.withColumn("_ym", F.trunc("order_date", "month"))
    place = ["_ym", "city", "state", "region"]
    cents = (F.col("sales_amt") * 100).cast("long")
    # The windows run over one row per month and place, and the orders are joined only once.
    means = base.groupBy(*place).agg(F.sum(cents).alias("_cents"), F.count("sales_amt").alias("_orders"))
    for level in ("city", "state", "region"):
        group = Window.partitionBy("_ym", level)
        means = means.withColumns({"_s": F.sum("_cents").over(group), "_n": F.sum("_orders").over(group)})
        means = means.withColumn(f"{level}_avg", decimal_mean_half_up("_s", "_n", 2).cast("decimal(14,2)"))
    out = null_safe_join(base, means.drop("_cents", "_orders", "_s", "_n"), place)
    return out.select(
        F.col("lead_cust_id").alias("cust_id"),
        "order_date",
        "sales_amt",
        "city",
        "state",
        "region",
        "city_avg",
        "state_avg",
        "region_avg",
    )


def monthly_extremes(joined: DataFrame) -> DataFrame:
    """Monthly total, smallest and largest order, and for each extreme the greatest value of
    each attribute among the orders at that amount (attributes maximised separately)."""
    amt = F.col("sales_amt")
    aggs = [
        F.sum(amt).cast("decimal(20,2)").alias("total_sales"),
        F.min(amt).alias("min_sale"),
        F.max(amt).alias("max_sale"),
    ]
    for short, col in ATTRS:
        # max over (-amount, attr): smallest amount first, then the greatest attribute among ties.
        aggs.append(F.max(F.struct((-amt).alias("a"), F.col(col).alias("v"))).getField("v").alias(f"min_{short}"))
        aggs.append(F.max(F.struct(amt.alias("a"), F.col(col).alias("v"))).getField("v").alias(f"max_{short}"))
    g = joined.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(*aggs)
    return g.select(
        "order_year",
        "order_month",
        "total_sales",
        "min_sale",
        *[f"min_{s}" for s, _ in ATTRS],
        "max_sale",
        *[f"max_{s}" for s, _ in ATTRS],
    )


def monthly_report(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Lead growth beside monthly extremes, paired by position; every sales month kept."""
    left = lead_growth(leads, orders)
    right = monthly_extremes(orders_with_leads(leads, orders))
    paired = pair_by_position(
        left, [F.col("lead_year"), F.col("lead_month")], right, [F.col("order_year"), F.col("order_month")], "right"
    )
    return paired.select(*left.columns, *right.columns)


def month_pivot(joined: DataFrame) -> DataFrame:
    """Sales by order year, state and city with a zero-filled column per calendar month."""
    m = F.month("order_date")
    cells = [
        F.coalesce(F.sum(F.when(m == i + 1, F.col("sales_amt"))), F.lit(0)).cast("decimal(20,2)").alias(name)
        for i, name in enumerate(MONTH_COLS)
    ]
    return joined.groupBy(F.year("order_date").alias("order_year"), "state", "city").agg(*cells)


#: Name of the view with one row per lead, for questions in SQL.
LEAD_VIEW = "leads_with_orders"

LEAD_CONVERSION_QUERY = f"""
SELECT sp_assigned, count(*) AS leads, count_if(orders > 0) AS converted,
       100.0D * count_if(orders > 0) / count(*) AS conversion_pct,
       sum(orders) AS orders, CAST(sum(sales) AS DECIMAL(20,2)) AS sales, avg(days_to_order) AS mean_days_to_order
FROM {LEAD_VIEW} GROUP BY sp_assigned
"""


def ask_leads(leads: DataFrame, orders: DataFrame, query: str) -> DataFrame:
    """Answer SQL over the view ``leads_with_orders``: each lead with its orders, sales and days to the first order."""
    per_name = orders.groupBy("cust_name").agg(
        F.count("*").alias("orders"), F.sum("sales_amt").alias("sales"), F.min("order_date").alias("_first")
    )
    leads.join(per_name, "cust_name", "left").select(
        *[leads[c] for c in leads.columns],
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("sales", F.lit(0)).cast("decimal(20,2)").alias("sales"),
        F.date_diff("_first", "lead_date").alias("days_to_order"),
    ).createOrReplaceTempView(LEAD_VIEW)
    return leads.sparkSession.sql(query)


def unmatched_customers(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer names found on one side only, with their row counts.

    ``lead_without_order`` lists leads that never ordered, ``order_without_lead``
    lists orders an inner join with the leads would lose.  Each side is
    counted per name first, so a very common name is one row before the
    anti-joins shuffle.
    """
    lead_rows = leads.groupBy("cust_name").agg(F.count("*").alias("row_count"))
    order_rows = orders.groupBy("cust_name").agg(F.count("*").alias("row_count"))
    no_order = lead_rows.join(order_rows.select("cust_name"), "cust_name", "left_anti")
    no_lead = order_rows.join(lead_rows.select("cust_name"), "cust_name", "left_anti")
    return no_order.withColumn("side", F.lit("lead_without_order")).unionByName(
        no_lead.withColumn("side", F.lit("order_without_lead"))
    ).select("side", "cust_name", "row_count")


def target_attainment(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly sales of every salesperson against their target, also where only one of the two exists.

    Orders and targets are stacked and summed by the same key, which needs one shuffle and
    no outer join. ``targets`` has sp_assigned, month and target_amt.
    """
    sold = orders.select("sp_assigned", month_start(F.col("order_date")).alias("month"), "sales_amt", F.lit(None).alias("target_amt"))
    wanted = targets.select("sp_assigned", "month", F.lit(None).alias("sales_amt"), "target_amt")
    return sold.unionByName(wanted).groupBy("sp_assigned", "month").agg(
        F.coalesce(F.sum("sales_amt"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
        F.sum("target_amt").cast("decimal(20,2)").alias("target_amt"),
    ).withColumn("attainment_pct", percent_of("sales", "target_amt"))


def customer_segments(leads: DataFrame, orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Scores from 1 to 5 of every customer for recency, frequency and sales, and the three as one segment.

    A customer is a lead with orders under its name. A score tells in which fifth the share
    of customers with strictly worse values falls, so equal values score the same. ``as_of``,
    by default the latest order date, only sets the day from which recency is counted.
    """
    as_of = as_of or orders.agg(F.max("order_date")).first()[0]
    per_name = orders.groupBy("cust_name").agg(
        F.max("order_date").alias("last_order"), F.count("*").alias("orders"), F.sum("sales_amt").alias("sales")
    )
    scored = leads.select("cust_id", "cust_name").join(per_name, "cust_name")
    ranked = {"recency_score": "last_order", "frequency_score": "orders", "sales_score": "sales"}
    for score, value in ranked.items():
        scored = global_ranks(scored, [F.col(value).asc()], **{score: "rank"})
    customers = max(1, scored.count())
    scored = scored.withColumns(
        {score: (1 + F.floor(5 * (F.col(score) - 1) / customers)).cast("int") for score in ranked}
    )
    return scored.select(
        "cust_id",
        "cust_name",
        "last_order",
        F.date_diff(F.lit(as_of).cast("date"), "last_order").alias("recency_days"),
        "orders",
        F.col("sales").cast("decimal(20,2)").alias("sales"),
        *ranked,
        F.concat(*(F.col(score).cast("string") for score in ranked)).alias("segment"),
    )


def rekey_orders(leads: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Swap the orders' load serial number for the lead's id; returns (rekeyed, orders without a lead)."""
    ids = leads.select("cust_name", "cust_id")
    body = orders.drop("cust_id")
    rekeyed = body.join(ids, "cust_name").select(
        "cust_id", "cust_name", "sp_assigned", "category", "order_date", "sales_amt"
    )
    lost = body.join(ids, "cust_name", "left_anti")
    return rekeyed, lost


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------


def _inputs(spark: SparkSession, source_dir: str):
    return read_table(spark, source_dir, "leads"), read_table(spark, source_dir, "lead_orders")


def _joined(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_with_leads(*_inputs(spark, source_dir))


def report_region_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order totals by region and state with labelled subtotals."""
    return region_rollup(_joined(spark, source_dir))


def report_lead_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads per month with percent growth."""
    return lead_growth(*_inputs(spark, source_dir))


def report_geo_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order beside its month's city, state and region averages."""
    return geo_averages(_joined(spark, source_dir))


def report_monthly_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly total with the smallest and largest order and their attributes."""
    return monthly_extremes(_joined(spark, source_dir))


def report_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly report: lead growth beside sales extremes, paired by position."""
    return monthly_report(*_inputs(spark, source_dir))


def report_month_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by year, state and city, one column per calendar month."""
    return month_pivot(_joined(spark, source_dir))


def report_lead_conversion(spark: SparkSession, source_dir: str, query: str = LEAD_CONVERSION_QUERY) -> DataFrame:
    """Leads, customers won, their speed and their sales per salesperson, or the answer to another query."""
    return ask_leads(*_inputs(spark, source_dir), query)


def report_customer_segments(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they ordered."""
    return customer_segments(*_inputs(spark, source_dir), as_of)


def leads_orders_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads without an order and orders without a lead, by customer name."""
    return unmatched_customers(*_inputs(spark, source_dir))


def lead_orders_rekey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders table, rekey it to lead ids through a staging table, and swap it in."""
    leads, orders = _inputs(spark, source_dir)
    db = catalog.job_database(spark, "sales")
    catalog.save_table(orders, f"{db}.lead_orders")
    rekeyed, lost = rekey_orders(leads, spark.table(f"{db}.lead_orders"))
    catalog.save_table(rekeyed, f"{db}.lead_orders_staged")
    log.info("orders lost for want of a lead: %d", lost.count())
    catalog.swap_in(spark, f"{db}.lead_orders_staged", f"{db}.lead_orders")
    return spark.table(f"{db}.lead_orders")


def leads_table_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the redundant postal code from the stored leads table and republish it."""
    leads = read_table(spark, source_dir, "leads")
    db = catalog.job_database(spark, "sales")
    catalog.save_table(leads, f"{db}.leads")
    stored = spark.table(f"{db}.leads")
    bad = stored.agg(
        F.count_if(F.col("cust_name").isNull()).alias("nulls"),
        (F.count("cust_name") - F.count_distinct("cust_name")).alias("repeats"),
    ).first()
    if bad.nulls or bad.repeats:
        raise ValueError(f"cust_name must be unique and not null: {bad.nulls} nulls, {bad.repeats} repeats")
    catalog.save_table(stored.drop("postal_code"), f"{db}.leads_staged")
    catalog.swap_in(spark, f"{db}.leads_staged", f"{db}.leads")
    return spark.table(f"{db}.leads")


# --------------------------------------------------------------------------
# Expected results as SQL (DuckDB)
# --------------------------------------------------------------------------

_JOINED = """
SELECT o.*, l.cust_id AS lead_cust_id, l.city, l.state, l.region
FROM lead_orders o JOIN leads l ON o.cust_name = l.cust_name
"""

REGION_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(region) = 1 THEN 'total' WHEN grouping(state) = 1 THEN 'region' ELSE 'state' END AS level,
       CASE WHEN grouping(region) = 1 THEN 'All regions' ELSE region END AS region,
       CASE WHEN grouping(state) = 1 THEN 'All states' ELSE state END AS state,
       sum(sales_amt) AS sales, count(*) AS orders
FROM ({_JOINED}) GROUP BY ROLLUP (region, state)
"""

LEAD_GROWTH_SQL = """
WITH m AS (
  SELECT CAST(year(lead_date) AS INTEGER) AS lead_year, CAST(month(lead_date) AS INTEGER) AS lead_month,
         count(*) AS leads
  FROM leads l LEFT JOIN lead_orders o ON l.cust_name = o.cust_name GROUP BY ALL
)
SELECT lead_year, lead_month, leads,
       coalesce(CASE WHEN d >= 0 THEN (2 * d + p) // (2 * p) ELSE -((2 * -d + p) // (2 * p)) END / 100.0, 0)::DOUBLE
         AS growth_pct
FROM (SELECT *, (leads - lag(leads) OVER w) * 10000 AS d, lag(leads) OVER w AS p
      FROM m WINDOW w AS (ORDER BY lead_year, lead_month))
"""



def _mean_cents_sql(level: str) -> str:
    w = f"OVER (PARTITION BY date_trunc('month', order_date), {level})"
    s, n = f"sum(CAST(sales_amt * 100 AS BIGINT)) {w}", f"count(sales_amt) {w}"
    return f"CAST(CAST((2 * {s} + {n}) // (2 * {n}) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS {level}_avg"


GEO_AVERAGES_SQL = f"""
SELECT lead_cust_id AS cust_id, order_date, sales_amt, city, state, region,
       {_mean_cents_sql('city')}, {_mean_cents_sql('state')}, {_mean_cents_sql('region')}
FROM ({_JOINED})
"""


def _extreme_sql(fn: str, attr: str) -> str:
    return f"max({attr}) FILTER (WHERE sales_amt = {fn}_amt)"


MONTHLY_EXTREMES_SQL = f"""
WITH j AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         min(sales_amt) OVER (PARTITION BY year(order_date), month(order_date)) AS min_amt,
         max(sales_amt) OVER (PARTITION BY year(order_date), month(order_date)) AS max_amt
  FROM ({_JOINED})
)
SELECT order_year, order_month, sum(sales_amt) AS total_sales,
       min(sales_amt) AS min_sale,
       {_extreme_sql('min', 'category')} AS min_category, {_extreme_sql('min', 'sp_assigned')} AS min_sp,
       {_extreme_sql('min', 'city')} AS min_city, {_extreme_sql('min', 'state')} AS min_state,
       {_extreme_sql('min', 'region')} AS min_region,
       max(sales_amt) AS max_sale,
       {_extreme_sql('max', 'category')} AS max_category, {_extreme_sql('max', 'sp_assigned')} AS max_sp,
       {_extreme_sql('max', 'city')} AS max_city, {_extreme_sql('max', 'state')} AS max_state,
       {_extreme_sql('max', 'region')} AS max_region
FROM j GROUP BY order_year, order_month
"""

MONTHLY_SALES_SQL = f"""
WITH g AS ({LEAD_GROWTH_SQL}),
e AS ({MONTHLY_EXTREMES_SQL}),
gn AS (SELECT *, row_number() OVER (ORDER BY lead_year, lead_month) AS n FROM g),
en AS (SELECT *, row_number() OVER (ORDER BY order_year, order_month) AS n FROM e)
SELECT gn.lead_year, gn.lead_month, gn.leads, gn.growth_pct, en.* EXCLUDE (n)
FROM en LEFT JOIN gn ON gn.n = en.n
"""

_MONTHS_SQL = ",\n".join(
    f"CAST(coalesce(sum(sales_amt) FILTER (WHERE month(order_date) = {i + 1}), 0) AS DECIMAL(20,2)) AS {m}"
    for i, m in enumerate(MONTH_COLS)
)
MONTH_PIVOT_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, state, city,
{_MONTHS_SQL}
FROM ({_JOINED}) GROUP BY ALL
"""

REKEYED_ORDERS_SQL = """
SELECT l.cust_id, o.cust_name, o.sp_assigned, o.category, o.order_date, o.sales_amt
FROM lead_orders o JOIN leads l ON o.cust_name = l.cust_name
"""

UNMATCHED_CUSTOMERS_SQL = """
SELECT 'lead_without_order' AS side, cust_name, count(*) AS row_count FROM leads l
WHERE NOT EXISTS (SELECT 1 FROM lead_orders o WHERE o.cust_name = l.cust_name) GROUP BY cust_name
UNION ALL
SELECT 'order_without_lead' AS side, cust_name, count(*) AS row_count FROM lead_orders o
WHERE NOT EXISTS (SELECT 1 FROM leads l WHERE l.cust_name = o.cust_name) GROUP BY cust_name
"""

REPAIRED_LEADS_SQL = """
SELECT cust_id, cust_name, sp_assigned, city, state, region, lead_date FROM leads
"""

LEAD_CONVERSION_SQL = """
WITH won AS (
  SELECT l.cust_id, l.sp_assigned, min(o.order_date) - l.lead_date AS days, count(o.cust_name) AS orders,
         coalesce(sum(o.sales_amt), 0) AS sales
  FROM leads l LEFT JOIN lead_orders o USING (cust_name)
  GROUP BY l.cust_id, l.cust_name, l.sp_assigned, l.lead_date
)
SELECT sp_assigned, count(*) AS leads, count(*) FILTER (WHERE orders > 0) AS converted,
       100.0 * count(*) FILTER (WHERE orders > 0) / count(*) AS conversion_pct,
       sum(orders) AS orders, sum(sales) AS sales, avg(days) AS mean_days_to_order
FROM won GROUP BY sp_assigned
"""

CUSTOMER_SEGMENTS_SQL = """
WITH customers AS (
  SELECT l.cust_id, l.cust_name, max(o.order_date) AS last_order, count(*) AS orders, sum(o.sales_amt) AS sales
  FROM leads l JOIN lead_orders o ON o.cust_name = l.cust_name GROUP BY l.cust_id, l.cust_name
),
scored AS (
  SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS sales_score
  FROM customers
)
SELECT cust_id, cust_name, last_order, CAST((SELECT max(order_date) FROM lead_orders) - last_order AS INTEGER) AS recency_days,
       orders, sales, recency_score, frequency_score, sales_score,
       concat(recency_score, frequency_score, sales_score) AS segment
FROM scored
"""
