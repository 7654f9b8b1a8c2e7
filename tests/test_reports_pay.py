import datetime as dt
from decimal import Decimal

import pytest

from sparkfolio.plans import pay, reports
from sparkfolio.sources import catalog
from tests.oracle import assert_matches

CASES = [
    (reports.report_customer_segments, reports.CUSTOMER_SEGMENTS_SQL),
    (pay.pay_department_payroll, pay.DEPARTMENT_PAYROLL_SQL),
    (reports.report_region_rollup, reports.REGION_ROLLUP_SQL),
    (reports.leads_orders_unmatched, reports.UNMATCHED_CUSTOMERS_SQL),
    (reports.report_lead_growth, reports.LEAD_GROWTH_SQL),
    (reports.report_geo_averages, reports.GEO_AVERAGES_SQL),
    (reports.report_monthly_extremes, reports.MONTHLY_EXTREMES_SQL),
    (reports.report_monthly_sales, reports.MONTHLY_SALES_SQL),
    (reports.report_lead_conversion, reports.LEAD_CONVERSION_SQL),
    (reports.report_month_pivot, reports.MONTH_PIVOT_SQL),
    (reports.lead_orders_rekey, reports.REKEYED_ORDERS_SQL),
    (reports.leads_table_repair, reports.REPAIRED_LEADS_SQL),
    (pay.pay_latest_per_employee, pay.LATEST_ROWS_SQL),
    (pay.pay_scorecard, pay.SCORECARD_SQL),
    (pay.pay_history_validate, pay.VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, odd, job, sql):
    assert_matches(job(spark, sf), sql, sf)
    assert_matches(job(spark, odd), sql, odd)


def _d(s):
    return dt.date.fromisoformat(s)


def test_equal_customers_score_the_same(spark):
    leads = spark.createDataFrame([(i, name) for i, name in enumerate("AABCDX")], "cust_id bigint, cust_name string")
    rows = [("A", _d("2022-03-01"), 5), ("B", _d("2022-03-01"), 5), ("C", _d("2022-01-01"), 9), ("D", _d("2022-04-01"), 1)]
    rows += [("D", _d("2022-02-01"), 1), ("nobody", _d("2022-05-01"), 99)]
    orders = spark.createDataFrame(rows, "cust_name string, order_date date, sales_amt int")
    orders = orders.withColumn("sales_amt", orders.sales_amt.cast("decimal(10,2)"))
    got = {r.cust_id: (r.recency_days, r.segment) for r in reports.customer_segments(leads, orders).collect()}
    assert got == {0: (61, "212"), 1: (61, "212"), 2: (61, "212"), 3: (120, "115"), 4: (30, "551")}
    early = reports.customer_segments(leads, orders, _d("2022-04-01")).where("cust_id = 4").first()
    assert (early.recency_days, early.orders) == (0, 2)


PAY = "employee_id bigint, change_date date, salary decimal(10,2), promotion string"
STAFF = "employee_id bigint, emp_name string, join_date date, department string"


def test_scorecard_of_a_worked_history(spark):
    """A made-up history with answers worked out by hand: a steady rise, a fall, and pay that starts at zero."""
    people = {31: "Ines Okafor", 47: "Tomas Lindqvist", 52: "Mirel Dancu", 68: "Yuto Abara"}
    staff = spark.createDataFrame([(e, n, _d("2011-03-01"), "Harbour") for e, n in people.items()], STAFF)
    rows = [
        (31, "2011-03-01", "2000.00", "No"), (31, "2011-09-01", "2500.00", "Yes"), (31, "2012-11-01", "3000.00", "Yes"),
        (47, "2012-01-15", "4000.00", "No"), (47, "2012-04-15", "3000.00", None), (47, "2012-05-14", "3900.00", "Yes"),
        (52, "2013-06-01", "0.00", "No"), (52, "2013-08-01", "1800.00", "No"),
    ]
    changes = spark.createDataFrame([(e, _d(d), Decimal(s), p) for e, d, s, p in rows], PAY)
    got = {r.employee_id: tuple(r)[2:] for r in pay.scorecard(changes, staff).collect()}
    assert got == {
        31: (Decimal("3000.00"), 2, 25.0, "Y", 10.0, 1),
        47: (Decimal("3900.00"), 1, 30.0, "N", 1.5, 2),
        52: (Decimal("1800.00"), 0, None, "Y", 2.0, 3),
        68: (None, 0, None, "Y", None, None),
    }


def test_missing_join_date_is_not_an_unknown_employee(spark):
    staff = spark.createDataFrame([(1, "A", None, "D")], STAFF)
    changes = spark.createDataFrame([(e, _d("2020-01-01"), Decimal(1), "No") for e in (1, 2)], PAY)
    assert {r.employee_id: r.failed_rules for r in pay.flag_pay(changes, staff).collect()} == {
        1: [], 2: ["pay_known_employee"],
    }


def test_typed_tables_declare_their_keys(spark):
    db = catalog.job_database(spark, "keys")
    catalog.create_typed_table(spark, f"{db}.t", "a INT NOT NULL", key=["a"], references={"a": f"{db}.other"})
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {db}.t").collect()}
    assert found["primary_key"] == "a" and found["references.a"] == f"{db}.other"


def test_callers_can_ask_the_lead_view(spark, sf):
    assert reports.report_lead_conversion(spark, sf, "SELECT count(*) AS n FROM leads_with_orders").first().n > 0


def test_single_change_history(spark):
    staff = spark.createDataFrame([(1, "A", _d("2020-01-01"), "D")], "employee_id bigint, emp_name string, join_date date, department string")
    changes = spark.createDataFrame(
        [(1, _d("2020-01-01"), Decimal("100.00"), "No")],
        "employee_id bigint, change_date date, salary decimal(10,2), promotion string",
    )
    r = pay.scorecard(changes, staff).first()
    assert (r.max_rise_pct, r.mean_gap_months, r.never_fell, r.growth_rank) == (None, None, "Y", 1)


def test_extreme_ties_take_attributes_separately(spark):
    leads = spark.createDataFrame(
        [(1, "a", "s", "C1", "S1", "R", _d("2022-01-01"), None), (2, "b", "s", "C2", "S2", "R", _d("2022-01-01"), None)],
        "cust_id bigint, cust_name string, sp_assigned string, city string, state string, region string, "
        "lead_date date, postal_code string",
    )
    orders = spark.createDataFrame(
        [(9, "a", "A", "cat1", _d("2022-01-05"), Decimal("500.00")), (9, "b", "B", "cat0", _d("2022-01-06"), Decimal("500.00"))],
        "cust_id bigint, cust_name string, sp_assigned string, category string, order_date date, sales_amt decimal(10,2)",
    )
    r = reports.monthly_extremes(reports.orders_with_leads(leads, orders)).first()
    assert (r.max_sp, r.max_category, r.max_city) == ("B", "cat1", "C2")


def test_a_row_with_very_many_copies(spark):
    staff = spark.createDataFrame([(1, "A", _d("2020-01-01"), "D")], STAFF)
    change = spark.createDataFrame([(1, _d("2020-01-01"), Decimal("100.00"), "No")], PAY)
    copies = change.selectExpr("*", "explode(sequence(1, 25001)) AS n").drop("n")
    counts = {tuple(r.failed_rules): r["count"] for r in pay.flag_pay(copies, staff).groupBy("failed_rules").count().collect()}
    assert counts == {(): 1, ("pay_repeated_row",): 25_000}


def test_payroll_of_a_worked_history(spark):
    """Made-up pay: a raise in mid-month, two changes on one day, a quiet month and someone who joins later."""
    staff = spark.createDataFrame([(1, "A", None, "D"), (2, "B", None, "D"), (3, "C", None, "E")], STAFF)
    rows = [(1, "2020-01-31", 100), (1, "2020-01-31", 90), (1, "2020-03-01", 120), (1, "2020-03-02", 80), (2, "2020-03-15", 50),
            (3, "2020-02-01", 10), (3, "2020-02-01", 10), (9, "2025-01-01", 7)]
    changes = spark.createDataFrame([(e, _d(d), Decimal(s), "No") for e, d, s in rows], PAY)
    found = sorted((r.department, str(r.month), r.headcount, int(r.payroll)) for r in pay.department_payroll(changes, staff).collect())
    assert found == [
        ("D", "2020-01-01", 1, 100), ("D", "2020-02-01", 1, 100), ("D", "2020-03-01", 2, 130),
        ("E", "2020-02-01", 1, 10), ("E", "2020-03-01", 1, 10),
    ]


def test_attainment_without_sales_or_target(spark):
    orders = spark.createDataFrame([("a", _d("2022-01-09"), Decimal("5.00")), ("b", _d("2022-02-01"), Decimal("3.00"))],
                                   "sp_assigned string, order_date date, sales_amt decimal(10,2)")
    targets = spark.createDataFrame([("a", _d("2022-01-01"), Decimal("0.00")), ("c", _d("2022-01-01"), Decimal("4.00"))],
                                    "sp_assigned string, month date, target_amt decimal(20,2)")
    found = {r.sp_assigned: (r.sales, r.target_amt, r.attainment_pct) for r in reports.target_attainment(orders, targets).collect()}
    assert found == {"a": (5, 0, None), "b": (3, None, None), "c": (0, 4, 0.0)}
