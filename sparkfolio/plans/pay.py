"""Pay-change history: latest rows, a per-employee scorecard, and table validation.

The scorecard needs each change's predecessor, so it runs one window
partitioned by employee and ordered by date and salary, then a single
grouped aggregate.  The growth rank over all employees uses the
range-partitioned ranking of :mod:`sparkfolio.operators.ordering` instead of
an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.dates import whole_months
from sparkfolio.functions.numbers import round_half_up
from sparkfolio.operators.ordering import global_ranks
from sparkfolio.sources import catalog
from sparkfolio.sources.tables import read_table

EMP = "employee_id"

STAFF_DDL = "employee_id BIGINT NOT NULL, emp_name STRING NOT NULL, join_date DATE NOT NULL, department STRING NOT NULL"
PAY_DDL = "employee_id BIGINT NOT NULL, change_date DATE NOT NULL, salary DECIMAL(10,2) NOT NULL, promotion STRING"

#: So many copies of a repeated row are made from one array.
_COPIES = 10_000

RULES = [
    "staff_id_unique",
    "staff_not_null",
    "pay_not_null",
    "pay_known_employee",
    "pay_repeated_row",
    "pay_before_join",
]


# --------------------------------------------------------------------------
# DataFrame functions
# --------------------------------------------------------------------------


def latest_rows(pay: DataFrame) -> DataFrame:
    """Rows on each employee's latest change date; ties and identical repeats all stay.

    The latest date is a partially aggregated ``max`` joined back on
    ``(employee_id, change_date)``, which a hot employee cannot overload.
    """
    latest = pay.groupBy(EMP).agg(F.max("change_date").alias("change_date"))
    return pay.join(latest, [EMP, "change_date"]).select(EMP, "change_date", "salary", "promotion")


def scorecard(pay: DataFrame, staff: DataFrame) -> DataFrame:
    """Per staff employee: latest salary, promotions, largest rise, never-fell flag,
    mean whole months between changes and growth rank (last salary over first, descending,
    ties by earlier first change).  Employees without changes stay, with NULL measures."""
    known = pay.join(staff.select(EMP), EMP, "left_semi")
    w = Window.partitionBy(EMP).orderBy("change_date", "salary")
    steps = known.select(
        EMP,
        "change_date",
        "salary",
        "promotion",
        F.lag("salary").over(w).alias("prev_salary"),
        F.lag("change_date").over(w).alias("prev_date"),
    )
    order_key = F.struct("change_date", "salary")
    # A salary of zero has no growth; its rises and ranks are NULL.
    rise = F.try_divide((F.col("salary") - F.col("prev_salary")) * 100, F.col("prev_salary"))
    per_emp = steps.groupBy(EMP).agg(
        F.max_by("salary", order_key).alias("latest_salary"),
        F.min_by("salary", order_key).alias("_first_salary"),
        F.min("change_date").alias("_first_date"),
        F.count_if(F.col("promotion") == "Yes").alias("promotions"),
        F.max(round_half_up(rise, 2)).cast("double").alias("max_rise_pct"),
        F.count_if(F.col("salary") < F.col("prev_salary")).alias("_falls"),
        F.avg(whole_months(F.col("prev_date"), F.col("change_date"))).cast("double").alias("mean_gap_months"),
    ).withColumn("_growth", F.try_divide("latest_salary", "_first_salary"))
    ranked = global_ranks(
        per_emp, [F.col("_growth").desc(), F.col("_first_date").asc()], growth_rank="rank"
    )
    card = staff.select(EMP, "emp_name").join(ranked, EMP, "left")
    return card.select(
        EMP,
        "emp_name",
        "latest_salary",
        F.coalesce("promotions", F.lit(0)).cast("bigint").alias("promotions"),
        "max_rise_pct",
        F.when(F.col("_falls") > 0, "N").otherwise("Y").alias("never_fell"),
        "mean_gap_months",
        F.col("growth_rank").cast("int").alias("growth_rank"),
    )


def department_payroll(pay: DataFrame, staff: DataFrame) -> DataFrame:
    """Headcount and payroll of every department at each month's end, up to the last change of all.

    An employee's pay at a month's end is that of the latest change, the highest one if
    several share its date. Only months in which pay changed are rows: each adds its
    difference to the department, and running sums over the departments' months do the rest.
    """
    known = pay.filter(F.col("change_date").isNotNull() & F.col("salary").isNotNull()).join(
        staff.select(EMP, "department").distinct(), EMP
    )
    month = F.trunc("change_date", "month").alias("month")
    latest = known.groupBy("department", EMP, month).agg(
        F.max(F.struct("change_date", "salary"))["salary"].alias("salary")
    )
    previous = F.lag("salary").over(Window.partitionBy("department", EMP).orderBy("month"))
    steps = latest.select(
        "department", "month", (F.col("salary") - F.coalesce(previous, F.lit(0))).alias("more"),
        previous.isNull().cast("int").alias("joined"),
    )
    by_month = steps.groupBy("department", "month").agg(F.sum("more").alias("more"), F.sum("joined").alias("joined"))
    # From here on there is at most one row per department and month.
    so_far = Window.partitionBy("department").orderBy("month")
    last = by_month.agg(F.max("month").alias("_last"))
    totals = by_month.join(F.broadcast(last)).select(  # one row
        "department", "month", F.sum("joined").over(so_far).alias("headcount"),
        F.sum("more").over(so_far).cast("decimal(20,2)").alias("payroll"),
        F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.col("_last")).alias("_until"),
    )
    months = F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH")))
    return totals.select("department", months.alias("month"), "headcount", "payroll")


def flag_staff(staff: DataFrame) -> DataFrame:
    """Staff rows with the array of rules each breaks."""
    counts = staff.groupBy(EMP).agg(F.count("*").alias("_n"))
    any_null = F.lit(False)
    for c in staff.columns:
        any_null = any_null | F.col(c).isNull()
    flagged = staff.join(counts, EMP, "left")
    rules = F.array_compact(
        F.array(
            F.when(F.col("_n") > 1, F.lit("staff_id_unique")),
            F.when(any_null, F.lit("staff_not_null")),
        )
    )
    return flagged.withColumn("failed_rules", rules).drop("_n")


def flag_pay(pay: DataFrame, staff: DataFrame) -> DataFrame:
    """Pay rows with the array of rules each breaks.

    Identical rows are grouped and counted (partial aggregation) and expanded
    again, the first copy clean and later copies flagged as repeats, so no
    window over a hot repeated row is needed. They are expanded in two steps,
    since one array for millions of copies would have to fit in memory.
    """
    cols = pay.columns
    copies = pay.groupBy(*cols).agg(F.count("*").alias("_n"))
    some = copies.select(*cols, "_n", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(_COPIES))).alias("_from"))
    until = F.least(F.col("_from") + _COPIES, "_n") - 1
    rows = some.select(*cols, F.explode(F.sequence("_from", until)).alias("_copy"))
    joins = staff.groupBy(EMP).agg(F.min("join_date").alias("_join_date"), F.lit(True).alias("_known"))
    rows = rows.join(joins, EMP, "left")
    rules = F.array_compact(
        F.array(
            F.when(F.col("change_date").isNull() | F.col("salary").isNull(), F.lit("pay_not_null")),
            F.when(F.col("_known").isNull(), F.lit("pay_known_employee")),
            F.when(F.col("_copy") > 0, F.lit("pay_repeated_row")),
            F.when(F.col("change_date") < F.col("_join_date"), F.lit("pay_before_join")),
        )
    )
    return rows.withColumn("failed_rules", rules).select(*cols, "failed_rules")


def violation_counts(*flagged: DataFrame, rules=RULES) -> DataFrame:
    """One row per rule with the number of rows breaking it (0 when none)."""
    spark = flagged[0].sparkSession
    exploded = None
    for f in flagged:
        e = f.select(F.explode("failed_rules").alias("rule"))
        exploded = e if exploded is None else exploded.unionByName(e)
    counts = exploded.groupBy("rule").agg(F.count("*").alias("violations"))
    names = spark.createDataFrame([(r,) for r in rules], "rule string")
    return names.join(counts, "rule", "left").select(
        "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------


def pay_latest_per_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest pay change rows of each employee, ties kept."""
    return latest_rows(read_table(spark, source_dir, "pay_changes"))


def pay_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-employee pay scorecard."""
    return scorecard(read_table(spark, source_dir, "pay_changes"), read_table(spark, source_dir, "staff"))


def pay_department_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount and payroll of every department at each month's end."""
    return department_payroll(read_table(spark, source_dir, "pay_changes"), read_table(spark, source_dir, "staff"))


def pay_history_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check staff and pay rows against their rules; load passing rows into typed tables and
    failing rows, with the rule names, into quarantine tables; return the violation counts."""
    staff = read_table(spark, source_dir, "staff")
    pay = read_table(spark, source_dir, "pay_changes")
    db = catalog.job_database(spark, "pay")
    catalog.create_typed_table(spark, f"{db}.staff", STAFF_DDL, key=[EMP])
    catalog.create_typed_table(spark, f"{db}.pay_changes", PAY_DDL, references={EMP: f"{db}.staff"})
    fs = flag_staff(staff)
    fp = flag_pay(pay, staff)
    clean = F.size("failed_rules") == 0
    fs.filter(clean).select(*staff.columns).write.insertInto(f"{db}.staff")
    fp.filter(clean).select(*pay.columns).write.insertInto(f"{db}.pay_changes")
    catalog.save_table(fs.filter(~clean), f"{db}.staff_quarantine")
    catalog.save_table(fp.filter(~clean), f"{db}.pay_changes_quarantine")
    return violation_counts(
        spark.table(f"{db}.staff_quarantine"), spark.table(f"{db}.pay_changes_quarantine")
    )


# --------------------------------------------------------------------------
# Expected results as SQL (DuckDB)
# --------------------------------------------------------------------------

LATEST_ROWS_SQL = """
SELECT employee_id, change_date, salary, promotion FROM pay_changes
QUALIFY change_date = max(change_date) OVER (PARTITION BY employee_id)
"""

SCORECARD_SQL = """
WITH p AS (
  SELECT *, lag(salary) OVER w AS prev_salary, lag(change_date) OVER w AS prev_date,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY employee_id) AS n
  FROM pay_changes WHERE employee_id IN (SELECT employee_id FROM staff)
  WINDOW w AS (PARTITION BY employee_id ORDER BY change_date, salary)
),
e AS (
  SELECT employee_id,
         max(salary) FILTER (WHERE rn = n) AS latest_salary,
         max(salary) FILTER (WHERE rn = 1) AS first_salary,
         min(change_date) AS first_date,
         count(*) FILTER (WHERE promotion = 'Yes') AS promotions,
         max(round((salary - prev_salary) * 100 / prev_salary, 2))::DOUBLE AS max_rise_pct,
         count(*) FILTER (WHERE salary < prev_salary) AS falls,
         avg(12 * (year(change_date) - year(prev_date)) + month(change_date) - month(prev_date)
             - CASE WHEN day(change_date) < day(prev_date) THEN 1 ELSE 0 END)::DOUBLE AS mean_gap_months
  FROM p GROUP BY employee_id
),
r AS (
  SELECT *, rank() OVER (ORDER BY CAST(latest_salary AS DECIMAL(38,18)) / first_salary DESC, first_date)
         AS growth_rank
  FROM e
)
SELECT s.employee_id, s.emp_name, r.latest_salary, coalesce(r.promotions, 0)::BIGINT AS promotions,
       r.max_rise_pct, CASE WHEN r.falls > 0 THEN 'N' ELSE 'Y' END AS never_fell,
       r.mean_gap_months, CAST(r.growth_rank AS INTEGER) AS growth_rank
FROM staff s LEFT JOIN r USING (employee_id)
"""

VIOLATIONS_SQL = """
WITH staff_n AS (SELECT employee_id, count(*) AS n FROM staff GROUP BY employee_id),
joins AS (SELECT employee_id, min(join_date) AS join_date FROM staff GROUP BY employee_id),
pay_copies AS (SELECT *, row_number() OVER (PARTITION BY employee_id, change_date, salary, promotion) AS copy_no
               FROM pay_changes)
SELECT 'staff_id_unique' AS rule,
       (SELECT count(*) FROM staff JOIN staff_n USING (employee_id) WHERE n > 1)::BIGINT AS violations
UNION ALL SELECT 'staff_not_null', (SELECT count(*) FROM staff WHERE employee_id IS NULL OR emp_name IS NULL
       OR join_date IS NULL OR department IS NULL)::BIGINT
UNION ALL SELECT 'pay_not_null', (SELECT count(*) FROM pay_changes WHERE change_date IS NULL OR salary IS NULL)::BIGINT
UNION ALL SELECT 'pay_known_employee', (SELECT count(*) FROM pay_changes p
       WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.employee_id = p.employee_id))::BIGINT
UNION ALL SELECT 'pay_repeated_row', (SELECT count(*) FROM pay_copies WHERE copy_no > 1)::BIGINT
UNION ALL SELECT 'pay_before_join', (SELECT count(*) FROM pay_changes p JOIN joins j USING (employee_id)
       WHERE p.change_date < j.join_date)::BIGINT
"""

DEPARTMENT_PAYROLL_SQL = """
WITH known AS (SELECT DISTINCT p.employee_id, s.department, p.change_date, p.salary
               FROM pay_changes p JOIN staff s USING (employee_id)),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(change_date)), date_trunc('month', max(change_date)),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM known),
pay AS (
  SELECT m.month, k.department, k.employee_id, max_by(k.salary, (k.change_date, k.salary)) AS salary
  FROM months m JOIN known k ON k.change_date <= last_day(m.month) GROUP BY ALL
)
SELECT department, month, count(*) AS headcount, CAST(sum(salary) AS DECIMAL(20,2)) AS payroll FROM pay GROUP BY ALL
"""
