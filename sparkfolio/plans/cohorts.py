"""Cohort retention over spells (one row per entity and served term).

An entity's *first term* is its earliest start; a *period* is the number of
whole years from then to an activity date.  Retention counts distinct entities
per (cohort, period); the cohort size is that count at the cohort's smallest
period.  Two activity notions are offered: starting a term, and being in a
term on a year end (December 31).

Scale notes: the first term is a grouped aggregate joined back (partial
aggregation and AQE skew joins cope with a hot entity); year ends are
generated per spell with ``sequence``/``explode_outer`` (a narrow Generate,
no range join); distinct counts run as Spark's two-level aggregate; windows
only ever run over the small (cohort, period) aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.dates import century, whole_years
from sparkfolio.sources.tables import read_table

ENTITY = "id_bioguide"


# --------------------------------------------------------------------------
# DataFrame functions
# --------------------------------------------------------------------------


def first_terms(terms: DataFrame) -> DataFrame:
    """``(id_bioguide, first_term)``: each entity's earliest term start."""
    return terms.groupBy(ENTITY).agg(F.min("term_start").alias("first_term"))


def first_term_state(terms: DataFrame) -> DataFrame:
    """Each entity's first term date and the state of that term.

    ``min`` over ``(term_start, state)`` structs picks the earliest start and,
    among terms starting that day, the smallest state, in one partial-aggregating pass.
    """
    first = F.min(F.struct("term_start", "state"))
    return terms.groupBy(ENTITY).agg(first.alias("f")).select(
        ENTITY, F.col("f.term_start").alias("first_term"), F.col("f.state").alias("first_state")
    )


def with_first_term(terms: DataFrame) -> DataFrame:
    """Terms with whole-row repeats removed and their entity's ``first_term`` attached."""
    spells = terms.distinct()
    return spells.join(first_terms(spells), ENTITY)


def term_periods(terms: DataFrame) -> DataFrame:
    """Every (deduplicated) term with its first term date and the start's period."""
    return with_first_term(terms).select(
        ENTITY,
        "term_start",
        "term_end",
        "state",
        "first_term",
        whole_years(F.col("first_term"), F.col("term_start")).alias("period"),
    )


def year_end_dates(start: str, end: str, month: int = 12, day: int = 31):
    """Array of the ``month``/``day`` dates inside ``[start, end]``; NULL when there are none.

    A NULL end matches no date.  ``sequence`` would count down when the range
    is empty, so that case is guarded explicitly.
    """
    s, e = F.col(start), F.col(end)
    first_year = F.year(s) + F.when(F.make_date(F.year(s), F.lit(month), F.lit(day)) < s, 1).otherwise(0)
    last_year = F.year(e) - F.when(F.make_date(F.year(e), F.lit(month), F.lit(day)) > e, 1).otherwise(0)
    years = F.sequence(first_year, last_year)
    dates = F.transform(years, lambda y: F.make_date(y, F.lit(month), F.lit(day)))
    return F.when(e.isNotNull() & (last_year >= first_year), dates)


def year_end_snapshots(terms: DataFrame) -> DataFrame:
    """One row per term and December 31 it spans; a term spanning none keeps one NULL-dated row."""
    spells = with_first_term(terms)
    expanded = spells.select(
        ENTITY,
        "term_start",
        "term_end",
        "first_term",
        F.explode_outer(year_end_dates("term_start", "term_end")).alias("snapshot_date"),
    )
    return expanded.select(
        ENTITY,
        "term_start",
        "term_end",
        "first_term",
        "snapshot_date",
        whole_years(F.col("first_term"), F.col("term_start")).alias("start_period"),
        whole_years(F.col("first_term"), F.col("snapshot_date")).alias("snapshot_period"),
    )


def service_spells(terms: DataFrame) -> DataFrame:
    """Unbroken spells of service, one row each, with the days since the spell before.

    A term continues a spell if it starts by the day after the latest end so far, or
    follows a term without an end. Ends of earlier spells need no separate care: every
    later term starts after them anyway. A spell whose last term has no end has none.
    """
    order = Window.partitionBy(ENTITY).orderBy("term_start", F.col("term_end").asc_nulls_last())
    latest_end = F.max("term_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.lag("term_end").over(order).isNotNull() & (F.col("term_start") > F.date_add(latest_end, 1))
    placed = terms.distinct().withColumns({"opens": opens.cast("int"), "place": F.row_number().over(order)})
    numbered = placed.withColumn("spell_no", (F.sum(F.coalesce("opens", F.lit(0))).over(order) + 1).cast("int"))
    spells = numbered.groupBy(ENTITY, "spell_no").agg(
        F.min("term_start").alias("spell_start"),
        F.when(F.max_by("term_end", "place").isNotNull(), F.max("term_end")).alias("spell_end"),
        F.count("*").alias("terms"),
        F.array_sort(F.collect_set("term_type")).alias("term_types"),
        F.array_sort(F.collect_set("state")).alias("states"),
        F.array_sort(F.collect_set("party")).alias("parties"),
    )
    end_before = F.lag("spell_end").over(Window.partitionBy(ENTITY).orderBy("spell_no"))
    return spells.withColumn("break_days", F.date_diff("spell_start", end_before))


def retention(activity: DataFrame, cohort_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Retention table from ``(id_bioguide, *cohort_cols, period)`` activity rows.

    ``cohort_retained`` counts distinct entities per cohort and period,
    ``cohort_size`` is that count at the cohort's smallest period and
    ``pct_retained`` their ratio as a fraction.  A NULL cohort key is a
    cohort of its own.  Periods with nobody have no row.
    """
    cohort_cols = list(cohort_cols)
    counts = activity.groupBy(*cohort_cols, "period").agg(
        F.count_distinct(ENTITY).alias("cohort_retained")
    )
    if cohort_cols:
        # The window runs over the (cohort, period) aggregate, never over fact rows.
        w = Window.partitionBy(*cohort_cols).orderBy("period")
        sized = counts.withColumn("cohort_size", F.first("cohort_retained").over(w))
    else:
        size = counts.agg(F.min_by("cohort_retained", "period").alias("cohort_size"))
        sized = counts.crossJoin(F.broadcast(size))  # one row
    return sized.select(
        *cohort_cols,
        F.col("period").cast("int").alias("period"),
        F.col("cohort_retained").cast("bigint").alias("cohort_retained"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        (F.col("cohort_retained") / F.col("cohort_size")).cast("double").alias("pct_retained"),
    )


def start_activity(terms: DataFrame) -> DataFrame:
    """Activity = starting a term; the period is measured to the term start."""
    return term_periods(terms).select(ENTITY, "first_term", "state", "period")


def active_activity(terms: DataFrame) -> DataFrame:
    """Activity = in office on a year end; no year end counts as period 0."""
    return year_end_snapshots(terms).select(
        ENTITY, "first_term", F.coalesce("snapshot_period", F.lit(0)).alias("period")
    )


def wide_start_retention(terms: DataFrame, periods=(0, 1, 2)) -> DataFrame:
    """Start-based retention per entry-year cohort, one percent column per period.

    ``cohort_size`` is the count at period 0; ``pct_<p>`` is ``100 * count / size``
    and NULL when the period has nobody.  Periods are filtered before counting.
    """
    act = start_activity(terms).filter(F.col("period").isin(*periods))
    counts = act.groupBy(F.year("first_term").alias("first_year"), "period").agg(
        F.count_distinct(ENTITY).alias("n")
    )
    size = F.max(F.when(F.col("period") == 0, F.col("n")))
    cells = [
        (100.0 * F.max(F.when(F.col("period") == p, F.col("n"))) / size).alias(f"pct_{p}")
        for p in periods
    ]
    return counts.groupBy("first_year").agg(size.cast("bigint").alias("cohort_size"), *cells).select(
        F.col("first_year").cast("int"), "cohort_size", *[F.col(f"pct_{p}").cast("double") for p in periods]
    )


def house_to_senate(terms: DataFrame, horizons=(5, 10, 15)) -> DataFrame:
    """Share of representatives who started a Senate term within so many years, per century of entry.

    A lawmaker counts for a horizon only if the table reaches that many years past their
    first House term; otherwise those who still may move would count as having stayed.
    """
    start = F.col("term_start")
    first = terms.filter("term_type = 'rep'").groupBy(ENTITY).agg(F.min(start).alias("first_rep"))
    senate = terms.filter("term_type = 'sen'").select(ENTITY, "term_start")
    later = first.join(senate, ENTITY).filter(start > F.col("first_rep")).groupBy(ENTITY).agg(F.min(start).alias("_moved"))
    careers = first.join(later, ENTITY, "left").join(F.broadcast(terms.agg(F.max(start).alias("_last"))))  # one row
    horizon = F.explode(F.array(*map(F.lit, horizons))).alias("horizon")
    counted = careers.select(
        century(F.col("first_rep")).alias("first_century"), horizon,
        whole_years(F.col("first_rep"), F.col("_last")).alias("_seen"),
        whole_years(F.col("first_rep"), F.col("_moved")).alias("_after"),
    ).filter(F.col("_seen") >= F.col("horizon"))
    return counted.groupBy("first_century", "horizon").agg(
        F.count("*").alias("reps"), F.count_if(F.col("_after") < F.col("horizon")).alias("moved")
    ).withColumn("moved_share", F.col("moved") / F.col("reps"))


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------


def _terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "lawmaker_terms")


def cohort_first_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lawmaker's first term start."""
    return first_terms(_terms(spark, source_dir))


def cohort_term_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every term with its lawmaker's first term and the whole years to its start."""
    return term_periods(_terms(spark, source_dir))


def cohort_start_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention by period of starting a term."""
    return retention(start_activity(_terms(spark, source_dir)))


def cohort_retention_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry-year cohorts: size, then percent retained in periods 0, 1 and 2."""
    return wide_start_retention(_terms(spark, source_dir))


def cohort_year_end_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every term expanded to the December 31 dates it spans."""
    return year_end_snapshots(_terms(spark, source_dir))


def cohort_active_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention by period of being in office on a year end."""
    return retention(active_activity(_terms(spark, source_dir)))


def cohort_by_first_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-end retention per entry-year cohort."""
    act = active_activity(_terms(spark, source_dir))
    return retention(act.withColumn("first_year", F.year("first_term")), ["first_year"])


def cohort_by_century(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-end retention per entry-century cohort."""
    act = active_activity(_terms(spark, source_dir))
    return retention(act.withColumn("first_century", century(F.col("first_term"))), ["first_century"])


def cohort_first_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lawmaker's first term date and the state of that first term."""
    return first_term_state(_terms(spark, source_dir))


def cohort_by_first_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-end retention per cohort of the state of the first term."""
    terms = _terms(spark, source_dir)
    states = first_term_state(terms).select(ENTITY, "first_state")
    return retention(active_activity(terms).join(states, ENTITY), ["first_state"])


def cohort_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-end retention per gender from the lawmaker dimension; unknown lawmakers drop out."""
    terms = _terms(spark, source_dir)
    people = read_table(spark, source_dir, "lawmakers").select(ENTITY, "gender")
    return retention(active_activity(terms).join(people, ENTITY), ["gender"])


def cohort_service_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who left office and came back, and after how long: each lawmaker's unbroken spells of service."""
    return service_spells(read_table(spark, source_dir, "lawmaker_terms"))


def cohort_house_to_senate(spark: SparkSession, source_dir: str, horizons=(5, 10, 15)) -> DataFrame:
    """Share of representatives who went on to the Senate in time, per century of entry."""
    return house_to_senate(read_table(spark, source_dir, "lawmaker_terms"), horizons)


# --------------------------------------------------------------------------
# Expected results as SQL (DuckDB) for the jobs above
# --------------------------------------------------------------------------

_TERMS_CTE = """
terms AS (SELECT DISTINCT * FROM lawmaker_terms),
firsts AS (SELECT id_bioguide, min(term_start) AS first_term FROM terms GROUP BY id_bioguide),
spells AS (SELECT t.*, f.first_term FROM terms t JOIN firsts f USING (id_bioguide)),
cal AS (SELECT make_date(y::INT, 12, 31) AS d FROM range(1, 10000) r(y)),
snaps AS (
  SELECT s.id_bioguide, s.term_start, s.term_end, s.first_term, c.d AS snapshot_date
  FROM spells s LEFT JOIN cal c ON c.d BETWEEN s.term_start AND s.term_end
),
"""


def _years_sql(x: str, y: str) -> str:
    return (
        f"((12 * (year({y}) - year({x})) + (month({y}) - month({x})) "
        f"- CASE WHEN day({y}) < day({x}) THEN 1 ELSE 0 END) // 12)"
    )


FIRST_TERM_SQL = """
SELECT id_bioguide, min(term_start) AS first_term FROM lawmaker_terms GROUP BY id_bioguide
"""

TERM_PERIODS_SQL = f"""
WITH {_TERMS_CTE} x AS (SELECT 1)
SELECT id_bioguide, term_start, term_end, state, first_term,
       CAST({_years_sql('first_term', 'term_start')} AS INTEGER) AS period
FROM spells
"""

YEAR_END_SNAPSHOTS_SQL = f"""
WITH {_TERMS_CTE} x AS (SELECT 1)
SELECT id_bioguide, term_start, term_end, first_term, snapshot_date,
       CAST({_years_sql('first_term', 'term_start')} AS INTEGER) AS start_period,
       CAST({_years_sql('first_term', 'snapshot_date')} AS INTEGER) AS snapshot_period
FROM snaps
"""


def _retention_sql(activity_sql: str, cohort: str | None) -> str:
    part = f"PARTITION BY {cohort}" if cohort else ""
    sel = f"{cohort}, " if cohort else ""
    return f"""
WITH {_TERMS_CTE} act AS ({activity_sql}),
counts AS (
  SELECT {sel} period, count(DISTINCT id_bioguide) AS cohort_retained FROM act GROUP BY ALL
)
SELECT {sel} CAST(period AS INTEGER) AS period, CAST(cohort_retained AS BIGINT) AS cohort_retained,
       CAST(first_value(cohort_retained) OVER ({part} ORDER BY period) AS BIGINT) AS cohort_size,
       CAST(cohort_retained AS DOUBLE) / first_value(cohort_retained) OVER ({part} ORDER BY period)
         AS pct_retained
FROM counts
"""


_START_ACT = f"SELECT id_bioguide, first_term, {_years_sql('first_term', 'term_start')} AS period FROM spells"
_ACTIVE_ACT = (
    f"SELECT id_bioguide, first_term, coalesce({_years_sql('first_term', 'snapshot_date')}, 0) AS period FROM snaps"
)

START_RETENTION_SQL = _retention_sql(_START_ACT, None)
ACTIVE_RETENTION_SQL = _retention_sql(_ACTIVE_ACT, None)
ACTIVE_RETENTION_BY_FIRST_YEAR_SQL = _retention_sql(
    f"SELECT CAST(year(first_term) AS INTEGER) AS first_year, * FROM ({_ACTIVE_ACT})", "first_year"
)
ACTIVE_RETENTION_BY_CENTURY_SQL = _retention_sql(
    f"SELECT CAST(floor(year(first_term) / 100) + 1 AS INTEGER) AS first_century, * FROM ({_ACTIVE_ACT})",
    "first_century",
)
FIRST_STATE_SQL = """
SELECT id_bioguide, min(term_start) AS first_term,
       min(state) FILTER (WHERE term_start = first_start) AS first_state
FROM (SELECT *, min(term_start) OVER (PARTITION BY id_bioguide) AS first_start FROM lawmaker_terms)
GROUP BY id_bioguide
"""
ACTIVE_RETENTION_BY_FIRST_STATE_SQL = _retention_sql(
    f"SELECT fs.first_state, a.* FROM ({_ACTIVE_ACT}) a JOIN ({FIRST_STATE_SQL}) fs USING (id_bioguide)",
    "first_state",
)
ACTIVE_RETENTION_BY_GENDER_SQL = _retention_sql(
    f"SELECT l.gender, a.* FROM ({_ACTIVE_ACT}) a JOIN lawmakers l USING (id_bioguide)", "gender"
)
WIDE_START_RETENTION_SQL = f"""
WITH {_TERMS_CTE} act AS ({_START_ACT}),
counts AS (
  SELECT CAST(year(first_term) AS INTEGER) AS first_year, period, count(DISTINCT id_bioguide) AS n
  FROM act WHERE period IN (0, 1, 2) GROUP BY ALL
)
SELECT first_year, CAST(max(n) FILTER (WHERE period = 0) AS BIGINT) AS cohort_size,
       CAST(100.0 * max(n) FILTER (WHERE period = 0) / max(n) FILTER (WHERE period = 0) AS DOUBLE) AS pct_0,
       CAST(100.0 * max(n) FILTER (WHERE period = 1) / max(n) FILTER (WHERE period = 0) AS DOUBLE) AS pct_1,
       CAST(100.0 * max(n) FILTER (WHERE period = 2) / max(n) FILTER (WHERE period = 0) AS DOUBLE) AS pct_2
FROM counts GROUP BY first_year
"""

HOUSE_TO_SENATE_SQL = """
WITH first AS (SELECT id_bioguide, min(term_start) AS first_rep FROM lawmaker_terms WHERE term_type = 'rep' GROUP BY ALL),
careers AS (
  SELECT f.*, (SELECT max(term_start) FROM lawmaker_terms) AS last_start, min(s.term_start) AS moved
  FROM first f LEFT JOIN lawmaker_terms s
    ON s.id_bioguide = f.id_bioguide AND s.term_type = 'sen' AND s.term_start > f.first_rep
  GROUP BY ALL
),
years AS (
  SELECT first_rep,
    (12 * (year(last_start) - year(first_rep)) + month(last_start) - month(first_rep)
      - CASE WHEN day(last_start) < day(first_rep) THEN 1 ELSE 0 END) // 12 AS seen,
    (12 * (year(moved) - year(first_rep)) + month(moved) - month(first_rep)
      - CASE WHEN day(moved) < day(first_rep) THEN 1 ELSE 0 END) // 12 AS after
  FROM careers
)
SELECT CAST(year(first_rep) // 100 + 1 AS INTEGER) AS first_century, h AS horizon, count(*) AS reps,
       count(*) FILTER (WHERE after < h) AS moved, count(*) FILTER (WHERE after < h) / count(*) AS moved_share
FROM years, (SELECT unnest([5, 10, 15]) AS h) WHERE seen >= h GROUP BY ALL
"""

SERVICE_SPELLS_SQL = """
WITH placed AS (
  SELECT *, row_number() OVER w AS n, lag(term_end) OVER w AS end_before
  FROM (SELECT DISTINCT * FROM lawmaker_terms)
  WINDOW w AS (PARTITION BY id_bioguide ORDER BY term_start)
),
openings AS (
  SELECT *, n = 1 OR (end_before IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM placed e WHERE e.id_bioguide = p.id_bioguide AND e.n < p.n AND e.term_end >= p.term_start - 1)) AS opens
  FROM placed p
),
numbered AS (
  SELECT *, CAST(sum(CAST(opens AS INTEGER)) OVER (PARTITION BY id_bioguide ORDER BY n) AS INTEGER) AS spell_no FROM openings
),
spells AS (
  SELECT id_bioguide, spell_no, min(term_start) AS spell_start,
         CASE WHEN last(term_end ORDER BY n) IS NOT NULL THEN max(term_end) END AS spell_end, count(*) AS terms,
         list_sort(list_distinct(list(term_type))) AS term_types, list_sort(list_distinct(list(state))) AS states,
         list_sort(list_distinct(list(party))) AS parties
  FROM numbered GROUP BY id_bioguide, spell_no
)
SELECT *, CAST(spell_start - lag(spell_end) OVER (PARTITION BY id_bioguide ORDER BY spell_no) AS INTEGER) AS break_days
FROM spells
"""
