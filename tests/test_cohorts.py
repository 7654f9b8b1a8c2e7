import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkfolio.plans import cohorts
from tests.oracle import assert_matches

CASES = [
    (cohorts.cohort_service_spells, cohorts.SERVICE_SPELLS_SQL),
    (cohorts.cohort_house_to_senate, cohorts.HOUSE_TO_SENATE_SQL),
    (cohorts.cohort_first_term, cohorts.FIRST_TERM_SQL),
    (cohorts.cohort_term_periods, cohorts.TERM_PERIODS_SQL),
    (cohorts.cohort_year_end_snapshots, cohorts.YEAR_END_SNAPSHOTS_SQL),
    (cohorts.cohort_start_retention, cohorts.START_RETENTION_SQL),
    (cohorts.cohort_active_retention, cohorts.ACTIVE_RETENTION_SQL),
    (cohorts.cohort_by_first_year, cohorts.ACTIVE_RETENTION_BY_FIRST_YEAR_SQL),
    (cohorts.cohort_by_century, cohorts.ACTIVE_RETENTION_BY_CENTURY_SQL),
    (cohorts.cohort_first_state, cohorts.FIRST_STATE_SQL),
    (cohorts.cohort_by_first_state, cohorts.ACTIVE_RETENTION_BY_FIRST_STATE_SQL),
    (cohorts.cohort_by_gender, cohorts.ACTIVE_RETENTION_BY_GENDER_SQL),
    (cohorts.cohort_retention_wide, cohorts.WIDE_START_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, odd, job, sql):
    assert_matches(job(spark, sf), sql, sf)
    assert_matches(job(spark, odd), sql, odd)


def _terms(spark, rows):
    schema = "id_bioguide string, term_start date, term_end date, term_type string, state string, party string"
    return spark.createDataFrame(rows, schema)


def test_snapshot_edges(spark):
    d = dt.date
    terms = _terms(
        spark,
        [
            ("A", d(2019, 3, 1), d(2019, 6, 1), "rep", "NY", None),  # spans no year end
            ("B", d(2019, 12, 31), d(2021, 12, 31), "rep", "NY", None),  # three year ends
            ("C", d(2019, 1, 1), None, "sen", "CA", None),  # open-ended term
            ("C", d(2019, 1, 1), None, "sen", "CA", None),  # identical repeat
        ],
    )
    snaps = cohorts.year_end_snapshots(terms).orderBy("id_bioguide", "snapshot_date").collect()
    a = [r for r in snaps if r.id_bioguide == "A"]
    assert [(r.snapshot_date, r.snapshot_period) for r in a] == [(None, None)]
    b = [r for r in snaps if r.id_bioguide == "B"]
    assert [r.snapshot_period for r in b] == [0, 1, 2]
    c = [r for r in snaps if r.id_bioguide == "C"]
    assert len(c) == 1 and c[0].snapshot_date is None


def test_spells_end_with_a_gap_of_more_than_a_day(spark):
    d = dt.date
    terms = _terms(
        spark,
        [
            ("A", d(2001, 1, 3), d(2009, 1, 2), "sen", "NY", None),
            ("A", d(2003, 1, 3), d(2005, 1, 2), "rep", "NY", None),  # ends before the term it overlaps
            ("A", d(2009, 1, 3), d(2011, 1, 2), "rep", "CA", "X"),  # the next day
            ("A", d(2011, 1, 4), None, "rep", "CA", "X"),  # one day missed
            ("A", d(2015, 1, 3), d(2017, 1, 2), "rep", "CA", "X"),  # after a term without an end
            ("A", d(2015, 1, 3), d(2017, 1, 2), "rep", "CA", "X"),
            ("B", d(2001, 1, 3), None, "rep", "TX", None),
        ],
    )
    rows = cohorts.service_spells(terms).orderBy("id_bioguide", "spell_no").collect()
    assert [(r.id_bioguide, r.spell_no, r.spell_end, r.terms, r.break_days) for r in rows] == [
        ("A", 1, d(2011, 1, 2), 3, None),
        ("A", 2, d(2017, 1, 2), 2, 2),
        ("B", 1, None, 1, None),
    ]
    assert (rows[0].term_types, rows[0].states, rows[0].parties, rows[2].parties) == (["rep", "sen"], ["CA", "NY"], ["X"], [])


def test_whole_years_edges(spark):
    from sparkfolio.functions.dates import whole_months, whole_years

    d = dt.date
    df = spark.createDataFrame([(d(2021, 1, 31), d(2021, 2, 28)), (d(2020, 2, 29), d(2021, 2, 28))], "a date, b date")
    got = df.select(whole_months(F.col("a"), F.col("b")).alias("m"), whole_years(F.col("a"), F.col("b")).alias("y"))
    assert [(r.m, r.y) for r in got.collect()] == [(0, 0), (11, 0)]


def test_earliest_period_retains_everyone(spark, sf):
    for job in (cohorts.cohort_by_first_year, cohorts.cohort_by_century, cohorts.cohort_by_gender):
        df = job(spark, sf)
        key = df.columns[0]
        firsts = df.groupBy(key).agg(F.min_by("pct_retained", "period").alias("p")).collect()
        assert all(r.p == 1.0 for r in firsts)
