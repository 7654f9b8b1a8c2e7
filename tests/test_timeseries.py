import datetime as dt
from decimal import Decimal

import pytest

from sparkfolio.plans import timeseries as ts
from tests.oracle import assert_matches

CASES = [
    (ts.retail_seasonal_adjustment, ts.SEASONAL_ADJUSTMENT_SQL),
    (ts.retail_complete_series, ts.COMPLETE_SERIES_SQL),
    (ts.retail_yearly_totals, ts.YEARLY_TOTALS_SQL),
    (ts.retail_series_comparison, ts.SERIES_COMPARISON_SQL),
    (ts.retail_share_of_month, ts.SHARE_OF_MONTH_SQL),
    (ts.retail_share_of_year, ts.SHARE_OF_YEAR_SQL),
    (ts.retail_index_to_base, ts.INDEX_TO_BASE_SQL),
    (ts.retail_moving_avg_calendar, ts.MOVING_AVG_CALENDAR_SQL),
    (ts.retail_moving_avg_rows, ts.MOVING_AVG_ROWS_SQL),
    (ts.retail_year_to_date, ts.YEAR_TO_DATE_SQL),
    (ts.retail_month_over_month, ts.MONTH_OVER_MONTH_SQL),
    (ts.retail_year_over_year, ts.YEAR_OVER_YEAR_SQL),
    (ts.retail_same_month_last_year, ts.SAME_MONTH_LAST_YEAR_SQL),
    (ts.retail_seasonal_table, ts.SEASONAL_TABLE_SQL),
    (ts.retail_vs_prior_years_strict, ts.VS_PRIOR_YEARS_STRICT_SQL),
    (ts.retail_vs_prior_years_partial, ts.VS_PRIOR_YEARS_PARTIAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, odd, job, sql):
    assert_matches(job(spark, sf), sql, sf)
    assert_matches(job(spark, odd), sql, odd)


def _series(spark, rows):
    return spark.createDataFrame(
        [("US", "k", d, Decimal(v) if v is not None else None) for d, v in rows],
        "area string, kind_of_business string, sales_month date, sales decimal(18,2)",
    )


def test_moving_average_calendar_versus_rows(spark):
    d = dt.date
    df = _series(spark, [(d(2020, 1, 1), "10"), (d(2020, 2, 1), "20"), (d(2020, 4, 1), "40")])
    cal = {r.sales_month: r.moving_avg for r in ts.moving_avg_calendar(df, 3).collect()}
    rows = {r.sales_month: r.moving_avg for r in ts.moving_avg_rows(df, 3).collect()}
    assert cal[d(2020, 4, 1)] == pytest.approx(30.0)
    assert rows[d(2020, 4, 1)] == pytest.approx(70 / 3)


def test_prior_years_strict_and_partial(spark):
    d = dt.date
    df = _series(spark, [(d(2019, 5, 1), "100"), (d(2020, 5, 1), "150")])
    strict = {r.sales_month: r.pct_of_prior for r in ts.vs_prior_years(df, 3, strict=True).collect()}
    partial = {r.sales_month: r.ratio_to_prior for r in ts.vs_prior_years(df, 3, strict=False).collect()}
    assert strict[d(2020, 5, 1)] is None
    assert partial[d(2020, 5, 1)] == pytest.approx(1.5)


def test_zero_divisor_is_null(spark):
    d = dt.date
    df = _series(spark, [(d(2020, 1, 1), "0"), (d(2020, 2, 1), "5"), (d(2020, 3, 1), None)])
    got = {r.sales_month: r.pct_growth for r in ts.change_from_previous(df).collect()}
    assert got == {d(2020, 1, 1): None, d(2020, 2, 1): None, d(2020, 3, 1): None}
