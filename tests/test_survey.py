import pytest
from pyspark.sql import functions as F

from sparkfolio.operators.stats import correlation_matrix
from sparkfolio.plans import survey as sv
from tests.oracle import assert_matches

CASES = [
    (sv.survey_language_popularity, sv.LANGUAGE_POPULARITY_SQL),
    (sv.survey_experience_wide, sv.EXPERIENCE_WIDE_SQL),
    (sv.survey_country_os_bars, sv.COUNTRY_OS_BARS_SQL),
    (sv.survey_clean, sv.CLEANED_SQL),
    (sv.survey_last_respondents, sv.LAST_RESPONDENTS_SQL),
    (sv.survey_salary_at_least_30k, sv.SALARY_AT_LEAST_30K_SQL),
    (sv.survey_main_branch_split, sv.MAIN_BRANCH_SPLIT_SQL),
    (sv.survey_numeric_summary, sv.NUMERIC_SUMMARY_SQL),
    (sv.survey_id_range, sv.ID_RANGE_SQL),
    (sv.survey_social_in_country, sv.SOCIAL_IN_COUNTRY_SQL),
    (sv.survey_hobbyist_rate, sv.HOBBYIST_RATE_SQL),
    (sv.survey_top_countries, sv.TOP_COUNTRIES_SQL),
    (sv.survey_first_code_age_by_country, sv.FIRST_CODE_AGE_BY_COUNTRY_SQL),
    (sv.survey_salary_mean_country, sv.SALARY_MEAN_COUNTRY_SQL),
    (sv.survey_top_country_means, sv.TOP_COUNTRY_MEANS_SQL),
    (sv.survey_top_education_devs, sv.TOP_EDUCATION_DEVS_SQL),
    (sv.survey_top_country_devtypes, sv.TOP_COUNTRY_DEVTYPES_SQL),
    (sv.survey_qualified_countries, sv.QUALIFIED_COUNTRIES_SQL),
    (sv.survey_correlations, sv.CORRELATIONS_SQL),
    (sv.survey_median_grid, sv.MEDIAN_GRID_SQL),
    (sv.survey_remote_split, sv.REMOTE_SPLIT_SQL),
    (sv.survey_country_remote_split, sv.COUNTRY_REMOTE_SPLIT_SQL),
    (sv.survey_top_language_sets, sv.TOP_LANGUAGE_SETS_SQL),
    (sv.survey_job_seekers, sv.JOB_SEEKERS_SQL),
    (sv.survey_multi_filter_count, sv.MULTI_FILTER_COUNT_SQL),
    (sv.survey_os_share_grid, sv.OS_SHARE_GRID_SQL),
    (sv.survey_environment_gender_grid, sv.ENVIRONMENT_GENDER_GRID_SQL),
    (sv.survey_top_account_countries, sv.TOP_ACCOUNT_COUNTRIES_SQL),
    (sv.survey_competence_grid, sv.COMPETENCE_GRID_SQL),
    (sv.survey_reviewer_rates, sv.REVIEWER_RATES_SQL),
    (sv.survey_answer_domains, sv.ANSWER_DOMAINS_SQL),
    (sv.survey_country_gender_margins, sv.COUNTRY_GENDER_MARGINS_SQL),
    (sv.survey_country_size_summary, sv.COUNTRY_SIZE_SUMMARY_SQL),
    (sv.survey_json_roundtrip, sv.JSON_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, odd, job, sql):
    assert_matches(job(spark, sf), sql, sf)
    assert_matches(job(spark, odd), sql, odd)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, b double")
    got = {(r.measure_a, r.measure_b): r for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")].corr is None and got[("a", "b")].pairs == 3
    assert got[("a", "a")].corr == 1.0 and got[("b", "b")].corr is None


def test_quartiles_within_rank_tolerance(spark, sf):
    rows = sv.cleaned_rows(spark.read.parquet(f"{sf}/survey_answers.parquet"))
    approx = {r.Country: r for r in sv.salary_quartiles_approx(rows).collect()}
    values = {}
    for r in rows.filter(F.col("SalaryUSD").isNotNull() & F.col("Country").isNotNull()).collect():
        values.setdefault(r.Country, []).append(r.SalaryUSD)
    assert approx.keys() == values.keys()
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, got in zip((0.25, 0.5, 0.75), (approx[country].q1, approx[country].median, approx[country].q3)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, "an actual value of the group"
            exact = p * (n - 1)
            assert min(abs(i - exact) for i in ranks) <= max(1, 0.01 * n)


def test_value_types(spark, sf):
    got = {r.column_name: r.inferred_type for r in sv.survey_value_types(spark, sf).collect()}
    assert got["YearsCode"] == "string" and got["MainBranch"] == "string"
    df = spark.createDataFrame([(" 12 ", "1.5", "x"), ("-3", "2", None), (None, None, None)], "a string, b string, c string")
    from sparkfolio.operators.profile import infer_value_types

    types = {r.column_name: (r.inferred_type, r.non_null) for r in infer_value_types(df).collect()}
    assert types == {"a": ("bigint", 2), "b": ("double", 2), "c": ("string", 1)}


def test_recode_shortens_answers(spark, sf):
    got = sv.survey_answer_recode(spark, sf)
    branches = {r.MainBranch for r in got.select("MainBranch").distinct().collect()}
    assert branches <= {"Student", "Amateur", "Pro Developer", "Hobbyist", "Retired Developer", None}
    assert got.count() == sv.survey_clean(spark, sf).count()


def test_a_country_without_answers_has_no_bars(spark, sf):
    rows = sv.cleaned_rows(spark.read.parquet(f"{sf}/survey_answers.parquet"))
    assert {r.Country for r in sv.country_os_bars(rows, ("India", "Atlantis")).collect()} == {"India"}


def test_cleaning_reports(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/survey_answers.parquet")
    cleaned = sv.clean(raw, str(tmp_path))
    forms, kept = sv.coded_answers(raw).toPandas()[sv.ANSWER_COLUMNS], sv.cleaned_rows(raw).toPandas()[sv.ANSWER_COLUMNS]
    nulls = {(r.stage, r.column_name): r.nulls for r in spark.read.parquet(f"{tmp_path}/nulls").collect()}
    assert nulls == {(stage, c): n for stage, rows in (("before_drop", forms), ("after_drop", kept)) for c, n in rows.isna().sum().items()}
    dropped = tuple(spark.read.parquet(f"{tmp_path}/dropped").first())
    assert dropped == (raw.count() - len(forms), len(forms) - len(kept), len(kept)) and cleaned.count() == len(kept)
