"""Developer-survey cleaning and the analyses run on the cleaned responses.

Cleaning keeps one form per respondent, renames answer columns, codes the
ordinal answers as numbers, drops sparse forms and renumbers respondents in
their original order.  Every analysis is a grouped aggregate (partial
aggregation, so a dominant country is summed across tasks); shares divide
by totals computed in the same aggregate or over a small aggregated frame;
top-k lists use ``orderBy().limit(k)`` before numbering the k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.numbers import percent_of, round_half_even, rounded_quotient
from sparkfolio.operators import profile
from sparkfolio.operators.cleaning import drop_sparse_rows, null_count, recode, renumber, to_number
from sparkfolio.operators.quantiles import exact_quantiles
from sparkfolio.operators.stats import correlation_matrix
from sparkfolio.session import fresh_folder
from sparkfolio.sources import files
from sparkfolio.sources.catalog import intermediate_table
from sparkfolio.sources.tables import read_table

RENAMES = {
    "EdLevel": "HighestEdLevel",
    "DevType": "YourDevType",
    "JobSeek": "SeekingJob",
    "WorkRemote": "RemoteWorkFreq",
    "CodeRev": "CodeReviewerAtWork",
    "OpSys": "MainOSUsed",
    "SocialMedia": "MainSocialMedia",
    "SOAccount": "HaveSOFAccount",
    "ConvertedComp": "SalaryUSD",
}
TEXT_COLUMNS = [
    "MainBranch", "Hobbyist", "Country", "Employment", "HighestEdLevel", "UndergradMajor", "YourDevType",
    "SeekingJob", "WorkPlan", "RemoteWorkFreq", "WorkLoc", "CodeReviewerAtWork", "LanguageWorkedWith",
    "DevEnviron", "MainOSUsed", "MainSocialMedia", "HaveSOFAccount", "Gender", "SurveyEase",
]
NUMBER_COLUMNS = [
    "SalaryUSD", "Age", "CodingExp", "CodingSinceAge", "ProCodingExp", "SelfCompetenceLevel", "FindingAnsPerWeek",
]
ANSWER_COLUMNS = TEXT_COLUMNS + NUMBER_COLUMNS
CLEAN_COLUMNS = ["Respondent", "SourceRespondent"] + ANSWER_COLUMNS
MAX_NULLS = 10

# Numeric codes for the labelled answers (source column, new column, labels, value for a missing answer).
YEARS_LABELS = {"Less than 1 year": 0, "More than 50 years": 51}
FIRST_CODE_LABELS = {"Younger than 5 years": 4, "Older than 85": 86}
COMPETENCE_LABELS = {
    "Far below average": 2,
    "A little below average": 4,
    "Average": 5,
    "A little above average": 6,
    "Far above average": 9,
}
ANSWER_FREQUENCY_LABELS = {
    "Less than once per week": 0.5,
    "1-2 times per week": 1.5,
    "3-5 times per week": 4,
    "6-10 times per week": 8,
    "More than 10 times per week": 12,
}
CODINGS = [
    ("YearsCode", "CodingExp", YEARS_LABELS, 0.0),
    ("YearsCodePro", "ProCodingExp", YEARS_LABELS, 0.0),
    ("Age1stCode", "CodingSinceAge", FIRST_CODE_LABELS, 0.0),
    ("ImpSyn", "SelfCompetenceLevel", COMPETENCE_LABELS, 0.0),
    ("SOFindAnswer", "FindingAnsPerWeek", ANSWER_FREQUENCY_LABELS, None),
]

REMOTE_ANSWERS = ["All or almost all the time", "More than half, but not all, the time"]
ON_SITE_ANSWERS = ["Less than once per month / Never"]

# Short labels for long answers, by column (long answer -> short label).
SHORT_LABELS = {
    "MainBranch": {
        "I am learning to code as a student": "Student",
        "I write some code at work but I am not mainly a developer": "Amateur",
        "I write code as my profession": "Pro Developer",
        "I code mostly as a pastime": "Hobbyist",
        "I used to write code professionally but no longer do": "Retired Developer",
    },
    "HighestEdLevel": {
        "Primary school": "Primary",
        "Secondary school": "Secondary",
        "Bachelor degree": "Bachelors Degree",
        "Some university study without a degree": "College/Uni & No Degree",
        "Master degree": "Masters Degree",
        "Doctoral degree": "Doctoral Degree",
        "Associate degree": "Associate Degree",
        "Professional degree": "Professional Degree",
        "No formal education": "No formal education",
    },
    "Employment": {
        "Not employed and not looking": "Unemployed",
        "Not employed and looking for work": "Job-seeker",
        "Full-time employee": "Full-time",
        "Freelance or self-employed": "Self-employed",
        "Part-time employee": "Part-time",
    },
    "SeekingJob": {
        "I am actively looking for a job": "Yes",
        "I am not looking but open to offers": "Casually",
        "I am not interested in a new job": "No",
    },
    "WorkPlan": {
        "No schedule; I work on whatever is most urgent": "Impromptu",
        "A schedule exists and I follow it closely": "Fully Scheduled",
        "A schedule exists and my work roughly follows it": "Partly Scheduled",
    },
    "CodeReviewerAtWork": {
        "Yes, because I find it valuable": "Yes",
        "Yes, because it is required": "Yes",
    },
    "MainSocialMedia": {"Weibo 新浪微博": "Weibo", "WeChat 微信": "WeChat", "VK ВКонта́кте": "VK"},
    "SurveyEase": {"Neither easy nor difficult": "Moderate"},
    "MainOSUsed": {"Linux-based": "Linux"},
    "HaveSOFAccount": {"Not sure / can't remember": "Unsure"},
    "Gender": {"Man": "Male", "Woman": "Female", "Non-binary": "Queer", "Woman;Man": "Queer", "Man;Non-binary": "Male"},
    "Country": {"United Kingdom": "UK", "United States": "USA", "Russian Federation": "Russia"},
}


# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def coded_answers(raw: DataFrame) -> DataFrame:
    """One form per respondent, renamed, Country stripped, ordinal answers as numbers, other columns dropped."""
    forms = raw.dropDuplicates(["Respondent"])
    coded = {new: to_number(src, labels, null_as) for src, new, labels, null_as in CODINGS}
    renamed = forms.withColumnsRenamed(RENAMES).withColumns(coded)
    renamed = renamed.withColumn("Country", _strip(F.col("Country")))
    return renamed.select(
        "Respondent", *TEXT_COLUMNS, F.col("SalaryUSD").cast("double"), F.col("Age").cast("double"),
        *[F.col(c).cast("double") for c in NUMBER_COLUMNS[2:]],
    )


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """Coded forms without the sparse ones (more than 10 missing answers); not renumbered."""
    return drop_sparse_rows(coded_answers(raw), MAX_NULLS, ANSWER_COLUMNS)


def renumbered(rows: DataFrame) -> DataFrame:
    """Respondent renumbered 1..N in original order; the original kept as SourceRespondent."""
    src = rows.withColumnRenamed("Respondent", "SourceRespondent")
    return renumber(src, [F.col("SourceRespondent").asc()], "Respondent").select(*CLEAN_COLUMNS)


def clean(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean, write the table and its reports under ``out_dir``, and return the written table.

    Reports: ``nulls`` (per answer column, before and after dropping sparse
    forms) and ``dropped`` (forms removed as repeats and as sparse). Their
    counts are taken while the coded forms are stored.
    """
    spark, coded, seen = raw.sparkSession, coded_answers(raw), Observation("coded forms")
    kept = null_count(ANSWER_COLUMNS) <= MAX_NULLS
    before = [F.count_if(F.col(c).isNull()).alias(f"before_drop|{c}") for c in ANSWER_COLUMNS]
    after = [F.count_if(F.col(c).isNull() & kept).alias(f"after_drop|{c}") for c in ANSWER_COLUMNS]
    counted = coded.observe(seen, F.count("*").alias("forms"), F.count_if(kept).alias("kept"), *before, *after)
    with intermediate_table(counted, "coded") as stored:
        found, raw_forms = seen.get, raw.count()
        nulls = [(stage, c, found[f"{stage}|{c}"]) for stage in ("before_drop", "after_drop") for c in ANSWER_COLUMNS]
        spark.createDataFrame(nulls, "stage string, column_name string, nulls long").write.parquet(f"{out_dir}/nulls")
        dropped = [(raw_forms - found["forms"], found["forms"] - found["kept"], found["kept"])]
        spark.createDataFrame(dropped, "repeated_forms long, sparse_forms long, kept_forms long").write.parquet(f"{out_dir}/dropped")
        renumbered(stored.filter(kept)).write.parquet(f"{out_dir}/cleaned")
    return spark.read.parquet(f"{out_dir}/cleaned")


def short_labels(rows: DataFrame, labels=SHORT_LABELS) -> DataFrame:
    """Replace long answers by short labels, column by column; other values pass through."""
    out = rows
    for col, mapping in labels.items():
        if col in out.columns:
            out = recode(out, col, mapping)
    return out


# --------------------------------------------------------------------------
# Analyses on cleaned rows
# --------------------------------------------------------------------------


def _top(counts: DataFrame, key: str, n: int, count_col: str = "respondents") -> DataFrame:
    """The ``n`` largest groups (ties by key ascending), numbered 1..n."""
    order = [F.col(count_col).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), key, count_col)


def _counts(rows: DataFrame, key: str) -> DataFrame:
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("respondents"))


def _shares(rows: DataFrame, group: list[str], answer: str, scale: float = 100.0, name: str = "pct") -> DataFrame:
    """Count per (group, answer) over non-NULL values and its share of the group's answered rows."""
    answered = rows.filter(F.col(answer).isNotNull())
    for g in group:
        answered = answered.filter(F.col(g).isNotNull())
    counts = answered.groupBy(*group, answer).agg(F.count("*").alias("respondents"))
    # The window runs over (group, answer) counts, not over responses.
    total = F.sum("respondents").over(Window.partitionBy(*group)) if group else F.sum("respondents").over(Window.partitionBy())
    return counts.withColumn(name, scale * F.col("respondents") / total)


def threshold_count(rows: DataFrame, minimum: float = 30000) -> DataFrame:
    return rows.agg(F.count_if(F.col("SalaryUSD") >= minimum).alias("respondents"))


def main_branch_split(rows: DataFrame) -> DataFrame:
    counts = _counts(rows, "MainBranch")
    total = counts.agg(F.sum("respondents").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(  # one-row total
        "MainBranch", "respondents", (100.0 * F.col("respondents") / F.col("_t")).alias("pct")
    )


def numeric_summary(rows: DataFrame, cols=("SalaryUSD", "Age", "CodingExp")) -> DataFrame:
    """Min, max and exact median of each measure, one row per statistic."""
    table = profile.describe(rows, list(cols), ["min", "max", "50%"])
    return table.replace("50%", "median", "statistic")


def id_range(rows: DataFrame, low: int = 101, high: int = 110) -> DataFrame:
    """Country of the respondents that get the numbers ``low`` to ``high``; only the first ``high`` are numbered."""
    first = rows.select("Respondent", "Country").orderBy("Respondent").limit(high)
    number = F.row_number().over(Window.orderBy("Respondent")).cast("bigint")
    return first.select(number.alias("Respondent"), "Country").filter(F.col("Respondent") >= low)


def last_respondents(rows: DataFrame, n: int = 10) -> DataFrame:
    """The n highest renumbered respondents, ascending; after sparse forms are dropped the
    last number must equal the row count, which this tail shows at a glance."""
    newest = F.col("Respondent").desc()
    tail = rows.select("Respondent", "Country").orderBy(newest).limit(n)
    tail = tail.withColumn("_back", F.row_number().over(Window.orderBy(newest)))
    total = rows.agg(F.count("*").alias("_rows"))
    numbered = tail.crossJoin(F.broadcast(total)).select(  # one-row total
        (F.col("_rows") - F.col("_back") + 1).alias("number"), F.col("Respondent").alias("SourceRespondent"), "Country"
    )
    return numbered.withColumnRenamed("number", "Respondent").orderBy("Respondent")


def social_in_country(rows: DataFrame, country: str = "India") -> DataFrame:
    picked = rows.filter(F.col("Country") == country)
    return _shares(picked, [], "MainSocialMedia", 1.0, "share").select("MainSocialMedia", "respondents", "share")


def hobbyist_rate(rows: DataFrame) -> DataFrame:
    g = rows.agg(F.count_if(F.col("Hobbyist") == "Yes").alias("hobbyists"), F.count("*").alias("rows"))
    return g.withColumn("pct", percent_of(F.col("hobbyists"), F.col("rows")))


def top_countries(rows: DataFrame, n: int = 5) -> DataFrame:
    return _top(_counts(rows, "Country"), "Country", n)


def first_code_age_by_country(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("Country").isNotNull()).groupBy("Country").agg(
        F.count("*").alias("respondents"), F.avg("CodingSinceAge").alias("mean_since_age")
    )


def salary_mean_country(rows: DataFrame, country: str = "Germany") -> DataFrame:
    return rows.filter(F.col("Country") == country).agg(
        round_half_even(F.avg("SalaryUSD"), 2).alias("mean_salary")
    )


def _top_country_names(rows: DataFrame, n: int) -> DataFrame:
    return top_countries(rows, n).select("Country")


def top_country_means(rows: DataFrame, n: int = 5) -> DataFrame:
    """Mean professional experience (0 places) and pay (2 places) in the largest countries."""
    picked = rows.join(F.broadcast(_top_country_names(rows, n)), "Country")  # at most n rows
    g = picked.groupBy("Country").agg(
        F.count("*").alias("respondents"),
        round_half_even(F.avg("ProCodingExp"), 0).alias("mean_pro_exp"),
        round_half_even(F.avg("SalaryUSD"), 2).alias("mean_salary"),
    )
    order = [F.col("mean_pro_exp").desc(), F.col("mean_salary").asc(), F.col("Country").asc()]
    return g.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("sort_no"),
        "Country", "respondents", "mean_pro_exp", "mean_salary",
    )


def top_education_devs(rows: DataFrame, n: int = 3) -> DataFrame:
    devs = rows.filter(F.col("MainBranch") == "I write code as my profession")
    return _top(_counts(devs, "HighestEdLevel"), "HighestEdLevel", n)


def top_country_devtypes(rows: DataFrame, n: int = 5, pattern: str = "Data scientist") -> DataFrame:
    """Mean first-coding age by country and developer type; the n largest countries are chosen first."""
    picked = rows.join(F.broadcast(_top_country_names(rows, n)), "Country")  # at most n rows
    picked = picked.filter(F.col("YourDevType").contains(pattern))
    return picked.groupBy("Country", "YourDevType").agg(
        F.count("*").alias("respondents"), F.avg("CodingSinceAge").alias("mean_since_age")
    )


def qualified_countries(rows: DataFrame, low: float = 5, high: float = 10) -> DataFrame:
    in_country = rows.filter(F.col("Country").isNotNull())
    means = in_country.groupBy("Country").agg(F.avg("CodingExp").alias("mean_exp"), F.max("SalaryUSD").alias("max_salary"))
    medians = exact_quantiles(in_country, ["Country"], "SalaryUSD", median_salary=0.5)
    chosen = means.filter((F.col("mean_exp") > low) & (F.col("mean_exp") < high)).join(medians, "Country", "left")
    return chosen.select("Country", "mean_exp", "median_salary", "max_salary")


def median_grid(rows: DataFrame) -> DataFrame:
    cells = rows.filter(F.col("Country").isNotNull() & F.col("HighestEdLevel").isNotNull())
    return cells.groupBy("Country", "HighestEdLevel").agg(
        F.count("*").alias("respondents"), F.median("CodingExp").cast("double").alias("median_exp")
    )


def remote_split(rows: DataFrame, country: str | None = None) -> DataFrame:
    picked = rows.filter(F.col("Country") == country) if country is not None else rows
    freq = F.col("RemoteWorkFreq")
    g = picked.agg(
        F.count(freq).alias("answered"),
        F.count_if(freq.isin(*REMOTE_ANSWERS)).alias("_remote"),
        F.count_if(freq.isin(*ON_SITE_ANSWERS)).alias("_on_site"),
    )
    return g.select(
        "answered",
        percent_of(F.col("_remote"), F.col("answered")).alias("remote_pct"),
        percent_of(F.col("_on_site"), F.col("answered")).alias("on_site_pct"),
    )


def top_language_sets(rows: DataFrame, n: int = 10) -> DataFrame:
    """The n most common whole language answers with their share as percent text ('12.50%')."""
    counts = _counts(rows, "LanguageWorkedWith")
    total = counts.agg(F.sum("respondents").alias("_t"))
    top = _top(counts, "LanguageWorkedWith", n).crossJoin(F.broadcast(total))  # one-row total
    hundredths = rounded_quotient("_scaled", "_t").cast("decimal(38,0)") / 100
    return top.withColumn("_scaled", F.col("respondents") * 10000).select(
        "rank_no",
        "LanguageWorkedWith",
        "respondents",
        F.concat(hundredths.cast("decimal(38,2)").cast("string"), F.lit("%")).alias("pct_text"),
    )


def job_seekers(rows: DataFrame, countries=("India", "United States")) -> DataFrame:
    """Active job seekers per listed country (0 when none) and their sum as 'All'."""
    spark = rows.sparkSession
    listed = spark.createDataFrame([(c,) for c in countries], "Country string")
    seeking = rows.filter(F.col("Country").isin(*countries)).groupBy("Country").agg(
        F.count_if(F.col("SeekingJob") == "I am actively looking for a job").alias("seekers")
    )
    per = listed.join(seeking, "Country", "left").select("Country", F.coalesce("seekers", F.lit(0)).alias("seekers"))
    return per.unionByName(per.agg(F.lit("All").alias("Country"), F.sum("seekers").alias("seekers")))


def multi_filter_count(rows: DataFrame) -> DataFrame:
    match = (
        (F.col("Country") == "United States")
        & (F.col("Employment") == "Full-time employee")
        & (F.col("Gender") == "Woman")
        & F.col("LanguageWorkedWith").contains("Python")
    )
    return rows.agg(F.count_if(match).alias("respondents"))


def os_share_grid(rows: DataFrame, countries=("India", "Germany")) -> DataFrame:
    picked = rows.filter(F.col("Country").isin(*countries))
    return _shares(picked, ["Country"], "MainOSUsed").select("Country", "MainOSUsed", "respondents", "pct")


def environment_gender_grid(rows: DataFrame, n: int = 4, gender: str = "Man") -> DataFrame:
    """Cross-counts of editor by gender for the n editors most used by one gender."""
    cells = rows.filter(F.col("DevEnviron").isNotNull() & F.col("Gender").isNotNull()).groupBy(
        "DevEnviron", "Gender"
    ).agg(F.count("*").alias("respondents"))
    per_env = cells.groupBy("DevEnviron").agg(
        F.coalesce(F.sum(F.when(F.col("Gender") == gender, F.col("respondents"))), F.lit(0)).alias("_g")
    )
    chosen = per_env.orderBy(F.col("_g").desc(), F.col("DevEnviron").asc()).limit(n).select("DevEnviron")
    return cells.join(F.broadcast(chosen), "DevEnviron")  # at most n rows


def top_account_countries(rows: DataFrame, n: int = 3) -> DataFrame:
    return _top(_counts(rows.filter(F.col("HaveSOFAccount") == "Yes"), "Country"), "Country", n)


def competence_grid(rows: DataFrame, n: int = 5, gender: str = "Woman") -> DataFrame:
    """Median, max and min self-rated competence per country and gender, for the n countries
    where one gender rates highest (its median, then its minimum, descending)."""
    level = F.col("SelfCompetenceLevel")
    cells = rows.filter(F.col("Country").isNotNull() & F.col("Gender").isNotNull()).groupBy("Country", "Gender").agg(
        F.median(level).cast("double").alias("median_level"),
        F.max(level).alias("max_level"),
        F.min(level).alias("min_level"),
    )
    g = F.col("Gender") == gender
    per_country = cells.groupBy("Country").agg(
        F.max(F.when(g, F.col("median_level"))).alias("_med"), F.max(F.when(g, F.col("min_level"))).alias("_min")
    )
    order = [F.col("_med").desc_nulls_last(), F.col("_min").desc_nulls_last(), F.col("Country").asc()]
    chosen = per_country.orderBy(*order).limit(n)
    chosen = chosen.select("Country", F.row_number().over(Window.orderBy(*order)).cast("int").alias("country_rank"))
    return cells.join(F.broadcast(chosen), "Country").select(  # at most n rows
        "country_rank", "Country", "Gender", "median_level", "max_level", "min_level"
    )


def reviewer_rates(rows: DataFrame) -> DataFrame:
    return _shares(rows, ["Country"], "CodeReviewerAtWork").select(
        "Country", "CodeReviewerAtWork", "respondents", "pct"
    )


def answer_domains(rows: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Distinct values (NULL included) of every text column with their row counts."""
    pairs = rows.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    )
    return pairs.groupBy("column_name", "value").agg(F.count("*").alias("respondents"))


def salary_quartiles_approx(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate pay quartiles per country (Greenwald-Khanna sketch; rank error about n / accuracy)."""
    pay = rows.filter(F.col("Country").isNotNull() & F.col("SalaryUSD").isNotNull())
    q = F.percentile_approx("SalaryUSD", [0.25, 0.5, 0.75], accuracy)
    g = pay.groupBy("Country").agg(F.count("SalaryUSD").alias("respondents"), q.alias("_q"))
    return g.select("Country", "respondents", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q1", "median", "q3"])])


def country_gender_margins(rows: DataFrame) -> DataFrame:
    """Counts per (country, gender) with row, column and grand totals labelled 'All'."""
    cells = rows.filter(F.col("Country").isNotNull() & F.col("Gender").isNotNull())
    g = cells.cube("Country", "Gender").agg(
        F.count("*").alias("respondents"), F.grouping("Country").alias("_gc"), F.grouping("Gender").alias("_gg")
    )
    return g.select(
        F.when(F.col("_gc") == 1, "All").otherwise(F.col("Country")).alias("Country"),
        F.when(F.col("_gg") == 1, "All").otherwise(F.col("Gender")).alias("Gender"),
        "respondents",
    )


def country_size_summary(rows: DataFrame) -> DataFrame:
    counts = _counts(rows, "Country")
    big = F.min(F.struct((-F.col("respondents")).alias("k"), F.col("Country").alias("c")))
    small = F.min(F.struct(F.col("respondents").alias("k"), F.col("Country").alias("c")))
    g = counts.agg(F.count("*").alias("countries"), big.alias("_b"), small.alias("_s"))
    return g.select(
        "countries",
        F.col("_b.c").alias("largest_country"),
        (-F.col("_b.k")).alias("largest_count"),
        F.col("_s.c").alias("smallest_country"),
        F.col("_s.k").alias("smallest_count"),
    )


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------


def language_popularity(rows: DataFrame, chosen: str = "Python") -> DataFrame:
    """Respondents per language, their share of all who named one, and how many also use ``chosen``."""
    choices = F.transform(F.split("LanguageWorkedWith", ";"), lambda c: _strip(c))
    named = rows.select(F.array_distinct(F.array_remove(choices, "")).alias("languages")).filter(F.size("languages") > 0)
    counts = named.select(
        F.explode("languages").alias("language"), F.array_contains("languages", chosen).alias("_chosen")
    ).groupBy("language").agg(F.count("*").alias("respondents"), F.count_if("_chosen").alias("with_chosen"))
    total = named.agg(F.count("*").alias("_named"))
    return counts.crossJoin(F.broadcast(total)).select(  # one-row total
        "language", "respondents", (100.0 * F.col("respondents") / F.col("_named")).alias("pct"), "with_chosen"
    )


#: Column prefixes of the wide experience table and the education levels they stand for.
EDUCATION_COLUMNS = {
    "none": "No formal education",
    "primary": "Primary school",
    "secondary": "Secondary school",
    "some": "Some university study without a degree",
    "associate": "Associate degree",
    "bachelor": "Bachelor degree",
    "master": "Master degree",
    "doctoral": "Doctoral degree",
    "professional": "Professional degree",
}


def experience_wide(rows: DataFrame) -> DataFrame:
    """Median, highest and lowest coding experience per country, with three columns per education level."""
    level = F.lit("other")
    for prefix, answer in EDUCATION_COLUMNS.items():
        level = F.when(F.col("HighestEdLevel") == answer, prefix).otherwise(level)
    picked = rows.filter(F.col("Country").isNotNull() & F.col("HighestEdLevel").isNotNull())
    wide = picked.withColumn("_level", level).groupBy("Country").pivot("_level", [*EDUCATION_COLUMNS, "other"])
    return wide.agg(F.median("CodingExp").alias("median"), F.max("CodingExp").alias("max"), F.min("CodingExp").alias("min"))


def country_os_bars(rows: DataFrame, countries=("India", "United States")) -> DataFrame:
    """Percent of each operating system within each country, with a bar of 0 where a country lacks one."""
    picked = rows.filter(F.col("Country").isin(*countries) & F.col("MainOSUsed").isNotNull())
    counts = picked.groupBy("MainOSUsed").pivot("Country", sorted(set(countries))).count().na.fill(0)
    bars = counts.unpivot("MainOSUsed", sorted(set(countries)), "Country", "respondents")
    share = F.try_divide("respondents", F.sum("respondents").over(Window.partitionBy("Country")))
    bars = bars.withColumn("pct", round_half_even(share, 4) * 100)
    return bars.filter(F.col("pct").isNotNull()).select("Country", "MainOSUsed", "respondents", "pct")


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "survey_answers")


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned_rows(_raw(spark, source_dir))


def survey_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw export into the renumbered table and write it with its reports."""
    return clean(_raw(spark, source_dir), fresh_folder(spark, "survey-clean"))


def survey_answer_recode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned responses with long answers replaced by short labels."""
    return short_labels(renumbered(_rows(spark, source_dir)))


def survey_value_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Narrowest type of every raw text column."""
    return profile.infer_value_types(_raw(spark, source_dir))


def survey_json_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw forms exported as JSON lines and read back by declared schema (checked against inference)."""
    back = files.json_round_trip(_raw(spark, source_dir), fresh_folder(spark, "survey-json"))
    return back.select("Respondent", "Country", "ConvertedComp", "Age", "WorkWeekHrs")


def survey_salary_quartiles_approx(spark, source_dir):
    """Approximate pay quartiles per country."""
    return salary_quartiles_approx(_rows(spark, source_dir))


def survey_salary_at_least_30k(spark, source_dir):
    """Respondents paid at least 30,000 USD a year."""
    return threshold_count(_rows(spark, source_dir))


def survey_main_branch_split(spark, source_dir):
    """Count and percentage per main-branch answer."""
    return main_branch_split(_rows(spark, source_dir))


def survey_numeric_summary(spark, source_dir):
    """Min, max and median of pay, age and coding experience."""
    return numeric_summary(_rows(spark, source_dir))


def survey_id_range(spark, source_dir):
    """Country of respondents 101 to 110 after renumbering."""
    return id_range(_rows(spark, source_dir))


def survey_last_respondents(spark, source_dir, n: int = 10):
    """The last n respondents after renumbering, with their original numbers."""
    return last_respondents(_rows(spark, source_dir), n)


def survey_language_popularity(spark, source_dir, chosen: str = "Python"):
    """Respondents per language, and how many of them also use a chosen one."""
    return language_popularity(_rows(spark, source_dir), chosen)


def survey_experience_wide(spark, source_dir):
    """Coding experience by country with one set of columns per education level."""
    return experience_wide(_rows(spark, source_dir))


def survey_country_os_bars(spark, source_dir, countries=("India", "United States")):
    """The table behind a bar chart of operating systems grouped by country."""
    return country_os_bars(_rows(spark, source_dir), countries)


def survey_social_in_country(spark, source_dir, country: str = "India"):
    """Share of each main social platform in one country."""
    return social_in_country(_rows(spark, source_dir), country)


def survey_hobbyist_rate(spark, source_dir):
    """Percentage of all respondents coding as a hobby."""
    return hobbyist_rate(_rows(spark, source_dir))


def survey_top_countries(spark, source_dir):
    """The five countries with most respondents."""
    return top_countries(_rows(spark, source_dir), 5)


def survey_first_code_age_by_country(spark, source_dir):
    """Mean age at first coding per country."""
    return first_code_age_by_country(_rows(spark, source_dir))


def survey_salary_mean_country(spark, source_dir, country: str = "Germany"):
    """Mean pay in one country, to two places."""
    return salary_mean_country(_rows(spark, source_dir), country)


def survey_top_country_means(spark, source_dir):
    """Mean professional experience and pay in the five largest countries."""
    return top_country_means(_rows(spark, source_dir), 5)


def survey_top_education_devs(spark, source_dir):
    """The three most common education levels among professional developers."""
    return top_education_devs(_rows(spark, source_dir), 3)


def survey_top_country_devtypes(spark, source_dir):
    """Mean first-coding age by country and data-science developer type in the five largest countries."""
    return top_country_devtypes(_rows(spark, source_dir), 5)


def survey_qualified_countries(spark, source_dir):
    """Countries with mean coding experience strictly between 5 and 10 years."""
    return qualified_countries(_rows(spark, source_dir))


def survey_correlations(spark, source_dir):
    """Pearson correlations of coding experience, first-coding age and pay."""
    return correlation_matrix(_rows(spark, source_dir), ["CodingExp", "CodingSinceAge", "SalaryUSD"])


def survey_median_grid(spark, source_dir):
    """Median coding experience per country and education level."""
    return median_grid(_rows(spark, source_dir))


def survey_remote_split(spark, source_dir):
    """Remote versus on-site percentages among those who answered."""
    return remote_split(_rows(spark, source_dir))


def survey_country_remote_split(spark, source_dir, country: str = "United States"):
    """Remote versus on-site percentages in one country."""
    return remote_split(_rows(spark, source_dir), country)


def survey_top_language_sets(spark, source_dir):
    """The ten most common whole language answers with percent text."""
    return top_language_sets(_rows(spark, source_dir), 10)


def survey_job_seekers(spark, source_dir):
    """Active job seekers in India and the United States, each and together."""
    return job_seekers(_rows(spark, source_dir))


def survey_multi_filter_count(spark, source_dir):
    """Respondents matching three exact answers and a language substring."""
    return multi_filter_count(_rows(spark, source_dir))


def survey_os_share_grid(spark, source_dir):
    """Operating-system shares within India and Germany."""
    return os_share_grid(_rows(spark, source_dir))


def survey_environment_gender_grid(spark, source_dir):
    """Editor-by-gender counts for the four editors most used by men."""
    return environment_gender_grid(_rows(spark, source_dir))


def survey_top_account_countries(spark, source_dir):
    """The three countries with most site-account holders."""
    return top_account_countries(_rows(spark, source_dir))


def survey_competence_grid(spark, source_dir):
    """Self-rated competence statistics for the five countries where women rate highest."""
    return competence_grid(_rows(spark, source_dir))


def survey_reviewer_rates(spark, source_dir):
    """Percentage of each code-review answer within every country."""
    return reviewer_rates(_rows(spark, source_dir))


def survey_answer_domains(spark, source_dir):
    """Distinct values of every kept text column, with counts."""
    return answer_domains(_rows(spark, source_dir))


def survey_country_gender_margins(spark, source_dir):
    """Respondents by country and gender with margins."""
    return country_gender_margins(_rows(spark, source_dir))


def survey_country_size_summary(spark, source_dir):
    """Number of countries and the largest and smallest by respondents."""
    return country_size_summary(_rows(spark, source_dir))


# --------------------------------------------------------------------------
# Expected results as SQL (DuckDB)
# --------------------------------------------------------------------------


def _code_sql(src: str, labels: dict, null_as) -> str:
    cases = " ".join(f"WHEN {src} = '{k}' THEN {float(v)}" for k, v in labels.items())
    null_part = f"WHEN {src} IS NULL THEN {float(null_as)}" if null_as is not None else ""
    return f"CASE {null_part} {cases} ELSE TRY_CAST({src} AS DOUBLE) END"


_CODED_SQL = f"""
SELECT Respondent, MainBranch, Hobbyist, regexp_replace(Country, '^\\s+|\\s+$', '', 'g') AS Country, Employment,
       EdLevel AS HighestEdLevel, UndergradMajor, DevType AS YourDevType, JobSeek AS SeekingJob, WorkPlan,
       WorkRemote AS RemoteWorkFreq, WorkLoc, CodeRev AS CodeReviewerAtWork, LanguageWorkedWith, DevEnviron,
       OpSys AS MainOSUsed, SocialMedia AS MainSocialMedia, SOAccount AS HaveSOFAccount, Gender, SurveyEase,
       CAST(ConvertedComp AS DOUBLE) AS SalaryUSD, CAST(Age AS DOUBLE) AS Age,
       {_code_sql('YearsCode', YEARS_LABELS, 0)} AS CodingExp,
       {_code_sql('Age1stCode', FIRST_CODE_LABELS, 0)} AS CodingSinceAge,
       {_code_sql('YearsCodePro', YEARS_LABELS, 0)} AS ProCodingExp,
       {_code_sql('ImpSyn', COMPETENCE_LABELS, 0)} AS SelfCompetenceLevel,
       {_code_sql('SOFindAnswer', ANSWER_FREQUENCY_LABELS, None)} AS FindingAnsPerWeek
FROM (SELECT DISTINCT ON (Respondent) * FROM survey_answers)
"""
_KEPT_SQL = (
    f"SELECT * FROM ({_CODED_SQL}) WHERE "
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in ANSWER_COLUMNS)
    + f" <= {MAX_NULLS}"
)
ROWS_CTE = f"rows AS ({_KEPT_SQL})"

CLEANED_SQL = f"""
WITH {ROWS_CTE}
SELECT row_number() OVER (ORDER BY Respondent) AS Respondent, Respondent AS SourceRespondent,
       * EXCLUDE (Respondent)
FROM rows
"""

LANGUAGE_POPULARITY_SQL = f"""
WITH {ROWS_CTE},
named AS (
  SELECT list_distinct(list_filter(list_transform(string_split(LanguageWorkedWith, ';'), lambda x: trim(x)), lambda x: x <> '')) AS l
  FROM rows WHERE LanguageWorkedWith IS NOT NULL
),
used AS (SELECT unnest(l) AS language, list_contains(l, 'Python') AS chosen FROM named)
SELECT language, count(*) AS respondents, 100.0 * count(*) / (SELECT count(*) FROM named WHERE len(l) > 0) AS pct,
       count(*) FILTER (WHERE chosen) AS with_chosen
FROM used GROUP BY language
"""

_LEVELS_SQL = [(p, f"HighestEdLevel = '{a}'") for p, a in EDUCATION_COLUMNS.items()]
_LEVELS_SQL.append(("other", "HighestEdLevel NOT IN (" + ", ".join(f"'{a}'" for a in EDUCATION_COLUMNS.values()) + ")"))
EXPERIENCE_WIDE_SQL = f"""
WITH {ROWS_CTE}
SELECT Country, {", ".join(f"{f}(CodingExp) FILTER (WHERE {w}) AS {p}_{f}" for p, w in _LEVELS_SQL for f in ("median", "max", "min"))}
FROM rows WHERE Country IS NOT NULL AND HighestEdLevel IS NOT NULL GROUP BY Country
"""

COUNTRY_OS_BARS_SQL = f"""
WITH {ROWS_CTE},
picked AS (SELECT Country, MainOSUsed FROM rows WHERE Country IN ('India', 'United States') AND MainOSUsed IS NOT NULL),
totals AS (SELECT Country, count(*) AS n FROM picked GROUP BY Country),
systems AS (SELECT DISTINCT MainOSUsed FROM picked)
SELECT t.Country, s.MainOSUsed, count(p.Country) AS respondents, round_even(count(p.Country) / t.n, 4) * 100 AS pct
FROM totals t CROSS JOIN systems s LEFT JOIN picked p ON p.Country = t.Country AND p.MainOSUsed = s.MainOSUsed
GROUP BY t.Country, s.MainOSUsed, t.n
"""

SALARY_AT_LEAST_30K_SQL = f"WITH {ROWS_CTE} SELECT count(*) FILTER (WHERE SalaryUSD >= 30000) AS respondents FROM rows"

MAIN_BRANCH_SPLIT_SQL = f"""
WITH {ROWS_CTE}
SELECT MainBranch, count(*) AS respondents, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM rows WHERE MainBranch IS NOT NULL GROUP BY MainBranch
"""

NUMERIC_SUMMARY_SQL = f"""
WITH {ROWS_CTE}
SELECT 'min' AS statistic, min(SalaryUSD) AS SalaryUSD, min(Age) AS Age, min(CodingExp) AS CodingExp FROM rows
UNION ALL SELECT 'max', max(SalaryUSD), max(Age), max(CodingExp) FROM rows
UNION ALL SELECT 'median', median(SalaryUSD), median(Age), median(CodingExp) FROM rows
"""

ID_RANGE_SQL = f"SELECT Respondent, Country FROM ({CLEANED_SQL}) WHERE Respondent BETWEEN 101 AND 110"

LAST_RESPONDENTS_SQL = f"""
SELECT Respondent, SourceRespondent, Country FROM ({CLEANED_SQL}) ORDER BY Respondent DESC LIMIT 10
"""


def _share_sql(where: str, group: str | None, answer: str, scale: str, name: str) -> str:
    part = f"PARTITION BY {group}" if group else ""
    g = f"{group}, " if group else ""
    gnn = f" AND {group} IS NOT NULL" if group else ""
    return f"""
WITH {ROWS_CTE}
SELECT {g}{answer}, count(*) AS respondents, {scale} * count(*) / sum(count(*)) OVER ({part}) AS {name}
FROM rows WHERE {answer} IS NOT NULL{gnn} {where} GROUP BY {g}{answer}
"""


SOCIAL_IN_COUNTRY_SQL = _share_sql("AND Country = 'India'", None, "MainSocialMedia", "1.0", "share")

HOBBYIST_RATE_SQL = f"""
WITH {ROWS_CTE}
SELECT count(*) FILTER (WHERE Hobbyist = 'Yes') AS hobbyists, count(*) AS rows,
       100.0 * count(*) FILTER (WHERE Hobbyist = 'Yes') / NULLIF(count(*), 0) AS pct
FROM rows
"""


def _top_sql(where: str, key: str, n: int) -> str:
    return f"""
WITH {ROWS_CTE}
SELECT CAST(row_number() OVER (ORDER BY respondents DESC, {key}) AS INTEGER) AS rank_no, {key}, respondents
FROM (SELECT {key}, count(*) AS respondents FROM rows WHERE {key} IS NOT NULL {where} GROUP BY {key})
QUALIFY rank_no <= {n}
"""


TOP_COUNTRIES_SQL = _top_sql("", "Country", 5)
TOP_EDUCATION_DEVS_SQL = _top_sql("AND MainBranch = 'I write code as my profession'", "HighestEdLevel", 3)
TOP_ACCOUNT_COUNTRIES_SQL = _top_sql("AND HaveSOFAccount = 'Yes'", "Country", 3)

FIRST_CODE_AGE_BY_COUNTRY_SQL = f"""
WITH {ROWS_CTE}
SELECT Country, count(*) AS respondents, avg(CodingSinceAge) AS mean_since_age
FROM rows WHERE Country IS NOT NULL GROUP BY Country
"""

SALARY_MEAN_COUNTRY_SQL = f"""
WITH {ROWS_CTE} SELECT round_even(avg(SalaryUSD), 2) AS mean_salary FROM rows WHERE Country = 'Germany'
"""

_TOP5 = f"""top5 AS (SELECT Country FROM rows WHERE Country IS NOT NULL GROUP BY Country
                     ORDER BY count(*) DESC, Country LIMIT 5)"""

TOP_COUNTRY_MEANS_SQL = f"""
WITH {ROWS_CTE}, {_TOP5},
g AS (SELECT Country, count(*) AS respondents, round_even(avg(ProCodingExp), 0) AS mean_pro_exp,
             round_even(avg(SalaryUSD), 2) AS mean_salary
      FROM rows JOIN top5 USING (Country) GROUP BY Country)
SELECT CAST(row_number() OVER (ORDER BY mean_pro_exp DESC, mean_salary ASC, Country) AS INTEGER) AS sort_no, *
FROM g
"""

TOP_COUNTRY_DEVTYPES_SQL = f"""
WITH {ROWS_CTE}, {_TOP5}
SELECT Country, YourDevType, count(*) AS respondents, avg(CodingSinceAge) AS mean_since_age
FROM rows JOIN top5 USING (Country) WHERE contains(YourDevType, 'Data scientist') GROUP BY ALL
"""

QUALIFIED_COUNTRIES_SQL = f"""
WITH {ROWS_CTE}
SELECT * FROM (
  SELECT Country, avg(CodingExp) AS mean_exp, median(SalaryUSD) AS median_salary, max(SalaryUSD) AS max_salary
  FROM rows WHERE Country IS NOT NULL GROUP BY Country
) WHERE mean_exp > 5 AND mean_exp < 10
"""


def _corr_sql() -> str:
    cols = ["CodingExp", "CodingSinceAge", "SalaryUSD"]
    parts = []
    for a in cols:
        for b in cols:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            val = "1.0" if a == b else f"regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))"
            parts.append(
                f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, "
                f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
                f"THEN {val} END::DOUBLE AS corr, count(*) FILTER (WHERE {both}) AS pairs FROM rows"
            )
    return f"WITH {ROWS_CTE} " + " UNION ALL ".join(parts)


CORRELATIONS_SQL = _corr_sql()

MEDIAN_GRID_SQL = f"""
WITH {ROWS_CTE}
SELECT Country, HighestEdLevel, count(*) AS respondents, median(CodingExp) AS median_exp
FROM rows WHERE Country IS NOT NULL AND HighestEdLevel IS NOT NULL GROUP BY ALL
"""


def _remote_sql(where: str) -> str:
    remote = ", ".join(f"'{a}'" for a in REMOTE_ANSWERS)
    on_site = ", ".join(f"'{a}'" for a in ON_SITE_ANSWERS)
    return f"""
WITH {ROWS_CTE}
SELECT count(RemoteWorkFreq) AS answered,
       100.0 * count(*) FILTER (WHERE RemoteWorkFreq IN ({remote})) / NULLIF(count(RemoteWorkFreq), 0) AS remote_pct,
       100.0 * count(*) FILTER (WHERE RemoteWorkFreq IN ({on_site})) / NULLIF(count(RemoteWorkFreq), 0)
         AS on_site_pct
FROM rows {where}
"""


REMOTE_SPLIT_SQL = _remote_sql("")
COUNTRY_REMOTE_SPLIT_SQL = _remote_sql("WHERE Country = 'United States'")

TOP_LANGUAGE_SETS_SQL = f"""
WITH {ROWS_CTE},
c AS (SELECT LanguageWorkedWith, count(*) AS respondents FROM rows WHERE LanguageWorkedWith IS NOT NULL GROUP BY 1),
t AS (SELECT sum(respondents) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY respondents DESC, LanguageWorkedWith) AS INTEGER) AS rank_no,
       LanguageWorkedWith, respondents,
       CAST(CAST((2 * respondents * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))::VARCHAR
         || '%' AS pct_text
FROM c, t QUALIFY rank_no <= 10
"""

JOB_SEEKERS_SQL = f"""
WITH {ROWS_CTE},
listed AS (SELECT * FROM (VALUES ('India'), ('United States')) v(Country)),
per AS (
  SELECT l.Country, count(r.Country) FILTER (WHERE r.SeekingJob = 'I am actively looking for a job') AS seekers
  FROM listed l LEFT JOIN rows r ON r.Country = l.Country GROUP BY l.Country
)
SELECT Country, seekers FROM per UNION ALL SELECT 'All', sum(seekers)::BIGINT FROM per
"""

MULTI_FILTER_COUNT_SQL = f"""
WITH {ROWS_CTE}
SELECT count(*) AS respondents FROM rows
WHERE Country = 'United States' AND Employment = 'Full-time employee' AND Gender = 'Woman'
  AND contains(LanguageWorkedWith, 'Python')
"""

OS_SHARE_GRID_SQL = _share_sql("AND Country IN ('India', 'Germany')", "Country", "MainOSUsed", "100.0", "pct")
REVIEWER_RATES_SQL = _share_sql("", "Country", "CodeReviewerAtWork", "100.0", "pct")

ENVIRONMENT_GENDER_GRID_SQL = f"""
WITH {ROWS_CTE},
cells AS (SELECT DevEnviron, Gender, count(*) AS respondents FROM rows
          WHERE DevEnviron IS NOT NULL AND Gender IS NOT NULL GROUP BY ALL),
chosen AS (SELECT DevEnviron FROM cells GROUP BY DevEnviron
           ORDER BY coalesce(sum(respondents) FILTER (WHERE Gender = 'Man'), 0) DESC, DevEnviron LIMIT 4)
SELECT DevEnviron, Gender, respondents FROM cells JOIN chosen USING (DevEnviron)
"""

COMPETENCE_GRID_SQL = f"""
WITH {ROWS_CTE},
cells AS (SELECT Country, Gender, median(SelfCompetenceLevel) AS median_level, max(SelfCompetenceLevel) AS max_level,
                 min(SelfCompetenceLevel) AS min_level
          FROM rows WHERE Country IS NOT NULL AND Gender IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT Country, row_number() OVER (ORDER BY max(median_level) FILTER (WHERE Gender = 'Woman') DESC NULLS LAST,
                                              max(min_level) FILTER (WHERE Gender = 'Woman') DESC NULLS LAST,
                                              Country) AS country_rank
  FROM cells GROUP BY Country
)
SELECT CAST(country_rank AS INTEGER) AS country_rank, Country, Gender, median_level, max_level, min_level
FROM cells JOIN ranked USING (Country) WHERE country_rank <= 5
"""

ANSWER_DOMAINS_SQL = f"""
WITH {ROWS_CTE}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS respondents FROM rows GROUP BY {c}" for c in TEXT_COLUMNS
)

COUNTRY_GENDER_MARGINS_SQL = f"""
WITH {ROWS_CTE}
SELECT CASE WHEN grouping(Country) = 1 THEN 'All' ELSE Country END AS Country,
       CASE WHEN grouping(Gender) = 1 THEN 'All' ELSE Gender END AS Gender, count(*) AS respondents
FROM rows WHERE Country IS NOT NULL AND Gender IS NOT NULL GROUP BY CUBE (Country, Gender)
"""

COUNTRY_SIZE_SUMMARY_SQL = f"""
WITH {ROWS_CTE},
c AS (SELECT Country, count(*) AS n FROM rows WHERE Country IS NOT NULL GROUP BY Country)
SELECT (SELECT count(*) FROM c) AS countries,
       (SELECT Country FROM c ORDER BY n DESC, Country LIMIT 1) AS largest_country,
       (SELECT max(n) FROM c) AS largest_count,
       (SELECT Country FROM c ORDER BY n, Country LIMIT 1) AS smallest_country,
       (SELECT min(n) FROM c) AS smallest_count
"""

JSON_ROUNDTRIP_SQL = "SELECT Respondent, Country, ConvertedComp, Age, WorkWeekHrs FROM survey_answers"
