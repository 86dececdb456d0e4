"""Growth testing: test events, terms, growth windows, coverage and score summaries.

A term is a season and school year, as in ``Fall 2017-2018``.  Growth pairs a
student's start and end score in one subject across a standard window
(fall to winter, spring to spring, ...).

Scale notes.  One test per student, subject and term is chosen with a
``max_by`` aggregate (map-side combined) rather than a window, and the
windows are a seven-row broadcast table, so pairing is one equi-join on
(student, subject, season, year).  Medians are exact but computed from value
counts (see ``operators.aggregates.exact_median``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.functions import stats, text
from campusflow.operators.aggregates import exact_median
from campusflow.operators.joins import bounded_broadcast, join_nearest

DEFAULT_TEST_TYPE = "Survey With Goals"
GROWTH_FLAG = "TRUE"

# Standard growth windows: name, start season, end season, years between start and end term.
GROWTH_WINDOWS = [
    ("fall_winter", "fall", "winter", 0),
    ("fall_spring", "fall", "spring", 0),
    ("winter_spring", "winter", "spring", 0),
    ("spring_spring", "spring", "spring", 1),
    ("spring_winter", "spring", "winter", 1),
    ("fall_fall", "fall", "fall", 1),
    ("winter_winter", "winter", "winter", 1),
]


def term_season(termname) -> F.Column:
    """First word of the term name (``Fall``)."""
    return F.split(text.strip(termname), r"\s").getItem(0)


def term_first_year(termname) -> F.Column:
    """First calendar year of the term's school year (the four digits after the season)."""
    return F.regexp_extract(F.col(termname), r"(\d{4})", 1).try_cast("int")


def term_school_year(termname) -> F.Column:
    """The ``yyyy-yyyy`` part of the term name."""
    return F.regexp_extract(F.col(termname), r"(\d{4}-\d{4})", 1)


def parse_test_dates(results: DataFrame) -> DataFrame:
    """Each distinct landed start-date text with its parsed date (NULL when not a real date)."""
    return (results.select("teststartdate").distinct()
            .select("teststartdate", cal.parse_test_date("teststartdate").alias("test_date")))


def clean_test_events(results: DataFrame) -> DataFrame:
    """Growth-measuring survey tests with a default test type, a test key and a parsed date."""
    testtype = F.coalesce(F.col("testtype"), F.lit(DEFAULT_TEST_TYPE))
    key = F.coalesce(F.col("testid"), text.join_with_empty(
        "studentid", "measurementscale", "teststartdate", "testdurationminutes", sep="_"))
    return (results.withColumn("testtype", testtype)
            .where((F.col("testtype") == DEFAULT_TEST_TYPE) & (F.col("growthmeasureyn") == GROWTH_FLAG))
            .select("termname", "studentid", "grade", "schoolname", "measurementscale", "testtype",
                    key.alias("test_key"), cal.parse_test_date("teststartdate").alias("test_date"),
                    "testdurationminutes", "testritscore", "testpercentile"))


def results_of_recent_terms(results: DataFrame, first_day, years: int = 4) -> DataFrame:
    """Every row of the terms that have a test on or after the Sunday of ``first_day`` less ``years``, with its date."""
    dated = results.withColumn("test_date", cal.parse_test_date("teststartdate"))
    cutoff = cal.sunday_floor(cal.add_years(cal.lit_date(first_day), -years))
    recent = bounded_broadcast(dated.where(F.col("test_date") >= cutoff).select("termname").distinct())  # else a term's rows would meet in one task
    return dated.join(recent, "termname", "left_semi")


def recent_terms(results: DataFrame, first_day, years: int = 4) -> DataFrame:
    """The tests of recent terms, as the reports list them."""
    return results_of_recent_terms(results, first_day, years).select(
        "termname", "studentid", "measurementscale", "teststartdate", "test_date", "testritscore", "testpercentile", "grade", "schoolname")


ROSTER_COLUMNS = ["termname", "studentid", "studentlastname", "studentfirstname", "studentmi",
                  "studentgender", "grade", "schoolname", "districtname"]
RESULT_COLUMNS = ["termname", "studentid", "measurementscale", "testtype", "testid", "teststartdate",
                  "testdurationminutes", "testritscore", "testpercentile"]


def split_roster(results: DataFrame, district: str = "Network District") -> DataFrame:
    """Distinct student-term roster rows, with a default district name."""
    return (results.withColumn("districtname", F.coalesce("districtname", F.lit(district)))
            .select(*ROSTER_COLUMNS).distinct())


def split_results(results: DataFrame) -> DataFrame:
    """Distinct test result rows."""
    return results.select(*RESULT_COLUMNS).distinct()


def best_term_tests(events: DataFrame) -> DataFrame:
    """One test per student, subject and term: latest date (NULL last), then highest score."""
    pick = F.struct("test_date", "testritscore", "grade", "schoolname")
    return (events.withColumn("season", F.lower(term_season("termname")))
            .withColumn("year", term_first_year("termname"))
            .groupBy("studentid", "measurementscale", "season", "year")
            .agg(F.max_by(F.struct("grade", "schoolname", "testritscore"), pick).alias("t")))


def growth_pairs(events: DataFrame) -> DataFrame:
    """Start and end scores per student, subject, growth window and start year, with raw growth."""
    spark = events.sparkSession
    windows = bounded_broadcast(spark.createDataFrame(
        GROWTH_WINDOWS, "window string, start_season string, end_season string, offset int"))
    best = best_term_tests(events)
    s = best.alias("s")
    e = best.alias("e")
    starts = s.join(windows, F.col("s.season") == windows.start_season, "inner")
    pairs = starts.join(e, (F.col("s.studentid") == F.col("e.studentid"))
                        & (F.col("s.measurementscale") == F.col("e.measurementscale"))
                        & (F.col("e.season") == F.col("end_season"))
                        & (F.col("e.year") == F.col("s.year") + F.col("offset")), "inner")
    growth = F.col("e.t.testritscore") - F.col("s.t.testritscore")
    return pairs.select(
        F.col("s.studentid").alias("studentid"), F.col("s.measurementscale").alias("measurementscale"),
        "window", F.col("s.year").alias("start_year"), F.col("s.t.grade").alias("start_grade"),
        F.col("e.t.grade").alias("end_grade"), F.col("e.t.schoolname").alias("end_schoolname"),
        F.col("s.t.testritscore").alias("start_score"), F.col("e.t.testritscore").alias("end_score"),
        growth.alias("growth"), (growth < 0).alias("negative"))


def testing_coverage(results: DataFrame, students: DataFrame, schools: DataFrame) -> DataFrame:
    """Tests in the latest term per school, grade and subject over current enrollment."""
    dated = results.withColumn("test_date", cal.parse_test_date("teststartdate"))
    latest = dated.select(F.max_by("termname", F.struct("test_date", "termname"))).scalar()
    school_key = bounded_broadcast(schools.select(text.name_key("schoolname").alias("_k"), "schoolid"))
    tests = (dated.where(F.col("termname") == latest)
             .withColumn("_k", text.name_key("schoolname"))
             .join(school_key, "_k", "inner")
             .groupBy("schoolid", "grade", "measurementscale").agg(F.count(F.lit(1)).alias("tests")))
    enrolled = (students.where(F.col("enroll_status") == 0)
                .groupBy("schoolid", F.col("grade_level").alias("grade"))
                .agg(F.count(F.lit(1)).alias("enrolled")))
    return (tests.join(enrolled, ["schoolid", "grade"], "left")
            .withColumn("enrolled", F.coalesce("enrolled", F.lit(0)).cast("bigint"))
            .withColumn("coverage", F.try_divide(F.col("tests").cast("double"), F.col("enrolled")))
            .select("schoolid", "grade", "measurementscale", "tests", "enrolled", "coverage"))


def score_history(results: DataFrame, students: DataFrame, as_of, min_cohort: int = 2021) -> DataFrame:
    """All test scores of current students from graduating class ``min_cohort`` on."""
    cohort = (students.where(F.col("enroll_status") == 0)
              .select(F.col("student_number").alias("studentid"),
                      cal.graduation_class("grade_level", as_of).alias("class"))
              .where(F.col("class") >= min_cohort))
    return (results.distinct().join(cohort, "studentid", "inner")
            .select("studentid", "class", "measurementscale", "termname",
                    term_season("termname").alias("season"),
                    term_school_year("termname").alias("school_year"),
                    "testritscore", "testpercentile"))


def test_score_medians(events: DataFrame) -> DataFrame:
    """Per term, subject and grade: tests, distinct students, mean and exact median score."""
    ev = events.distinct()
    keys = ["termname", "measurementscale", "grade"]
    base = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("tests"),
                                 F.count_distinct("studentid").alias("students"),
                                 F.avg("testritscore").alias("mean_score"))
    med = exact_median(ev, keys, "testritscore", "median_score")
    return (base.join(med, [base[k].eqNullSafe(med[k]) for k in keys], "left")
            .select(*[base[k] for k in keys], "tests", "students", "mean_score", "median_score"))


def export_terms(results: DataFrame) -> DataFrame:
    """The landed export with its term (trimmed term name) for filing."""
    return results.withColumn("term", text.strip("termname"))


def export_term_counts(filed: DataFrame) -> DataFrame:
    """Rows and distinct students per term of an export (NULL term counted on its own)."""
    return (filed.groupBy(F.col("term").alias("termname"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("studentid").alias("students")))


# Growth against norms -------------------------------------------------------------------------

SUMMARY_KEYS = ["end_year", "end_schoolname", "end_grade", "cohort", "measurementscale", "window"]
NORM_KEYS = ["measurementscale", "window", "start_grade"]


def _window_offset(window) -> F.Column:
    return text.recode(window, {name: offset for name, _, _, offset in GROWTH_WINDOWS})


def score_growth(pairs: DataFrame, norms: DataFrame) -> DataFrame:
    """Pairs with their norm, typical, accelerated and negative flags, growth index and percentile.

    ``norms`` has one row per subject, growth window, start grade and start
    score.  Where a start score has none, the nearest one of the same subject,
    window and grade serves; ``norm_score`` says which, and ``norm_distance``
    how far it lies (0 for a score's own norm).  The index is ``(growth -
    typical) / sd`` and the percentile ``100 x Phi(index)``.  A pair whose
    subject, window and grade have no norms gets NULL flags, index and percentile.
    """
    n = norms.select("measurementscale", F.col("growth_window").alias("window"), "start_grade", "start_score",
                     F.col("typical_growth").alias("typical"), F.col("growth_sd").alias("sd"),
                     F.col("accelerated_growth").alias("accelerated"))
    judged = join_nearest(pairs, "start_score", n, "start_score", NORM_KEYS, "norm").select(
        *pairs.columns, F.col("norm.start_score").alias("norm_score"), "norm.typical", "norm.sd", "norm.accelerated")
    index = F.try_divide(F.col("growth") - F.col("typical"), F.nullif(F.col("sd"), F.lit(0.0)))
    return (judged.withColumn("end_schoolname", text.strip("end_schoolname"))
            .withColumn("norm_distance", F.abs(F.col("start_score") - F.col("norm_score")))
            .withColumn("end_year", (F.col("start_year") + _window_offset("window") + 1).cast("int"))
            .withColumn("cohort", (F.col("end_year") + 12 - F.col("end_grade")).cast("int"))
            .withColumn("met_typical", F.col("growth") >= F.col("typical"))
            .withColumn("met_accelerated", F.col("growth") >= F.col("accelerated"))
            .withColumn("growth_index", index)
            .withColumn("growth_percentile", 100.0 * stats.normal_cdf(index)))


def _share(flag: F.Column) -> F.Column:
    return F.avg(flag.cast("double"))


def _means() -> dict[str, F.Column]:
    """Aggregates over scored pairs; shares count the pairs that have a norm."""
    group_index = F.try_divide(F.avg(F.col("growth") - F.col("typical")), F.nullif(F.sqrt(F.avg(F.col("sd") * F.col("sd"))), F.lit(0.0)))
    return {
        "pct_typical": _share(F.col("met_typical")), "pct_accelerated": _share(F.col("met_accelerated")),
        "pct_negative": _share(F.col("negative")), "pct_ge50": _share(F.col("growth_percentile") >= 50),
        "pct_ge75": _share(F.col("growth_percentile") >= 75), "mean_end_score": F.avg("end_score"),
        "mean_growth": F.avg("growth"), "mean_growth_percentile": F.avg("growth_percentile"),
        "cohort_growth_percentile": 100.0 * stats.normal_cdf(group_index)}


MEDIANS = {"median_end_score": "end_score", "median_growth": "growth", "median_growth_index": "growth_index",
           "median_growth_percentile": "growth_percentile"}


def _medians(scored: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    long = scored.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(MEDIANS[name]).cast("double").alias("value")) for name in names])))
    return (exact_median(long, keys + ["metric"], "value", "m")
            .groupBy(*keys).agg(*[F.max(F.when(F.col("metric") == name, F.col("m"))).alias(name) for name in names]))


def growth_summary(scored: DataFrame) -> DataFrame:
    """Per end year, school, grade, cohort, subject and window: growth shares, medians and percentiles.

    ``end_year`` is the calendar year in which the end term's school year
    ends.  ``nearest_norm`` counts the students judged by a neighbouring start
    score's norm, ``no_norm`` those left unjudged.  The cohort growth
    percentile is that of a student who grew as much above the norms as the
    group did on average.  Medians are exact, from value counts.
    """
    k = SUMMARY_KEYS
    base = scored.groupBy(*k).agg(
        F.count(F.lit(1)).alias("students"), F.count_if(F.col("norm_distance") > 0).alias("nearest_norm"),
        F.count_if(F.col("norm_score").isNull()).alias("no_norm"), *(c.alias(name) for name, c in _means().items()))
    medians = _medians(scored, k, list(MEDIANS))
    return (base.join(medians, [base[c].eqNullSafe(medians[c]) for c in k], "left")
            .select(*[base[c] for c in k], "students", "nearest_norm", "no_norm", "pct_typical", "pct_accelerated", "pct_negative",
                    "pct_ge50", "pct_ge75", "mean_end_score", "median_end_score", "mean_growth", "median_growth", "median_growth_index",
                    "median_growth_percentile", "mean_growth_percentile", "cohort_growth_percentile"))


def growth_trend(scored: DataFrame, metric: str = "pct_typical", by: str = "grade",
                 subject: str | None = None, window: str | None = None, schools: list[str] | None = None,
                 campus_pattern: str | None = None, grades: tuple[int, int] | None = None,
                 min_n: int = 35) -> DataFrame:
    """One metric over end years, per campus and grade or cohort, for groups of at least ``min_n`` students.

    The campus is the part of the school name matching ``campus_pattern``
    (the whole name without one); schools of one campus are pooled student by
    student.  By cohort, each cohort also carries its current grade: the
    highest end grade it reached.
    """
    if metric not in _means() and metric not in MEDIANS:
        raise ValueError(f"unknown growth metric {metric!r}")
    s = scored.withColumn("campus", F.regexp_extract("end_schoolname", campus_pattern, 0)
                          if campus_pattern else F.col("end_schoolname"))
    if subject is not None:
        s = s.where(F.col("measurementscale") == subject)
    if window is not None:
        s = s.where(F.col("window") == window)
    if schools is not None:
        s = s.where(F.coalesce(F.col("campus").isin(list(schools)), F.lit(False)))
    if grades is not None:
        s = s.where(F.col("end_grade").between(grades[0], grades[1]))
    group = "end_grade" if by == "grade" else "cohort"
    keys = ["campus", "measurementscale", "window", group, "end_year"]
    students = F.count(F.lit(1)).alias("students")
    if metric in MEDIANS:
        values = _medians(s, keys, [metric])
        sizes = s.groupBy(*keys).agg(students)
        agg = sizes.join(values, [sizes[c].eqNullSafe(values[c]) for c in keys], "left").select(
            *[sizes[c] for c in keys], "students", F.col(metric).alias("value"))
    else:
        agg = s.groupBy(*keys).agg(students, _means()[metric].alias("value"))
    if by != "grade":
        agg = agg.withColumn("current_grade", F.max(F.col("end_year") + 12 - F.col("cohort")).over(
            Window.partitionBy("campus", "measurementscale", "window", "cohort")))
    else:
        agg = agg.withColumn("current_grade", F.lit(None).cast("int"))
    return (agg.where(F.col("students") >= min_n)
            .select("campus", "measurementscale", "window", F.lit(by).alias("by"),
                    F.col(group).cast("int").alias("group_value"), "end_year", F.lit(metric).alias("metric"),
                    "value", "students", F.col("current_grade").cast("int").alias("current_grade")))
