"""Growth-test jobs over the landed test export, students and schools."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusflow.functions import calendar as cal
from campusflow.functions import text
from campusflow.operators.joins import bounded_broadcast
from campusflow.plans import growth as plan
from campusflow.session import materialize
from campusflow.sources import sinks
from campusflow.sources.archives import inspect_archives, list_archives, scan_zipped_csv
from campusflow.sources.tables import TableSource


def _results(spark: SparkSession, root: str) -> DataFrame:
    return TableSource(spark, root).table("test_results")


def parse_test_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct start-date text with its parsed date."""
    return plan.parse_test_dates(_results(spark, root))


def clean_test_events(spark: SparkSession, root: str) -> DataFrame:
    """Growth-measuring survey tests with test keys and dates."""
    return plan.clean_test_events(_results(spark, root))


def recent_terms(spark: SparkSession, root: str, first_day=None, years: int = 4) -> DataFrame:
    """Rows of terms with a test in the last ``years`` years (first_day defaults to the latest test)."""
    results = _results(spark, root)
    if first_day is None:
        first_day = results.select(F.max(cal.parse_test_date("teststartdate"))).scalar()
    return plan.recent_terms(results, first_day, years)


def split_roster_results(spark: SparkSession, root: str, district: str = "Network District",
                         out: str | None = None) -> DataFrame:
    """Write the distinct result table; return the distinct student-term roster."""
    results = _results(spark, root)
    sinks.write_counted(plan.split_results(results), out or sinks.output_root(spark, "test_result_rows"))
    return plan.split_roster(results, district)


def growth_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Start and end scores over the seven growth windows."""
    return plan.growth_pairs(plan.clean_test_events(_results(spark, root)))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    pairs = plan.growth_pairs(plan.clean_test_events(t.table("test_results")))
    return plan.score_growth(pairs, t.table("growth_norms"))


def growth_summary(spark: SparkSession, root: str) -> DataFrame:
    """Growth shares, medians and percentiles against norms, per end year, school, grade, cohort, subject and window."""
    return plan.growth_summary(materialize(_scored(spark, root)))


def growth_trend(spark: SparkSession, root: str, metric: str = "pct_typical", by: str = "grade",
                 subject: str | None = None, window: str | None = None, schools: list[str] | None = None,
                 campus_pattern: str | None = None, grades: tuple[int, int] | None = None,
                 min_n: int = 35) -> DataFrame:
    """One growth metric over years by grade or cohort, per campus, for groups of at least ``min_n``."""
    return plan.growth_trend(_scored(spark, root), metric, by, subject, window, schools, campus_pattern, grades, min_n)


def testing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Tests in the latest term over current enrollment, per school, grade and subject."""
    t = TableSource(spark, root)
    return plan.testing_coverage(t.table("test_results"), t.table("students"), t.table("schools"))


def score_history(spark: SparkSession, root: str, as_of=None, min_cohort: int = 2021) -> DataFrame:
    """Scores of current students from a graduating class on (as_of defaults to the latest entry date)."""
    t = TableSource(spark, root)
    students = t.table("students")
    as_of_c = students.select(F.max("entrydate")).scalar() if as_of is None else cal.lit_date(as_of)
    return plan.score_history(t.table("test_results"), students, as_of_c, min_cohort)


def test_score_medians(spark: SparkSession, root: str) -> DataFrame:
    """Tests, students, mean and median score per term, subject and grade."""
    return plan.test_score_medians(plan.clean_test_events(_results(spark, root)))


def land_test_export(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """File every test row under its term, replacing only the terms in this export.

    Rows without a term are counted but filed nowhere.  Returns rows and
    distinct students per term of the export.
    """
    filed = plan.export_terms(_results(spark, root))
    store = store or sinks.output_root(spark, "test_terms")
    sinks.overwrite_partitions(filed.where(F.col("term").isNotNull()), store, ["term"])
    return plan.export_term_counts(filed)


def growth_report_bundle(spark: SparkSession, root: str, first_day=None, as_of=None, path: str | None = None) -> DataFrame:
    """The nightly growth-test job: publish the report tables over recent terms as one named bundle.

    Pairs are written first and the summary is built from the written ones.
    Returns the manifest: table name and row count.
    """
    t = TableSource(spark, root)
    landed, students = t.table("test_results"), t.table("students")
    if first_day is None:
        first_day = landed.select(F.max(cal.parse_test_date("teststartdate"))).first()[0]
    as_of = as_of or students.select(F.max("entrydate")).first()[0]
    results = materialize(plan.results_of_recent_terms(landed, first_day).select(landed.columns))
    writer = sinks.BundleWriter(spark, path or sinks.output_root(spark, "growth_bundle"))
    pairs = writer.write("growth_pairs", plan.growth_pairs(plan.clean_test_events(results)))
    writer.write("growth_summary", plan.growth_summary(plan.score_growth(pairs, t.table("growth_norms"))))
    writer.write("testing_coverage", plan.testing_coverage(results, students, t.table("schools")))
    writer.write("score_history", plan.score_history(results, students, cal.lit_date(as_of)))
    return writer.publish()


ROSTER_MEMBER = "StudentsBySchool.csv"
EXPORT_MEMBERS = {
    ROSTER_MEMBER: "termname string, studentid long, studentlastname string, studentfirstname string, studentmi string, "
                   "studentgender string, grade int, schoolname string, districtname string",
    "AssessmentResults.csv": "termname string, studentid long, measurementscale string, testtype string, testid string, "
                             "teststartdate string, testdurationminutes int, testritscore int, testpercentile int"}


def land_term_archives(spark: SparkSession, archives: str, target: str, members: dict[str, str] | None = None) -> DataFrame:
    """File every table of many test-export archives under the term named in each archive's roster.

    The term is the first one in the roster, without surrounding white space.
    ``members`` maps a member file name to its declared schema (DDL); each
    table lands in ``<target>/<member stem>/term=<term>``, replacing only the
    terms present in these archives.  An archive that cannot be read whole or
    names no term files nothing; ``<target>/quarantine`` lists those of the
    latest run with what is wrong.  Returns rows filed per term and table.
    """
    found = materialize(inspect_archives(spark, list_archives(spark, archives), ROSTER_MEMBER, "termname")
                        .withColumn("term", F.nullif(text.strip("value"), F.lit(""))))
    good = found.where("problem IS NULL AND term IS NOT NULL").select("source_path", "term")
    found.where("problem IS NOT NULL OR term IS NULL").select("source_path", F.coalesce("problem", F.lit("no term")).alias("problem")).write.mode(
        "overwrite").parquet(os.path.join(target, "quarantine"))
    paths, terms = [r.source_path for r in good.collect()], good.select("term").distinct()
    counts = []
    for member, ddl in (members or EXPORT_MEMBERS).items():
        stem = member.rsplit(".", 1)[0]
        folder = os.path.join(target, stem)
        rows = scan_zipped_csv(spark, paths, member, StructType.fromDDL(ddl))
        filed = rows.join(bounded_broadcast(good), "source_path").drop("source_path")
        # Writing sorts by term; spread out, no task has to sort a whole archive.
        sinks.overwrite_partitions(filed.repartition(F.xxhash64(*filed.columns)), folder, ["term"])
        landed = spark.read.schema(f"{ddl}, term string").parquet(folder).groupBy("term").agg(F.count(F.lit(1)).alias("rows"))
        counts.append(terms.join(landed, "term", "left").select(
            F.col("term").alias("termname"), F.lit(stem).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)


# Reference SQL for the jobs above.
_TRIMMED = "regexp_replace(teststartdate, '^\\s+|\\s+$', '', 'g')"

PARSE_TEST_DATE_EXPR = f"""CASE
  WHEN regexp_matches({_TRIMMED}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$')
    THEN CAST(try_strptime({_TRIMMED}, '%m/%d/%Y') AS DATE)
  WHEN regexp_matches({_TRIMMED}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
    THEN CAST(try_strptime({_TRIMMED}, '%Y-%m-%d') AS DATE)
  WHEN regexp_matches({_TRIMMED}, '^\\d{{2}}/\\d{{2}}/\\d{{2}}$')
    THEN CAST(try_strptime(substr({_TRIMMED}, 1, 6) || '20' || substr({_TRIMMED}, 7, 2), '%m/%d/%Y') AS DATE)
END"""

PARSE_TEST_DATES_SQL = f"""
SELECT teststartdate, {PARSE_TEST_DATE_EXPR} AS test_date FROM (SELECT DISTINCT teststartdate FROM test_results)
"""

CLEAN_TEST_EVENTS_SQL = f"""
SELECT termname, studentid, grade, schoolname, measurementscale, 'Survey With Goals' AS testtype,
  coalesce(testid, coalesce(CAST(studentid AS VARCHAR), '') || '_' || coalesce(measurementscale, '') || '_'
           || coalesce(teststartdate, '') || '_' || coalesce(CAST(testdurationminutes AS VARCHAR), '')) AS test_key,
  {PARSE_TEST_DATE_EXPR} AS test_date, testdurationminutes, testritscore, testpercentile
FROM test_results
WHERE coalesce(testtype, 'Survey With Goals') = 'Survey With Goals' AND growthmeasureyn = 'TRUE'
"""

RECENT_TERMS_SQL = f"""
WITH d AS (SELECT *, {PARSE_TEST_DATE_EXPR} AS test_date FROM test_results),
p AS (SELECT max(test_date) AS fd FROM d),
y AS (SELECT CAST(fd - INTERVAL 4 YEAR AS DATE) AS day FROM p),
c AS (SELECT CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS cutoff FROM y)
SELECT termname, studentid, measurementscale, teststartdate, test_date, testritscore, testpercentile, grade, schoolname
FROM d WHERE termname IN (SELECT termname FROM d, c WHERE d.test_date >= c.cutoff)
"""

SPLIT_ROSTER_RESULTS_SQL = """
SELECT DISTINCT termname, studentid, studentlastname, studentfirstname, studentmi, studentgender, grade,
  schoolname, coalesce(districtname, 'Network District') AS districtname
FROM test_results
"""

GROWTH_PAIRS_SQL = f"""
WITH ev AS ({CLEAN_TEST_EVENTS_SQL}),
t AS (
  SELECT studentid, measurementscale, lower(split_part(trim(termname), ' ', 1)) AS season,
    TRY_CAST(regexp_extract(termname, '(\\d{{4}})', 1) AS INTEGER) AS year, grade, schoolname, testritscore,
    row_number() OVER (PARTITION BY studentid, measurementscale, lower(split_part(trim(termname), ' ', 1)),
                                    TRY_CAST(regexp_extract(termname, '(\\d{{4}})', 1) AS INTEGER)
                       ORDER BY test_date DESC NULLS LAST, testritscore DESC, grade DESC, schoolname DESC) AS rn
  FROM ev
), b AS (SELECT * FROM t WHERE rn = 1),
w(window_name, start_season, end_season, yr_offset) AS (VALUES
  ('fall_winter', 'fall', 'winter', 0), ('fall_spring', 'fall', 'spring', 0),
  ('winter_spring', 'winter', 'spring', 0), ('spring_spring', 'spring', 'spring', 1),
  ('spring_winter', 'spring', 'winter', 1), ('fall_fall', 'fall', 'fall', 1),
  ('winter_winter', 'winter', 'winter', 1))
SELECT s.studentid, s.measurementscale, w.window_name AS "window", s.year AS start_year, s.grade AS start_grade,
  e.grade AS end_grade, e.schoolname AS end_schoolname, s.testritscore AS start_score, e.testritscore AS end_score,
  e.testritscore - s.testritscore AS growth, e.testritscore - s.testritscore < 0 AS negative
FROM b s JOIN w ON s.season = w.start_season
JOIN b e ON e.studentid = s.studentid AND e.measurementscale = s.measurementscale
  AND e.season = w.end_season AND e.year = s.year + w.yr_offset
"""

TESTING_COVERAGE_SQL = f"""
WITH d AS (SELECT *, {PARSE_TEST_DATE_EXPR} AS test_date FROM test_results),
lt AS (SELECT termname FROM d ORDER BY test_date DESC NULLS LAST, termname DESC LIMIT 1),
t AS (
  SELECT s.schoolid, d.grade, d.measurementscale, count(*) AS tests
  FROM d JOIN schools s ON lower(trim(s.schoolname)) = lower(trim(d.schoolname))
  WHERE d.termname = (SELECT termname FROM lt)
  GROUP BY s.schoolid, d.grade, d.measurementscale
), e AS (SELECT schoolid, grade_level AS grade, count(*) AS enrolled FROM students WHERE enroll_status = 0 GROUP BY ALL)
SELECT t.schoolid, t.grade, t.measurementscale, t.tests, coalesce(e.enrolled, 0) AS enrolled,
  t.tests / nullif(coalesce(e.enrolled, 0), 0) AS coverage
FROM t LEFT JOIN e USING (schoolid, grade)
"""

SCORE_HISTORY_SQL = """
WITH p AS (SELECT max(entrydate) AS as_of FROM students),
c AS (
  SELECT student_number AS studentid,
    CAST(year(p.as_of) + CASE WHEN month(p.as_of) >= 8 THEN 1 ELSE 0 END + 12 - grade_level AS INTEGER) AS class
  FROM students, p WHERE enroll_status = 0
)
SELECT r.studentid, c.class, r.measurementscale, r.termname, split_part(trim(r.termname), ' ', 1) AS season,
  regexp_extract(r.termname, '(\\d{4}-\\d{4})', 1) AS school_year, r.testritscore, r.testpercentile
FROM (SELECT DISTINCT * FROM test_results) r JOIN c ON c.studentid = r.studentid
WHERE c.class >= 2021
"""

TEST_SCORE_MEDIANS_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM ({CLEAN_TEST_EVENTS_SQL}))
SELECT termname, measurementscale, grade, count(*) AS tests, count(DISTINCT studentid) AS students,
  avg(testritscore) AS mean_score, CAST(median(testritscore) AS DOUBLE) AS median_score
FROM ev GROUP BY termname, measurementscale, grade
"""

LAND_TEST_EXPORT_SQL = """
SELECT trim(termname) AS termname, count(*) AS rows, count(DISTINCT studentid) AS students
FROM test_results GROUP BY trim(termname)
"""


def _phi_sql(x: str) -> str:
    """The normal CDF by Abramowitz and Stegun 26.2.17, as in functions.stats.normal_cdf."""
    z = f"abs({x})"
    t = f"(1.0 / (1.0 + 0.2316419 * {z}))"
    poly = (f"({t} * (0.319381530 + {t} * (-0.356563782 + {t} * (1.781477937 + {t} * (-1.821255978"
            f" + {t} * 1.330274429)))))")
    upper = f"(1.0 - exp(-{z} * {z} / 2.0) / 2.5066282746310002 * {poly})"
    return f"(CASE WHEN {x} >= 0 THEN {upper} ELSE 1.0 - {upper} END)"


GROWTH_SUMMARY_SQL = f"""
WITH pairs AS ({GROWTH_PAIRS_SQL}),
w(window_name, yr_offset) AS (VALUES ('fall_winter', 0), ('fall_spring', 0), ('winter_spring', 0),
  ('spring_spring', 1), ('spring_winter', 1), ('fall_fall', 1), ('winter_winter', 1)),
near AS (
  SELECT d.*, n.start_score AS norm_score, n.typical_growth, n.growth_sd, n.accelerated_growth,
    row_number() OVER (PARTITION BY d.measurementscale, d.start_grade, d."window", d.start_score
                       ORDER BY abs(n.start_score - d.start_score), n.start_score) AS rn
  FROM (SELECT DISTINCT measurementscale, start_grade, "window", start_score FROM pairs) d
  JOIN growth_norms n ON n.measurementscale = d.measurementscale AND n.start_grade = d.start_grade
   AND n.growth_window = d."window"
), sc AS (
  SELECT p.*, trim(p.end_schoolname) AS school, CAST(p.start_year + w.yr_offset + 1 AS INTEGER) AS end_year,
    CAST(p.start_year + w.yr_offset + 1 + 12 - p.end_grade AS INTEGER) AS cohort, n.norm_score,
    n.typical_growth AS typical, n.growth_sd AS sd, n.accelerated_growth AS accelerated,
    (p.growth - n.typical_growth) / nullif(n.growth_sd, 0.0) AS gi
  FROM pairs p JOIN w ON w.window_name = p."window"
  LEFT JOIN near n ON n.rn = 1 AND n.measurementscale = p.measurementscale AND n.start_grade = p.start_grade
   AND n."window" = p."window" AND n.start_score = p.start_score
), sc2 AS (SELECT *, 100.0 * {_phi_sql("gi")} AS gp FROM sc),
g AS (
  SELECT end_year, school, end_grade, cohort, measurementscale, "window", count(*) AS students,
    count(*) FILTER (WHERE norm_score <> start_score) AS nearest_norm,
    count(*) FILTER (WHERE norm_score IS NULL) AS no_norm,
    avg(CAST(growth >= typical AS DOUBLE)) AS pct_typical, avg(CAST(growth >= accelerated AS DOUBLE)) AS pct_accelerated,
    avg(CAST(negative AS DOUBLE)) AS pct_negative, avg(CAST(gp >= 50 AS DOUBLE)) AS pct_ge50,
    avg(CAST(gp >= 75 AS DOUBLE)) AS pct_ge75, avg(end_score) AS mean_end_score,
    median(CAST(end_score AS DOUBLE)) AS median_end_score, avg(growth) AS mean_growth,
    median(CAST(growth AS DOUBLE)) AS median_growth, median(gi) AS median_growth_index,
    median(gp) AS median_growth_percentile, avg(gp) AS mean_growth_percentile,
    avg(growth - typical) / nullif(sqrt(avg(sd * sd)), 0.0) AS ci
  FROM sc2 GROUP BY end_year, school, end_grade, cohort, measurementscale, "window"
)
SELECT end_year, school AS end_schoolname, end_grade, cohort, measurementscale, "window", students, nearest_norm, no_norm,
  pct_typical, pct_accelerated, pct_negative, pct_ge50, pct_ge75, mean_end_score, median_end_score, mean_growth, median_growth,
  median_growth_index, median_growth_percentile, mean_growth_percentile,
  100.0 * {_phi_sql("ci")} AS cohort_growth_percentile
FROM g
"""
