"""Curriculum assessment jobs over the landed responses, students and schools."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans import assessments as plan
from campusflow.session import materialize
from campusflow.sources import sinks
from campusflow.sources.tables import TableSource


def _year_start(responses: DataFrame) -> dt.date:
    """1 August of the school year of the latest response."""
    latest = responses.agg(F.max("date_taken")).first()[0] or dt.date.today()
    return dt.date(latest.year - (latest.month < 8), 8, 1)


def classify_assessments(spark: SparkSession, root: str, first_day=None) -> DataFrame:
    """This school year's responses to curriculum tests, classified by the tests' titles."""
    t = TableSource(spark, root)
    responses = t.table("assessment_response")
    return plan.classify_assessments(responses, t.table("students"), first_day or _year_start(responses))


def unclassified_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Titles that classification leaves out, with their tests and responses."""
    return plan.unclassified_titles(TableSource(spark, root).table("assessment_response"))


def assessment_summary(spark: SparkSession, root: str, first_day=None, benchmark: float = plan.BENCHMARK) -> DataFrame:
    """Dates, responses, benchmark share and mean percent per test, school and grade."""
    schools = TableSource(spark, root).table("schools")
    return plan.assessment_summary(classify_assessments(spark, root, first_day), schools, benchmark)


def assessment_catalog(spark: SparkSession, root: str, first_day=None) -> DataFrame:
    """Curriculum tests in teaching order, with short names and assessment ids."""
    return plan.assessment_catalog(assessment_summary(spark, root, first_day))


def assessment_matrix(spark: SparkSession, root: str, grade: int = 7, curriculum: str = "Eastwind", types: list[str] | None = None,
                      metric: str = "pct_bm", min_n: int = plan.MIN_GROUP, first_day=None) -> DataFrame:
    """Schools by tests of one grade and curriculum, showing one metric."""
    return plan.assessment_matrix(materialize(assessment_summary(spark, root, first_day)), grade, curriculum, types, metric, min_n)


def standard_results(spark: SparkSession, root: str) -> DataFrame:
    """Student results per curriculum standard."""
    return plan.standard_results(TableSource(spark, root).table("assessment_response"))


def standard_mastery(spark: SparkSession, root: str, digits: int = 1) -> DataFrame:
    """Mastery and points per school, test and standard, also for whole branches of standards."""
    t = TableSource(spark, root)
    return plan.standard_mastery(t.table("assessment_response"), t.table("students"), t.table("schools"), digits)


def standard_profile(spark: SparkSession, root: str, assessment_id: int | None = None, min_n: int = plan.MIN_GROUP) -> DataFrame:
    """Shares mastered and correct per standard of one test (by default the one taken by most students)."""
    t = TableSource(spark, root)
    responses = t.table("assessment_response")
    if assessment_id is None:
        sizes = responses.groupBy("assessment_id").agg(F.count_distinct("student_id").alias("n"))
        assessment_id = sizes.agg(F.max_by("assessment_id", F.struct("n", "assessment_id"))).first()[0]
    chosen = responses.where(F.col("assessment_id") == F.lit(assessment_id))
    return plan.standard_profile(plan.standard_mastery(chosen, t.table("students"), t.table("schools")), assessment_id, min_n)


def assessment_report_bundle(spark: SparkSession, root: str, first_day=None, path: str | None = None) -> DataFrame:
    """The nightly curriculum-assessment job: publish tests and standards as one named bundle.

    ``first_day`` limits the summary and the catalog; standards cover all
    years.  Returns the manifest: table name and row count.
    """
    writer = sinks.BundleWriter(spark, path or sinks.output_root(spark, "assessment_bundle"))
    writer.write("assessment_catalog", plan.assessment_catalog(writer.write("assessment_summary", assessment_summary(spark, root, first_day))))
    writer.write("standard_results", standard_results(spark, root))
    writer.write("standard_mastery", standard_mastery(spark, root))
    return writer.publish()


# Reference SQL for the jobs above.
STANDARD_RESULTS_SQL = """
SELECT assessment_id, student_id, local_student_id, unnest(standards, max_depth := 2)
FROM (SELECT DISTINCT * FROM assessment_response)
"""

ASSESSMENT_SUMMARY_SQL = r"""
WITH day AS (SELECT max(date_taken) AS d FROM assessment_response),
r AS (
  SELECT DISTINCT assessment_id, title, student_id, local_student_id, date_taken, percent_correct,
    regexp_extract(title, '^SY\d\d-\d\d (Eastwind|Lumen) G(K|\d+) (M\d+) (Topic \w+|Checkpoint \w+|MM|EOM)( OER| SR)?( \(Paper Administration\))?$',
                   ['curriculum', 'grade', 'module', 'kind', 'form']) AS p
  FROM assessment_response, day
  WHERE date_taken >= make_date(year(d) - CASE WHEN month(d) < 8 THEN 1 ELSE 0 END, 8, 1)
), c AS (
  SELECT r.*, p.curriculum, CASE p.grade WHEN 'K' THEN 0 ELSE TRY_CAST(p.grade AS INTEGER) END AS test_grade, p.module,
    CASE split_part(p.kind, ' ', 1) WHEN 'Topic' THEN 'TA' ELSE split_part(p.kind, ' ', 1) END AS type,
    nullif(split_part(p.kind, ' ', 2), '') AS type_number, nullif(trim(p.form), '') AS subtype, s.schoolid, s.grade_level
  FROM r LEFT JOIN students s ON s.student_number = r.local_student_id WHERE p.kind <> ''
), g AS (
  SELECT assessment_id, title, curriculum, test_grade, module, type, type_number, subtype,
    concat_ws(' ', curriculum, p.grade, module, type, type_number, subtype) AS test_name, schoolid, grade_level,
    min(date_taken) AS date_taken_1, max(date_taken) AS date_taken_2, count(*) AS n_students,
    count(*) FILTER (WHERE percent_correct >= 61) AS n_bm, round_even(avg(percent_correct), 1) AS avg_pct_correct
  FROM c GROUP BY ALL
)
SELECT g.assessment_id, title, curriculum, test_grade, module, type, type_number, subtype, test_name, g.schoolid,
  k.schoolabbreviation AS school, grade_level, date_taken_1, date_taken_2, n_students, n_bm, n_bm / n_students AS pct_bm, avg_pct_correct
FROM g JOIN schools k ON k.schoolid = g.schoolid
QUALIFY row_number() OVER (PARTITION BY test_name, g.schoolid, grade_level ORDER BY g.assessment_id DESC) = 1
"""
