"""Gradebook jobs over landed assignment sections, scores, students and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans import gradebook as plan
from campusflow.sources.tables import TableSource


def _scores(t: TableSource) -> DataFrame:
    return plan.assignment_scores(t.table("assignmentscore"), t.table("assignmentsection"),
                                  t.table("students"))


def _quarters(t: TableSource, yearid=None) -> DataFrame:
    terms = t.table("terms")
    y = terms.select(F.max("yearid")).scalar() if yearid is None else F.lit(yearid)
    return plan.quarter_bounds(terms, y)


def assignment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score rows of current students with their assignment section and student record."""
    return _scores(TableSource(spark, root))


def running_grades(spark: SparkSession, root: str, yearid: int | None = None) -> DataFrame:
    """Running grades per student, course and quarter (quarters of the latest year by default)."""
    t = TableSource(spark, root)
    return plan.running_grades(_scores(t), _quarters(t, yearid))


def grade_floor_whatif(spark: SparkSession, root: str, min_f: float = 65, yearid: int | None = None) -> DataFrame:
    """Running grades after raising every score below ``min_f`` percent to it."""
    t = TableSource(spark, root)
    return plan.running_grades(plan.floor_scores(_scores(t), min_f), _quarters(t, yearid))


def current_grades(spark: SparkSession, root: str, quarter: str | None = None) -> DataFrame:
    """Each student's current running grade per course and quarter."""
    return plan.current_grades(running_grades(spark, root), quarter)


def grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Students and percent at each current letter per course and quarter."""
    return plan.grade_distribution(current_grades(spark, root))


def course_attributes(spark: SparkSession, root: str) -> DataFrame:
    """School prefix, grade and subject of each course code."""
    return plan.course_attributes(TableSource(spark, root).table("assignmentsection"))


ASSIGNMENT_SCORES_SQL = """
SELECT sc.assignmentsectionid, sc.studentsdcid, st.id AS studentid, st.lastfirst, st.schoolid,
  a.assignmentid, a.sectionsdcid, a.course_number, a.name, a.duedate, a.weight, a.totalpointvalue,
  a.iscountedinfinalgrade, sc.scorepoints, sc.scorepercent, sc.scorelettergrade, sc.isexempt
FROM (SELECT DISTINCT * FROM assignmentscore) sc
JOIN assignmentsection a ON a.assignmentsectionid = sc.assignmentsectionid
JOIN students st ON st.dcid = sc.studentsdcid AND st.enroll_status = 0
"""


def _running_sql(scores_sql: str) -> str:
    return f"""
WITH s AS ({scores_sql}),
q AS (
  SELECT abbreviation AS quarter, firstday AS q_start,
    coalesce(lead(firstday) OVER (ORDER BY firstday), lastday + 1) AS q_end
  FROM terms WHERE yearid = (SELECT max(yearid) FROM terms) AND abbreviation IN ('Q1', 'Q2', 'Q3', 'Q4')
), j AS (
  SELECT s.*, q.quarter FROM s JOIN q ON s.duedate >= CAST(q.q_start AS TIMESTAMP) AND s.duedate < CAST(q.q_end AS TIMESTAMP)
  WHERE s.scorepercent IS NOT NULL
), r AS (
  SELECT *,
    avg(scorepoints) OVER w AS cum_mean_score, avg(scorepercent) OVER w AS cum_mean_percent,
    sum(CASE WHEN scorepoints IS NOT NULL AND totalpointvalue IS NOT NULL THEN weight * scorepoints END) OVER w
      / nullif(sum(CASE WHEN scorepoints IS NOT NULL AND totalpointvalue IS NOT NULL THEN weight * totalpointvalue END) OVER w, 0)
      AS cum_weighted_avg,
    count(*) OVER (PARTITION BY studentid, course_number, quarter) AS n
  FROM j
  WINDOW w AS (PARTITION BY studentid, course_number, quarter ORDER BY duedate, assignmentsectionid
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT studentid, lastfirst, course_number, quarter, assignmentsectionid, duedate, scorelettergrade,
  cum_mean_score, cum_mean_percent, cum_weighted_avg,
  CASE WHEN cum_weighted_avg > 0 AND cum_weighted_avg <= 0.69 THEN 'F'
       WHEN cum_weighted_avg > 0.69 AND cum_weighted_avg <= 0.72 THEN 'C-'
       WHEN cum_weighted_avg > 0.72 AND cum_weighted_avg <= 0.76 THEN 'C'
       WHEN cum_weighted_avg > 0.76 AND cum_weighted_avg <= 0.79 THEN 'C+'
       WHEN cum_weighted_avg > 0.79 AND cum_weighted_avg <= 0.82 THEN 'B-'
       WHEN cum_weighted_avg > 0.82 AND cum_weighted_avg <= 0.84 THEN 'B'
       WHEN cum_weighted_avg > 0.84 AND cum_weighted_avg <= 0.89 THEN 'B+'
       WHEN cum_weighted_avg > 0.89 AND cum_weighted_avg <= 0.93 THEN 'A-'
       WHEN cum_weighted_avg > 0.93 AND cum_weighted_avg <= 0.97 THEN 'A'
       WHEN cum_weighted_avg > 0.97 AND cum_weighted_avg <= 100 THEN 'A+' END AS cum_grade
FROM r
WHERE n >= 6 AND scorelettergrade IN ('F', 'C-', 'C', 'C+', 'B-', 'B', 'B+', 'A-', 'A', 'A+')
"""


RUNNING_GRADES_SQL = _running_sql(ASSIGNMENT_SCORES_SQL)

GRADE_FLOOR_WHATIF_SQL = _running_sql(f"""
SELECT * REPLACE (
  CASE WHEN scorepercent < 65 THEN (65 / 100.0)::DOUBLE * totalpointvalue ELSE scorepoints END AS scorepoints,
  CASE WHEN scorepercent < 65 THEN 65.0::DOUBLE ELSE scorepercent END AS scorepercent)
FROM ({ASSIGNMENT_SCORES_SQL})
""")

CURRENT_GRADES_SQL = f"""
WITH r AS ({RUNNING_GRADES_SQL})
SELECT studentid, lastfirst, course_number, quarter, duedate, cum_weighted_avg, cum_grade
FROM (SELECT *, row_number() OVER (PARTITION BY studentid, course_number, quarter
                                   ORDER BY duedate DESC, assignmentsectionid DESC) AS rn FROM r)
WHERE rn = 1
"""

GRADE_DISTRIBUTION_SQL = f"""
WITH c AS ({CURRENT_GRADES_SQL}),
g AS (SELECT course_number, quarter, cum_grade, count(*) AS students FROM c GROUP BY ALL)
SELECT course_number, quarter, cum_grade, students,
  CAST(round_even(students * 100.0::DOUBLE / sum(students) OVER (PARTITION BY course_number, quarter), 0) AS BIGINT) AS pct
FROM g
"""

COURSE_ATTRIBUTES_SQL = """
SELECT course_number,
  CASE WHEN regexp_matches(course_number, '[0-9]') THEN regexp_extract(course_number, '^([^0-9]*)', 1)
       ELSE upper(course_number) END AS school,
  CAST(nullif(regexp_extract(course_number, '[0-9]'), '') AS INTEGER) AS grade,
  CASE WHEN regexp_matches(course_number, '[0-9]')
       THEN nullif(upper(regexp_extract(course_number, '[0-9]([^0-9]*)$', 1)), '') END AS subject
FROM (SELECT DISTINCT course_number FROM assignmentsection)
"""
