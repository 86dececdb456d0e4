"""Scorecards that bring several reports together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.jobs import attendance, discipline, gradebook, growth, transfers
from campusflow.plans import scorecards as plan
from campusflow.sources.tables import TableSource


def school_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Membership, attendance, suspensions and transfers per school and year."""
    daily = attendance.daily_attendance(spark, root).where("grain = 'school'")
    return plan.school_scorecard(attendance.average_daily_membership(spark, root), daily, discipline.suspension_events(spark, root),
                                 transfers.census_cohort(spark, root))


def student_year_profile(spark: SparkSession, root: str, yearid: int | None = None, quarter: str = "Q4") -> DataFrame:
    """Attendance, suspensions, grades and growth of every current student in one year (default: the latest)."""
    t = TableSource(spark, root)
    yearid = yearid or t.table("membership").agg(F.max("yearid")).first()[0]
    return plan.student_year_profile(
        t.table("students"), attendance.student_days(spark, root, yearid), discipline.most_suspended(spark, root, yearid),
        gradebook.current_grades(spark, root, quarter), growth.growth_pairs(spark, root), 1990 + yearid)


SCHOOL_SCORECARD_SQL = f"""
WITH a AS ({attendance.AVERAGE_DAILY_MEMBERSHIP_SQL}),
d AS (SELECT schoolid, yearid, 100 * sum(present) / nullif(sum(enrolled), 0) AS ada FROM ({attendance.STUDENT_DAYS_SQL}) GROUP BY ALL),
e AS (SELECT schoolid, yearid, count(*) FILTER (WHERE kind = 'OSS') AS oss, count(*) FILTER (WHERE kind = 'ISS') AS iss
      FROM ({discipline.SUSPENSION_EVENTS_SQL}) GROUP BY ALL),
c AS (SELECT schoolid, year(census_date) - 1990 AS yearid, count(DISTINCT studentid) AS census_count,
        count(DISTINCT studentid) FILTER (WHERE transferred) AS transfers FROM ({transfers.CENSUS_COHORT_SQL}) GROUP BY ALL)
SELECT schoolid, yearid, adm, ada, coalesce(oss, 0) AS oss, coalesce(iss, 0) AS iss, 100 * coalesce(oss, 0) / nullif(adm, 0) AS oss_rate,
  100 * coalesce(iss, 0) / nullif(adm, 0) AS iss_rate, coalesce(census_count, 0) AS census_count, coalesce(transfers, 0) AS transfers
FROM a LEFT JOIN d USING (schoolid, yearid) LEFT JOIN e USING (schoolid, yearid) LEFT JOIN c USING (schoolid, yearid)
"""

STUDENT_YEAR_PROFILE_SQL = f"""
WITH y AS (SELECT max(yearid) AS yearid FROM membership),
d AS (SELECT studentid, sum(enrolled) AS enrolled, sum(absent) AS absent, sum(present) AS present
      FROM ({attendance.STUDENT_DAYS_SQL}) WHERE yearid = (SELECT yearid FROM y) GROUP BY studentid),
m AS (SELECT * FROM ({discipline.MOST_SUSPENDED_SQL}) WHERE yearid = (SELECT yearid FROM y)),
g AS (SELECT studentid, count(*) AS courses, count(*) FILTER (WHERE cum_grade = 'F') AS failing
      FROM ({gradebook.CURRENT_GRADES_SQL}) WHERE quarter = 'Q4' GROUP BY studentid),
p AS (SELECT * FROM ({growth.GROWTH_PAIRS_SQL}) WHERE "window" = 'fall_spring' AND start_year = (SELECT yearid + 1990 FROM y))
SELECT s.id AS studentid, s.student_number, s.schoolid, s.grade_level, coalesce(d.enrolled, 0) AS enrolled, coalesce(d.absent, 0) AS absent,
  100 * d.present / nullif(d.enrolled, 0) AS ada, coalesce(m.suspensions, 0) AS suspensions, coalesce(m.total_days, 0) AS suspension_days,
  coalesce(g.courses, 0) AS courses, coalesce(g.failing, 0) AS failing, a.growth AS math_growth, r.growth AS reading_growth
FROM students s LEFT JOIN d ON d.studentid = s.id LEFT JOIN m ON m.student_school_id = s.student_number LEFT JOIN g ON g.studentid = s.id
LEFT JOIN p a ON a.studentid = s.student_number AND a.measurementscale = 'Mathematics'
LEFT JOIN p r ON r.studentid = s.student_number AND r.measurementscale = 'Reading'
WHERE s.enroll_status = 0
"""
