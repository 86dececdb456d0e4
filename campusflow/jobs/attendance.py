"""Attendance jobs over landed roster, membership and mark tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.operators.joins import bounded_broadcast
from campusflow.plans import attendance as plan
from campusflow.session import materialize
from campusflow.sources import sinks
from campusflow.sources.tables import TableSource
from campusflow.streaming.refresh import refresh_on_arrival


def _days(t: TableSource, yearid=None, start=None, end=None) -> DataFrame:
    """Student days of one year or of a range of dates; both large scans get the dates as literals."""
    membership, marks = t.table("membership"), t.table("attendance")
    if yearid is not None:
        start, end = membership.where(F.col("yearid") == int(yearid)).agg(F.min("calendardate"), F.max("calendardate")).first()
    if start is not None:
        membership, marks = membership.where(F.col("calendardate") >= cal.lit_date(start)), marks.where(F.col("att_date") >= cal.lit_date(start))
    if end is not None:
        membership, marks = membership.where(F.col("calendardate") <= cal.lit_date(end)), marks.where(F.col("att_date") <= cal.lit_date(end))
    return plan.student_days(membership, marks,
                             t.table("attendance_code"), t.table("students"),
                             t.table("schools"), yearid)


def _latest_year(t: TableSource) -> int:
    """The latest school year id in membership, as a literal.

    A literal year reaches the membership scan as a pushed filter (row-group
    skipping, and partition pruning when membership is stored by year),
    which a subquery-valued filter does not.
    """
    return int(t.table("membership", ["yearid"]).select(F.max("yearid")).first()[0])


def _school_calendar(t: TableSource, yearid=None) -> DataFrame:
    daily = plan.daily_attendance(_days(t, yearid), grains=("school",))
    return plan.attendance_calendar(plan.daily_at_grain(daily, "school"), t.table("terms"))


def student_days(spark: SparkSession, root: str, yearid: int | None = None) -> DataFrame:
    """One row per student school day with enrolled, present and absent."""
    return _days(TableSource(spark, root), yearid)


def daily_attendance(spark: SparkSession, root: str, yearid: int | None = None) -> DataFrame:
    """Daily totals at school, grade and home-room grain."""
    return plan.daily_attendance(_days(TableSource(spark, root), yearid))


def attendance_calendar(spark: SparkSession, root: str, yearid: int | None = None) -> DataFrame:
    """School-grain daily attendance with fractions, goal flags, weeks and quarter."""
    return _school_calendar(TableSource(spark, root), yearid)


def weekly_ada(spark: SparkSession, root: str, yearid: int | None = None) -> DataFrame:
    """Weekly, quarter-to-date and year-to-date ADA per school."""
    return plan.weekly_ada(_school_calendar(TableSource(spark, root), yearid))


def weekly_ada_by_level(spark: SparkSession, root: str, yearid: int | None = None) -> DataFrame:
    """Weekly, quarter-to-date and year-to-date ADA per grade and per home room."""
    t = TableSource(spark, root)
    return plan.weekly_ada_by_level(plan.daily_attendance(_days(t, yearid), grains=("grade", "home_room")), t.table("terms"))


def enrollment_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each student's unbroken stays per school and grade."""
    return plan.enrollment_spells(TableSource(spark, root).table("membership"))


def student_ada(spark: SparkSession, root: str, yearid: int | None = None) -> DataFrame:
    """ADA and cume rank of current students in one year (default: the latest)."""
    t = TableSource(spark, root)
    y = _latest_year(t) if yearid is None else int(yearid)
    return plan.student_ada(_days(t, y), t.table("students"))


def chronic_absentees(spark: SparkSession, root: str, yearid: int | None = None,
                      cutoff: float = 0.1) -> DataFrame:
    """Current students in the lowest tenth of ADA within school and grade."""
    return plan.chronic_absentees(student_ada(spark, root, yearid), cutoff)


def attendance_goal_gap(spark: SparkSession, root: str, goal: float = 0.98,
                        start=None, end=None) -> DataFrame:
    """Present student-days above or below the goal, per school day."""
    daily = plan.daily_attendance(_days(TableSource(spark, root), start=start, end=end), grains=("school",))
    return plan.attendance_goal_gap(plan.daily_at_grain(daily, "school"), goal)


def attendance_trend(spark: SparkSession, root: str, as_of=None, goal: float = 0.97,
                     start=None, end=None, level: str = "school") -> DataFrame:
    """Recent school days in long form with the goal line and weekly goal flags, per school (or grade).

    The dates of the trend are found first, from the school dates alone, so
    that student days are built for its weeks only.  Their daily calendar is
    small (one row per school, or grade, and day) and is read by several
    branches, so it is computed once and checkpointed.
    """
    t = TableSource(spark, root)
    keys = plan.GRAIN_KEYS[level]
    schools = bounded_broadcast(t.table("schools", ["schoolid"]))
    dates = materialize(t.table("membership").join(schools, "schoolid", "left_semi").select("calendardate").distinct())
    start_c, end_c = plan.trend_range(dates, as_of, start, end)
    start, end, sunday, saturday = spark.range(1).select(
        start_c, end_c, cal.sunday_floor(start_c), F.date_add(cal.sunday_floor(end_c), 6)).first()
    daily = plan.daily_attendance(_days(t, start=sunday, end=saturday), grains=(level,))
    calendar = materialize(plan.attendance_calendar(plan.daily_at_grain(daily, level), t.table("terms"), keys))
    return plan.attendance_trend(calendar, plan.weekly_ada(calendar, keys), as_of, goal, start, end, keys)


def attendance_trend_by_grade(spark: SparkSession, root: str, as_of=None, goal: float = 0.97) -> DataFrame:
    """Recent school days per school and grade in long form, with the goal line and weekly goal flags."""
    return attendance_trend(spark, root, as_of, goal, level="grade")


def ada_distribution(spark: SparkSession, root: str, yearid: int | None = None) -> DataFrame:
    """Two-point ADA histogram of current students per school and grade."""
    return plan.ada_distribution(student_ada(spark, root, yearid))


def ada_range_students(spark: SparkSession, root: str, lo: float = 90.0, hi: float = 96.0,
                       yearid: int | None = None) -> DataFrame:
    """Current students whose ADA lies in ``[lo, hi]``, best first: the drill-down of the ADA histogram.

    The default range holds students within six points below the 96 goal.
    """
    return plan.students_in_ada_range(student_ada(spark, root, yearid), lo, hi)


def quarterly_ada_wide(spark: SparkSession, root: str) -> DataFrame:
    """Quarter ADA as columns, per school and year."""
    return plan.quarterly_ada_wide(_school_calendar(TableSource(spark, root)))


def enrollment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct students, member days and school days per school, year and grade."""
    return plan.enrollment_counts(TableSource(spark, root).table("membership"))


def latest_attendance_marks(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each landed attendance mark."""
    return plan.latest_marks(TableSource(spark, root).table("attendance"))


def mark_landing_delay(spark: SparkSession, root: str) -> DataFrame:
    """How many days after the mark date each mark landed, per school and month."""
    return plan.mark_landing_delay(latest_attendance_marks(spark, root))


def student_days_outside_membership(spark: SparkSession, root: str) -> DataFrame:
    """Marks with no membership row for that student and date."""
    t = TableSource(spark, root)
    return plan.marks_outside_membership(plan.latest_marks(t.table("attendance")), t.table("membership"))


def school_week_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Week, month and academic-year attributes of every membership date."""
    return plan.school_week_calendar(TableSource(spark, root).table("membership"))


def graduation_class(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Expected graduation class of current students (as_of defaults to the latest entry date)."""
    students = TableSource(spark, root).table("students")
    as_of_c = students.select(F.max("entrydate")).scalar() if as_of is None else cal.lit_date(as_of)
    return plan.graduation_classes(students, as_of_c)


def average_daily_membership(spark: SparkSession, root: str) -> DataFrame:
    """Average daily membership per school and year."""
    t = TableSource(spark, root)
    return plan.average_daily_membership(t.table("membership"), t.table("schools"))


def attendance_report_bundle(spark: SparkSession, root: str, yearid: int | None = None,
                             path: str | None = None) -> DataFrame:
    """The nightly attendance job: publish one year's report tables as one named bundle.

    Student days are written first and every other table is built from the
    written copy, so the membership join runs once.  The manifest is
    written last; a rerun publishes a new version that replaces the bundle
    whole for readers.  Returns the manifest: table name and row count.
    """
    t = TableSource(spark, root)
    y = _latest_year(t) if yearid is None else int(yearid)
    writer = sinks.BundleWriter(spark, path or sinks.output_root(spark, "attendance_bundle"))
    days = writer.write("student_days", _days(t, y))
    daily = plan.daily_attendance(days)
    terms = t.table("terms")
    for grain in ("school", "grade", "home_room"):
        # Each daily table holds daily_attendance's rows of its grain, with that query's columns.
        at_grain = writer.write(f"daily_{grain}", daily.where(F.col("grain") == grain))
        calendar = plan.attendance_calendar(plan.daily_at_grain(at_grain, grain), terms, plan.GRAIN_KEYS[grain])
        if grain == "school":
            calendar = writer.write("calendar", calendar)
        writer.write(f"weekly_{grain}", plan.weekly_ada(calendar, plan.GRAIN_KEYS[grain]))
    writer.write("student_ada", plan.student_ada(days, t.table("students")))
    return writer.publish()


def refresh_year_on_arrival(spark: SparkSession, root: str, landing: str | None = None,
                            store: str | None = None, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily school attendance kept current from attendance marks read as a stream.

    ``landing`` defaults to the landed attendance table, given as a file
    pattern so that a single landed file and a folder of files both work;
    the roster tables are read as static tables.  Returns the stored daily
    rows.
    """
    t = TableSource(spark, root)
    store = store or sinks.output_root(spark, "attendance_refresh", root)
    checkpoint = checkpoint or os.path.join(store, "_stream")
    landing = landing or os.path.join(root, "{attendance.parquet}")
    return refresh_on_arrival(spark, landing, t.table, store, checkpoint, max_files_per_trigger)


# Reference SQL (DuckDB dialect) for each job above, with its default parameters.
STUDENT_DAYS_SQL = r"""
WITH m AS (
  SELECT DISTINCT studentid, schoolid, calendardate, yearid, grade_level FROM membership
), a AS (
  SELECT DISTINCT id, studentid, att_date, attendance_codeid, yearid, schoolid
  FROM attendance WHERE attendance_codeid IS NOT NULL
), mk AS (
  SELECT a.studentid, a.att_date AS calendardate, a.id AS mark_id, c.att_code
  FROM a JOIN attendance_code c
    ON a.attendance_codeid = c.id AND a.yearid = c.yearid AND a.schoolid = c.schoolid
), j AS (
  SELECT m.*, mk.mark_id, mk.att_code,
    CASE WHEN mk.att_code = 'D' THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END AS enrolled,
    CASE WHEN mk.att_code IS NULL OR mk.att_code IN ('T', 'E', 'true') THEN 1.0::DOUBLE
         WHEN mk.att_code = 'H' THEN 0.5::DOUBLE ELSE 0.0::DOUBLE END AS present
  FROM m LEFT JOIN mk USING (studentid, calendardate)
)
SELECT j.studentid, j.schoolid, s.schoolabbreviation, j.calendardate, j.yearid, j.grade_level,
  st.lastfirst,
  regexp_replace(regexp_replace(st.home_room, '^([^.]*)\.', '\1'), '^([^-]*)-', '\1 ') AS home_room,
  j.mark_id, j.att_code, j.enrolled, j.present, (1.0::DOUBLE - j.present) * j.enrolled AS absent
FROM j JOIN schools s ON s.schoolid = j.schoolid
LEFT JOIN students st ON st.id = j.studentid
"""

DAILY_ATTENDANCE_SQL = f"""
WITH sd AS ({STUDENT_DAYS_SQL})
SELECT CASE GROUPING(grade_level, home_room) WHEN 3 THEN 'school' WHEN 1 THEN 'grade'
            ELSE 'home_room' END AS grain,
  schoolid, yearid, grade_level, home_room, calendardate,
  sum(enrolled) AS enrolled, sum(present) AS present, sum(absent) AS absent
FROM sd
GROUP BY GROUPING SETS ((schoolid, yearid, calendardate),
                        (schoolid, yearid, calendardate, grade_level),
                        (schoolid, yearid, calendardate, grade_level, home_room))
"""

ATTENDANCE_CALENDAR_SQL = f"""
WITH sd AS ({STUDENT_DAYS_SQL}),
d AS (
  SELECT schoolid, yearid, calendardate, sum(enrolled) AS enrolled, sum(present) AS present,
         sum(absent) AS absent
  FROM sd GROUP BY schoolid, yearid, calendardate
), f AS (
  SELECT schoolid, yearid, min(calendardate) AS first_date FROM d GROUP BY schoolid, yearid
), q AS (
  SELECT d.schoolid, d.calendardate, arg_min(t.abbreviation, t.firstday) AS quarter
  FROM d JOIN terms t ON t.yearid = d.yearid AND t.abbreviation IN ('Q1', 'Q2', 'Q3', 'Q4')
   AND d.calendardate BETWEEN t.firstday AND t.lastday
  GROUP BY d.schoolid, d.calendardate
), x AS (
  SELECT d.*, d.calendardate - CAST(dayofweek(d.calendardate) AS INTEGER) AS sunday,
         f.first_date - CAST(dayofweek(f.first_date) AS INTEGER) AS first_sunday,
         d.present / nullif(d.enrolled, 0) AS pct_present,
         d.absent / nullif(d.enrolled, 0) AS pct_absent, q.quarter
  FROM d JOIN f USING (schoolid, yearid)
  LEFT JOIN q ON q.schoolid = d.schoolid AND q.calendardate = d.calendardate
)
SELECT schoolid, yearid, calendardate, enrolled, present, absent, pct_present, pct_absent,
  pct_present >= 0.95 AS ge95, pct_present >= 0.96 AS ge96, pct_present >= 0.97 AS ge97,
  CAST((dayofyear(calendardate) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
  CAST(date_diff('day', first_sunday, sunday) // 7 + 1 AS INTEGER) AS school_week,
  CAST(sunday + 1 AS DATE) AS monday, strftime(sunday + 1, '%b %-d') AS week_label, quarter
FROM x
"""

WEEKLY_ADA_SQL = f"""
WITH cal AS ({ATTENDANCE_CALENDAR_SQL}),
w AS (
  SELECT schoolid, yearid, monday, max(calendardate) AS week_end, sum(present) AS wp,
         sum(enrolled) AS we
  FROM cal GROUP BY schoolid, yearid, monday
), wq AS (
  SELECT w.*, c.quarter FROM w JOIN cal c ON c.schoolid = w.schoolid AND c.calendardate = w.week_end
), sums AS (
  SELECT wq.schoolid, wq.monday,
    sum(c.present) AS ytd_present, sum(c.enrolled) AS ytd_enrolled,
    sum(c.present) FILTER (WHERE c.quarter IS NOT DISTINCT FROM wq.quarter) AS qp,
    sum(c.enrolled) FILTER (WHERE c.quarter IS NOT DISTINCT FROM wq.quarter) AS qe
  FROM wq JOIN cal c ON c.schoolid = wq.schoolid AND c.yearid = wq.yearid
   AND c.calendardate <= wq.week_end
  GROUP BY wq.schoolid, wq.monday
)
SELECT wq.schoolid, wq.yearid, wq.monday, wq.week_end, wq.quarter,
  100 * wq.wp / nullif(wq.we, 0) AS week_ada, 100 * s.qp / nullif(s.qe, 0) AS qtd_ada,
  100 * s.ytd_present / nullif(s.ytd_enrolled, 0) AS ytd_ada, s.ytd_present, s.ytd_enrolled
FROM wq JOIN sums s USING (schoolid, monday)
"""

STUDENT_ADA_SQL = f"""
WITH sd AS ({STUDENT_DAYS_SQL}),
t AS (
  SELECT studentid, schoolid, grade_level, max(lastfirst) AS lastfirst, sum(enrolled) AS enrolled,
         sum(present) AS present, sum(absent) AS absent
  FROM sd
  WHERE yearid = (SELECT max(yearid) FROM membership)
    AND studentid IN (SELECT id FROM students WHERE enroll_status = 0)
  GROUP BY studentid, schoolid, grade_level
), a AS (SELECT *, 100 * present / nullif(enrolled, 0) AS ada FROM t)
SELECT studentid, lastfirst, schoolid, grade_level, enrolled, present, absent, ada,
  CASE WHEN ada IS NULL THEN NULL
       ELSE cume_dist() OVER (PARTITION BY schoolid, grade_level, ada IS NULL ORDER BY ada) END
    AS cume_rank
FROM a
"""

CHRONIC_ABSENTEES_SQL = f"""
WITH sa AS ({STUDENT_ADA_SQL}),
g AS (
  SELECT schoolid, grade_level FROM sa WHERE ada IS NOT NULL
  GROUP BY schoolid, grade_level HAVING count(*) >= 10
)
SELECT sa.* FROM sa JOIN g USING (schoolid, grade_level) WHERE cume_rank <= 0.1
"""

ATTENDANCE_GOAL_GAP_SQL = f"""
WITH cal AS ({ATTENDANCE_CALENDAR_SQL})
SELECT schoolid, calendardate, enrolled, present, round_even(enrolled * 0.98, 0) AS goal_days,
  present - round_even(enrolled * 0.98, 0) AS gap
FROM cal
"""

ATTENDANCE_TREND_SQL = f"""
WITH cal AS ({ATTENDANCE_CALENDAR_SQL}),
wk AS ({WEEKLY_ADA_SQL}),
p AS (SELECT max(calendardate) AS as_of FROM cal),
b AS (
  SELECT p.as_of,
    greatest((SELECT min(c.calendardate) FROM cal c
              WHERE year(c.calendardate) - CASE WHEN month(c.calendardate) < 8 THEN 1 ELSE 0 END
                  = year(p.as_of) - CASE WHEN month(p.as_of) < 8 THEN 1 ELSE 0 END),
             CAST(p.as_of - CAST(dayofweek(p.as_of) AS INTEGER) + 1 - 42 AS DATE)) AS start_d
  FROM p
), nd AS (SELECT schoolid, monday, count(*) AS n FROM cal GROUP BY schoolid, monday),
r AS (
  SELECT c.*, wk.week_ada >= 97.0 AS week_meets_goal, nd.n = 1 AS one_day_week
  FROM cal c CROSS JOIN b
  LEFT JOIN wk ON wk.schoolid = c.schoolid AND wk.monday = c.monday
  LEFT JOIN nd ON nd.schoolid = c.schoolid AND nd.monday = c.monday
  WHERE c.calendardate BETWEEN b.start_d AND b.as_of
)
SELECT schoolid, calendardate, 'enrolled' AS measure, enrolled AS value, week_meets_goal, one_day_week FROM r
UNION ALL
SELECT schoolid, calendardate, 'present', present, week_meets_goal, one_day_week FROM r
UNION ALL
SELECT schoolid, calendardate, 'goal', round_even(enrolled * 0.97, 0), week_meets_goal, one_day_week FROM r
"""

ADA_DISTRIBUTION_SQL = f"""
WITH sa AS ({STUDENT_ADA_SQL})
SELECT schoolid, grade_level, CAST(2 * floor(ada / 2) AS DOUBLE) AS bin_lo, count(*) AS students,
  2 * floor(ada / 2) >= 96 AS at_goal
FROM sa WHERE ada IS NOT NULL
GROUP BY schoolid, grade_level, 2 * floor(ada / 2)
"""

QUARTERLY_ADA_WIDE_SQL = f"""
WITH cal AS ({ATTENDANCE_CALENDAR_SQL})
SELECT schoolid, yearid,
  100 * sum(present) FILTER (WHERE quarter = 'Q1') / nullif(sum(enrolled) FILTER (WHERE quarter = 'Q1'), 0) AS q1,
  100 * sum(present) FILTER (WHERE quarter = 'Q2') / nullif(sum(enrolled) FILTER (WHERE quarter = 'Q2'), 0) AS q2,
  100 * sum(present) FILTER (WHERE quarter = 'Q3') / nullif(sum(enrolled) FILTER (WHERE quarter = 'Q3'), 0) AS q3,
  100 * sum(present) FILTER (WHERE quarter = 'Q4') / nullif(sum(enrolled) FILTER (WHERE quarter = 'Q4'), 0) AS q4
FROM cal GROUP BY schoolid, yearid
"""

ENROLLMENT_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM membership)
SELECT schoolid, yearid, grade_level, count(DISTINCT studentid) AS students,
  sum(studentmembership) AS member_days, count(DISTINCT calendardate) AS school_days
FROM m GROUP BY schoolid, yearid, grade_level
"""

LATEST_ATTENDANCE_MARKS_SQL = """
SELECT id, studentid, schoolid, att_date, attendance_codeid, yearid, att_mode_code, transaction_ts
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY transaction_ts DESC) AS rn FROM attendance)
WHERE rn = 1
"""

MARK_LANDING_DELAY_SQL = f"""
WITH lm AS ({LATEST_ATTENDANCE_MARKS_SQL}),
d AS (SELECT *, CAST(date_diff('day', att_date, CAST(transaction_ts AS DATE)) AS INTEGER) AS delay FROM lm)
SELECT schoolid, CAST(date_trunc('month', att_date) AS DATE) AS month_start, count(*) AS marks,
  count(*) FILTER (WHERE delay > 0) AS late_marks, max(delay) AS max_delay,
  (count(*) FILTER (WHERE delay > 0)) / count(*) AS share_late
FROM d GROUP BY schoolid, date_trunc('month', att_date)
"""

STUDENT_DAYS_OUTSIDE_MEMBERSHIP_SQL = f"""
WITH lm AS ({LATEST_ATTENDANCE_MARKS_SQL})
SELECT id, studentid, schoolid, att_date, attendance_codeid, yearid FROM lm
WHERE NOT EXISTS (SELECT 1 FROM membership m
                  WHERE m.studentid = lm.studentid AND m.calendardate = lm.att_date)
"""

SCHOOL_WEEK_CALENDAR_SQL = """
WITH d AS (SELECT DISTINCT calendardate FROM membership),
x AS (
  SELECT calendardate, CAST(calendardate - CAST(dayofweek(calendardate) AS INTEGER) AS DATE) AS sunday,
    CAST(year(calendardate) - CASE WHEN month(calendardate) < 8 THEN 1 ELSE 0 END AS INTEGER) AS first_year
  FROM d
)
SELECT calendardate, sunday, CAST(sunday + 1 AS DATE) AS monday, CAST(sunday + 5 AS DATE) AS friday,
  CAST((dayofyear(calendardate) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
  CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
  CAST(dayofweek(calendardate) + 1 AS INTEGER) AS weekday, first_year,
  lpad(CAST(first_year % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST((first_year + 1) % 100 AS VARCHAR), 2, '0') AS label_short,
  CAST(first_year AS VARCHAR) || '-' || CAST(first_year + 1 AS VARCHAR) AS label_long,
  CAST(first_year - 1990 AS INTEGER) AS year_id, CAST((first_year - 1990) * 100 AS INTEGER) AS term_id
FROM x
"""

GRADUATION_CLASS_SQL = """
WITH p AS (SELECT max(entrydate) AS as_of FROM students)
SELECT id, grade_level,
  CAST(year(p.as_of) + CASE WHEN month(p.as_of) >= 8 THEN 1 ELSE 0 END + 12 - grade_level AS INTEGER) AS class
FROM students CROSS JOIN p WHERE enroll_status = 0
"""

AVERAGE_DAILY_MEMBERSHIP_SQL = """
WITH d AS (
  SELECT schoolid, yearid, calendardate, count(DISTINCT studentid) AS n FROM membership
  WHERE schoolid IN (SELECT schoolid FROM schools)
  GROUP BY schoolid, yearid, calendardate
)
SELECT schoolid, yearid, CAST(round_even(avg(n), 0) AS BIGINT) AS adm FROM d GROUP BY schoolid, yearid
"""

REFRESH_YEAR_ON_ARRIVAL_SQL = f"""
SELECT schoolid, yearid, calendardate, enrolled, present, absent
FROM ({DAILY_ATTENDANCE_SQL}) WHERE grain = 'school'
"""

ADA_RANGE_STUDENTS_SQL = f"""
SELECT * FROM ({STUDENT_ADA_SQL}) WHERE ada BETWEEN 90.0 AND 96.0
"""

_BUNDLE_YEAR = "(SELECT max(yearid) FROM membership)"
_MONDAY = "CAST(calendardate - CAST(dayofweek(calendardate) AS INTEGER) + 1 AS DATE)"

ATTENDANCE_REPORT_BUNDLE_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_ATTENDANCE_SQL}) WHERE yearid = {_BUNDLE_YEAR})
SELECT 'student_days' AS table_name, count(*) AS rows FROM ({STUDENT_DAYS_SQL}) WHERE yearid = {_BUNDLE_YEAR}
UNION ALL SELECT 'daily_school', count(*) FROM d WHERE grain = 'school'
UNION ALL SELECT 'daily_grade', count(*) FROM d WHERE grain = 'grade'
UNION ALL SELECT 'daily_home_room', count(*) FROM d WHERE grain = 'home_room'
UNION ALL SELECT 'calendar', count(*) FROM d WHERE grain = 'school'
UNION ALL SELECT 'weekly_school', count(DISTINCT (schoolid, {_MONDAY})) FROM d WHERE grain = 'school'
UNION ALL SELECT 'weekly_grade', count(DISTINCT (schoolid, grade_level, {_MONDAY})) FROM d WHERE grain = 'grade'
UNION ALL SELECT 'weekly_home_room', count(DISTINCT (schoolid, grade_level, home_room, {_MONDAY}))
  FROM d WHERE grain = 'home_room'
UNION ALL SELECT 'student_ada', count(*) FROM ({STUDENT_ADA_SQL})
"""

GRADE_CALENDAR_SQL = f"""
WITH sd AS ({STUDENT_DAYS_SQL}),
d AS (
  SELECT schoolid, grade_level, yearid, calendardate, sum(enrolled) AS enrolled, sum(present) AS present
  FROM sd GROUP BY schoolid, grade_level, yearid, calendardate
), f AS (
  SELECT schoolid, grade_level, yearid, min(calendardate) AS first_date FROM d GROUP BY schoolid, grade_level, yearid
), q AS (
  SELECT d.schoolid, d.grade_level, d.calendardate, arg_min(t.abbreviation, t.firstday) AS quarter
  FROM d JOIN terms t ON t.yearid = d.yearid AND t.abbreviation IN ('Q1', 'Q2', 'Q3', 'Q4')
   AND d.calendardate BETWEEN t.firstday AND t.lastday
  GROUP BY d.schoolid, d.grade_level, d.calendardate
)
SELECT d.*, CAST(d.calendardate - CAST(dayofweek(d.calendardate) AS INTEGER) + 1 AS DATE) AS monday, q.quarter
FROM d LEFT JOIN q ON q.schoolid = d.schoolid AND q.grade_level = d.grade_level AND q.calendardate = d.calendardate
"""

ATTENDANCE_TREND_BY_GRADE_SQL = f"""
WITH cal AS ({GRADE_CALENDAR_SQL}),
w AS (
  SELECT schoolid, grade_level, yearid, monday, sum(present) AS wp, sum(enrolled) AS we
  FROM cal GROUP BY schoolid, grade_level, yearid, monday
),
p AS (SELECT max(calendardate) AS as_of FROM cal),
b AS (
  SELECT p.as_of,
    greatest((SELECT min(c.calendardate) FROM cal c
              WHERE year(c.calendardate) - CASE WHEN month(c.calendardate) < 8 THEN 1 ELSE 0 END
                  = year(p.as_of) - CASE WHEN month(p.as_of) < 8 THEN 1 ELSE 0 END),
             CAST(p.as_of - CAST(dayofweek(p.as_of) AS INTEGER) + 1 - 42 AS DATE)) AS start_d
  FROM p
), nd AS (SELECT schoolid, grade_level, monday, count(*) AS n FROM cal GROUP BY schoolid, grade_level, monday),
r AS (
  SELECT c.*, 100 * w.wp / nullif(w.we, 0) >= 97.0 AS week_meets_goal, nd.n = 1 AS one_day_week
  FROM cal c CROSS JOIN b
  LEFT JOIN w ON w.schoolid = c.schoolid AND w.grade_level = c.grade_level AND w.monday = c.monday
  LEFT JOIN nd ON nd.schoolid = c.schoolid AND nd.grade_level = c.grade_level AND nd.monday = c.monday
  WHERE c.calendardate BETWEEN b.start_d AND b.as_of
)
SELECT schoolid, grade_level, calendardate, 'enrolled' AS measure, enrolled AS value, week_meets_goal,
  one_day_week FROM r
UNION ALL
SELECT schoolid, grade_level, calendardate, 'present', present, week_meets_goal, one_day_week FROM r
UNION ALL
SELECT schoolid, grade_level, calendardate, 'goal', round_even(enrolled * 0.97, 0), week_meets_goal, one_day_week
FROM r
"""

WEEKLY_ADA_BY_LEVEL_SQL = f"""
WITH d AS (
  SELECT *, calendardate - CAST(dayofweek(calendardate) AS INTEGER) + 1 AS monday,
    concat_ws('|', grain, schoolid, yearid, grade_level, coalesce(home_room, '<none>')) AS g,
    (SELECT arg_min(t.abbreviation, t.firstday) FROM terms t WHERE t.yearid = x.yearid AND t.abbreviation IN ('Q1', 'Q2', 'Q3', 'Q4')
      AND x.calendardate BETWEEN t.firstday AND t.lastday) AS quarter
  FROM ({DAILY_ATTENDANCE_SQL}) x WHERE grain <> 'school'
), w AS (
  SELECT g, monday, max(calendardate) AS week_end, sum(present) AS wp, sum(enrolled) AS we FROM d GROUP BY g, monday
), r AS (
  SELECT *, sum(present) OVER (PARTITION BY g ORDER BY calendardate) AS yp, sum(enrolled) OVER (PARTITION BY g ORDER BY calendardate) AS ye,
    sum(present) OVER (PARTITION BY g, quarter ORDER BY calendardate) AS qp, sum(enrolled) OVER (PARTITION BY g, quarter ORDER BY calendardate) AS qe
  FROM d
)
SELECT grain, schoolid, yearid, grade_level, home_room, CAST(r.monday AS DATE) AS monday, week_end, quarter, 100 * wp / nullif(we, 0) AS week_ada,
  100 * qp / nullif(qe, 0) AS qtd_ada, 100 * yp / nullif(ye, 0) AS ytd_ada, yp AS ytd_present, ye AS ytd_enrolled
FROM w JOIN r ON r.g = w.g AND r.calendardate = w.week_end
"""

ENROLLMENT_SPELLS_SQL = """
WITH n AS (
  SELECT schoolid, calendardate, row_number() OVER (PARTITION BY schoolid ORDER BY calendardate) AS day
  FROM (SELECT DISTINCT schoolid, calendardate FROM membership)
), m AS (SELECT DISTINCT studentid, schoolid, grade_level, calendardate FROM membership),
marked AS (
  SELECT m.*, CASE WHEN n.day - 1 = lag(n.day) OVER (PARTITION BY studentid, m.schoolid, grade_level ORDER BY n.day) THEN 0 ELSE 1 END AS opens
  FROM m JOIN n ON n.schoolid = m.schoolid AND n.calendardate = m.calendardate
), s AS (SELECT *, sum(opens) OVER (PARTITION BY studentid, schoolid, grade_level ORDER BY calendardate) AS spell FROM marked)
SELECT studentid, schoolid, grade_level, min(calendardate) AS first_date, max(calendardate) AS last_date, count(*) AS days
FROM s GROUP BY studentid, schoolid, grade_level, spell
"""
