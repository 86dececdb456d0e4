"""Gradebook: running grades per student, course and quarter, letters and what-ifs.

Running grades follow a student through a quarter's assignments in due-date
order (ties by assignment section id): the running mean score and percent,
and the weighted average ``sum(weight x points) / sum(weight x possible)``,
which gives the letter grade.

Scale notes.  Every window is partitioned by (student, course, quarter), a
group bounded by one course's assignments in one quarter; no window runs
per school or per course.  The quarter lookup joins only the distinct due
dates to the four-row quarter table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.operators.joins import assign_period, bounded_broadcast
from campusflow.operators.windows import running

# Letter grades by inclusive upper bound of the running weighted average: (lo, hi] bins.
GRADE_SCALE = [("F", 0.0, 0.69), ("C-", 0.69, 0.72), ("C", 0.72, 0.76), ("C+", 0.76, 0.79),
               ("B-", 0.79, 0.82), ("B", 0.82, 0.84), ("B+", 0.84, 0.89), ("A-", 0.89, 0.93),
               ("A", 0.93, 0.97), ("A+", 0.97, 100.0)]
LETTERS = [g for g, _, _ in GRADE_SCALE]
MIN_GROUP_ROWS = 6
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]


def assignment_scores(scores: DataFrame, sections: DataFrame, students: DataFrame) -> DataFrame:
    """Score rows of current students with their assignment section and student record.

    Landed copies of a score share (assignment section, student), so that
    pair decides the de-duplication.
    """
    current = students.where(F.col("enroll_status") == 0).select(
        F.col("dcid").alias("studentsdcid"), F.col("id").alias("studentid"), "lastfirst", "schoolid")
    return (scores.dropDuplicates(["assignmentsectionid", "studentsdcid"])
            .join(sections, "assignmentsectionid", "inner")
            .join(current, "studentsdcid", "inner")
            .select("assignmentsectionid", "studentsdcid", "studentid", "lastfirst", "schoolid",
                    "assignmentid", "sectionsdcid", "course_number", "name", "duedate", "weight",
                    "totalpointvalue", "iscountedinfinalgrade", "scorepoints", "scorepercent",
                    "scorelettergrade", "isexempt"))


def quarter_bounds(terms: DataFrame, yearid) -> DataFrame:
    """Half-open due-date ranges of Q1-Q4: each runs to the next quarter's first day, Q4 to the day after its last."""
    q = terms.where((F.col("yearid") == yearid) & F.col("abbreviation").isin(QUARTERS))
    nxt = F.lead("firstday").over(Window.partitionBy("yearid").orderBy("firstday"))
    return q.select(F.col("abbreviation").alias("quarter"), F.col("firstday").alias("q_start"),
                    F.coalesce(nxt, F.date_add("lastday", 1)).alias("q_end"))


def letter_grade(avg_col) -> F.Column:
    """Letter of a running weighted average; NULL outside the scale (including exactly 0)."""
    c = F.col(avg_col) if isinstance(avg_col, str) else avg_col
    out = None
    for letter, lo, hi in GRADE_SCALE:
        hit = (c > lo) & (c <= hi)
        out = F.when(hit, F.lit(letter)) if out is None else out.when(hit, F.lit(letter))
    return out


def running_grades(scores: DataFrame, quarters: DataFrame, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Running mean score and percent and weighted average per student, course and quarter.

    Rows without a percent or a quarter drop first.  Groups of fewer than
    ``min_rows`` rows drop; then rows whose own letter is not on the scale
    drop (their scores still count in the running sums).  Exempt and
    uncounted work counts.
    """
    q = quarters.select("quarter", F.col("q_start").cast("timestamp_ntz").alias("q_start"),
                        F.col("q_end").cast("timestamp_ntz").alias("q_end"))
    s = (assign_period(scores, "duedate", q, "quarter", "q_start", "q_end", end_inclusive=False)
         .where(F.col("quarter").isNotNull() & F.col("scorepercent").isNotNull()))
    keys = ["studentid", "course_number", "quarter"]
    w = running(keys, ["duedate", "assignmentsectionid"])
    both = F.col("scorepoints").isNotNull() & F.col("totalpointvalue").isNotNull() & F.col("weight").isNotNull()
    num = F.sum(F.when(both, F.col("weight") * F.col("scorepoints"))).over(w)
    den = F.sum(F.when(both, F.col("weight") * F.col("totalpointvalue"))).over(w)
    out = (s.withColumn("cum_mean_score", F.avg("scorepoints").over(w))
           .withColumn("cum_mean_percent", F.avg("scorepercent").over(w))
           .withColumn("cum_weighted_avg", F.try_divide(num, den))
           .withColumn("cum_grade", letter_grade("cum_weighted_avg"))
           .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    return (out.where((F.col("_n") >= min_rows) & F.col("scorelettergrade").isin(LETTERS))
            .select("studentid", "lastfirst", "course_number", "quarter", "assignmentsectionid",
                    "duedate", "scorelettergrade", "cum_mean_score", "cum_mean_percent",
                    "cum_weighted_avg", "cum_grade"))


def floor_scores(scores: DataFrame, min_f: float = 65) -> DataFrame:
    """What-if: every percent below ``min_f`` is raised to it, with points to match."""
    low = F.col("scorepercent") < min_f
    return (scores.withColumn("scorepoints", F.when(low, F.lit(min_f / 100.0) * F.col("totalpointvalue"))
                              .otherwise(F.col("scorepoints")))
            .withColumn("scorepercent", F.when(low, F.lit(float(min_f))).otherwise(F.col("scorepercent"))))


def current_grades(running_df: DataFrame, quarter: str | None = None) -> DataFrame:
    """Each student's latest running row per course (and quarter): latest due date, then highest section id."""
    r = running_df if quarter is None else running_df.where(F.col("quarter") == quarter)
    latest = F.max_by(F.struct("lastfirst", "duedate", "cum_weighted_avg", "cum_grade"),
                      F.struct("duedate", "assignmentsectionid"))
    return (r.groupBy("studentid", "course_number", "quarter").agg(latest.alias("_r"))
            .select("studentid", F.col("_r.lastfirst").alias("lastfirst"), "course_number", "quarter",
                    F.col("_r.duedate").alias("duedate"), F.col("_r.cum_weighted_avg").alias("cum_weighted_avg"),
                    F.col("_r.cum_grade").alias("cum_grade")))


def grade_distribution(current: DataFrame) -> DataFrame:
    """Students per letter, course and quarter, and their whole-number percent of the course."""
    counts = current.groupBy("course_number", "quarter", "cum_grade").agg(F.count(F.lit(1)).alias("students"))
    total = F.sum("students").over(Window.partitionBy("course_number", "quarter"))
    return counts.withColumn("pct", F.bround(F.col("students") * 100.0 / total, 0).cast("bigint"))


def course_attributes(sections: DataFrame) -> DataFrame:
    """Course code split into school prefix, grade digit and upper-cased subject."""
    c = F.col("course_number")
    has_digit = c.rlike("[0-9]")
    subject = F.upper(F.regexp_extract(c, "[0-9]([^0-9]*)$", 1))
    return (sections.select("course_number").distinct()
            .select("course_number",
                    F.when(has_digit, F.regexp_extract(c, "^([^0-9]*)", 1)).otherwise(F.upper(c)).alias("school"),
                    F.regexp_substr(c, F.lit("[0-9]")).cast("int").alias("grade"),
                    F.when(has_digit, F.nullif(subject, F.lit(""))).alias("subject")))


def final_grades(grades: DataFrame, enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Final stored grades left-joined to section enrollments and to students.

    ``grades``: ``sectionid, studentid, finalgradename, grade, percent``;
    ``enrollments``: ``sectionid, studentid, schoolid, dateenrolled, dateleft, termid, section_number,
    course_number``; ``students``: the roster (``id, student_number, lastfirst, grade_level, home_room``).
    """
    stu = students.select(F.col("id").alias("studentid"), "student_number", "lastfirst", "grade_level", "home_room")
    return (grades.select("sectionid", "studentid", "finalgradename", "grade", "percent")
            .join(enrollments, ["sectionid", "studentid"], "left")
            .join(stu, "studentid", "left")
            .select("studentid", "lastfirst", "grade_level", "home_room", "schoolid", "dateenrolled", "dateleft",
                    "termid", "section_number", "course_number", "finalgradename", "grade", "percent"))
