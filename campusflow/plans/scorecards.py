"""Figures of several reports side by side: per school and year, and per current student.

Each part is aggregated to the scorecard's own rows before it is joined, so the
joins run on a few columns of a few rows per school or student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _zero(*columns: str) -> dict[str, F.Column]:
    return {c: F.coalesce(c, F.lit(0)) for c in columns}


def school_scorecard(adm: DataFrame, daily_school: DataFrame, events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per school and year: average membership, ADA, suspensions with their rates per 100 members, and transfers.

    Suspensions without a known school count nowhere.  A student whom the
    census finds twice at a school counts once.
    """
    key = ["schoolid", "yearid"]
    ada = daily_school.groupBy(*key).agg(F.try_divide(F.sum("present") * 100.0, F.sum("enrolled")).alias("ada"))
    suspensions = events.groupBy(*key).agg(*[F.count_if(F.col("kind") == k.upper()).alias(k) for k in ("oss", "iss")])
    census = (cohort.groupBy("schoolid", (F.year("census_date") - 1990).alias("yearid"), "studentid").agg(F.bool_or("transferred").alias("left"))
              .groupBy(*key).agg(F.count(F.lit(1)).alias("census_count"), F.count_if("left").alias("transfers")))
    out = adm.join(ada, key, "left").join(suspensions, key, "left").join(census, key, "left")
    return out.withColumns(_zero("oss", "iss", "census_count", "transfers")).select(
        *key, "adm", "ada", "oss", "iss", *[F.try_divide(F.col(k) * 100.0, F.col("adm")).alias(f"{k}_rate") for k in ("oss", "iss")],
        "census_count", "transfers")


def student_year_profile(students: DataFrame, days: DataFrame, suspended: DataFrame, grades: DataFrame, pairs: DataFrame,
                         start_year: int) -> DataFrame:
    """One row per current student with a year's attendance, suspensions, courses and growth from fall to spring.

    Students of whom nothing else is known keep their row, with zeros and NULLs.
    """
    current = students.where("enroll_status = 0").select(F.col("id").alias("studentid"), "student_number", "schoolid", "grade_level")
    attendance = days.groupBy("studentid").agg(F.sum("enrolled").alias("enrolled"), F.sum("absent").alias("absent"), F.sum("present").alias("present"))
    courses = grades.groupBy("studentid").agg(F.count(F.lit(1)).alias("courses"), F.count_if(F.col("cum_grade") == "F").alias("failing"))
    grown = pairs.where((F.col("window") == "fall_spring") & (F.col("start_year") == start_year)).groupBy(F.col("studentid").alias("student_number")).agg(*[
        F.max(F.when(F.col("measurementscale") == subject, F.col("growth"))).alias(name)
        for subject, name in (("Mathematics", "math_growth"), ("Reading", "reading_growth"))])
    suspensions = suspended.select(F.col("student_school_id").alias("student_number"), "suspensions", F.col("total_days").alias("suspension_days"))
    out = (current.join(attendance, "studentid", "left").join(courses, "studentid", "left")
           .join(suspensions, "student_number", "left").join(grown, "student_number", "left"))
    return out.withColumns(_zero("courses", "failing", "suspensions") | {c: F.coalesce(c, F.lit(0.0)) for c in ("enrolled", "absent", "suspension_days")}).select(
        "studentid", "student_number", "schoolid", "grade_level", "enrolled", "absent", F.try_divide(F.col("present") * 100.0, F.col("enrolled")).alias("ada"),
        "suspensions", "suspension_days", "courses", "failing", "math_growth", "reading_growth")
