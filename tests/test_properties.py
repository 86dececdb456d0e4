"""Properties of the attendance and discipline reports that must hold on any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from campusflow.jobs import attendance as jobs
from campusflow.plans import attendance as plan
from campusflow.sources.tables import TableSource
from conftest import rows


def _days(t: TableSource, membership=None, marks=None):
    return plan.student_days(membership if membership is not None else t.table("membership"),
                             marks if marks is not None else t.table("attendance"),
                             t.table("attendance_code"), t.table("students"), t.table("schools"))


def test_present_plus_absent_is_enrolled(spark, odd_dir):
    days = _days(TableSource(spark, odd_dir))
    bad = days.where(F.abs(F.col("present") + F.col("absent") - F.col("enrolled")) > 1e-9).count()
    assert bad == 0


def test_grade_and_home_room_totals_add_up_to_school(spark, odd_dir):
    daily = plan.daily_attendance(_days(TableSource(spark, odd_dir)))
    keys = ["schoolid", "yearid", "calendardate"]
    school = plan.daily_at_grain(daily, "school").select(*keys, "enrolled", "present", "absent")
    for grain in ("grade", "home_room"):
        summed = (plan.daily_at_grain(daily, grain).groupBy(*keys)
                  .agg(F.sum("enrolled").alias("enrolled"), F.sum("present").alias("present"),
                       F.sum("absent").alias("absent")))
        assert rows(summed) == rows(school)


def test_last_running_value_is_the_total(spark, odd_dir):
    weekly = jobs.weekly_ada(spark, odd_dir)
    cal = jobs.attendance_calendar(spark, odd_dir)
    last = (weekly.groupBy("schoolid", "yearid")
            .agg(F.max_by("ytd_enrolled", "monday").alias("e"), F.max_by("ytd_present", "monday").alias("p")))
    total = cal.groupBy("schoolid", "yearid").agg(F.sum("enrolled").alias("e"), F.sum("present").alias("p"))
    assert rows(last) == rows(total)


def test_results_survive_repartitioning(spark, odd_dir):
    t = TableSource(spark, odd_dir)
    base = plan.student_ada(_days(t), t.table("students"))
    shuffled = plan.student_ada(_days(t, t.table("membership").repartition(7, F.rand(3)),
                                      t.table("attendance").repartition(5, F.rand(4))), t.table("students"))
    assert rows(base) == rows(shuffled)


def test_grade_trend_adds_up_to_school_trend(spark, odd_dir):
    grade = jobs.attendance_trend(spark, odd_dir, level="grade")
    school = jobs.attendance_trend(spark, odd_dir)
    keys = ["schoolid", "calendardate", "measure"]
    summed = (grade.where(F.col("measure").isin("enrolled", "present")).groupBy(*keys)
              .agg(F.sum("value").alias("value")))
    assert rows(summed) == rows(school.where(F.col("measure").isin("enrolled", "present")).select(*keys, "value"))
