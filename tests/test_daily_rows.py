"""Daily membership rows travel gathered, a row per 64 days, and come back whole."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from conftest import rows

from campusflow.jobs import attendance
from campusflow.operators.aggregates import gather_dates, spread_dates
from campusflow.plans import attendance as plan


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_gathered_dates_come_back_once(spark):
    days = [dt.date(1969, 12, 1) + dt.timedelta(k) for k in range(0, 130, 3)]
    daily = spark.createDataFrame([(1, d) for d in days] * 2 + [(None, days[0]), (2, None), (2, None)], "studentid long, day date")
    gathered = gather_dates(daily, "day")
    assert gathered.count() <= 6
    assert rows(spread_dates(gathered, "day")) == rows(daily.distinct())


def test_marks_outside_membership_never_broadcast_membership(spark):
    day = dt.date(2019, 3, 4)
    membership = spark.createDataFrame([(1, day), (1, day), (2, None)], "studentid long, calendardate date")
    marks = spark.createDataFrame(
        [(10, 1, 7, day, 1, 28), (11, 1, 7, day + dt.timedelta(1), 1, 28), (12, 2, 7, day, 1, 28), (13, None, 7, day, 1, 28), (14, 1, 7, None, 1, 28)],
        "id long, studentid long, schoolid long, att_date date, attendance_codeid long, yearid int")
    outside = plan.marks_outside_membership(marks, membership)
    assert [r[0] for r in rows(outside, "id")] == [11, 12, 13, 14]
    assert "Broadcast" not in _plan(outside)


def test_student_days_are_spread_after_the_last_shuffle(spark, small_dir):
    shown = _plan(attendance.student_days(spark, small_dir))
    spread = shown.index("Generate explode")
    assert spread < shown.index("Join") and spread < shown.index("Exchange")


def test_each_mark_of_a_day_gives_a_row(spark):
    day, other = dt.date(2019, 3, 4), dt.date(2019, 3, 5)
    membership = spark.createDataFrame([(1, 7, day, 28, 3), (1, 7, day, 28, 3), (1, 7, other, 28, 3), (None, 7, day, 28, 3), (1, 7, None, 28, 3)],
                                       "studentid long, schoolid long, calendardate date, yearid int, grade_level int")
    marks = spark.createDataFrame([(10, 1, day, 1, 28, 7), (10, 1, day, 1, 28, 7), (11, 1, day, 2, 28, 7), (12, 1, other, None, 28, 7), (13, 1, None, 1, 28, 7)],
                                  "id long, studentid long, att_date date, attendance_codeid long, yearid int, schoolid long")
    codes = spark.createDataFrame([(1, 28, 7, "A"), (2, 28, 7, "H")], "id long, yearid int, schoolid long, att_code string")
    students = spark.createDataFrame([(1, "Ames, Kim", "3.A-1")], "id long, lastfirst string, home_room string")
    schools = spark.createDataFrame([(7, "OAK")], "schoolid long, schoolabbreviation string")
    days = plan.student_days(membership, marks, codes, students, schools)
    assert rows(days, "studentid", "calendardate", "mark_id", "present") == rows(spark.createDataFrame(
        [(1, day, 10, 0.0), (1, day, 11, 0.5), (1, other, None, 1.0), (None, day, None, 1.0), (1, None, None, 1.0)],
        "studentid long, calendardate date, mark_id long, present double"))


def test_average_membership_counts_students_of_gathered_dates(spark):
    day, other = dt.date(2019, 3, 4), dt.date(2019, 3, 5)
    members = [(1, 7, day, 28, 3), (1, 7, day, 28, 4), (2, 7, day, 28, 3), (3, 7, day, 28, 3), (1, 7, other, 28, 3), (None, 7, other, 28, 3), (1, 8, day, 28, 3)]
    membership = spark.createDataFrame(members * 2, "studentid long, schoolid long, calendardate date, yearid int, grade_level int")
    adm = plan.average_daily_membership(membership, spark.createDataFrame([(7,)], "schoolid long"))
    assert rows(adm) == [(7, 28, 2)]
    assert not [line for line in _plan(adm).splitlines() if "Exchange" in line and "studentid" in line and "calendardate" in line]


def test_school_calendar_shuffles_no_single_membership_days(spark, small_dir):
    shown = _plan(attendance.attendance_calendar(spark, small_dir))
    assert not [line for line in shown.splitlines() if "Exchange hashpartitioning(studentid" in line and "calendardate" in line]
    assert shown.index("Generate explode") < shown.index("Join", shown.index("Generate explode"))


def test_trend_builds_student_days_of_its_weeks_only(spark, small_dir, monkeypatch):
    calendar = attendance.attendance_calendar(spark, small_dir)
    want = {day: rows(plan.attendance_trend(calendar, plan.weekly_ada(calendar), start=day, end=end))
            for day, end in ((None, None), (dt.date(2018, 10, 3), dt.date(2018, 10, 16)))}
    read, build = [], plan.student_days
    monkeypatch.setattr(plan, "student_days", lambda membership, *rest: read.append(membership) or build(membership, *rest))
    assert rows(attendance.attendance_trend(spark, small_dir)) == want[None] != []
    assert rows(attendance.attendance_trend(spark, small_dir, start="2018-10-03", end="2018-10-16")) == want[dt.date(2018, 10, 3)] != []
    assert read[0].select("calendardate").distinct().count() <= 7 * 7
    assert {r[0] for r in read[1].select("calendardate").distinct().collect()} <= {dt.date(2018, 9, 30) + dt.timedelta(k) for k in range(21)}


def test_enrollment_counts_shuffle_gathered_dates(spark):
    day = dt.date(2019, 3, 4)
    members = [(1, 7, day + dt.timedelta(k), 28, 3, 1.0) for k in range(0, 200, 3)] + [
        (2, 7, day, 28, 3, 0.5), (2, 7, day, 28, 3, 1.0), (None, 7, day + dt.timedelta(1), 28, 3, 1.0), (2, 7, None, 28, 3, 1.0), (2, 7, day, 28, 3, None),
        (4, None, None, 28, None, 1.0), (5, 8, day, 28, 3, None), (None, 9, None, None, 3, 1.0)]
    membership = spark.createDataFrame(members * 2, "studentid long, schoolid long, calendardate date, yearid int, grade_level int, studentmembership double")
    counts = plan.enrollment_counts(membership)
    assert rows(counts) == [(7, 28, 3, 2, 70.5, 68), (8, 28, 3, 1, None, 1), (9, None, 3, 0, 1.0, 0), (None, 28, None, 1, 1.0, 0)]
    assert not [line for line in _plan(counts).splitlines() if "Exchange" in line and "calendardate" in line]
