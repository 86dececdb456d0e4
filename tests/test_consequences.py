"""The older behaviour system and final grades on small made-up rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from campusflow.plans import consequences as con
from campusflow.plans import gradebook as gb
from conftest import rows

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def behaviour(spark):
    participants = spark.createDataFrame([(1, 10, 100, 5), (2, 11, 101, 5), (3, 12, 100, 6)],
                                         "participant_id long, incident_id long, student_id long, created_by long")
    incidents = spark.createDataFrame([(10, 9999999, 1), (11, 7810, 1), (12, 7810, 2)],
                                      "incident_id long, school_site_id long, description_id long")
    descriptions = spark.createDataFrame([(1, "Fight"), (2, "Defiance")], "code_id long, code_translation string")
    consequences = spark.createDataFrame([
        (1, 74, T(2017, 9, 5, 10, 0), 2.0, None), (2, 75, T(2017, 11, 2, 10, 0), 1.0, None),
        (3, 74, T(2017, 11, 20, 9, 0), 1.0, T(2017, 11, 21, 0, 0)),   # deleted
        (3, 99, T(2017, 11, 20, 9, 0), 1.0, None)],                    # not a suspension code
        "participant_id long, consequence_type_id long, date_assigned timestamp_ntz, assigned_duration_days double, "
        "deleted_at timestamp_ntz")
    codes = spark.createDataFrame([(74, "OSS", "Suspension"), (75, "ISS", "In school"), (99, "DT", "Detention")],
                                  "code_id long, code_key string, code_translation string")
    roster = spark.createDataFrame([(100, "9001", "Ana", "Ray", "5", 400146), (101, "9002", "Bo", "Lin", "6", 7810)],
                                   "student_id long, local_student_id string, stu_first_name string, "
                                   "stu_last_name string, grade_level string, school_id long")
    users = spark.createDataFrame([(5, "Sam", "Dean"), (6, "Kim", "Doe")], "user_id long, first_name string, last_name string")
    return participants, incidents, descriptions, consequences, codes, roster, users


def test_consequence_facts_trend_and_history(spark, behaviour):
    facts = con.consequence_facts(*behaviour, school_abbreviations={400146: "KCCP", 7810: "KAMS"})
    got = {(r.student_id, r.code_id): (r.school_site_id, r.school, r.description) for r in facts.collect()}
    assert got == {(100, 74): (400146, "KCCP", "Fight"), (101, 75): (7810, "KAMS", "Fight")}
    trend = con.consequence_trend(facts)
    kccp = sorted(tuple(r) for r in trend.where("school = 'KCCP'").select("month_no", "month", "n", "cum_n").collect())
    assert kccp[:3] == [(1, "Aug", 0, 0), (2, "Sep", 1, 1), (3, "Oct", 0, 1)] and len(kccp) == 12
    assert trend.select("sy").distinct().first()[0] == "17-18"
    rates = spark.createDataFrame([("OSS", 28, 1001, D(2018, 9, 1), 3, 3), ("ISS", 28, 1001, D(2018, 9, 1), 1, 1)],
                                  "kind string, yearid int, schoolid long, month_start date, events long, running long")
    names = spark.createDataFrame([(1001, "KAMS")], "schoolid long, school string")
    hist = con.combined_suspension_history(trend, rates, names)
    assert hist.where("source = 'older'").select("school").distinct().count() == 1  # ISS rows are left out
    assert rows(hist.where("source = 'newer'"), "school", "sy", "month", "cum_susps") == [("KAMS", "18-19", "Sep", 3)]


def test_term_roster_and_final_grades(spark):
    students = spark.createDataFrame([(100, "9001", "Ana", "Ray")], "student_id long, local_student_id string, first_name string, last_name string")
    sessions = spark.createDataFrame([(1, 2016, 7810), (2, 2015, 7810)], "session_id long, academic_year int, site_id long")
    terms = spark.createDataFrame([(11, 1), (21, 2)], "term_id long, session_id long")
    aff = spark.createDataFrame([(11, 100, 6), (21, 100, 5)], "term_id long, student_id long, grade_level_id long")
    grades = spark.createDataFrame([(6, "6"), (5, "5")], "grade_level_id long, short_name string")
    assert rows(con.term_roster(students, sessions, terms, aff, grades, 2016)) == [(100, "9001", "Ana", "Ray", "6", 7810)]
    fg = spark.createDataFrame([(1, 7, "Q1", "A", 95.0), (2, 8, "Q1", "B", 85.0)],
                               "sectionid long, studentid long, finalgradename string, grade string, percent double")
    cc = spark.createDataFrame([(1, 7, 1001, D(2017, 8, 20), D(2018, 6, 1), 2700, "01", "MATH6")],
                               "sectionid long, studentid long, schoolid long, dateenrolled date, dateleft date, "
                               "termid long, section_number string, course_number string")
    roster = spark.createDataFrame([(7, 9001, "Ray, Ana", 6, "R1")],
                                   "id long, student_number long, lastfirst string, grade_level int, home_room string")
    out = {r.studentid: (r.lastfirst, r.course_number, r.grade) for r in gb.final_grades(fg, cc, roster).collect()}
    assert out == {7: ("Ray, Ana", "MATH6", "A"), 8: (None, None, "B")}
