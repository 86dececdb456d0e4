"""Declared schemas of the landed tables.

Every input is read with its schema spelled out, never inferred, so a landed
file with a drifted type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL per landed table; column order follows the landed files.
TABLE_DDL: dict[str, str] = {
    "schools": (
        "schoolid bigint, schoolname string, schoolabbreviation string, low_grade int, "
        "high_grade int, region string, opened_year int"
    ),
    "attendance_code": (
        "id bigint, yearid int, schoolid bigint, att_code string, presence_status_cd string"
    ),
    "terms": (
        "id bigint, abbreviation string, yearid int, name string, firstday date, lastday date"
    ),
    "students": (
        "id bigint, dcid bigint, student_number bigint, lastfirst string, schoolid bigint, "
        "grade_level int, home_room string, enroll_status int, entrydate date, exitcode string, "
        "exitdate timestamp_ntz"
    ),
    "membership": (
        "studentid bigint, schoolid bigint, calendardate date, yearid int, grade_level int, "
        "studentmembership double"
    ),
    "attendance": (
        "id bigint, studentid bigint, schoolid bigint, att_date date, attendance_codeid bigint, "
        "yearid int, att_mode_code string, transaction_ts timestamp_ntz"
    ),
    "incidents": (
        "suspension_id bigint, student_school_id bigint, student_first string, student_last string, "
        "school_name string, grade_level_short string, issue_ts_date timestamp_ntz, "
        "infraction string, category string, reported_details string, admin_summary string, "
        "penalties string"
    ),
    "assignmentsection": (
        "assignmentsectionid bigint, assignmentid bigint, sectionsdcid bigint, course_number string, "
        "name string, duedate timestamp_ntz, weight double, totalpointvalue double, "
        "iscountedinfinalgrade int"
    ),
    "assignmentscore": (
        "assignmentsectionid bigint, studentsdcid bigint, scorepoints double, scorepercent double, "
        "scorelettergrade string, isexempt int"
    ),
    "test_results": (
        "termname string, studentid bigint, studentlastname string, studentfirstname string, "
        "studentmi string, studentgender string, grade int, schoolname string, districtname string, "
        "measurementscale string, testtype string, testid string, growthmeasureyn string, "
        "teststartdate string, testdurationminutes int, testritscore int, testpercentile int"
    ),
    "contact": (
        "id string, name string, first_name string, last_name string, owner_id string, "
        "hs_class int, currently_enrolled_school_c string"
    ),
    "contact_note": (
        "id string, contact_c string, created_by_id string, date_c date, status_c string, "
        "subject_c string"
    ),
    "account": (
        "id string, name string, record_type string, type string, graduation_rate double, "
        "minority_graduation_rate double"
    ),
    "alumni_record": (
        "contact_id string, "
        "applications array<struct<id:string,school_c:string,application_submission_status_c:string,"
        "application_status_c:string,matriculation_decision_c:string,is_deleted:boolean>>, "
        "enrollments array<struct<id:string,school_c:string,type_c:string,status_c:string,"
        "start_date_c:date,starting_grade_c:int>>"
    ),
    "assessment_response": (
        "assessment_id bigint, title string, student_id bigint, local_student_id bigint, "
        "date_taken date, percent_correct double, "
        "standards array<struct<standard_id:bigint,custom_code:string,parent_standard_id:bigint,"
        "level:int,description:string,mastered:boolean,points:double,points_possible:double>>"
    ),
    "growth_norms": (
        "measurementscale string, growth_window string, start_grade int, start_score int, "
        "typical_growth double, growth_sd double, accelerated_growth double"
    ),
}

# Columns that must never be NULL, per table: the promises a landed table is checked against.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "schools": ["high_grade", "low_grade", "opened_year", "region", "schoolabbreviation",
                "schoolid", "schoolname"],
    "attendance_code": ["att_code", "id", "schoolid", "yearid"],
    "terms": ["abbreviation", "firstday", "id", "lastday", "name", "yearid"],
    "students": ["dcid", "enroll_status", "entrydate", "grade_level", "id", "lastfirst",
                 "schoolid", "student_number"],
    "membership": ["calendardate", "grade_level", "schoolid", "studentid", "studentmembership",
                   "yearid"],
    "attendance": ["att_date", "id", "schoolid", "studentid", "transaction_ts", "yearid"],
    "incidents": ["grade_level_short", "infraction", "issue_ts_date", "reported_details",
                  "school_name", "student_first", "student_last", "student_school_id",
                  "suspension_id"],
    "assignmentsection": ["assignmentid", "assignmentsectionid", "course_number", "duedate",
                          "iscountedinfinalgrade", "name", "sectionsdcid", "weight"],
    "assignmentscore": ["assignmentsectionid", "isexempt", "studentsdcid"],
    "test_results": ["grade", "measurementscale", "schoolname", "studentfirstname", "studentid",
                     "studentlastname", "termname", "testdurationminutes", "testpercentile",
                     "testritscore"],
    "contact": ["first_name", "id", "last_name", "name"],
    "contact_note": ["contact_c", "created_by_id", "date_c", "id", "subject_c"],
}

# Element of the JSON penalty list carried by each incident; keys are matched exactly.
PENALTY_DDL = (
    "SuspensionID string, StartDate string, EndDate string, NumDays string, "
    "PenaltyName string, IsSuspension boolean"
)


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of a landed table."""
    return StructType.fromDDL(TABLE_DDL[table])
