"""The older behaviour system: consequence facts, monthly suspension trend, and the combined history.

Inputs, as DataFrames: ``participants`` (``participant_id, incident_id,
student_id, created_by``), ``incidents`` (``incident_id, school_site_id,
description_id``), ``descriptions`` (``code_id, code_translation``),
``consequences`` (``participant_id, consequence_type_id, date_assigned,
assigned_duration_days, deleted_at``), ``consequence_codes`` (``code_id,
code_key, code_translation``), a year ``roster`` (``student_id,
local_student_id, stu_first_name, stu_last_name, grade_level, school_id``;
see ``term_roster``) and ``users`` (``user_id, first_name, last_name``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.functions.text import recode
from campusflow.operators.joins import bounded_broadcast
from campusflow.operators.windows import fill_forward, running

SUSPENSION_CODES = [74, 75, 79, 80]  # consequence codes that are suspensions
ISS_CODES = [75, 79]  # of which in-school suspensions
MISSING_SITE = 9999999  # incident site id meaning "use the student's school"
MONTHS = ["Aug", "Sep", "Oct", "Nov", "Dec", "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul"]


def term_roster(students: DataFrame, sessions: DataFrame, terms: DataFrame, affiliations: DataFrame,
                grade_levels: DataFrame, academic_year: int) -> DataFrame:
    """Students with grade and school of one year, through sessions, terms and term affiliations.

    A student with several term affiliations that year has several rows, as
    in the source system.
    """
    s = (sessions.where(F.col("academic_year") == academic_year).select("session_id", "site_id")
         .join(terms.select("session_id", "term_id"), "session_id", "left")
         .join(affiliations.select("term_id", "student_id", "grade_level_id"), "term_id", "inner")
         .join(grade_levels.select("grade_level_id", F.col("short_name").alias("grade_level")), "grade_level_id", "left"))
    return (students.select("student_id", "local_student_id", F.col("first_name").alias("stu_first_name"),
                            F.col("last_name").alias("stu_last_name"))
            .join(s, "student_id", "left")
            .select("student_id", "local_student_id", "stu_first_name", "stu_last_name", "grade_level",
                    F.col("site_id").alias("school_id")))


def consequence_facts(participants: DataFrame, incidents: DataFrame, descriptions: DataFrame,
                      consequences: DataFrame, consequence_codes: DataFrame, roster: DataFrame, users: DataFrame,
                      school_abbreviations: dict | None = None, codes: list[int] | None = None) -> DataFrame:
    """Suspension consequences with participant, incident, student and staff details.

    Deleted consequences drop out; only the given codes are kept.  An
    incident at the placeholder site takes the student's school.
    """
    codes = codes or SUSPENSION_CODES
    inc = incidents.join(descriptions.select(F.col("code_id").alias("description_id"),
                                             F.col("code_translation").alias("description")), "description_id", "left")
    cons = (consequences.where(F.col("deleted_at").isNull())
            .join(bounded_broadcast(consequence_codes.select(F.col("code_id").alias("consequence_type_id"), "code_id",
                                                             "code_key", "code_translation")),
                  "consequence_type_id", "left"))
    staff = bounded_broadcast(users.select("user_id", F.col("first_name").alias("staff_first_name"),
                                           F.col("last_name").alias("staff_last_name")))
    site = F.when(F.col("school_site_id") == MISSING_SITE, F.col("school_id")).otherwise(F.col("school_site_id"))
    out = (participants.join(inc, "incident_id", "left").join(cons, "participant_id", "left")
           .join(roster, "student_id", "left")
           .where(F.coalesce(F.col("code_id").isin(codes), F.lit(False)))
           .withColumn("user_id", F.col("created_by"))
           .join(staff, "user_id", "left")
           .withColumn("school_site_id", site))
    school = recode(F.col("school_site_id").cast("string"), {str(k): v for k, v in (school_abbreviations or {}).items()}) \
        if school_abbreviations else F.col("school_site_id").cast("string")
    return out.select("student_id", "school_id", "school_site_id", school.alias("school"), "local_student_id",
                      "stu_first_name", "stu_last_name", "grade_level", "description", "user_id",
                      F.col("date_assigned").cast("timestamp_ntz").alias("date_assigned"), "code_id", "code_key",
                      "code_translation", F.col("assigned_duration_days").alias("length"),
                      "staff_first_name", "staff_last_name")


def consequence_trend(facts: DataFrame) -> DataFrame:
    """Monthly and running suspension counts per school, school year and type, August to July complete.

    Codes 75 and 79 are in-school suspensions, the rest suspensions.  Months
    without events carry the running count forward; months before the first
    event count 0.  The school year comes from the date (1 August start).
    """
    kind = F.when(F.col("code_id").isin(ISS_CODES), F.lit("ISS")).otherwise(F.lit("Suspension"))
    d = F.to_date("date_assigned")
    first_year = cal.academic_first_year(d)
    monthly = (facts.groupBy("school", first_year.alias("first_year"), kind.alias("type"),
                             F.trunc(d, "month").alias("month_year"))
               .agg(F.count(F.lit(1)).alias("n")))
    monthly = monthly.withColumn("month_no", ((F.month("month_year") + 4) % 12 + 1).cast("int"))
    base = monthly.select("school", "first_year", "type").distinct()
    grid = base.withColumn("month_no", F.explode(F.sequence(F.lit(1), F.lit(12))))
    keys = ["school", "first_year", "type"]
    out = (grid.join(monthly.drop("month_year"), keys + ["month_no"], "left")
           .withColumn("cum_n", F.sum("n").over(running(keys, ["month_no"]))))
    out = fill_forward(out, keys, ["month_no"], "cum_n", initial=0)
    start = F.make_date(F.col("first_year"), F.lit(8), F.lit(1))
    return out.select("school", cal.short_year_label("first_year").alias("sy"), "first_year", "type", "month_no",
                      F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.col("month_no")).alias("month"),
                      F.add_months(start, F.col("month_no") - 1).alias("month_year"),
                      F.coalesce("n", F.lit(0)).alias("n"), F.col("cum_n").cast("long").alias("cum_n"))


def combined_suspension_history(trend: DataFrame, rates: DataFrame, school_names: DataFrame) -> DataFrame:
    """Monthly out-of-school suspension series of the older and newer systems, aligned and unioned.

    ``trend`` is ``consequence_trend`` output (only its suspension type is
    used); ``rates`` is the newer system's ``suspension_rates`` output (its
    OSS kind), named through ``school_names`` (``schoolid, school``).
    """
    old = (trend.where(F.col("type") == "Suspension")
           .select("school", "sy", "month_year", F.col("n").alias("n_susps"), F.col("cum_n").alias("cum_susps"),
                   F.lit("older").alias("source")))
    names = bounded_broadcast(school_names.select("schoolid", "school"))
    new = (rates.where(F.col("kind") == "OSS").join(names, "schoolid", "left")
           .select("school", cal.short_year_label(F.col("yearid") + 1990).alias("sy"),
                   F.col("month_start").alias("month_year"), F.col("events").alias("n_susps"),
                   F.col("running").alias("cum_susps"), F.lit("newer").alias("source")))
    out = old.unionByName(new)
    return out.withColumn("month_no", ((F.month("month_year") + 4) % 12 + 1).cast("int")).withColumn(
        "month", F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.col("month_no")))
