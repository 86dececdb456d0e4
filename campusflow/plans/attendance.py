"""Attendance reports: student days, daily totals, school calendar, weekly and student ADA.

ADA (average daily attendance) is ``100 x sum(present) / sum(enrolled)``.  A
student day is one membership row; no attendance mark means present.  All
reports are ratios of sums computed after aggregation, never averages of
ratios.

Scale notes.  Membership (student x school day) is the largest table.  Its
dates are gathered first, a bit per day and a row per 64 days, and copies of
a row collapse before the shuffle.  Marks, students and schools are joined to
these few rows; only then do they spread into student days again, which are
neither shuffled nor sorted.
Every per-school window runs on rows already aggregated to one per school
day or school week, so a large school never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.operators.aggregates import day_block, distinct_within, gather_dates, has_day, spread_dates
from campusflow.operators.joins import assign_period, bounded_broadcast
from campusflow.operators.windows import cume_rank, running

PRESENT_CODES = ["T", "E", "true"]  # marks that still count the student present
HALF_DAY_CODE = "H"  # half-day presence
NOT_ENROLLED_CODE = "D"  # the day does not count as enrolled
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]

# Keys of each reporting grain.
GRAIN_KEYS = {
    "school": ["schoolid"],
    "grade": ["schoolid", "grade_level"],
    "home_room": ["schoolid", "grade_level", "home_room"],
}


def clean_home_room(c: Column) -> Column:
    """Drop the first ``.`` and turn the first ``-`` into a space (``St. A.-B-C`` -> ``St A. B-C``)."""
    no_dot = F.regexp_replace(c, r"^([^.]*)\.", "$1")
    return F.regexp_replace(no_dot, r"^([^-]*)-", "$1 ")


def latest_marks(attendance: DataFrame) -> DataFrame:
    """The newest landed version of each attendance mark (greatest ``transaction_ts`` per id).

    An aggregate with ``max_by`` rather than a window, so the reduction is
    combined map-side before the shuffle on id.
    """
    cols = attendance.columns
    return (attendance.groupBy("id")
            .agg(F.max_by(F.struct(*[c for c in cols if c != "id"]), "transaction_ts").alias("_m"))
            .select("id", *[F.col(f"_m.{c}").alias(c) for c in cols if c != "id"]))


def student_days(membership: DataFrame, attendance: DataFrame, codes: DataFrame,
                 students: DataFrame, schools: DataFrame, yearid: int | None = None) -> DataFrame:
    """One row per membership day of a student, with enrolled, present and absent.

    Marks join their code on (code id, year, school); a mark without a known
    code is ignored.  Every matching mark joins its membership day, so two
    marks on one day give two rows.  ``enrolled`` is 0 for code D, else 1;
    ``present`` is 1 with no code or T/E/true, 0.5 for H, 0 for any other code.
    """
    m = membership.select("studentid", "schoolid", "calendardate", "yearid", "grade_level")
    if yearid is not None:
        m = m.where(F.col("yearid") == yearid)
    m = gather_dates(m, "calendardate")

    code_dim = bounded_broadcast(codes.select(
        F.col("id").alias("attendance_codeid"), F.col("yearid").alias("code_yearid"),
        F.col("schoolid").alias("code_schoolid"), "att_code"))
    marks = (attendance.select("id", "studentid", "att_date", "attendance_codeid", "yearid", "schoolid")
             .where(F.col("attendance_codeid").isNotNull()))
    marks = distinct_within(marks, "studentid")  # landed copies of a mark share all columns
    marks = (marks.join(code_dim,
                        (marks.attendance_codeid == code_dim.attendance_codeid)
                        & (marks.yearid == code_dim.code_yearid)
                        & (marks.schoolid == code_dim.code_schoolid), "inner")
             .groupBy("studentid", day_block("att_date").alias("_block"))
             .agg(F.collect_list(F.struct("att_date", F.col("id").alias("mark_id"), "att_code")).alias("_marks")))

    school_dim = bounded_broadcast(schools.select("schoolid", "schoolabbreviation"))
    student_dim = students.select(F.col("id").alias("studentid"), "lastfirst",
                                  clean_home_room(F.col("home_room")).alias("home_room"))

    code = F.col("att_code")
    present = (F.when(code.isNull() | code.isin(PRESENT_CODES), F.lit(1.0))
               .when(code == HALF_DAY_CODE, F.lit(0.5)).otherwise(F.lit(0.0)))
    enrolled = F.when(code == NOT_ENROLLED_CODE, F.lit(0.0)).otherwise(F.lit(1.0))
    joined = (m.join(school_dim, "schoolid", "inner")
              .join(student_dim, "studentid", "left")
              .join(marks, ["studentid", "_block"], "left"))
    of_day = F.filter("_marks", lambda mark: mark["att_date"] == F.col("calendardate"))
    days = spread_dates(joined, "calendardate")
    return (days.select(*[c for c in days.columns if c != "_marks"], F.inline_outer(of_day))
            .withColumn("enrolled", enrolled)
            .withColumn("present", present)
            .withColumn("absent", (F.lit(1.0) - F.col("present")) * F.col("enrolled"))
            .select("studentid", "schoolid", "schoolabbreviation", "calendardate", "yearid",
                    "grade_level", "lastfirst", "home_room", "mark_id", "att_code",
                    "enrolled", "present", "absent"))


def daily_attendance(days: DataFrame, grains: tuple[str, ...] = ("school", "grade", "home_room")) -> DataFrame:
    """Enrolled, present and absent per date at several grains in one aggregation.

    Grouping sets compute every grain in one pass over the student days; the
    grouping id tells a subtotal apart from a NULL home room.
    """
    sets = [["schoolid", "yearid", "calendardate"] + GRAIN_KEYS[g][1:] for g in grains]
    cols = ["schoolid", "yearid", "calendardate", "grade_level", "home_room"]
    gid = F.grouping("grade_level") * 2 + F.grouping("home_room")
    agg = (days.groupingSets(sets, *cols)
           .agg(F.sum("enrolled").alias("enrolled"), F.sum("present").alias("present"),
                F.sum("absent").alias("absent"), gid.alias("_gid")))
    grain = (F.when(F.col("_gid") == 3, "school").when(F.col("_gid") == 1, "grade")
             .otherwise("home_room"))
    return agg.select(grain.alias("grain"), "schoolid", "yearid", "grade_level", "home_room",
                      "calendardate", "enrolled", "present", "absent")


def daily_at_grain(daily: DataFrame, grain: str) -> DataFrame:
    """Rows of one grain, without the columns that grain leaves NULL."""
    keys = GRAIN_KEYS[grain]
    return (daily.where(F.col("grain") == grain)
            .select(*keys, "yearid", "calendardate", "enrolled", "present", "absent"))


def attendance_calendar(daily: DataFrame, terms: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily rows of one grain with fractions, goal flags, Sunday weeks and quarter.

    ``school_week`` counts weeks from the Sunday of the group's first date in
    the year (a window over the group's daily rows, not a self-join).  The
    quarter is the Q1-Q4 term of the same year whose closed date range holds
    the date.
    """
    keys = keys or ["schoolid"]
    quarters = terms.where(F.col("abbreviation").isin(QUARTERS))
    d = daily.select(*keys, "yearid", "calendardate", "enrolled", "present", "absent")
    first_sunday = cal.sunday_floor(F.min("calendardate").over(Window.partitionBy(*keys, "yearid")))
    pct_present = F.try_divide(F.col("present"), F.col("enrolled"))
    out = (d.withColumn("_first_sunday", first_sunday)
           .withColumn("pct_present", pct_present)
           .withColumn("pct_absent", F.try_divide(F.col("absent"), F.col("enrolled")))
           .withColumn("ge95", F.col("pct_present") >= 0.95)
           .withColumn("ge96", F.col("pct_present") >= 0.96)
           .withColumn("ge97", F.col("pct_present") >= 0.97)
           .withColumn("week_of_year", cal.week_of_year("calendardate"))
           .withColumn("school_week", (F.datediff(cal.sunday_floor("calendardate"),
                                                  F.col("_first_sunday")) / 7 + 1).cast("int"))
           .withColumn("monday", cal.week_monday("calendardate"))
           .withColumn("week_label", cal.week_label("monday")))
    out = assign_period(out, "calendardate", quarters, "abbreviation", keys=["yearid"], out="quarter")
    return out.select(*keys, "yearid", "calendardate", "enrolled", "present", "absent",
                      "pct_present", "pct_absent", "ge95", "ge96", "ge97", "week_of_year",
                      "school_week", "monday", "week_label", "quarter")


def _ada(present: Column, enrolled: Column) -> Column:
    return F.try_divide(present * 100.0, enrolled)


def weekly_ada(calendar: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per group and Sunday-to-Saturday week: the week's, quarter-to-date and year-to-date ADA.

    A week is dated by its last school date; its quarter is that date's
    quarter, and quarter-to-date sums the quarter's dates up to it.  One
    aggregation gives a row per group, quarter and week (two rows for a week
    that spans quarters); the week's totals, the running sums and the choice
    of the week's last row are windows over those few rows per group.
    """
    keys = keys or ["schoolid"]
    part = keys + ["yearid"]
    qweeks = (calendar.groupBy(*part, "quarter", "monday")
              .agg(F.max("calendardate").alias("week_end"), F.sum("present").alias("_qp"),
                   F.sum("enrolled").alias("_qe")))
    week = Window.partitionBy(*part, "monday")
    order = ["monday", "week_end"]
    out = (qweeks
           .withColumn("_wp", F.sum("_qp").over(week)).withColumn("_we", F.sum("_qe").over(week))
           .withColumn("_last", F.max("week_end").over(week))
           .withColumn("ytd_present", F.sum("_qp").over(running(part, order)))
           .withColumn("ytd_enrolled", F.sum("_qe").over(running(part, order)))
           .withColumn("_qtd_p", F.sum("_qp").over(running(part + ["quarter"], order)))
           .withColumn("_qtd_e", F.sum("_qe").over(running(part + ["quarter"], order))))
    return (out.where(F.col("week_end") == F.col("_last"))
            .select(*part, "monday", "week_end", "quarter",
                    _ada(F.col("_wp"), F.col("_we")).alias("week_ada"),
                    _ada(F.col("_qtd_p"), F.col("_qtd_e")).alias("qtd_ada"),
                    _ada(F.col("ytd_present"), F.col("ytd_enrolled")).alias("ytd_ada"),
                    "ytd_present", "ytd_enrolled"))


LEVEL_KEYS = ["grain", "schoolid", "grade_level", "home_room"]


def weekly_ada_by_level(daily: DataFrame, terms: DataFrame) -> DataFrame:
    """Weekly, quarter-to-date and year-to-date ADA per grade and per home room.

    ``daily`` has ``daily_attendance``'s rows; a missing home room is a group
    of its own, told from the grade's total by ``grain``.
    """
    levels = daily.where(F.col("grain").isin("grade", "home_room"))
    weeks = weekly_ada(attendance_calendar(levels, terms, LEVEL_KEYS), LEVEL_KEYS)
    return weeks.select("grain", "schoolid", "yearid", "grade_level", "home_room", "monday", "week_end", "quarter",
                        "week_ada", "qtd_ada", "ytd_ada", "ytd_present", "ytd_enrolled")


def enrollment_spells(membership: DataFrame) -> DataFrame:
    """Each student's unbroken stays at a school and grade, with first and last day and the school days between.

    A stay ends with a school day on which the student was no member; days on
    which the school had none (weekends, holidays, summers) do not end it.
    School days are numbered per school, so a stay is a run of numbers.
    """
    rows = membership.select("studentid", "schoolid", "grade_level", "calendardate")
    numbered = rows.select("schoolid", "calendardate").distinct().withColumn(
        "_day", F.row_number().over(Window.partitionBy("schoolid").orderBy("calendardate")))
    keys = ["studentid", "schoolid", "grade_level"]
    days = distinct_within(rows, "studentid").join(bounded_broadcast(numbered), ["schoolid", "calendardate"])
    run = F.col("_day") - F.row_number().over(Window.partitionBy(*keys).orderBy("_day"))
    return (days.withColumn("_run", run).groupBy(*keys, "_run")
            .agg(F.min("calendardate").alias("first_date"), F.max("calendardate").alias("last_date"), F.count(F.lit(1)).alias("days"))
            .drop("_run"))


def student_totals(days: DataFrame, students: DataFrame, yearid: Column | int | None = None) -> DataFrame:
    """Per current student (enroll_status 0), school and grade: days enrolled, present, absent and ADA."""
    d = days if yearid is None else days.where(F.col("yearid") == yearid)
    current = students.where(F.col("enroll_status") == 0).select(F.col("id").alias("studentid"))
    return (d.join(current, "studentid", "left_semi")
            .groupBy("studentid", "schoolid", "grade_level")
            .agg(F.max("lastfirst").alias("lastfirst"), F.sum("enrolled").alias("enrolled"),
                 F.sum("present").alias("present"), F.sum("absent").alias("absent"))
            .withColumn("ada", _ada(F.col("present"), F.col("enrolled"))))


def rank_students(totals: DataFrame) -> DataFrame:
    """Student totals with the cume rank of their ADA within school and grade.

    The ranking counts the totals per distinct ADA value and joins back to
    them; pass materialised totals when they come from a long plan.
    """
    return (cume_rank(totals, ["schoolid", "grade_level"], "ada")
            .select("studentid", "lastfirst", "schoolid", "grade_level", "enrolled", "present",
                    "absent", "ada", "cume_rank"))


def student_ada(days: DataFrame, students: DataFrame, yearid: Column | int | None = None) -> DataFrame:
    """Per current student (enroll_status 0), school and grade: day totals, ADA and its cume rank."""
    return rank_students(student_totals(days, students, yearid))


def chronic_absentees(ada: DataFrame, cutoff: float = 0.1, min_group: int = 10) -> DataFrame:
    """Students at or below ``cutoff`` cume rank, in school-grade groups of ``min_group``+ rated students."""
    sizes = (ada.where(F.col("ada").isNotNull()).groupBy("schoolid", "grade_level")
             .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_group))
    return (ada.join(sizes, ["schoolid", "grade_level"], "left_semi")
            .where(F.col("cume_rank") <= cutoff).select(*ada.columns))


def attendance_goal_gap(daily_school: DataFrame, goal: float = 0.98) -> DataFrame:
    """Per school day: goal student-days (half-even rounded) and the gap of present to it."""
    goal_days = F.bround(F.col("enrolled") * goal, 0)
    return daily_school.select(
        "schoolid", "calendardate", "enrolled", "present", goal_days.alias("goal_days"), (F.col("present") - goal_days).alias("gap"))


def trend_range(days: DataFrame, as_of=None, start=None, end=None) -> tuple[Column, Column]:
    """First and last date of the recent trend over the school dates (``calendardate``) in ``days``.

    ``as_of`` defaults to the latest school date.  The default start is the
    later of the first school date of as_of's academic year and the Monday of
    as_of's week minus 42 days; the default end is as_of.
    """
    as_of_c = (days.select(F.max("calendardate")).scalar() if as_of is None
               else cal.lit_date(as_of))
    if start is None:
        first_day = (days.where(cal.year_id("calendardate") == cal.year_id(as_of_c))
                     .select(F.min("calendardate")).scalar())
        start_c = F.greatest(first_day, F.date_sub(cal.week_monday(as_of_c), 42))
    else:
        start_c = cal.lit_date(start)
    return start_c, as_of_c if end is None else cal.lit_date(end)


def attendance_trend(calendar: DataFrame, weekly: DataFrame, as_of=None, goal: float = 0.97,
                     start=None, end=None, keys: list[str] | None = None) -> DataFrame:
    """Recent school days in long form (enrolled, present, goal) with weekly goal flags.

    ``keys`` is the reporting grain (school by default, or school and
    grade); ``trend_range`` gives the default dates.  The calendar must hold
    every week of the range whole.
    """
    keys = keys or ["schoolid"]
    start_c, end_c = trend_range(calendar, as_of, start, end)
    week_days = calendar.groupBy(*keys, "monday").agg(F.count(F.lit(1)).alias("_days"))
    flags = (weekly.select(*keys, "monday", (F.col("week_ada") >= 100.0 * goal).alias("week_meets_goal"))
             .join(week_days, [*keys, "monday"], "right")
             .select(*keys, "monday", "week_meets_goal", (F.col("_days") == 1).alias("one_day_week")))
    rows = calendar.where(F.col("calendardate").between(start_c, end_c))
    measures = F.array(
        F.struct(F.lit("enrolled").alias("measure"), F.col("enrolled").alias("value")),
        F.struct(F.lit("present").alias("measure"), F.col("present").alias("value")),
        F.struct(F.lit("goal").alias("measure"), F.bround(F.col("enrolled") * goal, 0).alias("value")))
    return (rows.join(flags, [*keys, "monday"], "left")
            .select(*keys, "calendardate", F.inline(measures), "week_meets_goal", "one_day_week"))


def ada_distribution(ada: DataFrame) -> DataFrame:
    """Two-point ADA bins per school and grade; bins from 96 up are at goal."""
    bin_lo = (F.floor(F.col("ada") / 2) * 2).cast("double")
    return (ada.where(F.col("ada").isNotNull())
            .groupBy("schoolid", "grade_level", bin_lo.alias("bin_lo"))
            .agg(F.count(F.lit(1)).alias("students"))
            .withColumn("at_goal", F.col("bin_lo") >= 96))


def students_in_ada_range(ada: DataFrame, lo: float, hi: float) -> DataFrame:
    """Students whose ADA lies in the closed range, best first (a drill-down of the histogram)."""
    return (ada.where(F.col("ada").between(lo, hi))
            .orderBy(F.desc_nulls_last("ada"), F.asc("lastfirst"), F.asc("studentid")))


def quarterly_ada_wide(calendar: DataFrame) -> DataFrame:
    """Per school and year, each quarter's ADA as its own column (conditional sums, one pass)."""
    aggs = []
    for q in QUARTERS:
        hit = F.col("quarter") == q
        aggs += [F.sum(F.when(hit, F.col("present"))).alias(f"_p{q}"),
                 F.sum(F.when(hit, F.col("enrolled"))).alias(f"_e{q}")]
    out = calendar.groupBy("schoolid", "yearid").agg(*aggs)
    return out.select("schoolid", "yearid", *[
        _ada(F.col(f"_p{q}"), F.col(f"_e{q}")).alias(q.lower()) for q in QUARTERS])


def enrollment_counts(membership: DataFrame) -> DataFrame:
    """Distinct students, member days and school days per school, year and grade.

    Gathered dates are summed per student and per 64 days; each group then
    counts its students from the former and its school days from the latter.
    """
    keys = ["schoolid", "yearid", "grade_level"]
    gathered = gather_dates(membership, "calendardate")
    dates = F.coalesce(F.bit_count("_days"), F.lit(1))  # a row without a date is a member day too
    parts = (gathered.withColumn("_member_days", F.col("studentmembership") * dates)
             .groupingSets([[*keys, "studentid"], [*keys, "_block"]], *keys, "studentid", "_block")
             .agg(F.sum("_member_days").alias("_member_days"), F.bit_or("_days").alias("_days"),
                  F.grouping("studentid").alias("_of_dates")))
    of_dates = F.col("_of_dates") == 1
    return (parts.groupBy(*keys)
            .agg(F.count(F.when(~of_dates, F.col("studentid"))).alias("students"),
                 F.sum(F.when(of_dates, F.col("_member_days"))).alias("member_days"),
                 F.coalesce(F.sum(F.when(of_dates, F.bit_count("_days"))), F.lit(0)).cast("long").alias("school_days")))


def mark_landing_delay(marks: DataFrame) -> DataFrame:
    """Per school and month of the mark: marks, marks landed late, the longest delay, late share."""
    delay = F.datediff(F.to_date("transaction_ts"), F.col("att_date"))
    return (marks.withColumn("_delay", delay)
            .groupBy("schoolid", cal.month_start("att_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("marks"), F.count_if(F.col("_delay") > 0).alias("late_marks"),
                 F.max("_delay").alias("max_delay"))
            .withColumn("share_late", F.col("late_marks") / F.col("marks")))


def marks_outside_membership(marks: DataFrame, membership: DataFrame) -> DataFrame:
    """Marks whose student has no membership row on the mark's date (data-quality review)."""
    # Daily rows compress so well that their table looks small enough to broadcast; in memory it is not.
    m = gather_dates(membership.select("studentid", "calendardate"), "calendardate").hint("merge")
    member = (marks.studentid == m.studentid) & (day_block(marks.att_date) == m["_block"]) & has_day(m["_days"], marks.att_date)
    return (marks.join(m, member, "left_anti")
            .select("id", "studentid", "schoolid", "att_date", "attendance_codeid", "yearid"))


def school_week_calendar(membership: DataFrame, start_month: int = 8) -> DataFrame:
    """Calendar attributes for every distinct membership date."""
    d = membership.select("calendardate").distinct()
    fy = cal.academic_first_year("calendardate", start_month)
    return d.select(
        "calendardate", cal.sunday_floor("calendardate").alias("sunday"),
        cal.week_monday("calendardate").alias("monday"), cal.week_friday("calendardate").alias("friday"),
        cal.week_of_year("calendardate").alias("week_of_year"),
        cal.month_start("calendardate").alias("month_start"),
        cal.weekday("calendardate").alias("weekday"), fy.alias("first_year"),
        cal.short_year_label(fy).alias("label_short"), cal.long_year_label(fy).alias("label_long"),
        cal.year_id("calendardate", start_month).alias("year_id"),
        cal.term_id("calendardate", start_month).alias("term_id"))


def graduation_classes(students: DataFrame, as_of) -> DataFrame:
    """Expected high-school class of each current student (kindergarten is grade 0)."""
    return (students.where(F.col("enroll_status") == 0)
            .select("id", "grade_level", cal.graduation_class("grade_level", as_of).alias("class")))


def average_daily_membership(membership: DataFrame, schools: DataFrame) -> DataFrame:
    """Mean daily distinct-student count per school and year, rounded half to even."""
    members = (membership.join(bounded_broadcast(schools.select("schoolid")), "schoolid", "left_semi")
               .select("schoolid", "yearid", "studentid", "calendardate"))
    daily = (spread_dates(gather_dates(members, "calendardate"), "calendardate")
             .groupBy("schoolid", "yearid", "calendardate").agg(F.count("studentid").alias("_n")))
    return (daily.groupBy("schoolid", "yearid")
            .agg(F.bround(F.avg("_n"), 0).cast("bigint").alias("adm")))
