"""Alumni outreach reports over counselor notes.

A note is one counselor contact with an alumnus (``contact_c``) on a day
(``date_c``) with a status.  Landed notes may arrive twice as exact copies,
so every report first keeps one row per note id.  Statuses are normalised
once: trimmed and, when they match ``Successful``, ``Outreach`` or
``Unsuccessful`` ignoring case, written in that form.

Scale notes.  Notes grow with the data and one alumnus may hold a large
share of them, so nothing here windows over a person's notes: first and
latest rows come from ``min_by`` aggregates, which combine map-side before
the shuffle, and distinct counts run as grouped aggregates.  The alumni
table is joined with a size-checked broadcast and otherwise shuffled, with
AQE splitting a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.functions.text import canonical_label
from campusflow.operators.joins import bounded_broadcast
from campusflow.operators.windows import running

SUCCESSFUL = "Successful"
OUTREACH = "Outreach"
UNSUCCESSFUL = "Unsuccessful"
STATUSES = [SUCCESSFUL, OUTREACH, UNSUCCESSFUL]

# Outreach goals: 739 alumni to reach per year, shared by six counselors over 69 working days.
YEARLY_REACH_GOAL = 739
COUNSELORS = 6
GOAL_DAYS = 69
WEEKLY_GOAL = 7.0
DAILY_GOAL = YEARLY_REACH_GOAL / (GOAL_DAYS * COUNSELORS)


def normalize_status(c) -> Column:
    """Trimmed status in its canonical spelling; other text stays trimmed, NULL stays NULL."""
    return canonical_label(c, STATUSES)


def unique_notes(notes: DataFrame) -> DataFrame:
    """One row per note id (landed copies share the id) with the normalised ``status``."""
    return notes.dropDuplicates(["id"]).withColumn("status", normalize_status("status_c"))


def noted_contacts(notes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Unique notes inner-joined to their alumnus, with the alumnus' class."""
    people = bounded_broadcast(contacts.select(F.col("id").alias("contact_c"), "hs_class"))
    return (unique_notes(notes)
            .select(F.col("id").alias("note_id"), "contact_c", "created_by_id", "date_c", "status")
            .join(people, "contact_c", "inner"))


def contact_facts(notes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Notes per class, alumnus, status and counselor."""
    return (noted_contacts(notes, contacts)
            .groupBy("hs_class", "contact_c", "status", "created_by_id")
            .agg(F.count(F.lit(1)).alias("notes")))


def contact_series(facts: DataFrame) -> DataFrame:
    """Daily successful, outreach and all-status contact counts.

    ``facts`` are noted contacts (one row per note).  Repeated contacts of a
    person by one counselor on one day with one status count once; NULL
    statuses are dropped.
    """
    distinct = (facts.where(F.col("status").isNotNull())
                .select("date_c", "status", "contact_c", "created_by_id", "hs_class").distinct())
    return (distinct.groupBy("date_c")
            .agg(F.count_if(F.col("status") == SUCCESSFUL).alias("successful"),
                 F.count_if(F.col("status") == OUTREACH).alias("outreach"),
                 F.count(F.lit(1)).alias("all_statuses")))


def current_eighth_grade_class(as_of) -> Column:
    """High-school class of this year's 8th graders: second year of as_of's school year + 4."""
    return cal.graduation_class(F.lit(8), as_of)


def cumulative_reach(facts: DataFrame, as_of) -> DataFrame:
    """People reached successfully for the first time in each calendar year, by day.

    The current 8th-grade class is left out (NULL classes stay).  Each
    person counts once per calendar year, on their first successful day; the
    running count restarts each January.
    """
    excluded = current_eighth_grade_class(as_of)
    firsts = (facts.where((F.col("status") == SUCCESSFUL)
                          & ~F.coalesce(F.col("hs_class") == excluded, F.lit(False)))
              .groupBy("contact_c", F.year("date_c").alias("year"))
              .agg(F.min("date_c").alias("date_c")))
    daily = firsts.groupBy("date_c", "year").agg(F.count(F.lit(1)).alias("reached"))
    return (daily.withColumn("cumulative", F.sum("reached").over(running(["year"], ["date_c"])))
            .select("date_c", F.col("year").cast("int").alias("year"), "reached", "cumulative"))


def contact_kpis(facts: DataFrame, as_of, start, classes: list[int] | None = None,
                 week_goal: float = WEEKLY_GOAL,
                 month_goal: float | None = None, year_goal: float | None = None) -> DataFrame:
    """Distinct alumni reached successfully per counselor this week, in 30 days and since ``start``.

    Only counselors with a successful note since ``start`` get a row.  The
    monthly goal is the daily goal over 30 days, floored; the yearly goal is
    the network goal shared by the counselors.
    """
    as_of_c, start_c = cal.lit_date(as_of), cal.lit_date(start)
    month_goal = float(int(30 * DAILY_GOAL)) if month_goal is None else month_goal
    year_goal = YEARLY_REACH_GOAL / COUNSELORS if year_goal is None else year_goal
    ok = (facts.where((F.col("status") == SUCCESSFUL) & (F.col("date_c") <= as_of_c)))
    if classes is not None:
        ok = ok.where(F.coalesce(F.col("hs_class").isin(list(classes)), F.lit(False)))

    # Every window ends at as_of, so a person counts for a window when their latest
    # success up to as_of falls inside it: one max per counselor and person, then counts.
    latest = ok.groupBy("created_by_id", "contact_c").agg(F.max("date_c").alias("_latest"))
    last = F.col("_latest")
    counts = (latest.groupBy("created_by_id")
              .agg(F.count_if(last >= cal.sunday_floor(as_of_c)).alias("week"),
                   F.count_if(last >= F.date_sub(as_of_c, 30)).alias("month"),
                   F.count_if(last >= start_c).alias("year"))
              .where(F.col("year") > 0))
    return counts.select(
        "created_by_id", "week", "month", "year",
        F.lit(float(week_goal)).alias("week_goal"), F.lit(float(month_goal)).alias("month_goal"),
        F.lit(float(year_goal)).alias("year_goal"),
        (F.col("week") >= week_goal).alias("week_met"), (F.col("month") >= month_goal).alias("month_met"),
        (F.col("year") >= year_goal).alias("year_met"))


def first_touch(facts: DataFrame, start) -> DataFrame:
    """Each alumnus' first contact since ``start`` and, after a first outreach, their first success.

    Notes are ordered by date, then outreach before success, then note id.
    Two ``min_by`` aggregates per person find both rows in one pass.
    """
    cols = ["note_id", "date_c", "status", "created_by_id", "hs_class"]
    rec = F.struct(*cols)
    notes = facts.where((F.col("date_c") >= cal.lit_date(start))
                        & F.col("status").isin(SUCCESSFUL, OUTREACH))
    order = F.struct("date_c", (F.col("status") != OUTREACH).alias("_later"), "note_id")
    success_order = F.struct("date_c", "note_id")
    per_person = (notes.groupBy("contact_c")
                  .agg(F.min_by(rec, order).alias("first"),
                       F.min_by(F.when(F.col("status") == SUCCESSFUL, rec),
                                F.when(F.col("status") == SUCCESSFUL, success_order)).alias("success")))
    firsts = per_person.select("contact_c", F.lit("first").alias("touch"), "first.*")
    seconds = (per_person.where((F.col("first.status") == OUTREACH) & F.col("success").isNotNull())
               .select("contact_c", F.lit("first_success").alias("touch"), "success.*"))
    return firsts.unionByName(seconds).select("contact_c", "touch", *cols)


def contact_totals(facts: DataFrame, start, end) -> DataFrame:
    """Successful and outreach note and distinct-person counts per counselor and class in [start, end].

    Notes are first counted per counselor, class and person, then summed,
    so the distinct-person counts need no expanded distinct aggregation.
    """
    in_range = facts.where(F.col("date_c").between(cal.lit_date(start), cal.lit_date(end)))
    per_person = (in_range.groupBy("created_by_id", "hs_class", "contact_c")
                  .agg(F.count_if(F.col("status") == SUCCESSFUL).alias("_s"),
                       F.count_if(F.col("status") == OUTREACH).alias("_o")))
    return (per_person.groupBy("created_by_id", "hs_class")
            .agg(F.sum("_s").alias("successful_notes"), F.sum("_o").alias("outreach_notes"),
                 F.count_if(F.col("_s") > 0).alias("successful_people"),
                 F.count_if(F.col("_o") > 0).alias("outreach_people")))


def contact_totals_by_level(facts: DataFrame, start, end) -> DataFrame:
    """The same counts per counselor alone and per class alone.

    Who was reached by two counselors counts for each of them, but once in
    their class, so people are told apart anew at each level.
    """
    in_range = facts.where(F.col("date_c").between(cal.lit_date(start), cal.lit_date(end)))
    both = in_range.groupBy("created_by_id", "hs_class", "contact_c").agg(
        F.count_if(F.col("status") == SUCCESSFUL).alias("_s"), F.count_if(F.col("status") == OUTREACH).alias("_o"))
    levels = both.select("contact_c", "_s", "_o", F.inline(F.array(
        F.struct(F.lit("counselor").alias("level"), "created_by_id", F.lit(None).cast("int").alias("hs_class")),
        F.struct(F.lit("class").alias("level"), F.lit(None).cast("string").alias("created_by_id"), "hs_class"))))
    keys = ["level", "created_by_id", "hs_class"]
    per_person = levels.groupBy(*keys, "contact_c").agg(F.sum("_s").alias("_s"), F.sum("_o").alias("_o"))
    return per_person.groupBy(*keys).agg(
        F.sum("_s").alias("successful_notes"), F.sum("_o").alias("outreach_notes"),
        F.count_if(F.col("_s") > 0).alias("successful_people"), F.count_if(F.col("_o") > 0).alias("outreach_people"))


def contact_volume(notes: DataFrame, as_of, statuses: list[str] | None = None, days: int = 90,
                   daily_goal: float = DAILY_GOAL) -> DataFrame:
    """Notes per counselor and day over the last ``days`` days, flagged against the daily goal."""
    statuses = statuses or [SUCCESSFUL, OUTREACH]
    as_of_c = cal.lit_date(as_of)
    recent = (unique_notes(notes)
              .where(F.col("date_c").between(F.date_sub(as_of_c, days), as_of_c)
                     & F.col("status").isin(list(statuses))))
    return (recent.groupBy("created_by_id", "date_c").agg(F.count(F.lit(1)).alias("notes"))
            .withColumn("met", F.col("notes") >= F.lit(float(daily_goal))))


def contact_volume_by_class(facts: DataFrame, as_of, statuses: list[str] | None = None, days: int = 90,
                            daily_goal: float = DAILY_GOAL) -> DataFrame:
    """Notes per class and day, and per class, counselor and day; only counselors have a daily goal."""
    as_of_c = cal.lit_date(as_of)
    recent = facts.where(F.col("date_c").between(F.date_sub(as_of_c, days), as_of_c)
                         & F.col("status").isin(list(statuses or [SUCCESSFUL, OUTREACH])))
    keys = ["hs_class", "created_by_id", "date_c"]
    counts = recent.groupingSets([[F.col(k) for k in keys], [F.col("hs_class"), F.col("date_c")]], *keys).agg(
        F.count(F.lit(1)).alias("notes"), F.grouping("created_by_id").alias("_class"))
    return counts.select(F.when(F.col("_class") == 1, "class").otherwise("class_counselor").alias("level"), *keys, "notes",
                         F.when(F.col("_class") == 0, F.col("notes") >= F.lit(float(daily_goal))).alias("met"))


def outreach_series(facts: DataFrame, as_of) -> DataFrame:
    """Counselor contacts as daily series (``series, ds, y``) up to ``as_of``.

    ``successful``, ``outreach`` and ``all`` hold the days with such contacts,
    ``reach`` the running count of people reached in the calendar year.
    """
    known = facts.where(F.col("date_c") <= cal.lit_date(as_of))
    names = {"successful": "successful", "outreach": "outreach", "all": "all_statuses"}
    daily = contact_series(known).select(F.col("date_c").alias("ds"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("series"), F.col(v).cast("double").alias("y")) for k, v in names.items()]))).where("y > 0")
    reach = cumulative_reach(known, as_of).select(F.col("date_c").alias("ds"), F.lit("reach").alias("series"), F.col("cumulative").cast("double").alias("y"))
    return daily.unionByName(reach).select("series", "ds", "y")


def first_touch_counts(touches: DataFrame, by: str = "counselor") -> DataFrame:
    """First touches (first contacts and first successes) counted by date, status and counselor, class or both."""
    keys = {"counselor": ["created_by_id"], "class": ["hs_class"], "both": ["created_by_id", "hs_class"]}[by]
    return touches.groupBy("date_c", "status", *keys).agg(F.count(F.lit(1)).alias("people"))


def reach_against_goal(reach: DataFrame, goal: DataFrame, projection: DataFrame) -> DataFrame:
    """Per goal date: the linear goal, the cumulative reach so far that year, and the quadratic projection.

    ``reach`` has a row only on days someone new was reached, so the running
    count is carried forward to each goal date (0 before the year's first),
    by a window over the year's days.
    """
    g = goal.select(F.year("ds").cast("int").alias("year"), "ds", "goal", F.lit(None).cast("long").alias("_c"))
    r = reach.select("year", F.col("date_c").alias("ds"), F.lit(None).cast("double").alias("goal"),
                     F.col("cumulative").alias("_c"))
    both = g.withColumn("_is_goal", F.lit(True)).unionByName(r.withColumn("_is_goal", F.lit(False)))
    carried = F.coalesce(F.last("_c", ignorenulls=True).over(
        running(["year"], ["ds", F.col("_is_goal")])), F.lit(0))
    out = both.withColumn("cumulative", carried).where("_is_goal").drop("_c", "_is_goal")
    return (out.join(projection.select("year", "ds", "yhat"), ["year", "ds"], "left")
            .select("year", "ds", "goal", "cumulative", "yhat"))
