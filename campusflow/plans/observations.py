"""Teacher observations: staff export normalisation, roles, observation facts, activity and targets.

Inputs, as DataFrames:

- ``users_wide``: the staff export, one row per user with ``id`` and profile
  columns plus dotted columns ``group_access.<group>`` and
  ``roles.<group>.<school year>``;
- ``users``: ``id, fname, lname, full_name``; ``roles``: ``user_id, group_id, school_year, value``;
  ``groups``: ``id, name`` (schools, plus one network-wide group);
- ``forms``: ``id, date`` (timestamp), ``type, group_ids, author_ids, topic_ids``.

Forms grow with the data; users, roles and groups are dimensions joined with
size-checked broadcasts.  Counts at several grains come from one grouping-sets
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.functions.text import recode
from campusflow.operators.joins import bounded_broadcast

OBSERVATION_TYPES = ["informal_obs", "classroom_walk", "other"]
ADMIN_ROLES = ["2", "3"]
TEACHER_ROLE = "0"
TARGET_PER_PERIOD = 2


def normalize_users(users_wide: DataFrame) -> dict[str, DataFrame]:
    """Split the wide staff export into ``users``, ``group_access`` and ``roles``.

    Keys come from the dotted column names; NULL cells are dropped; ids are
    cast leniently to integers.
    """
    access_cols = [c for c in users_wide.columns if c.startswith("group_access.")]
    role_cols = [c for c in users_wide.columns if c.startswith("roles.")]
    plain = [c for c in users_wide.columns if c not in access_cols + role_cols]
    users = users_wide.select(*[F.col(f"`{c}`") for c in plain]).withColumn("id", F.col("id").try_cast("long"))

    def long(cols: list[str]) -> DataFrame:
        if not cols:
            return users_wide.sparkSession.createDataFrame([], "user_id long, variable string, value string")
        return (users_wide.select(F.col("id").alias("user_id"),
                                  *[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
                .unpivot(["user_id"], [F.col(f"`{c}`") for c in cols], "variable", "value")
                .where(F.col("value").isNotNull())
                .withColumn("user_id", F.col("user_id").try_cast("long")))

    access = long(access_cols).select("user_id", F.split_part("variable", F.lit("."), F.lit(2))
                                      .try_cast("long").alias("group_id"), "value")
    roles = long(role_cols).select(
        "user_id", F.split_part("variable", F.lit("."), F.lit(2)).try_cast("long").alias("group_id"),
        F.split_part("variable", F.lit("."), F.lit(3)).try_cast("int").alias("school_year"), "value")
    return {"users": users, "group_access": access, "roles": roles}


def staff_roles(users: DataFrame, roles: DataFrame, year: int, network_group_id) -> dict[str, DataFrame]:
    """Administrators (role 2 or 3 that year in any group but the network-wide one) and teachers (all others)."""
    admins = (roles.where(F.col("value").isin(ADMIN_ROLES) & (F.col("school_year") == year)
                          & ~F.coalesce(F.col("group_id") == F.lit(network_group_id), F.lit(False)))
              .join(users.select(F.col("id").alias("user_id")), "user_id", "inner")
              .select("user_id", "group_id").distinct())
    teachers = (users.select(F.col("id").alias("user_id"))
                .join(admins.select("user_id"), "user_id", "left_anti").distinct())
    return {"admins": admins, "teachers": teachers}


def observation_facts(forms: DataFrame, users: DataFrame, groups: DataFrame, first_day,
                      network_group_id, types: list[str] | None = None,
                      abbreviations: dict[str, str] | None = None) -> DataFrame:
    """Observation forms since ``first_day`` with school, observer and observed teacher.

    Forms of the network-wide group or of an unknown school drop out.  The
    month carries an ordinal in school-year order (by first date), and the
    school a short name from ``abbreviations`` (the name itself when absent).
    """
    types = types or OBSERVATION_TYPES
    schools = bounded_broadcast(groups.where(F.col("id") != F.lit(network_group_id))
                                .select(F.col("id").alias("group_ids"), F.col("name").alias("school")))
    people = bounded_broadcast(users.select("id", "full_name", "fname", "lname"))
    authors = people.select(F.col("id").alias("author_ids"), F.col("full_name").alias("auth_name"),
                            F.col("fname").alias("auth_first"), F.col("lname").alias("auth_last"))
    topics = people.select(F.col("id").alias("topic_ids"), F.col("full_name").alias("topic_name"),
                           F.col("fname").alias("topic_first"), F.col("lname").alias("topic_last"))
    f = (forms.where((F.col("date") >= cal.lit_date(first_day).cast("timestamp_ntz"))
                     & F.coalesce(F.col("type").isin(types), F.lit(False)))
         .join(schools, "group_ids", "inner").join(authors, "author_ids", "left").join(topics, "topic_ids", "left"))
    abbrev = recode("school", abbreviations) if abbreviations else F.lit(None).cast("string")
    f = (f.withColumn("school_abbrev", F.coalesce(abbrev, F.col("school")))
         .withColumn("month_start", F.trunc(F.to_date("date"), "month"))
         .withColumn("month", F.date_format("date", "MMM")))
    months = f.select("month_start").distinct().withColumn("month_order", F.dense_rank().over(Window.orderBy("month_start")))
    # At most twelve rows per school year of forms: bounded by the calendar.
    return f.join(F.broadcast(months), "month_start", "left")


def observer_activity(facts: DataFrame, admins: DataFrame | None = None) -> dict[str, DataFrame]:
    """Forms per observer and timestamp, and per month both forms and distinct timestamps.

    With ``admins`` only administrators' forms are kept.
    """
    f = facts if admins is None else facts.join(
        admins.select(F.col("user_id").alias("author_ids")).distinct(), "author_ids", "left_semi")
    keys = ["school_abbrev", "author_ids", "auth_name", "auth_last", "auth_first"]
    daily = f.groupBy(*keys, "month_order", "month", "date").agg(F.count(F.lit(1)).alias("forms"))
    monthly = (f.groupBy(*keys, "month_order", "month")
               .agg(F.count(F.lit(1)).alias("forms"), F.count_distinct("date").alias("timestamps")))
    return {"daily": daily, "monthly": monthly}


def teacher_observation_counts(facts: DataFrame) -> DataFrame:
    """Forms per school and observed teacher by timestamp, by month and for the year, in one pass."""
    keys = ["school_abbrev", "topic_ids", "topic_name", "topic_last", "topic_first"]
    sets = [keys + ["month_order", "month", "date"], keys + ["month_order", "month"], keys]
    out = (facts.groupingSets(sets, *keys, "month_order", "month", "date")
           .agg(F.count(F.lit(1)).alias("n"), (F.grouping("date") + F.grouping("month_order")).alias("_g")))
    level = F.when(F.col("_g") == 0, "timestamp").when(F.col("_g") == 1, "month").otherwise("year")
    return out.select(level.alias("level"), *keys, "month_order", "month", "date", "n")


def recent_observation_coverage(facts: DataFrame, roles: DataFrame, users: DataFrame, groups: DataFrame,
                                teachers: DataFrame, as_of, year: int, network_group_id,
                                target: int = TARGET_PER_PERIOD) -> DataFrame:
    """Per teacher and school: observations from 14 days before the latest Sunday to that Sunday.

    Everyone holding role 0 at a school that year (excluding the network
    group) gets a row; no observations give 0.  Dates are compared as days.
    """
    end = cal.sunday_floor(cal.lit_date(as_of))
    start = F.date_sub(end, 14)
    staff = (roles.where((F.col("value") == TEACHER_ROLE) & (F.col("school_year") == year)
                         & ~F.coalesce(F.col("group_id") == F.lit(network_group_id), F.lit(False)))
             .select("user_id", "group_id").distinct()
             .join(teachers.select("user_id").distinct(), "user_id", "inner")
             .join(users.select(F.col("id").alias("user_id"), "full_name", F.col("lname").alias("last_name")),
                   "user_id", "inner")
             .join(groups.select(F.col("id").alias("group_id"), F.col("name").alias("school_name")), "group_id"))
    recent = (facts.where(F.to_date("date").between(start, end))
              .groupBy(F.col("topic_ids").alias("user_id")).agg(F.count(F.lit(1)).alias("n")))
    return (staff.join(recent, "user_id", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
            .withColumn("target_met", F.col("n") >= target)
            .select("user_id", "full_name", "last_name", "group_id", "school_name", "n", "target_met"))


def observation_targets(facts: DataFrame, admins: DataFrame, per_month: int = TARGET_PER_PERIOD) -> DataFrame:
    """Whether each named non-admin reached ``per_month`` observations per month with any network activity.

    The number of months is a scalar subquery over the facts, planned with
    the query rather than collected.
    """
    months = facts.select(F.count_distinct("month_start")).scalar()
    ytd = (facts.where(F.col("topic_name").isNotNull())
           .join(admins.select(F.col("user_id").alias("topic_ids")).distinct(), "topic_ids", "left_anti")
           .groupBy("school_abbrev", "topic_ids", "topic_name").agg(F.count(F.lit(1)).alias("n")))
    return (ytd.withColumn("target", months * per_month)
            .withColumn("target_met", F.col("n") >= F.col("target")))
