"""Recruiting: weekly registration actuals from sheet exports, spliced goals, attainment and progress.

Registrations and enrollment-intent forms follow the same logic; the column
prefix names the measure.  Sheet exports are wide: one row per school and
grade, one column per dated count (``n_reg_as_of_9/15``) or goal
(``reg_goal_9/15``).  The month and day come from the header, the year is a
parameter, and each date belongs to the school week ending on its Friday
(a Sunday belongs to the following Friday).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.operators.reshape import level_ordinal, normalize_names

GRADE_LEVELS = ["K", "5", "6", "All"]
REGION_ROW = "Region"
PLACEHOLDER = "---"
GREEN, GOLD, RED = "green", "gold", "red"
PER_STUDENT_FUNDING = 7000
BANDS = (75, 90)  # progress below 75 is red, below 90 gold, otherwise green


def _header_date(variable: Column, year: int) -> Column:
    """Month and day from a header such as ``n_reg_as_of_11/3`` (one or two digits each), in ``year``."""
    md = F.regexp_extract(variable, r"(\d{1,2})/(\d{1,2})", 0)
    return F.make_date(F.lit(year), F.split_part(md, F.lit("/"), F.lit(1)).try_cast("int"),
                       F.split_part(md, F.lit("/"), F.lit(2)).try_cast("int"))


def _tidy(wide: DataFrame, prefix: str, year: int, value: str, keep: list[str]) -> DataFrame:
    df = normalize_names(wide, "sheet")
    grade = F.when(F.col("school") == REGION_ROW, F.lit("All")).otherwise(F.col("gr").cast("string"))
    dated = [c for c in df.columns if c.startswith(prefix)]
    long = (df.withColumn("grade", grade)
            .select("school", "grade", *keep, *[F.col(f"`{c}`").cast("string").alias(c) for c in dated])
            .unpivot(["school", "grade", *keep], [F.col(f"`{c}`") for c in dated], "variable", value))
    date = _header_date(F.col("variable"), year)
    return (long.withColumn("date", date).withColumn("date_eow", cal.week_friday(date))
            .withColumn("grade_order", level_ordinal("grade", GRADE_LEVELS)).drop("variable"))


def weekly_actuals(wide: DataFrame, year: int, prefix: str = "n_reg_as") -> DataFrame:
    """Dated counts to one row per school, grade and week: the latest date of the week (ties kept)."""
    long = _tidy(wide, prefix, year, "actual", ["overall_reg_goal"]).withColumn("actual", F.col("actual").try_cast("long"))
    latest = F.rank().over(Window.partitionBy("school", "grade", "date_eow").orderBy(F.col("date").desc()))
    return (long.withColumn("_rk", latest).where("_rk = 1").drop("_rk")
            .select("school", "grade", "grade_order", F.col("overall_reg_goal").try_cast("long").alias("overall_reg_goal"),
                    "date", "date_eow", "actual"))


def splice_goals(original: DataFrame, updated: DataFrame, year: int, prefix: str = "reg_goal") -> DataFrame:
    """Original weekly goals dated before the earliest updated goal, then all updated goals.

    The cut-over is one date over the whole updated sheet (a scalar
    subquery); ``---`` placeholders in the original goals are dropped.
    """
    upd = _tidy(updated, prefix, year, "goal", [])
    cut = upd.select(F.min("date")).scalar()
    orig = _tidy(original, prefix, year, "goal", []).where((F.col("date") < cut)
                                                          & ~F.coalesce(F.col("goal") == PLACEHOLDER, F.lit(False)))
    cols = ["school", "grade", "grade_order", "date", "date_eow", F.col("goal").try_cast("long").alias("goal")]
    return orig.select(*cols).unionByName(upd.select(*cols))


def goal_attainment(goals: DataFrame, actuals: DataFrame) -> DataFrame:
    """Goals left-joined to actuals by school, grade and week; ratio banded green, gold or red.

    Green at 1 or above, gold from 0.9 up to 1, red below; NULL without an actual.
    """
    a = actuals.select("school", "grade", "date_eow", "actual", "overall_reg_goal")
    pct = F.try_divide(F.col("actual").cast("double"), F.col("goal"))
    status = (F.when(pct.isNull(), F.lit(None)).when(pct >= 1, F.lit(GREEN))
              .when(pct >= 0.9, F.lit(GOLD)).otherwise(F.lit(RED)))
    return (goals.join(a, ["school", "grade", "date_eow"], "left")
            .withColumn("pct_of_goal", pct).withColumn("status", status))


def recruiting_progress(attainment: DataFrame) -> DataFrame:
    """Per school: ``round(100 x sum actual / sum overall goal)`` over each grade's latest week with a status."""
    latest = F.rank().over(Window.partitionBy("school", "grade").orderBy(F.col("date_eow").desc()))
    rows = attainment.where(F.col("status").isNotNull()).withColumn("_rk", latest).where("_rk = 1")
    pct = F.bround(F.try_divide(100.0 * F.sum("actual"), F.sum("overall_reg_goal")), 0)
    out = rows.groupBy("school").agg(F.sum("actual").alias("actual"), F.sum("overall_reg_goal").alias("goal"),
                                     pct.alias("pct"))
    band = (F.when(F.col("pct").isNull(), F.lit(None)).when(F.col("pct") < BANDS[0], F.lit(RED))
            .when(F.col("pct") < BANDS[1], F.lit(GOLD)).otherwise(F.lit(GREEN)))
    return out.withColumn("band", band)


def budget_impact(attainment: DataFrame, per_student: float = PER_STUDENT_FUNDING) -> DataFrame:
    """Percent of the weekly and of the overall goal, and the funding gap of missing registrations."""
    return attainment.select(
        "school", "grade", "date_eow", "goal", "actual", "overall_reg_goal",
        F.bround(100 * F.col("pct_of_goal"), 1).alias("pct_weekly_goal"),
        F.bround(F.try_divide(100.0 * F.col("actual"), F.col("overall_reg_goal")), 1).alias("pct_overall_goal"),
        (F.lit(float(per_student)) * (F.col("actual") - F.col("overall_reg_goal"))).alias("funding_gap"))
