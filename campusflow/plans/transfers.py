"""Transfers: census cohorts and students who leave within the following year.

A census is a yearly count date (1 October by default, moved off weekends).
A student transfers when they leave with an exit code other than ``GR``
(graduated) before the census date plus one year.

Scale notes.  The census dates are a tiny, size-checked broadcast side, so
picking the census-day membership rows is a map-side filter over membership.
Every later step runs on the cohort (students per census) or on daily and
monthly counts, and the month grid is generated per (census, school, code)
from equi-joins, never from a cross product of fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.functions import text
from campusflow.operators.joins import bounded_broadcast
from campusflow.operators.windows import running

GRADUATED = "GR"


def default_census_dates(membership: DataFrame, month: int = 10, day: int = 1) -> DataFrame:
    """1 October of year 1990 + yearid for every year in membership, rolled to a weekday."""
    years = membership.select("yearid").distinct()
    return years.select(cal.roll_to_weekday(
        F.make_date(F.col("yearid") + 1990, F.lit(month), F.lit(day))).alias("census_date"))


def census_cohort(membership: DataFrame, students: DataFrame, census_dates: DataFrame) -> DataFrame:
    """Students with membership on each census date, their exit and whether they transferred."""
    dates = bounded_broadcast(census_dates.select("census_date").distinct())
    cohort = (membership.join(dates, membership.calendardate == dates.census_date, "inner")
              .select("census_date", "studentid", "schoolid", "grade_level").distinct())
    exits = students.select(F.col("id").alias("studentid"), "exitcode",
                            F.to_date("exitdate").alias("_exit"))
    in_window = F.col("_exit") < cal.add_years("census_date", 1)
    transferred = (F.col("exitcode").isNotNull() & (F.col("exitcode") != GRADUATED)
                   & F.coalesce(in_window, F.lit(False)))
    return (cohort.join(exits, "studentid", "left")
            .select("census_date", "studentid", "schoolid", "grade_level", "exitcode",
                    F.when(in_window, F.col("_exit")).alias("exit_in_window"),
                    transferred.alias("transferred")))


def transfers_daily(cohort: DataFrame, by_reason: bool = False) -> DataFrame:
    """Transfers per census, school and exit date (and code), with a running count.

    Without reasons every cohort row is grouped, so days with zero transfers
    and the NULL (no exit) group appear; with reasons only transfers count.
    """
    if by_reason:
        keys = ["census_date", "schoolid", "exitcode"]
        base = cohort.where("transferred")
        agg = F.count(F.lit(1))
    else:
        keys = ["census_date", "schoolid"]
        base = cohort.withColumn("exitcode", F.lit(None).cast("string"))
        agg = F.count_if(F.col("transferred"))
    daily = (base.groupBy(*keys, F.col("exit_in_window").alias("exit_date"))
             .agg(agg.alias("transfers")))
    if not by_reason:
        daily = daily.withColumn("exitcode", F.lit(None).cast("string"))
    return (daily.withColumn("running", F.sum("transfers").over(
        running(keys, [F.asc_nulls_last("exit_date")])))
        .select("census_date", "schoolid", "exitcode", "exit_date", "transfers", "running"))


#: What the student system's exit codes stand for.
EXIT_REASONS = {
    "1": "Dropped Out", "2": "Moved", "3": "Transport", "4": "Expelled", "5": "Behavior/Discipline", "6": "Academics",
    "7": "Avoid Retention", "8": "Special Needs", "9": "Other", "10": "Don't Know", "11": "Xfer Other Network School"}


def transfer_reasons(cohort: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Transfers per census, school and exit code with the code's label and its share of the school's transfers.

    Codes without a label keep their row, with a NULL reason.
    """
    counts = cohort.where("transferred").groupBy("census_date", "schoolid", "exitcode").agg(F.count(F.lit(1)).alias("transfers"))
    total = F.sum("transfers").over(Window.partitionBy("census_date", "schoolid"))
    return counts.select("census_date", "schoolid", "exitcode", text.recode("exitcode", labels or EXIT_REASONS).alias("reason"),
                         "transfers", (F.col("transfers") / total).alias("share"))


def transfers_monthly(daily: DataFrame) -> DataFrame:
    """Per census, school and month of exit: last exit date, transfers and running total."""
    return (daily.where(F.col("exit_date").isNotNull())
            .groupBy("census_date", "schoolid", cal.month_start("exit_date").alias("month_start"))
            .agg(F.max("exit_date").alias("last_exit"), F.sum("transfers").alias("transfers"),
                 F.max("running").alias("running")))


def transfers_dense(daily_by_reason: DataFrame, cohort: DataFrame, as_of=None) -> DataFrame:
    """Complete October-to-September month grid per census, school and exit code.

    The grid holds every school of the census cohort and every exit code seen
    among that census's transfers.  Running counts carry forward from the
    latest earlier month, transfers before October included (month 0 of the
    grid, which is not returned); months starting after ``as_of`` are masked.
    """
    schools = cohort.select("census_date", "schoolid").distinct()
    codes = daily_by_reason.select("census_date", "exitcode").distinct()
    october = F.make_date(F.year("census_date"), F.lit(10), F.lit(1))
    grid = (schools.join(codes, "census_date", "inner")
            .select("census_date", "schoolid", "exitcode",
                    F.posexplode(F.sequence(F.add_months(october, -1), F.add_months(october, 11),
                                            F.expr("INTERVAL 1 MONTH"))).alias("month_no", "month_start")))
    monthly = (daily_by_reason
               .withColumn("month_no", F.greatest(
                   F.lit(0), F.months_between(cal.month_start("exit_date"), october) + 1).cast("int"))
               .groupBy("census_date", "schoolid", "exitcode", "month_no")
               .agg(F.sum("transfers").alias("transfers"), F.max("running").alias("_run")))
    keys = ["census_date", "schoolid", "exitcode"]
    out = (grid.join(monthly, keys + ["month_no"], "left")
           .withColumn("running", F.last("_run", ignorenulls=True).over(running(keys, ["month_no"])))
           .where("month_no > 0"))
    if as_of is not None:
        future = F.col("month_start") > cal.lit_date(as_of)
        out = (out.withColumn("transfers", F.when(~future, F.col("transfers")))
               .withColumn("running", F.when(~future, F.col("running"))))
    return out.select("census_date", "schoolid", "exitcode", "month_no", "month_start",
                      "transfers", "running")


def transfer_goals(cohort: DataFrame, rate: float = 0.1) -> DataFrame:
    """Yearly transfer ceiling (half-even rounded share of the census count) and a twelfth of it."""
    return (cohort.groupBy("census_date", "schoolid")
            .agg(F.count_distinct("studentid").alias("census_count"))
            .withColumn("ceiling", F.bround(F.col("census_count") * rate, 0).cast("bigint"))
            .withColumn("monthly", F.col("ceiling") / 12.0))


def transfer_seasonality(dense: DataFrame) -> DataFrame:
    """Transfers per school, exit code and month of the school year, over all census years."""
    return (dense.groupBy("schoolid", "exitcode", "month_no")
            .agg(F.coalesce(F.sum("transfers"), F.lit(0)).cast("bigint").alias("transfers")))
