"""Alumni outreach jobs over landed counselor notes and alumni records.

Dates default to the data: ``as_of`` is the latest note date and ``start``
the first day (1 August) of as_of's school year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.operators import models
from campusflow.plans import alumni as plan
from campusflow.session import materialize
from campusflow.sources.tables import TableSource


def _notes(t: TableSource, since=None, until=None) -> DataFrame:
    """Notes of a range of dates; copies of a note share its date, so the range may limit the scan."""
    notes = t.table("contact_note")
    if since is not None:
        notes = notes.where(F.col("date_c") >= cal.lit_date(since))
    return notes if until is None else notes.where(F.col("date_c") <= cal.lit_date(until))


def _facts(t: TableSource, since=None, until=None) -> DataFrame:
    return plan.noted_contacts(_notes(t, since, until), t.table("contact"))


def _latest_note_date(t: TableSource):
    return t.table("contact_note", ["date_c"]).select(F.max("date_c")).first()[0]


def _dates(t: TableSource, as_of, start=None):
    as_of, start = (dt.date.fromisoformat(d) if isinstance(d, str) else d for d in (as_of or _latest_note_date(t), start))
    if start is None:
        start = as_of.replace(year=as_of.year - (as_of.month < 8), month=8, day=1)
    return as_of, start


def contact_facts(spark: SparkSession, root: str) -> DataFrame:
    """Notes per class, alumnus, normalised status and counselor."""
    t = TableSource(spark, root)
    return plan.contact_facts(t.table("contact_note"), t.table("contact"))


def contact_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily successful, outreach and all-status contacts."""
    return plan.contact_series(_facts(TableSource(spark, root)))


def cumulative_reach(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """First successful contact per person and calendar year, counted by day and cumulated."""
    t = TableSource(spark, root)
    as_of, _ = _dates(t, as_of)
    return plan.cumulative_reach(_facts(t), as_of)


def contact_kpis(spark: SparkSession, root: str, as_of=None, start=None,
                 classes: list[int] | None = None) -> DataFrame:
    """Distinct alumni reached per counselor this week, in 30 days and since start, against goals."""
    t = TableSource(spark, root)
    as_of, start = _dates(t, as_of, start)
    return plan.contact_kpis(_facts(t, min(start, as_of - dt.timedelta(days=30)), as_of), as_of, start, classes)


def first_touch(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Each alumnus' first contact since start, and their first success after a first outreach."""
    t = TableSource(spark, root)
    _, start = _dates(t, None, start)
    return plan.first_touch(_facts(t, start), start)


def contact_totals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Successful and outreach notes and people per counselor and class in a closed date range."""
    t = TableSource(spark, root)
    end, start = _dates(t, end, start)
    return plan.contact_totals(_facts(t, start, end), start, end)


def contact_totals_by_level(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Successful and outreach notes and people per counselor alone and per class alone."""
    t = TableSource(spark, root)
    end, start = _dates(t, end, start)
    return plan.contact_totals_by_level(_facts(t, start, end), start, end)


def contact_volume_by_class(spark: SparkSession, root: str, as_of=None, statuses: list[str] | None = None, days: int = 90) -> DataFrame:
    """Daily notes of the last 90 days per class, and per class and counselor against the daily goal."""
    t = TableSource(spark, root)
    as_of, _ = _dates(t, as_of)
    return plan.contact_volume_by_class(_facts(t, as_of - dt.timedelta(days=days), as_of), as_of, statuses, days)


def contact_volume(spark: SparkSession, root: str, as_of=None, statuses: list[str] | None = None,
                   days: int = 90) -> DataFrame:
    """Daily notes per counselor over the last 90 days, flagged against the daily goal."""
    t = TableSource(spark, root)
    as_of, _ = _dates(t, as_of)
    return plan.contact_volume(_notes(t, as_of - dt.timedelta(days=days), as_of), as_of, statuses, days)


def quadratic_projection(spark: SparkSession, root: str, fit_from=None, fit_to=None,
                         dates: list | None = None, goal_days: int = 97) -> DataFrame:
    """Quadratic fit of cumulative reach per calendar year, projected over goal dates.

    By default the fit covers the first ``goal_days`` days of the latest
    note's calendar year and the projection runs over those same days.
    """
    t = TableSource(spark, root)
    as_of, _ = _dates(t, None)
    reach = plan.cumulative_reach(_facts(t), as_of)
    jan1 = as_of.replace(month=1, day=1)
    fit_from = fit_from or jan1
    fit_to = fit_to or jan1 + dt.timedelta(days=goal_days - 1)
    if dates is None:
        targets = models.goal_line(spark, [jan1], goal_days).select("ds")
    else:
        targets = models.goal_line(spark, list(dates), 1).select("ds")
    targets = targets.select(F.year("ds").cast("int").alias("year"), "ds")
    series = reach.select("year", F.col("date_c").alias("ds"), F.col("cumulative").alias("y"))
    return models.quadratic_projection(series, ["year"], fit_from, fit_to, targets)


def first_touch_counts(spark: SparkSession, root: str, start=None, by: str = "counselor") -> DataFrame:
    """First contacts and first successes since start, counted by date, status and counselor (or class)."""
    return plan.first_touch_counts(first_touch(spark, root, start), by)


def reach_vs_goal(spark: SparkSession, root: str, goal_days: int = 97, per_day: float = 7.7) -> DataFrame:
    """Cumulative reach of the latest note's calendar year beside the linear goal and the quadratic projection.

    The goal grows ``per_day`` people a day from 1 January over ``goal_days``
    days; the projection is the quadratic fitted over those same days.
    """
    t = TableSource(spark, root)
    as_of, _ = _dates(t, None)
    jan1 = as_of.replace(month=1, day=1)
    reach = plan.cumulative_reach(_facts(t), as_of)
    goal = models.goal_line(spark, [jan1], goal_days, per_day)
    projection = quadratic_projection(spark, root, goal_days=goal_days)
    return plan.reach_against_goal(reach, goal, projection)


def _contact_daily_series(t: TableSource) -> DataFrame:
    s = plan.contact_series(_facts(t))
    return s.select("date_c", F.inline(F.array(
        F.struct(F.lit("successful").alias("series"), F.col("successful").alias("y")),
        F.struct(F.lit("outreach").alias("series"), F.col("outreach").alias("y"))))).select(
        "series", F.col("date_c").alias("ds"), "y")


def contact_forecast(spark: SparkSession, root: str, periods: int = 90) -> DataFrame:
    """90-day forecast of daily successful and outreach contacts with trend, weekly, yearly and holiday parts.

    Holidays are the school calendar's holidays by rule, for every calendar
    year the series and its horizon touch.
    """
    t = TableSource(spark, root)
    series = _contact_daily_series(t)
    span = series.agg(F.year(F.min("ds")).alias("a"), F.year(F.date_add(F.max("ds"), periods)).alias("b"))
    years = span.select(F.explode(F.sequence("a", "b")).alias("year"))
    return models.forecast(series, ["series"], models.school_holidays(years), periods=periods)


def forecast_components(spark: SparkSession, root: str, periods: int = 90) -> DataFrame:
    """Trend and holiday effects per date, weekly and yearly profiles of the contact forecast.

    The forecast (one row per series and day) feeds four branches; it is
    fitted once and checkpointed rather than refitted per branch.
    """
    return models.forecast_components(materialize(contact_forecast(spark, root, periods)), ["series"])


def outreach_forecasts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Contacts forecast six weeks ahead, a day each week, and cumulative reach 90 days ahead.

    School years start and end on holidays of their own, next to the school
    calendar's: counselors then reach alumni at unusual rates.
    """
    t = TableSource(spark, root)
    as_of, _ = _dates(t, as_of)
    series = materialize(plan.outreach_series(_facts(t), as_of))
    span = series.agg(F.year(F.min("ds")).alias("a"), F.year(F.date_add(F.max("ds"), 90)).alias("b"))
    holidays = models.school_holidays(span.where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("year")))
    year_terms = t.table("terms").where("id % 100 = 0")  # the others are quarters
    edges = year_terms.select(F.inline(F.array(
        F.struct(F.lit("school start").alias("holiday"), F.col("firstday").alias("ds")),
        F.struct(F.lit("school end").alias("holiday"), F.col("lastday").alias("ds")))))
    holidays = materialize(holidays.unionByName(edges, allowMissingColumns=True))
    weekly = models.forecast(series.where("series <> 'reach'"), ["series"], holidays, periods=6, freq_days=7)
    daily = models.forecast(series.where("series = 'reach'"), ["series"], holidays, periods=90)
    return weekly.unionByName(daily).select("series", "ds", "y", "yhat", "yhat_lower", "yhat_upper")


# Reference SQL ----------------------------------------------------------------------------------

_STATUS = """CASE lower(trim(status_c)) WHEN 'successful' THEN 'Successful' WHEN 'outreach' THEN 'Outreach'
  WHEN 'unsuccessful' THEN 'Unsuccessful' ELSE trim(status_c) END"""

FACTS_SQL = f"""
SELECT n.id AS note_id, n.contact_c, n.created_by_id, n.date_c, {_STATUS} AS status, c.hs_class
FROM (SELECT DISTINCT * FROM contact_note) n JOIN contact c ON n.contact_c = c.id
"""

_AS_OF = "(SELECT max(date_c) FROM contact_note)"
_START = f"make_date(year({_AS_OF}) - CASE WHEN month({_AS_OF}) < 8 THEN 1 ELSE 0 END, 8, 1)"

CONTACT_FACTS_SQL = f"""
SELECT hs_class, contact_c, status, created_by_id, count(*) AS notes
FROM ({FACTS_SQL}) GROUP BY hs_class, contact_c, status, created_by_id
"""

CONTACT_SERIES_SQL = f"""
SELECT date_c, count(*) FILTER (WHERE status = 'Successful') AS successful,
       count(*) FILTER (WHERE status = 'Outreach') AS outreach, count(*) AS all_statuses
FROM (SELECT DISTINCT date_c, status, contact_c, created_by_id, hs_class FROM ({FACTS_SQL})
      WHERE status IS NOT NULL)
GROUP BY date_c
"""

CUMULATIVE_REACH_SQL = f"""
WITH firsts AS (
  SELECT contact_c, year(date_c) AS year, min(date_c) AS date_c FROM ({FACTS_SQL})
  WHERE status = 'Successful'
    AND hs_class IS DISTINCT FROM year({_AS_OF}) + CASE WHEN month({_AS_OF}) >= 8 THEN 1 ELSE 0 END + 4
  GROUP BY contact_c, year(date_c)),
daily AS (SELECT date_c, year, count(*) AS reached FROM firsts GROUP BY date_c, year)
SELECT date_c, CAST(year AS INTEGER) AS year, reached,
       CAST(sum(reached) OVER (PARTITION BY year ORDER BY date_c) AS BIGINT) AS cumulative
FROM daily
"""

CONTACT_KPIS_SQL = f"""
WITH ok AS (SELECT * FROM ({FACTS_SQL}) WHERE status = 'Successful' AND date_c <= {_AS_OF}),
c AS (
  SELECT created_by_id,
    count(DISTINCT contact_c) FILTER (WHERE date_c >= {_AS_OF} - CAST(dayofweek({_AS_OF}) AS INTEGER)) AS week,
    count(DISTINCT contact_c) FILTER (WHERE date_c >= {_AS_OF} - 30) AS month,
    count(DISTINCT contact_c) FILTER (WHERE date_c >= {_START}) AS year
  FROM ok GROUP BY created_by_id)
SELECT created_by_id, week, month, year, 7.0 AS week_goal, 53.0 AS month_goal, 739.0 / 6 AS year_goal,
       week >= 7 AS week_met, month >= 53 AS month_met, year >= 739.0 / 6 AS year_met
FROM c WHERE year > 0
"""

FIRST_TOUCH_SQL = f"""
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY contact_c ORDER BY date_c, status <> 'Outreach', note_id) AS rn,
         row_number() OVER (PARTITION BY contact_c, status ORDER BY date_c, note_id) AS srn
  FROM ({FACTS_SQL}) WHERE date_c >= {_START} AND status IN ('Successful', 'Outreach')),
f AS (SELECT * FROM n WHERE rn = 1)
SELECT contact_c, 'first' AS touch, note_id, date_c, status, created_by_id, hs_class FROM f
UNION ALL
SELECT n.contact_c, 'first_success', n.note_id, n.date_c, n.status, n.created_by_id, n.hs_class
FROM n JOIN f ON n.contact_c = f.contact_c
WHERE f.status = 'Outreach' AND n.status = 'Successful' AND n.srn = 1
"""

CONTACT_TOTALS_SQL = f"""
SELECT created_by_id, hs_class,
  count(*) FILTER (WHERE status = 'Successful') AS successful_notes,
  count(*) FILTER (WHERE status = 'Outreach') AS outreach_notes,
  count(DISTINCT contact_c) FILTER (WHERE status = 'Successful') AS successful_people,
  count(DISTINCT contact_c) FILTER (WHERE status = 'Outreach') AS outreach_people
FROM ({FACTS_SQL}) WHERE date_c BETWEEN {_START} AND {_AS_OF}
GROUP BY created_by_id, hs_class
"""

CONTACT_VOLUME_SQL = f"""
SELECT created_by_id, date_c, count(*) AS notes, count(*) >= 739.0 / (69 * 6) AS met
FROM (SELECT DISTINCT * FROM contact_note)
WHERE date_c BETWEEN {_AS_OF} - 90 AND {_AS_OF} AND {_STATUS} IN ('Successful', 'Outreach')
GROUP BY created_by_id, date_c
"""

QUADRATIC_PROJECTION_SQL = f"""
WITH reach AS ({CUMULATIVE_REACH_SQL}),
b AS (SELECT make_date(year({_AS_OF}), 1, 1) AS lo, make_date(year({_AS_OF}), 1, 1) + 96 AS hi),
p0 AS (SELECT r.year, datediff('day', b.lo, r.date_c) AS x, CAST(r.cumulative AS DOUBLE) AS v
       FROM reach r, b WHERE r.date_c BETWEEN b.lo AND b.hi),
sp AS (SELECT year, (min(x) + max(x)) / 2.0 AS mid, greatest((max(x) - min(x)) / 2.0, 1.0) AS half
       FROM p0 GROUP BY year),
p AS (SELECT p0.year, (x - mid) / half AS t, v, x, mid, half FROM p0 JOIN sp USING (year)),
m AS (SELECT year, mid, half, count(*) * 1.0 AS s0, sum(t) AS s1, sum(t*t) AS s2, sum(t*t*t) AS s3,
             sum(t*t*t*t) AS s4, sum(v) AS r0, sum(t*v) AS r1, sum(t*t*v) AS r2, count(DISTINCT x) AS nd
      FROM p GROUP BY year, mid, half),
d AS (SELECT *, s0*(s2*s4 - s3*s3) - s1*(s1*s4 - s3*s2) + s2*(s1*s3 - s2*s2) AS det FROM m),
c AS (SELECT year, mid, half,
  CASE WHEN nd >= 3 AND det <> 0 THEN (r0*(s2*s4 - s3*s3) - s1*(r1*s4 - s3*r2) + s2*(r1*s3 - s2*r2)) / det END AS a,
  CASE WHEN nd >= 3 AND det <> 0 THEN (s0*(r1*s4 - s3*r2) - r0*(s1*s4 - s3*s2) + s2*(s1*r2 - r1*s2)) / det END AS bb,
  CASE WHEN nd >= 3 AND det <> 0 THEN (s0*(s2*r2 - r1*s3) - s1*(s1*r2 - r1*s2) + r0*(s1*s3 - s2*s2)) / det END AS cc
  FROM d),
g AS (SELECT CAST(b.lo + CAST(i AS INTEGER) AS DATE) AS ds FROM b, range(0, 97) r(i))
SELECT CAST(year(g.ds) AS INTEGER) AS year, g.ds,
       c.a + c.bb * ((datediff('day', b.lo, g.ds) - c.mid) / c.half)
           + c.cc * ((datediff('day', b.lo, g.ds) - c.mid) / c.half) ^ 2 AS yhat
FROM g CROSS JOIN b LEFT JOIN c ON c.year = year(g.ds)
"""

FIRST_TOUCH_COUNTS_SQL = f"""
SELECT date_c, status, created_by_id, count(*) AS people FROM ({FIRST_TOUCH_SQL})
GROUP BY date_c, status, created_by_id
"""

REACH_VS_GOAL_SQL = f"""
WITH reach AS ({CUMULATIVE_REACH_SQL}),
proj AS ({QUADRATIC_PROJECTION_SQL}),
g AS (SELECT CAST(make_date(year({_AS_OF}), 1, 1) + CAST(i AS INTEGER) AS DATE) AS ds, i * CAST(7.7 AS DOUBLE) AS goal
      FROM range(0, 97) r(i))
SELECT CAST(year(g.ds) AS INTEGER) AS year, g.ds, g.goal,
       coalesce((SELECT max(cumulative) FROM reach WHERE reach.year = year(g.ds) AND reach.date_c <= g.ds), 0)
         AS cumulative,
       proj.yhat
FROM g LEFT JOIN proj ON proj.ds = g.ds
"""

CONTACT_TOTALS_BY_LEVEL_SQL = f"""
WITH n AS (SELECT * FROM ({FACTS_SQL}) WHERE date_c BETWEEN {_START} AND {_AS_OF}),
l AS (SELECT 'counselor' AS level, created_by_id, CAST(NULL AS INTEGER) AS hs_class, status, contact_c FROM n
      UNION ALL SELECT 'class', NULL, hs_class, status, contact_c FROM n)
SELECT level, created_by_id, hs_class,
  count(*) FILTER (WHERE status = 'Successful') AS successful_notes,
  count(*) FILTER (WHERE status = 'Outreach') AS outreach_notes,
  count(DISTINCT contact_c) FILTER (WHERE status = 'Successful') AS successful_people,
  count(DISTINCT contact_c) FILTER (WHERE status = 'Outreach') AS outreach_people
FROM l GROUP BY level, created_by_id, hs_class
"""

CONTACT_VOLUME_BY_CLASS_SQL = f"""
WITH n AS (SELECT * FROM ({FACTS_SQL}) WHERE date_c BETWEEN {_AS_OF} - 90 AND {_AS_OF} AND status IN ('Successful', 'Outreach'))
SELECT 'class' AS level, hs_class, CAST(NULL AS VARCHAR) AS created_by_id, date_c, count(*) AS notes, CAST(NULL AS BOOLEAN) AS met
FROM n GROUP BY hs_class, date_c
UNION ALL
SELECT 'class_counselor', hs_class, created_by_id, date_c, count(*), count(*) >= 739.0 / (69 * 6)
FROM n GROUP BY hs_class, created_by_id, date_c
"""
