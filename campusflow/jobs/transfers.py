"""Transfer jobs over landed membership and students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans import transfers as plan
from campusflow.sources.tables import TableSource


def _cohort(t: TableSource, census_dates: DataFrame | None = None) -> DataFrame:
    membership = t.table("membership")
    dates = census_dates if census_dates is not None else plan.default_census_dates(membership)
    # Census dates are a handful of days (one per year): as literals they reach the membership
    # scan as a pushed filter, so only those days' rows are read before the join.
    days = [r[0] for r in dates.select("census_date").distinct().collect()]
    return plan.census_cohort(membership.where(F.col("calendardate").isin(days)), t.table("students"), dates)


def census_cohort(spark: SparkSession, root: str, census_dates: DataFrame | None = None) -> DataFrame:
    """Students enrolled on each census date and whether they transferred within a year."""
    return _cohort(TableSource(spark, root), census_dates)


def transfers_daily(spark: SparkSession, root: str, by_reason: bool = False) -> DataFrame:
    """Daily and running transfers per census and school (optionally per exit code)."""
    return plan.transfers_daily(_cohort(TableSource(spark, root)), by_reason)


def transfer_reasons(spark: SparkSession, root: str, labels: dict[str, str] | None = None) -> DataFrame:
    """Transfers per census, school and labelled exit reason, with each reason's share."""
    return plan.transfer_reasons(_cohort(TableSource(spark, root)), labels)


def transfers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per census, school and month of exit."""
    return plan.transfers_monthly(plan.transfers_daily(_cohort(TableSource(spark, root))))


def transfers_dense(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The complete month grid of transfers with carried running counts."""
    cohort = _cohort(TableSource(spark, root))
    return plan.transfers_dense(plan.transfers_daily(cohort, True), cohort, as_of)


def transfer_goals(spark: SparkSession, root: str, rate: float = 0.1) -> DataFrame:
    """Yearly and monthly transfer ceilings per school."""
    return plan.transfer_goals(_cohort(TableSource(spark, root)), rate)


def transfer_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per calendar month, exit code and school over all census years."""
    return plan.transfer_seasonality(transfers_dense(spark, root))


CENSUS_COHORT_SQL = """
WITH cd AS (
  SELECT DISTINCT CASE dayofweek(d) WHEN 6 THEN d + 2 WHEN 0 THEN d + 1 ELSE d END AS census_date
  FROM (SELECT DISTINCT make_date(CAST(yearid + 1990 AS BIGINT), 10, 1) AS d FROM membership)
), c AS (
  SELECT DISTINCT CAST(cd.census_date AS DATE) AS census_date, m.studentid, m.schoolid, m.grade_level
  FROM membership m JOIN cd ON m.calendardate = cd.census_date
), x AS (
  SELECT c.*, s.exitcode, CAST(s.exitdate AS DATE) AS ex,
    CAST(s.exitdate AS DATE) < CAST(c.census_date + INTERVAL 1 YEAR AS DATE) AS in_window
  FROM c LEFT JOIN students s ON s.id = c.studentid
)
SELECT census_date, studentid, schoolid, grade_level, exitcode,
  CASE WHEN in_window THEN ex END AS exit_in_window,
  coalesce(exitcode IS NOT NULL AND exitcode <> 'GR' AND in_window, false) AS transferred
FROM x
"""

TRANSFERS_DAILY_SQL = f"""
WITH c AS ({CENSUS_COHORT_SQL}),
d AS (SELECT census_date, schoolid, exit_in_window AS exit_date, count(*) FILTER (WHERE transferred) AS transfers
      FROM c GROUP BY census_date, schoolid, exit_in_window)
SELECT census_date, schoolid, CAST(NULL AS VARCHAR) AS exitcode, exit_date, transfers,
  CAST(sum(transfers) OVER (PARTITION BY census_date, schoolid ORDER BY exit_date ASC NULLS LAST
                            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running
FROM d
"""

TRANSFERS_MONTHLY_SQL = f"""
WITH d AS ({TRANSFERS_DAILY_SQL})
SELECT census_date, schoolid, CAST(date_trunc('month', exit_date) AS DATE) AS month_start,
  max(exit_date) AS last_exit, CAST(sum(transfers) AS BIGINT) AS transfers, max(running) AS running
FROM d WHERE exit_date IS NOT NULL GROUP BY census_date, schoolid, date_trunc('month', exit_date)
"""

TRANSFERS_DENSE_SQL = f"""
WITH c AS ({CENSUS_COHORT_SQL}),
t AS (SELECT census_date, schoolid, exitcode, exit_in_window AS exit_date FROM c WHERE transferred),
d AS (SELECT census_date, schoolid, exitcode, exit_date, count(*) AS transfers FROM t GROUP BY ALL),
r AS (SELECT *, sum(transfers) OVER (PARTITION BY census_date, schoolid, exitcode ORDER BY exit_date ASC NULLS LAST
                                     ROWS UNBOUNDED PRECEDING) AS running FROM d),
m AS (SELECT census_date, schoolid, exitcode,
        CAST(greatest(0, date_diff('month', make_date(year(census_date), 10, 1), CAST(date_trunc('month', exit_date) AS DATE)) + 1) AS INTEGER) AS month_no,
        sum(transfers) AS transfers, max(running) AS run
      FROM r GROUP BY ALL),
g AS (SELECT s.census_date, s.schoolid, k.exitcode, CAST(i AS INTEGER) AS month_no,
        CAST(make_date(year(s.census_date), 10, 1) + to_months(CAST(i - 1 AS INTEGER)) AS DATE) AS month_start
      FROM (SELECT DISTINCT census_date, schoolid FROM c) s
      JOIN (SELECT DISTINCT census_date, exitcode FROM t) k ON k.census_date = s.census_date
      CROSS JOIN range(13) AS r(i)),
f AS (SELECT g.census_date, g.schoolid, g.exitcode, g.month_no, g.month_start, CAST(m.transfers AS BIGINT) AS transfers,
  CAST(last_value(m.run IGNORE NULLS) OVER (PARTITION BY g.census_date, g.schoolid, g.exitcode ORDER BY g.month_no
                                       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running
FROM g LEFT JOIN m ON m.census_date = g.census_date AND m.schoolid = g.schoolid
  AND m.exitcode = g.exitcode AND m.month_no = g.month_no)
SELECT * FROM f WHERE month_no > 0
"""

TRANSFER_GOALS_SQL = f"""
WITH c AS ({CENSUS_COHORT_SQL})
SELECT census_date, schoolid, count(DISTINCT studentid) AS census_count,
  CAST(round_even(count(DISTINCT studentid) * 0.1::DOUBLE, 0) AS BIGINT) AS ceiling,
  CAST(round_even(count(DISTINCT studentid) * 0.1::DOUBLE, 0) AS BIGINT) / 12.0 AS monthly
FROM c GROUP BY census_date, schoolid
"""

TRANSFER_SEASONALITY_SQL = f"""
WITH d AS ({TRANSFERS_DENSE_SQL})
SELECT schoolid, exitcode, month_no, CAST(coalesce(sum(transfers), 0) AS BIGINT) AS transfers
FROM d GROUP BY schoolid, exitcode, month_no
"""

TRANSFER_REASONS_SQL = f"""
WITH l AS (SELECT unnest(['Dropped Out', 'Moved', 'Transport', 'Expelled', 'Behavior/Discipline', 'Academics', 'Avoid Retention',
    'Special Needs', 'Other', 'Don''t Know', 'Xfer Other Network School']) AS reason, CAST(unnest(range(1, 12)) AS VARCHAR) AS exitcode),
t AS (SELECT census_date, schoolid, exitcode, count(*) AS transfers FROM ({CENSUS_COHORT_SQL}) WHERE transferred GROUP BY ALL)
SELECT census_date, schoolid, t.exitcode, l.reason, transfers,
  transfers / sum(transfers) OVER (PARTITION BY census_date, schoolid) AS share
FROM t LEFT JOIN l ON l.exitcode = t.exitcode
"""
