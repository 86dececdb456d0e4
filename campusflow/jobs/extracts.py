"""Extract jobs: land declared table slices, find historic ranges, validate landed tables.

Written output goes below ``output`` when given, else below the session's
output folder (see ``campusflow.sources.sinks.output_root``).  Every write
replaces its folder, so a rerun gives the same folders and never doubled
rows.  Row counts are read from the committed Parquet files' footers, so
no table is scanned again just to count it and a retried task never counts
twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.jobs.growth import PARSE_TEST_DATE_EXPR
from campusflow.plans import extracts as plan
from campusflow.plans.extracts import SliceSpec
from campusflow.schemas import REQUIRED_COLUMNS
from campusflow.sources import sinks
from campusflow.sources.tables import TableSource

SLICE_COLUMNS = {
    "students": ("id", "dcid", "student_number", "lastfirst", "schoolid", "grade_level", "home_room",
                 "enroll_status", "entrydate", "exitcode", "exitdate"),
    "attendance_code": ("id", "yearid", "schoolid", "att_code", "presence_status_cd"),
    "terms": ("id", "abbreviation", "yearid", "name", "firstday", "lastday"),
    "membership": ("studentid", "schoolid", "calendardate", "yearid", "grade_level", "studentmembership"),
    "attendance": ("id", "studentid", "schoolid", "att_date", "attendance_codeid", "yearid",
                   "att_mode_code", "transaction_ts"),
}


def default_slices(current_year: int) -> list[SliceSpec]:
    """Roster and codes whole; terms, membership and marks of the current and the previous year."""
    out = [SliceSpec("students", SLICE_COLUMNS["students"]),
           SliceSpec("attendance_code", SLICE_COLUMNS["attendance_code"])]
    for y in (current_year, current_year - 1):
        out.append(SliceSpec("terms", SLICE_COLUMNS["terms"], "id", y * 100, (y + 1) * 100))
        out.append(SliceSpec("membership", SLICE_COLUMNS["membership"], "yearid", y, y + 1))
        out.append(SliceSpec("attendance", SLICE_COLUMNS["attendance"], "yearid", y, y + 1))
    return out


def sync_extract_tables(spark: SparkSession, root: str, specs: list[SliceSpec] | None = None,
                        output: str | None = None) -> DataFrame:
    """Copy each slice to ``<output>/<table>/<slice>`` and report its rows and pages.

    The default slices take the current year from the terms table.
    """
    t = TableSource(spark, root)
    if specs is None:
        specs = default_slices(int(t.table("terms", ["yearid"]).select(F.max("yearid")).first()[0]))
    output = output or sinks.output_root(spark, "extracts")
    report = []
    for spec in specs:
        rows = sinks.write_counted(plan.slice_rows(t.table(spec.table), spec),
                                   os.path.join(output, spec.table, spec.folder))
        report.append((spec.table, spec.lo, spec.hi, rows, plan.pages(rows)))
    return spark.createDataFrame(report, "table_name string, key_lo bigint, key_hi bigint, rows bigint, pages bigint")


def backfill_ranges(spark: SparkSession, root: str, table: str = "membership", key: str = "yearid",
                    start=None, kind: str = plan.YEAR_ID) -> DataFrame:
    """Non-empty historic key ranges below ``start`` (default: the table's latest year id)."""
    df = TableSource(spark, root).table(table)
    if start is None:
        start = df.select(F.max(key)).first()[0]
    return plan.backfill_ranges(df, key, start, kind)


VALIDATED_TABLES = list(plan.TABLE_RULES)
PASSED = "passed"


def validate_landed_tables(spark: SparkSession, root: str, tables: list[str] | None = None,
                           output: str | None = None) -> DataFrame:
    """Check landed tables against their promises; write passing rows and quarantine the rest.

    Each table is scanned once and written once, partitioned by outcome:
    passing rows land unchanged in ``<output>/table=<table>/check=passed``,
    failing rows in ``<output>/table=<table>/check=<rule>``, once per rule
    they break.  Rows checked come from the landed files' footers and failures
    from one read of the written partitions, so a retried task never counts
    twice.  Returns rows checked and failed per table and rule.
    """
    t = TableSource(spark, root)
    output = output or sinks.output_root(spark, "validated")
    schools, codes = t.table("schools"), t.table("attendance_code")
    names = tables or VALIDATED_TABLES
    report, written = [], []
    for name in names:
        flagged = plan.validation_flags(name, t.table(name), schools, codes)
        outcome = F.when(F.size("failed_rules") == 0, F.array(F.lit(PASSED))).otherwise(F.col("failed_rules"))
        target = os.path.join(output, f"table={name}")
        (flagged.select("*", F.explode(outcome).alias("check")).drop("failed_rules")
         .write.mode("overwrite").partitionBy("check").parquet(target))
        checked = t.table(name).count()
        report += [(name, rule, checked) for rule in plan.TABLE_RULES[name]]
        # Only the partition column is read back: Parquet footers give the counts.
        written.append(spark.read.schema("check string").parquet(target)
                       .where(F.col("check") != PASSED)
                       .groupBy(F.lit(name).alias("table_name"), F.col("check").alias("rule"))
                       .agg(F.count(F.lit(1)).alias("failed")))
    failed = written[0]
    for w in written[1:]:
        failed = failed.unionByName(w)
    rules = spark.createDataFrame(report, "table_name string, rule string, checked bigint")
    return (rules.join(failed, ["table_name", "rule"], "left")
            .select("table_name", "rule", "checked", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed")))


# Reference SQL ----------------------------------------------------------------------------------

_Y = "(SELECT max(yearid) FROM terms)"


def _slice_sql(table: str, key: str | None = None, lo: str | None = None, hi: str | None = None) -> str:
    where = f" WHERE {key} >= {lo} AND {key} < {hi}" if key else ""
    pages = "CAST(ceil(count(*) / 1000.0) AS BIGINT)"
    lo_hi = (f"CAST({lo} AS BIGINT) AS key_lo, CAST({hi} AS BIGINT) AS key_hi" if key
             else "CAST(NULL AS BIGINT) AS key_lo, CAST(NULL AS BIGINT) AS key_hi")
    return f"SELECT '{table}' AS table_name, {lo_hi}, count(*) AS rows, {pages} AS pages FROM {table}{where}"


SYNC_EXTRACT_TABLES_SQL = "\nUNION ALL\n".join(
    [_slice_sql("students"), _slice_sql("attendance_code")]
    + [_slice_sql(tbl, key, lo, hi)
       for y in (_Y, f"({_Y} - 1)")
       for tbl, key, lo, hi in (("terms", "id", f"{y} * 100", f"({y} + 1) * 100"),
                                ("membership", "yearid", y, f"{y} + 1"),
                                ("attendance", "yearid", y, f"{y} + 1"))])

BACKFILL_RANGES_SQL = """
SELECT CAST(yearid AS VARCHAR) AS lo, CAST(yearid + 1 AS VARCHAR) AS hi, count(*) AS rows
FROM membership
WHERE yearid >= 0 AND yearid < (SELECT max(yearid) FROM membership)
GROUP BY yearid
"""


def _rule_sql(table: str, rule: str) -> str:
    if rule == plan.REQUIRED:
        bad = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS[table])
    elif rule == plan.KNOWN_SCHOOL:
        bad = "schoolid IS NOT NULL AND schoolid NOT IN (SELECT schoolid FROM schools WHERE schoolid IS NOT NULL)"
    elif rule == plan.KNOWN_CODE:
        bad = ("attendance_codeid IS NOT NULL AND attendance_codeid NOT IN "
               "(SELECT id FROM attendance_code WHERE id IS NOT NULL)")
    elif rule == plan.PENALTIES_JSON:
        bad = "penalties IS NOT NULL AND NOT coalesce(json_valid(penalties) AND json_type(penalties) = 'ARRAY', false)"
    else:
        bad = f"teststartdate IS NOT NULL AND ({PARSE_TEST_DATE_EXPR}) IS NULL"
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked, "
            f"count(*) FILTER (WHERE {bad}) AS failed FROM {table}")


VALIDATE_LANDED_TABLES_SQL = "\nUNION ALL\n".join(
    _rule_sql(tbl, r) for tbl in VALIDATED_TABLES for r in plan.TABLE_RULES[tbl])
