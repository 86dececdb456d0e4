"""Extract preparation: historic ranges against brute force, slice round trips, validation quarantine."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from campusflow.plans import extracts as plan
from campusflow.plans.extracts import SliceSpec
from campusflow.jobs import extracts as jobs
from conftest import rows

D = dt.date


def _brute_ranges(start, kind):
    """Every range as (lo, hi, lo_inclusive, hi_inclusive), enumerated step by step."""
    out = []
    if kind == plan.YEAR_ID:
        hi = start
        while hi - 1 >= 0:
            out.append((hi - 1, hi, True, False))
            hi -= 1
    elif kind == plan.TERM_ID:
        hi = start
        while hi > 0:
            out.append((max(hi - 100, 0), hi, True, False))
            hi -= 100
        out.append((-100, 0, False, False))
        hi = -100
        while hi > -start:
            out.append((max(hi - 100, -start), hi, False, True))
            hi -= 100
    else:
        hi = start
        while hi > plan.EARLIEST_DATE:
            lo = hi.replace(year=hi.year - 1) if not (hi.month == 2 and hi.day == 29) else D(hi.year - 1, 2, 28)
            out.append((max(lo, plan.EARLIEST_DATE), hi, True, False))
            hi = lo
    return out


def _brute(keys, start, kind):
    counts = {}
    for lo, hi, lo_in, hi_in in _brute_ranges(start, kind):
        n = sum(1 for k in keys if k is not None
                and (k >= lo if lo_in else k > lo) and (k <= hi if hi_in else k < hi))
        if n:
            counts[str(lo)] = (str(hi), n)
    return sorted((lo, hi, n) for lo, (hi, n) in counts.items())


def test_backfill_year_and_term_ids_match_brute_force(spark):
    rng = random.Random(3)
    keys = [None, 0, -1, 26, 27, 28, 27, 5] + [rng.randint(-5, 40) for _ in range(60)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    assert rows(plan.backfill_ranges(df, "k", 28, plan.YEAR_ID)) == _brute(keys, 28, plan.YEAR_ID)
    tkeys = [None, 0, -100, -99, -1, 2799, 2800, 2700, -2800, -2799, -2701, -2700, 100, 99]
    tkeys += [rng.randint(-3000, 3000) for _ in range(200)]
    tdf = spark.createDataFrame([(k,) for k in tkeys], "k long")
    assert rows(plan.backfill_ranges(tdf, "k", 2800, plan.TERM_ID)) == _brute(tkeys, 2800, plan.TERM_ID)


def test_backfill_dates_match_brute_force(spark):
    rng = random.Random(5)
    keys = [None, D(2000, 7, 1), D(2000, 6, 30), D(2018, 6, 30), D(2018, 7, 1), D(2017, 7, 1), D(2001, 2, 1)]
    keys += [D(1999, 1, 1) + dt.timedelta(days=rng.randint(0, 8000)) for _ in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "d date")
    start = D(2018, 7, 1)
    assert rows(plan.backfill_ranges(df, "d", start, plan.DATE)) == _brute(keys, start, plan.DATE)
    assert rows(plan.backfill_ranges(df, "d", "2018-02-15", plan.DATE)) == _brute(keys, D(2018, 2, 15), plan.DATE)


def test_slices_round_trip_and_rerun_replaces(spark, small_dir, scratch):
    specs = [SliceSpec("membership", ("studentid", "calendardate"), "yearid", 27, 28),
             SliceSpec("terms", ("id", "name"))]
    first = rows(jobs.sync_extract_tables(spark, small_dir, specs, scratch))
    again = rows(jobs.sync_extract_tables(spark, small_dir, specs, scratch))
    assert first == again
    m = spark.read.parquet(os.path.join(small_dir, "membership.parquet"))
    expected = m.where("yearid = 27").select("studentid", "calendardate")
    landed = spark.read.parquet(os.path.join(scratch, "membership", specs[0].folder))
    assert landed.columns == ["studentid", "calendardate"]
    assert rows(landed) == rows(expected)  # a bag: repeated membership rows stay
    n = expected.count()
    assert ("membership", 27, 28, n, -(-n // 1000)) in first
    assert plan.pages(0) == 0 and plan.pages(1000) == 1 and plan.pages(1001) == 2


def test_validation_quarantines_broken_rows(spark, scratch, data_root):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    small = os.path.join(data_root, "sf0.001")
    for name in ("schools", "attendance_code"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(os.path.join(tables, f"{name}.parquet"))
    code_id = spark.read.parquet(os.path.join(small, "attendance_code.parquet")).first()["id"]
    ts = dt.datetime(2018, 1, 2, 8, 0)
    marks = [(1, 10, 1001, D(2018, 1, 2), code_id, 27, "ATT_ModeDaily", ts),      # passes
             (2, 10, 1001, D(2018, 1, 3), None, 27, None, ts),                     # no code: passes
             (3, 10, 1001, D(2018, 1, 4), -5, 27, None, ts),                       # unknown code
             (4, 10, 999, D(2018, 1, 5), code_id, 27, None, ts),                   # unknown school
             (5, None, 999, D(2018, 1, 6), -5, 27, None, ts)]                      # breaks three rules
    spark.createDataFrame(marks, "id long, studentid long, schoolid long, att_date date, attendance_codeid long, "
                                 "yearid int, att_mode_code string, transaction_ts timestamp_ntz") \
        .write.parquet(os.path.join(tables, "attendance.parquet"))
    out = os.path.join(scratch, "out")
    report = rows(jobs.validate_landed_tables(spark, tables, ["attendance"], out))
    assert report == [("attendance", plan.KNOWN_CODE, 5, 2), ("attendance", plan.KNOWN_SCHOOL, 5, 2),
                      ("attendance", plan.REQUIRED, 5, 1)]
    valid = spark.read.parquet(os.path.join(out, "table=attendance", "check=passed"))
    assert rows(valid.select("id")) == [(1,), (2,)]
    assert valid.columns == ["id", "studentid", "schoolid", "att_date", "attendance_codeid", "yearid",
                             "att_mode_code", "transaction_ts"]
    q = spark.read.parquet(os.path.join(out, "table=attendance")).where("check <> 'passed'")
    assert rows(q.select("id", "check")) == sorted([(3, plan.KNOWN_CODE), (4, plan.KNOWN_SCHOOL), (5, plan.KNOWN_CODE),
                                                    (5, plan.KNOWN_SCHOOL), (5, plan.REQUIRED)],
                                                   key=lambda r: (r[0], r[1]))


def test_validation_rules_for_text_fields(spark):
    # Penalty texts made up for the test, two of them deliberately broken JSON.
    incidents = spark.createDataFrame(
        [(1, '[{"PenaltyName": "x"}]'), (2, None), (3, "[]"), (4, '[{"PenaltyName": "x"'), (5, "not json")],
        "suspension_id long, penalties string")
    for c in ["student_school_id", "student_first", "student_last", "school_name", "grade_level_short",
              "issue_ts_date", "infraction", "reported_details"]:
        incidents = incidents.withColumn(c, F.lit("x"))
    flagged = plan.validation_flags("incidents", incidents)
    bad = rows(flagged.where(F.array_contains("failed_rules", plan.PENALTIES_JSON)), "suspension_id")
    assert bad == [(4,), (5,)]
