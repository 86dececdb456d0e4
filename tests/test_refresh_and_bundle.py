"""Incremental refresh equals the batch result; the report bundle equals its queries and is replaced whole."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from campusflow.jobs import attendance as jobs
from campusflow.plans import attendance as plan
from campusflow.sources import sinks
from campusflow.sources.tables import TableSource
from campusflow.streaming.refresh import YearRefresher, daily_school_attendance, refresh_on_arrival, stored_marks
from conftest import rows


def _batch_daily(spark, root):
    t = TableSource(spark, root)
    return daily_school_attendance(t.table("membership"), plan.latest_marks(t.table("attendance")),
                                   t.table("attendance_code"), t.table("students"), t.table("schools"))


def _land(spark, marks, folder, name):
    """Write marks as one landed file in ``folder``."""
    tmp = folder + f"_{name}_tmp"
    marks.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    shutil.move(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_stream_in_pieces_with_restart_equals_batch(spark, odd_dir, scratch):
    t = TableSource(spark, odd_dir)
    marks = t.table("attendance")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    # Out of order: the newest year lands first, late pieces later, and one piece lands twice.
    pieces = [marks.where("yearid = 28 and id % 3 = 0"), marks.where("yearid = 27 and id % 2 = 0"),
              marks.where("id % 3 = 1"), marks.where("id % 3 = 1 and yearid = 27"),
              marks.where("id % 3 <> 1 and not (yearid = 28 and id % 3 = 0) and not (yearid = 27 and id % 2 = 0)")]
    for i, piece in enumerate(pieces[:3]):
        _land(spark, piece, landing, f"p{i}")
    refresh_on_arrival(spark, landing, t.table, store, ckpt, max_files_per_trigger=1)
    for i, piece in enumerate(pieces[3:], start=3):
        _land(spark, piece, landing, f"p{i}")
    result = refresh_on_arrival(spark, landing, t.table, store, ckpt, max_files_per_trigger=2)
    assert rows(result) == rows(_batch_daily(spark, odd_dir))
    again = refresh_on_arrival(spark, landing, t.table, store, ckpt)
    assert rows(again) == rows(result)


def test_a_batch_writes_only_its_own_marks_and_may_be_replayed(spark, small_dir, scratch):
    t = TableSource(spark, small_dir)
    store, daily = os.path.join(scratch, "marks"), os.path.join(scratch, "daily")
    handler = YearRefresher(spark, t.table, store, daily)
    marks = t.table("attendance").dropDuplicates(["id"])
    first, late = marks.where("id % 50 <> 0"), marks.where("id % 50 = 0 AND yearid = 28")
    handler(first, 0)
    before = {os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}
    handler(late, 1)
    files = {os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}
    assert before < files and spark.read.parquet(*(files - before)).count() == late.count()
    landed, result = spark.read.parquet(store).count(), rows(spark.read.parquet(daily))
    handler(late, 1)
    assert spark.read.parquet(store).count() == landed and rows(spark.read.parquet(daily)) == result
    assert rows(stored_marks(spark, store)) == rows(first.union(late))


def test_the_newest_version_of_a_mark_counts(spark, small_dir, scratch):
    t = TableSource(spark, small_dir)
    store, daily = os.path.join(scratch, "marks"), os.path.join(scratch, "daily")
    handler = YearRefresher(spark, t.table, store, daily)
    marks = t.table("attendance").dropDuplicates(["id"]).where("yearid = 28")
    edited = marks.where("id % 3 = 0").withColumn("transaction_ts", F.col("transaction_ts") + F.expr("INTERVAL 90 DAYS")).withColumn(
        "attendance_codeid", F.lit(None).cast("long"))
    handler(edited, 0)  # the newer version lands first
    handler(marks, 1)
    newest = edited.union(marks.where("id % 3 <> 0"))
    assert rows(stored_marks(spark, store, [28])) == rows(newest)
    want = daily_school_attendance(t.table("membership"), newest, t.table("attendance_code"), t.table("students"), t.table("schools"))
    got = spark.read.parquet(daily).select(want.columns)
    assert rows(got.where("yearid = 28")) == rows(want.where("yearid = 28"))


def test_bundle_tables_equal_their_queries(spark, small_dir, scratch):
    path = os.path.join(scratch, "bundle")
    manifest = dict(rows(jobs.attendance_report_bundle(spark, small_dir, 28, path)))
    assert set(manifest) == {"student_days", "daily_school", "daily_grade", "daily_home_room", "weekly_school",
                             "weekly_grade", "weekly_home_room", "student_ada", "calendar"}
    bundle = sinks.load_bundle(spark, path)
    assert rows(bundle["student_days"]) == rows(jobs.student_days(spark, small_dir, 28))
    assert rows(bundle["calendar"]) == rows(jobs.attendance_calendar(spark, small_dir, 28))
    assert rows(bundle["weekly_school"]) == rows(jobs.weekly_ada(spark, small_dir, 28))
    assert rows(bundle["student_ada"]) == rows(jobs.student_ada(spark, small_dir, 28))
    daily = jobs.daily_attendance(spark, small_dir, 28)
    for grain in ("school", "grade", "home_room"):
        assert rows(bundle[f"daily_{grain}"]) == rows(daily.where(F.col("grain") == grain))
        assert bundle[f"daily_{grain}"].count() == manifest[f"daily_{grain}"]
    first_version = sinks.latest_manifest(spark, path)["version"]
    jobs.attendance_report_bundle(spark, small_dir, 27, path)
    newest = sinks.latest_manifest(spark, path)
    assert newest["version"] != first_version
    reloaded = sinks.load_bundle(spark, path)
    assert reloaded["student_days"].select(F.max("yearid")).first()[0] == 27
