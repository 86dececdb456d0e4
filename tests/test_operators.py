"""Generic operators and sources on small hand-built frames, including NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.functions import text
from campusflow.operators import aggregates as ag
from campusflow.operators import joins as jn
from campusflow.operators import reshape as rs
from campusflow.operators import windows as wn
from campusflow.sources import archives, files, sinks
from conftest import rows

D = dt.date


def test_running_frame_does_not_merge_ties(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 4.0), ("b", 1, None)], "k string, o int, v double")
    out = wn.running_sum(df, ["k"], ["o", "v"], "v")
    assert rows(out, "k", "v", "cum_v") == [("a", 1.0, 1.0), ("a", 2.0, 3.0), ("a", 4.0, 7.0), ("b", None, None)]


def test_cume_rank_masks_nulls_and_shares_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 4.0), ("a", None)], "k string, v double")
    got = rows(wn.cume_rank(df, ["k"], "v"), "v", "cume_rank")
    assert got == [(1.0, 0.25), (2.0, 0.75), (2.0, 0.75), (4.0, 1.0), (None, None)]


def test_keep_extreme_keeps_ties_and_keep_first_one(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 3, "y"), ("a", 1, "z")], "k string, v int, s string")
    assert len(wn.keep_extreme(df, ["k"], [F.col("v").desc()]).collect()) == 2
    assert rows(wn.keep_first(df, ["k"], [F.col("v").desc(), "s"]), "s") == [("x",)]


def test_fill_forward_leading_gap(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("a", 3, None)], "k string, o int, v int")
    assert rows(wn.fill_forward(df, ["k"], ["o"], "v"), "o", "v") == [(1, None), (2, 5), (3, 5)]
    assert rows(wn.fill_forward(df, ["k"], ["o"], "v", initial=0), "o", "v") == [(1, 0), (2, 5), (3, 5)]


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(0)
    data = [("a", float(x)) for x in rng.integers(0, 20, 51)] + [("b", float(x)) for x in rng.normal(size=40)]
    data += [("b", None)]
    df = spark.createDataFrame(data, "k string, v double")
    got = dict(rows(ag.exact_median(df, ["k"], "v")))
    for k in "ab":
        vals = [v for kk, v in data if kk == k and v is not None]
        assert got[k] == pytest.approx(float(np.median(vals)))


def test_counts_ratios_and_histogram(spark):
    df = spark.createDataFrame([("a", None, 0.0, 0.0), ("a", "x", 1.0, 0.0), ("a", None, 2.0, 0.0),
                                ("b", "y", 1.0, 2.0)], "k string, c string, num double, den double")
    assert dict(rows(ag.count_unique(df, ["k"], "c"))) == {"a": 2, "b": 1}
    r = {x.k: x.ratio for x in ag.ratio_of_sums(df, ["k"], "num", "den", 100.0).collect()}
    assert r == {"a": None, "b": 50.0}
    h = rows(ag.histogram(df, ["k"], "num", 2.0))
    assert h == [("a", 0.0, 2), ("a", 2.0, 1), ("b", 0.0, 1)]


def test_filter_in_never_null_and_natural_join(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "i int, c string")
    assert rows(jn.filter_in(df, "c", ["x"], negate=True), "i") == [(2,), (3,)]
    left = spark.createDataFrame([(1, None, "l1"), (2, "b", "l2")], "a int, b string, l string")
    right = spark.createDataFrame([(1, None, "r1"), (2, "z", "r2")], "a int, b string, r string")
    assert rows(jn.join_natural(left, right)) == [(1, None, "l1", "r1")]


def test_assign_period_first_start_wins(spark):
    periods = spark.createDataFrame([("Q1", D(2018, 1, 1), D(2018, 3, 31)), ("X", D(2018, 3, 1), D(2018, 4, 30))],
                                    "label string, firstday date, lastday date")
    df = spark.createDataFrame([(D(2018, 3, 15),), (D(2018, 4, 2),), (D(2018, 5, 1),)], "d date")
    assert rows(jn.assign_period(df, "d", periods, "label")) == [
        (D(2018, 3, 15), "Q1"), (D(2018, 4, 2), "X"), (D(2018, 5, 1), None)]


def test_compare_to_scalar(spark):
    df = spark.createDataFrame([(1,), (5,), (9,)], "v int")
    other = spark.createDataFrame([(4,), (6,)], "w int")
    assert rows(jn.compare_to_scalar(df, "v", other, F.max("w"), ">="), "v") == [(9,)]


def test_project_names_and_conform(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a_id int, a_name int, b_x int, c_id int")
    assert rs.project(df, prefix="a_").columns == ["a_id", "a_name"]
    assert rs.project(df, suffix="_id", drop=["c_id"]).columns == ["a_id"]
    assert rs.project(df, between=("a_name", "c_id"), rename={"b_x": "bx"}).columns == ["a_name", "bx", "c_id"]
    assert rs.project(df, positions=[1, 4]).columns == ["a_id", "c_id"]
    wide = spark.createDataFrame([(1, 2, 3)], "`# Students` int, `% Met (Goal)` int, `+/- Goal` int")
    assert rs.normalize_names(wide, "sheet").columns == ["n_students", "pct_met_goal", "deviation_from_goal"]
    assert rs.normalize_names(spark.createDataFrame([(1, 2)], "`studentName` int, `Grade Level` int")).columns == [
        "student_name", "grade_level"]
    with pytest.raises(ValueError):
        rs.normalize_names(spark.createDataFrame([(1, 2)], "`a_b` int, `ab` int"), "no_underscore")
    with pytest.raises(ValueError):
        rs.conform(df, required=["missing"])
    c = rs.conform(df, defaults={"district": ("Network", "string"), "mi": (None, "string")})
    assert c.select("district", "mi").first() == ("Network", None)


def test_long_and_wide_round_trip(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 3.0, 4.0)], "id int, x double, y double")
    long = rs.to_long(df, ["id"], value_type="double")
    assert long.count() == 4  # NULL values are kept
    assert rs.to_long(df, ["id"], value_type="double", drop_nulls=True).count() == 3
    back = rs.to_wide(long, ["id"], "key", "value", ["x", "y"])
    assert rows(back) == rows(df)
    dup = long.unionByName(long.where("id = 1"))
    with pytest.raises(ValueError):
        rs.to_wide(dup, ["id"], "key", "value", ["x", "y"])
    t = rs.transpose_summary(spark.createDataFrame([("a", 1, 2), ("b", 3, 4)], "g string, m1 int, m2 int"), "g",
                             levels=["a", "b"])
    assert rows(t) == [("m1", 1.0, 3.0), ("m2", 2.0, 4.0)]


def test_complete_grid_and_levels(spark):
    facts = spark.createDataFrame([(1, "Oct", 5)], "school int, month string, n int")
    base = spark.createDataFrame([(1,), (2,)], "school int")
    grid = rs.complete_grid(facts, base, {"month": ["Oct", "Nov"]}, fill={"n": 0})
    assert rows(grid) == [(1, "Nov", 0), (1, "Oct", 5), (2, "Nov", 0), (2, "Oct", 0)]
    df = spark.createDataFrame([("Nov",), ("Oct",), ("Foo",), (None,)], "m string")
    got = rows(rs.order_by_levels(df, "m", ["Oct", "Nov"]))
    assert got == [("Nov", 2), ("Oct", 1), (None, None), (None, None)]
    tests = spark.createDataFrame([("t1", 3), ("t1", 5), ("t2", 1), ("t3", 9)], "label string, d int")
    lv = dict(rows(rs.derive_levels(tests, "label", "d", "median").select("label", "label_order").distinct()))
    assert lv == {"t2": 1, "t1": 2, "t3": 3}


def test_sort_nulls_last_and_tagged_union(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "v int")
    assert [r[0] for r in rs.sort_rows(df, ["v"]).collect()] == [1, 2, None]
    assert [r[0] for r in rs.sort_rows(df, ["v"], [True]).collect()] == [2, 1, None]
    assert [r[0] for r in rs.first_rows(df, 1, ["v"]).collect()] == [1]
    u = rs.union_by_name(spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([("x",)], "b string"),
                         tag="src", labels=["old", "new"])
    assert rows(u) == [(1, "old", None), (None, "new", "x")]


def test_scalar_text_and_calendar_rules(spark):
    df = spark.createDataFrame([("St. A.-B-C", "2018-02-30", "x12y"), (None, "18-1-2", None)],
                               "h string, d string, t string")
    out = df.select(text.replace_first("h", "-", " ").alias("h2"),
                    text.extract_first("t", r"\d+").alias("num"),
                    cal.parse_date("d", ("yyyy-MM-dd",)).alias("d2"),
                    text.paste(F.col("h"), F.lit("z")).alias("p")).collect()
    assert out[0].h2 == "St. A. B-C" and out[0].num == "12" and out[0].d2 is None
    assert out[1].h2 is None and out[1].num is None and out[1].p == "z"
    days = spark.createDataFrame([(D(2018, 1, 6),), (D(2018, 1, 7),), (D(2017, 8, 1),), (D(2017, 7, 31),)], "d date")
    got = days.select(cal.sunday_floor("d"), cal.week_of_year("d"), cal.roll_to_weekday("d"),
                      cal.academic_first_year("d"), cal.year_id("d")).collect()
    assert tuple(got[0]) == (D(2017, 12, 31), 1, D(2018, 1, 8), 2017, 27)
    assert tuple(got[1]) == (D(2018, 1, 7), 1, D(2018, 1, 8), 2017, 27)
    assert tuple(got[2])[3:] == (2017, 27) and tuple(got[3])[3:] == (2016, 26)


def test_csv_round_trip_and_inline(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", None), (2, "c", 1.5)], "id int, s string, v double")
    path = os.path.join(scratch, "csv")
    sinks.write_csv(df, path)
    assert rows(files.scan_csv(spark, path, "id int, s string, v double")) == rows(df)
    dim = files.inline_table(spark, [("A", "Absent")], "code string, label string")
    assert dim.first() == ("A", "Absent")


def test_paged_json_pages_flatten(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    for p, ids in enumerate([[1, 2], [3]]):
        page = {"name": "students", "record": [{"id": i, "tables": {"students": {"id": str(i), "name": f"n{i}"}}}
                                                 for i in ids]}
        with open(os.path.join(folder, f"page{p}.json"), "w") as fh:
            json.dump(page, fh, indent=2)
    out = files.scan_paged_json(spark, folder, "students", "id string, name string")
    assert rows(out) == [("1", "n1"), ("2", "n2"), ("3", "n3")]


def test_zipped_csv_member_per_archive(spark, scratch):
    # Test exports made up for the test; one score is deliberately not a number.
    folder = os.path.join(scratch, "zips")
    os.makedirs(folder)
    for term, score in (("Fall 2018-2019", "201"), ("Spring 2018-2019", "bad")):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("export/AssessmentResults.csv", f"TermName,StudentID,TestRITScore\n{term},7,{score}\n")
            z.writestr("export/StudentsBySchool.csv", "TermName,StudentID\nx,7\n")
        with open(os.path.join(folder, f"{term[:4]}.zip"), "wb") as fh:
            fh.write(buf.getvalue())
    schema = files.StructType.fromDDL("TermName string, StudentID long, TestRITScore int")
    out = archives.scan_zipped_csv(spark, folder, "assessmentresults.csv", schema)
    got = rows(out, "TermName", "StudentID", "TestRITScore")
    assert got == [("Fall 2018-2019", 7, 201), ("Spring 2018-2019", 7, None)]
    assert out.where(F.col("source_path").endswith("Fall.zip")).count() == 1


def test_jdbc_source_wraps_queries():
    assert files.jdbc_source(" attendance ") == "attendance"
    assert files.jdbc_source("SELECT * FROM attendance WHERE yearid = 27") == \
        "(SELECT * FROM attendance WHERE yearid = 27) q"
