"""Numeric rules, partition-replacing writes and smaller operators."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from campusflow.functions import numeric
from campusflow.operators import aggregates as ag
from campusflow.operators import reshape as rs
from campusflow.operators import windows as wn
from campusflow.sources import sinks
from conftest import rows

D = dt.date


def test_bucketize_closures_and_numeric_rules(spark):
    df = spark.createDataFrame([(0.0,), (0.69,), (0.70,), (1.0,), (None,), (-1.0,)], "v double")
    got = [r[0] for r in df.select(numeric.bucketize("v", [0, 0.69, 1.0], ["F", "P"])).collect()]
    assert got == [None, "F", "P", "P", None, None]
    dates = spark.createDataFrame([(D(2018, 1, 1),), (D(2018, 4, 1),)], "d date")
    q = [r[0] for r in dates.select(numeric.bucketize("d", [D(2018, 1, 1), D(2018, 4, 1), D(2018, 7, 1)],
                                                      ["Q3", "Q4"], closed="left")).collect()]
    assert q == ["Q3", "Q4"]
    vals = spark.createDataFrame([(2.5, 4.0, "1.5", "x"), (3.5, 0.0, None, "TRUE")], "a double, b double, s string, t string")
    r = vals.select(numeric.round_half_even("a"), numeric.percent("a", "b", 1), numeric.clamp_min("b", 1.0),
                    numeric.lenient_cast("s", "int"), numeric.lenient_cast("t", "boolean")).collect()
    assert tuple(r[0]) == (2.0, 62.5, 4.0, 1, None)
    assert tuple(r[1]) == (4.0, None, 1.0, None, True)


def test_overwrite_partitions_leaves_others(spark, scratch):
    path = os.path.join(scratch, "by_year")
    df = spark.createDataFrame([(27, 1), (28, 2)], "yearid int, v int")
    sinks.overwrite_partitions(df, path, ["yearid"])
    sinks.overwrite_partitions(spark.createDataFrame([(28, 5), (28, 6)], "yearid int, v int"), path, ["yearid"])
    sinks.overwrite_partitions(spark.createDataFrame([(28, 5), (28, 6)], "yearid int, v int"), path, ["yearid"])
    assert rows(spark.read.parquet(path), "yearid", "v") == [(27, 1), (28, 5), (28, 6)]


def test_smaller_operators(spark):
    df = spark.createDataFrame([("a", 1, "x", None, D(2018, 1, 1)), ("a", 2, "y", True, D(2018, 1, 2)),
                                ("b", 1, "z", False, D(2018, 1, 3))],
                               "k string, o int, s string, deleted boolean, d date")
    assert rows(rs.drop_deleted(df, flag="deleted"), "s") == [("z",)]  # a NULL flag drops the row too
    assert rows(rs.filter_between(df, "d", D(2018, 1, 2), None), "s") == [("y",), ("z",)]
    assert rows(wn.sequence_number(df, ["k"], ["o"]), "s", "seq") == [("x", 1), ("y", 2), ("z", 1)]
    assert rows(wn.next_value(df, ["k"], ["o"], "s", "end"), "s", "next_s") == [("x", "y"), ("y", "end"), ("z", "end")]
    assert rows(ag.ordered_concat(df, ["k"], "s", "o")) == [("a", "x-y"), ("b", "z")]
    lv = ag.aggregate_levels(df, [["k"], []], [F.count(F.lit(1)).alias("n")])
    assert rows(lv, "k", "n", "level") == [("a", 2, 0), ("b", 1, 0), (None, 3, 1)]
    assert rows(wn.share_of_total(df, ["k"], "o"), "s", "share_o") == [("x", 1 / 3), ("y", 2 / 3), ("z", 1.0)]
