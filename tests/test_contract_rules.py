"""Rules that the landed tables rarely exercise, on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from campusflow.functions.numeric import lenient_cast, parse_number
from campusflow.functions.text import capitalize_first, name_key
from campusflow.plans import growth, transfers
from campusflow.plans.extracts import SliceSpec
from conftest import rows

D = dt.date


def test_capitalized_text_keeps_its_whole_length(spark):
    long = spark.range(1).select(capitalize_first(F.repeat(F.lit("aB"), 600_000)).alias("t"))
    assert long.select(F.length("t")).first()[0] == 1_200_000


def test_recent_terms_reach_back_to_the_sunday_of_the_earlier_year(spark):
    # 2019-05-01 less four years is Friday 2015-05-01, whose Sunday is 2015-04-26.
    tests = spark.createDataFrame(
        [("Spring A", "4/26/2015"), ("Spring B", "4/25/2015")], "termname string, teststartdate string")
    columns = {"studentid": "long", "measurementscale": "string", "testritscore": "int", "testpercentile": "int",
               "grade": "int", "schoolname": "string"}
    full = tests.withColumns({c: F.lit(None).cast(t) for c, t in columns.items()})
    assert rows(growth.recent_terms(full, D(2019, 5, 1), 4), "termname") == [("Spring A",)]


def test_transfers_before_october_are_carried_into_the_grid(spark):
    cohort = spark.createDataFrame([(D(2018, 9, 3), 1)], "census_date date, schoolid long")
    daily = spark.createDataFrame(
        [(D(2018, 9, 3), 1, "2", D(2018, 9, 20), 1, 1), (D(2018, 9, 3), 1, "2", D(2018, 12, 5), 1, 2)],
        "census_date date, schoolid long, exitcode string, exit_date date, transfers long, running long")
    grid = {r.month_no: (r.month_start, r.transfers, r.running) for r in transfers.transfers_dense(daily, cohort).collect()}
    assert sorted(grid) == list(range(1, 13))
    assert grid[1] == (D(2018, 10, 1), None, 1) and grid[2][2] == 1
    assert grid[3] == (D(2018, 12, 1), 1, 2) and grid[12] == (D(2019, 9, 1), None, 2)


def test_column_slices_of_one_table_have_their_own_folders():
    assert SliceSpec("students", ("id",)).folder != SliceSpec("students", ("id", "dcid")).folder
    assert SliceSpec("students", ("id",)).folder == SliceSpec("students", ("id",)).folder


def test_white_space_of_any_kind_is_removed_from_names(spark):
    got = spark.createDataFrame([("\tSchool A \n",), (None,)], "t string").select(name_key("t")).collect()
    assert [r[0] for r in got] == ["school a", None]
    terms = spark.createDataFrame([("Fall 2018-2019",), ("\tFall 2018-2019",), ("Fall 2018-2019 \r",)], "termname string")
    assert rows(growth.export_terms(terms).select("term").distinct()) == [("Fall 2018-2019",)]


def test_only_whole_texts_are_numbers(spark):
    texts = {"1": 1.0, " 0.5 ": 0.5, "-2.": -2.0, ".5": 0.5, "1e2": 100.0, "1d": None, "2f": None, "NaN": None, "Infinity": None,
             "": None, "two": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == list(texts.values())
    cut = spark.createDataFrame([("-1.5",), ("1.9",), ("9007199254740993",), ("x",)], "t string").select(lenient_cast("t", "bigint"))
    assert [r[0] for r in cut.collect()] == [-1, 1, 9007199254740993, None]
