"""Growth against norms: the normal CDF, missing norms, and pooled trends; all rows are made up for the tests."""

from __future__ import annotations

import math

import pytest

from campusflow.functions.stats import normal_cdf
from campusflow.jobs import growth as jobs
from campusflow.plans import growth as plan


def test_normal_cdf_matches_erf(spark):
    xs = [-6.0, -2.5, -1.0, -0.3, 0.0, 0.01, 0.5, 1.2815515655, 1.96, 3.3, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(normal_cdf("x")).collect()]
    for x, g in zip(xs, got):
        if x is None:
            assert g is None
        else:
            assert g == pytest.approx(0.5 * (1 + math.erf(x / math.sqrt(2))), abs=1e-7)


PAIRS = ("studentid long, measurementscale string, window string, start_year int, start_grade int, end_grade int, "
         "end_schoolname string, start_score int, end_score int, growth int, negative boolean")
NORMS = ("measurementscale string, growth_window string, start_grade int, start_score int, typical_growth double, "
         "growth_sd double, accelerated_growth double")


def pair(student, score, growth, school="S", subject="Mathematics", year=2017, grade=5):
    return (student, subject, "fall_spring", year, grade, grade, school, score, None if score is None else score + growth,
            growth, growth < 0)


def test_missing_norms_are_taken_from_the_nearest_score(spark):
    """Norms exist at 200, 203 and 204 only: gaps inside and at both ends."""
    norms = spark.createDataFrame(
        [("Mathematics", "fall_spring", 5, s, t, 5.0, t + 3.0) for s, t in [(200, 4.0), (203, 7.0), (204, 8.0), (200, 4.0)]]
        + [("Mathematics", "fall_spring", 6, 150, 1.0, 0.0, 2.0), ("Reading", "fall_winter", 5, 260, 1.0, 1.0, 1.0)], NORMS)
    want = {200: (200, 0), 201: (200, 1), 202: (203, 1), 203: (203, 0), 204: (204, 0), 209: (204, 5), 120: (200, 80), 300: (204, 96)}
    pairs = [pair(s, s, 6) for s in want] + [pair(1, None, 6), pair(2, 200, 6, subject="Reading"), pair(3, 151, 6, grade=6)]
    got = {r.studentid: r for r in plan.score_growth(spark.createDataFrame(pairs, PAIRS), norms).collect()}
    assert len(got) == len(pairs)
    assert {s: (got[s].norm_score, got[s].norm_distance) for s in want} == want
    assert (got[201].met_typical, got[202].met_typical, got[201].met_accelerated) == (True, False, False)
    assert got[201].growth_index == pytest.approx(0.4) and (got[200].end_year, got[200].cohort) == (2018, 2025)
    for student in (1, 2):
        assert got[student].met_typical is None and got[student].growth_percentile is None and got[student].norm_score is None
    assert got[3].met_typical and got[3].growth_index is None  # a norm without spread


def test_empty_norms_judge_nobody(spark):
    scored = plan.score_growth(spark.createDataFrame([pair(1, 200, 6)], PAIRS), spark.createDataFrame([], NORMS))
    row = plan.growth_summary(scored).first()
    assert (row.students, row.no_norm, row.nearest_norm, row.pct_typical, row.median_growth) == (1, 1, 0, None, 6.0)


@pytest.fixture()
def scored(spark):
    """North A grew by 1 to 30 and North B by 101 to 110; all norms expect 15."""
    norms = spark.createDataFrame([("Mathematics", "fall_spring", g, 200, 15.0, 5.0, 100.0) for g in (5, 6)], NORMS)
    pairs = ([pair(i, 200, i, "North A ") for i in range(1, 31)] + [pair(i, 200, i, "North B\t") for i in range(101, 111)]
             + [pair(i, 200, i, "North A", year=2018, grade=6) for i in range(20)] + [pair(i, 201, 20, "South") for i in range(50)])
    return plan.score_growth(spark.createDataFrame(pairs, PAIRS), norms)


def test_trend_pools_students_of_a_campus(scored):
    def trend(*args, **kw):
        return {(r.campus, r.group_value, r.end_year): (r.students, r.value, r.current_grade)
                for r in plan.growth_trend(scored, *args, campus_pattern="North|South", **kw).collect()}

    # The median of all 40 students of the campus, not a mean of its schools' medians.
    assert trend("median_growth") == {("North", 5, 2018): (40, 20.5, None), ("South", 5, 2018): (50, 20.0, None)}
    assert trend("pct_typical")["North", 5, 2018] == (40, pytest.approx(26 / 40), None)
    assert trend("pct_typical", "cohort", min_n=1, schools=["North"]) == {
        ("North", 2025, 2018): (40, pytest.approx(0.65), 6), ("North", 2025, 2019): (20, pytest.approx(5 / 20), 6)}


def test_growth_jobs_run(spark, small_dir):
    summary = jobs.growth_summary(spark, small_dir)
    assert summary.where("students <= 0 OR no_norm > 0").count() == 0 and summary.where("nearest_norm > 0").count() > 0
    assert jobs.growth_trend(spark, small_dir, min_n=1).count() > 0


def test_rows_of_a_term_are_not_gathered_to_find_recent_terms(spark, capsys):
    results = spark.createDataFrame([("Fall 2018-2019", "9/3/2018"), ("Fall 2008-2009", "9/3/2008")], "termname string, teststartdate string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    try:
        recent = plan.results_of_recent_terms(results, "2019-01-01")
        assert [r.termname for r in recent.collect()] == ["Fall 2018-2019"]
        capsys.readouterr()
        recent.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in capsys.readouterr().out
