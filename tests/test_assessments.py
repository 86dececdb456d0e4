"""Curriculum assessments on small made-up responses, with branch sums checked against a plain walk of the tree."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow.operators.hierarchy import ancestors
from campusflow.plans import assessments as asm
from campusflow.schemas import schema_of
from conftest import rows

D = dt.date


def response(test, title, student, day=D(2018, 9, 10), percent=70.0, standards=()):
    return (test, title, student, None if student == 102 else 9000 + student, day, percent, list(standards))


def standard(number, parent=None, mastered=None, points=0.0, possible=0.0):
    return (number, f"C{number}", parent, 1 if parent is None else 2, f"about {number}", mastered, points, possible)


@pytest.fixture(scope="module")
def roster(spark):
    students = spark.createDataFrame([(9100, "Ray, Ana", 5, 1001, "R1"), (9101, "Lin, Bo", 5, 1001, "R1"), (9103, "Fox, Cy", 5, 1002, None)],
                                     "student_number long, lastfirst string, grade_level int, schoolid long, home_room string")
    return students, spark.createDataFrame([(1001, "NS"), (1002, "SS")], "schoolid long, schoolabbreviation string")


def responses(spark, items):
    return spark.createDataFrame(items, schema_of("assessment_response"))


def test_titles_follow_the_rules(spark):
    want = {
        "SY18-19 Eastwind G5 M2 Topic B": ("Eastwind", 5, "M2", "TA", "B", None, "Eastwind 5 M2 TA B"),
        "SY17-18 Lumen GK M1 Checkpoint 2 OER": ("Lumen", 0, "M1", "Checkpoint", "2", "OER", "Lumen K M1 Checkpoint 2 OER"),
        "SY18-19 Eastwind G8 M12 EOM (Paper Administration)": ("Eastwind", 8, "M12", "EOM", None, None, "Eastwind 8 M12 EOM"),
        "SY18-19 Lumen G1 M1 MM SR": ("Lumen", 1, "M1", "MM", None, "SR", "Lumen 1 M1 MM SR"),
        "Eastwind Practice 13": (None,) * 7, "SY18-19 Eastwind G5 M2": (None,) * 7, "SY18-19 Other G5 M2 MM": (None,) * 7, "": (None,) * 7}
    got = {r[0]: tuple(r)[1:] for r in asm.classify_titles(spark.createDataFrame([(t,) for t in want], "title string")).collect()}
    assert got == want
    quiz = (asm.TitleRule("Quiz", r"^(?<curriculum>\w+) quiz (?<number>\d+)$"),)
    other = asm.classify_titles(spark.createDataFrame([("Aurora quiz 7",)], "title string"), quiz).first()
    assert (other.curriculum, other.type, other.type_number, other.module) == ("Aurora", "Quiz", "7", None)


def test_summary_catalog_and_what_is_left_out(spark, roster):
    students, schools = roster
    topic, final = "SY18-19 Eastwind G5 M10 Topic A", "SY18-19 Eastwind G5 M2 EOM"
    df = responses(spark, [
        response(1, topic, 100, percent=61.0), response(1, topic, 100, percent=61.0), response(1, topic, 101, D(2018, 9, 12), 50.0),
        response(1, topic, 102), response(1, topic, 103, percent=None), response(2, final, 100), response(5, final + " (Paper Administration)", 101),
        response(6, final, 100, D(2018, 7, 31)), response(7, "Reading Log 1", 100), response(7, "Reading Log 1", 101)])
    classified = asm.classify_assessments(df, students, D(2018, 8, 1))
    assert classified.count() == 6
    summary = asm.assessment_summary(classified, schools)
    got = {(r.assessment_id, r.school): (r.n_students, r.n_bm, r.pct_bm, r.avg_pct_correct, r.date_taken_2) for r in summary.collect()}
    assert got == {(1, "NS"): (2, 1, 0.5, 55.5, D(2018, 9, 12)), (1, "SS"): (1, 0, 0.0, None, D(2018, 9, 10)),
                   (5, "NS"): (1, 1, 1.0, 70.0, D(2018, 9, 10))}  # of one test's two versions the later id stays
    catalog = asm.assessment_catalog(summary)
    assert rows(catalog, "test_order", "short_name", "assessment_id") == [(1, "M2 EOM", 5), (2, "M10 TA A", 1)]
    assert rows(asm.unclassified_titles(df), "title", "assessments", "responses") == [("Reading Log 1", 1, 2)]


def test_points_roll_up_to_all_standards_above(spark, roster):
    students, schools = roster
    draw = random.Random(4)
    parent = {n: draw.choice([None, *range(1, n)]) if n > 1 else None for n in range(1, 25)}
    untested = {2, 5}
    items, own, judged = [], defaultdict(lambda: [0, 0, 0.0, 0.0]), defaultdict(int)
    for test in (1, 2):
        for student, school in ((100, 1001), (101, 1001), (102, None), (103, 1002)):
            chosen = []
            for n in draw.sample(sorted(set(parent) - untested), 12):
                possible = draw.choice([0.0, 2.0, 4.0])
                points = float(draw.randint(0, int(possible)))
                mastered = points * 2 > possible if possible else None
                chosen.append(standard(n, parent[n], mastered, points, possible))
                if school:
                    o = own[school, test, n]
                    o[:] = o[0] + 1, o[1] + bool(mastered), o[2] + points, o[3] + possible
                    judged[school, test, n] += mastered is not None
            items += [response(test, "t", student, standards=chosen)] * (1 + (student == 101))  # one response landed twice
    seen = {n for _, _, n in own}
    branch = defaultdict(lambda: [0.0, 0.0])
    for (school, test, n), (_, _, points, possible) in own.items():
        at = n
        while at is not None:
            branch[school, test, at][0] += points
            branch[school, test, at][1] += possible
            at = parent[at] if at in seen else None
    got = {(r.schoolid, r.assessment_id, r.standard_id): r for r in
           asm.standard_mastery(responses(spark, items), students, schools, digits=6).collect()}
    assert set(got) == set(branch)
    for key, r in got.items():
        assert [r.branch_points, r.branch_possible] == branch[key]
        n, mastered, points, possible = own.get(key, [0, 0, None, None])
        assert (r.n_students, r.sum_mastered, r.sum_points, r.points_possible) == (n, mastered, points, possible)
        assert r.pct_mastered == (pytest.approx(mastered / judged[key], abs=1e-6) if judged[key] else None)


def test_ancestors_end_in_circles(spark):
    links = spark.createDataFrame([(1, None), (2, 1), (3, 2), (7, 8), (8, 7), (9, 99), (5, 5)], "n long, up long")
    got = rows(ancestors(links, "n", "up"))
    assert set(got) == {(1, 1, 0), (2, 2, 0), (2, 1, 1), (3, 3, 0), (3, 2, 1), (3, 1, 2), (7, 7, 0), (7, 8, 1), (8, 8, 0), (8, 7, 1),
                        (9, 9, 0), (9, 99, 1), (99, 99, 0), (5, 5, 0)} and len(got) == 14


def test_profile_and_matrix(spark, roster):
    students, schools = roster
    df = responses(spark, [response(1, "t", 100, standards=[standard(7, None, True, 2.0, 3.0), standard(8)]),
                           response(1, "t", 101, standards=[standard(7, None, False, 0.0, 3.0)])])
    mastery = asm.standard_mastery(df, students, schools)
    assert rows(asm.standard_profile(mastery, 1, min_n=2), "standard_id", "measure", "value") == [(7, "pct_correct", 0.3), (7, "pct_mastered", 0.5)]
    assert asm.standard_results(df).count() == 3
    summary = spark.createDataFrame([
        ("NS", 5, "Eastwind", "TA", "late test", D(2017, 11, 1), 20, 0.5), ("NS", 5, "Eastwind", "TA", "early test", D(2017, 9, 1), 20, 0.25),
        ("SS", 5, "Eastwind", "TA", "early test", D(2017, 9, 3), 10, 1.0)],
        "school string, grade_level int, curriculum string, type string, test_name string, date_taken_1 date, n_students long, pct_bm double")
    matrix = asm.assessment_matrix(summary, 5, "Eastwind", ["TA"])
    assert matrix.columns == ["school", "early test", "late test"] and rows(matrix) == [("NS", 25.0, 50.0)]


def test_descriptions_stay_out_of_the_summed_results(spark, monkeypatch, capsys):
    """Their texts would have to be sorted with every result."""
    planned = []
    monkeypatch.setattr(asm, "materialize", lambda df: planned.append(df) or df)
    responses = spark.createDataFrame([response(1, "t", 101, standards=[standard(1, None, True, 1.0, 2.0)])] * 2, schema_of("assessment_response"))
    students = spark.createDataFrame([(9101, "Ames, Kim", 3, 7, "A")], "student_number long, lastfirst string, grade_level int, schoolid long, home_room string")
    mastery = asm.standard_mastery(responses, students, spark.createDataFrame([(7, "OAK")], "schoolid long, schoolabbreviation string"))
    assert rows(mastery, "standard_id", "description", "n_students", "sum_points") == [(1, "about 1", 1, 1.0)]
    capsys.readouterr()
    planned[0].explain()
    assert "max(struct" not in capsys.readouterr().out


@pytest.mark.parametrize("max_repeated", [10, 1])
def test_copies_of_a_response_count_once(spark, max_repeated):
    items = [(1, 100), (1, 101), (2, 100), (2, None), (None, 100)]
    df = spark.createDataFrame(items + items[2:] * 2, "assessment_id long, student_id long")
    assert rows(asm.unique_responses(df, max_repeated)) == rows(spark.createDataFrame(items, df.schema))


def test_only_repeated_responses_leave_the_task_that_reads_them(spark):
    read = spark.range(0, 400, 1, 4).select((F.col("id") % 7).alias("assessment_id"), F.col("id").alias("student_id"), F.spark_partition_id().alias("task"))
    kept = asm.unique_responses(read.union(read.where("student_id = 5")))
    tasks = kept.where("student_id <> 5").select("task", F.spark_partition_id().alias("now")).distinct()
    assert kept.count() == 400
    assert tasks.count() == 4 and tasks.select("now").distinct().count() == 4
