"""College outcomes on small, made-up alumni records built in the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from campusflow.plans import colleges as plan
from campusflow.schemas import schema_of
from conftest import rows

D = dt.date
SCHOOLS = [("s0", "Own School", "School", "Network School", None, None), ("s1", "Harbor Street", "School", "Charter Public School", None, None),
           ("s2", "City High", "School", "Former Network School", None, None), ("c1", "Top U", "College", "Private 4 yr", 90.0, 85.0),
           ("c2", "Mid U", "College", "Public 4 yr", 70.0, 75.0), ("c3", "Local CC", "College", "Public 2 yr", 30.0, 74.5),
           ("c4", "New U", "College", "Public 4 yr", 60.0, None), ("c5", "Odd U", "College", None, 60.0, 50.0)]


def application(number, school, decision="Accepted", matriculation=None, submission="Submitted", deleted=False):
    return (f"a{number}", school, submission, decision, matriculation, deleted)


def enrollment(number, school, start, level="College", status="Attending", grade=None):
    return (f"e{number}", school, level, status, start, grade)


@pytest.fixture(scope="module")
def build(spark):
    def make(people: dict):
        """``people`` maps an id to its class, applications and enrollments."""
        contacts = spark.createDataFrame([(i, f"First {i}", i, "Last", "u1", p[0], "s1") for i, p in people.items()],
                                         "id string, name string, first_name string, last_name string, owner_id string, hs_class int, currently_enrolled_school_c string")
        records = spark.createDataFrame([(i, p[1], p[2]) for i, p in people.items() if p[1] is not None], schema_of("alumni_record"))
        return plan.alumni(records, contacts, spark.createDataFrame(SCHOOLS + SCHOOLS[:1], schema_of("account")))
    return make


def test_undermatch_bounds_and_repeated_elements(build):
    three = [application(1, "c1"), application(2, "c2"), application(3, "c3")]
    people = build({
        "below": (2018, three, [enrollment(1, "c2", D(2018, 9, 1))]),  # exactly 10 points below the best
        "near": (2018, three + [application(4, "c4")], [enrollment(1, "c1", D(2018, 9, 1), status="Withdrawn"), enrollment(2, "c4", None)]),
        "twice": (2018, three[:2] + three[:2], [enrollment(1, "c3", D(2018, 9, 1))]),  # two acceptances, each landed twice
        "deleted": (2018, three[:2] + [application(3, "c3", deleted=True)], [enrollment(1, "c3", D(2018, 9, 1))]),
        "gone": (2018, three, [enrollment(1, "c3", D(2018, 9, 1), status="Graduated")]),
        "both": (None, three, [enrollment(1, "c1", D(2018, 9, 1)), enrollment(2, "c3", D(2019, 9, 1)), enrollment(2, "c3", D(2019, 9, 1))]),
        "empty": (2018, [], []), "unknown": (2018, None, None)})
    got = rows(plan.college_undermatch(people), "id", "acceptances", "best_accepted_ecc", "enrolled_school", "undermatch_bound", "undermatched")
    assert got == sorted([("below", 3, 85.0, "Mid U", 85.0, True), ("near", 4, 85.0, "Top U", 95.0, False),
                          ("both", 3, 85.0, "Top U", 95.0, True), ("both", 3, 85.0, "Local CC", 84.5, True)])
    options = plan.college_options(people).where("id IN ('below', 'near')")
    assert rows(options, "id", "school_name", "distance", "match", "enrolled") == sorted([
        ("below", "Top U", 0.0, True, False), ("below", "Mid U", 10.0, True, True), ("below", "Local CC", 10.5, False, False),
        ("near", "Top U", 0.0, True, True), ("near", "Mid U", 10.0, True, False), ("near", "Local CC", 10.5, False, False),
        ("near", "New U", None, None, False)], key=str)


def test_melt_at_the_first_of_october(build):
    four, two = application(1, "c1", matriculation="Intent to Enroll"), application(2, "c3", matriculation="Intent to Enroll")
    people = build({
        "in_time": (2018, [four], [enrollment(1, "c2", D(2018, 10, 1))]), "late": (2018, [four], [enrollment(1, "c2", D(2018, 10, 2))]),
        "to_two": (2018, [four, four, two], [enrollment(2, "c2", D(2018, 9, 20)), enrollment(1, "c3", D(2018, 9, 1))]),
        "never": (2018, [two], [enrollment(1, "c3", D(2018, 9, 1), status="Did Not Enroll"), enrollment(2, "s1", D(2018, 9, 1), "High School")]),
        "odd": (2019, [four], [enrollment(1, "c5", D(2019, 9, 1), status=None)]), "no_class": (None, [four], []),
        "declined": (2019, [application(1, "c1", matriculation="Declined")], [])})
    got = rows(plan.intent_outcomes(people), "id", "intended_school", "enroll_date", "melted", "melted_to_two")
    assert got == sorted([
        ("in_time", "Top U", D(2018, 10, 1), False, False), ("late", "Top U", None, True, None), ("to_two", "Top U", D(2018, 9, 1), False, True),
        ("to_two", "Local CC", D(2018, 9, 1), False, None), ("never", "Local CC", None, True, None), ("odd", "Top U", D(2019, 9, 1), False, True)])
    assert rows(plan.summer_melt(people)) == [(2018, 5, 2, 40.0), (2019, 1, 0, 0.0)]
    assert rows(plan.four_to_two_melt(people)) == [(2018, 3, 1, 33.0), (2019, 1, 1, 100.0)]


def test_timeline_with_equal_starts_and_late_ones(build):
    people = build({"p": (2015, [], [
        enrollment(1, "s0", D(2014, 8, 1), "High School"), enrollment(2, "c1", D(2015, 8, 1)), enrollment(4, "c3", D(2016, 8, 1)),
        enrollment(3, "c2", D(2016, 8, 1), status="Graduated"), enrollment(5, "c5", D(2017, 8, 1), status="Unknown"),
        enrollment(6, "c4", D(2018, 8, 1)), enrollment(7, "c4", D(2019, 8, 1)), enrollment(8, "c4", None)]), "q": (2015, [], [])})
    got = rows(plan.enrollment_timeline(people, D(2019, 5, 1)), "item_id", "start", "end", "content")
    assert got == [("p_1", D(2015, 8, 1), D(2016, 8, 1), "Top U"), ("p_2", D(2016, 8, 1), D(2017, 8, 1), "Mid U"),
                   ("p_3", D(2016, 8, 1), D(2017, 8, 1), "Local CC"), ("p_5", D(2018, 8, 1), D(2019, 5, 1), "New U")]
    assert rows(plan.enrollment_timeline(people, D(2016, 8, 1), ["Graduated"]), "item_id", "end") == [("p_2", D(2016, 8, 1))]


def test_pathway_tree_equals_plain_counting(build):
    draw = random.Random(8)
    labels = {"s1": "charter_public_school", "c1": "private_4_yr", "c2": "public_4_yr", "c3": "public_2_yr"}
    people, paths = {}, {}
    for k in range(60):
        schools = draw.choices(["s0", "s1", "s2", "c1", "c2", "c3", "c5"], k=draw.randint(0, 5))
        visits = [enrollment(i, s, D(2010 + i, 8, 1)) for i, s in enumerate(schools)]
        draw.shuffle(visits)
        people[f"p{k}"] = (2015, [], visits + visits[:1])
        paths[f"p{k}"] = [labels[s] for s in schools if s in labels]
    steps = plan.pathways(build(people))
    begun = Counter("-".join(p[:i]) for p in paths.values() for i in range(1, len(p) + 1))
    ended = Counter("-".join(p) for p in paths.values())
    got = plan.enrollment_pathways(steps).collect()
    assert {r.path: (r.people, r.ended_here) for r in got} == {p: (n, ended[p]) for p, n in begun.items()} and len(got) == len(begun)
    assert all(r.parent == (r.path.rpartition("-")[0] or None) and r.depth == r.path.count("-") + 1 for r in got)
    wanted = ["public_2_yr", "public_4_yr"]
    members = {i for i, p in paths.items() if any(p[k:k + 2] == wanted for k in range(len(p)))}
    assert {r.id for r in plan.pathway_members(steps, wanted).collect()} == members and members
    assert plan.pathway_members(steps, ["public_2"]).count() == 0  # not a whole step


def test_applications_and_first_schools(build, spark):
    people = build({
        "p": (2019, [application(1, "c1"), application(2, "c2", submission="In Progress"), application(3, "c3", submission=None), application(4, "c1", deleted=True)],
              [enrollment(1, "s1", D(2015, 8, 1), "High School", "Graduated", 5), enrollment(2, "c1", D(2019, 8, 1))]),
        "q": (2019, [application(5, "c2", submission="Wishlist")], [enrollment(3, "c1", D(2019, 8, 1), status="Withdrawn"), enrollment(4, "c2", D(2019, 8, 1))]),
        "r": (2019, None, None), "s": (2018, [application(6, "c1")], [])})
    facts = plan.application_facts(people, spark.createDataFrame(SCHOOLS, schema_of("account")), 2019)
    assert rows(facts, "id", "application_id", "school") == [("p", "a1", "Harbor Street"), ("p", "a2", "Harbor Street"), ("p", "a3", "Harbor Street"),
                                                             ("q", "a5", "Harbor Street"), ("r", None, "Harbor Street")]
    counts = {(r.id, r.status): (r.n, r.nothing_submitted) for r in plan.application_status_counts(facts).collect()}
    assert len(counts) == 12 and counts["p", "no_status"] == (1, False) and counts["q", "wishlist"] == (1, True) and counts["r", "no_status"] == (0, True)
    assert rows(plan.application_funnel(facts), "status", "people") == [("in_progress_or_wishlist", 1), ("none", 1), ("submitted", 1)]
    history = plan.enrollment_history(people, ["Top U"])
    assert rows(history, "enrollment_id", "node_grade", "partner", "type_partner")[:2] == [("e1", 8, False, "Charter Public School"), ("e2", None, True, "Partner")]
    assert rows(plan.first_school_outcomes(people, ["Top U"])) == [("Attending", False, 1), ("Graduated", False, 1), ("Withdrawn", True, 1)]
    notes = spark.createDataFrame([("p", 7)], "contact_c string, contacts long")
    assert rows(plan.school_transitions(people, notes), "id", "school_name", "transitions", "contacts") == [("p", "Top U", 2, 7), ("q", "Mid U", 2, 0)]
