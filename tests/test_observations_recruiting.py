"""Staff roles, observations and recruiting on small made-up exports built in the test."""

from __future__ import annotations

import datetime as dt

import pytest

from campusflow.plans import observations as obs
from campusflow.plans import recruiting as rec
from conftest import rows

D, T = dt.date, dt.datetime
NETWORK = 1


@pytest.fixture(scope="module")
def staff(spark):
    wide = spark.createDataFrame(
        [("10", "Ann", "Lee", "Ann Lee", "1", None, "3", None, "0"),
         ("11", "Ben", "Ode", "Ben Ode", None, "1", None, "0", None),
         ("12", "Cat", "Poe", "Cat Poe", None, "1", None, "2", "0"),
         ("13", "Dan", "Roy", "Dan Roy", None, "1", None, None, "0")],
        "id string, fname string, lname string, full_name string, `group_access.1` string, `group_access.2` string, "
        "`roles.1.2016` string, `roles.2.2016` string, `roles.2.2017` string")
    parts = obs.normalize_users(wide)
    groups = spark.createDataFrame([(1, "Network"), (2, "North School")], "id long, name string")
    forms = spark.createDataFrame([
        (1, T(2016, 9, 6, 9, 0), "informal_obs", 2, 10, 11),
        (2, T(2016, 9, 6, 9, 0), "classroom_walk", 2, 10, 13),
        (3, T(2016, 10, 3, 14, 30), "other", 2, 12, 11),
        (4, T(2016, 10, 4, 8, 0), "goal_setting", 2, 12, 11),    # not an observation type
        (5, T(2016, 10, 5, 8, 0), "informal_obs", 1, 10, 11),    # network-level form
        (6, T(2016, 7, 1, 8, 0), "informal_obs", 2, 10, 11)],    # before the first day
        "id long, date timestamp_ntz, type string, group_ids long, author_ids long, topic_ids long")
    return parts, groups, forms


def test_normalize_users_splits_dotted_columns(staff):
    parts, _, _ = staff
    assert parts["users"].columns == ["id", "fname", "lname", "full_name"]
    assert rows(parts["group_access"]) == [(10, 1, "1"), (11, 2, "1"), (12, 2, "1"), (13, 2, "1")]
    assert (12, 2, 2016, "2") in rows(parts["roles"]) and len(rows(parts["roles"])) == 6


def test_roles_facts_and_counts(staff):
    parts, groups, forms = staff
    roles = obs.staff_roles(parts["users"], parts["roles"], 2016, NETWORK)
    assert rows(roles["admins"]) == [(12, 2)]  # role 3 in the network group does not count
    assert rows(roles["teachers"]) == [(10,), (11,), (13,)]
    facts = obs.observation_facts(forms, parts["users"], groups, D(2016, 8, 1), NETWORK, abbreviations={"North School": "NS"})
    assert rows(facts, "id") == [(1,), (2,), (3,)]
    assert rows(facts.select("month", "month_order").distinct()) == [("Oct", 2), ("Sep", 1)]
    act = obs.observer_activity(facts)["monthly"]
    assert rows(act, "author_ids", "month", "forms", "timestamps") == [(10, "Sep", 2, 1), (12, "Oct", 1, 1)]
    admin_act = obs.observer_activity(facts, roles["admins"])["monthly"]
    assert rows(admin_act, "author_ids") == [(12,)]
    counts = obs.teacher_observation_counts(facts)
    year = rows(counts.where("level = 'year'"), "topic_ids", "n")
    assert year == [(11, 2), (13, 1)]
    assert counts.where("level = 'month'").count() == 3
    cov = obs.recent_observation_coverage(facts, parts["roles"], parts["users"], groups, roles["teachers"],
                                          D(2016, 10, 12), 2016, NETWORK)
    assert rows(cov, "user_id", "n", "target_met") == [(11, 1, False)]
    targets = obs.observation_targets(facts, roles["admins"])
    assert rows(targets, "topic_ids", "n", "target", "target_met") == [(11, 2, 4, False), (13, 1, 4, False)]


@pytest.fixture(scope="module")
def sheets(spark):
    regs = spark.createDataFrame(
        [("North", "K", 100, 40, 45, None, 60), ("North", "5", 80, 70, 72, 75, 81), ("Region", None, 180, 110, 117, 120, 141)],
        "school string, gr string, `Overall Reg Goal` int, `# Reg as of 9/14` int, `# Reg as of 9/15` int, "
        "`# Reg as of 9/16` int, `# Reg as of 11/3` int")
    orig = spark.createDataFrame([("North", "K", "30", "---", "50"), ("North", "5", "60", "70", "75")],
                                 "school string, gr string, `Reg Goal 9/8` string, `Reg Goal 9/15` string, "
                                 "`Reg Goal 11/3` string")
    upd = spark.createDataFrame([("North", "K", 50, 70), ("North", "5", 72, 80)],
                                "school string, gr string, `Reg Goal 9/15` int, `Reg Goal 11/3` int")
    return regs, orig, upd


def test_weekly_actuals_keep_latest_date_of_week(sheets):
    regs, _, _ = sheets
    a = rec.weekly_actuals(regs, 2016)
    got = {(r.school, r.grade, r.date_eow): (r.date, r.actual) for r in a.collect()}
    # 14-16 September 2016 (Wed-Fri) fall in the week ending Friday 16 September; the 16th wins even when empty.
    assert got[("North", "K", D(2016, 9, 16))] == (D(2016, 9, 16), None)
    assert got[("North", "5", D(2016, 11, 4))] == (D(2016, 11, 3), 81)  # November read with two digits
    assert ("Region", "All", D(2016, 9, 16)) in got


def test_goals_attainment_progress_and_budget(sheets):
    regs, orig, upd = sheets
    goals = rec.splice_goals(orig, upd, 2016)
    assert rows(goals, "grade", "date", "goal") == [("5", D(2016, 9, 8), 60), ("5", D(2016, 9, 15), 72),
                                                   ("5", D(2016, 11, 3), 80), ("K", D(2016, 9, 8), 30),
                                                   ("K", D(2016, 9, 15), 50), ("K", D(2016, 11, 3), 70)]
    att = rec.goal_attainment(goals, rec.weekly_actuals(regs, 2016))
    status = {(r.grade, r.date_eow): r.status for r in att.collect()}
    assert status[("5", D(2016, 9, 16))] == "green"      # 75 / 72
    assert status[("5", D(2016, 11, 4))] == "green"      # 81 / 80
    assert status[("K", D(2016, 11, 4))] == "red"        # 60 / 70 is below 0.9
    assert status[("K", D(2016, 9, 16))] is None         # no actual that week
    prog = rows(rec.recruiting_progress(att), "school", "actual", "goal", "pct", "band")
    assert prog == [("North", 141, 180, 78.0, "gold")]
    budget = {(r.grade, r.date_eow): r.funding_gap for r in rec.budget_impact(att).collect()}
    assert budget[("5", D(2016, 11, 4))] == 7000.0
