"""Alumni outreach reports and per-series models on small notes and series made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.jobs import alumni as jobs
from campusflow.operators import models
from campusflow.plans import alumni
from conftest import rows

D = dt.date
NOTE_DDL = "id string, contact_c string, created_by_id string, date_c date, status_c string, subject_c string"
CONTACT_DDL = "id string, hs_class int"


def _facts(spark, notes, contacts):
    return alumni.noted_contacts(spark.createDataFrame(notes, NOTE_DDL), spark.createDataFrame(contacts, CONTACT_DDL))


def test_status_normalised_and_copies_counted_once(spark):
    notes = [("n1", "p1", "c1", D(2019, 1, 2), "successful", "s"),
             ("n1", "p1", "c1", D(2019, 1, 2), "successful", "s"),   # landed twice
             ("n2", "p1", "c1", D(2019, 1, 3), "Successful ", "s"),
             ("n3", "p1", "c1", D(2019, 1, 4), " Left message ", "s"),
             ("n4", "p1", "c1", D(2019, 1, 5), None, "s"),
             ("n5", "p9", "c1", D(2019, 1, 5), "Outreach", "s")]      # no such alumnus
    facts = alumni.contact_facts(spark.createDataFrame(notes, NOTE_DDL),
                                 spark.createDataFrame([("p1", None)], CONTACT_DDL))
    assert rows(facts) == rows(spark.createDataFrame(
        [(None, "p1", "Successful", "c1", 2), (None, "p1", "Left message", "c1", 1), (None, "p1", None, "c1", 1)],
        "hs_class int, contact_c string, status string, created_by_id string, notes long"))


def test_series_counts_distinct_daily_contacts(spark):
    notes = [("n1", "p1", "c1", D(2019, 1, 2), "Successful", "s"),
             ("n2", "p1", "c1", D(2019, 1, 2), "successful", "s"),   # same person, day, counselor, status
             ("n3", "p2", "c1", D(2019, 1, 2), "Outreach", "s"),
             ("n4", "p2", "c1", D(2019, 1, 2), "Unsuccessful", "s"),
             ("n5", "p2", "c1", D(2019, 1, 3), None, "s")]
    s = alumni.contact_series(_facts(spark, notes, [("p1", 2020), ("p2", 2021)]))
    assert rows(s) == [(D(2019, 1, 2), 1, 1, 3)]


def test_cumulative_reach_first_success_per_calendar_year(spark):
    notes = [("n1", "p1", "c1", D(2016, 12, 30), "Successful", "s"),
             ("n2", "p1", "c1", D(2016, 12, 31), "Successful", "s"),
             ("n3", "p1", "c1", D(2017, 1, 2), "Successful", "s"),
             ("n4", "p2", "c1", D(2017, 1, 5), "Successful", "s"),
             ("n5", "p3", "c1", D(2017, 1, 5), "Successful", "s")]     # current 8th-grade class
    reach = alumni.cumulative_reach(_facts(spark, notes, [("p1", 2015), ("p2", None), ("p3", 2021)]),
                                    D(2017, 3, 1))
    assert rows(reach) == [(D(2016, 12, 30), 2016, 1, 1), (D(2017, 1, 2), 2017, 1, 1), (D(2017, 1, 5), 2017, 1, 2)]


def test_first_touch_outreach_then_success(spark):
    notes = [("a1", "p1", "c1", D(2019, 1, 2), "Outreach", "s"),
             ("a2", "p1", "c2", D(2019, 1, 3), "Successful", "s"),
             ("a3", "p1", "c1", D(2019, 1, 4), "Successful", "s"),
             ("b1", "p2", "c1", D(2019, 1, 2), "Successful", "s"),
             ("b2", "p2", "c1", D(2019, 1, 3), "Outreach", "s"),
             ("c2", "p3", "c1", D(2019, 1, 2), "Successful", "s"),   # same day: outreach sorts first
             ("c1", "p3", "c1", D(2019, 1, 2), "Outreach", "s"),
             ("d1", "p4", "c1", D(2018, 7, 1), "Successful", "s"),   # before start
             ("d2", "p4", "c1", D(2019, 1, 9), "Outreach", "s")]     # outreach never followed by success
    contacts = [("p1", 2020), ("p2", 2020), ("p3", 2021), ("p4", None)]
    ft = alumni.first_touch(_facts(spark, notes, contacts), D(2018, 8, 1))
    assert rows(ft, "contact_c", "touch", "note_id") == [
        ("p1", "first", "a1"), ("p1", "first_success", "a2"), ("p2", "first", "b1"),
        ("p3", "first", "c1"), ("p3", "first_success", "c2"), ("p4", "first", "d2")]


def test_contact_kpis_windows_and_goals(spark):
    as_of = D(2019, 3, 13)  # a Wednesday; its week starts Sunday 10 March
    notes = [("n1", "p1", "c1", D(2019, 3, 10), "Successful", "s"),
             ("n2", "p2", "c1", D(2019, 3, 9), "Successful", "s"),
             ("n3", "p3", "c1", D(2019, 2, 11), "Successful", "s"),   # 30 days before as_of
             ("n4", "p4", "c1", D(2019, 2, 10), "Successful", "s"),
             ("n5", "p5", "c1", D(2019, 3, 14), "Successful", "s"),   # after as_of
             ("n6", "p1", "c2", D(2019, 3, 12), "Outreach", "s")]
    contacts = [(f"p{i}", 2020) for i in range(1, 6)]
    k = alumni.contact_kpis(_facts(spark, notes, contacts), as_of, D(2018, 8, 1))
    r = k.collect()
    assert len(r) == 1
    assert (r[0].week, r[0].month, r[0].year) == (1, 3, 4)
    assert (r[0].week_goal, r[0].month_goal) == (7.0, 53.0)
    assert r[0].year_goal == pytest.approx(739 / 6)
    assert not r[0].week_met


def test_contact_volume_range_and_goal(spark):
    notes = [("n1", "p1", "c1", D(2019, 3, 13), "Successful", "s"),
             ("n2", "p2", "c1", D(2019, 3, 13), "outreach", "s"),
             ("n3", "p3", "c1", D(2019, 3, 13), "Unsuccessful", "s"),
             ("n4", "p3", "c1", D(2018, 12, 13), "Successful", "s"),   # exactly 90 days back
             ("n5", "p3", "c1", D(2018, 12, 12), "Successful", "s")]
    v = alumni.contact_volume(spark.createDataFrame(notes, NOTE_DDL), D(2019, 3, 13))
    assert rows(v) == [("c1", D(2018, 12, 13), 1, False), ("c1", D(2019, 3, 13), 2, True)]


def test_quadratic_projection_example_and_polyfit(spark):
    base = D(2019, 1, 1)
    pts = [("a", base + dt.timedelta(days=i), float(v)) for i, v in enumerate([1, 4, 9])]
    rng = np.random.default_rng(7)
    days_b = np.sort(rng.choice(60, 20, replace=False))
    y_b = 3 + 0.5 * days_b + 0.02 * days_b ** 2 + rng.normal(0, 1, len(days_b))
    pts += [("b", base + dt.timedelta(days=int(d)), float(v)) for d, v in zip(days_b, y_b)]
    pts += [("c", base, 1.0), ("c", base, 2.0), ("c", base + dt.timedelta(days=1), 3.0)]  # two distinct dates
    series = spark.createDataFrame(pts, "k string, ds date, y double")
    targets = spark.createDataFrame([(k, base + dt.timedelta(days=d)) for k in "abc" for d in (3, 70)],
                                    "k string, ds date")
    out = {(r.k, (r.ds - base).days): r.yhat for r in
           models.quadratic_projection(series, ["k"], base, base + dt.timedelta(days=96), targets).collect()}
    assert out[("a", 3)] == pytest.approx(16.0)
    coef = np.polyfit(days_b.astype(float), y_b, 2)
    assert out[("b", 70)] == pytest.approx(np.polyval(coef, 70.0), rel=1e-9)
    assert out[("c", 3)] is None


def test_goal_line(spark):
    g = models.goal_line(spark, [D(2019, 1, 1)], days=3, per_day=7.7)
    assert rows(g) == [(D(2019, 1, 1), 0.0), (D(2019, 1, 2), 7.7), (D(2019, 1, 3), 15.4)]


def test_holidays_by_rule_and_expansion(spark):
    years = spark.createDataFrame([(2018,)], "year int")
    h = {r.holiday: (r.ds, r.upper_window) for r in models.school_holidays(years).collect()}
    assert h["labor day"][0] == D(2018, 9, 3)
    assert h["thanksgiving"] == (D(2018, 11, 22), 4)
    assert h["mlk day"][0] == D(2018, 1, 15)
    assert h["memorial day"][0] == D(2018, 5, 28)
    hol = spark.createDataFrame([("x", D(2018, 1, 1), None, 2)], "holiday string, ds date, lower_window int, upper_window int")
    assert rows(models.expand_holidays(hol)) == [("x", D(2018, 1, 1), 0), ("x", D(2018, 1, 2), 1), ("x", D(2018, 1, 3), 2)]


def test_forecast_recovers_planted_effects(spark):
    start = D(2017, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(2 * 365)]
    holiday_days = {D(2017, 7, 4), D(2018, 7, 4)}
    weekday_effect = {1: -3.0, 7: -3.0}  # Sunday and Saturday quieter
    rng = np.random.default_rng(1)
    data = []
    for series, slope in (("s1", 0.02), ("s2", -0.01)):
        for i, d in enumerate(days):
            y = 20 + slope * i + weekday_effect.get((d.isoweekday() % 7) + 1, 0.0)
            y += 8.0 if d in holiday_days else 0.0
            data.append((series, d, float(y + rng.normal(0, 0.2))))
    sdf = spark.createDataFrame(data, "series string, ds date, y double")
    hol = spark.createDataFrame([("july 4", D(2017, 7, 4)), ("july 4", D(2018, 7, 4)), ("july 4", D(2019, 7, 4))],
                                "holiday string, ds date")
    fc = models.forecast(sdf, ["series"], hol, periods=30).cache()
    assert fc.where("is_forecast").count() == 60
    hist = fc.where("not is_forecast").select(F.max(F.abs(F.col("y") - F.col("yhat")))).first()[0]
    assert hist < 1.5
    h = fc.where((F.col("ds") == D(2018, 7, 4))).select("series", "holidays").collect()
    assert all(6.0 < r.holidays < 10.0 for r in h)
    future = {(r.series, r.ds): r.yhat for r in fc.where("is_forecast").collect()}
    last = len(days) - 1
    for series, slope in (("s1", 0.02), ("s2", -0.01)):
        d = days[-1] + dt.timedelta(days=10)  # a Thursday, no holiday
        expected = 20 + slope * (last + 10)
        assert future[(series, d)] == pytest.approx(expected, abs=1.0)
    comp = models.forecast_components(fc, ["series"])
    weekly = {r.weekday: r.value for r in comp.where("series = 's1' and component = 'weekly'").collect()}
    assert len(weekly) == 7
    assert weekly[1] - weekly[4] == pytest.approx(-3.0, abs=0.5)
    # The planted effect lies within its own bounds, which are narrower than those of the forecast.
    effects = comp.where("component = 'holidays'").join(fc.select("series", "ds", "yhat_lower", "yhat_upper"), ["series", "ds"])
    for r in effects.where(F.col("ds") == D(2018, 7, 4)).collect():
        assert r.lower < 8.0 < r.upper and r.upper - r.lower < r.yhat_upper - r.yhat_lower
    assert effects.where("ds = DATE '2018-07-05' AND (lower <> 0 OR upper <> 0)").count() == 0
    assert comp.where("component IN ('trend', 'weekly', 'yearly') AND NOT (lower < value AND value < upper)").count() == 0
    lower_ok = fc.where("is_forecast and not (yhat_lower < yhat and yhat < yhat_upper)").count()
    assert lower_ok == 0


def test_reach_against_goal_carries_count_forward(spark):
    reach = spark.createDataFrame([(D(2019, 1, 2), 2019, 2, 2), (D(2019, 1, 4), 2019, 1, 3)],
                                  "date_c date, year int, reached long, cumulative long")
    goal = models.goal_line(spark, [D(2019, 1, 1)], days=5, per_day=1.0)
    proj = spark.createDataFrame([(2019, D(2019, 1, 3), 2.5)], "year int, ds date, yhat double")
    got = rows(alumni.reach_against_goal(reach, goal, proj), "ds", "cumulative", "yhat")
    assert got == [(D(2019, 1, 1), 0, None), (D(2019, 1, 2), 2, None), (D(2019, 1, 3), 2, 2.5),
                   (D(2019, 1, 4), 3, None), (D(2019, 1, 5), 3, None)]


def test_first_touch_counts(spark):
    touches = spark.createDataFrame([("p1", "first", "a", D(2019, 1, 2), "Outreach", "c1", 2020),
                                     ("p2", "first", "b", D(2019, 1, 2), "Outreach", "c1", 2021),
                                     ("p1", "first_success", "c", D(2019, 1, 3), "Successful", "c1", 2020)],
                                    "contact_c string, touch string, note_id string, date_c date, status string, "
                                    "created_by_id string, hs_class int")
    assert rows(alumni.first_touch_counts(touches)) == [(D(2019, 1, 2), "Outreach", "c1", 2),
                                                        (D(2019, 1, 3), "Successful", "c1", 1)]
    assert len(rows(alumni.first_touch_counts(touches, "both"))) == 3


def test_forecast_held_out_accuracy_beats_the_mean(spark):
    start = D(2017, 8, 1)
    rng = np.random.default_rng(11)
    days = [start + dt.timedelta(days=i) for i in range(400)]
    truth = {d: 10 + 0.01 * i + (4.0 if d.weekday() < 5 else -6.0) + rng.normal(0, 1.0) for i, d in enumerate(days)}
    train, held = days[:370], days[370:]
    sdf = spark.createDataFrame([("s", d, float(truth[d])) for d in train], "series string, ds date, y double")
    fc = {r.ds: r.yhat for r in models.forecast(sdf, ["series"], None, periods=30).where("is_forecast").collect()}
    err = np.mean([abs(fc[d] - truth[d]) for d in held])
    mean_train = np.mean([truth[d] for d in train])
    naive = np.mean([abs(mean_train - truth[d]) for d in held])
    assert err < 1.5 and err < 0.5 * naive


def test_outreach_forecasts_cover_their_series(spark, small_dir):
    got = jobs.outreach_forecasts(spark, small_dir).toPandas()
    assert set(got.series) == {"successful", "outreach", "all", "reach"} and not got[["yhat", "yhat_lower", "yhat_upper"]].isna().any().any()
    assert ((got.yhat_lower <= got.yhat) & (got.yhat <= got.yhat_upper)).all() and not got.duplicated(["series", "ds"]).any()
    for name, s in got.groupby("series"):
        known, ahead = s[s.y.notna()], s[s.y.isna()]
        days = [(d - known.ds.max()).days for d in sorted(ahead.ds)]
        assert days == (list(range(1, 91)) if name == "reach" else [7, 14, 21, 28, 35, 42])
        if len(known) >= 60:
            assert ((known.y - known.yhat) ** 2).mean() <= ((known.y - known.y.mean()) ** 2).mean()


def test_a_single_day_is_its_own_forecast(spark):
    one = models.forecast(spark.createDataFrame([("s", D(2019, 1, 1), 4.0)], "series string, ds date, y double"), ["series"], periods=2)
    assert rows(one, "yhat", "yhat_lower", "yhat_upper") == [(4.0, 4.0, 4.0)] * 3
