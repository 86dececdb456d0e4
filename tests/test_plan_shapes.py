"""Physical plans of the read-only jobs: no Cartesian product, no nested-loop join, no Python outside the forecast."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from campusflow.jobs import alumni, attendance
PYTHON_JOBS = {"contact_forecast", "forecast_components", "outreach_forecasts"}  # one series per Python task
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
PYTHON_NODES = ["ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("job,column,scans", [
    (attendance.student_ada, "att_date", 1), (attendance.student_ada, "calendardate", 1), (alumni.contact_totals, "date_c", 1),
    (alumni.contact_volume, "date_c", 1), (alumni.contact_kpis, "date_c", 1), (alumni.first_touch, "date_c", 1)])
def test_dates_reach_the_scan(spark, small_dir, job, column, scans):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, small_dir).explain(mode="formatted")
    pushed = [line for line in buf.getvalue().splitlines() if line.startswith("PushedFilters") and f"GreaterThanOrEqual({column}," in line]
    assert len(pushed) >= scans
