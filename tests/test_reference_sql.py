"""Every job that ships reference SQL agrees with it, run in DuckDB over the same tables.

Pairs are found by name: the job ``x`` of a module in ``campusflow.jobs``
is checked against the module's ``X_SQL`` constant.  Both run on the
smallest scale and on the table copy with NULLs, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from campusflow.jobs import ALL_JOB_MODULES
from campusflow.testing import compare, duckdb_views


def _pairs():
    out = []
    for module in ALL_JOB_MODULES:
        for const, sql in vars(module).items():
            if not const.endswith("_SQL") or not isinstance(sql, str):
                continue
            job = getattr(module, const[:-4].lower(), None)
            if callable(job):
                out.append(pytest.param(job, sql, id=f"{module.__name__.rsplit('.', 1)[-1]}.{job.__name__}"))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    con = duckdb_views(root)
    ok, msg = compare(job(spark, root), con, sql)
    assert ok, msg
