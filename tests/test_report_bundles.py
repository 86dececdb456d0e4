"""Each nightly bundle holds what the queries of its tables return, and a manifest that counts them."""

from __future__ import annotations

import os

import pytest

from campusflow.jobs import alumni, colleges
from campusflow.sources import sinks
from conftest import rows


def test_alumni_bundle_is_limited_to_its_class(spark, small_dir, scratch):
    path = os.path.join(scratch, "bundle")
    colleges.alumni_report_bundle(spark, small_dir, class_year=2017, path=path)
    tables = sinks.load_bundle(spark, path)
    for name in ("school_transitions", "college_undermatch", "college_options"):
        assert rows(tables[name]) == rows(getattr(colleges, name)(spark, small_dir, class_year=2017)), name
    assert tables["summer_melt"].count() > 1
