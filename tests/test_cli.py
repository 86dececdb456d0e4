"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

import os

from campusflow.__main__ import main
from campusflow.jobs import alumni
from conftest import rows


def test_cli_writes_job_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "volume")
    main(["alumni.contact_volume", small_dir, out, "--param", "days=30"])
    assert rows(spark.read.parquet(out)) == rows(alumni.contact_volume(spark, small_dir, days=30))
