"""Jobs: read landed tables from a folder and run one report with its defaults.

Each job takes ``(spark, root)`` plus keyword parameters, where ``root`` is
the folder holding ``<table>.parquet`` files.  Reference SQL beside a job
states the same result in plain SQL over tables registered under their own
names; the tests run it in DuckDB and compare.
"""

from campusflow.jobs import alumni, assessments, attendance, colleges, extracts, gradebook, growth, scorecards, transfers

ALL_JOB_MODULES = (alumni, assessments, attendance, colleges, extracts, gradebook, growth, scorecards, transfers)
