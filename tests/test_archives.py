"""Tables inside zip archives: streaming, odd CSV, damage and landing by term; all rows are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
import resource
import zipfile

from pyspark.sql.types import StructType

from campusflow.jobs import growth as jobs
from campusflow.sources.archives import _ZippedCsvReader, scan_zipped_csv
from conftest import rows


def make(folder, name, term, scores, extra="", compression=zipfile.ZIP_DEFLATED):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w", compression) as z:
        z.writestr("export/StudentsBySchool.csv", "﻿TermName,StudentID\r\n" + "".join(f"{term},{s}\r\n" for s, _ in scores))
        z.writestr("export/AssessmentResults.csv", "StudentID,TestRITScore\n" + "".join(f"{s},{v}\n" for s, v in scores) + extra)
    return path


MEMBERS = {"AssessmentResults.csv": "studentid long, testritscore int"}


def test_archives_land_under_their_term_and_bad_ones_are_put_aside(spark, scratch):
    archives, target = os.path.join(scratch, "zips"), os.path.join(scratch, "landed")
    make(archives, "a.zip", "Fall 2018-2019", [(1, 200), (2, 210)], extra="\n3,none\n")
    make(archives, "b.zip", "\tWinter 2018-2019 ", [(1, 205)])
    make(archives, "no_term.zip", " ", [(1, 205)])
    cut = make(archives, "cut.zip", "Fall 2018-2019", [(7, 200)])
    with open(cut, "r+b") as f:
        f.truncate(os.path.getsize(cut) - 40)
    flipped = make(archives, "flipped.zip", "Fall 2018-2019", [(8, 200)], compression=zipfile.ZIP_STORED)
    with open(flipped, "r+b") as f:
        f.seek(f.read().index(b"8,200"))
        f.write(b"9")
    want = [("Fall 2018-2019", "AssessmentResults", 3), ("Winter 2018-2019", "AssessmentResults", 1)]
    assert rows(jobs.land_term_archives(spark, archives, target, MEMBERS)) == want
    bad = spark.read.parquet(os.path.join(target, "quarantine")).collect()
    assert {os.path.basename(r.source_path) for r in bad} == {"no_term.zip", "cut.zip", "flipped.zip"}
    assert rows(jobs.land_term_archives(spark, archives, target, MEMBERS)) == want
    # A later export of one term replaces that term only.
    make(os.path.join(scratch, "later"), "c.zip", "Winter 2018-2019", [(1, 207), (3, 190)])
    jobs.land_term_archives(spark, os.path.join(scratch, "later"), target, MEMBERS)
    landed = spark.read.parquet(os.path.join(target, "AssessmentResults"))
    assert rows(landed, "term", "studentid", "testritscore") == [
        ("Fall 2018-2019", 1, 200), ("Fall 2018-2019", 2, 210), ("Fall 2018-2019", 3, None), ("Winter 2018-2019", 1, 207), ("Winter 2018-2019", 3, 190)]


def test_quotes_line_breaks_and_missing_columns(spark, scratch):
    values = [["a,b", 'say "x"', "two\nlines"], ["é", "", "c\r\nd"], ["short"]]
    text = io.StringIO()
    csv.writer(text).writerows([["One", "two", "THREE"], *values])
    with zipfile.ZipFile(os.path.join(scratch, "x.zip"), "w") as z:
        z.writestr("t.csv", text.getvalue())
    df = scan_zipped_csv(spark, scratch, "T.csv", StructType.fromDDL("one string, three string, two string, four int"))
    assert rows(df.drop("source_path")) == sorted([("a,b", "two\nlines", 'say "x"', None), ("é", "c\r\nd", None, None), ("short", None, None, None)])
    assert scan_zipped_csv(spark, scratch, "other.csv", StructType.fromDDL("one string")).count() == 0
    assert scan_zipped_csv(spark, [], "t.csv", StructType.fromDDL("one string")).count() == 0


def test_a_large_member_is_read_in_small_batches(scratch):
    """300 MB of CSV pass through; memory may grow by a small part of that."""
    path, line = os.path.join(scratch, "large.zip"), b"7," + b"x" * 297 + b"\n"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as z, z.open("t.csv", "w", force_zip64=True) as member:
        member.write(b"id,value\n")
        for _ in range(1000):
            member.write(line * 1000)
    reader = _ZippedCsvReader(StructType.fromDDL("id string, value string, source_path string"), {"paths": f'["{path}"]', "member": "t.csv"})
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    sizes = [b.num_rows for p in reader.partitions() for b in reader.read(p)]
    assert sum(sizes) == 1_000_000 and max(sizes) <= 5000
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 60_000  # KB


def test_rows_of_one_archive_are_written_by_several_tasks(spark, scratch):
    archives, target = os.path.join(scratch, "zips"), os.path.join(scratch, "landed")
    make(archives, "a.zip", "Fall 2018-2019", [(k, 200) for k in range(100)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with many rows
    try:
        landed = jobs.land_term_archives(spark, archives, target, MEMBERS)
        assert rows(landed, "rows") == [(100,)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = os.listdir(os.path.join(target, "AssessmentResults", "term=Fall 2018-2019"))
    assert len([f for f in files if f.endswith(".parquet")]) > 1
