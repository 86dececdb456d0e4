"""Extract preparation: table slices, historic key ranges and validation of landed tables.

A slice is a declared projection of one table, optionally restricted to a
half-open integer key range; each slice lands in its own folder.  Before a
filtered table is first loaded, ``backfill_ranges`` finds the historic key
ranges below the filter's start that hold rows, so they can be loaded as
slices too.  ``validation_flags`` checks landed rows against the declared
promises and tags each failing row with the rules it breaks.

Everything is one pass over the table: slices are filters with the
predicate pushed into the Parquet scan, ranges are a bucket expression and a
grouped count, and validation joins only small dimensions (size-checked
broadcast) before a per-row check.
"""

from __future__ import annotations

import datetime as dt
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.functions import nested
from campusflow.operators.joins import bounded_broadcast
from campusflow.schemas import PENALTY_DDL, REQUIRED_COLUMNS

PAGE_SIZE = 1000  # rows per page of a source extract


@dataclass(frozen=True)
class SliceSpec:
    """One slice: ``columns`` of ``table`` where ``lo <= key < hi`` (the whole table without a key)."""

    table: str
    columns: tuple[str, ...]
    key: str | None = None
    lo: int | None = None
    hi: int | None = None

    @property
    def folder(self) -> str:
        """Folder name of the slice under its table's folder, its own for each choice of rows and columns.

        It has no ``=``, so it never reads as a partition.
        """
        rows = "all" if self.key is None else f"{self.key}-{self.lo}-{self.hi}"
        return f"{rows}-{zlib.crc32(','.join(self.columns).encode()):08x}"


def slice_rows(df: DataFrame, spec: SliceSpec) -> DataFrame:
    """The slice's rows (a bag: repeated rows stay) with exactly its columns; a NULL key never belongs."""
    if spec.key is not None:
        k = F.col(spec.key)
        df = df.where((k >= F.lit(spec.lo)) & (k < F.lit(spec.hi)))
    return df.select(*spec.columns)


def pages(rows: int, page_size: int = PAGE_SIZE) -> int:
    """Pages needed to fetch ``rows`` rows (0 for none)."""
    return -(-rows // page_size)


# Historic key ranges ---------------------------------------------------------------------------

YEAR_ID = "year_id"
TERM_ID = "term_id"
DATE = "date"
EARLIEST_DATE = dt.date(2000, 7, 1)  # date ranges reach back to here
TERM_STEP = 100  # term ids of one year span 100 values


def _int_ranges(key: Column, start: int, kind: str) -> tuple[Column, Column, Column]:
    """Range (lo, hi) of each key below ``start``, and whether it lies in any range."""
    if kind == YEAR_ID:
        # [start-k-1, start-k) for k = 0, 1, ... down to 0.
        lo = F.floor(key).cast("long")
        return lo, lo + 1, (key >= 0) & (key < start)
    # Term ids: [hi-100, hi) above 0 counted down from start (the lowest clipped at 0),
    # then (-100, 0) open at both ends, then (lo, hi] down to -start.
    positive = (key >= 0) & (key < start)
    k = F.floor((F.lit(start) - 1 - key) / TERM_STEP)
    pos_hi = F.lit(start) - k * TERM_STEP
    pos_lo = F.greatest(pos_hi - TERM_STEP, F.lit(0))
    neg_hi = -F.floor(-key / TERM_STEP) * TERM_STEP
    neg_lo = F.greatest(neg_hi - TERM_STEP, F.lit(-start))
    near_zero = (key > -TERM_STEP) & (key < 0)
    negative = (key <= -TERM_STEP) & (key > -start)
    lo = F.when(positive, pos_lo).when(near_zero, F.lit(-TERM_STEP)).otherwise(neg_lo).cast("long")
    hi = F.when(positive, pos_hi).when(near_zero, F.lit(0)).otherwise(neg_hi).cast("long")
    return lo, hi, positive | near_zero | negative


def _date_ranges(key: Column, start: dt.date, earliest: dt.date) -> tuple[Column, Column, Column]:
    """[start - (k+1) years, start - k years) back to ``earliest`` (the last range clipped there)."""
    s = F.lit(start)
    k0 = F.greatest(F.ceil(F.months_between(s, key, False) / 12) - 1, F.lit(0)).cast("int")
    k = (F.when(key < F.add_months(s, -12 * (k0 + 1)), k0 + 1)
         .when(key >= F.add_months(s, -12 * k0), k0 - 1).otherwise(k0))
    hi = F.add_months(s, -12 * k)
    lo = F.greatest(F.add_months(s, -12 * (k + 1)), F.lit(earliest))
    return lo, hi, (key >= F.lit(earliest)) & (key < s)


def backfill_ranges(df: DataFrame, key: str, start, kind: str,
                    earliest: dt.date = EARLIEST_DATE) -> DataFrame:
    """Non-empty historic ranges of ``key`` below ``start``, with their row counts.

    Kinds: ``year_id`` (step 1 down to 0), ``term_id`` (step 100 down to
    -start; the range just below 0 is (-100, 0) and ranges with a negative
    upper bound are (lo, hi]) and ``date`` (step one calendar year back to
    ``earliest``).  ``lo`` and ``hi`` are text: ISO dates or integers.
    Rows are counted as a bag; NULL keys belong to no range.
    """
    k = F.col(key)
    if kind == DATE:
        start = dt.date.fromisoformat(start) if isinstance(start, str) else start
        lo, hi, inside = _date_ranges(k, start, earliest)
    elif kind in (YEAR_ID, TERM_ID):
        lo, hi, inside = _int_ranges(k, int(start), kind)
    else:
        raise ValueError(f"unknown key kind {kind!r}")
    return (df.where(k.isNotNull() & inside)
            .groupBy(lo.cast("string").alias("lo"), hi.cast("string").alias("hi"))
            .agg(F.count(F.lit(1)).alias("rows")))


# Validation of landed tables -------------------------------------------------------------------

REQUIRED = "required_columns"
KNOWN_CODE = "known_attendance_code"
KNOWN_SCHOOL = "known_school"
PENALTIES_JSON = "penalties_json_array"
TEST_DATE = "test_start_date"

# Rules checked per table, besides the required columns of every table.
TABLE_RULES: dict[str, list[str]] = {
    "students": [REQUIRED],
    "membership": [REQUIRED, KNOWN_SCHOOL],
    "attendance": [REQUIRED, KNOWN_CODE, KNOWN_SCHOOL],
    "incidents": [REQUIRED, PENALTIES_JSON],
    "assignmentscore": [REQUIRED],
    "test_results": [REQUIRED, TEST_DATE],
    "contact_note": [REQUIRED],
}


def validation_flags(table: str, df: DataFrame, schools: DataFrame | None = None,
                     codes: DataFrame | None = None) -> DataFrame:
    """``df`` plus ``failed_rules``: the names of the rules each row breaks (empty when it passes).

    Referential rules look up a small dimension: known schools by id and
    known attendance codes by id, each joined with a size-checked broadcast.
    A NULL reference is not checked (the required-column rule covers it).
    """
    cols = df.columns
    checks: list[tuple[str, Column]] = []
    out = df
    for rule in TABLE_RULES[table]:
        if rule == REQUIRED:
            missing = F.lit(False)
            for c in REQUIRED_COLUMNS[table]:
                missing = missing | F.col(c).isNull()
            checks.append((rule, missing))
        elif rule == KNOWN_SCHOOL:
            known = bounded_broadcast(schools.select(F.col("schoolid").alias("_sid")).distinct()
                                      .withColumn("_school_ok", F.lit(True)))
            out = out.join(known, out["schoolid"] == known["_sid"], "left").drop("_sid")
            checks.append((rule, F.col("schoolid").isNotNull() & F.col("_school_ok").isNull()))
        elif rule == KNOWN_CODE:
            known = bounded_broadcast(codes.select(F.col("id").alias("_cid")).distinct()
                                      .withColumn("_code_ok", F.lit(True)))
            out = out.join(known, out["attendance_codeid"] == known["_cid"], "left").drop("_cid")
            checks.append((rule, F.col("attendance_codeid").isNotNull() & F.col("_code_ok").isNull()))
        elif rule == PENALTIES_JSON:
            parsed = nested.parse_json_array("penalties", PENALTY_DDL)
            checks.append((rule, F.col("penalties").isNotNull() & parsed.isNull()))
        elif rule == TEST_DATE:
            checks.append((rule, F.col("teststartdate").isNotNull()
                           & cal.parse_test_date("teststartdate").isNull()))
    failed = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks]), lambda x: x.isNotNull())
    return out.select(*cols, failed.alias("failed_rules"))
