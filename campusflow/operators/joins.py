"""Joins: size-checked broadcast, null-safe natural joins, interval lookup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count hinted for broadcast; beyond it the planner picks a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only if it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large table.  Above the bound the frame is returned unhinted and Spark
    falls back to a shuffle join (or AQE converts it at runtime when the
    measured side is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_natural(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every shared column with NULL matching NULL; shared columns appear once."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("no shared columns to join on")
    l, r = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in shared])
    out = l.join(r, cond, how)
    keys = [F.coalesce(F.col(f"_l.{c}"), F.col(f"_r.{c}")).alias(c) for c in shared]
    rest = ([F.col(f"_l.{c}") for c in left.columns if c not in shared]
            + [F.col(f"_r.{c}") for c in right.columns if c not in shared])
    return out.select(*keys, *rest)


def filter_in(df: DataFrame, col: str, values, negate: bool = False) -> DataFrame:
    """Set membership that is never NULL: a NULL value is simply not in the set."""
    member = F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    return df.where(~member if negate else member)


def assign_period(df: DataFrame, date_col: str, periods: DataFrame, label: str,
                  start: str = "firstday", end: str = "lastday",
                  keys: list[str] | None = None, out: str | None = None,
                  end_inclusive: bool = True) -> DataFrame:
    """Label each row with the first closed ``[start, end]`` period holding its date.

    With ``end_inclusive=False`` periods are half-open, ``[start, end)``.

    ``periods`` is a small dimension, optionally matched on equality ``keys``
    too.  It is reduced to one row per key holding its periods as an array
    sorted by start (then label), joined to the rows with a size-checked
    broadcast hash join (without keys, the single array is a scalar
    subquery), and each row takes the first period of the array that holds
    its date; when periods overlap the earliest start wins and no match gives
    NULL.  The rows are never joined back to themselves and the range test
    never becomes a nested-loop join.
    """
    keys = keys or []
    out = out or label
    spans = (periods.select(*keys, F.struct(F.col(start).alias("s"), F.col(label).alias("l"),
                                            F.col(end).alias("e")).alias("_p"))
             .groupBy(*keys).agg(F.array_sort(F.collect_list("_p")).alias("_periods")))
    d = F.col(date_col)

    def first_hit(arr: Column) -> Column:
        if end_inclusive:
            hit = F.filter(arr, lambda p: (d >= p["s"]) & (d <= p["e"]))
        else:
            hit = F.filter(arr, lambda p: (d >= p["s"]) & (d < p["e"]))
        return F.get(hit, 0)["l"]

    if not keys:
        # One array for all rows: a scalar subquery, planned with the query.
        return (df.withColumn("_periods", spans.select("_periods").scalar())
                .withColumn(out, first_hit(F.col("_periods"))).drop("_periods"))
    return (df.join(bounded_broadcast(spans), keys, "left")
            .withColumn(out, first_hit(F.col("_periods"))).drop("_periods"))


def join_nearest(df: DataFrame, col: str, entries: DataFrame, at: str, keys: list[str], out: str) -> DataFrame:
    """Each row with the entry of its ``keys`` whose ``at`` lies nearest to ``col``, as the struct ``out``.

    ``at`` is a whole number on a scale of a few hundred steps, such as a test
    score; entries may be missing anywhere.  Each key's entries are sorted
    into an array and every step of the scale takes its nearest one from
    there (the lower of two equally near), once for all rows.  The rows
    then find their step by an equality join, values beyond the scale at its
    ends.  Rows without an entry for their keys, or without a value, get NULL.
    """
    lo, hi = entries.agg(F.min(at), F.max(at)).first()
    fields = [F.col(at), *(F.col(c) for c in entries.columns if c not in (at, *keys))]
    by_key = entries.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct(*fields))).alias("_entries"))
    steps = by_key.select(*keys, "_entries", F.explode(F.sequence(F.lit(lo or 0), F.lit(hi or 0))).alias("_step"))
    near = F.array_min(F.transform("_entries", lambda e, i: F.struct(F.abs(e[at] - F.col("_step")).alias("away"), i.alias("i"))))
    filled = steps.select(*keys, "_step", F.get("_entries", near["i"]).alias(out))
    step = F.when(F.col(col).isNotNull(), F.greatest(F.lit(lo or 0), F.least(F.lit(hi or 0), F.col(col))))
    return df.withColumn("_step", step).join(bounded_broadcast(filled), [*keys, "_step"], "left").drop("_step")


def compare_to_scalar(df: DataFrame, col: str, other: DataFrame, agg: Column, op: str) -> DataFrame:
    """Keep rows whose ``col`` compares (``op``) with one aggregate of another table.

    The aggregate is a scalar subquery, so it is planned with the query and
    never passes through the driver.
    """
    value = other.select(agg).scalar()
    c = F.col(col)
    ops = {"==": c == value, "!=": c != value, "<": c < value, "<=": c <= value,
           ">": c > value, ">=": c >= value}
    return df.where(ops[op])
