"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

from pyspark.sql import DataFrame


def duckdb_views(root: str):
    """A DuckDB connection with every ``<root>/*.parquet`` registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    """Sort key: floats coarsely rounded, so values equal up to tolerance sort together."""
    return tuple((x is None, str(type(x)), str(round(x, 6) if isinstance(x, float) else x)) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def compare(df: DataFrame, con, sql: str, digits: int = 9) -> tuple[bool, str]:
    """Compare rows of ``df`` and of ``sql`` as bags; doubles agree to a relative 1e-``digits``.

    Two engines may sum doubles in different orders, so exact equality (or
    rounding, which can straddle a boundary) is too strict for computed
    values.  Returns ``(equal, message)``; the message names the first
    differences.
    """
    tol = 10.0 ** -digits
    spark_rows = [tuple(_norm(v, 15) for v in r) for r in df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_rows = [tuple(_norm(v, 15) for v in r) for r in rel.fetchall()]
    if list(df.columns) != list(duck_cols):
        return False, f"columns differ: {df.columns} vs {duck_cols}"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if len(a) == len(b) and all(len(x) == len(y) and all(_close(u, v, tol) for u, v in zip(x, y))
                                for x, y in zip(a, b)):
        return True, f"{len(a)} rows equal"
    sb = {_key(r) for r in b}
    sa = {_key(r) for r in a}
    only_a = [r for r in a if _key(r) not in sb][:3]
    only_b = [r for r in b if _key(r) not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {only_a}; only sql {only_b}"
