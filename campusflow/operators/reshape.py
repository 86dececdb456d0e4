"""Projections, name rules, long and wide forms, level orders, complete grids and tagged unions.

All of these are plain DataFrame calls; they exist where a rule needs to be
kept in one place (NULL handling, ordering of labels, name collisions).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.operators.joins import bounded_broadcast


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
            prefix: str | None = None, suffix: str | None = None, contains: str | None = None,
            between: tuple[str, str] | None = None, positions: list[int] | None = None,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select columns by name, prefix, suffix, substring, an inclusive name range or 1-based position.

    Selectors add up in the frame's column order; ``drop`` removes names
    afterwards; ``rename`` maps old to new names.  With no selector every
    column is kept.
    """
    cols = df.columns
    chosen: set[str] = set()
    any_selector = any(x is not None for x in (keep, prefix, suffix, contains, between, positions))
    if keep:
        chosen |= set(keep)
    if prefix:
        chosen |= {c for c in cols if c.startswith(prefix)}
    if suffix:
        chosen |= {c for c in cols if c.endswith(suffix)}
    if contains:
        chosen |= {c for c in cols if contains in c}
    if between:
        a, b = cols.index(between[0]), cols.index(between[1])
        chosen |= set(cols[min(a, b):max(a, b) + 1])
    if positions:
        chosen |= {cols[p - 1] for p in positions}
    selected = [c for c in cols if (c in chosen or not any_selector) and c not in set(drop or [])]
    out = df.select(*[F.col(f"`{c}`") for c in selected])
    return out.withColumnsRenamed(rename) if rename else out


def snake_case(name: str) -> str:
    """``Student Name`` and ``studentName`` to ``student_name``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_")
    return s.lower()


def sheet_name(name: str) -> str:
    """Spreadsheet header rules: ``#`` to ``n``, ``%`` to ``pct``, ``+/-`` to ``deviation_from``,
    parentheses dropped, whitespace to ``_``, lower case."""
    s = name.strip().replace("+/-", "deviation_from").replace("#", "n").replace("%", "pct")
    s = s.replace("(", "").replace(")", "")
    return re.sub(r"\s+", "_", s).lower()


def normalize_names(df: DataFrame, rule: str = "snake") -> DataFrame:
    """Rename every column by a rule (``snake``, ``lower``, ``no_underscore`` or ``sheet``).

    Two columns that end up with the same name are an error rather than a
    silent overwrite.
    """
    rules = {"snake": snake_case, "lower": str.lower, "no_underscore": lambda n: n.replace("_", ""),
             "sheet": sheet_name}
    names = [rules[rule](c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide after renaming: {clashes}")
    return df.toDF(*names)


def conform(df: DataFrame, required: list[str] | None = None, defaults: dict[str, tuple] | None = None) -> DataFrame:
    """Check that ``required`` columns exist and add missing optional ones.

    ``defaults`` maps a column to ``(value, type)``; a missing column is
    added as that constant (a typed NULL when the value is None).
    """
    missing = [c for c in required or [] if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    add = {c: F.lit(v).cast(t) for c, (v, t) in (defaults or {}).items() if c not in df.columns}
    return df.withColumns(add) if add else df


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``; an open end is None."""
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return df.where(cond)


def drop_deleted(df: DataFrame, flag: str | None = None, deleted_at: str | None = None) -> DataFrame:
    """Drop soft-deleted rows: a true flag, or a set deletion time.  A NULL flag drops the row too."""
    if flag is not None:
        df = df.where(F.col(flag) == F.lit(False))
    if deleted_at is not None:
        df = df.where(F.col(deleted_at).isNull())
    return df


def to_long(df: DataFrame, ids: list[str], values: list[str] | None = None, key: str = "key",
            value: str = "value", value_type: str = "string", drop_nulls: bool = False) -> DataFrame:
    """Columns to ``(ids..., key, value)`` rows; values are cast to one type first.

    NULL values are kept unless ``drop_nulls``.
    """
    values = values or [c for c in df.columns if c not in ids]
    cast = df.select(*[F.col(f"`{c}`") for c in ids], *[F.col(f"`{c}`").cast(value_type).alias(c) for c in values])
    out = cast.unpivot([F.col(f"`{c}`") for c in ids], [F.col(f"`{c}`") for c in values], key, value)
    return out.where(F.col(value).isNotNull()) if drop_nulls else out


def to_wide(df: DataFrame, ids: list[str], key: str, value: str, levels: list | None = None,
            fill=None, strict: bool = True) -> DataFrame:
    """Key/value rows to one column per key level.

    With ``strict``, two rows for one cell are an error (checked by an
    aggregate, never by collecting rows).  Without ``levels`` the distinct
    keys are found first; pass them when they are known.
    """
    if strict:
        dup = df.groupBy(*ids, key).count().where("count > 1").limit(1).count()
        if dup:
            raise ValueError("more than one value for a cell of the wide table")
    out = df.groupBy(*ids).pivot(key, levels).agg(F.first(value, ignorenulls=True))
    return out.fillna(fill) if fill is not None else out


def transpose_summary(df: DataFrame, index: str, measures: list[str] | None = None, levels: list | None = None,
                      measure_col: str = "measure") -> DataFrame:
    """Measures become rows and the values of ``index`` become columns."""
    measures = measures or [c for c in df.columns if c != index]
    long = to_long(df, [index], measures, measure_col, "_v", "double")
    return long.groupBy(measure_col).pivot(index, levels).agg(F.first("_v"))


def complete_grid(facts: DataFrame, base: DataFrame, levels: dict[str, list] | None = None,
                  fill: dict | None = None) -> DataFrame:
    """Every ``base`` key row combined with every listed level, with the facts joined on.

    ``base`` holds the leading keys (say, distinct year and school); each
    entry of ``levels`` is a short known domain (months, codes) that is
    exploded onto every base row, so the grid is built without a join
    between domains.  Missing cells are NULL, or ``fill``.
    """
    grid = base
    for col, values in (levels or {}).items():
        grid = grid.withColumn(col, F.explode(F.array(*[F.lit(v) for v in values])))
    keys = base.columns + list(levels or {})
    out = grid.join(facts, keys, "left")
    return out.fillna(fill) if fill else out


def level_ordinal(col, levels: list) -> Column:
    """1-based position of the value in ``levels``; values not listed get NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), c), F.lit(0)).cast("int")


def order_by_levels(df: DataFrame, col: str, levels: list, out: str | None = None) -> DataFrame:
    """Attach the ordinal of ``col`` in ``levels``; unlisted values become NULL labels and ordinals."""
    ordinal = level_ordinal(col, levels)
    return (df.withColumn(out or f"{col}_order", ordinal)
            .withColumn(col, F.when(ordinal.isNotNull(), F.col(col))))


def derive_levels(df: DataFrame, label: str, by: str | None = None, agg: str = "first",
                  out: str | None = None) -> DataFrame:
    """Order labels by an aggregate of ``by`` (``first`` appearance, ``median``, ``sum`` or ``max``).

    Returns ``df`` with a dense ordinal per label, ties broken by the label.
    The ranking window runs over one row per label, not over the facts.
    """
    aggs = {"first": F.min, "median": F.median, "sum": F.sum, "max": F.max}
    stat = aggs[agg](by).alias("_stat")
    ranked = (df.groupBy(label).agg(stat)
              .withColumn(out or f"{label}_order",
                          F.dense_rank().over(Window.orderBy("_stat", label)))
              .drop("_stat"))
    return df.join(bounded_broadcast(ranked), label, "left")


def sort_rows(df: DataFrame, keys: list[str], descending: list[bool] | None = None) -> DataFrame:
    """Multi-key sort with NULLs last in either direction."""
    descending = descending or [False] * len(keys)
    return df.orderBy(*[F.col(k).desc_nulls_last() if d else F.col(k).asc_nulls_last()
                        for k, d in zip(keys, descending)])


def first_rows(df: DataFrame, n: int, keys: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``keys`` order (a top-n, planned as a bounded sort)."""
    return (sort_rows(df, keys) if keys else df).limit(n)


def union_by_name(*dfs: DataFrame, tag: str | None = None, labels: list[str] | None = None) -> DataFrame:
    """Bag union by column name; columns missing on one side are NULL; optional source tag column."""
    if tag is not None:
        labels = labels or [str(i) for i in range(len(dfs))]
        dfs = tuple(d.withColumn(tag, F.lit(lab)) for d, lab in zip(dfs, labels))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
