"""Window operators with explicit total orders and running (row) frames.

A running frame is ``rowsBetween(unboundedPreceding, currentRow)``: Spark's
default range frame would merge ties in the order key into one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orders(order) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running(keys: list[str], order) -> Window:
    """Window from the group's first row to the current one."""
    return (Window.partitionBy(*keys).orderBy(*_orders(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def whole(keys: list[str]) -> Window:
    """Unordered window over the whole group."""
    return Window.partitionBy(*keys)


def running_sum(df: DataFrame, keys: list[str], order, col: str, out: str | None = None) -> DataFrame:
    """Cumulative sum of ``col`` in ``order`` within each group; NULLs are skipped."""
    return df.withColumn(out or f"cum_{col}", F.sum(col).over(running(keys, order)))


def running_mean(df: DataFrame, keys: list[str], order, col: str, out: str | None = None) -> DataFrame:
    """Cumulative mean of ``col`` in ``order`` within each group; NULLs are skipped."""
    return df.withColumn(out or f"cum_mean_{col}", F.avg(col).over(running(keys, order)))


def sequence_number(df: DataFrame, keys: list[str], order, out: str = "seq") -> DataFrame:
    """1-based position within the group."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*_orders(order))))


def next_value(df: DataFrame, keys: list[str], order, col: str, default=None,
               out: str | None = None) -> DataFrame:
    """Value of ``col`` on the following row of the group, or ``default``."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn(out or f"next_{col}", F.lead(col, 1, default).over(w))


def keep_first(df: DataFrame, keys: list[str], order) -> DataFrame:
    """One whole row per group: the first in ``order`` (give a total order)."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def keep_extreme(df: DataFrame, keys: list[str], order) -> DataFrame:
    """Every row tied at the top of ``order`` within its group."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn("_rk", F.rank().over(w)).where("_rk = 1").drop("_rk")


def with_group_stat(df: DataFrame, keys: list[str], stat: Column, out: str) -> DataFrame:
    """Attach one group aggregate (min, max, count...) to every row of the group."""
    return df.withColumn(out, stat.over(whole(keys)))


def share_of_total(df: DataFrame, keys: list[str], col: str, out: str | None = None) -> DataFrame:
    """``col`` divided by its group total; NULL when the total is 0 or NULL."""
    return df.withColumn(out or f"share_{col}", F.try_divide(F.col(col), F.sum(col).over(whole(keys))))


def fill_forward(df: DataFrame, keys: list[str], order, col: str, initial=None,
                 out: str | None = None) -> DataFrame:
    """Carry the last non-NULL value forward; leading gaps stay NULL or take ``initial``."""
    carried = F.last(col, ignorenulls=True).over(running(keys, order))
    if initial is not None:
        carried = F.coalesce(carried, F.lit(initial))
    return df.withColumn(out or col, carried)


def cume_rank(df: DataFrame, keys: list[str], col: str, out: str = "cume_rank") -> DataFrame:
    """Share of the group's non-NULL values at or below this row's value.

    Ties share the value and NULL values get NULL and stay out of the
    denominator.  The window runs over the distinct values per group (after
    a map-side-combined count), not over the rows, so a very large group does
    not have to be sorted in one task.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(*keys, col)
              .agg(F.count(F.lit(1)).alias("_n")))
    ranked = (counts
              .withColumn("_le", F.sum("_n").over(running(keys, [col])))
              .withColumn("_tot", F.sum("_n").over(whole(keys)))
              .select(*keys, col, (F.col("_le") / F.col("_tot")).alias(out)))
    return df.join(ranked, keys + [col], "left")
