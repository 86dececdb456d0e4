"""Aggregations: pooled ratios, conditional counts, grouping sets, exact medians, histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.windows import running, whole


def ratio_of_sums(df: DataFrame, keys: list[str], num: str, den: str, scale: float = 1.0,
                  out: str = "ratio") -> DataFrame:
    """Pooled rate ``scale x sum(num) / sum(den)`` per group; NULL when the denominator sums to 0."""
    return (df.groupBy(*keys).agg(F.sum(num).alias(num), F.sum(den).alias(den))
            .withColumn(out, F.try_divide(F.col(num) * scale, F.col(den))))


def count_where(df: DataFrame, keys: list[str], predicate: Column, out: str = "n") -> DataFrame:
    """Rows per group for which ``predicate`` is true."""
    return df.groupBy(*keys).agg(F.count_if(predicate).alias(out))


def count_unique(df: DataFrame, keys: list[str], col: str, out: str | None = None) -> DataFrame:
    """Exact distinct count per group in which NULL counts as one value."""
    return df.groupBy(*keys).agg(F.count_distinct(F.struct(col)).alias(out or f"n_{col}"))


def aggregate_levels(df: DataFrame, key_sets: list[list[str]], measures: list[Column]) -> DataFrame:
    """The same measures at several grains in one pass, with a ``level`` id per grain."""
    all_keys = list(dict.fromkeys(k for ks in key_sets for k in ks))
    return df.groupingSets(key_sets, *all_keys).agg(*measures, F.grouping_id().alias("level"))


def histogram(df: DataFrame, keys: list[str], col: str, width: float, origin: float = 0.0) -> DataFrame:
    """Fixed-width bin counts: ``bin_lo`` holds values in ``[bin_lo, bin_lo + width)``."""
    bin_lo = (F.floor((F.col(col) - origin) / width) * width + origin).cast("double")
    return (df.where(F.col(col).isNotNull()).groupBy(*keys, bin_lo.alias("bin_lo"))
            .agg(F.count(F.lit(1)).alias("n")))


def ordered_concat(df: DataFrame, keys: list[str], col: str, order: str, sep: str = "-",
                   out: str | None = None) -> DataFrame:
    """Values of ``col`` per group joined in ``order`` (ties broken by the value)."""
    parts = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).alias("v"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda x: x["v"]), sep)
                                 .alias(out or f"{col}_path"))


def exact_median(df: DataFrame, keys: list[str], col: str, out: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count); NULLs skipped.

    Rows are first reduced to counts per distinct value (combined map-side),
    and the middle positions are found over those counts.  No group's raw
    values are ever gathered in one task, unlike ``percentile``.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(*keys, col)
              .agg(F.count(F.lit(1)).alias("_n")))
    ranked = (counts.withColumn("_cum", F.sum("_n").over(running(keys, [col])))
              .withColumn("_tot", F.sum("_n").over(whole(keys))))
    lo_pos = F.floor((F.col("_tot") + 1) / 2)
    hi_pos = F.floor(F.col("_tot") / 2) + 1
    return (ranked.groupBy(*keys)
            .agg(F.min(F.when(F.col("_cum") >= lo_pos, F.col(col))).alias("_lo"),
                 F.min(F.when(F.col("_cum") >= hi_pos, F.col(col))).alias("_hi"))
            .select(*keys, ((F.col("_lo") + F.col("_hi")) / 2.0).cast("double").alias(out)))


def distinct_within(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``df``, gathered per ``key`` through a set that is combined map-side.

    Copies of a row collapse in the partial aggregation before the shuffle,
    so even a row landed a huge number of times never floods one task, and
    the result stays hash-partitioned by ``key`` for later joins and
    aggregations on it.  One key's distinct rows must fit a task (say, one
    student's school days).
    """
    rest = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.collect_set(F.struct(*rest)).alias("_rows"))
            .select(key, F.inline("_rows")).select(*df.columns))


DAYS = 64  # days that share a row of gathered dates, one bit each


def day_block(date: str | Column) -> Column:
    """Number of the stretch of 64 days that holds a date."""
    return F.shiftright(F.unix_date(date), 6)


def has_day(days: str | Column, date: str | Column) -> Column:
    """Whether the bit of a date is set in the gathered ``days`` of its stretch."""
    return F.getbit(days, F.unix_date(date).bitwiseAND(F.lit(DAYS - 1))) == 1


def gather_dates(df: DataFrame, date: str) -> DataFrame:
    """Distinct rows of ``df`` with ``date`` gathered into ``_block`` and ``_days``: a bit per date, a row per 64 days.

    Copies of a row set the same bit.  Rows of fixed width are combined before
    the shuffle, so daily rows cost a fraction of their size there and in
    joins; ``spread_dates`` gives the daily rows back.  Rows without a date
    keep one row with both columns NULL.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.unix_date(date).bitwiseAND(F.lit(DAYS - 1)))
    return df.groupBy(*[c for c in df.columns if c != date], day_block(date).alias("_block")).agg(F.bit_or(bit).alias("_days"))


def spread_dates(gathered: DataFrame, date: str) -> DataFrame:
    """One row per date of rows from ``gather_dates``."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(DAYS - 1)), lambda i: F.getbit("_days", i) == 1)
    rest = [c for c in gathered.columns if c not in ("_block", "_days")]
    return (gathered.select(*rest, "_block", F.explode_outer(bits).alias("_bit"))
            .select(*rest, F.date_from_unix_date(F.col("_block") * DAYS + F.col("_bit")).alias(date)))
