"""Numeric column rules: labelled bins, percentages, half-even rounding, lower clamps, lenient casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusflow.functions.text import strip


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(c, breaks: list, labels: list[str], closed: str = "right") -> Column:
    """Label of the bin holding the value; NULL outside every bin or for NULL.

    ``breaks`` has one more entry than ``labels``.  ``closed="right"`` makes
    bins ``(lo, hi]`` (numeric cuts); ``closed="left"`` makes them
    ``[lo, hi)`` (date cuts).  Breaks may be numbers or dates.
    """
    if len(breaks) != len(labels) + 1:
        raise ValueError("need one more break than labels")
    x = _col(c)
    out = None
    for lo, hi, label in zip(breaks[:-1], breaks[1:], labels):
        hit = (x > F.lit(lo)) & (x <= F.lit(hi)) if closed == "right" else (x >= F.lit(lo)) & (x < F.lit(hi))
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return out


def percent(num, den, digits: int | None = None) -> Column:
    """``100 x num / den``, NULL when the divisor is 0 or NULL, optionally rounded half to even."""
    p = F.try_divide(_col(num) * 100.0, _col(den))
    return F.bround(p, digits) if digits is not None else p


def round_half_even(c, digits: int = 0) -> Column:
    """Half-to-even rounding (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), digits)


def clamp_min(c, minimum) -> Column:
    """The value, raised to ``minimum`` when below it; NULL stays NULL (unlike ``greatest``)."""
    x = _col(c)
    return F.when(x < F.lit(minimum), F.lit(minimum)).otherwise(x)


def parse_number(c) -> Column:
    """A number written in digits, as a double; NULL for any other text (``1d`` and ``NaN`` would cast)."""
    t = strip(c)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))


def lenient_cast(c, type_name: str) -> Column:
    """Cast that gives NULL for bad input; fractions are cut off for whole-number types, so ``-1.5`` becomes -1."""
    x = _col(c)
    if type_name in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        return F.coalesce(x.try_cast(type_name), x.try_cast("decimal(38,18)").try_cast(type_name))
    if type_name in ("boolean", "bool"):
        t = F.lower(F.trim(x.cast("string")))
        return (F.when(t.isin("true", "t", "yes", "1"), F.lit(True))
                .when(t.isin("false", "f", "no", "0"), F.lit(False)))
    return x.try_cast(type_name)
