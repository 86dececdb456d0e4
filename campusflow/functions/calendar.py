"""Calendar expressions: Sunday weeks, academic years and date parsing.

Weeks start on Sunday and the week of the year counts seven-day blocks from
1 January, which differs from ISO weeks (``weekofyear``) and from
``date_trunc('week')`` (Monday).  An academic year starts on 1 August unless
another month is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(value) -> Column:
    """A date literal from a ``date``, an ISO string or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def sunday_floor(d) -> Column:
    """The Sunday on or before the date."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_monday(d) -> Column:
    """The Monday of the date's Sunday-to-Saturday week."""
    return F.date_add(sunday_floor(d), 1)


def week_friday(d) -> Column:
    """The Friday that ends the date's school week."""
    return F.date_add(sunday_floor(d), 5)


def week_of_year(d) -> Column:
    """Seven-day blocks counted from 1 January, starting at 1."""
    return (F.floor((F.dayofyear(_col(d)) - 1) / 7) + 1).cast("int")


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def weekday(d) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_col(d))


def week_label(d) -> Column:
    """Abbreviated English month and unpadded day, e.g. ``Aug 14``."""
    return F.date_format(_col(d), "MMM d")


def academic_first_year(d, start_month: int = 8) -> Column:
    """Calendar year in which the date's academic year starts."""
    d = _col(d)
    return (F.year(d) - (F.month(d) < start_month).cast("int")).cast("int")


def academic_second_year(d, start_month: int = 8) -> Column:
    """Calendar year in which the date's academic year ends."""
    return (academic_first_year(d, start_month) + 1).cast("int")


def year_id(d, start_month: int = 8) -> Column:
    """Year id of the date's academic year: first year minus 1990."""
    return (academic_first_year(d, start_month) - 1990).cast("int")


def term_id(d, start_month: int = 8) -> Column:
    """Term id of the whole academic year: year id times 100."""
    return (year_id(d, start_month) * 100).cast("int")


def short_year_label(first_year) -> Column:
    """``17-18`` for the academic year starting in 2017."""
    y = _col(first_year)
    return F.concat(F.lpad((y % 100).cast("string"), 2, "0"), F.lit("-"),
                    F.lpad(((y + 1) % 100).cast("string"), 2, "0"))


def long_year_label(first_year) -> Column:
    """``2017-2018`` for the academic year starting in 2017."""
    y = _col(first_year)
    return F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string"))


def graduation_class(grade_level, as_of, start_month: int = 8) -> Column:
    """High-school class year: second year of as_of's academic year + 12 - grade."""
    return (academic_second_year(lit_date(as_of), start_month) + 12 - _col(grade_level)).cast("int")


def roll_to_weekday(d, offset: int = 0) -> Column:
    """Saturday and Sunday move to the next Monday plus ``offset`` days; weekdays stay."""
    d = _col(d)
    dow = F.dayofweek(d)
    return (F.when(dow == 7, F.date_add(d, 2 + offset))
            .when(dow == 1, F.date_add(d, 1 + offset))
            .otherwise(d))


def add_years(d, years: int) -> Column:
    """The date ``years`` calendar years later (29 February clamps to 28)."""
    return F.add_months(_col(d), 12 * years)


def parse_date(text, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """First format that parses the trimmed text into a real calendar day, else NULL."""
    t = F.trim(_col(text))
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def parse_test_date(text) -> Column:
    """Test start dates: ``M/D/YYYY``, ``YYYY-MM-DD`` or ``MM/DD/YY`` (20YY); else NULL.

    Each form is recognised by its shape first, so a two-digit year never
    reads as year 0019 and a malformed day never rolls into the next month.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    us_long = t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    iso = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    us_short = t.rlike(r"^\d{2}/\d{2}/\d{2}$")
    return (F.when(us_long, F.try_to_date(t, "M/d/yyyy"))
            .when(iso, F.try_to_date(t, "yyyy-MM-dd"))
            .when(us_short, F.try_to_date(
                F.concat(F.substring(t, 1, 6), F.lit("20"), F.substring(t, 7, 2)),
                "MM/dd/yyyy")))
