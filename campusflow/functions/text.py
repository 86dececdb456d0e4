"""Text expressions with NULL behaviour spelled out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\x0b\f\r"


def strip(c) -> Column:
    """Text without white space of any kind at its ends (``trim`` alone removes spaces only)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def name_key(c) -> Column:
    """Matching key for names written inconsistently: stripped and lower-cased."""
    return F.lower(strip(c))


def matches(c, pattern: str, literal: bool = False, null_as_false: bool = False) -> Column:
    """Regex (or literal substring) test; NULL input gives NULL unless ``null_as_false``."""
    test = _col(c).contains(pattern) if literal else _col(c).rlike(pattern)
    return F.coalesce(test, F.lit(False)) if null_as_false else test


def replace_first(c, pattern: str, repl: str) -> Column:
    """Replace only the first match of ``pattern`` (a character class without the boundary char).

    ``pattern`` is matched after the shortest prefix, by anchoring
    ``^(.*?)pattern`` and keeping the prefix.
    """
    return F.regexp_replace(_col(c), f"^(.*?){pattern}", f"$1{repl}")


def extract_first(c, pattern: str) -> Column:
    """First match of ``pattern``, or NULL when nothing matches."""
    return F.regexp_substr(_col(c), F.lit(pattern))


def paste(*parts, sep: str = " ") -> Column:
    """Join parts with ``sep``, skipping NULL parts."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def join_with_empty(*parts, sep: str = "_") -> Column:
    """Join parts with ``sep``, writing a NULL part as empty text."""
    return F.concat_ws(sep, *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def capitalize_first(c) -> Column:
    """Trimmed text with its first letter upper-case and the rest lower-case."""
    t = strip(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, F.lit(2), F.length(t))))


def canonical_label(c, labels: list[str]) -> Column:
    """Trimmed text matched case-insensitively to one of ``labels`` and written as that label.

    Other text stays trimmed as written; NULL stays NULL.
    """
    t = strip(c)
    out = None
    for label in labels:
        hit = F.lower(t) == label.lower()
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return out.otherwise(t)


def recode(c, mapping: dict, default=None) -> Column:
    """Code-to-label lookup from a literal mapping; unknown codes give ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(m, _col(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def split_into(c, sep: str, names: list[str]) -> list[Column]:
    """Split one text column into several named parts (missing parts are NULL)."""
    parts = F.split(_col(c), sep)
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]
