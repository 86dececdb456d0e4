"""Secrets in texts: known key formats, and random-looking strings found by sliding-window entropy.

Long runs of key characters are candidates.  A window slides over each one
while the counts of its characters, and with them its Shannon entropy, are
kept up to date step by step.  Each character class has its own threshold:
hexadecimal digits can't be as varied as letters of both cases with digits.
Candidates on the allow-list (plain words, numbers, UUIDs, paths of words)
are left alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, ENTROPY = "assign", "access", "hex", "entropy"
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Character classes, narrowest first, and the bits per character from which a window of WINDOW looks random.
CLASSES = [(re.compile(r"[0-9a-fA-F]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.6), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7)]
#: Whole candidates that are no secrets: words and paths or names made of them, numbers, UUIDs.
ALLOWED = (r"(?:[A-Z]?[a-z]++|[/_=+-])++", r"[A-Z/_=+-]+", r"[0-9/_=+-]+",
           r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")

_PART = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def random_stretch(text: str, bits: float) -> tuple[int, int] | None:
    """From the first to the last window of ``text`` whose entropy reaches ``bits``, or None."""
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _PART[n + 1] - _PART[n] if n < WINDOW else 0.0
        if i >= WINDOW:
            n = counts[old := text[i - WINDOW]]
            counts[old] = n - 1
            total += _PART[n - 1] - _PART[min(n, WINDOW)]
        if i >= WINDOW - 1 and _PART[WINDOW] / WINDOW - total / WINDOW >= bits:
            first = i + 1 - WINDOW if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def _is_allowed(candidate: str, allowed: list[re.Pattern]) -> bool:
    return any(p.fullmatch(candidate) for p in allowed)


def secret_spans(text: str, allowed: list[re.Pattern]) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each secret in code points, by start; kinds count from ASSIGN to ENTROPY."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        if not _is_allowed(m[0], allowed):
            bits = next(b for kind, b in CLASSES if kind.fullmatch(m[0]))
            if stretch := random_stretch(m[0], bits):
                found.append((m.start() + stretch[0], 3, m.start() + stretch[1]))
    return sorted(found)


def find_secrets(documents: DataFrame, allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """All secrets of each row's whole text; a NULL text counts as empty.

    ``documents`` has ``doc_id`` and ``text``.  Returns ``doc_id`` and
    ``secrets``, a list of ``start, kind, end`` by start (code points, end
    exclusive).  The kinds ``assign`` (a value of six or more characters given
    to a password, secret, token or API key), ``access`` (cloud access key
    ids) and ``hex`` (24 or more lower-case hexadecimal digits) are exact
    formats; ``entropy`` marks other random-looking strings.  ``allow`` lists
    patterns of whole strings that the entropy scan passes over; the exact
    formats are always reported.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        allowed = [re.compile(p) for p in allow]
        kinds = [ASSIGN, ACCESS, HEX, ENTROPY]
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": [
                [{"start": a, "kind": kinds[k], "end": b} for a, k, b in secret_spans(text or "", allowed)]
                for text in batch["text"].replace(np.nan, None)]})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, secrets array<struct<start: long, kind: string, end: long>>")


def redact(text: str, spans: list[tuple[int, int, int]], mark: str = "[secret]") -> str:
    """``text`` with every stretch covered by spans replaced by ``mark``."""
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_secrets(documents: DataFrame, column: str = "text", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``documents`` with each secret in ``column`` replaced by ``[secret]``; NULL stays NULL, other columns stay."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        allowed = [re.compile(p) for p in allow]
        return texts.map(lambda t: None if t is None else redact(t, secret_spans(t, allowed)))

    return documents.withColumn(column, clean(F.col(column).cast("string")))
