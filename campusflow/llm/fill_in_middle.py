"""Fill-in-the-middle examples: cut each text twice and move its middle part to the end.

Cuts fall between code points, so their byte offsets must be found in UTF-8.
Texts are viewed as 64-bit words, eight bytes at a time: arithmetic marks the
bytes that start a code point, a population count per word and its running sum
lead to the word that holds a cut, and a multiplication and a comparison find
the byte inside it.  No text is decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.words import blocks

#: Stand before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_ONE, _SIX, _SEVEN = np.uint64(1), np.uint64(6), np.uint64(7)


class CodePoints:
    """Byte offsets of code points in UTF-8 ``data``."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        padded = np.full(self.size // 8 * 8 + 8, 0x80, np.uint8)  # what follows the end starts nothing
        padded[: self.size] = data
        words = padded.view("<u8")
        # A byte starts a code point unless its upper bits are 10.
        self.marks = (~words >> _SEVEN | words >> _SIX) & _ONES
        self.before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.marks), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many code points start before byte ``at``."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.marks[word] & ((_ONE << (byte << np.uint64(3))) - _ONE))

    def select(self, number: np.ndarray) -> np.ndarray:
        """The byte at which code point ``number`` (from 0) starts; the end of the data for the one after the last."""
        word = np.searchsorted(self.before, number, "right") - 1
        past = word >= len(self.marks)
        word = np.where(past, 0, word)
        # Each byte of the product counts the marks up to it; those that do not exceed the rest lie before the start.
        counts = self.marks[word] * _ONES
        rest = (number - self.before[word]).astype(np.uint64) % np.uint64(8)
        reached = ((counts | _HIGH) - (rest + _ONE) * _ONES) & _HIGH
        return np.where(past, self.size, word * 8 + 8 - np.bitwise_count(reached))


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Each row's whole text with the part between two cuts moved behind the rest.

    ``documents`` has ``doc_id`` and ``text``.  The cuts, which texts stay as
    they are (``plain_percent`` of them) and which put the suffix first
    (``suffix_first_percent`` of the others) follow from a SHA-256 digest of
    the seed and the id, so a repeated run gives the same examples.  Every
    part may be empty.  Empty texts (NULL counts as one) and texts that hold
    one of the ``marks`` stay plain too, so ``restore`` is exact.

    Returns ``doc_id``, ``n`` (code points), ``form`` (``plain``, ``psm`` or
    ``spm``, by the order of the parts), ``prefix_chars`` and
    ``middle_chars`` (NULL for plain texts) and ``output``.  Repeated rows
    give repeated results, a NULL id draws like an empty one, and other
    columns are ignored.
    """
    before, behind, middle = (m.encode() for m in marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text")):
                a, b, plain, order = (batch.column(f"draw{k}").slice(row, end - row).to_numpy() for k in range(4))
                points = CodePoints(data)
                first = points.rank(offsets)
                n = np.diff(first)
                cuts = np.sort(np.stack([a % (n + 1), b % (n + 1)]), axis=0)
                low, high = (np.minimum(points.select(first[:-1] + c), offsets[1:]).tolist() for c in cuts)
                whole, bounds = data.tobytes(), offsets.tolist()
                forms, outputs = [], []
                for i in range(end - row):
                    text = whole[bounds[i]: bounds[i + 1]]
                    if not text or plain[i] % 100 >= 100 - plain_percent or any(m in text for m in (before, behind, middle)):
                        forms.append(PLAIN)
                        outputs.append(text)
                        continue
                    head, tail = before + whole[bounds[i]: low[i]], behind + whole[high[i]: bounds[i + 1]]
                    suffix_first = order[i] % 100 < suffix_first_percent
                    forms.append(SUFFIX_FIRST if suffix_first else PREFIX_FIRST)
                    outputs.append((tail + head if suffix_first else head + tail) + middle + whole[low[i]: high[i]])
                unmoved = np.array([f == PLAIN for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(n), pa.array(forms),
                     pa.array(cuts[0], mask=unmoved), pa.array(cuts[1] - cuts[0], mask=unmoved),
                     pa.array(outputs, pa.binary()).view(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *draws).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: str, form: str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which ``fill_in_middle`` made column ``output`` in the form that column ``form`` names."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks))  # nothing, the two outer parts, the middle
    forward = F.col(form) == PREFIX_FIRST
    return F.when(F.col(form) == PLAIN, F.col(output)).otherwise(F.concat(
        F.get(parts, F.when(forward, 1).otherwise(2)), F.get(parts, F.lit(3)), F.get(parts, F.when(forward, 2).otherwise(1))))
