"""Words of whole texts as numpy arrays: boundaries, 64-bit hashes and hashes of word windows.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts arrive as Arrow string columns; their
UTF-8 bytes are hashed where they lie, so no Python string is made per word.
Long columns are worked through in blocks of bounded size, a block always
holding whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 1) if have is None else max(n, 2 * len(have[0]))
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(size, b, np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        have = _powers[base] = (tables[0], tables[1])
    return have[0][:n], have[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, from prefix sums; equal contents give equal hashes."""
    power, inverse = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes of each span; ``lower`` takes A-Z for a-z."""
    return span_hashes((_LOWER if lower else _BYTES)[data], starts, ends, 0x2545F4914F6CDD1D)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0]+1, ...`` with ``counts[0]`` items, then the same for the next one, and so on."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


class Words:
    """The words of one block: byte spans, hashes and, per text, its range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        gap = _GAP[data]
        begins = ~gap
        begins[1:] &= gap[:-1]
        finishes = ~gap
        finishes[:-1] &= gap[1:]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        begins[first] = ~gap[first]
        finishes[last] = ~gap[last]
        self.data, self.offsets = data, offsets
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.hashes = byte_hashes(data, self.starts, self.ends, lower)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word index and hash of every run of ``size`` words that lies in one text."""
        counts = np.maximum(self.counts - size + 1, 0)
        at = ragged(self.first[:-1], counts)
        return at, span_hashes(self.hashes, at, at + size, 0xD1342543DE82EF95)


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, end row, bytes, offsets)`` of whole texts; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end
