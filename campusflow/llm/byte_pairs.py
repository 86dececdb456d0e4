"""Byte-level byte-pair encoding of whole texts, and decoding of the ids.

Texts are cut into pieces without a regular expression.  Each character
becomes a symbol (letter, number, other mark, kinds of white space,
contraction) that acts as a function on the state of a small automaton.
Composing functions is associative, so the state after every character comes
from a few array-wide compositions of ever longer stretches; a piece starts
where the state and the next symbol say so.  The pieces equal the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each distinct piece is merged once by the vocabulary's ranks and remembered.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.pieces import PieceIds
from campusflow.llm.words import blocks, ragged

#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")

# What the last character belongs to; CLOSED: a finished piece, JOIN: a space that the next piece takes in,
# SHORT, SHORTER: a contraction that lacks two letters, or one.
CLOSED, LETTERS, NUMBERS, MARKS, SPACES, JOIN, SHORT, SHORTER = range(8)
# Symbols. SPACE is in front of more white space or the end; LAST_SPACE isn't, BLANK is such a U+0020.
LETTER, NUMBER, MARK, SPACE, LAST_SPACE, BLANK, APOSTROPHE_1, APOSTROPHE_2 = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character starts a piece."""
    if symbol == LETTER:
        if state in (SHORT, SHORTER):
            return (SHORTER if state == SHORT else CLOSED), False
        return LETTERS, state not in (LETTERS, JOIN)
    if symbol == NUMBER:
        return NUMBERS, state not in (NUMBERS, JOIN)
    if symbol == SPACE:
        return SPACES, state != SPACES
    if symbol in (LAST_SPACE, BLANK):
        return (JOIN if symbol == BLANK else CLOSED), True
    if state in (MARKS, JOIN):
        return MARKS, False
    return {MARK: MARKS, APOSTROPHE_1: SHORTER, APOSTROPHE_2: SHORT}[symbol], True


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbol functions numbered, the table composing two of them, each one's result for CLOSED, and the starts.

    Symbols 8 to 15 are the same ones at the start of a text.
    """
    steps = [[_step(s if k < 8 else CLOSED, k % 8) for s in range(8)] for k in range(16)]
    functions = list(dict.fromkeys(tuple(to for to, _ in row) for row in steps))
    number = {f: i for i, f in enumerate(functions)}
    pairs = {}
    while len(pairs) < len(functions) ** 2:
        for f in list(functions):
            for g in list(functions):
                both = tuple(g[s] for s in f)
                if both not in number:
                    number[both] = len(functions)
                    functions.append(both)
                pairs[number[f], number[g]] = number[both]
    compose = np.zeros((len(functions), len(functions)), np.uint8)
    for (f, g), both in pairs.items():
        compose[f, g] = both
    of_symbol = np.array([number[tuple(to for to, _ in row)] for row in steps], np.uint8)
    starts = np.array([[start or k >= 8 for _, start in row] for k, row in enumerate(steps)])
    return of_symbol, compose, np.array(functions, np.uint8), starts


@functools.cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, MARK or SPACE for each code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.full(0x110000, MARK, np.uint8)
    for c in range(0x110000):
        if (kind := unicodedata.category(chr(c))[0]) in kinds:
            table[c] = kinds[kind]
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where pieces start in code points of texts that begin at ``firsts``."""
    n = len(points)
    symbols = _classes()[points]
    ends = np.zeros(n + 1, bool)
    ends[firsts] = True
    ends[n] = True
    space = symbols == SPACE
    last = np.append(~space[1:], False) & ~ends[1:] & space
    symbols[last] = np.where(points[last] == 32, BLANK, LAST_SPACE)
    at = np.flatnonzero(points == 39)
    padded = np.append(points, [0, 0])
    one, two = padded[at + 1], padded[at + 2]
    inside = ~ends[at + 1]
    inside_2 = inside & ~ends[np.minimum(at + 2, n)]
    for c in CONTRACTIONS:
        fits = inside & (one == ord(c[0])) if len(c) == 1 else inside_2 & (one == ord(c[0])) & (two == ord(c[1]))
        symbols[at[fits]] = APOSTROPHE_1 if len(c) == 1 else APOSTROPHE_2
    symbols[firsts] += 8
    of_symbol, compose, functions, starts = _automaton()
    scan, reach = of_symbol[symbols], 1
    settled = (functions == functions[:, :1]).all(1)
    while reach < n and not settled[scan[reach:]].all():
        scan[reach:] = compose[scan[:-reach], scan[reach:]]
        reach *= 2
    before = np.zeros(n, np.uint8)
    before[1:] = functions[scan[:-1], CLOSED]
    return np.flatnonzero(starts[symbols, before])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _merger(path: str) -> PieceIds:
    import tiktoken

    whole = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(path), special_tokens={})

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [whole.encode_ordinary(piece) for piece in pieces]
        return np.fromiter(itertools.chain.from_iterable(lists), np.uint32), np.array([len(x) for x in lists])

    return PieceIds(encode)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer((bounds * values.itemsize).astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def encode(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode each row's whole text; NULL counts as empty.

    ``documents`` has ``doc_id`` and ``text``; ``ranks`` is the path of a rank
    file that every worker can read.  Returns ``doc_id, n_tokens, ids`` per
    row, the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = _merger(ranks)
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text")):
                points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
                places = np.flatnonzero((data & 0xC0) != 0x80)
                firsts = np.searchsorted(places, offsets[:-1][offsets[:-1] < offsets[1:]])
                starts = places[piece_starts(points, firsts)] if len(points) else np.zeros(0, np.int64)
                ids, counts = merge(data, starts, np.append(starts[1:], len(data))[: len(starts)])
                bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(np.diff(bounds)), _binary(ids, bounds)],
                    ["doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to rows of ``doc_id, n_tokens, ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [token for token, _ in sorted(read_ranks(ranks).items(), key=lambda x: x[1])]
        ends = np.cumsum([len(t) for t in tokens])
        lengths, data = np.diff(ends, prepend=0), np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            sizes = np.cumsum(batch.column("n_tokens").to_numpy())
            row = 0
            while row < len(sizes):
                done = sizes[row - 1] if row else 0
                end = max(row + 1, int(np.searchsorted(sizes, done + (1 << 19), "right")))
                part = batch.slice(row, end - row)
                ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), np.uint32)
                stops = np.concatenate([[0], np.cumsum(lengths[ids])])
                text = data[ragged((ends - lengths)[ids], lengths[ids])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, _binary(text, stops[np.append(done, sizes[row:end]) - done])],
                    ["doc_id", "n_tokens", "ids", "decoded"])
                row = end

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary")


def default_ranks() -> str:
    """The English byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
