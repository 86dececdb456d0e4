"""Packing token ids into training sequences by powers of two, without padding.

A document of ``n`` ids is cut into pieces of the sequence length and, from
what is left, of the powers of two that make up the rest, largest first.
Every piece is a sequence of its own, so no sequence crosses documents, and
pieces of one length fill batches of one shape.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.pieces import PieceIds
from campusflow.llm.words import blocks, ragged


#: Stands between words that are tokenised together.  Its id is a word's last only if the word ends with it.
_BETWEEN = "\x01"
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".,;:!?"]] = True
_GAPS = np.zeros(256, bool)
_GAPS[[10, 32]] = True


@functools.cache
def _encoder(path: str) -> PieceIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    between, = tokenizer.encode(_BETWEEN, add_special_tokens=False).ids

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [w for w in words if _BETWEEN not in w]
        if len(plain) < len(words):
            lists = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
            return np.array([i for x in lists for i in x], np.uint32), np.array([len(x) for x in lists])
        groups = [f" {_BETWEEN} ".join(words[i: i + 64]) + f" {_BETWEEN}" for i in range(0, len(words), 64)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in tokenizer.encode_batch(groups, add_special_tokens=False)])
        stops = np.flatnonzero(ids == between)
        return ids[ids != between], np.diff(stops, prepend=-1) - 1

    return PieceIds(encode)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes to tokenise, and starts and ends of parts that can be tokenised apart.

    Parts end at spaces and line feeds, at ends of texts, and between a letter
    A-Z and a stop.  Upper case A-Z is lowered, which the tokenizer would do.
    Neither is done where a special token might be written out.
    """
    apart = np.zeros(len(data) + 1, bool)
    apart[offsets] = True
    if b"<|" not in data.tobytes():
        apart[1:-1] |= _LETTERS[data[:-1]] & _STOPS[data[1:]]
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    gap = _GAPS[data]
    starts = ~gap
    starts[1:] &= gap[:-1] | apart[1:-1]
    ends = ~gap
    ends[:-1] &= gap[1:] | apart[1:-1]
    return data, np.flatnonzero(starts), np.flatnonzero(ends) + 1


def binary_lengths(n: int, most: int) -> list[int]:
    """Lengths that add up to ``n``: as many of ``most`` (a power of two) as fit, then falling powers of two."""
    return [most] * (n // most) + [1 << k for k in range(most.bit_length() - 2, -1, -1) if n >> k & 1]


def pack(documents: DataFrame, tokenizer: str, most: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenise each row's whole text, append ``end_id`` and cut the ids into sequences of power-of-two length.

    ``documents`` has ``doc_id`` and ``text`` (NULL counts as empty, which
    leaves ``end_id`` alone); ``tokenizer`` is the path of a tokenizer file
    that every worker can read and whose pieces never span a space.  Returns
    one row per sequence: ``doc_id, start, length, ids, doc_tokens,
    sequence_id``, the ids as little-endian unsigned 32-bit integers.
    ``length`` is also the bucket to batch by.
    """
    if most < 1 or most & (most - 1):
        raise ValueError("the sequence length must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text")):
                data, starts, stops = _words(data, offsets)
                ids, counts = encode(data, starts, stops)
                sizes = np.diff(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)])
                ends = np.cumsum(sizes + 1)
                out = np.full(ends[-1], end_id, np.uint32)
                out[ragged(ends - sizes - 1, sizes)] = ids
                lengths = [binary_lengths(n, most) for n in (sizes + 1).tolist()]
                owner = np.repeat(np.arange(end - row), [len(x) for x in lengths])
                cuts = np.concatenate([[0], np.cumsum([n for x in lengths for n in x])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row).take(pa.array(owner)),
                     pa.array(cuts[:-1] - (ends - sizes - 1)[owner]), pa.array(np.diff(cuts)),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [
                         None, pa.py_buffer(cuts * 4), pa.py_buffer(out)]).cast(pa.binary()),
                     pa.array((sizes + 1)[owner])], ["doc_id", "start", "length", "ids", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long"
    ).withColumn("sequence_id", F.monotonically_increasing_id())


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
