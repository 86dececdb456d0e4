"""Passages that repeat across or within documents: found as repeated paths of a sparse token de Bruijn graph.

The graph's edges are runs of eight words.  Of every window of 20 words the run
with the smallest hash is drawn, so equal windows always share an edge at the
same place.  Edges that occur once end there.  All windows that draw one
occurrence of an edge overlap, and compact into one path of up to 32 words.
Wherever a path recurs, all of its windows do, so its first occurrence settles
them at once.  Only where an edge lies on several paths, where the graph
branches, are the windows of each path's first occurrence looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusflow.llm.tables import materialize, write_out
from campusflow.llm.words import Words, blocks, mix, ragged, span_hashes

WINDOW_WORDS, EDGE_WORDS = 20, 8
_RUNS = WINDOW_WORDS - EDGE_WORDS + 1
_PLACE = np.uint64((1 << 28) - 1)
_BASE = 0xD1342543DE82EF95
#: Marks of an edge in a text: its path starts earlier elsewhere; or it doesn't, but the edge lies on other paths too.
LATER, OPEN = 1, 2


class Edges:
    """The windows of a block's texts, the edge that each of them draws, and the path around each drawn edge."""

    def __init__(self, words: Words):
        if len(words.hashes) > int(_PLACE):
            raise ValueError(f"a text has more than {int(_PLACE)} words")
        self.words = words
        counts = np.maximum(words.counts - WINDOW_WORDS + 1, 0)
        self.windows = ragged(words.first[:-1], counts)
        self.text = np.repeat(np.arange(len(counts)), counts)
        runs = np.arange(max(len(words.hashes) - EDGE_WORDS + 1, 0))
        self.keys = span_hashes(words.hashes, runs, runs + EDGE_WORDS, _BASE)
        least = (self.keys & ~_PLACE) | runs.astype(np.uint64)
        for step in (1, 2, 4, _RUNS - 8):
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        self.drawn = (least[self.windows] & _PLACE).astype(np.int64)

    def paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, text and path of each drawn edge; a path is a hash of its words and of the edge's place in it."""
        new = np.flatnonzero(np.diff(self.drawn, prepend=-1))
        places, begins = self.drawn[new], self.windows[new]
        ends = self.windows[np.append(new[1:], len(self.drawn)) - 1] + WINDOW_WORDS if len(new) else begins
        words = span_hashes(self.words.hashes, begins, ends, _BASE)
        return places, self.text[new], mix(words + (places - begins).astype(np.uint64))

    def marked(self, batch: pa.RecordBatch, row: int, end: int) -> np.ndarray:
        """For each window the mark of its edge: LATER, OPEN or 0."""
        marks, owner = _known(batch, "edges", row, end)
        inside = marks // 4 < self.words.counts[owner]
        state = np.zeros(len(self.words.hashes), np.int8)
        state[(self.words.first[owner] + marks // 4)[inside]] = marks[inside] % 4
        return state[self.drawn]


def _find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in blocks(batch.column("text")):
            edges = Edges(Words(data, offsets))
            at, owner, paths = edges.paths()
            yield pa.RecordBatch.from_arrays(
                [pa.array(edges.keys[at].view(np.int64)), pa.array(paths.view(np.int64)),
                 batch.column("doc_id").slice(row, end - row).take(pa.array(owner)),
                 pa.array(at - edges.words.first[owner])], ["edge", "path", "doc_id", "place"])


def _known(batch: pa.RecordBatch, column: str, row: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column for some rows, and the row (from 0) of each value."""
    lists = batch.column(column).slice(row, end - row)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(end - row), sizes)


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in blocks(batch.column("text")):
            edges = Edges(Words(data, offsets))
            open_ = edges.marked(batch, row, end) == OPEN
            at, owner = edges.windows[open_], edges.text[open_]
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(edges.words.hashes, at, at + WINDOW_WORDS, _BASE).view(np.int64)),
                 batch.column("doc_id").slice(row, end - row).take(pa.array(owner)),
                 pa.array(at - edges.words.first[owner])], ["window", "doc_id", "place"])


def _cut(layout: bool):
    """Texts without the removed words; ``layout`` keeps the white space in front of each word as it was."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text")):
                edges = Edges(words := Words(data, offsets))
                later = edges.marked(batch, row, end) == LATER
                places, owner = _known(batch, "windows", row, end)
                places, owner = (x[places + WINDOW_WORDS <= words.counts[owner]] for x in (places, owner))
                begins = np.concatenate([edges.windows[later], words.first[owner] + places])
                depth = np.zeros(len(words.hashes) + WINDOW_WORDS + 1, np.int64)
                np.add.at(depth, begins, 1)
                np.add.at(depth, begins + WINDOW_WORDS, -1)
                kept = np.cumsum(depth)[: len(words.hashes)] == 0
                before = np.concatenate([[0], np.cumsum(kept)])[words.first]
                # Each kept word brings the white space before it, or the byte there made a space; a text's first doesn't.
                ahead = (words.starts - np.append(0, words.ends[:-1]) if layout else np.ones(len(kept), np.int64))[kept]
                ahead[before[:-1][np.diff(before) > 0]] = 0
                lengths = (words.ends - words.starts)[kept]
                text = data[ragged(words.starts[kept] - ahead, lengths + ahead)]
                ends = np.cumsum(lengths + ahead)
                if not layout:
                    text[(ends - lengths - 1)[ahead > 0]] = 32
                bounds = np.concatenate([[0], ends])[before]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(words.counts.astype(np.int64)),
                     pa.array((words.counts - np.diff(before)).astype(np.int64)),
                     pa.LargeStringArray.from_buffers(end - row, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text))
                     .cast(pa.string()), batch.column("others").slice(row, end - row)],
                    ["doc_id", "n_words", "n_removed", "kept_text", "others"])

    return run


def remove_repeated_passages(documents: DataFrame, layout: bool = False, others: tuple[str, ...] = ()) -> DataFrame:
    """Remove every word that lies in a run of 20 words whose sequence also starts earlier.

    ``documents`` has ``doc_id`` and ``text``; earlier means in a smaller
    doc_id, or earlier in the same text.  Words are compared as they stand.
    Returns ``doc_id, n_words, n_removed, kept_text, others``, one row per
    input row: the words left, joined by single spaces or, with ``layout``,
    by the white space that stood before each; and a struct of the columns
    that ``others`` names.  A NULL text has no words.  A row
    without doc_id has no place in the order and stays whole; rows repeating a
    doc_id are taken for the same text and don't remove one another.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.struct(F.lit(True).alias("row"), *others).alias("others"))
    found = texts.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        _find_edges, "edge long, path long, doc_id long, place long")
    # The small sides of joins are written first: Spark splits the rows of a hot key only between plain shuffles.
    often = write_out(found.groupBy("edge").count().where("count > 1").select("edge"))
    repeated = write_out(found.join(often, "edge"))
    start = F.struct("doc_id", "place")
    paths = write_out(repeated.groupBy("path").agg(
        F.min(start).alias("first"), F.min("edge").alias("edge"), F.count("*").alias("n")))
    branching = write_out(repeated.groupBy("edge").agg((F.min("path") < F.max("path")).alias("branches"))
                          .where("branches").select("edge"))
    later = (repeated.join(paths.where("n > 1").select("path", "first"), "path").where(start != F.col("first"))
             .select("doc_id", (4 * F.col("place") + LATER).alias("mark")))
    open_ = paths.join(branching, "edge").select("first.doc_id", (4 * F.col("first.place") + OPEN).alias("mark"))
    edges = materialize(later.union(open_).groupBy("doc_id").agg(F.collect_list("mark").alias("edges")))
    windows = write_out(texts.select("doc_id", "text").join(
        edges.where(F.exists("edges", lambda mark: mark % 4 == OPEN)), "doc_id").mapInArrow(
        _find_windows, "window long, doc_id long, place long"))
    first = write_out(windows.groupBy("window").agg(F.min(start).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("window", "first"))
    removed = (windows.join(first, "window").where(start != F.col("first"))
               .groupBy("doc_id").agg(F.collect_list("place").alias("windows")))
    noted = texts.join(edges, "doc_id", "left")
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string").add(texts.schema["others"])
    return noted.join(removed, "doc_id", "left").mapInArrow(_cut(layout), schema)
