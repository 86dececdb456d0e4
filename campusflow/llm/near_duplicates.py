"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full shingle sets confirm.

A document is the set of its distinct runs of five words (A-Z lower-cased).
Its MinHash samples serve twice.  In bands of a few samples they bring similar
documents into shared buckets; folded into a bitmap by parity (an odd sketch)
they let two documents be compared by one XOR and a population count, whose
estimate is the sharper the more alike the documents are.  What the sketches
let through is confirmed on the full sets.

Work is kept linear where copies abound.  Documents with equal sets are
represented by one of them.  Buckets don't emit pairs: each member is linked
to its bucket's lowest member, which gathers possibly similar documents into
families.  Families are compared in blocks of bounded size, block against
block, and a comparison returns a spanning forest of its confirmed links
instead of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.tables import materialize
from campusflow.llm.words import Words, blocks, mix, ragged, span_hashes

SHINGLE_WORDS = 5
BAND_ROWS = 5
#: Chance that two documents just similar enough share no bucket.
MISSED = 1e-6
#: MinHash samples behind a sketch.
SAMPLES = 120
SKETCH_BITS = 512
#: Six standard errors of the similarity that SAMPLES samples estimate.
SLACK = 0.25
#: Shingles and documents of one block; two blocks meet in a task.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 200_000, 400


def _seeds(samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and masks of so many hash functions."""
    seeds = mix(np.arange(1, 2 * samples + 1, dtype=np.uint64))
    return seeds[:samples] | np.uint64(1), seeds[samples:]


_MASKS = _seeds(SAMPLES)[1]


def band_count(similarity: float) -> int:
    """Bands needed for documents of that similarity to share a bucket, but for a chance of MISSED."""
    return int(np.ceil(np.log(MISSED) / np.log1p(-min(similarity, 0.99) ** BAND_ROWS)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and each text's range among them."""
    words = Words(data, offsets, lower=True)
    counts = np.where(words.counts >= SHINGLE_WORDS, words.counts - SHINGLE_WORDS + 1, np.minimum(words.counts, 1))
    at = ragged(words.first[:-1], counts)
    size = np.repeat(np.minimum(words.counts, SHINGLE_WORDS), counts)
    hashes = span_hashes(words.hashes, at, at + size, 0xD1342543DE82EF95)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][counts > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def min_hashes(sets: np.ndarray, bounds: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """MinHash samples (rows) of each non-empty set (columns)."""
    factors, masks = _seeds(samples)
    out = np.empty((samples, len(bounds) - 1), np.uint64)
    for k in range(samples):
        out[k] = np.minimum.reduceat((sets ^ masks[k]) * factors[k], bounds[:-1])
    return mix(out)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each column of samples into SKETCH_BITS parity bits, as rows of 64-bit words."""
    n = samples.shape[1]
    out, rows = np.zeros((n, SKETCH_BITS // 64), np.uint64), np.arange(n)
    for k in range(SAMPLES):
        bit = mix(samples[k] + _MASKS[k]) % np.uint64(SKETCH_BITS)
        out[rows, (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
    return out


def sketch_limit(similarity: float) -> int:
    """Most differing bits of two sketches whose estimated similarity reaches ``similarity`` less SLACK.

    Two odd sketches of ``n`` bits over ``k`` samples that differ in ``d``
    bits estimate the similarity as ``1 + n / (4 k) * ln(1 - 2 d / n)``.
    """
    return int(SKETCH_BITS / 2 * (1 - np.exp((similarity - SLACK - 1) * 4 * SAMPLES / SKETCH_BITS)))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _signatures(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text")):
                sets, bounds = shingle_sets(data, offsets)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                low, high, bands = np.zeros(end - row, np.uint64), np.zeros(end - row, np.uint64), None
                lists = np.zeros(end - row + 1, np.int32)
                if len(full):
                    starts = np.append(bounds[full], bounds[-1])
                    low[full] = np.add.reduceat(mix(sets), starts[:-1])
                    high[full] = np.bitwise_xor.reduceat(mix(sets + np.uint64(1)), starts[:-1])
                    samples = min_hashes(sets, starts, count * BAND_ROWS)
                    bands = np.arange(1, count + 1, dtype=np.uint64)[:, None] * np.ones(len(full), np.uint64)
                    for k in range(BAND_ROWS):
                        bands = mix(bands ^ samples[k::BAND_ROWS])
                    lists[1:] = np.cumsum(np.where(sizes > 0, count, 0))
                keys = _signed(np.ascontiguousarray(bands.T).ravel()) if bands is not None else pa.array([], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(sizes.astype(np.int64)), _signed(low),
                     _signed(high), pa.ListArray.from_arrays(pa.array(lists), keys)],
                    ["doc_id", "n_shingles", "low", "high", "bands"])

    return run


def signatures(documents: DataFrame, bands: int) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): the set's size, a 128-bit digest of it and its band keys."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _signatures(bands), "doc_id long, n_shingles long, low long, high long, bands array<long>")


def _families(heads: DataFrame) -> DataFrame:
    """Label documents that share a bucket, directly or through others, with a common family."""
    rows = heads.select("doc_id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                        F.count("*").alias("n")).where("n > 1")
    more = rows.join(shared.where("n > 2").select("bucket", "a"), "bucket").select("a", F.col("doc_id").alias("b"))
    return connected_components(shared.where("n = 2").select("a", "b").union(more))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in blocks(batch.column("text")):
            sets, bounds = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, end - row) for c in ("doc_id", "family", "tiles")),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - row, [
                     None, pa.py_buffer((bounds * 8).astype(np.int64)), pa.py_buffer(sets)]).cast(pa.binary())],
                ["doc_id", "family", "tiles", "shingles"])


def confirmed_links(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], similarity: float,
                    whole: bool) -> list[tuple[int, int]]:
    """A spanning forest of the similar pairs among some documents.

    ``whole`` compares all of them; otherwise only documents of different
    ``sides`` are compared.  Sketches decide which pairs to confirm, the most
    alike first, and pairs already connected are left out.
    """
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sketches = odd_sketches(min_hashes(np.concatenate(sets), bounds)) if len(sets) > 2 else None
    sizes, n = np.diff(bounds), len(sets)
    if sketches is None:
        first, second, differ = np.array([0]), np.array([1]), np.array([0])
    else:
        found = []
        for i in range(n - 1):
            other = np.arange(i + 1, n) if whole else i + 1 + np.flatnonzero(sides[i + 1:] != sides[i])
            d = np.bitwise_count(sketches[other] ^ sketches[i]).sum(1)
            near = d <= sketch_limit(similarity)
            found.append((np.full(int(near.sum()), i), other[near], d[near]))
        first, second, differ = (np.concatenate(x) for x in zip(*found))
    fits = np.minimum(sizes[first], sizes[second]) >= similarity * np.maximum(sizes[first], sizes[second])
    order = np.argsort(differ[fits], kind="stable")
    first, second = first[fits][order], second[fits][order]
    label, links, step, percent = np.arange(n), [], 64, round(100 * similarity)
    while len(first):
        for i, j in zip(first[:step].tolist(), second[:step].tolist()):
            if label[i] != label[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    label[label == label[j]] = label[i]
                    links.append((int(ids[i]), int(ids[j])))
        open_ = label[first[step:]] != label[second[step:]]
        first, second = first[step:][open_], second[step:][open_]
        step = min(2 * step, 4096)
    return links


def _compare(similarity: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tile; a tile may span several batches."""
        def out(found):
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        tile, ids, sides, sets, found = None, [], [], [], []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("family", "tile_a", "tile_b", "doc_id", "side", "shingles")]
            for *key, doc, side, shingles in zip(*columns):
                if key != tile:
                    if len(ids) > 1:
                        found += confirmed_links(np.array(ids), np.array(sides), sets, similarity, tile[1] == tile[2])
                    tile, ids, sides, sets = key, [], [], []
                ids.append(doc)
                sides.append(side)
                sets.append(np.frombuffer(shingles, np.uint64))
            if found:
                yield out(found)
                found = []
        if len(ids) > 1:
            yield out(confirmed_links(np.array(ids), np.array(sides), sets, similarity, tile[1] == tile[2]))

    return links


def near_duplicates(documents: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Group the rows of ``documents`` (doc_id, text) whose shingle sets overlap by ``similarity`` or more.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row
    and in no order: the size of the row's set, the smallest doc_id reachable
    over links of similar documents (its own included), and whether that is
    the row itself.  A text of fewer than five words is one shingle; a NULL or
    wordless text has an empty set and no links.  Rows that repeat a doc_id
    share its group; a row without doc_id keeps a NULL component and is kept.
    Two documents as similar as ``similarity`` share no bucket, and are
    missed, with a probability of one in a million at most.
    """
    marks = materialize(signatures(documents, band_count(similarity)))
    digest = ["n_shingles", "low", "high"]
    usable = marks.where("doc_id IS NOT NULL AND n_shingles > 0")
    alike = usable.groupBy(*digest).agg(F.min("doc_id").alias("head"))
    heads = usable.join(alike.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    families = materialize(_families(heads.select("doc_id", "bands"))
                           .join(heads.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    sizes = families.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("tiles"))
    members = families.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "tiles")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = (texts.join(members, "doc_id").mapInArrow(_sets, "doc_id long, family long, tiles int, shingles binary")
            .withColumn("side", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("family", F.least("side", "other").alias("tile_a"), F.greatest("side", "other").alias("tile_b"),
                    "doc_id", "side", "shingles"))
    tile = ["family", "tile_a", "tile_b"]
    links = sets.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_compare(similarity), "a long, b long")
    groups = connected_components(links)
    named = alike.join(groups, F.col("head") == F.col("node"), "left").select(
        *digest, F.coalesce("component", "head").alias("component"))
    return marks.join(named, digest, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
