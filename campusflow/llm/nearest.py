"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

A hash table maps a vector to the cell of a random grid.  Near vectors fall
into the same cell or just across one of its walls, so a query also visits
the cells around its own, those first whose walls are closest to it: the
estimated order of success.  What the visited cells hold in any table is
ranked by its exact distance.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.words import mix

TABLES, PROJECTIONS, PROBES = 8, 8, 160
#: Width of the grid's cells in standard deviations of the projected vectors.
WIDTH = 2.0
#: Vectors of one cell that are compared in one go; fuller cells are split.
BLOCK = 4096


def probe_order(walls: np.ndarray, probes: int) -> np.ndarray:
    """Steps to the ``probes`` cells nearest to a query, its own first.

    ``walls[i]`` holds the query's distances to the lower and upper wall in
    projection ``i``; a cell's distance is the sum of squares of the crossed
    ones.  Built from a heap of ever larger sets of crossed walls.
    """
    flat = walls.ravel() ** 2
    order = np.argsort(flat, kind="stable")
    costs, steps = flat[order].tolist(), np.zeros((probes, len(walls)), np.int64)
    heap, found = [(costs[0], (0,))], 1
    while heap and found < probes:
        cost, walls_crossed = heapq.heappop(heap)
        last = walls_crossed[-1]
        if last + 1 < len(costs):
            heapq.heappush(heap, (cost - costs[last] + costs[last + 1], (*walls_crossed[:-1], last + 1)))
            heapq.heappush(heap, (cost + costs[last + 1], (*walls_crossed, last + 1)))
        sides = order[list(walls_crossed)]
        if len(set((sides // 2).tolist())) == len(sides):
            steps[found, sides // 2] = np.where(sides % 2, 1, -1)
            found += 1
    return steps[:found]


@functools.cache
def _grid(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions and shifts of every table's projections for vectors of one length."""
    draw = np.random.default_rng(length)
    return draw.normal(size=(TABLES, PROJECTIONS, length)), draw.uniform(size=(TABLES, PROJECTIONS))


def _cells(scale: float, probes: int):
    """Rows of ``id, vector`` become one row per table (and probe) with the cell's key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, rows = batch.column("ids"), [], []
            for row, vector in enumerate(batch.column("vector").to_pylist()):
                vector = np.frombuffer(vector)
                directions, shifts = _grid(len(vector))
                places = directions @ vector / (WIDTH * scale) + shifts
                for table, place in enumerate(places):
                    cell = np.floor(place).astype(np.int64)
                    inside = place - cell
                    steps = probe_order(np.stack([inside, 1 - inside], 1), probes) if probes > 1 else 0
                    key = np.full(len(steps) if probes > 1 else 1, 64 * len(vector) + table, np.uint64)
                    for axis in np.atleast_2d(cell + steps).T:
                        key = mix(key ^ axis.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    keys.append(key)
                    rows.append(np.full(len(key), row))
            at = pa.array(np.concatenate(rows)) if rows else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array((np.concatenate(keys) if keys else np.zeros(0, np.uint64)).view(np.int64)), ids.take(at),
                 batch.column("vector").take(at)], ["cell", "ids", "vector"])

    return run


def _rank(k: int):
    """Compare each block's queries with its vectors; per task and query the ``k`` best remain."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, dict[int, float]] = {}

        def compare(points, queries):
            if not points or not queries:
                return
            matrix = np.stack([np.frombuffer(v) for _, v in points])
            for (query, *_), vector in queries:
                away = np.sqrt(((matrix - np.frombuffer(vector)) ** 2).sum(1))
                near = np.flatnonzero(away <= np.partition(away, k)[k]) if len(away) > k + 1 else range(len(away))
                found = best.setdefault(query, {})
                found.update((i, float(away[j])) for j in near for i in points[j][0] if i != query)
                best[query] = dict(heapq.nsmallest(k, found.items(), key=lambda x: (x[1], x[0])))

        block, points, queries = None, [], []
        for batch in batches:
            for cell, part, asks, ids, vector in zip(*(batch.column(c).to_pylist() for c in ("cell", "part", "asks", "ids", "vector"))):
                if (cell, part) != block:
                    compare(points, queries)
                    block, points, queries = (cell, part), [], []
                if asks:
                    queries.append((ids, vector))
                    if len(queries) == BLOCK:
                        compare(points, queries)
                        queries = []
                else:
                    points.append((ids, vector))
        compare(points, queries)
        rows = [(q, i, d) for q, found in best.items() for i, d in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in
                                          enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def _compare(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest points that share a cell with each query; both have ``cell, ids, vector``."""
    parts = points.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    spread = points.join(parts, "cell").select(
        "cell", F.pmod(F.xxhash64("vector"), "parts").cast("int").alias("part"), F.lit(False).alias("asks"), "ids", "vector")
    asked = queries.join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), "ids", "vector")
    found = (spread.union(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
             .mapInArrow(_rank(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """For each query row its ``k`` nearest other rows by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers);
    ``is_query`` is the SQL condition on vec_id that picks the queries.
    Returns ``query_id, rank, vec_id, score``: nearest first, ties to the
    smaller vec_id, the score computed in double precision on the vectors as
    given.  Rows without vec_id, and vectors that are NULL, empty, zero or
    hold a NULL or non-finite component take no part; only vectors of one
    length are compared.  Equal vectors are hashed once.  A query whose cells
    hold fewer than ``k`` others is compared with all vectors instead.
    """
    numbers = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), numbers.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists("vector", lambda x: x != 0))
            .distinct())
    scale = rows.agg(F.avg(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    packed = rows.mapInArrow(_pack, "vec_id long, vector binary")
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = (packed.withColumn("place", first).where(F.col("place") <= k + 1)
              .groupBy("vector").agg(F.collect_list("vec_id").alias("ids")).select("ids", "vector"))
    queries = packed.where(is_query).select(F.array("vec_id").alias("ids"), "vector")
    schema = "cell long, ids array<long>, vector binary"
    spread = float(scale or 1.0) ** 0.5
    found = _compare(points.mapInArrow(_cells(spread, 1), schema), queries.mapInArrow(_cells(spread, PROBES), schema), k)
    enough = found.where(F.col("rank") == k).select(F.array("query_id").alias("ids"))
    # All vectors of one length make up one cell, compared block by block.
    whole = F.length("vector").cast("long").alias("cell")
    rest = _compare(points.select(whole, "ids", "vector"),
                    queries.join(enough, "ids", "left_anti").select(whole, "ids", "vector"), k)
    names = ["query_id", "rank", "vec_id", "score"]
    return found.join(enough.select(F.col("ids")[0].alias("query_id")), "query_id", "left_semi").select(names).union(rest.select(names))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v).tobytes() for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(vectors, pa.binary())], ["vec_id", "vector"])
