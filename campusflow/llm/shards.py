"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  Every document starts in a shard that
its place in the input gives.  In each round, all links look at where their
documents are, and documents elsewhere move to the shard that holds most of
their neighbours, as far as the quota of moves between the two shards allows.
At the end, the few documents above a shard's size fill the free places of
others, unlinked ones first, so that sizes differ by one row at most.

Copies of a text are not joined to each other.  Those that lie close together in
the input travel as one block, so a text with any number of copies is spread
over many blocks, and what a link knows about its documents is one count per
shard.  Texts themselves are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import write_out

#: Rounds end when the documents away from most of their neighbours fall by less than this share.
TOLERANCE = 0.01
#: Rows that are numbered in one task.
BUCKET_ROWS = 50_000
#: Copies in one block at most, and as a share of a shard.
BLOCK_ROWS, BLOCK_SHARE = 4096, 1 / 16


def quotas(wanted: list[list[int]], free: list[float]) -> list[list[float]]:
    """The share of the moves wanted from shard i to shard j that may happen, given the free places of each shard.

    Moves in both directions between two shards cancel out; what is left over
    shares the free places of the shard it goes to.
    """
    n = len(free)
    swaps = [[min(wanted[i][j], wanted[j][i]) for j in range(n)] for i in range(n)]
    rest = [sum(wanted[i][j] - swaps[i][j] for i in range(n)) for j in range(n)]
    fits = [min(1.0, max(free[j], 0.0) / rest[j]) if rest[j] else 0.0 for j in range(n)]
    return [[(swaps[i][j] + (wanted[i][j] - swaps[i][j]) * fits[j]) / wanted[i][j] if wanted[i][j] else 0.0
             for j in range(n)] for i in range(n)]


def _lookup(values: list, at: Column, kind: str) -> Column:
    """The item of a list with one value per shard, or per pair of shards, at position ``at``."""
    return F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), at)


def _propagate(blocks: DataFrame, shards: int, capacity: float) -> DataFrame:
    """Move ``blocks`` (``link, block, n, shard``) towards most of their link's documents until moves no longer help."""
    before = None
    turn = 0
    while True:
        votes = blocks.groupBy("link", "shard").agg(F.sum("n").alias("votes"))
        # A text with more copies than a shard has places needs several shards: the fullest ones.
        fullest = F.sort_array(F.collect_list(F.struct("votes", F.xxhash64("link", "shard"), "shard")), asc=False)
        homes = votes.groupBy("link").agg(
            F.slice(F.transform(fullest, lambda x: x["shard"]), F.lit(1), F.ceil(F.sum("votes") / capacity).cast("int")).alias("homes"))
        pick = F.get("homes", F.pmod(F.xxhash64("link", "block"), F.size("homes")).cast("int"))
        aims = write_out(blocks.join(homes, "link").select(
            "link", "block", "n", "shard", (F.size("homes") > 1).alias("apart"),
            F.when(F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(pick).alias("aim")))
        wanted = [[0] * shards for _ in range(shards)]
        held = [0] * shards
        for r in aims.groupBy("shard", "aim").agg(F.sum("n").alias("n")).collect():  # one row per pair of shards
            held[r.shard] += r.n
            if r.shard != r.aim:
                wanted[r.shard][r.aim] = r.n
        away = sum(map(sum, wanted))
        if not away or before is not None and away > before * (1 - TOLERANCE):
            return blocks
        before, turn = away, turn + 1
        # Linked documents may fill a shard; unlinked ones make room at the end.
        share = quotas(wanted, [capacity - h for h in held])
        allowed = _lookup([s for row in share for s in row], F.col("shard") * shards + F.col("aim"), "double")
        # One draw per link, so that documents of one text move together, unless they need several shards anyway.
        draw = F.pmod(F.xxhash64("link", F.lit(turn), F.when(F.col("apart"), F.col("block"))), F.lit(1 << 20)) / float(1 << 20)
        blocks = aims.select("link", "block", "n", F.when(draw < allowed, F.col("aim")).otherwise(F.col("shard")).alias("shard"))


def _even_out(placed: DataFrame, total: int, shards: int) -> DataFrame:
    """Number the rows of each shard without gaps, linked ones first, and move those above its size to free places."""
    buckets = max(-(-total // BUCKET_ROWS), 1)
    rows = placed.withColumn("bucket", F.when(F.col("linked"), 0).otherwise(buckets)
                             + F.pmod(F.xxhash64("row"), F.lit(buckets)))
    counts = write_out(rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n")))
    held = [0] * shards
    for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect():  # one row per shard
        held[r.shard] = r.n
    starts = counts.select("shard", "bucket", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias("before"))
    slot = F.col("before") + F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row")) - 1
    rows = rows.join(starts, ["shard", "bucket"]).withColumn("slot", slot)

    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    over, gaps = 0, []  # rows above the size of earlier shards; first and last place, shard and first slot of free places
    excess, free = [], 0
    for s in range(shards):
        excess.append(over)
        over += max(held[s] - sizes[s], 0)
        if held[s] < sizes[s]:
            gaps.append((free, free + sizes[s] - held[s], s, held[s]))
            free += sizes[s] - held[s]
    if not gaps:
        return rows
    size = _lookup(sizes, F.col("shard"), "bigint")
    place = F.col("slot") - size + _lookup(excess, F.col("shard"), "bigint")
    table = F.array(*[F.struct(*[F.lit(v).cast("bigint").alias(k) for k, v in zip(("lo", "hi", "shard", "slot"), g)]) for g in gaps])
    moved = F.when(F.col("slot") >= size, F.get(F.filter(table, lambda g: (g["lo"] <= place) & (place < g["hi"])), 0))
    return rows.withColumn("to", moved).withColumns({
        "slot": F.coalesce(F.col("to.slot") + place - F.col("to.lo"), F.col("slot")),
        "shard": F.coalesce(F.col("to.shard").cast("int"), F.col("shard"))})


def balanced_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row into one of ``shards`` shards, equal texts together where sizes allow.

    ``documents`` has ``doc_id`` and ``text`` (NULL counts as empty); other
    columns are ignored.  Rows per shard differ by one at most.  Every row is
    placed, repeated rows and rows without an id each for itself.  Returns
    ``doc_id, size, text_crc32, shard, slot``: the text's bytes plus one, a
    checksum, and the row's number in its shard, without gaps from 0.  An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = write_out(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("link"),
        F.monotonically_increasing_id().alias("row")))
    total = rows.count()
    capacity = max(total / shards, 1.0)
    span = max(1, min(BLOCK_ROWS, int(capacity * BLOCK_SHARE)))
    rows = rows.withColumns({"block": F.floor(F.col("row") / span),
                             "shard": F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")})

    # All copies of a text in one stretch of the input are a block, which starts where its first row does.
    blocks = rows.groupBy("link", "block").agg(F.count(F.lit(1)).alias("n"), F.min_by("shard", "row").alias("shard"))
    linked = blocks.groupBy("link").agg(F.sum("n").alias("copies")).where("copies > 1").select("link")
    settled = _propagate(write_out(blocks.join(linked, "link", "left_semi")), shards, capacity)
    placed = rows.join(settled.select("link", "block", F.col("shard").alias("settled")), ["link", "block"], "left").select(
        "doc_id", "size", "text_crc32", "row", F.coalesce("settled", "shard").alias("shard"), F.col("settled").isNotNull().alias("linked"))
    return _even_out(placed, total, shards).select("doc_id", "size", "text_crc32", "shard", "slot")
