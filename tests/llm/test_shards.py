"""Even shards: sizes, slots and linked documents; all texts are made up for the tests."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from campusflow.llm import shards
from campusflow.llm.shards import balanced_shards, quotas


def check(docs, got, n_shards):
    """Every document once, even sizes, gapless slots and right measures."""
    texts = [(i, t or "") for i, t in docs]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(n_shards)]
    assert sum(counts) == len(got) and max(counts) - min(counts) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def homes(got):
    where = defaultdict(Counter)
    for r in got:
        where[r.text_crc32][r.shard] += 1
    return where


@pytest.mark.parametrize("bucket", [7, 50_000])
def test_copies_stay_together_and_sizes_even(spark, monkeypatch, bucket):
    monkeypatch.setattr(shards, "BUCKET_ROWS", bucket)
    docs = [(i, f"text {i}") for i in range(400)] + [(400 + i, f"copied é {i % 70}") for i in range(210)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = balanced_shards(df, 8).collect()
    check(docs, got, 8)
    split = [w for w in homes(got).values() if sum(w.values()) > 1 and len(w) > 1]
    assert len(split) <= 2


def test_a_text_larger_than_a_shard_fills_few_shards(spark):
    docs = [(i, "the same text") for i in range(300)] + [(300 + i, f"other {i}") for i in range(500)]
    got = balanced_shards(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), 8).collect()
    check(docs, got, 8)
    where = homes(got)[zlib.crc32(b"the same text")]
    assert sum(n for _, n in where.most_common(3)) >= 270  # three shards hold 300 rows


def test_odd_rows(spark):
    docs = [(None, None), (None, None), (1, None), (1, ""), (2, "a"), (2, "a"), (3, "long " * 100_000)]
    df = spark.createDataFrame([(*d, 9, "x") for d in docs], "doc_id long, text string, shard long, link string")
    check(docs, balanced_shards(df, 16).collect(), 16)
    check(docs, balanced_shards(df, 1).collect(), 1)
    assert balanced_shards(df.limit(0)).count() == 0


def test_quotas_keep_sizes():
    wanted, free = [[0, 90, 5], [30, 0, 0], [60, 0, 0]], [10.0, 0.0, 20.0]
    share = quotas(wanted, free)
    moves = [[share[i][j] * wanted[i][j] for j in range(3)] for i in range(3)]
    for j in range(3):
        assert sum(m[j] for m in moves) <= free[j] + sum(moves[j]) + 2
    assert sum(map(sum, moves)) == 80
