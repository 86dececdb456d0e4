"""Frequent phrases and their scores against plain counting; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from campusflow.llm import phrases
from campusflow.llm.phrases import Trie, collocations


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain(rows, at_least, longest, most):
    """The same ranking, by counting every phrase."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", lowered(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= at_least}
        inner = {q[i:j] for q in frequent for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                 if j - i < len(q) and frequent[q] >= counts[q[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p in inner:
                continue
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    vocabulary = ["the", "The", "of", "é", "É", "new", "york", "水", "a.b", "x\x01y", *(f"w{i}" for i in range(40))]
    rows = []
    for _ in range(250):
        words = draw.choices(vocabulary, weights=[9, 2, 7, 3, 1, 3, 3, 2, 1, 1, *[1] * 40], k=draw.randint(0, 60))
        rows.append((draw.choice(["en", "en", "fr", None]), "".join(w + draw.choice([" ", " ", " ", "  ", "\t", "\n", ", "]) for w in words)))
    rows += [("en", "in the state of the art way. " * 20), ("en", None), ("de", ""), ("de", " \t\n"), (None, "a a a a a a a a a a a a a")]
    return rows


@pytest.mark.parametrize("entries", [1_000_000, 30, 3])
def test_collocations_equal_plain_counting(spark, texts, monkeypatch, entries):
    """With few entries allowed, lists are too long for a trie and a shuffle counts."""
    monkeypatch.setattr(phrases, "TRIE_ENTRIES", entries)
    monkeypatch.setattr(phrases, "RANKED_ROWS", entries)
    df = spark.createDataFrame([(*r, 5, "x") for r in texts], "lang string, text string, a long, phrase string").repartition(4)
    got = sorted(tuple(r) for r in collocations(df, min_count=6, most=150).collect())
    assert got == plain(texts, 6, 5, 150) and len(got) > 100


def test_large_products_stay_exact(spark):
    df = spark.createDataFrame([("en", "p q", 10 ** 12 + 1, 10 ** 13 + 7)], "lang string, phrase string, a long, n long")
    got = df.selectExpr("(CAST(a * 1000 AS DECIMAL(19,0)) * CAST(n AS DECIMAL(19,0))) div"
                        " (CAST(a AS DECIMAL(19,0)) * CAST(a AS DECIMAL(19,0))) AS s").first().s
    assert got == 1000 * (10 ** 12 + 1) * (10 ** 13 + 7) // (10 ** 12 + 1) ** 2


def test_no_phrases(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert collocations(none).count() == 0
    assert collocations(spark.createDataFrame([("en", "a b c")], "lang string, text string")).count() == 0


def test_trie_follows_exactly_its_phrases():
    draw = np.random.default_rng(2)
    trie, symbols = Trie(50), 50
    level = {(s,): s for s in range(1, symbols + 1)}
    for _ in range(3):
        more = sorted({(*p, int(c)) for p in draw.permutation(sorted(level))[:30].tolist() for c in draw.integers(1, 51, draw.integers(1, 40))})
        states = trie.extend(np.array([level[tuple(p[:-1])] for p in more]), np.array([p[-1] for p in more]))
        assert len(set(states.tolist())) == len(more)
        following = dict(zip(more, states.tolist()))
        at = [(p, c) for p in level for c in range(symbols + 1)]
        got = trie.step(np.array([level[p] for p, _ in at]), np.array([c for _, c in at]))
        assert got.tolist() == [following.get((*p, c), 0) for p, c in at]
        level = following
    assert not trie.step(np.zeros(51, np.int32), np.arange(51)).any()


def test_more_than_a_million_words_need_no_shuffle_of_all_phrases(spark, monkeypatch):
    """The texts are made up: each word stands on its own line, but for one pair."""
    monkeypatch.setattr(phrases, "_by_shuffle", None)
    lines = F.transform(F.sequence(F.lit(0), F.lit(999)), lambda i: F.concat(F.lit("w"), F.col("id") * 1000 + i))
    texts = spark.range(1_050).select(F.lit("en").alias("lang"), F.concat(F.array_join(lines, "\n"), F.lit("\nnew york")).alias("text"))
    found, words = phrases.frequent_phrases(texts, min_count=1, longest=3)
    assert [tuple(r) for r in found.collect()] == [("en", "new york", 2, 1_050)]
    assert words.count() == 1_050_003
