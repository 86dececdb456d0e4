"""Fill-in-the-middle examples against slices of decoded texts; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from campusflow.llm.fill_in_middle import CodePoints, fill_in_middle, restore

LETTERS = ["a", "b", " ", "\n", "é", "ß", "水", "𝄞", "<", ">", "P"]


def by_slices(doc_id, text, seed=1):
    """The same example, cut from the decoded text."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k: 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    outer = ["<P>" + text[:a], "<S>" + text[b:]]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return doc_id, n, form, a, b - a, "".join(outer[::-1] if form == "spm" else outer) + "<M>" + text[a:b]


def test_code_points_equal_decoding():
    draw = random.Random(3)
    for size in [0, 1, 2, 7, 8, 9, 64, 500]:
        text = "".join(draw.choices(LETTERS, k=size))
        data = np.frombuffer(text.encode(), np.uint8)
        starts = [len(text[:k].encode()) for k in range(size + 1)]
        points = CodePoints(data)
        assert points.select(np.arange(size + 1)).tolist() == starts
        assert points.rank(np.array(starts)).tolist() == list(range(size + 1))


def test_examples_equal_slices_and_restore_exactly(spark):
    draw = random.Random(5)
    rows = [(i, "".join(draw.choices(LETTERS, k=draw.choice([1, 2, 3, 9, 40, 300]))), "mine") for i in range(400)]
    rows += [(500, None, None), (501, "", "x"), (502, "a <M> b", "x"), (None, "no id", "x"), (1, rows[1][1], "x"),
             (1, rows[1][1], "x"), (503, "<P", "x"), (504, "long é " * 300_000, "x")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3))
    got = made.withColumn("restored", restore("output", "form")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((by_slices(i, t) for i, t, _ in rows), key=key)
    texts = {i: t or "" for i, t, _ in rows}
    assert all(r.restored == texts[r.doc_id] for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_marks_and_empty_table(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'some words' AS text")
    forms = {r.form for r in fill_in_middle(docs, plain_percent=0, suffix_first_percent=100).collect()}
    assert forms == {"spm"}
    marks = ("[pre]", "(suf)", "|mid|")
    made = fill_in_middle(docs, marks=marks).withColumn("restored", restore("output", "form", marks))
    assert made.where("restored <> 'some words'").count() == 0
    assert made.where("form <> 'plain'").count() > 200
    assert fill_in_middle(docs.limit(0)).count() == 0
