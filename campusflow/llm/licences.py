"""Licences of files: sparse TF-IDF cosine to templates, and inheritance from the nearest folder with a licence file.

Everything is built-in column functions, joins and aggregates.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import materialize

#: GNU licences by name: what stands before "Public License", and the version.
_GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
        "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
#: Wording of common licence statements, as found in headers and licence files.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission",
                     "Licensed under the BSD 3-Clause License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Released under the ISC License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Licensed under CC0 1.0",
                "has waived all copyright and related or neighboring rights to this work"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
} | {name: [
    f"This work is licensed under the GNU {kind} Public License, version {version}",
    f"GNU {kind} Public License version {version} or later",
    f"under the terms of the GNU {kind} Public License version {version} as published by the Free Software Foundation",
    f"redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software "
    f"Foundation, either version {version} of the License, or (at your option) any later version",
] for name, (kind, version) in _GNU.items()}
for _name, _statements in TEMPLATES.items():
    _statements.append(f"SPDX-License-Identifier: {_name}")
#: Statements are looked for around these words.
SIGNS = r"(?i)licen[cs]|copyright|spdx|permission|permitted|creative|domain"
#: Longest statement in words; longer templates are whole licence texts.
STATEMENT_WORDS = 40
#: Tasks that the files of one folder may spread over.
FOLDER_PARTS = 64
#: Names of files that hold the licence of their folder.
LICENCE_FILES = r"(?i)^(un)?(licen[cs]es?|copying)([-_.].*)?$"
#: Clauses saying that something is not under a licence; they end at "but" or a mark.
_DENIALS = (r"(?i)(\b(not|never)|n['’]t)\s+(\w+\s+){0,2}?(licen[cs]ed|released|distributed|available|published)\s+under"
            r"(\s+(?!but\b)[^\s.;,]+(\.[0-9]+)*){1,12}+")
_WORDS = r"[^a-z0-9.]+|\.+(?![0-9])"


def _terms(text: str):
    return F.array_remove(F.split(F.lower(F.regexp_replace(text, _DENIALS, " ")), _WORDS), "")


def licence_texts() -> dict[str, str]:
    """Whole licence texts by name."""
    texts = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    # But for its name and one section, the Affero licence has the words of the GPL; the shorter BSD one lacks the third clause.
    return texts | {
        "AGPL-3.0": texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL"),
        "BSD-2-Clause": re.sub(r"3\. Neither.*?permission\.", "", texts["BSD-3-Clause"], flags=re.DOTALL)}


def licence_templates(spark: SparkSession, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Statements and whole licence texts as rows of ``licence, template, wording``."""
    known = [(n, t) for n, texts in templates.items() for t in texts] + list(licence_texts().items())
    return spark.createDataFrame([(n, i, t) for i, (n, t) in enumerate(known)], "licence string, template int, wording string")


def _best_templates(stretches: DataFrame, templates: DataFrame, similarity: float) -> DataFrame:
    """The most similar template of each of the ``stretches`` (words joined by spaces, as ``stretch``): ``key, best``, the key being their MD5."""
    known = templates.select("licence", "template", F.explode(_terms("wording")).alias("term")) \
        .groupBy("licence", "template", "term").agg(F.count("*").alias("n"))
    total = templates.count()
    weights = known.groupBy("term").agg((F.log((total + 1) / F.count("*")) + 1).alias("idf"))
    theirs = known.join(weights, "term").select("template", "licence", "term", (F.col("n") * F.col("idf")).alias("v"))
    sizes = theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("other"))
    ours = stretches.distinct().select(F.md5("stretch").alias("key"), F.explode(F.split("stretch", " ")).alias("term")).groupBy("key", "term").agg(
        F.count("*").alias("n")).join(F.broadcast(weights), "term", "left").select(
        "key", "term", (F.col("n") * F.coalesce("idf", F.log(F.lit(total + 1.0)) + 1)).alias("w")).withColumn(
        "norm", F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("key"))))
    return (ours.join(F.broadcast(theirs), "term").groupBy("key", "norm", "template", "licence").agg(
        F.sum(F.col("w") * F.col("v")).alias("dot")).join(F.broadcast(sizes), "template")
            .withColumn("score", F.col("dot") / F.col("norm") / F.col("other")).where(F.col("score") >= similarity)
            .groupBy("key").agg(F.max(F.struct("score", "licence")).alias("best")))


def match_licences(files: DataFrame, templates: DataFrame, similarity: float = 0.75) -> DataFrame:
    """The best template of every file with a licence statement: ``path, licence, score, whole``.

    A file is compared as a whole, and so are stretches around each word that
    hints at a licence, laid and cut as the statements lie around theirs; line
    breaks don't matter.  Words weigh the more, the fewer templates have them.
    ``whole`` tells that the file is a licence text, which then names the
    licence; otherwise the statement with most words alike does.  Clauses such
    as "not licensed under" are no statements.
    """
    words = _terms("wording")
    shapes = templates.select(F.size(words).alias("n"), F.posexplode(words).alias("before", "word")).where(
        (F.col("n") <= STATEMENT_WORDS) & F.col("word").rlike(SIGNS)).select("before", "n").distinct().collect()
    # Stored once: the planner would otherwise cut a text into words anew for every hint in it.
    texts = materialize(files.where(F.col("text").rlike(SIGNS)).select("path", _terms("text").alias("words")))
    hints = F.filter(F.transform("words", lambda w, i: F.when(w.rlike(SIGNS), i)), lambda i: i.isNotNull())
    around = texts.select("path", F.explode(F.transform(hints, lambda i: F.struct(
        i.alias("at"), F.least(i, F.lit(STATEMENT_WORDS)).alias("ahead"),
        F.slice("words", F.greatest(i - STATEMENT_WORDS, F.lit(0)) + 1, F.lit(2 * STATEMENT_WORDS)).alias("words")))).alias("x"))
    cuts = F.array(*(F.struct(F.lit(s.before).alias("before"), F.lit(s.n).alias("n")) for s in shapes))
    parts = around.select("path", "x.*", F.explode(cuts).alias("cut")).where("ahead >= cut.before").select(
        "path", "at", F.slice("words", F.col("ahead") - F.col("cut.before") + 1, F.col("cut.n")).alias("words"))
    stretches = parts.withColumn("whole", F.lit(False)).union(
        texts.where(F.size("words") > STATEMENT_WORDS).select("path", F.lit(-1), "words", F.lit(True))).select(
        "path", "at", "whole", F.size("words").alias("n"), F.array_join("words", " ").alias("stretch"))
    found = stretches.select("path", "at", "whole", "n", F.md5("stretch").alias("key")).join(
        _best_templates(stretches.select("stretch"), templates, similarity), "key")
    # Of the stretches around one word the most similar counts; longer ones take in words beside the statement.
    found = found.groupBy("path", "whole", "at").agg(F.max(F.struct("best", "n")).alias("x")).select("path", "whole", "x.*")
    return found.groupBy("path").agg(F.max(F.struct("whole", (F.col("best.score") * F.col("n")).alias("alike"), "best")).alias("x")).select(
        "path", "x.best.licence", "x.best.score", "x.whole")


def scan_licences(files: DataFrame, templates: DataFrame, similarity: float = 0.75) -> DataFrame:
    """The licence of every file: its own, or that of the nearest folder above with a licence file.

    ``files`` has ``path`` (parts joined by slashes) and ``text``.  Returns
    ``path, licence, score, origin`` for every row: ``origin`` is ``own``,
    the folder inherited from, or NULL without a licence.  Licence files cover
    their folder: whole licence texts, and files with a licence that are named
    like one; of several, the best match counts, then the later name.  Rows
    without path or text have no licence of their own; rows that repeat a
    path share the best match among them.
    """
    rows = files.select(F.col("path").cast("string"), F.col("text").cast("string"))
    own = match_licences(rows.where("path IS NOT NULL"), templates, similarity).groupBy("path").agg(
        F.max(F.struct("score", "licence", "whole")).alias("own"))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    covers = own.where(F.col("own.whole") | F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILES)).groupBy(folder.alias("folder")).agg(
        F.max(F.struct("own.score", "own.licence")).alias("cover"))
    # A folder's ancestors, nearest last: "", "a", "a/b".
    folders = rows.select(folder.alias("home")).where("home IS NOT NULL").distinct()
    parts = F.split("home", "/")
    above = folders.select("home", F.explode(F.transform(
        F.sequence(F.lit(0), F.when(F.col("home") == "", 0).otherwise(F.size(parts))),
        lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("folder"))
    inherited = above.join(covers, "folder").groupBy("home").agg(
        F.max(F.struct(F.length("folder").alias("depth"), "folder", "cover")).alias("near"))
    # A folder's files spread over several tasks, each of which gets the folder's licence.
    inherited = inherited.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FOLDER_PARTS - 1))))
    spread = rows.select("path", folder.alias("home"), F.pmod(F.xxhash64("path"), F.lit(FOLDER_PARTS)).cast("int").alias("part"))
    return (spread.join(own, "path", "left").join(inherited, ["home", "part"], "left").select(
        "path", F.coalesce("own.licence", "near.cover.licence").alias("licence"),
        F.coalesce("own.score", "near.cover.score").alias("score"),
        F.when(F.col("own").isNotNull(), "own").otherwise(F.col("near.folder")).alias("origin")))
