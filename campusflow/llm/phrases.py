"""Words that stand together more often than chance: phrases of several words, counted exactly and scored.

Frequent phrases are found length by length.  Every part of a frequent phrase
is frequent itself, so a phrase of k words can only count if its first and its
last k-1 words are known phrases.  The known ones form a trie of sorted arrays that
every task receives: numpy walks it from all positions of a text at once, one
word further per level, and where two neighbouring positions both arrive, the
pair of their states names a candidate.  Tasks count candidates on their own,
Spark adds the counts up, and those that are frequent enough extend the trie.

Texts are split into words once.  What later levels read are numbers of frequent
words, a small part of the text's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import write_out
from campusflow.llm.words import blocks

#: The most words, or phrases of one length, that a trie is built of.  Longer lists are counted by a shuffle instead.
TRIE_ENTRIES = 4_000_000
BLOCK_BYTES = 8 << 20
#: Phrases that are ranked in one task.
RANKED_ROWS = 100_000
NO_LANGUAGE = "und"

_GAP = np.zeros(256, bool)
_GAP[[9, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?", 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Trie:
    """A trie over symbols 1 to ``symbols``; the state of a single symbol is the symbol, 0 leads nowhere.

    Longer phrases are sorted pairs of the state before and the last symbol; a
    pair's place gives its state.  Levels are added in turn, so later ones sort last.
    """

    def __init__(self, symbols: int):
        self.symbols = symbols
        self.pairs = np.zeros(1, np.int64)

    def extend(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Add a child per pair of a state of the last level and a symbol; returns the new states, in the order given."""
        pairs = parents.astype(np.int64) << 32 | symbols
        order = np.argsort(pairs)
        states = np.empty(len(pairs), np.int32)
        states[order] = np.arange(len(pairs)) + self.symbols + len(self.pairs)
        self.pairs = np.concatenate([self.pairs, pairs[order]])
        return states

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states that follow ``states`` on ``symbols``, all at once."""
        following = np.zeros(len(states), np.int32)
        at = np.flatnonzero((states > 0) & (symbols > 0))
        pairs = states[at].astype(np.int64) << 32 | symbols[at]
        places = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        following[at] = np.where(self.pairs[places] == pairs, places + self.symbols, 0)
        return following


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Words of the batch's texts, A-Z lowered, per language; and for each word whether a piece starts with it."""
    langs = batch.column("lang").dictionary_encode()
    for number, lang in enumerate(langs.dictionary.to_pylist()):
        texts = batch.column("text").take(pa.array(np.flatnonzero(langs.indices.to_numpy() == number)))
        for _, _, data, offsets in blocks(texts, BLOCK_BYTES):
            stop = _STOP[data]
            inside = ~(stop | _GAP[data])
            edges = np.zeros(len(data) + 1, bool)
            edges[offsets] = True
            starts = np.flatnonzero(inside & ~(np.concatenate([[False], inside[:-1]]) & ~edges[:-1]))
            ends = np.flatnonzero(inside & ~(np.concatenate([inside[1:], [False]]) & ~edges[1:])) + 1
            if not len(starts):
                continue
            piece = np.cumsum(stop, dtype=np.int32)[starts] + np.searchsorted(offsets, starts, "right")
            places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
            words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(_LOWER[data[inside]]))
            yield lang, words, np.diff(piece, prepend=-1) != 0


def _count_words(documents: DataFrame, min_count: int) -> DataFrame:
    """``lang, word, a`` of frequent words; the word NULL counts all of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, _ in _by_language(batch):
                found = words.value_counts()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(found) + 1)), pa.concat_arrays([found.field("values"), pa.nulls(1, pa.string())]),
                     pa.concat_arrays([found.field("counts"), pa.array([len(words)])])], ["lang", "word", "a"])

    return write_out(documents.mapInArrow(run, "lang string, word string, a long").groupBy("lang", "word")
                     .agg(F.sum("a").alias("a")).where((F.col("a") >= min_count) | F.col("word").isNull()))


def _encode(documents: DataFrame, words: pa.Table) -> DataFrame:
    """Numbers of the frequent words (from 1, by row of ``words``), 0 between stretches; words alone are left out."""
    langs = words.column("lang").to_numpy()
    known = {lang: (int(np.flatnonzero(langs == lang)[0]) + 1, words.column("word").combine_chunks().filter(pa.array(langs == lang)))
             for lang in np.unique(langs)}  # rows of a language stand together
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, found, opens in _by_language(batch):
                if lang not in shared.value:
                    continue
                first, frequent = shared.value[lang]
                found = found.dictionary_encode()
                numbers = pc.index_in(found.dictionary, value_set=frequent).fill_null(-first).to_numpy() + first
                ids = np.zeros(len(found) + int(opens.sum()) + 1, np.int32)
                ids[np.arange(len(found)) + np.cumsum(opens)] = numbers[found.indices.to_numpy()]
                linked = (ids[1:] > 0) & (ids[:-1] > 0)
                ids[~(np.append(linked, False) | np.append(False, linked))] = 0
                yield pa.RecordBatch.from_arrays([pa.array([ids[(ids > 0) | (np.append(0, ids[:-1]) > 0)].tobytes()])], ["ids"])

    return write_out(documents.mapInArrow(run, "ids binary"))


def _count_candidates(encoded: DataFrame, trie: Trie, length: int, min_count: int) -> DataFrame:
    """``head, tail, a``: states of the first and the last ``length - 1`` words of frequent phrases, and their counts."""
    shared = encoded.sparkSession.sparkContext.broadcast(trie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("ids"):
                ids = np.frombuffer(row.as_buffer(), np.int32)
                states = ids
                for level in range(1, length - 1):
                    states = shared.value.step(states[:-1], ids[level:])
                at = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
                codes, counts = np.unique(states[at].astype(np.int64) << 32 | states[at + 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array(codes.astype(np.int32)),
                                                  pa.array(counts)], ["head", "tail", "a"])

    return write_out(encoded.mapInArrow(run, "head int, tail int, a long").groupBy("head", "tail")
                     .agg(F.sum("a").alias("a")).where(F.col("a") >= min_count))


def _by_shuffle(documents: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Frequent phrases of two and more words, each occurrence grouped by its text: for lists beyond a trie's size."""
    upper, lower = (bytes(range(a, a + 26)).decode() for a in (65, 97))
    piece = F.explode(F.split(F.translate("text", upper, lower), r"[.,;:!?\n-\r]"))
    words = documents.select("lang", piece.alias("piece")).select(
        "lang", F.regexp_extract_all("piece", F.lit(r"([^ \t]+)")).alias("w")).where(F.size("w") > 1)
    start = words.select("lang", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("i"))
    length = F.explode(F.sequence(F.lit(2), F.least(F.lit(longest), F.size("w") - F.col("i") + 1)))
    return (start.select("lang", "w", "i", length.alias("k"))
            .groupBy("lang", F.array_join(F.slice("w", F.col("i"), F.col("k")), " ").alias("phrase"), "k")
            .agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= min_count))


def frequent_phrases(documents: DataFrame, min_count: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Words and phrases that occur ``min_count`` times or more in a language, with exact counts.

    ``documents`` has ``lang`` (NULL counts as ``und``) and ``text`` (NULL
    counts as empty).  A-Z are lowered; phrases do not reach over stops or line
    ends, and overlapping occurrences all count.  Returns the phrases of two
    to ``longest`` words (``lang, phrase, k, a``, words joined by a space) and
    the words (``lang, word, a``), of which NULL counts all words of a language.
    """
    documents = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                                 F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = _count_words(documents, min_count)
    frequent = counted.where("word IS NOT NULL")
    if frequent.count() > TRIE_ENTRIES:
        return _by_shuffle(documents, min_count, longest), counted
    words = frequent.select("lang", "word").toArrow().sort_by([("lang", "ascending"), ("word", "ascending")])
    if not len(words):
        return counted.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("k"), "a").limit(0), counted
    encoded = _encode(documents, words)
    trie = Trie(len(words))
    names, langs = words.column("word").combine_chunks(), words.column("lang").combine_chunks()
    first, spelled = 1, np.arange(1, len(words) + 1, dtype=np.int32)[:, None]  # the last level's first state, and the words of each
    levels = []
    for length in range(2, longest + 1):
        found = _count_candidates(encoded, trie, length, min_count)
        if found.count() > TRIE_ENTRIES:
            return _by_shuffle(documents, min_count, longest), counted
        table = found.toArrow()
        if not len(table):
            break
        heads, tails = (table.column(c).to_numpy() for c in ("head", "tail"))
        last = spelled[tails - first, -1]
        states = trie.extend(heads, last)
        order = np.argsort(states)
        spelled, first = np.column_stack([spelled[heads - first], last])[order], int(states.min())
        phrase = pc.binary_join_element_wise(*(names.take(pa.array(w - 1)) for w in spelled.T), " ")
        levels.append(pa.table({"lang": langs.take(pa.array(spelled[:, 0] - 1)), "phrase": phrase,
                                "k": pa.array(np.full(len(table), length, np.int32)), "a": table.column("a").take(pa.array(order))}))
    if not levels:
        return counted.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("k"), "a").limit(0), counted
    table = pa.concat_tables(levels)
    return documents.sparkSession.createDataFrame(table), counted


def collocations(documents: DataFrame, min_count: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The ``most`` best-scored phrases of each language.

    A phrase of ``a`` occurrences is cut into two parts that occur ``l`` and
    ``r`` times; with ``n`` words in the language, ``floor(1000 a n / (l r))``
    says how much more often than chance they meet.  The cut with the lowest
    score counts, of equal ones the first.  Phrases that never occur outside a
    longer frequent one are left out.  See ``frequent_phrases`` for the input.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score, count
    and phrase.  Repeated rows count each time; an empty table gives no phrase.
    """
    phrases, words = frequent_phrases(documents, min_count, longest)
    phrases = write_out(phrases)
    totals = words.where("word IS NULL").select("lang", F.col("a").alias("n"))
    parts = words.where("word IS NOT NULL").union(phrases.select("lang", "phrase", "a"))

    def words_of(count):
        """The first ``count`` words of the phrase, or the last ones if it is negative."""
        return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)

    within = (phrases.where("k > 2").select("lang", "a", F.explode(F.array(words_of(F.col("k") - 1), words_of(1 - F.col("k")))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    apart = phrases.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    cuts = apart.select("lang", "phrase", "a", "k", F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut")).withColumns({
        "left": words_of(F.col("cut")), "right": words_of(F.col("cut") - F.col("k"))})
    cuts = (cuts.join(parts.select("lang", F.col("word").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("word").alias("right"), F.col("a").alias("r")), ["lang", "right"])
            .join(totals, "lang"))

    def product(x, y):  # of two 64-bit numbers
        return x.cast("decimal(19,0)") * y.cast("decimal(19,0)")

    score = F.call_function("div", product(F.col("a") * 1000, F.col("n")), product(F.col("l"), F.col("r")))
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    order = [F.col("best.score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(phrases.count() // RANKED_ROWS + 1))  # a language is first ranked in parts
    for keys in (["lang", part], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
