"""Quality rules: a threshold table compiled into one Spark projection over ratios of each text.

Everything is built-in column functions.  Words are runs of characters other
than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Threshold(NamedTuple):
    """Keep a text while ``low <= part / whole <= high``; None leaves a side open."""

    name: str
    part: str
    whole: str
    low: float | None
    high: float | None


#: Ratios of the measures that `measure_texts` computes.
THRESHOLDS = (
    Threshold("mean word length", "word_chars", "n_words", 2.5, 10.0),
    Threshold("symbols per word", "n_symbols", "n_words", None, 0.1),
    Threshold("exclamation marks per word", "n_shouts", "n_words", None, 0.3),
    Threshold("stop words per word", "n_stop_words", "n_words", 0.04, None),
    Threshold("repeated lines per line", "n_dup_lines", "n_lines", None, 0.5),
)

#: Languages with stop words below.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a an and are as at be by for from in is it of on or that the this to was what with
das dem den der des die ein eine einer in ist mit nicht sich sie und von zu
au dans de des du elle en est et la le les ne pas pour que qui un une
como con de del el en es la las lo los no por que se un una y
""".split()

def measure_texts(documents: DataFrame) -> DataFrame:
    """Lengths and counts of each row's whole text; NULL counts as empty.

    ``documents`` has ``text`` and ``doc_id``, which may be of any type, a
    struct of the whole row included, and is passed on.  If it has ``lang``,
    texts in languages without a list of stop words get a NULL count of them;
    a NULL language may be any.  Returns ``doc_id, n_words,
    word_chars`` (characters in words), ``n_symbols`` (of ``[#*$%&|<>]``),
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one),
    ``n_repeat_words`` (words in runs of three words that occur twice or
    more), ``n_shouts`` (exclamation marks) and ``n_stop_words``.
    """
    listed = F.coalesce(F.lower(F.col("lang").cast("string")).isin(*STOP_WORD_LANGUAGES), F.lit(True)) if "lang" in documents.columns else F.lit(True)
    words = documents.select("doc_id", listed.alias("listed"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id", "listed", F.array_remove(F.split("text", "[ \\t-\\r]+"), "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"),
        F.regexp_replace("text", "[^#*$%&|<>!]+", "").alias("marks"))
    # Hashes of all runs of three words, each with its place in the low bits; equal runs are neighbours once sorted.
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("words"))).cast("int")) - 1
    runs = words.withColumn("low", low).withColumn("high", F.bitwise_not("low")).withColumn(
        "runs", F.sort_array(F.transform(
            F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
            .bitwiseAND(F.col("high")).bitwiseOR(i.cast("long")))))

    def same(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y).between(F.lit(0), F.col("low"))

    found = runs.withColumn("again", F.sort_array(F.transform(
        F.filter("runs", lambda x, i: same(x, F.get("runs", i + 1)) | same(x, F.get("runs", i - 1))),
        lambda x: x.bitwiseAND(F.col("low")))))
    covered = F.aggregate(
        F.transform("again", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    counts = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.replace("marks", F.lit("!"), F.lit(""))), "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": covered,
        "n_shouts": F.length("marks") - F.length(F.replace("marks", F.lit("!"), F.lit(""))),
        "n_stop_words": F.when(F.col("listed"), F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))))}
    # As the output of a generator the measures can't be moved into a later filter and computed there again.
    measures = F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    return found.select("doc_id", F.inline(F.array(measures)))


def passes(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """One condition for the whole table; a ratio without a whole passes."""
    kept = F.lit(True)
    for rule in thresholds:
        ratio = F.try_divide(F.col(rule.part), F.col(rule.whole))
        if rule.low is not None:
            kept &= F.coalesce(ratio >= rule.low, F.lit(True))
        if rule.high is not None:
            kept &= F.coalesce(ratio <= rule.high, F.lit(True))
    return kept


def judge_quality(documents: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS, min_words: int = 50,
                  max_repeated: float = 0.5) -> DataFrame:
    """The measures of each text with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words, or with
    more than ``max_repeated`` of them in repeated runs of three; a NULL or
    empty text fails.  ``kept`` needs that to be false and every threshold met.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > round(100 * max_repeated) * F.col("n_words"))
    return measure_texts(documents).withColumn("base_failed", failed).withColumn("kept", ~failed & passes(thresholds))
