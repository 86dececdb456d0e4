"""From landed documents to training sequences: filter, de-duplicate, redact, pack.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of ``docs``; where a
stage changes texts, ``n_chars`` follows.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import near_duplicates, packing, quality, repeated_passages, secrets
from campusflow.session import checkpoint_dir, materialize


def _recount(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set to the text's length, where that column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, those without a text among them; the rule on stop words needs a known language."""
    rows = docs.select(F.struct("*").alias("doc_id"), "text", *(c for c in ("lang",) if c in docs.columns))
    return quality.judge_quality(rows).where("kept").select("doc_id.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose shingle sets overlap by 0.8 or more, and one row of each document.

    Of rows that share a doc_id any one stays; rows without a doc_id all stay.
    """
    copies = near_duplicates.near_duplicates(docs, similarity=0.8).where("NOT kept").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Only documents that landed more than once are moved to find their copies.
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of 20 or more words that also start earlier; a document of which nothing is left goes."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = repeated_passages.remove_repeated_passages(docs, layout=True, others=others)
    left = cut.where("n_removed = 0 OR n_removed < n_words").select(
        "doc_id", F.col("kept_text").alias("text"), *(F.col("others")[c].alias(c) for c in others))
    return _recount(left.select(docs.columns))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _recount(secrets.redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and cut them into sequences of power-of-two length."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [("quality rules", quality_rules), ("near dedup", near_dedup), ("substring dedup", substring_dedup),
          ("secret scan", secret_scan), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
