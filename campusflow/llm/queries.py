"""Jobs over the text tables of a landed folder; each takes ``(spark, root)`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import byte_pairs, fill_in_middle, html_text, licences, nearest, near_duplicates, packing, quality
from campusflow.llm import phrases, repeated_passages, secrets, shards, url_filter
from campusflow.llm.tables import read


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts per format, all spans as text, and a digest of the exact formats' spans."""
    found = secrets.find_secrets(read(spark, root, "documents"))

    def spans(rows):
        return F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    exact = F.filter("secrets", lambda x: x["kind"] != secrets.ENTROPY)
    return found.select(
        "doc_id", count(secrets.ASSIGN).alias("n_assign"), count(secrets.ACCESS).alias("n_access"),
        count(secrets.HEX).alias("n_hex"), F.sha2(spans(exact), 256).alias("base_sha256"), spans("secrets").alias("spans"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether it passes the quality thresholds."""
    judged = quality.judge_quality(read(spark, root, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules, and else by the trust that links give its host."""
    return url_filter.judge_urls(read(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents and which one of each to keep."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids cut into unpadded training sequences, with a checksum of each."""
    pieces = packing.pack(read(spark, root, "documents"), packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return nearest.nearest_neighbours(read(spark, root, "embeddings"), "vec_id % 100 = 0")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document, its source serving as its folder."""
    documents = read(spark, root, "documents")
    path = F.concat_ws("/", F.coalesce("source", F.lit("")), F.col("doc_id").cast("string"))
    found = licences.scan_licences(documents.select(path.alias("path"), "text"), licences.licence_templates(spark))
    return found.select(F.element_at(F.split("path", "/"), -1).try_cast("long").alias("doc_id"), "path", "licence", "score", "origin")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text decoded from them."""
    ranks = byte_pairs.default_ranks()
    decoded = byte_pairs.decode(byte_pairs.encode(read(spark, root, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    cut = repeated_passages.remove_repeated_passages(read(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def even_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 16 shards with equal numbers of rows, copies of a text together."""
    return shards.balanced_shards(read(spark, root, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def middle_filling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore("output", "form"), 256).alias("restored_sha256"))


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words meet far more often than chance."""
    return phrases.collocations(read(spark, root, "documents"))
