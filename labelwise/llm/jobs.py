"""Corpus preparation over a data folder: each job takes ``(spark, data_dir)`` and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm import (
    alignment,
    contamination,
    conversations,
    minhash,
    mixing,
    pages,
    privacy,
    quality,
    secrets,
    sharding,
    simhash,
    substrings,
    tokens,
)

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are too short or too repetitive to train on, with the measures behind the verdict."""
    judged = quality.repetition(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "repetition.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats counted."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and position of every document, with shards of nearly equal bytes."""
    docs = _table(spark, data_dir, "documents")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    measured = docs.withColumn("size", sharding.document_bytes(F.col("text"))).withColumn("text_crc32", crc)
    return sharding.shard(measured, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, how many words, and of which items."""
    hits = contamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data or words that reveal it."""
    found = privacy.find_spans(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*privacy.PATTERNS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, privacy.PATTERNS),
        F.sha2(_joined_spans(base), 256).alias("base_sha256"),
        _joined_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, words and characters of every document, for token budgets."""
    counted = tokens.with_token_counts(_table(spark, data_dir, "documents"), tokens.read_vocabulary())
    return counted.select(
        "doc_id",
        "source",
        "n_tokens",
        mixing.word_count(F.col("text")).alias("n_words"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_characters"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys or tokens."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.fit(docs))
    base = F.filter("secrets", lambda s: s["kind"] != "learned")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, secrets.KINDS),
        F.sha2(_joined_spans(base), 256).alias("base_sha256"),
        _joined_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and other furniture."""
    raw = _table(spark, data_dir, "pages")
    extracted = pages.main_text(raw, pages.fit(raw))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document remain when passages of earlier documents are removed."""
    cleaned = substrings.without_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "unique.n_words", "unique.n_removed", F.sha2("unique.kept", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with nearly the same word pairs that each document belongs to, and which one to keep."""
    groups = minhash.near_copies(_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with counts over the whole corpus."""
    return alignment.token_alignment(_table(spark, data_dir, "documents"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which beginnings conversations share, and how many words a prefix cache saves on each."""
    return conversations.prefix_tree(_table(spark, data_dir, "conversations"))
