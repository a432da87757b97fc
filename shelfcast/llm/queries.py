"""Queries that run the operators with production parameters on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) for a
subset of the documents, and ``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    main_text,
    packing,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
)
from shelfcast.llm.columns import text_or_empty, split_words
from shelfcast.llm.quality_classifier import classify_quality
from shelfcast.llm.text_classifier import fit_classifier
from shelfcast.llm.tokenizer import Tokenizer
from shelfcast.operators.relational import alias_columns, with_columns_no_inline
from shelfcast.sources.scratch import materialize

N_SHARDS = 40
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

# DuckDB reference queries that tests compare with ``repeated_passages`` and the leading columns of ``rule_verdicts``.
REPEATED_PASSAGES_SQL = (
    files("shelfcast.llm") / "sql/repeated_passages.sql"
).read_text(encoding="utf-8")
BASE_MEASUREMENTS_SQL = (
    files("shelfcast.llm") / "sql/base_measurements.sql"
).read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_site() -> tuple[Column, Column]:
    """Return the host and path columns. Documents have no URL, so ``source`` is the host and ``lang`` the path."""
    return F.col("source"), F.col("lang")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages that mark up their main content."""
    pages = read_table(spark, data_dir, "pages")
    articles = pages.select(
        "page_id",
        "url",
        main_text.main_text("html", main_text.fit_weights(pages)).alias("text"),
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, given its text and site, and its ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(
        docs,
        fit_classifier(docs, read_table(spark, data_dir, "labels")),
        *document_site(),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), Tokenizer.load()
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, including EOS, and SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer.load()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    summary_cols = alias_columns(
        n_tokens=F.size("ids").cast("long"),
        ids_sha256=F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256),
        decoded_sha256=F.sha2(tokenizer.decode("ids"), 256),
    )
    return with_columns_no_inline(
        docs, ids=tokenizer.encode("text", add_end=True)
    ).select("doc_id", *summary_cols)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by size in bytes.

    The sharding strategy (``law``) is therefore ``bytes``. It gives no placement guarantee when a shard is added,
    so ``grown_shard`` is null.
    """
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    )
    strategy, grown_shard = alias_columns(
        law=F.lit("bytes"), grown_shard=F.lit(None).cast("int")
    )
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by lead sentence and paragraph.

    A token is assigned to the section that contains most of its characters.
    """
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), Tokenizer.load()
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages that occur in earlier documents.

    Returns the number of words removed from each document and a digest of its remaining words.
    """
    deduplicated_df = substring_dedup.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    kept_words = F.array_join(split_words(text_or_empty("kept_text")), " ")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal, and the minimum id and size of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        quality_rules.build_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base policy and whether it passes the standard one."""
    results_df = quality_rules.apply_policy(
        _materialize_quality_metrics(spark, data_dir), quality_rules.STANDARD_POLICY
    )
    results_df = results_df.withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(
        *leading_cols,
        *(name for name in results_df.columns if name not in leading_cols),
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy version, report how many documents and words each rule removes, or would remove if enforced."""
    return quality_rules.compute_ablations(
        _materialize_quality_metrics(spark, data_dir)
    )
