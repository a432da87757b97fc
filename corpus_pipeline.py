"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output, materialized as Parquet. The cheap filters run first, so that
the shuffle stages process less text and deduplication cannot retain a low-quality copy.

The first four stages preserve the input columns, including extra ones, and return an empty DataFrame for empty
input. See each stage's operator for how it handles nulls, long texts and duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
)
from shelfcast.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    document_site,
    read_table,
)
from shelfcast.llm.text_classifier import fit_classifier
from shelfcast.llm.tokenizer import Tokenizer
from shelfcast.sources.scratch import IterationState


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the standard policy, including all those with null or empty text."""
    return quality_rules.drop_rejected(docs, quality_rules.STANDARD_POLICY)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as more likely low than high quality, based on their text and site within ``docs``.

    The classifier is trained on the labelled raw corpus, because too few low-quality examples pass the rules.
    """
    classifier = fit_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality_classifier.drop_low_quality(docs, classifier, *document_site())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and recompute ``n_chars``."""
    return substring_dedup.remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack all their tokens into training sequences."""
    return packing.pack_documents(docs, Tokenizer.load())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output replaces the previous one in shared storage."""
    df = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        df = state.advance(stage(spark, df, sf_dir))
    return df
