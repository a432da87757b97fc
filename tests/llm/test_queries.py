"""Test the queries on the dirty sample dataset, which has nulls, duplicate texts and missing labels."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm import queries

pytestmark = pytest.mark.thorough

PER_DOCUMENT_QUERIES = (
    queries.document_quality,
    queries.token_round_trip,
    queries.balanced_shards,
    queries.section_token_counts,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.rule_verdicts,
)


@pytest.fixture(scope="module")
def untidy_dir(supplied) -> str:
    return str(supplied / "odd")


def ids_of(df) -> Counter:
    return Counter(row[0] for row in df.collect())


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document(spark, untidy_dir, query):
    assert ids_of(query(spark, untidy_dir)) == ids_of(
        queries.read_table(spark, untidy_dir, "documents")
    )


def test_returns_one_row_per_page(spark, untidy_dir):
    assert ids_of(queries.page_articles(spark, untidy_dir)) == ids_of(
        queries.read_table(spark, untidy_dir, "pages")
    )


def test_packs_all_tokens(spark, untidy_dir, library):
    texts = [
        row.text or ""
        for row in queries.read_table(spark, untidy_dir, "documents").collect()
    ]
    packed_token_counts = ids_of(
        queries.training_sequences(spark, untidy_dir).selectExpr("explode(input_ids)")
    )
    assert packed_token_counts == Counter(
        token for text in texts for token in library.encode(text, add_eos=True)
    )


def test_pipeline_drops_duplicate_and_empty_texts(spark, untidy_dir):
    text_by_id = dict(
        queries.read_table(spark, untidy_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_doc_ids = ids_of(
        corpus_pipeline.run(spark, untidy_dir).selectExpr("explode(doc_ids)")
    )
    packed_texts = [text_by_id[doc_id] for doc_id in packed_doc_ids]
    assert (
        packed_texts
        and all(packed_texts)
        and len(set(packed_texts)) == len(packed_texts)
    )
