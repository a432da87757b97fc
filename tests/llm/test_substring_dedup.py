from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.lempel_ziv import Factor, Reference
from shelfcast.llm.reference_index import WindowConfig, find_reference_blocks
from shelfcast.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    split_words,
)

CODES_STRATEGY = st.lists(st.integers(0, 2), max_size=40).map(
    lambda codes: np.array(codes, np.int32)
)


def brute_force_dedup(rows: list[tuple], window_size: int) -> Counter:
    """Return a Counter of the expected (doc_id, removed word count, remaining text) for each row."""
    tokenized_rows = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    first_doc_by_hash: dict[int, int] = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_by_hash.setdefault(
                hash(tuple(words[start : start + window_size])), doc_id
            )
    results = Counter()
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_doc_by_hash[hash(tuple(words[start : start + window_size]))]
            < doc_id
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window_size)
        }
        results[
            doc_id,
            len(removed_positions),
            " ".join(
                word for n, word in enumerate(words) if n not in removed_positions
            ),
        ] += 1
    return results


def count_dedup_results(result_df) -> Counter:
    rows = result_df.collect()
    assert all(
        row.n_words - row.n_removed == len(split_words(row.kept_text)) for row in rows
    )
    return Counter(
        (row.doc_id, row.n_removed, " ".join(split_words(row.kept_text)))
        for row in rows
    )


@given(
    CODES_STRATEGY, st.lists(CODES_STRATEGY, min_size=1, max_size=3), st.integers(1, 3)
)
def test_factorization_is_greedy_and_factors_match_reference(words, blocks, min_length):
    reference = Reference(blocks)
    encoded_blocks = [bytes(block.tolist()) for block in blocks]
    expected, position = [], 0
    while position < len(words):
        suffix = bytes(words[position:].tolist())
        length = max(
            n
            for n in range(len(suffix) + 1)
            if any(suffix[:n] in block for block in encoded_blocks)
        )
        expected += [(position, length)] * (length >= min_length)
        position += length if length >= min_length else 1
    factors = reference.factorize(words, min_length)
    assert [factor[:2] for factor in factors] == expected
    assert all(
        np.array_equal(words[start:][:n], reference.words[source:][:n])
        for start, n, source in factors
    )


def test_finds_match_spanning_factor_boundary():
    words = np.arange(9)
    reference = Reference([words[:5], words[3:]])
    assert [factor.length for factor in reference.factorize(words, 2)] == [5, 4]
    assert reference.long_matches(words, 2, 6) == [Factor(3, 6, 6)]


@pytest.mark.parametrize(
    "shape",
    [
        WindowConfig(8, 16, 3, 2),
        WindowConfig(12, 5, 0),
        WindowConfig(1),
        WindowConfig(),
    ],
)
def test_matches_brute_force_on_spliced_and_repetitive_texts(spark, shape):
    rng = random.Random(shape.window)
    texts = [["a"] * 300, ["a", "b"] * 90, ["a"] * 70]
    while len(texts) < 150:
        words = []
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(texts)
            words += source[rng.randint(0, len(source)) :][
                : rng.randint(0, 3 * shape.window)
            ]
            words += rng.choices(
                ["a", "b", "c", "É"], k=rng.randint(0, 2 * shape.window)
            )
        texts.append(words)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    assert count_dedup_results(
        find_repeated_passages(make_documents(spark, rows), shape)
    ) == brute_force_dedup(rows, shape.window)


def test_edge_case_rows_match_brute_force_and_preserve_other_columns(spark):
    docs_df = make_edge_case_documents(spark)
    assert count_dedup_results(find_repeated_passages(docs_df)) == brute_force_dedup(
        EDGE_CASE_ROWS, 50
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    changed_rows = Counter(deduped_df.collect()) - Counter(docs_df.collect())
    assert [(row.doc_id, row.text) for row in changed_rows] == [
        (10, f"{prose(10, 30)} {prose(9, 90)}")
    ]


def test_removes_only_passages_of_at_least_50_words_and_preserves_whitespace(spark):
    passage = [f"w{n}" for n in range(50)]
    texts = [
        " ".join(passage),
        f" a\tb\n{'  '.join(passage)} c\n",
        f"d {' '.join(passage)} e",
        " ".join(passage[1:]),
    ]
    rows = (
        find_repeated_passages(make_documents(spark, [*texts, texts[0]]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == [
        texts[0],
        " a\tb\nc\n",
        "d e",
        texts[3],
        "",
    ]
    assert (rows[1].spans, rows[1].source_ids) == ([(2, 52)], [0])


def test_reference_block_count_is_bounded_when_all_documents_share_a_passage(spark):
    texts = [
        f"{prose(n, 40)} {prose(-1, 120)} {prose(1000 + n, 40)}" for n in range(2, 402)
    ]
    docs_df = make_documents(spark, texts).select(
        F.col("doc_id").alias("id"), F.col("text").cast("binary")
    )
    block_counts = [
        row[0]
        for row in find_reference_blocks(docs_df, WindowConfig())
        .select(F.size("blocks"))
        .collect()
    ]
    assert len(block_counts) == 399 and max(block_counts) <= 10


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    rows = queries.repeated_passages(spark, corpus_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(corpus_sql(queries.REPEATED_PASSAGES_SQL))
    assert any(0 < row.n_removed < row.n_words for row in rows)
