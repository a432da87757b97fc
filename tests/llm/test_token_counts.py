from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.token_counts import BoundaryRule, count_tokens, concat_fields
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
)

SECTIONED_DOCS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name:string,start:int,end:int>>"
)


def get_token_char_positions(reference_tokenizer, text: str) -> list[list[int]]:
    """Return, for each token, the positions of the source characters that its bytes cover."""
    byte_to_char = [
        0,
        *(
            position
            for position, character in enumerate(text)
            for _ in character.encode()
        ),
    ]
    token_positions = []
    for token in reference_tokenizer.encode(text):
        n_bytes = (
            1
            if reference_tokenizer.is_byte(token)
            else len(reference_tokenizer.id_to_piece(token).replace("▁", " ").encode())
        )
        token_positions.append(sorted(set(byte_to_char[:n_bytes])))
        del byte_to_char[:n_bytes]
    return token_positions


@pytest.mark.parametrize("rule", BoundaryRule)
def test_section_counts_match_character_level_reference(
    spark, tokenizer, library, rule
):
    rng, rows = random.Random(0), []
    for doc_id in range(60):
        text = f"{doc_id}𠮷 internationalization {prose(doc_id, 20)}"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 25)))
        rows.append(
            (
                doc_id,
                text,
                [
                    (f"part {n}", *span)
                    for n, span in enumerate(zip(boundaries[::2], boundaries[1::2]))
                ],
            )
        )
    result_df = count_tokens(
        spark.createDataFrame(rows, SECTIONED_DOCS_SCHEMA),
        tokenizer,
        F.col("parts"),
        rule,
    ).orderBy("doc_id")
    for row, (_, text, parts) in zip(result_df.collect(), rows, strict=True):
        boundaries = [bound for part in parts for bound in part[1:]]
        token_intervals = [
            [sum(bound <= pos for bound in boundaries) for pos in positions]
            for positions in get_token_char_positions(library, text)
        ]
        selector_by_rule = {
            "FIRST_CHARACTER": min,
            "LAST_CHARACTER": max,
            "MAJORITY": lambda intervals: Counter(intervals).most_common(1)[0][0],
        }
        counts = Counter(map(selector_by_rule[rule.name], token_intervals))
        assert [section.n_tokens for section in row.sections] == [
            counts[2 * n + 1] for n in range(len(parts))
        ]
        assert row.n_unassigned == sum(
            count for interval, count in counts.items() if interval % 2 == 0
        )
        assert row.n_crossing == sum(
            len(set(intervals)) > 1 for intervals in token_intervals
        )


def test_counts_tokens_per_field_in_concatenated_text(spark, tokenizer, library):
    df = spark.createDataFrame(
        [(1, "A title", None, "and a body")],
        "doc_id long, a string, b string, c string",
    )
    text, sections = concat_fields({"title": "a", "abstract": "b", "body": "c"})
    row = count_tokens(df, tokenizer, sections, text=text).first()
    assert {section.name: section.n_tokens for section in row.sections} == {
        "title": 2,
        "abstract": 0,
        "body": 3,
    }
    assert (row.n_tokens, row.n_unassigned) == (
        len(library.encode("A title\n\nand a body")),
        2,
    )


def test_overlapping_out_of_range_and_null_sections_are_clipped_or_ignored(
    spark, tokenizer
):
    parts = [
        ("late", 4, 99),
        None,
        ("early", -3, 7),
        ("open", None, 2),
        (None, 200, 300),
    ]
    df = spark.createDataFrame(
        [(1, "one two three", parts), (2, "one", None), (3, None, parts)],
        SECTIONED_DOCS_SCHEMA,
    )
    clipped, unsectioned, empty = (
        count_tokens(df, tokenizer, F.col("parts")).orderBy("doc_id").collect()
    )
    assert clipped.sections == [
        ("early", 0, 7, 2),
        ("late", 7, 13, 1),
        (None, 13, 13, 0),
    ]
    assert (unsectioned.n_unassigned, unsectioned.sections, empty.n_tokens) == (
        1,
        [],
        0,
    )


def test_counts_total_tokens_for_edge_case_rows(spark, tokenizer, library):
    rows = count_tokens(make_edge_case_documents(spark), tokenizer).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (row[0], len(library.encode(row[1] or ""))) for row in EDGE_CASE_ROWS
    )
    assert count_tokens(make_documents(spark, []), tokenizer).collect() == []


def test_section_token_counts_query_counts_each_token_once(
    spark, corpus_dir, corpus_texts, library
):
    rows = queries.section_token_counts(spark, corpus_dir).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: len(library.encode(text)) for doc_id, text in corpus_texts.items()
    }
    assert all(
        row.n_tokens
        == row.n_unassigned + sum(section.n_tokens for section in row.sections)
        for row in rows
    )
    assert any(row.n_crossing for row in rows)
