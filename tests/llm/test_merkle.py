from __future__ import annotations

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.merkle import (
    HASH_BYTES,
    build_tree,
    diff_snapshots,
    compare_trees,
    merkle_tree,
    build_snapshot,
    compute_tree_diff,
)
from tests.llm.corpus import make_documents, make_edge_case_documents, prose

TEXT_STRATEGY = st.lists(
    st.sampled_from(["", "a", "b", "cc", "d d", "é😀", "f"]), max_size=25
).map("\n".join)


@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_roots_match_and_similarity_is_one_iff_texts_are_equal(old, new):
    similarity, edits = compute_tree_diff(build_tree(old), build_tree(new))
    assert 0 <= similarity <= 1
    assert (
        (old == new)
        == (build_tree(old).root == build_tree(new).root)
        == (similarity == 1)
        == (not edits)
    )


@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_applying_edits_reconstructs_new_text(old, new):
    patched = old
    for start, end, new_start, new_end in reversed(
        compute_tree_diff(build_tree(old), build_tree(new))[1]
    ):
        patched = patched[:start] + new[new_start:new_end] + patched[end:]
    assert patched == new


def test_insertion_changes_at_most_one_section_hash():
    lines = prose(0, 8000).split("\n")
    old_tree = build_tree("\n".join(lines))
    new_tree = build_tree("\n".join([*lines[:9], "inserted", *lines[9:]]))
    old_hashes, new_hashes = (
        {t.sections[n:][:HASH_BYTES] for n in range(0, len(t.sections), HASH_BYTES)}
        for t in (old_tree, new_tree)
    )
    assert len(old_hashes) > 30 and len(old_hashes - new_hashes) <= 1
    start = len("\n".join(lines[:9])) + 1
    assert compute_tree_diff(old_tree, new_tree)[1] == [
        (start, start, start, start + len("inserted\n"))
    ]


def test_diff_of_scattered_edits_in_long_text_is_fast_and_precise():
    old_lines = [f"row {n}" for n in range(20_000)]
    new_lines = [line if n % 2 else line.upper() for n, line in enumerate(old_lines)]
    old_text = "\n\n".join(old_lines)
    start_time = time.process_time()
    edits = compute_tree_diff(build_tree(old_text), build_tree("\n\n".join(new_lines)))[
        1
    ]
    assert time.process_time() - start_time < 5
    assert sum(end - start for start, end, _, _ in edits) < 1.05 * sum(
        len(line) + 1 for line in old_lines[::2]
    )


@pytest.mark.parametrize("line", ["same", "again", "once more"])
def test_highly_repeated_paragraph_is_not_reported_as_edit(line):
    old_tree, new_tree = (
        build_tree("\n".join([first, *[line] * 300, last]))
        for first, last in ("ab", "cd")
    )
    similarity, edits = compute_tree_diff(old_tree, new_tree)
    assert similarity > 0.99 and len(edits) == 2


def test_compares_stored_edge_case_trees_without_source_text(spark, tmp_path):
    revised_text = F.concat_ws("\n", F.lit("preface"), F.coalesce("text", F.lit("")))
    trees_df = make_edge_case_documents(spark).select(
        "text", merkle_tree("text").alias("old"), merkle_tree(revised_text).alias("new")
    )
    trees_df.write.parquet(str(tmp_path / "trees"))
    stored_df = spark.read.parquet(str(tmp_path / "trees"))
    null_diff_col = compare_trees(F.col("old"), F.when(F.lit(False), F.col("new")))
    rows = stored_df.select(
        "text", "old.root", compare_trees(F.col("old"), F.col("new")), null_diff_col
    ).collect()
    assert len(rows) == trees_df.count()
    for text, root, diff, null_diff in rows:
        size = len(text or "") + 1
        assert root == build_tree(text or "").root and null_diff is None
        assert diff == (1 - 8 / (2 * size + 8), [(0, 0, 0, 8)])


def test_empty_input_returns_no_rows(spark):
    assert (
        make_documents(spark, [])
        .select(compare_trees(merkle_tree("text"), merkle_tree("lang")))
        .collect()
        == []
    )


def test_snapshot_diff_reports_edited_added_and_removed_documents(spark):
    unchanged = [(1, "same"), (2, "twin"), (None, "stays")]
    old_rows = [
        *unchanged,
        (2, "a\nb"),
        (2, "a\nb"),
        (3, "gone"),
        (5, None),
        (6, "x"),
        (6, "y"),
        (None, "p"),
    ]
    new_rows = [
        *unchanged,
        *unchanged,
        (2, "a\nc"),
        (4, "fresh"),
        (5, ""),
        (6, "z"),
        (None, "q"),
    ]
    text_by_root = {None: None} | {
        build_tree(text).root: text for _, text in old_rows + new_rows if text
    }
    changes = diff_snapshots(
        *(build_snapshot(make_documents(spark, rows)) for rows in (old_rows, new_rows))
    ).collect()
    actual = [
        (row.doc_id, row.change, text_by_root[row.old_root], text_by_root[row.new_root])
        for row in changes
    ]
    removed = [
        (doc_id, "removed", text, None)
        for doc_id, text in [(3, "gone"), (6, "x"), (6, "y"), (None, "p")]
    ]
    added = [
        (doc_id, "added", None, text)
        for doc_id, text in [(4, "fresh"), (6, "z"), (None, "q")]
    ]
    assert sorted(actual, key=repr) == sorted(
        [(2, "edited", "a\nb", "a\nc"), *removed, *added], key=repr
    )
    assert [(row.likeness, row.edits) for row in changes if row.edits is not None] == [
        (0.5, [(2, 3, 2, 3)])
    ]


def test_edge_case_rows_are_unchanged_against_self_and_added_against_empty_snapshot(
    spark,
):
    edge_case_df = build_snapshot(make_edge_case_documents(spark))
    empty_df = build_snapshot(make_documents(spark, []))
    assert diff_snapshots(edge_case_df, edge_case_df).collect() == []
    n_distinct = edge_case_df.select("doc_id", "tree.root").distinct().count()
    assert [row.change for row in diff_snapshots(empty_df, edge_case_df).collect()] == [
        "added"
    ] * n_distinct
