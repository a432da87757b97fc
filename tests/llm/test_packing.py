from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.packing import Bin, SequenceLengths, pack_best_fit, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
)

# A full sequence of length 16 has the lowest cost per token.
SMALL_SEQUENCE_LENGTHS = SequenceLengths(
    (4, 8, 16, 32), overhead=4, attention_parity=64
)


def count_packed_chunks(sequences) -> Counter:
    return Counter(
        (doc_id, start, tuple(row.input_ids[end - n_tokens : end]))
        for row in sequences
        for doc_id, start, n_tokens, end in zip(
            row.doc_ids,
            row.token_starts,
            row.token_counts,
            accumulate(row.token_counts),
        )
    )


def count_expected_chunks(rows, library, longest: int) -> Counter:
    encoded = (
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text, *_ in rows
    )
    return Counter(
        (doc_id, start, tuple(ids[start : start + longest]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), longest)
    )


def test_chunks_go_to_best_fitting_bin_of_any_capacity():
    assert pack_best_fit([20, 13, 9, 3, 3], SMALL_SEQUENCE_LENGTHS) == [
        Bin(32, [0, 2, 3]),
        Bin(16, [1, 4]),
    ]


def test_bins_open_at_lowest_cost_length_and_shrink_to_fit():
    assert [
        SMALL_SEQUENCE_LENGTHS.to_open(*case)
        for case in ((3, 1000), (17, 1000), (3, 3))
    ] == [16, 32, 4]
    assert pack_best_fit([9, 8, 8], SequenceLengths((9, 16), overhead=50)) == [
        Bin(9, [0]),
        Bin(16, [1, 2]),
    ]
    with pytest.raises(ValueError):
        SequenceLengths(())


@given(st.lists(st.integers(1, 32)).map(lambda sizes: sorted(sizes, reverse=True)))
def test_best_fit_packing_matches_brute_force(sizes):
    free_space, expected_chunks = [], []
    for chunk_index, size in enumerate(sizes):
        if all(free < size for free in free_space):
            free_space.append(
                SMALL_SEQUENCE_LENGTHS.to_open(size, sum(sizes[chunk_index:]))
            )
            expected_chunks.append([])
        _, best_bin = min(
            (free, n) for n, free in enumerate(free_space) if free >= size
        )
        free_space[best_bin] -= size
        expected_chunks[best_bin].append(chunk_index)
    bins = pack_best_fit(sizes, SMALL_SEQUENCE_LENGTHS)
    assert [packed_bin.pieces for packed_bin in bins] == expected_chunks
    assert all(
        capacity // 2 < sum(sizes[n] for n in chunks) <= capacity or capacity == 4
        for capacity, chunks in bins
    )


def test_packs_all_edge_case_rows_and_splits_only_long_documents(
    spark, tokenizer, library
):
    sequences = pack_documents(
        make_edge_case_documents(spark), tokenizer, pool_bytes=100_000
    ).collect()
    assert count_packed_chunks(sequences) == count_expected_chunks(
        EDGE_CASE_ROWS, library, 8192
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert pack_documents(make_documents(spark, []), tokenizer).collect() == []


def test_duplicate_rows_are_distributed_evenly_across_pools(spark, tokenizer):
    sequences = pack_documents(
        make_documents(spark, [(1, prose(1, 50))] * 600), tokenizer, pool_bytes=30_000
    ).collect()
    chunks_per_pool = Counter(
        row.sequence_id >> 32 for row in sequences for _ in row.doc_ids
    )
    assert (
        chunks_per_pool.total() == 600
        and len(chunks_per_pool) > 5
        and max(chunks_per_pool.values()) < 1.2 * min(chunks_per_pool.values())
    )


def test_result_is_independent_of_input_partitioning(spark, tokenizer):
    docs_df = make_documents(spark, [prose(n, 10 + n % 7) for n in range(300)])
    single_partition, multi_partition = (
        sorted(
            pack_documents(docs_df.repartition(n), tokenizer, pool_bytes=9000).collect()
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition


def test_query_packs_all_tokens_with_low_padding(
    spark, corpus_dir, corpus_texts, library
):
    rows = queries.training_sequences(spark, corpus_dir).collect()
    assert count_packed_chunks(rows) == count_expected_chunks(
        corpus_texts.items(), library, 8192
    )
    assert all(
        len(row.input_ids)
        == row.n_tokens
        == row.capacity - row.n_padding
        <= row.capacity
        for row in rows
    )
    assert len({row.capacity for row in rows}) > 2
    assert sum(row.n_padding for row in rows) < 0.01 * sum(row.capacity for row in rows)
