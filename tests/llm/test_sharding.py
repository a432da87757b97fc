from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.sharding import (
    ShardHeap,
    assign_shards,
    assign_groups_to_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
)


def assert_contiguous_positions(rows) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=6),
    st.integers(1, 40),
    st.integers(0, 200),
)
def test_heap_skip_matches_placing_groups_individually(loads, size, count):
    bulk_heap, sequential_heap = (
        ShardHeap((load, shard) for shard, load in enumerate(loads)) for _ in range(2)
    )
    bulk_heap.skip(size, count)
    for _ in range(count):
        sequential_heap.place(size)
    assert sorted(bulk_heap.entries) == sorted(sequential_heap.entries)


def test_distributed_assignment_matches_sequential_greedy_assignment(spark):
    rng = random.Random(0)
    groups = [(group, int(rng.paretovariate(1.2) * 5)) for group in range(5000)]
    loads, expected = [0] * 7, {}
    for group, size in sorted(groups, key=lambda entry: (-entry[1], entry[0])):
        expected[group] = loads.index(min(loads))
        loads[expected[group]] += size
    assert (
        dict(
            assign_groups_to_shards(
                spark.createDataFrame(groups, "group long, size long"), 7
            ).collect()
        )
        == expected
    )


def test_skewed_group_stays_contiguous_in_one_shard(spark):
    rows = [*((n, prose(n, 20)) for n in range(1, 401)), *[(0, "copy")] * 200]
    assignments = assign_shards(make_documents(spark, rows), 4).collect()
    duplicate_positions = sorted(
        (row.shard, row.slot) for row in assignments if row.doc_id == 0
    )
    assert duplicate_positions == [
        (duplicate_positions[0][0], duplicate_positions[0][1] + n) for n in range(200)
    ]
    assert_contiguous_positions(assignments)


def test_assigns_position_to_every_edge_case_row(spark):
    assignments = assign_shards(make_edge_case_documents(spark), 40).collect()
    records = ((doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS)
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in records
    )
    assert len({row.shard for row in assignments if row.doc_id in (2, 3)}) == 1
    assert_contiguous_positions(assignments)


def test_written_shards_match_assignments(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(written_df.drop("shard").collect()) == Counter(
        docs_df.drop("shard").collect()
    )
    assert Counter(written_df["doc_id", "shard"].collect()) == Counter(
        assign_shards(docs_df, 3)["doc_id", "shard"].collect()
    )


def test_colocates_rows_by_custom_column(spark):
    assignments = assign_shards(
        make_edge_case_documents(spark), 5, together="source"
    ).collect()
    assert Counter(row.shard for row in assignments) == {0: 10, 1: 2, 2: 2}


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(make_documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), 0)


def test_query_balances_bytes_and_colocates_duplicates(spark, corpus_dir, corpus_texts):
    rows = queries.balanced_shards(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts)
    assert len({(corpus_texts[row.doc_id], row.shard) for row in rows}) == len(
        set(corpus_texts.values())
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_contiguous_positions(rows)
    loads = Counter()
    groups_by_shard = defaultdict(set)
    for row in rows:
        loads[row.shard] += row.size
        groups_by_shard[row.shard].add(row.text_crc32)
    multi_group_loads = [
        load for shard, load in loads.items() if len(groups_by_shard[shard]) > 1
    ]
    assert sorted(loads) == list(range(40)) and max(multi_group_loads) < 1.01 * min(
        loads.values()
    )
