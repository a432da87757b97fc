from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shelfcast.llm import queries, simhash
from shelfcast.llm.graph import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in nodes}


def find_pairs_within_distance(fingerprints: dict[int, int], distance: int):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    )


def make_clustered_fingerprints(n_clusters: int, cluster_size: int) -> list[int]:
    """Generate clusters by random walks of up to six bit flips per step, so pairs straddle the Hamming distance threshold."""
    rng, fingerprints = random.Random(cluster_size), []
    for _ in range(n_clusters):
        cluster = [rng.getrandbits(64)]
        while len(cluster) < cluster_size:
            cluster.append(
                rng.choice(cluster)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
        fingerprints += cluster
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "max_variants"),
    [(4, 500_000), (3, 500_000), (0, 500_000), (4, 3_000), (2, 1)],
)
def test_components_match_all_pairs_comparison(spark, distance, max_variants):
    fingerprints = make_clustered_fingerprints(30, 8) + make_clustered_fingerprints(
        1, 200
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = reference_connected_components(
        fingerprints,
        find_pairs_within_distance({value: value for value in fingerprints}, distance),
    )
    actual = dict(
        simhash.fingerprint_components(
            fingerprints_df, distance, max_variants
        ).collect()
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_each_variant_is_shuffled_once_with_bounded_load_per_key(spark):
    fingerprints = set(make_clustered_fingerprints(1, 300))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    variants_per_key = Counter()
    for key_bits, keyed_df in simhash._partition_variants_by_key(
        fingerprints_df, 2, 10_000
    ):
        for key, value in keyed_df.select("key", "fingerprint").collect():
            variants_per_key[key_bits, key] += simhash._hamming_ball_sizes(
                64 - key_bits, 2
            )[2 - ((key ^ value) % 2**key_bits).bit_count()]
    assert (
        variants_per_key.total() == 2081 * len(fingerprints)
        and max(variants_per_key.values()) <= 10_000
    )
    assert len({key_bits for key_bits, _ in variants_per_key}) > 1


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(0).sample(range(-500, 500), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(-499, 500), -500) | dict.fromkeys(
        [*range(1001, 3000), 9000], 1000
    )


def test_groups_every_edge_case_row_and_keeps_one_per_group(spark):
    docs_df = make_edge_case_documents(spark)
    rows = simhash.near_duplicate_groups(docs_df).collect()
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in rows) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    memberships = Counter((row.doc_id, row.component_id) for row in rows)
    assert {
        (2, 2),
        (3, 2),
        (4, 2),
        (None, 1),
        (None, None),
    } <= memberships.keys() and memberships[6, 6] == memberships[7, 7] == 2
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 5, 6, 7, 7, None, 10, 11, -(2**63)]
    )


def test_removes_near_duplicates_despite_case_whitespace_and_small_edits(spark):
    text = prose(0, 3000)
    texts = [
        prose(1, 3000),
        text,
        text.replace("k", "K").replace(" ", "  "),
        f"{text} postscript",
    ]
    assert {
        row.doc_id
        for row in simhash.drop_near_duplicates(make_documents(spark, texts)).collect()
    } == {0, 1}


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in corpus_texts.items()
    }
    roots = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    actual = sorted(
        row[:3] for row in queries.near_duplicates(spark, corpus_dir).collect()
    )
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]
