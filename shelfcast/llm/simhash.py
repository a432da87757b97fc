"""Near-duplicate detection with SimHash (Charikar 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most 2r bits if and only if some variant is within r bits of both. Each distinct
fingerprint therefore emits all variants within half the maximum distance, equal variants are shuffled to the
same partition, and the colliding pairs are deduplicated and verified.

A Hamming ball of radius 2 has 2,081 variants, so they are shuffled in compressed form. The shuffle key is a
variant's low bits, and one row represents all variants of a fingerprint that share a key: 79 rows for 12-bit
keys. The receiving task expands them. Key length grows with the corpus, and hot keys caused by many near
duplicates are extended until they are within the limit, so every group is bounded and no variant is dropped.

Null text is treated as empty. Texts without words have fingerprint zero and are matched like any other. Texts
are never truncated. Every input row produces one output row, including duplicate rows and rows with a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.batches import (
    split_ranges_by_size,
    configure_session,
    offsets_from_lengths,
    sliced_udf,
)
from shelfcast.llm.columns import document_key, text_or_empty, unique_column_name
from shelfcast.llm.graph import connected_components, reduce_to_star_edges
from shelfcast.operators.relational import alias_columns, union_all
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sizes import task_count

FINGERPRINT_BITS = 64
SEED = 42
# Maximum number of variants per shuffle key; a task holds a few arrays of about twice this length in memory.
MAX_VARIANTS_PER_KEY = 500_000
MIN_KEY_BITS, KEY_BITS_STEP = 12, 8


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: the bitwise majority of the XXH64 hashes of the ASCII-lowercased word shingles.

    Repeated shingles count once per occurrence. A text shorter than a shingle is treated as a single shingle.
    """

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return sliced_udf(compute_simhashes, "long")(text_or_empty(text).cast("binary"))


@cache
def _flip_masks(first_bit: int, end_bit: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` bits in ``[first_bit, end_bit)``."""
    bit_combinations = (
        bits
        for n in range(radius + 1)
        for bits in combinations(range(first_bit, end_bit), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _hamming_ball_sizes(n_bits: int, radius: int) -> list[int]:
    """Return the number of variants of an ``n_bits``-bit value for each radius from 0 to ``radius``."""
    return [
        sum(comb(n_bits, n) for n in range(max_flips + 1))
        for max_flips in range(radius + 1)
    ]


def _low_bits(value: Column, n_bits: int) -> Column:
    return value if n_bits == FINGERPRINT_BITS else value.bitwiseAND((1 << n_bits) - 1)


def _remaining_radius(key_bits: int, radius: int) -> Column:
    return radius - F.bit_count(
        _low_bits(F.col("fingerprint"), key_bits).bitwiseXOR(F.col("key"))
    )


def _extend_keys(df: DataFrame, old_bits: int, new_bits: int, radius: int) -> DataFrame:
    """Explode each row into one row per distinct ``new_bits``-bit key among its variants."""
    masks = [
        _flip_masks(old_bits, new_bits, max_flips).view(np.int64)
        for max_flips in range(radius + 1)
    ]
    allowed_masks = F.get(
        F.array(*map(F.lit, masks)), _remaining_radius(old_bits, radius)
    )
    added_bits = _low_bits(F.col("fingerprint"), new_bits).bitwiseXOR(
        _low_bits(F.col("fingerprint"), old_bits)
    )
    key = F.col("key").bitwiseOR(added_bits.bitwiseXOR(F.col("mask")))
    # Repartition first: each row explodes into hundreds, so a whole input file is too much for one task.
    repartitioned = df.repartition(task_count(df), "fingerprint")
    return repartitioned.withColumn("mask", F.explode(allowed_masks)).select(
        key.alias("key"), "fingerprint"
    )


def _partition_variants_by_key(
    fingerprints: DataFrame, radius: int, max_variants: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield all variants as ``(key, fingerprint)`` rows, one DataFrame per key length, splitting hot keys."""
    n_variants = (
        fingerprints.count() * _hamming_ball_sizes(FINGERPRINT_BITS, radius)[-1]
    )
    old_bits = 0
    key_bits = min(
        max(MIN_KEY_BITS, (2 * n_variants // max_variants).bit_length()),
        FINGERPRINT_BITS,
    )
    pending = fingerprints.withColumn("key", F.lit(0).cast("long"))
    while True:
        keyed = _extend_keys(pending, old_bits, key_bits, radius)
        if key_bits == FINGERPRINT_BITS:
            # A full-length key is a single variant, so its group is bounded by the size of its Hamming ball.
            break
        row_load = F.get(
            F.lit(_hamming_ball_sizes(FINGERPRINT_BITS - key_bits, radius)),
            _remaining_radius(key_bits, radius),
        )
        key_loads = keyed.groupBy("key").agg(F.sum(row_load).alias("load"))
        hot_keys = materialize(
            key_loads.filter(F.col("load") > max_variants).select("key")
        )
        if hot_keys.isEmpty():
            break
        yield key_bits, keyed.join(hot_keys, "key", "left_anti")
        pending = materialize(keyed.join(hot_keys, "key", "left_semi"))
        old_bits = key_bits
        key_bits = min(key_bits + KEY_BITS_STEP, FINGERPRINT_BITS)
    yield key_bits, keyed


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch key-sorted input so that no key is split across batches."""
    buffered = np.empty((2, 0), np.uint64)
    for batch in batches:
        rows = np.hstack(
            (
                buffered,
                np.stack([column.to_numpy() for column in batch.columns]).view(
                    np.uint64
                ),
            )
        )
        complete, buffered = np.hsplit(rows, [np.argmax(rows[0] == rows[0, -1])])
        if complete.size:
            yield complete
    if buffered.size:
        yield buffered


def _find_colliding_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct pairs of fingerprints that share a variant and are within ``max_distance``.

    Each fingerprint is paired only with the one nearest to the variant. This keeps the number of pairs linear
    and still connects all fingerprints within the distance of each other, via this variant or a more central one.
    """
    sorted_variants = np.sort(variants)
    is_shared = pc.is_in(
        pa.array(variants),
        pa.array(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]),
    )
    collision_indices = np.flatnonzero(is_shared.to_numpy(zero_copy_only=False))
    variants = variants[collision_indices]
    fingerprints = fingerprints[collision_indices]
    order = np.lexsort(
        (fingerprints, np.bitwise_count(variants ^ fingerprints), variants)
    )
    variants = variants[order]
    fingerprints = fingerprints[order]
    pairs = pa.table(
        {
            "owner": fingerprints,
            "nearest": fingerprints[np.searchsorted(variants, variants)],
        }
    )
    left, right = (
        column.to_numpy()
        for column in pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            []
        )
    )
    is_match = (left != right) & (np.bitwise_count(left ^ right) <= max_distance)
    return left[is_match], right[is_match]


def _link_partition(
    batches: Iterator[pa.RecordBatch],
    key_bits: int,
    radius: int,
    max_distance: int,
    max_variants: int,
) -> Iterator[pa.RecordBatch]:
    masks_by_radius = [
        _flip_masks(key_bits, FINGERPRINT_BITS, max_flips)
        for max_flips in range(radius + 1)
    ]
    high_bits = ~np.uint64((1 << key_bits) - 1)
    for keys, fingerprints in _rebatch_by_key(batches):
        centres = fingerprints & high_bits | keys
        remaining_radius = radius - np.bitwise_count(centres ^ fingerprints)
        key_starts = np.concatenate(
            ([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])
        )
        variant_offsets = offsets_from_lengths(
            np.array([len(masks) for masks in masks_by_radius])[remaining_radius]
        )
        for chunk in split_ranges_by_size(
            variant_offsets[key_starts], max_variants // 4 + 1
        ):
            rows = np.arange(key_starts[chunk.start], key_starts[chunk.stop])
            groups = [
                (rows[remaining_radius[rows] == n], masks)
                for n, masks in enumerate(masks_by_radius)
            ]
            variants = np.concatenate(
                [(centres[indices, None] ^ masks).ravel() for indices, masks in groups]
            )
            source_fingerprints = np.concatenate(
                [
                    np.repeat(fingerprints[indices], len(masks))
                    for indices, masks in groups
                ]
            )
            star_edges = reduce_to_star_edges(
                *_find_colliding_pairs(variants, source_fingerprints, max_distance)
            )
            if len(star_edges[0]):
                yield pa.record_batch(
                    [nodes.view(np.int64) for nodes in star_edges],
                    names=["fingerprint", "other"],
                )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = 4,
    max_variants: int = MAX_VARIANTS_PER_KEY,
) -> DataFrame:
    """Return ``(fingerprint, root)`` for each ``fingerprint`` that is not the minimum of its connected component."""
    configure_session(fingerprints.sparkSession)
    radius = (max_distance + 1) // 2
    find_edges = partial(
        _link_partition,
        radius=radius,
        max_distance=max_distance,
        max_variants=max_variants,
    )
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    edges = union_all(
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(find_edges, key_bits=key_bits), "fingerprint long, other long"
        )
        for key_bits, keyed in _partition_variants_by_key(
            distinct_fingerprints, radius, max_variants
        )
    )
    return connected_components(edges).toDF("fingerprint", "root")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``document`` key, its fingerprint and the ``root`` fingerprint of its component."""
    columns = alias_columns(
        document=document_key(id_col, text_col),
        fingerprint=fingerprint(text_col, shingle_words),
    )
    fingerprints = materialize(docs.select(*columns))
    with_roots = fingerprints.join(
        fingerprint_components(fingerprints, max_distance), "fingerprint", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint``, ``component_id`` and ``component_size``.

    ``component_id`` is the minimum id in the connected component, and is null only if all of its ids are null.
    """
    members = materialize(
        _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    )
    aggregates = alias_columns(
        component_id=F.min("document.id"), component_size=F.count("*")
    )
    components = materialize(
        members.groupBy("root").agg(*aggregates).filter(F.col("component_size") > 1)
    )
    return members.join(components, "root", "left").select(
        F.col("document.id").alias(id_col),
        "fingerprint",
        F.coalesce("component_id", "document.id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the lowest id (nulls last), with ties broken by text hash."""
    key_col = unique_column_name(docs, "document")
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    first_member = F.min(F.struct(F.col("document.id").isNull(), "document"))
    canonical_keys = materialize(
        members.groupBy("root")
        .agg(first_member.document.alias(key_col))
        .select(key_col)
    )
    # Cast the join keys to exactly the same type so that dropDuplicates reuses the join's shuffle.
    keyed = docs.withColumn(
        key_col,
        document_key(id_col, text_col).cast(canonical_keys.schema[key_col].dataType),
    )
    return keyed.join(canonical_keys, key_col).dropDuplicates([key_col]).drop(key_col)
