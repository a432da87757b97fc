"""Index the corpus into reference blocks and find the blocks that each document must be parsed against.

A window's anchor is the minimum hash of its word n-grams, as in winnowing (Schleimer, Wilkerson and
Aiken 2003), so identical windows have the same anchor. Consecutive windows with the same anchor form a segment,
and only one row per segment is shuffled: about one per twenty words. A block that shares no anchor with a
document cannot produce a factor as long as a window, so it can be pruned without changing the result.

Two optimizations bound the number of blocks per document without losing matches. Identical segments are
deduplicated, so only the first occurrence is indexed. Hot anchors, which many distinct segments share, are
indexed by window instead, with each window mapped to the first block that contains it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import configure_session, slice_text_batches
from shelfcast.llm.words import RollingHasher, Words
from shelfcast.operators.relational import alias_columns, union_all
from shelfcast.sources.scratch import materialize, staged

_SEGMENT_SCHEMA = "anchor long, content long, id long, start int, end int"
_BLOCK_SCHEMA = "id long, block int, text binary, windows array<long>"

# Writes a DataFrame to scratch storage and reads it back. The files only last while the index is being built.
Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class WindowConfig:
    """Matching settings. ``window`` is the minimum duplicate length in words; other fields only affect performance."""

    window: int = 50
    block_words: int = 256
    # Hot anchor threshold: an anchor with more distinct segments than this is indexed by window.
    crowd: int = 4
    requests_per_salt: int = 2_000

    @property
    def seed(self) -> int:
        """The anchor length in words, which is also the minimum factor length."""
        return max(1, self.window * 3 // 10)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], shape: WindowConfig
) -> Iterator[pa.RecordBatch]:
    width = shape.window - shape.seed + 1
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        hasher = RollingHasher(words.hashes)
        anchors = _sliding_minimum(hasher.windows(shape.seed), width)
        window_starts = np.flatnonzero(
            words.owners[: len(anchors)] == words.owners[shape.window - 1 :]
        )
        if not len(window_starts):
            continue
        anchors = anchors[window_starts]
        doc_indices = words.owners[window_starts]
        positions = np.arange(len(window_starts))
        is_run_start = np.concatenate(
            (
                [True],
                (anchors[1:] != anchors[:-1]) | (doc_indices[1:] != doc_indices[:-1]),
            )
        )
        # Repetitive text can keep the same anchor indefinitely, so split long runs.
        first_windows = np.flatnonzero(
            (positions - np.maximum.accumulate(positions * is_run_start)) % width == 0
        )
        starts = window_starts[first_windows]
        ends = (
            window_starts[np.append(first_windows[1:], len(window_starts)) - 1]
            + shape.window
        )
        doc_offsets = words.offsets[doc_indices[first_windows]]
        yield pa.record_batch(
            {
                "anchor": anchors[first_windows],
                "content": hasher.between(starts, ends),
                "id": batch["id"].take(doc_indices[first_windows]),
                "start": (starts - doc_offsets).astype(np.int32),
                "end": (ends - doc_offsets).astype(np.int32),
            }
        )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], shape: WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Group a document's indexed segments into blocks by bucketing their start offsets by ``block_words``."""
    schema = pa.schema(
        {
            "id": pa.int64(),
            "block": pa.int32(),
            "text": pa.binary(),
            "windows": pa.list_(pa.int64()),
        }
    )
    for batch in slice_text_batches(batches):
        words, blocks = Words(batch["text"]), []
        window_hashes = RollingHasher(words.hashes).windows(shape.window)
        for row, (doc_id, doc_segments) in enumerate(
            zip(batch["id"].to_pylist(), batch["segments"].to_pylist())
        ):
            starts, ends, hashes = (
                values[words.of(row)]
                for values in (words.starts, words.ends, window_hashes)
            )
            # With duplicate ids, some segments can extend past the end of the shorter text.
            valid_segments = (
                segment for segment in doc_segments if segment["end"] <= len(starts)
            )
            for block, group in groupby(
                valid_segments, lambda segment: segment["start"] // shape.block_words
            ):
                segments = list(group)
                text = words.data[
                    starts[segments[0]["start"]] : ends[
                        max(s["end"] for s in segments) - 1
                    ]
                ]
                hot_hashes = [
                    hashes[s["start"] : s["end"] - shape.window + 1]
                    for s in segments
                    if s["crowded"]
                ]
                windows = np.concatenate(hot_hashes) if hot_hashes else None
                blocks.append(
                    {
                        "id": doc_id,
                        "block": block,
                        "text": text.tobytes(),
                        "windows": windows,
                    }
                )
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _block_key() -> Column:
    """Return the key of a row's block. Keys sort by document id, so the minimum is in the earliest document."""
    return F.struct(F.col("id").alias("source_id"), "block")


def _find_shared_segments(
    texts: DataFrame, shape: WindowConfig, stage: Materializer
) -> DataFrame:
    """Return segments whose anchor occurs in multiple documents, with the highest such id as ``last_id``."""
    with staged(
        texts.mapInArrow(partial(_split_into_segments, shape=shape), _SEGMENT_SCHEMA)
    ) as segments:
        anchors = segments.groupBy("anchor").agg(
            *alias_columns(first_id=F.min("id"), last_id=F.max("id"))
        )
        shared_anchors = stage(
            anchors.filter(F.col("first_id") < F.col("last_id")).drop("first_id")
        )
        return stage(segments.join(shared_anchors, "anchor"))


def _index(segments: DataFrame, shape: WindowConfig, stage: Materializer) -> DataFrame:
    """Return the first occurrence of each segment, with its ``block`` and a ``crowded`` flag for hot anchors."""
    deduplicated = segments.groupBy("anchor", "last_id", "content").agg(
        F.min(F.struct("id", "start", "end")).alias("first")
    )
    entries = stage(deduplicated.select("*", "first.*").drop("first"))
    anchor_flags = stage(
        entries.groupBy("anchor").agg((F.count("*") > shape.crowd).alias("crowded"))
    )
    return stage(
        entries.join(anchor_flags, "anchor").withColumn(
            "block", (F.col("start") / shape.block_words).cast("int")
        )
    )


def _build_blocks(texts: DataFrame, index: DataFrame, shape: WindowConfig) -> DataFrame:
    """Return the text and hot-anchor window hashes of each block that a later document may need."""
    candidates = index.filter(F.col("crowded") | (F.col("id") < F.col("last_id")))
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("start", "end", "crowded"))
    ).alias("segments")
    with staged(candidates.groupBy("id").agg(sorted_segments)) as doc_segments:
        return materialize(
            texts.join(doc_segments, "id")
            .mapInArrow(partial(_split_into_blocks, shape=shape), _BLOCK_SCHEMA)
            .distinct()
        )


def _build_block_requests(
    segments: DataFrame, index: DataFrame, blocks: DataFrame, stage: Materializer
) -> DataFrame:
    """Match each document to earlier blocks that share a segment, a non-hot anchor or a hot-anchor window."""
    by_segment = segments.join(
        index.select("anchor", "content", _block_key().alias("holder")),
        ["anchor", "content"],
    )
    anchor_blocks = (
        index.filter(~F.col("crowded"))
        .groupBy("anchor")
        .agg(F.collect_set(_block_key()).alias("holders"))
    )
    by_anchor = anchor_blocks.select(
        F.explode("holders.source_id").alias("id"), F.explode("holders").alias("holder")
    )
    windows = blocks.select("id", "block", F.explode("windows").alias("window"))
    first_blocks = windows.groupBy("window").agg(
        *alias_columns(holder=F.min(_block_key()), last_id=F.max("id"))
    )
    by_window = windows.join(
        stage(first_blocks.filter(F.col("holder.source_id") < F.col("last_id"))),
        "window",
    )
    requests = union_all(
        matches.select("id", "holder.*")
        for matches in (by_segment, by_anchor, by_window)
    )
    return materialize(requests.filter(F.col("source_id") < F.col("id")).distinct())


def _join_block_text(
    requests: DataFrame, blocks: DataFrame, shape: WindowConfig
) -> DataFrame:
    """Join each request to its block's text.

    Request rows are tiny compared with the joined rows, so Spark would not detect the skew. Hot blocks are salted.
    """
    join_keys = ["source_id", "block"]
    n_salts = F.coalesce("n_salts", F.lit(1))
    salt_counts = requests.groupBy(join_keys).agg(
        F.ceil(F.count("*") / shape.requests_per_salt).alias("n_salts")
    )
    hot_blocks = materialize(salt_counts.filter(F.col("n_salts") > 1))
    salted_requests = requests.join(hot_blocks, join_keys, "left").select(
        "id", *join_keys, F.pmod(F.xxhash64("id"), n_salts).alias("salt")
    )
    source_blocks = blocks.withColumnRenamed("id", "source_id").join(
        hot_blocks, join_keys, "left"
    )
    return salted_requests.join(
        source_blocks.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
        [*join_keys, "salt"],
    )


def find_reference_blocks(texts: DataFrame, shape: WindowConfig) -> DataFrame:
    """Map ``(id, text)`` to ``(id, blocks)``, where each block has text from a lower id and its ``source_id``.

    A document's blocks contain every window that it shares with any document with a lower id. Per-anchor and
    per-window aggregates are materialized to disk before they are joined, so that Spark can split skewed keys.
    """
    configure_session(texts.sparkSession)
    texts = texts.filter(F.col("id").isNotNull())
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        segments = _find_shared_segments(texts, shape, stage)
        index = _index(segments, shape, stage)
        blocks = _build_blocks(texts, index, shape)
        requests = _build_block_requests(segments, index, blocks, stage)
    sorted_blocks = F.sort_array(F.collect_list(F.struct("source_id", "block", "text")))
    return (
        _join_block_text(requests, blocks, shape)
        .groupBy("id")
        .agg(sorted_blocks.alias("blocks"))
    )
