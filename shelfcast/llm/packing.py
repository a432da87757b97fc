"""Pack documents into training sequences of several permitted lengths using best-fit decreasing bin packing.

As in Ding et al. (2024), a document is split only if it exceeds the maximum sequence length. Chunks are placed
in decreasing size order, each into the open sequence, of any length, that it fits most tightly. If none has
room, a new sequence is opened at the length with the lowest cost per token that could still fill it. Finally,
each sequence is downsized to the shortest length that fits its contents.

Chunks are hash-partitioned into pools of bounded size, which are packed in parallel. A pool holds thousands of
chunks, and wastes at most a few short sequences compared with packing globally.

Every document ends with the end token, so a null or empty text is that single token. Nothing is truncated.
Duplicate rows are each packed and are spread across pools. Null ids stay null. Ties go to the smaller id.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    configure_session,
    offsets_from_lengths,
    slice_text_batches,
)
from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.tokenizer import Tokenizer
from shelfcast.sources.sizes import task_count

POOL_BYTES = 8 * 1024 * 1024
# Per-row overhead added when sizing pools, so that many tiny documents cannot overload one pool.
_ROW_BYTES = 64
_CHUNK_SCHEMA = "pool int, doc_id long, token_start long, n_tokens int, tokens binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, n_padding int,"
    " doc_ids array<long>, token_starts array<long>, token_counts array<int>, input_ids array<int>"
)


@dataclass(frozen=True)
class SequenceLengths:
    """Permitted sequence lengths and a training cost model, in units of the compute for one token."""

    permitted: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 64.0
    # Sequence length at which the quadratic attention cost equals the rest of the compute.
    attention_parity: float = 65_536.0

    def __post_init__(self) -> None:
        if min(self.permitted, default=0) < 1:
            raise ValueError(
                "at least one sequence length is needed, and all must be positive"
            )

    def cost(self, length: int) -> float:
        return self.overhead + length + length**2 / self.attention_parity

    def to_open(self, chunk_size: int, remaining_tokens: int) -> int:
        """Choose the length of a new sequence, given the chunk it must fit and the number of tokens left to pack."""
        candidates = (length for length in self.permitted if length >= chunk_size)
        return min(
            candidates,
            key=lambda length: (
                self.cost(length) / min(length, remaining_tokens),
                length,
            ),
        )

    def downsized(self, n_tokens: int) -> int:
        return min(length for length in self.permitted if length >= n_tokens)


class Bin(NamedTuple):
    capacity: int
    pieces: list[int]


def pack_best_fit(sizes: Sequence[int], lengths: SequenceLengths) -> list[Bin]:
    """Pack chunks into bins by best fit, in input order. ``sizes`` should be sorted in descending order."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for chunk, size in enumerate(sizes):
        best_fit = bisect_left(bins_by_free_space, (size, 0))
        if best_fit < len(bins_by_free_space):
            free_space, bin_index = bins_by_free_space.pop(best_fit)
        else:
            free_space = lengths.to_open(size, remaining_tokens)
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(chunk)
        remaining_tokens -= size
        if free_space > size:
            insort(bins_by_free_space, (free_space - size, bin_index))
    return [
        Bin(lengths.downsized(sum(sizes[chunk] for chunk in chunks)), chunks)
        for chunks in bins
    ]


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    id_type: np.dtype,
    longest: int,
    n_pools: int,
) -> Iterator[pa.RecordBatch]:
    digest_counts: Counter[int] = Counter()

    def assign_first_pool(digest: int) -> int:
        digest_counts[digest] += 1
        return (digest + digest_counts[digest]) % n_pools

    for batch in slice_text_batches(batches):
        ids, offsets = tokenizer.codec.encode(batch["text"], add_end=True)
        n_chunks = -(-np.diff(offsets) // longest)
        rows = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_indices = np.arange(len(rows)) - offsets_from_lengths(n_chunks)[rows]
        bounds = np.append(offsets[rows] + chunk_indices * longest, len(ids))
        pools = (
            np.array(
                [assign_first_pool(digest) for digest in batch["digest"].to_pylist()]
            )[rows]
            + chunk_indices
        )
        yield pa.record_batch(
            {
                "pool": (pools % n_pools).astype(np.int32),
                "doc_id": batch["doc_id"].take(rows),
                "token_start": chunk_indices * longest,
                "n_tokens": np.diff(bounds).astype(np.int32),
                "tokens": binary_array(
                    ids.astype(id_type).view(np.uint8), bounds * id_type.itemsize
                ).cast(pa.binary()),
            }
        )


def _pack_pool(pool: pa.Table, id_type: np.dtype, lengths: SequenceLengths) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in ("doc_id", "token_start", "tokens")),
    ]
    pool = pool.sort_by(sort_keys)
    bins = pack_best_fit(pool["n_tokens"].to_pylist(), lengths)
    packed_chunks = (
        pool.take([chunk for bin_ in bins for chunk in bin_.pieces])
        .combine_chunks()
        .to_batches()[0]
    )
    chunk_offsets = offsets_from_lengths([len(bin_.pieces) for bin_ in bins]).astype(
        np.int32
    )
    data, byte_offsets = get_bytes_and_offsets(packed_chunks["tokens"])
    token_offsets = (byte_offsets[chunk_offsets] // id_type.itemsize).astype(np.int32)
    capacities = np.array([bin_.capacity for bin_ in bins], np.int32)
    return pa.table(
        {
            "sequence_id": (packed_chunks["pool"][0].as_py() << 32)
            + np.arange(len(bins)),
            "capacity": capacities,
            "n_tokens": np.diff(token_offsets),
            "n_padding": capacities - np.diff(token_offsets),
            "doc_ids": pa.ListArray.from_arrays(chunk_offsets, packed_chunks["doc_id"]),
            "token_starts": pa.ListArray.from_arrays(
                chunk_offsets, packed_chunks["token_start"]
            ),
            "token_counts": pa.ListArray.from_arrays(
                chunk_offsets, packed_chunks["n_tokens"]
            ),
            "input_ids": pa.ListArray.from_arrays(
                token_offsets, data.view(id_type).astype(np.int32)
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    lengths: SequenceLengths = SequenceLengths(),
    pool_bytes: int = POOL_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per training sequence, with its ``capacity`` and unpadded ``input_ids``.

    ``doc_ids``, ``token_starts`` and ``token_counts`` describe its chunks in order: the source document, the
    chunk's token offset in that document, and its length. ``sequence_id`` is unique but not consecutive.
    """
    configure_session(docs.sparkSession)
    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    # Use the narrowest dtype that fits the token ids to reduce shuffle size.
    id_type = np.min_scalar_type(len(tokenizer.codec.model.surfaces) - 1)
    n_pools = total_bytes // pool_bytes + 1
    chunk_fn = partial(
        _tokenize_and_chunk,
        tokenizer=tokenizer,
        id_type=id_type,
        longest=max(lengths.permitted),
        n_pools=n_pools,
    )
    chunks_df = texts_df.withColumn("digest", F.xxhash64("doc_id", "text")).mapInArrow(
        chunk_fn, _CHUNK_SCHEMA
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, id_type, lengths)

    # Pools are equal in size, so round-robin assignment balances the tasks, whereas hash partitioning would cause skew.
    partitioned_df = chunks_df.repartitionById(min(n_pools, task_count(docs)), "pool")
    return partitioned_df.groupBy("pool").applyInArrow(pack_pool, _SEQUENCE_SCHEMA)
