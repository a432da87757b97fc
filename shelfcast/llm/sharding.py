"""Size-balanced sharding using longest-processing-time scheduling (Graham 1969).

Groups of co-located rows are sorted by descending size, and each is assigned to the least-loaded shard using a
min-heap. The algorithm is sequential, but the heap state after any number of groups depends only on the
histogram of their sizes. The sorted groups are therefore split into ranges, the heap is fast-forwarded over the
histogram to the start of each range, and tasks assign their ranges in parallel. The result is identical to a
sequential run, regardless of partitioning.

Only the histogram is streamed to the driver. For a total of B bytes it has fewer than sqrt(2B) distinct
sizes, regardless of the number of documents.

Null text is treated as empty. Every row gets a unique slot, including duplicate rows and rows with a null id.
Ties are broken by key for groups of equal size, and by lowest shard number for equally loaded shards. Groups
are never split, so a group that exceeds the average shard size produces an oversized shard.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import configure_session
from shelfcast.llm.columns import text_or_empty, unique_column_name
from shelfcast.operators.relational import alias_columns
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sizes import task_count

# Per-record storage overhead in addition to the text: id, length and checksum.
RECORD_BYTES = 16
# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


class ShardHeap:
    """Min-heap of shards, ordered by load."""

    def __init__(self, entries: Iterable[tuple[int, int]]):
        self.entries = sorted(entries)

    def place(self, size: int) -> int:
        """Add one group to the least-loaded shard, and return that shard."""
        load, shard = self.entries[0]
        heapq.heapreplace(self.entries, (load + size, shard))
        return shard

    def skip(self, size: int, count: int) -> None:
        """Fast-forward the heap over ``count`` groups of equal size, in time nearly independent of ``count``."""
        if count > 4 * len(self.entries):
            # Water-filling: binary search for the highest whole level that the groups can raise the shards to.
            levels = [load // size for load, _ in self.entries]
            candidates = range(min(levels), min(levels) + count + 1)
            fill_level = candidates[
                bisect_right(
                    candidates,
                    count,
                    key=lambda target: sum(max(target - level, 0) for level in levels),
                )
                - 1
            ]
            added_counts = [max(fill_level - level, 0) for level in levels]
            self.entries = sorted(
                (load + n * size, shard)
                for (load, shard), n in zip(self.entries, added_counts)
            )
            count -= sum(added_counts)
        for _ in range(count):
            self.place(size)


def _heaps_at_range_starts(
    histogram: Iterable[tuple[int, int]], n_shards: int, groups_per_range: int
) -> list[list]:
    heap = ShardHeap((0, shard) for shard in range(n_shards))
    n_assigned = 0
    snapshots = []
    for size, count in histogram:
        while count:
            if n_assigned % groups_per_range == 0:
                snapshots.append(list(heap.entries))
            step = min(count, groups_per_range - n_assigned % groups_per_range)
            heap.skip(size, step)
            n_assigned = n_assigned + step
            count = count - step
    return snapshots


def _add_global_rank(df: DataFrame, sort_cols: Sequence[Column | str]) -> DataFrame:
    """Add a contiguous, zero-based ``rank``. Partitions are numbered in parallel; only their counts are collected."""
    sorted_df = df.repartitionByRange(task_count(df), *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    # Range boundaries are sampled and can change on recomputation, so materialize the ids before using them.
    numbered = materialize(
        sorted_df.withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", _ROW_BITS).cast("int")
    row_index = F.col("rank").bitwiseAND((1 << _ROW_BITS) - 1)
    counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
    )
    return numbered.withColumn(
        "rank", F.get(F.lit(list(offsets)), partition_id) + row_index
    )


def assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return ``(group, shard)`` assignments, given one row per ``group`` with a positive ``size``."""
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    configure_session(groups.sparkSession)
    groups = materialize(groups.select("group", "size"))
    n_ranges = task_count(groups)
    groups_per_range = groups.count() // n_ranges + 1
    histogram = materialize(groups.groupBy("size").count())
    sorted_histogram = histogram.repartitionByRange(
        task_count(histogram), F.desc("size")
    ).sortWithinPartitions(F.desc("size"))
    snapshots = _heaps_at_range_starts(
        sorted_histogram.toLocalIterator(prefetchPartitions=True),
        n_shards,
        groups_per_range,
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = []
            for rank, size in zip(batch["rank"].to_pylist(), batch["size"].to_pylist()):
                if rank % groups_per_range == 0:
                    heap = ShardHeap(snapshots[rank // groups_per_range])
                shards.append(heap.place(size))
            yield pa.record_batch(
                {"group": batch["group"], "shard": pa.array(shards, pa.int32())}
            )

    ranked = _add_global_rank(groups, [F.desc("size"), "group"])
    partitioned = ranked.repartitionById(
        n_ranges, F.floor(F.col("rank") / groups_per_range).cast("int")
    )
    schema = groups.select("group", F.lit(0).alias("shard")).schema
    return materialize(
        partitioned.sortWithinPartitions("rank").mapInArrow(assign_partition, schema)
    )


def _group_key(together: Column | str) -> Column:
    return F.unhex(F.sha2(text_or_empty(together), 256))


def _record_size(text_col: str) -> Column:
    return F.octet_length(text_or_empty(text_col)).cast("long") + RECORD_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    together: Column | str = "text",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, record ``size``, ``text_crc32``, ``shard`` and ``slot`` in the shard.

    Rows with the same value of the string column ``together`` get adjacent slots in the same shard. Slots are
    contiguous from 0 and are numbered in parallel, even within one very large group. The text is never shuffled.
    """
    metadata_cols = alias_columns(
        group=_group_key(together),
        size=_record_size(text_col),
        text_crc32=F.crc32(text_or_empty(text_col)),
    )
    records = materialize(docs.select(F.col(id_col).alias("id"), *metadata_cols))
    shards = assign_groups_to_shards(
        records.groupBy("group").agg(F.sum("size").alias("size")), n_shards
    )
    # The file row index is the only tiebreaker for duplicate rows, and lets range partitioning split them.
    assigned = materialize(records.join(shards, "group")).withColumn(
        "copy", F.col("_metadata.row_index")
    )
    ranked = _add_global_rank(assigned, ["shard", "group", "id", "text_crc32", "copy"])
    shard_offsets = dict(ranked.groupBy("shard").agg(F.min("rank")).collect())
    slot = F.col("rank") - F.get(
        F.lit([shard_offsets.get(shard, 0) for shard in range(n_shards)]), "shard"
    )
    return ranked.select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    together: Column | str = "text",
    text_col: str = "text",
) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard`` as in ``assign_shards``.

    Large shards are written by multiple tasks. An existing ``shard`` column is replaced.
    """
    group_col = unique_column_name(docs, "group")
    sizes = docs.groupBy(_group_key(together).alias("group")).agg(
        F.sum(_record_size(text_col)).alias("size")
    )
    shards = assign_groups_to_shards(sizes, n_shards).toDF(group_col, "shard")
    assigned = (
        docs.withColumn(group_col, _group_key(together))
        .drop("shard")
        .join(shards, group_col)
        .drop(group_col)
    )
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
