"""Repartitioning of sales for writing, including co-partitioning with a dimension too large to broadcast."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero
from shelfcast.settings import SERIES_KEY
from shelfcast.sources.sizes import rebalance, salt_count

TASK_COLUMN = "_task"
# Sorting this many sales rows takes about 150 MB.
MAX_ROWS_PER_TASK = 1_000_000
# A month only gets extra dimension replicas while it has at least this many sales rows per replicated row.
MIN_SALES_PER_REPLICATED_ROW = 20
# A key is hot if its sales in one month would exceed this fraction of a task's rows.
HOT_KEY_SHARE = 0.25
# Keys are hashed into this many groups to keep counting cheap. The largest group is an upper bound for any key.
N_KEY_GROUPS = 1024


def repartition_by_sort_range(
    df: DataFrame, column: str, *sort_columns: str
) -> DataFrame:
    """Repartition by a partition column, splitting large partitions into ranges of the sort columns.

    Each file then holds all days for some stores rather than some days for all stores, which would repeat their
    attributes in every file. Duplicate rows are split by source partition ID, which is stable across task retries.

    Unless the input is small, this counts and samples the rows so that the number of tasks scales with the load.
    """
    if salt_count(df) <= 1:
        return rebalance(df, column, salted=False)
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / MAX_ROWS_PER_TASK),
    )
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.repartitionByRange(
        n_tasks, column, *sort_columns, "_origin"
    ).drop("_origin")


def _month() -> Column:
    return or_zero(F.year("sale_date") * 12 + F.month("sale_date")).alias("_month")


def _collect_month_stats(sales: DataFrame, key: str) -> list[Row]:
    """Collect each month's row count (``n_rows``) and an upper bound on its rows per key (``n_hottest``)."""
    group_counts = sales.groupBy(
        _month(), F.pmod(F.xxhash64(key), F.lit(N_KEY_GROUPS))
    ).count()
    # Safe to collect: the result has only one row per month.
    return (
        group_counts.groupBy("_month")
        .agg(F.sum("count").alias("n_rows"), F.max("count").alias("n_hottest"))
        .collect()
    )


def _allocate_tasks(
    sizes: list[Row], n_dimension_rows: int, n_cores: int
) -> tuple[list[dict[str, int]], int]:
    """Allocate ``_copies`` * ``_buckets`` tasks to each month by size. Return the allocations and total task count."""
    rows_per_task = min(
        MAX_ROWS_PER_TASK, math.ceil(sum(stats.n_rows for stats in sizes) / n_cores)
    )
    allocations, n_tasks = [], 0
    for month, n_rows, max_key_rows in sorted(sizes):
        target_tasks = math.ceil(n_rows / rows_per_task)
        hot_key_splits = math.ceil(max_key_rows / (HOT_KEY_SHARE * rows_per_task))
        n_replicas = max(
            1,
            min(
                target_tasks,
                hot_key_splits,
                n_rows // (MIN_SALES_PER_REPLICATED_ROW * n_dimension_rows),
            ),
        )
        n_buckets = math.ceil(
            max(target_tasks / n_replicas, n_dimension_rows / MAX_ROWS_PER_TASK)
        )
        allocations.append(
            {
                "_month": month,
                "_first": n_tasks,
                "_copies": n_replicas,
                "_buckets": n_buckets,
            }
        )
        n_tasks += n_replicas * n_buckets
    return allocations, n_tasks


def copartition(
    sales: DataFrame, dimension: DataFrame, key: str
) -> tuple[DataFrame, DataFrame] | None:
    """Co-partition sales and a dimension so that joining on ``TASK_COLUMN`` and ``key`` needs no further shuffle.

    Each task holds sales from a single month. Keys are hash-bucketed across a month's tasks, so a key's attributes
    are shuffled and stored once per month. Only a month with a hot key gets multiple dimension replicas, across which
    sales are salted by series and by source partition ID, which is stable across task retries.

    Triggers Spark jobs to count the rows. Returns None if one replica per month would have more rows than the sales.
    """
    month_stats = _collect_month_stats(sales, key)
    n_dimension_rows = dimension.count()
    if (
        not 0
        < len(month_stats) * n_dimension_rows
        <= sum(stats.n_rows for stats in month_stats)
    ):
        return None
    spark = sales.sparkSession
    allocations, n_tasks = _allocate_tasks(
        month_stats, n_dimension_rows, spark.sparkContext.defaultParallelism
    )
    allocations_df = F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(allocations))
    )
    task_id = (
        F.col("_first")
        + F.col("_copy") * F.col("_buckets")
        + F.pmod(F.xxhash64(key), "_buckets")
    )

    def repartition_by_task(df: DataFrame, replica_id: Column) -> DataFrame:
        with_task_id = df.withColumn("_copy", replica_id).withColumn(
            TASK_COLUMN, task_id.cast("int")
        )
        return with_task_id.drop("_copy", *allocations_df.columns).repartitionById(
            n_tasks, TASK_COLUMN
        )

    salted_replica_id = F.pmod(F.hash(F.spark_partition_id(), *SERIES_KEY), "_copies")
    all_replica_ids = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
    return (
        repartition_by_task(
            sales.select("*", _month()).join(allocations_df, "_month"),
            salted_replica_id,
        ),
        repartition_by_task(dimension.crossJoin(allocations_df), all_replica_ids).hint(
            "shuffle_hash"
        ),
    )
