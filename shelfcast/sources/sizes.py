"""Partitioning and broadcast decisions based on Spark's size estimates, which need no job to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.settings import SERIES_KEY

# Less input than this does not justify a separate task, unless a core would otherwise be idle.
MIN_BYTES_PER_TASK = 2 * 1024 * 1024
# Each salt value can add a file to every partition, so small inputs use few salts.
MIN_BYTES_PER_SALT = 8 * 1024 * 1024
MAX_SALTS = 64


def source_bytes(df: DataFrame) -> int:
    """Return the estimated total size in bytes of the DataFrame's files and other sources.

    PySpark has no API for the statistics that ``explain("cost")`` prints, so they are read from the logical plan.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return source_bytes(df) <= threshold


def task_count(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, reduced for a small input."""
    spark = df.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    max_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        max_partitions,
        max(
            spark.sparkContext.defaultParallelism,
            source_bytes(df) // MIN_BYTES_PER_TASK,
        ),
    )


def repartition_by_date_range(df: DataFrame) -> DataFrame:
    """Range-partition a DataFrame by sale date and series key.

    All rows for a series and day land in one task, and each task covers few table partitions. A single shuffle
    therefore serves both for deduplicating per series and day and for writing the result.
    """
    return df.repartitionByRange(task_count(df), "sale_date", *SERIES_KEY)


def salt_count(df: DataFrame) -> int:
    """Return the number of salt values to split a partition by, based on the input size."""
    return min(source_bytes(df) // MIN_BYTES_PER_SALT, MAX_SALTS)


def rebalance(df: DataFrame, column: str, salted: bool) -> DataFrame:
    """Rebalance by a partition column before writing, splitting skewed partitions across tasks.

    Spark detects skew by compressed size, so it misses millions of duplicates of one row. Where those may
    occur, ``salted`` also splits by source partition ID, which is stable across task retries.
    """
    n_salts = salt_count(df) if salted else 0
    if n_salts <= 1:
        return df.hint("rebalance", column)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    n_tasks = task_count(df)
    if n_salts >= n_tasks:
        # There are enough salts to cover every task, and an explicit partition count stops AQE from coalescing them.
        return salted_df.repartition(n_tasks, column, "_salt").drop("_salt")
    return salted_df.hint("rebalance", column, "_salt").drop("_salt")
