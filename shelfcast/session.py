"""SparkSession setup and tuning, and concurrent execution of steps in a shared session."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Every job applies these options to its session unless they are already set.
REQUIRED_CONF = {
    # By default Spark skips skew join optimization if the next aggregation can reuse the join's
    # partitioning. That is the usual case here, and would put the largest store's sales into one task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and the quantile model's features would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A row may hold a whole series, so limit Arrow batches by bytes: row count says little about worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024),
}
# Sales data is 20x larger in memory than on disk, so this is about 100 MB per partition to sort or aggregate.
INPUT_BYTES_PER_PARTITION = 4 * 1024 * 1024
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SMALL_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}
# Tracks the options set by ``tune_partitioning``, to distinguish them from the caller's overrides.
_AUTO_SIZED_OPTIONS_KEY = "spark.shelfcast.sizedOptions"
RECOMMENDED_CONF = {
    **REQUIRED_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The model jobs generate more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, listing files on the driver is faster than a listing job, and small splits keep all cores busy.
LOCAL_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def is_local(master: str | None) -> bool:
    """Return whether ``master`` is single-process local mode, which excludes ``local-cluster``."""
    return master is not None and master.partition("[")[0] == "local"


def get_spark(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``.

    These settings only affect performance: the jobs produce the same results in any other session.
    """
    local_conf = LOCAL_CONF if is_local(master) else {}
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**RECOMMENDED_CONF, **local_conf, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_required_conf(spark: SparkSession) -> None:
    """Apply ``REQUIRED_CONF`` to an externally created session without overriding options that are already set."""
    for name, value in REQUIRED_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def tune_partitioning(spark: SparkSession, input_bytes: int) -> None:
    """Raise the partition count if the input is too large for the session's shuffle partitions.

    Adaptive query execution (AQE) still coalesces the partitions of small shuffles. Options set by the caller
    are preserved, and those set here for a previous input are updated or unset.
    """
    n_partitions = input_bytes // INPUT_BYTES_PER_PARTITION
    previous = json.loads(spark.conf.get(_AUTO_SIZED_OPTIONS_KEY, "{}"))
    options = {_INITIAL_PARTITIONS_KEY: str(n_partitions), **_SMALL_TASK_CONF}
    tunable = {
        name: value
        for name, value in options.items()
        if spark.conf.get(name, None) in (None, previous.get(name))
    }
    to_apply = (
        tunable
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else {}
    )
    for name in (tunable.keys() & previous.keys()) - to_apply.keys():
        spark.conf.unset(name)
    for name, value in {
        **to_apply,
        _AUTO_SIZED_OPTIONS_KEY: json.dumps(to_apply),
    }.items():
        spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool, so that small stages do not leave executors idle.

    Results are returned in step order. If a step fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
