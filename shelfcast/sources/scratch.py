"""Intermediate results, materialized in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local
from shelfcast.sources.files import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_dir(spark))


def _write_and_read(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.parquet(f"{folder.path}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/data")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back. The files last until the application exits.

    This truncates the lineage like a checkpoint. It also enables downstream column pruning and gives Spark
    accurate size statistics before a join: a small result is broadcast, and with a large one Spark can
    split the other side's skewed partitions.
    """
    return _write_and_read(rows, _create_temp_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block, e.g. for one streaming micro-batch."""
    folder = _create_temp_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.remove()


class IterationState:
    """Materialized state of an iterative computation. Each iteration replaces the previous one on disk."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, which may be derived from the current one, then delete the current state."""
        folder = _create_temp_folder(rows.sparkSession)
        materialized_df = _write_and_read(rows, folder)
        self.release()
        self._folder = folder
        return materialized_df

    def release(self) -> None:
        if self._folder:
            self._folder.remove()
            self._folder = None


@contextmanager
def cached(rows: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed.

    Use ``on_disk`` for data as large as the input, so that it does not compete with tasks for memory.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY) if on_disk else rows.persist()
    finally:
        rows.unpersist()
