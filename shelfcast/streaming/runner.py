"""Read input tables as streams and deliver their micro-batches to sinks exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.plans.workspace import Workspace
from shelfcast.sources import schemas
from shelfcast.sources.files import Folder
from shelfcast.sources.scratch import materialize

# Split a backlog into at least this many batches, so that a failure loses only part of the progress.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamSpec:
    """A streaming DataFrame and its sink.

    Attributes:
        name: The name of the stream's checkpoint directory in the warehouse.
        sink: Called as ``sink(batch, label)``. After a restart, Spark replays the unfinished batch
            with the same label. Sinks attach that label to their writes to make them idempotent.
    """

    name: str
    stream: DataFrame
    sink: Callable[[DataFrame, str], object]


class SourceRewritten(RuntimeError):
    """Raised when already ingested rows were changed or deleted in a source file, as a stream cannot retract them."""


def _sync_to_landing_folder(
    workspace: Workspace, table_name: str, df: DataFrame
) -> str:
    """Mirror a single-file table to a landing directory of smaller files by appending the missing rows.

    The file's size and modification time are recorded afterwards, so an unchanged file is not compared again.
    """
    spark = workspace.spark
    landing = Folder(spark, f"{workspace.warehouse.root}/landing/{table_name}")
    fingerprint = Folder(spark, workspace.path(table_name)).stamp()
    if not landing.has(f"_landed_{fingerprint}"):
        if landing.exists():
            landed_df = spark.read.schema(df.schema).parquet(landing.path)
            if not landed_df.exceptAll(df).isEmpty():
                raise SourceRewritten(
                    f"{workspace.path(table_name)} was rewritten; stream it into a new warehouse"
                )
            df = materialize(df.exceptAll(landed_df))
        rows_per_file = math.ceil(
            df.count() / (MIN_BATCHES * spark.sparkContext.defaultParallelism)
        )
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            landing.path
        )
        landing.write_text(f"_landed_{fingerprint}", "")
    return landing.path


def read_stream(workspace: Workspace, table_name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    A directory is streamed in place, so files added later are picked up. A file cannot be split across batches,
    so a single-file table is first copied into several files, and its new rows are appended on each start.
    """
    df = workspace.read(table_name)
    path = workspace.path(table_name)
    if not Folder(workspace.spark, path).exists():
        path = _sync_to_landing_folder(workspace, table_name, df)
    files_per_batch = MAX_FILES_PER_BATCH
    if not workspace.settings.trigger_seconds:
        files_per_batch = min(
            files_per_batch,
            math.ceil(Folder(workspace.spark, path).count_files() / MIN_BATCHES),
        )
    schema = schemas.SCHEMAS_BY_TABLE[table_name]
    reader = workspace.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).select(*schema.names)


def _checkpoint_path(workspace: Workspace, spec: StreamSpec) -> str:
    return f"{workspace.warehouse.root}/checkpoints/{spec.name}"


def _start(workspace: Workspace, spec: StreamSpec) -> StreamingQuery:
    seconds = workspace.settings.trigger_seconds
    trigger = (
        {"processingTime": f"{seconds} seconds"} if seconds else {"availableNow": True}
    )
    return (
        spec.stream.writeStream.foreachBatch(
            lambda batch, batch_id: spec.sink(batch, f"batch-{batch_id}")
        )
        .option("checkpointLocation", _checkpoint_path(workspace, spec))
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )


def run_streams(workspace: Workspace, *specs: StreamSpec) -> None:
    """Run streams concurrently until all available data is processed, or until stopped if ``trigger_seconds`` is set.

    If one query fails, the others are stopped and its error is raised.
    """
    with ExitStack() as stack:
        active_queries = []
        for spec in specs:
            active_queries.append(_start(workspace, spec))
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    for spec in specs:
        if not Folder(
            workspace.spark, f"{_checkpoint_path(workspace, spec)}/offsets"
        ).names():
            # No data has arrived yet; pass an empty batch so that the sink creates its tables.
            spec.sink(workspace.spark.createDataFrame([], spec.stream.schema), "empty")
