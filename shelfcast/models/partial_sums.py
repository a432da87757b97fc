"""Distributed summation of fixed-size arrays: the sufficient statistics of a linear model."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.shipping import ship_package

Sums = dict[str, np.ndarray]
Shapes = Mapping[str, tuple[int, ...]]

# Partial sums are shuffled in chunks of this many values, so that a large matrix is reduced in parallel.
_CHUNK_SIZE = 4096
_CHUNK_SCHEMA = "start long, numbers binary"


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _allocate_sums(shapes: Shapes) -> tuple[np.ndarray, Sums]:
    """Return a flat, zero-filled buffer and the named arrays as views into it."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
    buffer = np.zeros(end_offsets[-1])
    return buffer, {
        name: view.reshape(shapes[name])
        for name, view in zip(shapes, np.split(buffer, end_offsets))
    }


def _to_batch(chunks: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    payloads = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch(
        {"start": pa.array(list(chunks), pa.int64()), "numbers": payloads}
    )


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, payload in zip(batch["start"].to_pylist(), batch["numbers"]):
            totals[start] = totals.get(start, 0) + np.frombuffer(payload.as_buffer())
    yield _to_batch(totals)


def sum_over_batches(
    df: DataFrame, shapes: Shapes, accumulate: Callable[[Sums, pa.RecordBatch], None]
) -> Sums:
    """Sum all record batches into arrays of the given shapes, which ``accumulate(sums, batch)`` updates in place.

    Each task emits its partial sums once and a second stage reduces them, so the data collected to the driver
    is bounded by the shapes, regardless of the number of rows or tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, sums = _allocate_sums(shapes)
        for batch in filter(len, batches):
            accumulate(sums, batch)
        chunks = {
            start: buffer[start : start + _CHUNK_SIZE]
            for start in range(0, len(buffer), _CHUNK_SIZE)
        }
        yield _to_batch(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    ship_package(df.sparkSession)
    buffer, sums = _allocate_sums(shapes)
    totals = (
        df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
        .repartition("start")
        .mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
    )
    for start, payload in totals.collect():
        buffer[start : start + _CHUNK_SIZE] = np.frombuffer(payload)
    return sums
