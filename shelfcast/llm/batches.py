"""Running Arrow and numpy code over texts in tasks, in memory that does not depend on the size of a partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import apply_required_conf
from shelfcast.sources.shipping import ship_package

# The work arrays of a slice are some tens of times as large as its text.
SLICE_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_session(spark: SparkSession) -> None:
    """Ship the code, let Spark split hot join keys, and keep batches small, unless the session says otherwise."""
    ship_package(spark)
    apply_required_conf(spark)
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, str(SLICE_BYTES))


def get_offsets(values: pa.Array) -> np.ndarray:
    """Where each string or list begins in the array's data, and where the last one ends."""
    if not len(values):
        return np.zeros(1, np.int64)
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, without copying them, and the offsets of the texts in it."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def offsets_from_lengths(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The offsets of parts with these lengths that are laid end to end."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_ranges_by_size(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive ranges, each of which ends with the row that takes its size to the limit."""
    start, n_rows = 0, len(offsets) - 1
    while start < n_rows:
        stop = min(int(np.searchsorted(offsets, offsets[start] + limit)), n_rows)
        yield slice(start, stop)
        start = stop


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` has a bounded size."""
    for batch in batches:
        for rows in split_ranges_by_size(get_offsets(batch["text"]), SLICE_BYTES):
            yield batch[rows]


def sliced_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """An Arrow UDF that hands ``function`` slices of a bounded size, measured on its first argument."""
    configure_session(SparkSession.active())

    def in_slices(*columns: pa.Array) -> pa.Array:
        ranges = split_ranges_by_size(get_offsets(columns[0]), SLICE_BYTES)
        return pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in ranges]
        )

    in_slices.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(in_slices, result_type)
