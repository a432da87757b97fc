"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

A document's reference consists of all documents with lower ids. ``reference_index`` finds their indexed blocks
that could contain a long match, and ``lempel_ziv`` greedily factorizes the document against them. Factors of at
least ``window`` words, and matches of that length across factor boundaries, become duplicate spans. A word is
therefore removed if and only if it is in a window that also occurs in an earlier document of the input.

Null and empty texts have no words and are left unchanged. Texts are never truncated. Rows with the same id
are not deduplicated against each other. Rows with a null id are excluded from matching: they are left
unchanged and are never used as a reference.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import offsets_from_lengths, sliced_udf
from shelfcast.llm.columns import text_or_empty, unique_column_name
from shelfcast.llm.lempel_ziv import Reference
from shelfcast.llm.reference_index import WindowConfig, find_reference_blocks
from shelfcast.llm.words import Words

_DEDUP_RESULT_SCHEMA = "n_words long, n_removed long, rest string, spans array<struct<start:int,end:int>>, source_ids array<long>"
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "rest": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "source_ids": pa.list_(pa.int64()),
    }
)


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent ranges."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            max_ends[np.append(has_gap, True)].tolist(),
        )
    )


def _remove_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> str:
    """Remove word spans from a text. An interior span becomes a newline if it contained one, otherwise a space."""
    starts = words.starts[words.of(row)]
    ends = words.ends[words.of(row)]
    position, text_end = words.text_offsets[row : row + 2]
    parts = []
    for start, end in spans:
        cut_start = ends[start - 1] if start else position
        cut_end = starts[end] if end < len(starts) else text_end
        parts.append(words.data[position:cut_start].tobytes())
        if start and end < len(starts):
            parts.append(
                b"\n" if b"\n" in words.data[cut_start:cut_end].tobytes() else b" "
            )
        position = cut_end
    return b"".join((*parts, words.data[position:text_end].tobytes())).decode()


def _deduplicate_texts(
    texts: pa.Array, block_lists: pa.Array, shape: WindowConfig
) -> pa.Array:
    n_words = np.diff(Words(texts).offsets).tolist()
    results = [
        {"n_words": n, "n_removed": 0, "spans": [], "source_ids": []} for n in n_words
    ]
    n_blocks = block_lists.value_lengths().fill_null(0).to_numpy()
    candidate_rows = np.flatnonzero(n_blocks)
    blocks = block_lists.flatten()
    words = Words(pa.concat_arrays([blocks.field("text"), texts.take(candidate_rows)]))
    block_offsets = offsets_from_lengths(n_blocks)
    source_ids = blocks.field("source_id").to_numpy()
    for text_index, row in enumerate(candidate_rows, len(blocks)):
        reference = Reference(
            [
                words.codes[words.of(block)]
                for block in range(*block_offsets[row : row + 2])
            ]
        )
        if matches := reference.long_matches(
            words.codes[words.of(text_index)], shape.seed, shape.window
        ):
            starts, lengths, source_positions = np.array(matches).T
            spans = _merge_ranges(starts, starts + lengths)
            results[row].update(
                n_removed=sum(end - start for start, end in spans),
                rest=_remove_spans(words, text_index, spans),
                spans=spans,
                source_ids=np.unique(
                    source_ids[
                        block_offsets[row] + reference.block_of(source_positions)
                    ]
                ),
            )
    return pa.array(results, _DEDUP_RESULT_TYPE)


def _with_dedup_result(
    docs: DataFrame, result_col: str, shape: WindowConfig, id_col: str, text_col: str
) -> DataFrame:
    doc_id = F.col(id_col).cast("long")
    text = text_or_empty(text_col).cast("binary")
    key_col = unique_column_name(docs, "id")
    blocks_col = unique_column_name(docs, "blocks")
    references = find_reference_blocks(
        docs.select(doc_id.alias("id"), text.alias("text")), shape
    ).toDF(key_col, blocks_col)
    result = sliced_udf(partial(_deduplicate_texts, shape=shape), _DEDUP_RESULT_SCHEMA)(
        text, blocks_col
    )
    return (
        docs.join(references, doc_id == F.col(key_col), "left")
        .withColumn(result_col, result)
        .drop(key_col, blocks_col)
    )


def find_repeated_passages(
    docs: DataFrame,
    shape: WindowConfig = WindowConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_words``, ``n_removed`` and the deduplicated ``kept_text``.

    ``spans`` holds the removed word ranges, zero-based and end-exclusive. ``source_ids`` lists the earlier
    documents in which the matches were found.
    """
    parsed = _with_dedup_result(
        docs.select(id_col, text_col), "outcome", shape, id_col, text_col
    )
    kept_text = F.coalesce("outcome.rest", text_col).alias("kept_text")
    return parsed.select(id_col, kept_text, "outcome.*").drop("rest")


def remove_repeated_passages(
    docs: DataFrame,
    shape: WindowConfig = WindowConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all documents with duplicate spans removed. A fully duplicated text becomes an empty string."""
    result_col = unique_column_name(docs, "outcome")
    parsed = _with_dedup_result(docs, result_col, shape, id_col, text_col)
    return parsed.withColumn(
        text_col, F.coalesce(F.col(result_col).rest, text_col)
    ).drop(result_col)
