"""Count tokens by field or section using token character offsets.

Encoding sections separately would give wrong counts, since tokens can span section boundaries. Each document
is therefore encoded once in full, and its token spans are interval-joined to its sections within the task.
A ``BoundaryRule`` determines where a token that crosses a boundary is counted. Tokens that fall in the gaps
between sections are counted as unassigned, so the counts always sum to the total.

Null text is treated as empty and has no tokens. Texts are never truncated. Sections are clipped to the text
and to the end of any section that starts before them, and sections with a null bound are ignored.
Rows are processed independently, so duplicate rows and rows with a null id are counted like any other.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import offsets_from_lengths, sliced_udf
from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.tokenizer import Tokenizer
from shelfcast.operators.relational import alias_columns

# Matches the first sentence with its trailing spaces, the rest of its paragraph, and each subsequent paragraph.
LEAD_AND_PARAGRAPHS = re.compile(r"(?P<lead>\A[^\n.!?]+[.!?]* *)|(?P<paragraph>[^\n]+)")

_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_unassigned long,"
    " sections array<struct<name:string,start:int,end:int,n_tokens:long>>"
)
_SECTION_TYPE = pa.struct(
    {
        "name": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "n_tokens": pa.int64(),
    }
)
_COUNTS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
        "n_unassigned": pa.int64(),
        "sections": pa.list_(_SECTION_TYPE),
    }
)

Section = tuple[str | None, int, int]


class BoundaryRule(Enum):
    """How to assign a token that crosses a section boundary. ``MAJORITY`` breaks ties toward the earlier side."""

    FIRST_CHARACTER = "first character"
    LAST_CHARACTER = "last character"
    MAJORITY = "most characters"


def concat_fields(
    fields: Mapping[str, Column | str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and an array with each field's section. Null fields are treated as empty."""
    texts = {name: text_or_empty(value) for name, value in fields.items()}
    sections, start = [], F.lit(0)
    for name, text in texts.items():
        end = start + F.length(text)
        sections.append(
            F.struct(*alias_columns(name=F.lit(name), start=start, end=end))
        )
        start = end + len(separator)
    return F.concat_ws(separator, *texts.values()), F.array(*sections)


def _assign_tokens_to_intervals(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: BoundaryRule
) -> tuple[np.ndarray, int]:
    """Return the index of each token's interval between ``edges``, and the number of tokens that cross an edge."""
    first = edges.searchsorted(starts, "right") - 1
    last = edges.searchsorted(ends, "left") - 1
    crossing = np.flatnonzero(first != last)
    if rule is BoundaryRule.MAJORITY and len(crossing):
        n_spanned = last[crossing] - first[crossing] + 1
        offsets = offsets_from_lengths(n_spanned)
        tokens = np.repeat(crossing, n_spanned)
        intervals = (
            first[tokens] + np.arange(offsets[-1]) - np.repeat(offsets[:-1], n_spanned)
        )
        overlaps = np.minimum(ends[tokens], edges[intervals + 1]) - np.maximum(
            starts[tokens], edges[intervals]
        )
        first[crossing] = intervals[np.lexsort((-overlaps, tokens))[offsets[:-1]]]
    return last if rule is BoundaryRule.LAST_CHARACTER else first, len(crossing)


def _count_section_tokens(
    texts: pa.Array,
    section_lists: list[list[Section]],
    tokenizer: Tokenizer,
    rule: BoundaryRule,
) -> pa.Array:
    codec, counts = tokenizer.codec, []
    token_ids, offsets = codec.encode(texts)
    for row, sections in enumerate(section_lists):
        starts, ends = codec.spans(token_ids[offsets[row] : offsets[row + 1]])
        n_chars = ends[-1] if len(ends) else 0
        # The intervals between these edges alternate between gaps and sections.
        bounds = [0, *(bound for section in sections for bound in section[1:]), n_chars]
        edges = np.minimum(np.maximum.accumulate(bounds), n_chars)
        intervals, n_crossing = _assign_tokens_to_intervals(starts, ends, edges, rule)
        totals = np.bincount(intervals, minlength=len(edges) - 1).tolist()
        edges = edges.tolist()
        section_counts = list(
            zip(
                (section[0] for section in sections),
                edges[1::2],
                edges[2::2],
                totals[1::2],
            )
        )
        counts.append((len(starts), n_crossing, sum(totals[::2]), section_counts))
    return pa.array(counts, _COUNTS_TYPE)


def _count_regex_sections(texts: pa.Array, pattern: re.Pattern, **options) -> pa.Array:
    section_lists = [
        [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]
        for text in texts.to_pylist()
    ]
    return _count_section_tokens(texts, section_lists, **options)


def _count_explicit_sections(
    texts: pa.Array, section_lists: pa.Array, **options
) -> pa.Array:
    def normalize_sections(sections: list[dict | None] | None) -> list[Section]:
        section_tuples = (
            (section["name"], section["start"], section["end"])
            for section in sections or ()
            if section
        )
        return sorted(
            (section for section in section_tuples if None not in section[1:]),
            key=lambda section: section[1:],
        )

    return _count_section_tokens(
        texts, list(map(normalize_sections, section_lists.to_pylist())), **options
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | re.Pattern = LEAD_AND_PARAGRAPHS,
    rule: BoundaryRule = BoundaryRule.MAJORITY,
    id_col: str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Return each document's id, ``n_tokens``, ``n_crossing``, ``n_unassigned`` and ``sections`` with their counts.

    ``sections`` is either an array column of ``(name, start, end)`` with zero-based, end-exclusive code point
    offsets, or a regex whose matches are the sections, each named after the capture group that matched.
    """
    options = {"tokenizer": tokenizer, "rule": rule}
    if isinstance(sections, re.Pattern):
        counts = sliced_udf(
            partial(_count_regex_sections, pattern=sections, **options), _COUNTS_SCHEMA
        )(text_or_empty(text))
    else:
        counts = sliced_udf(
            partial(_count_explicit_sections, **options), _COUNTS_SCHEMA
        )(text_or_empty(text), sections)
    return docs.select(id_col, counts.alias("counts")).select(id_col, "counts.*")
