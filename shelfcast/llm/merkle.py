"""Fingerprint documents with Merkle trees: equal roots mean equal texts, and differing branches locate edits.

The leaves are the paragraphs (lines) of a text. Sections use content-defined chunking: one ends at a blank line
or at a paragraph whose hash meets the boundary condition. Boundaries do not depend on position, so an insertion
changes only its own section. The root hashes the sections. Each level uses its own hash label for domain
separation.

A null text is treated as empty, which is a single empty paragraph. Texts are never truncated and are compared
in near-linear time. Building and comparing trees requires no shuffle, so duplicate rows, null ids and other
columns affect neither.
``diff_snapshots`` compares two full snapshots of a corpus and documents how it handles such rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import configure_session, sliced_udf
from shelfcast.llm.columns import text_or_empty
from shelfcast.operators.relational import alias_columns
from shelfcast.sources.scratch import materialize

HASH_BYTES = 16
MEAN_SECTION_PARAGRAPHS = 4

_TREE_SCHEMA = "root string, sections binary, section_ends array<int>, paragraphs binary, paragraph_ends array<int>"
_TREE_TYPE = pa.struct(
    {
        "root": pa.string(),
        "sections": pa.binary(),
        "section_ends": pa.list_(pa.int32()),
        "paragraphs": pa.binary(),
        "paragraph_ends": pa.list_(pa.int32()),
    }
)
_DIFF_SCHEMA = (
    "likeness double, edits array<struct<start:int,end:int,new_start:int,new_end:int>>"
)
_EDIT_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "new_start", "new_end"), pa.int32())
)
_DIFF_TYPE = pa.struct({"likeness": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})


class MerkleTree(NamedTuple):
    """Concatenated hashes per level. Section ends are paragraph indices, and paragraph ends are code point offsets.

    Offsets count a trailing newline for every paragraph, including the last, which has none in the text.
    """

    root: str
    sections: bytes
    section_ends: list[int]
    paragraphs: bytes
    paragraph_ends: list[int]


def _hash(content: bytes, level: bytes) -> bytes:
    return blake2b(content, digest_size=HASH_BYTES, person=level).digest()


def build_tree(text: str) -> MerkleTree:
    paragraphs = text.split("\n")
    leaves = [_hash(paragraph.encode(), b"paragraph") for paragraph in paragraphs]
    section_ends = [
        end
        for end, (paragraph, leaf) in enumerate(zip(paragraphs, leaves), 1)
        if end == len(leaves)
        or leaf[0] % MEAN_SECTION_PARAGRAPHS == 0
        or not paragraph.strip()
    ]
    bounds = zip([0, *section_ends], section_ends)
    sections = b"".join(
        _hash(b"".join(leaves[start:end]), b"section") for start, end in bounds
    )
    paragraph_ends = list(accumulate(len(paragraph) + 1 for paragraph in paragraphs))
    return MerkleTree(
        _hash(sections, b"document").hex(),
        sections,
        section_ends,
        b"".join(leaves),
        paragraph_ends,
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of sorted pairs whose second values increase, using patience sorting."""
    pile_tops, pile_indices = [], []
    for _, second in pairs:
        pile_indices.append(pile := bisect_left(pile_tops, second))
        pile_tops[pile : pile + 1] = [second]
    subsequence = []
    for pair, pile in zip(reversed(pairs), reversed(pile_indices)):
        if pile == len(pile_tops) - len(subsequence) - 1:
            subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    before: list[bytes], after: list[bytes], with_repeats: bool
) -> list[tuple[int, int]]:
    """Return index pairs of equal nodes that kept their relative order. Repeated nodes are paired by occurrence."""
    positions: dict[bytes, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
    for side, nodes in enumerate((before, after)):
        for position, node in enumerate(nodes):
            positions[node][side].append(position)
    candidates = (
        zip(old, new)
        for old, new in positions.values()
        if with_repeats or len(old) == len(new) == 1
    )
    return _longest_increasing_subsequence(
        sorted(pair for pairs in candidates for pair in pairs)
    )


def _diff_nodes(
    old: bytes, old_range: range, new: bytes, new_range: range, passes: int = 2
) -> Iterator[tuple[range, range]]:
    """Align two node ranges from the same tree level and yield the unmatched (old, new) ranges.

    Unique nodes are the most reliable anchors, so repeated ones, such as blank lines, only anchor the last pass.
    """
    before = [old[node * HASH_BYTES : (node + 1) * HASH_BYTES] for node in old_range]
    after = [new[node * HASH_BYTES : (node + 1) * HASH_BYTES] for node in new_range]
    min_len = min(len(before), len(after))
    prefix_len = next((n for n in range(min_len) if before[n] != after[n]), min_len)
    suffix_len = next(
        (n for n in range(min_len - prefix_len) if before[~n] != after[~n]),
        min_len - prefix_len,
    )
    before, old_range, after, new_range = (
        seq[prefix_len : len(seq) - suffix_len]
        for seq in (before, old_range, after, new_range)
    )
    if not passes or set(before).isdisjoint(after):
        if before or after:
            yield old_range, new_range
        return
    anchors = [
        (-1, -1),
        *_find_anchors(before, after, with_repeats=passes == 1),
        (len(before), len(after)),
    ]
    for (start, new_start), (end, new_end) in pairwise(anchors):
        yield from _diff_nodes(
            old,
            old_range[start + 1 : end],
            new,
            new_range[new_start + 1 : new_end],
            passes - 1,
        )


def _child_range(nodes: range, ends: list[int]) -> range:
    """Return the range that the given nodes cover on the next level down."""
    return range(
        ends[nodes.start - 1] if nodes.start else 0,
        ends[nodes.stop - 1] if nodes.stop else 0,
    )


def _find_edited_char_ranges(
    old: MerkleTree, new: MerkleTree
) -> Iterator[tuple[range, range]]:
    """Yield the (removed, added) character ranges, descending only into branches that differ."""
    if old.root == new.root:
        return
    all_old = range(len(old.section_ends))
    all_new = range(len(new.section_ends))
    for old_sections, new_sections in _diff_nodes(
        old.sections, all_old, new.sections, all_new
    ):
        old_leaves = _child_range(old_sections, old.section_ends)
        new_leaves = _child_range(new_sections, new.section_ends)
        for removed, added in _diff_nodes(
            old.paragraphs, old_leaves, new.paragraphs, new_leaves
        ):
            yield _child_range(removed, old.paragraph_ends), _child_range(
                added, new.paragraph_ends
            )


def compute_tree_diff(
    old: MerkleTree, new: MerkleTree
) -> tuple[float, list[tuple[int, ...]]]:
    """Return the similarity of two texts and their edits, as offset ranges in the old and new text."""
    edits = list(_find_edited_char_ranges(old, new))
    n_edited = sum(len(removed) + len(added) for removed, added in edits)

    def to_text_offsets(removed: range, added: range) -> tuple[int, ...]:
        # The last paragraph has no trailing newline, so an append or deletion at the end includes the preceding one.
        is_last = removed.stop == old.paragraph_ends[-1]
        start_shift = is_last and not (removed and added)
        return (
            removed.start - start_shift,
            removed.stop - is_last,
            added.start - start_shift,
            added.stop - is_last,
        )

    return 1 - n_edited / (old.paragraph_ends[-1] + new.paragraph_ends[-1]), [
        to_text_offsets(*edit) for edit in edits
    ]


def merkle_tree(text: Column | str) -> Column:
    """Return a text's Merkle tree as a struct that can be stored instead of the text. ``root`` is the fingerprint."""

    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array(map(build_tree, texts.to_pylist()), _TREE_TYPE)

    return sliced_udf(build_trees, _TREE_SCHEMA)(text_or_empty(text))


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two versions of a document using only their trees. The result is null if either tree is null.

    ``likeness`` is the fraction of both texts' characters that are in unchanged paragraphs, and is 1 only for equal
    texts. Each entry in ``edits`` replaces whole paragraphs, given as half-open code point ranges.
    """
    configure_session(SparkSession.active())

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(old_trees.to_pylist(), new_trees.to_pylist())
        return pa.array(
            [
                a and b and compute_tree_diff(MerkleTree(**a), MerkleTree(**b))
                for a, b in pairs
            ],
            _DIFF_TYPE,
        )

    return F.arrow_udf(compare, _DIFF_SCHEMA)(old, new)


def build_snapshot(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and ``tree``. Store the result to diff a later crawl without retaining the texts."""
    return docs.select(id_col, merkle_tree(text_col).alias("tree"))


def diff_snapshots(old: DataFrame, new: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Diff two stored snapshots, returning id, ``change``, ``old_root``, ``new_root``, ``likeness`` and ``edits``.

    Unchanged documents are detected by root hash alone and omitted. An id with exactly one removed text and one
    added text is ``edited``, and only these trees are compared in full. Any other (id, text) pair found in just
    one snapshot is ``added`` or ``removed``, with nulls in the columns that do not apply. This includes null ids
    and ids with multiple changes, whose texts cannot be paired. Duplicate rows count once.
    """
    configure_session(old.sparkSession)
    is_new, root = F.col("is_new"), F.col("root")
    old_df, new_df = (
        df.select(
            F.col(id_col).alias("id"), "tree.root", "tree", F.lit(side).alias("is_new")
        )
        for df, side in ((old, False), (new, True))
    )
    presence_df = (
        old_df.union(new_df)
        .groupBy("id", "root")
        .agg(*alias_columns(is_new=F.bool_or(is_new), is_old=F.bool_or(~is_new)))
    )
    unmatched_df = materialize(presence_df.filter(is_new != F.col("is_old")))
    root_aggs = alias_columns(
        old_root=F.min(F.when(~is_new, root)), new_root=F.min(F.when(is_new, root))
    )
    changes_by_id_df = unmatched_df.groupBy("id").agg(
        *root_aggs, F.count("*").alias("n_texts")
    )
    edit_pairs_df = materialize(
        changes_by_id_df.filter(F.col("n_texts") == 2).dropna().drop("n_texts")
    )

    def select_edited_trees(df: DataFrame, side: str) -> DataFrame:
        trees_df = df.select(
            "id", root.alias(f"{side}_root"), F.col("tree").alias(f"{side}_tree")
        )
        return trees_df.join(
            edit_pairs_df, ["id", f"{side}_root"], "left_semi"
        ).dropDuplicates(["id"])

    edited_df = (
        select_edited_trees(old_df, "old")
        .join(select_edited_trees(new_df, "new"), "id")
        .withColumn("difference", compare_trees(F.col("old_tree"), F.col("new_tree")))
        .select(
            "id",
            F.lit("edited").alias("change"),
            "old_root",
            "new_root",
            "difference.*",
        )
    )
    unpaired_cols = alias_columns(
        change=F.when(is_new, "added").otherwise("removed"),
        old_root=F.when(~is_new, root),
        new_root=F.when(is_new, root),
    )
    unpaired_df = unmatched_df.join(edit_pairs_df, "id", "left_anti").select(
        "id", *unpaired_cols
    )
    return edited_df.unionByName(
        unpaired_df, allowMissingColumns=True
    ).withColumnRenamed("id", id_col)
