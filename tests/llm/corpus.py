"""Synthetic text and document generators for tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id key document measurements failure_bits kept fingerprint root component_id blocks outcome host path label"
    " quality size group shard slot rank pool tokens digest counts n_words n_tokens _document _id"
).split()
_SYLLABLES = "ka lo mi ren tu sha ven dor é ña pli ost".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic text of random pseudo-words, with sentence and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choices((" ", ". ", ".\n"), (30, 3, 1))[0] for word in words
        ).rstrip(" .\n")
        + "."
    )


def junk(seed: int, n_words: int) -> str:
    return " ".join(f"{word.upper()}$$$" for word in prose(seed, n_words).split())


def make_documents(
    spark: SparkSession, texts: list[str | None] | list[tuple]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which get sequential IDs from 0."""
    pairs = (
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    )
    return spark.createDataFrame(
        [(doc_id, text, "en", "site", len(text or "")) for doc_id, text in pairs],
        SCHEMA,
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(f"my {name}") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


# Covers nulls in every column, empty and whitespace-only texts, a very long text, duplicate rows
# and a duplicate doc_id with two different texts.
EDGE_CASE_ROWS = [
    (1, prose(1, 120), "en", "site", 0),
    (2, None, None, None, None),
    (3, "", "en", None, 0),
    (4, " \t\n\x0b\x0c\r ", None, "site", 7),
    (5, prose(5, 60_000), "en", "site", None),
    (6, prose(6, 80), "de", "site", 1),
    (6, prose(6, 80), "de", "site", 1),
    (7, prose(7, 200), "en", "other", 2),
    (7, prose(8, 70), "en", "other", 2),
    (None, prose(1, 120), "en", "site", 3),
    (None, prose(9, 90), "en", "site", 3),
    (10, f"{prose(8, 70)} {prose(10, 30)} {prose(9, 90)}", "en", "site", 4),
    (11, "Ünï 漢字 😀 \x00 ▁mark A B", "xx", "site", 5),
    (-(2**63), "x" * 5000, "en", "site", 6),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA))
