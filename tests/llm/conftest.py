from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import sentencepiece

from shelfcast.llm.tokenizer import DEFAULT_MODEL, Tokenizer


@pytest.fixture(scope="session")
def corpus_dir(supplied) -> str:
    return str(supplied / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    connection = duckdb.connect()
    for table_name in ("documents", "labels", "pages"):
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return lambda query: connection.sql(query).fetchall()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
