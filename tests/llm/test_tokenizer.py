from __future__ import annotations

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.tokenizer import Tokenizer
from tests.llm.corpus import make_documents, make_edge_case_documents

EDGE_CASE_TEXTS = [
    "",
    " ",
    "▁",
    "▁a ▁",
    "<s> </s><unk>",
    "<0x41>",
    "a\r\r\r\n;\r",
    "\x00�",
    "😀𠮷é",
    "-" * 999,
    "ab" * 9999,
]


def encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.codec.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_encode_matches_reference_for_all_pieces_and_random_sequences(
    tokenizer, library
):
    rng = random.Random(0)
    pieces = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    texts = [
        *pieces,
        *(
            "".join(rng.choices(pieces[259:], k=rng.randint(2, 6)))
            for _ in range(30_000)
        ),
    ]
    texts += [text.replace("▁", "") for text in texts[-20_000:]]
    assert encode(tokenizer, texts) == library.encode(texts)


def test_tied_whitespace_merges_match_in_batch_and_single_encoding(tokenizer, library):
    texts = [
        *(f"x{' ' * n}{tail}" for n in range(70) for tail in ("", "the", "\r")),
        *EDGE_CASE_TEXTS,
    ]
    assert (
        encode(tokenizer, texts)
        == [encode(tokenizer, [text])[0] for text in texts]
        == library.encode(texts)
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("eta ▁.=\r"), max_size=40))
def test_encode_matches_reference_for_arbitrary_text(tokenizer, library, texts):
    assert encode(tokenizer, texts) == [library.encode(text) for text in texts]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999)
            | st.sampled_from([0, 1, 2, 35, 198, 172, 229, 153, 132, 259, 28705])
        )
    )
)
def test_decode_matches_reference_for_arbitrary_ids(tokenizer, library, id_lists):
    decoded = tokenizer.codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_edge_case_rows_round_trip_on_spark(spark, tokenizer, library):
    encoded_df = make_edge_case_documents(spark).withColumn(
        "ids", tokenizer.encode("text", add_start=True, add_end=True)
    )
    for row in encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect():
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, tokenizer):
    df = spark.createDataFrame([(None,), ([None],), ([99_999],)], "ids array<int>")
    assert [row[0] for row in df.select(tokenizer.decode("ids")).collect()] == [
        "",
        " ⁇ ",
        " ⁇ ",
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        make_documents(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )


def test_load_rejects_non_bpe_model(tokenizer, tmp_path):
    bpe_type = b"\x18\x02\x20\x80\xfa\x01"
    unigram_type = b"\x18\x01\x20\x80\xfa\x01"
    (tmp_path / "changed.model").write_bytes(
        tokenizer.content.replace(bpe_type, unigram_type)
    )
    with pytest.raises(ValueError, match="merge"):
        Tokenizer.load(str(tmp_path / "changed.model"))


def test_round_trip_query_digests_match_reference(
    spark, corpus_dir, corpus_texts, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), library.decode(ids))
        )
        return doc_id, len(ids), *digests

    actual = sorted(map(tuple, queries.token_round_trip(spark, corpus_dir).collect()))
    assert actual == [
        build_expected_row(*document) for document in sorted(corpus_texts.items())
    ]
