"""SentencePiece encoding and decoding as column functions, with the same results as the ``sentencepiece`` library.

Null text is treated as empty and produces no tokens; a null id array decodes to an empty string. Texts are never
truncated. Rows are encoded independently with no shuffle, so duplicates and other columns do not affect the result.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    get_bytes_and_offsets,
    offsets_from_lengths,
    sliced_udf,
)
from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from shelfcast.llm.prefix_table import PrefixTableEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"
_REPLACEMENT_CHAR = "�"
# Decoding with ``surrogateescape`` turns each byte that is not valid UTF-8 into one of these code points.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), _REPLACEMENT_CHAR)


class Codec:
    """Executor-side encoder and decoder that applies a SentencePiece model to Arrow arrays."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._kinds = np.array(model.kinds, np.int8)
        self._surfaces = pa.array(
            [*model.surfaces, _REPLACEMENT_CHAR.encode()], pa.large_binary()
        )
        self._first_bytes = np.array(
            [surface[0] if surface else 0 for surface in model.surfaces], np.uint8
        )
        self._continues = self._first_bytes >> 6 == 0b10
        self._n_chars = np.array(
            [sum(byte >> 6 != 0b10 for byte in surface) for surface in model.surfaces]
        )

    @cached_property
    def _encoder(self) -> PrefixTableEncoder:
        return PrefixTableEncoder(self.model)

    def encode(
        self, texts: pa.Array, add_start: bool = False, add_end: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self.model.dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        ids, offsets = self._encoder.encode(texts)
        if add_start:
            ids = np.insert(ids, offsets[:-1], self.model.start_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self.model.end_id)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets.astype(np.int32)

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) code point offsets of each token in one text.

        A byte token spans the whole character it belongs to. The dummy prefix space is not counted as part
        of the text; when it is a separate token, it spans the first character.
        """
        n_chars = self._n_chars.take(ids)
        ends = np.cumsum(n_chars) - self.model.dummy_prefix
        return np.maximum(ends - np.maximum(n_chars, 1), 0), np.maximum(ends, 1)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)),
            ids,
            self.model.kinds.index(PieceType.UNKNOWN),
        )
        is_control = self._kinds.take(ids) == PieceType.CONTROL
        non_control = np.flatnonzero(~is_control)
        offsets = non_control.searchsorted(
            offsets_from_lengths(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        # A control token terminates a byte sequence, so a UTF-8 continuation byte that follows it is invalid.
        is_invalid = self._continues.take(ids) & np.roll(is_control, 1)
        data, token_offsets = get_bytes_and_offsets(
            self._surfaces.take(
                np.where(is_invalid, len(self._kinds), ids)[non_control]
            )
        )
        texts = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            text = data[token_offsets[start] : token_offsets[end]].tobytes()
            if (
                text
                and self.model.dummy_prefix
                and self._kinds[ids[non_control[start]]] == PieceType.NORMAL
            ):
                text = text.removeprefix(b" ")
            try:
                texts.append(text.decode())
            except UnicodeDecodeError:
                texts.append(
                    text.decode(errors="surrogateescape").translate(
                        _SURROGATE_REPLACEMENTS
                    )
                )
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def _load_codec(content: bytes) -> Codec:
    return Codec(PieceModel.parse(content))


@dataclass(frozen=True)
class Tokenizer:
    """Wraps a model file's bytes. Only these are serialized to executors, which each build their lookup tables once."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a model, by default from ``TOKENIZER_DIR``. Raises ``ValueError`` for an unsupported model type."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        _load_codec(content)
        return cls(content)

    @property
    def codec(self) -> Codec:
        return _load_codec(self.content)

    def encode(
        self, text: Column | str, add_start: bool = False, add_end: bool = False
    ) -> Column:
        """Encode a text column into token ids, without sampling."""

        def encode_pieces(texts: pa.Array) -> pa.Array:
            ids, offsets = self.codec.encode(texts, add_start, add_end)
            return pa.ListArray.from_arrays(offsets, ids)

        return sliced_udf(encode_pieces, "array<int>")(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids into text. Control ids are skipped; null or out-of-range ids map to the unknown piece."""

        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return self.codec.decode(id_lists)

        return sliced_udf(decode_pieces, "string")(
            F.coalesce(ids, F.array().cast("array<int>"))
        )
