"""Parser for SentencePiece model files, each of which is a single protobuf message."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"
# Protobuf field numbers of the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, in that order.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_START_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] >= 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            length, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[position : position + length]
            position = position + length
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by token id. ``surfaces`` holds the bytes each id decodes to, with spaces unescaped."""

    surfaces: list[bytes]
    scores: list[float]
    kinds: list[PieceType]
    start_id: int
    end_id: int
    dummy_prefix: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model. Raises ``ValueError`` if ``prefix_table`` cannot reproduce its encoding exactly."""
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        piece_types = [
            PieceType(piece.get(_KIND, PieceType.NORMAL)) for piece in pieces
        ]
        texts = [piece[_TEXT].decode() for piece in pieces]
        normal_pieces = {
            text
            for text, piece_type in zip(texts, piece_types)
            if piece_type == PieceType.NORMAL
        }
        requirements = {
            "be of the merge (BPE) type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "fall back on bytes": trainer.get(_BYTE_FALLBACK),
            "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX)
            and normalizer.get(_ESCAPE_SPACES, 1),
            "keep all spaces": not normalizer.get(_SQUEEZE_SPACES, 1),
            "map no characters": not (
                normalizer.get(_CHARACTER_MAP) or denormalizer.get(_CHARACTER_MAP)
            ),
            "have no user-defined or unused pieces": not {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & set(piece_types),
            "have a piece for each character of its pieces": set("".join(normal_pieces))
            <= normal_pieces,
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the tokenizer model must {' and '.join(unmet)}")

        def decode_piece(text: str, piece_type: PieceType) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes([int(text[1:-1], 16)])
            if piece_type == PieceType.UNKNOWN:
                return trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            return (
                b""
                if piece_type == PieceType.CONTROL
                else text.replace(SPACE_MARK, " ").encode()
            )

        return cls(
            surfaces=list(map(decode_piece, texts, piece_types)),
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=piece_types,
            start_id=trainer.get(_START_ID, 1),
            end_id=trainer.get(_END_ID, 2),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        )

    def ids_of(self, piece_type: PieceType) -> dict[bytes, int]:
        """Return a mapping from surface bytes to token id for all pieces of the given type."""
        return {
            surface: token
            for token, surface in enumerate(self.surfaces)
            if self.kinds[token] == piece_type
        }
