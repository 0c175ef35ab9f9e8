"""Parse the vocabulary and encoding settings from a SentencePiece model file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# Field numbers in the model's protocol buffer messages.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the model is its token id."""

    text: str
    score: float
    kind: PieceType


def _read_varint(stream: io.BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        yield field_number, (
            stream.read(_WIRE_TYPE_WIDTHS.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model. ``character_map`` is empty if the normaliser only rewrites spaces."""

    pieces: list[Piece]
    is_bpe: bool
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: bytes

    @property
    def user_symbols(self) -> list[str]:
        """User-defined symbols, such as markup tags, longest first. These are never normalised or merged."""
        return sorted(
            (
                piece.text
                for piece in self.pieces
                if piece.kind == PieceType.USER_DEFINED
            ),
            key=len,
            reverse=True,
        )

    @property
    def unknown_id(self) -> int:
        """The token id for out-of-vocabulary characters in a model without byte fallback."""
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a model file, raising ``ValueError`` for unsupported features that would encode incorrectly."""
        fields = list(_iter_fields(content))
        pieces = [
            _parse_piece(value)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normaliser, denormaliser = (
            dict(
                _iter_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        unsupported = {
            "a word or character model": trainer.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
            "unused pieces": any(piece.kind == PieceType.UNUSED for piece in pieces),
            "rules for decoding": denormaliser.get(_CHARACTER_MAP),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"This SentencePiece model is not supported: {', '.join(found)}"
            )
        return cls(
            pieces,
            is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )
