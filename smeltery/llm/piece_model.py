"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import count

# Field numbers of the file's protocol buffer messages.
_MODEL_FIELDS = {"piece": 1, "trainer": 2, "normalizer": 3, "denormalizer": 5}
_PIECE_FIELDS = {"text": 1, "score": 2, "kind": 3}
_TRAINER_FIELDS = {
    "model_type": 3,
    "space_as_suffix": 24,
    "byte_fallback": 35,
    "end_id": 42,
    "unknown": 44,
}
_NORMALIZER_FIELDS = {
    "rules": 2,
    "dummy_prefix": 3,
    "squeeze_spaces": 4,
    "escape_spaces": 5,
}
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry, with space markers replaced by spaces. Higher scores merge first."""

    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The value of a byte piece, parsed from text such as `<0x0A>`."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    end_id: int
    dummy_prefix: bool
    unknown_text: str


def read_model(content: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback and no normalization; raise ValueError if unsupported."""
    fields = list(_iter_fields(content))
    sections = dict(fields)
    trainer = _parse_named_fields(
        sections.get(_MODEL_FIELDS["trainer"], b""), _TRAINER_FIELDS
    )
    normalizer = _parse_named_fields(
        sections.get(_MODEL_FIELDS["normalizer"], b""), _NORMALIZER_FIELDS
    )
    denormalizer = _parse_named_fields(
        sections.get(_MODEL_FIELDS["denormalizer"], b""), _NORMALIZER_FIELDS
    )
    pieces = [
        _parse_piece(value)
        for number, value in fields
        if number == _MODEL_FIELDS["piece"]
    ]
    unsupported_checks = {
        "is not of the merge type": trainer.get("model_type") != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get("byte_fallback"),
        "rewrites characters": normalizer.get("rules") or denormalizer.get("rules"),
        "removes spaces": normalizer.get("squeeze_spaces", True),
        "does not mark spaces before words": (
            trainer.get("space_as_suffix") or not normalizer.get("escape_spaces", True)
        ),
        "has pieces that span words": any(
            " " in piece.text.lstrip(" ") for piece in pieces
        ),
        "has user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if errors := [reason for reason, applies in unsupported_checks.items() if applies]:
        raise ValueError(f"Unsupported SentencePiece model: it {', '.join(errors)}.")
    return PieceModel(
        pieces,
        end_id=trainer.get("end_id", 2),
        dummy_prefix=bool(normalizer.get("dummy_prefix", True)),
        unknown_text=trainer.get("unknown", " ⁇ ".encode()).decode(),
    )


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_named_fields(message, _PIECE_FIELDS)
    (score,) = struct.unpack("<f", fields.get("score", bytes(4)))
    text = fields["text"].decode().replace(SPACE_MARK, " ")
    return Piece(text, score, PieceType(fields.get("kind", PieceType.NORMAL)))


def _parse_named_fields(
    message: bytes, field_numbers: dict[str, int]
) -> dict[str, int | bytes]:
    fields = dict(_iter_fields(message))
    return {
        name: fields[number]
        for name, number in field_numbers.items()
        if number in fields
    }


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value (int or bytes) of each protobuf field."""
    fixed_sizes, offset = {1: 8, 5: 4}, 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in fixed_sizes:
            value = fixed_sizes[wire_type]
        else:
            value, offset = _read_varint(message, offset)
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for byte_index in count():
        value |= (message[offset + byte_index] & 0x7F) << 7 * byte_index
        if message[offset + byte_index] < 0x80:
            return value, offset + byte_index + 1
