"""Parse the parts of a SentencePiece ``.model`` file needed for BPE encoding."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

SPACE_MARKER = "▁"

# Piece types and field numbers from SentencePiece's protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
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
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
_FIXED_WIRE_TYPE_BYTES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. The adjacent pair that forms the highest-scoring piece is merged first."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """The pieces indexed by id, whether to prepend a space to texts, and the decoded form of the unknown piece."""

    pieces: list[Piece]
    dummy_prefix: bool
    unknown_surface: str


def read_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback and no text normalisation. Other models are rejected, never approximated."""
    with open(path, "rb") as file:
        model = _fields(file.read())
    specs = (
        b"".join(model[field_number])
        for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    trainer, normaliser, denormaliser = map(_parse_last_values, specs)
    pieces = [
        Piece(
            entry[_TEXT].decode(),
            *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
            entry.get(_KIND, NORMAL),
        )
        for entry in map(_parse_last_values, model[_PIECES])
    ]
    normal_pieces = {piece.text for piece in pieces if piece.kind == NORMAL}
    requirements = {
        "the BPE type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "byte fallback": trainer.get(_BYTE_FALLBACK),
        "no character mapping": not normaliser.get(_CHARACTER_MAP)
        and not denormaliser.get(_CHARACTER_MAP),
        "all spaces kept": not normaliser.get(_TRIM_SPACES, 1),
        "spaces marked in front of words": normaliser.get(_ESCAPE_SPACES, 1)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "no user-defined or unused pieces": all(
            piece.kind in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces
        ),
        "a piece for each character of its pieces": normal_pieces
        >= set("".join(normal_pieces)),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(
            f"{path} must be a SentencePiece model with {', '.join(unmet)}"
        )
    unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
    return PieceModel(pieces, bool(normaliser.get(_DUMMY_PREFIX, 1)), unknown_surface)


def _parse_last_values(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise raw bytes."""
    stream, fields = iter(message), defaultdict(list)
    while (tag := _read_varint(stream)) is not None:
        field_number, wire_type = divmod(tag, 8)
        value = _FIXED_WIRE_TYPE_BYTES.get(wire_type) or _read_varint(stream)
        fields[field_number].append(
            bytes(islice(stream, value)) if wire_type else value
        )
    return fields


def _read_varint(stream: Iterator[int]) -> int | None:
    value = 0
    for index, byte in enumerate(stream):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value
    return None
