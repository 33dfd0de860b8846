"""Parser for SentencePiece model files."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

# Piece types, model types and protobuf field numbers of the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_REWRITES = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's vocabulary, ordered by token id, and its settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    rewrites: bytes
    dummy_prefix: bool
    squeeze_spaces: bool


def read_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model, rejecting unsupported features that would encode incorrectly."""
    model = _parse_fields(Path(path).read_bytes())
    trainer, normalizer = (
        _parse_last_values(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
    )
    entries = [_parse_last_values(entry) for entry in model[_PIECES]]
    kinds = [entry.get(_KIND, NORMAL) for entry in entries]
    unsupported = {
        "word or character pieces only": trainer.get(_ALGORITHM, UNIGRAM)
        not in (UNIGRAM, BPE),
        "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
        "spaces at the end of pieces": trainer.get(_SPACE_AS_SUFFIX, False),
        "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
    }
    for feature, present in unsupported.items():
        if present:
            raise ValueError(f"{path} has {feature}, which is not supported")
    return PieceModel(
        pieces=[entry[_TEXT].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=kinds,
        algorithm=trainer.get(_ALGORITHM, UNIGRAM),
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
        rewrites=normalizer.get(_REWRITES, b""),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
    )


def _parse_last_values(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
