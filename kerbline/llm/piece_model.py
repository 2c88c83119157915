"""Read the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece type and model type enums from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary (text, score and type per id) with its normalisation and segmentation settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    is_bpe: bool
    byte_fallback: bool
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a unigram or BPE model, raising ValueError if it uses an unsupported feature."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_num, value in fields
            if field_num == 1
        ]
        trainer, normaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(field_num, b"")))
            for field_num in (2, 3)
        )
        types = tuple(entry.get(3, NORMAL) for entry in entries)
        unsupported = {
            "a word or character model": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
            "unescaped or trailing spaces": not normaliser.get(5, True)
            or trainer.get(24),
            "user-defined or unused pieces": USER_DEFINED in types or UNUSED in types,
        }
        if found := [feature for feature, used in unsupported.items() if used]:
            raise ValueError(
                f"{path} uses {' and '.join(found)}, which cannot be compiled"
            )
        return cls(
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            types=types,
            is_bpe=trainer.get(3) == BPE,
            byte_fallback=bool(trainer.get(35)),
            character_map=normaliser.get(2, b""),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, shift, byte = 0, 0, 0x80
        while byte & 0x80:
            byte = message[offset]
            value, shift, offset = value | (byte & 0x7F) << shift, shift + 7, offset + 1
        return value

    while offset < len(message):
        field_num, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_num, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_num, message[offset : offset + size]
            offset += size
