"""Parse SentencePiece BPE model files and pre-tokenize text into spans that merge independently."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wattledger.llm.arrays import strings_to_buffers, strings_from_buffers

SPACE_MARK = "▁"

# Field numbers of the model file's protocol buffer messages.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2


class PieceKind(IntEnum):
    """The type of a piece. Values match the enum in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, with the whitespace marker replaced by a plain space.

    `ids` and `ranks` hold the pieces available to BPE merges. Among adjacent pairs that form a
    piece, the lowest rank merges first, with ties going to the leftmost pair.
    """

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    kinds: list[PieceKind]
    surfaces: list[bytes]
    leading_space: bool

    @classmethod
    def parse(cls, model: bytes) -> "Vocabulary":
        """Parse a model. Raise `ValueError` unless it is non-normalizing BPE with byte fallback."""
        fields = list(_fields(model))
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        kinds = [PieceKind(piece.get(_KIND, PieceKind.NORMAL)) for piece in pieces]
        unk_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _piece_to_bytes(piece[_TEXT], kind, unk_surface)
            for piece, kind in zip(pieces, kinds)
        ]
        ids = {
            surfaces[i].decode(): i
            for i, kind in enumerate(kinds)
            if kind == PieceKind.NORMAL
        }
        byte_ids = {
            surfaces[i][0]: i for i, kind in enumerate(kinds) if kind == PieceKind.BYTE
        }

        unsupported = {
            "is no BPE model": trainer.get(_MODEL_TYPE) != _BPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites text": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "doesn't mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "has pieces of several words": any(
                " " in piece.lstrip(" ") for piece in ids
            ),
            "has pieces with unknown characters": set("".join(ids)) - ids.keys(),
            "has custom or unused pieces": {PieceKind.USER_DEFINED, PieceKind.UNUSED}
            & set(kinds),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"The SentencePiece model {', '.join(reasons)}")

        scores = [
            struct.unpack("<f", pieces[i].get(_SCORE, bytes(4)))[0]
            for i in ids.values()
        ]
        ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()
        return cls(
            ids=ids,
            ranks=dict(zip(ids, ranks)),
            byte_ids=[byte_ids[byte] for byte in range(256)],
            kinds=kinds,
            surfaces=surfaces,
            leading_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded words, with their leading spaces, and per-text offsets.

        No piece crosses a word boundary, so only the distinct words need to be BPE-encoded.
        """
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.leading_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = strings_to_buffers(texts)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return strings_from_buffers(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a model file from any Spark-readable storage and validate that it is supported."""
    model = bytes(spark.read.format("binaryFile").load(str(path)).first()["content"])
    Vocabulary.parse(model)
    return model


def _piece_to_bytes(text: bytes, kind: PieceKind, unk_surface: bytes) -> bytes:
    match kind:
        case PieceKind.UNKNOWN:
            return unk_surface
        case PieceKind.CONTROL:
            return b""
        case PieceKind.BYTE:
            return bytes([int(text[1:-1], 16)])
    return text.replace(SPACE_MARK.encode(), b" ")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protocol buffer message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 128:
        value = value | (message[pos] - 128) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
