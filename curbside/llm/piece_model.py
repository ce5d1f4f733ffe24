"""A SentencePiece vocabulary, read from its model file."""

import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np

from curbside.errors import CurbsideError

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# Piece types and model types, matching the enum values in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# Each byte piece is represented by one surrogate, which never occurs in text, so it matches like any other piece.
_FIRST_BYTE_SYMBOL = 0xDC00


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary pieces with their scores and types, indexed by token id."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    leading_space: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        return cls.from_bytes(Path(path).read_bytes())

    @classmethod
    def from_bytes(cls, content: bytes) -> "PieceModel":
        """Read a lossless unigram or BPE model: one with byte fallback, no normalisation and no user symbols."""
        fields = list(_parse_protobuf_fields(content))
        entries = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer, normaliser = (
            dict(_parse_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3)
        )
        model = cls(
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(entry.get(3, NORMAL) for entry in entries),
            algorithm=trainer.get(3, UNIGRAM),
            leading_space=bool(normaliser.get(3, True)),
        )
        charsmap = normaliser.get(2)
        trims_whitespace = normaliser.get(4, True)
        whitespace_as_suffix = trainer.get(24)
        if (
            charsmap
            or trims_whitespace
            or whitespace_as_suffix
            or not model._is_lossless()
        ):
            raise CurbsideError(
                "Only unigram and BPE models with byte fallback and no normalisation are supported"
            )
        return model

    @cached_property
    def spellings(self) -> dict[str, int]:
        """Mapping from each normal or byte piece, as it appears in the output of `spelled`, to its token id."""
        return {
            (
                piece
                if kind == NORMAL
                else chr(_FIRST_BYTE_SYMBOL + _parse_byte_piece(piece))
            ): piece_id
            for piece_id, (piece, kind) in enumerate(
                zip(self.pieces, self.kinds, strict=True)
            )
            if kind in (NORMAL, BYTE)
        }

    def spelled(self, text: str) -> str:
        """Preprocess text for matching: escape spaces and apply byte fallback to out-of-vocabulary characters."""
        escaped = (" " + text if text and self.leading_space else text).replace(
            " ", SPACE_MARK
        )
        return self._unknown_characters.sub(_as_byte_symbols, escaped)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text. Control ids are skipped, and out-of-range ids decode as the unknown piece."""
        ids = np.asarray(ids, np.int64)
        in_vocab = (ids >= 0) & (ids < len(self.pieces))
        ids = np.where(in_vocab, ids, self.kinds.index(UNKNOWN))
        text = b"".join(self._surfaces[ids].tolist()).decode(errors="replace")
        first_piece = next(
            (
                self.pieces[piece_id]
                for piece_id in ids
                if self.kinds[piece_id] != CONTROL
            ),
            "",
        )
        return (
            text[1:]
            if self.leading_space and first_piece.startswith(SPACE_MARK)
            else text
        )

    @cached_property
    def _surfaces(self) -> np.ndarray:
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([_parse_byte_piece(piece)])
            return (
                {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
                .get(kind, piece.replace(SPACE_MARK, " "))
                .encode()
            )

        return np.array(list(map(piece_to_bytes, self.pieces, self.kinds)), object)

    @cached_property
    def _unknown_characters(self) -> re.Pattern:
        return re.compile(
            f"[^{re.escape(''.join(piece for piece in self.spellings if len(piece) == 1))}]+"
        )

    def _is_lossless(self) -> bool:
        return (
            self.algorithm in (UNIGRAM, BPE)
            and {UNKNOWN} <= set(self.kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
            and self.kinds.count(BYTE) == 256
            and {SPACE_MARK, *"".join(self.spellings)} <= self.spellings.keys()
        )


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _as_byte_symbols(characters: re.Match) -> str:
    return "".join([chr(_FIRST_BYTE_SYMBOL + byte) for byte in characters[0].encode()])


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the `(field_number, value)` pairs of a protobuf message. Varints are integers, all other values bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        size, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else (4 if wire_type == 5 else 8, offset)
        )
        if wire_type == 0:
            yield field_number, size
        else:
            yield field_number, message[offset : offset + size]
            offset += size


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
