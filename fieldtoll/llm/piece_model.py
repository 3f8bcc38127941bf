"""Parse SentencePiece byte-pair encoding (BPE) model files."""

from __future__ import annotations

import io
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_SIGN = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the SentencePiece protobuf schema, grouped by message.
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
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with `SPACE_SIGN` replaced by literal spaces."""

    ids: dict[str, int]
    # Merge priority: the adjacent pair that forms the highest-scoring piece merges first.
    scores: dict[str, float]
    # Byte-fallback token ids, used to encode out-of-vocabulary characters.
    byte_ids: dict[int, int]
    # Decoded bytes, indexed by token id.
    surfaces: list[bytes]
    adds_leading_space: bool = True

    @classmethod
    def load(cls, path: str | Path | None = None) -> PieceModel:
        """Load a model, by default from the TOKENIZER_DIR directory.

        Only BPE models with byte fallback, no text normalization and no user-defined or unused
        pieces are supported. Others raise ValueError, since they would produce incorrect token ids.
        """
        model_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}, _DENORMALIZER: {}}
        for number, message in _fields(model_path.read_bytes()):
            if number == _PIECES:
                pieces.append(dict(_fields(message)))
            elif number in specs:
                specs[number].update(_fields(message))
        _check_supported(pieces, *specs.values())
        model = cls({}, {}, {}, [], bool(specs[_NORMALIZER].get(_LEADING_SPACE, True)))
        unknown_surface = specs[_TRAINER].get(
            _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        )
        for number, piece in enumerate(pieces):
            text = piece[_TEXT].decode().replace(SPACE_SIGN, " ")
            piece_type = piece.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                model.ids[text] = number
                (model.scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                model.surfaces.append(text.encode())
            elif piece_type == _BYTE:
                byte = int(text.strip("<>"), 16)
                model.byte_ids[byte] = number
                model.surfaces.append(bytes([byte]))
            else:
                model.surfaces.append(
                    unknown_surface if piece_type == _UNKNOWN else b""
                )
        return model


def _check_supported(
    pieces: list[dict], trainer: dict, normalizer: dict, denormalizer: dict
) -> None:
    piece_types = {piece.get(_KIND, _NORMAL) for piece in pieces}
    checks = {
        "does not merge pieces": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "maps characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "leaves spaces unescaped": not normalizer.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": piece_types
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"This model is not supported: it {', '.join(errors)}.")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: io.BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte - 0x80 + (_read_varint(stream) << 7)
