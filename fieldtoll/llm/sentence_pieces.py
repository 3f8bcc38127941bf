"""SentencePiece encoding and decoding that exactly follows a given BPE model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8

from fieldtoll.core.columns import quoted
from fieldtoll.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    limit_arrow_batch_size,
)
from fieldtoll.llm.expressions import text_or_empty
from fieldtoll.llm.piece_model import SPACE_SIGN, PieceModel
from fieldtoll.llm.prefix_table import PrefixTable

_MAX_CACHE_BYTES = 8 * 2**20


def encode_pieces(
    df: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Tokenize each text in full and add or replace the `output` column with its token ids.

    No BOS/EOS ids are added and no sampling is applied. Null or empty text yields no ids, and
    invalid UTF-8 bytes are read as U+FFFD. Merges with equal scores are applied leftmost first.
    Runtime is linear in text length, even if the text is a single word. Rows are encoded
    independently, so duplicate rows get identical ids and no shuffle is needed.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(PieceEncoder(model).encode, batches)
        # Python workers are reused across stages and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        output, encode(make_valid_utf8(expr(text_or_empty(text_column))))
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids and add or replace the `output` column with the text.

    An encode/decode round trip preserves the text, except that U+2581 becomes a space. Null lists,
    null ids, control ids and out-of-vocabulary ids decode to the empty string. Each byte that is
    not part of a valid UTF-8 character becomes U+FFFD.
    """
    empty_id = len(model.surfaces)
    initial_surfaces = list(model.surfaces)
    if model.adds_leading_space:
        for token_id in model.ids.values():
            initial_surfaces[token_id] = initial_surfaces[token_id].removeprefix(b" ")
    # Surface forms indexed by id: mid-text forms first, followed by start-of-text forms.
    surfaces = pa.array([*model.surfaces, b"", *initial_surfaces])
    is_nonempty = pc.binary_length(surfaces).to_numpy() > 0
    continuation_ids = [model.byte_ids[byte] for byte in range(0x80, 0xC0)]
    invalid_byte_id = model.byte_ids[0xFF]

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists, empty_id)
        ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids).astype(np.int32)
        # A multi-byte character cannot span an id that decodes to the empty string.
        after_empty = np.flatnonzero(~is_nonempty[ids[:-1]]) + 1
        ids[after_empty[np.isin(ids[after_empty], continuation_ids)]] = invalid_byte_id
        nonempty_indices = np.append(np.flatnonzero(is_nonempty[ids]), len(ids))
        first_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += empty_id + 1
        data, byte_offsets = flatten_bytes(surfaces.take(ids))
        return _decode_utf8(to_binary_array(data, byte_offsets[offsets]))

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(output, decode(quoted(ids_column)))


class PieceEncoder:
    """Per-task encoder that encodes each distinct word in a batch once.

    The earliest words seen are cached across batches, up to `_MAX_CACHE_BYTES`. A word is a span
    between two boundaries that no piece can cross.
    """

    def __init__(self, model: PieceModel) -> None:
        self._table = PrefixTable(model)
        self._separates = _find_boundary_byte_pairs(model)
        self._lead = " " if model.adds_leading_space else ""
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        normalized = pc.replace_substring(texts, SPACE_SIGN, " ")
        prefixed = pc.utf8_replace_slice(normalized, 0, 0, self._lead)
        data, offsets = flatten_bytes(
            pc.if_else(pc.equal(normalized, ""), normalized, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates[data[:-1], data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        ids = self._look_up(to_binary_array(data, bounds).view(pa.string()))
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False)
        new_ids = pa.array(list(map(self._table.encode, new_words)), self._ids.type)
        ids = pa.concat_arrays([self._ids, new_ids])
        if encoded.dictionary.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = encoded.dictionary, ids
        return ids.take(encoded.indices[num_cached:])


def _find_boundary_byte_pairs(model: PieceModel) -> np.ndarray:
    """Return a mask of the byte pairs that are never adjacent within a piece or a character."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in model.scores for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary


def _decode_utf8(blobs: pa.Array) -> pa.Array:
    try:
        return blobs.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (blob.decode(errors="surrogateescape") for blob in blobs.to_pylist())
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped]
        )
