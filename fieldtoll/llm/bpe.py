"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from fieldtoll.core.columns import quoted
from fieldtoll.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    limit_arrow_batch_size,
)
from fieldtoll.llm.expressions import text_or_empty
from fieldtoll.llm.merge_trees import PairRanks, merge_pieces

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for the rank files. A token never spans two matches (pieces).
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fast path: most words are all Latin letters, so they form one piece and skip pre-tokenization.
_SINGLE_PIECE_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_CACHE_BYTES = 6 * 2**20


class Vocabulary:
    """A BPE vocabulary in which each token's rank is its id. Must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # Use the next available id, which decodes to empty bytes.
        self.end_of_document = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.end_of_document + 1)]
        )
        self.pairs = PairRanks(ranks)

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from `TOKENIZER_DIR`."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = [line.split() for line in rank_file.read_bytes().splitlines() if line]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Tokenize each text in full and store the ids in `output_column`, replacing it if it exists.

    No special tokens are used. Null or empty text yields no ids, and invalid UTF-8 is read as
    U+FFFD. When pairs tie on rank, the leftmost merges first. Rows are encoded independently, so
    duplicate rows get identical ids and no shuffle is needed.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(vocabulary).encode, batches)
        # Python workers are reused by other steps and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(output_column, encode(expr(text_or_empty(text_column))))


def decode_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids to bytes in `output_column`, replacing it if it exists.

    Null lists, null ids and out-of-vocabulary ids all decode to empty bytes.
    """
    tokens = vocabulary.tokens
    eod_id = vocabulary.end_of_document

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists, eod_id)
        data, byte_offsets = flatten_bytes(
            tokens.take(np.where((ids < 0) | (ids > eod_id), eod_id, ids))
        )
        return to_binary_array(data, byte_offsets[offsets])

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(output_column, decode(quoted(ids_column)))


class Encoder:
    """Per-task BPE encoder. Encodes each distinct word in a batch once and caches the earliest seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._split = regex.compile(PIECE_PATTERN).findall
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        ids, word_indices, offsets = self._look_up(texts)
        return _concat_lists(ids.take(word_indices), offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing its list of ids."""
        ids, word_indices, offsets = self._look_up(texts)
        token_counts = ids.value_lengths().to_numpy()[word_indices.to_numpy()]
        return np.diff(np.append(0, np.cumsum(token_counts))[offsets])

    def _look_up(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
        """Return token ids per distinct word, each word's dictionary index, and per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        num_cached = len(self._words)
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(dict_array.dictionary[num_cached:])]
        )
        if dict_array.dictionary.nbytes <= _CACHE_BYTES:
            self._words, self._ids = dict_array.dictionary, ids
        return (
            ids,
            dict_array.indices[num_cached:],
            np.searchsorted(word_offsets, text_offsets),
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words. A piece in the vocabulary becomes one token, even if no merges produce it."""
        pieces, offsets = self._pieces(words)
        merged_ids = to_list_array(
            *merge_pieces(*flatten_bytes(pieces), self._vocabulary.pairs)
        )
        exact_ids = pc.index_in(pieces, self._vocabulary.tokens)
        ids = pc.if_else(
            exact_ids.is_valid(),
            to_list_array(exact_ids, np.arange(len(exact_ids) + 1)),
            merged_ids,
        )
        return _concat_lists(ids, offsets)

    def _pieces(self, words: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize `words` and return the flattened pieces with per-word offsets."""
        is_simple = pc.match_substring_regex(
            words.view(pa.string()), _SINGLE_PIECE_PATTERN
        )
        fallback_indices = np.flatnonzero(~is_simple.to_numpy(zero_copy_only=False))
        texts = (
            word.decode(errors="replace")
            for word in words.take(fallback_indices).to_pylist()
        )
        split_words = pa.array(list(map(self._split, texts)), pa.list_(pa.binary()))
        take_indices = np.arange(len(words))
        take_indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        pieces = pa.concat_arrays(
            [to_list_array(words, np.arange(len(words) + 1)), split_words]
        ).take(take_indices)
        return pieces.values, pieces.offsets.to_numpy()


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by `offsets`."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets where text can be split without changing its pre-tokenization.

    Safe boundaries fall before a space that follows non-whitespace, and before a comma or period
    that follows a letter. UTF-8 sequences with lead bytes C3 to DF are two bytes long and are never
    whitespace.
    """
    candidates = np.flatnonzero(
        (data == ord(" ")) | (data == ord(",")) | (data == ord("."))
    )
    candidates = candidates[candidates >= 2]
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    follows_non_space = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    follows_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = follows_letter | (
        follows_non_space & (data[candidates] == ord(" "))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
