"""Hash the word n-grams of a batch of texts with Arrow kernels, without building n-gram strings.

Words are dictionary-encoded. Each n-gram is then a pair of indices: its (n-1)-gram prefix and its
last word. CRC-32 is linear, so the checksum of each distinct pair can be derived from the checksums
of its two parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldtoll.llm.arrays import counts_to_offsets

# Word delimiters in lowercased text: all ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPACE_CRC = zlib.crc32(b" ")


@dataclass(frozen=True)
class NgramBatch:
    """Dictionary-encoded n-grams of a single length for a batch of texts."""

    # The hash bucket of each distinct n-gram.
    buckets: np.ndarray
    # The index into `buckets` of each n-gram occurrence, in text order.
    indices: np.ndarray
    # The start offset of each text in `indices`, followed by the end offset of the last text.
    offsets: np.ndarray

    def sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Look up each n-gram's value by bucket and return the sum for each text."""
        ngram_values = pc.take(bucket_values[self.buckets], self.indices).to_numpy()
        return np.diff(counts_to_offsets(ngram_values)[self.offsets])


def hash_ngrams(texts: pa.Array, max_n: int, buckets: int) -> Iterator[NgramBatch]:
    """Yield n-grams of 1 to `max_n` words, bucketed by the CRC-32 of their space-joined words."""
    word_lists = pc.split_pattern_regex(
        pc.ascii_lower(texts).cast(pa.large_binary()), SEPARATORS
    )
    words = pc.list_flatten(word_lists)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
    encoded = pc.dictionary_encode(words.filter(is_nonempty))
    checksums = _WordChecksums(encoded.dictionary)
    word_indices = encoded.indices.to_numpy()
    vocab_size = max(len(encoded.dictionary), 1)
    is_last = np.diff(text_indices, append=-1) != 0

    ends = np.arange(len(text_indices))
    indices = word_indices
    crcs = checksums.of_words
    for length in range(1, max_n + 1):
        if length > 1:
            has_next = ~is_last[ends]
            ends = ends[has_next] + 1
            keys = indices[has_next].astype(np.int64) * vocab_size + word_indices[ends]
            pairs = pc.dictionary_encode(pa.array(keys))
            prefix_ids, last_word_ids = np.divmod(
                pairs.dictionary.to_numpy(), vocab_size
            )
            indices = pairs.indices.to_numpy()
            crcs = checksums.extended(crcs[prefix_ids], last_word_ids)
        offsets = np.searchsorted(text_indices[ends], np.arange(len(texts) + 1))
        yield NgramBatch(crcs % buckets, indices, offsets)


class _WordChecksums:
    """Per-word CRC-32 checksums, with lookup tables to extend a checksum by a space and a word."""

    def __init__(self, words: pa.Array) -> None:
        word_bytes = words.to_numpy(zero_copy_only=False)
        self.of_words = np.fromiter(map(zlib.crc32, word_bytes), np.uint32)
        self._spaced = np.fromiter(
            (zlib.crc32(word, _SPACE_CRC) for word in word_bytes), np.uint32
        )
        lengths = pc.dictionary_encode(pc.binary_length(words))
        tables = [
            _crc_shift_table(length + 1) for length in lengths.dictionary.to_pylist()
        ]
        self._tables = np.array(tables, np.uint32).reshape(-1, 4, 256)
        self._table_of_word = lengths.indices.to_numpy()

    def extended(self, crcs: np.ndarray, words: np.ndarray) -> np.ndarray:
        result = self._spaced[words]
        table_indices = self._table_of_word[words]
        for byte in range(4):
            result ^= self._tables[table_indices, byte, (crcs >> 8 * byte) & 0xFF]
        return result


def _crc_shift_table(length: int) -> np.ndarray:
    """Build a 4 x 256 table of each checksum byte's CRC contribution after `length` more bytes."""
    zeros = bytes(length)
    bit_contributions = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    table = np.zeros((4, 1), np.int64)
    for column in bit_contributions.reshape(4, 8).T:
        table = np.hstack([table, table ^ column[:, None]])
    return table
