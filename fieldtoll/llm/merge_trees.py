"""Apply byte-pair encoding (BPE) merges using one segment tree per piece of text.

A piece's active tokens form a linked list over its byte positions. Each leaf packs the rank of the
pair starting at a position with the position itself, and each internal node stores the minimum of
its children. The root therefore identifies the leftmost pair with the lowest rank. A merge updates
three leaves, so a piece of n bytes takes O(n log n) steps in the worst case.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from fieldtoll.llm.arrays import counts_to_offsets, concat_ranges

# Sentinel for an empty token slot and for the rank of an unmergeable pair. Exceeds any valid rank.
NO_TOKEN = 2**30

_LEAVES_PER_BATCH = 2**17
_MIN_VECTORIZED_PIECES = 16


class PairRanks:
    """Lookup table from a token pair to its merged token. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = {
            ranks[token[:split]] << 31 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._ranks = np.array([*merges.values(), NO_TOKEN])

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 31 | right)]

    @cached_property
    def of_two_bytes(self) -> np.ndarray:
        """The ranks of all pairs of single bytes, indexed by `256 * first + second`."""
        return self.of_many(np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256))

    def of_one(self, left: int, right: int) -> int:
        return self._merges.get(left << 31 | right, NO_TOKEN)

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def merge_pieces(
    data: np.ndarray, offsets: np.ndarray, pair_ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pieces of `data` delimited by `offsets`; return tokens and per-piece offsets."""
    tokens = pair_ranks.of_byte[data]
    lengths = np.diff(offsets)
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        piece_indices = np.flatnonzero(heights == height)
        batch_size = max(1, _LEAVES_PER_BATCH >> height)
        for start in range(0, len(piece_indices), batch_size):
            batch = piece_indices[start : start + batch_size]
            byte_indices = concat_ranges(offsets[batch], lengths[batch])
            tokens[byte_indices] = _merge_forest(
                data[byte_indices], lengths[batch], height, pair_ranks
            )
    is_active = tokens != NO_TOKEN
    return tokens[is_active].astype(np.int32), counts_to_offsets(is_active)[offsets]


def _merge_forest(
    data: np.ndarray, lengths: np.ndarray, height: int, pair_ranks: PairRanks
) -> np.ndarray:
    """Apply all merges to pieces shorter than 2 ** height bytes.

    Each token is stored at its first byte, and its remaining positions hold `NO_TOKEN`.

    Each piece occupies its own slice of the arrays, starting at `base`, with position 0 left empty.
    Merges are vectorized, one per piece per step, while enough pieces are unfinished. The last few
    pieces are finished in a scalar loop.
    """
    width = 1 << height
    bases = np.arange(len(lengths)) * 2 * width
    positions = np.tile(np.arange(2 * width), len(lengths))
    slots = concat_ranges(bases + 1, lengths)
    tokens = np.full(len(positions), NO_TOKEN)
    tokens[slots] = pair_ranks.of_byte[data]
    tree = np.full(len(positions), NO_TOKEN << height)
    ranks = pair_ranks.of_two_bytes[data.astype(int) << 8 | np.roll(data, -1)]
    tree[slots + width] = ranks << height | positions[slots]
    tree[bases + width + lengths] = NO_TOKEN << height
    levels = tree.reshape(-1, 2 * width)
    for level in reversed(range(height)):
        children = levels[:, 2 << level : 4 << level]
        levels[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    state = tree, tokens, positions - 1, positions + 1
    while (
        len(bases := bases[tree[bases + 1] >> height != NO_TOKEN])
        >= _MIN_VECTORIZED_PIECES
    ):
        _merge_least_pair(*state, bases, height, pair_ranks.of_many, np.minimum)
    state_views = tuple(map(memoryview, state))
    for base in bases.tolist():
        while tree[base + 1] >> height != NO_TOKEN:
            _merge_least_pair(*state_views, base, height, pair_ranks.of_one, min)
    return tokens[slots]


def _merge_least_pair(
    tree,
    tokens,
    prev_pos,
    next_pos,
    base,
    height: int,
    rank_fn: Callable,
    min_fn: Callable,
) -> None:
    """Merge the lowest-ranked pair in the piece at `base`, or in each piece if it is an array."""
    root = tree[base + 1]
    merged = root >> height
    left = root & ((1 << height) - 1)
    before = prev_pos[base + left]
    right = next_pos[base + left]
    after = next_pos[base + right]
    tokens[base + left], tokens[base + right] = merged, NO_TOKEN
    next_pos[base + left], prev_pos[base + after] = after, left
    for position, rank in (
        (before, rank_fn(tokens[base + before], merged)),
        (left, rank_fn(merged, tokens[base + after])),
        (right, NO_TOKEN),
    ):
        node = base + (1 << height) + position
        min_key = rank << height | position
        tree[node] = min_key
        for _ in range(height):
            min_key = min_fn(min_key, tree[node ^ 1])
            node = (base + node) >> 1
            tree[node] = min_key
