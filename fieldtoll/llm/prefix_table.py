"""Compute a word's BPE tokenization in a single pass, without running the merge loop on it.

Two pieces are compatible if applying BPE to their concatenation returns the same two pieces. A
sequence of pieces is the BPE output if and only if all adjacent pairs are compatible. Each prefix
of a word therefore has one possible last piece: the one that ends there and is compatible with the
last piece of the prefix before it. This holds for any scores, even when they tie or a piece scores
lower than one of its parts.
"""

from __future__ import annotations

from functools import cache, lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

import ahocorasick

from fieldtoll.llm.piece_model import PieceModel

_PAIR_CACHE_SIZE = 2**17


class _MergeState(NamedTuple):
    """One step in a piece's merge sequence: its first and last parts and the next merge's score."""

    first: str
    last: str
    score: float


class PrefixTable:
    """A per-task Aho-Corasick automaton over the pieces, with a cache of pair compatibility."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece in model.scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()
        self._stages = cache(self._trace)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self.compatible)

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids by backtracking through the last pieces of its prefixes."""
        pieces = self.last_pieces(word)
        piece_ids = self._model.ids
        byte_ids = self._model.byte_ids
        token_ids, end = [], len(word)
        while end:
            piece = pieces[end - 1]
            if piece in piece_ids:
                token_ids.append(piece_ids[piece])
            else:
                token_ids.extend(byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return token_ids[::-1]

    def last_pieces(self, word: str) -> list[str]:
        """Return the last piece of the prefix ending at each position.

        Falls back to the single character when no longer piece is compatible.
        """
        # The sentinel at index -1 represents the empty prefix.
        pieces = [*word, ""]
        last_match_end = -1
        is_compatible = self._compatible
        for end, (piece, length) in self._automaton.iter(word):
            if end != last_match_end and is_compatible(pieces[end - length], piece):
                pieces[end], last_match_end = piece, end
        return pieces[:-1]

    def compatible(self, left: str, right: str) -> bool:
        """Return whether BPE produces `right` as a separate piece after `left`, which may be empty.

        Replays the merges of both pieces in score order, breaking ties leftmost first. The pair
        that spans the boundary must never be the next to merge.
        """
        if self._stages(right)[-1].first != right:
            return False
        if not left:
            return True
        left_states = iter(self._stages(left))
        right_states = iter(self._stages(right))
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_score = self._model.scores.get(
                left_state.last + right_state.first, -inf
            )
            if (
                boundary_score > left_state.score
                and boundary_score >= right_state.score
            ):
                return False
            if left_state.score < right_state.score:
                right_state = next(right_states)
            elif left_state.score > -inf:
                left_state = next(left_states)
            else:
                return True

    def _trace(self, piece: str) -> list[_MergeState]:
        parts, states = list(piece), []
        while True:
            scores = [
                self._model.scores.get(left + right, -inf)
                for left, right in pairwise(parts)
            ]
            best_score = max(scores, default=-inf)
            states.append(_MergeState(parts[0], parts[-1], best_score))
            if best_score == -inf:
                return states
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
