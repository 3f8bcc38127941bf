"""A computation graph that evaluates partial sums shared by several search items only once.

An item's score is a sum over its terms. Terms that occur in exactly the same items form one leaf.
Operand pairs common to several items are then replaced by a sum node, level by level, to build up
shared subexpressions of any size. The remaining operands are paired until each item has one root.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

# Number of similar-frequency operands to try pairing each operand with. Does not affect scores.
_PAIR_WINDOW = 8

Pair = tuple[int, int]


class TermSharingGraph:
    """Scoring graph for items given as non-empty lists of distinct, zero-based term ids."""

    def __init__(self, items: Sequence[Sequence[int]]) -> None:
        self.leaf_of_term = _assign_leaf_ids(items)
        self.size = int(self.leaf_of_term.max()) + 1
        # The operand pair of each node, by level. Node ids are assigned in this order.
        self.levels: list[np.ndarray] = []
        operands = [
            np.unique(self.leaf_of_term[list(terms)]).tolist() for terms in items
        ]
        for select_pairs in (_find_shared_pairs, _adjacent_pairs):
            while any(pairs := select_pairs(operands)):
                operands = self._add_level(operands, pairs)
        self.roots = np.array([root for (root,) in operands])

    def scores(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        num_documents: int,
    ) -> np.ndarray:
        """Sum per-posting impacts into a score matrix of shape (items, `num_documents`)."""
        sums = np.zeros((self.size, num_documents), np.int64)
        np.add.at(
            sums.ravel(), self.leaf_of_term[terms] * num_documents + documents, impacts
        )
        offset = self.size - sum(map(len, self.levels))
        for level in self.levels:
            np.add(
                sums[level[:, 0]],
                sums[level[:, 1]],
                out=sums[offset : offset + len(level)],
            )
            offset += len(level)
        return sums[self.roots]

    def _add_level(
        self, operands: list[list[int]], pairs: list[list[Pair]]
    ) -> list[list[int]]:
        """Add a node per distinct pair and return each item's operands with its pairs replaced."""
        nodes = {
            pair: self.size + n for n, pair in enumerate(dict.fromkeys(chain(*pairs)))
        }
        self.levels.append(np.array(list(nodes)))
        self.size += len(nodes)
        return [
            sorted(
                set(item_operands)
                .difference(*item_pairs)
                .union(map(nodes.get, item_pairs))
            )
            for item_operands, item_pairs in zip(operands, pairs)
        ]


def _assign_leaf_ids(items: Sequence[Sequence[int]]) -> np.ndarray:
    items_by_term, leaf_ids = defaultdict(list), {}
    for item_id, terms in enumerate(items):
        for term in terms:
            items_by_term[term].append(item_id)
    item_groups = (tuple(items_by_term[term]) for term in range(len(items_by_term)))
    return np.array(
        [leaf_ids.setdefault(item_ids, len(leaf_ids)) for item_ids in item_groups]
    )


def _find_shared_pairs(operands: list[list[int]]) -> list[list[Pair]]:
    """Return each item's disjoint operand pairs that are also selected for another item."""
    operand_counts = Counter(chain(*operands))
    candidates = [list(_candidate_pairs(nodes, operand_counts)) for nodes in operands]
    support = Counter(chain(*candidates))
    selected = []
    for pairs in candidates:
        used_operands = set()
        selected.append([])
        for _, pair in sorted(
            (-support[pair], pair) for pair in pairs if support[pair] > 1
        ):
            if used_operands.isdisjoint(pair):
                used_operands.update(pair)
                selected[-1].append(pair)
    selection_counts = Counter(chain(*selected))
    return [
        [pair for pair in pairs if selection_counts[pair] > 1] for pairs in selected
    ]


def _candidate_pairs(nodes: list[int], counts: Counter) -> Iterator[Pair]:
    shared = sorted(
        (node for node in nodes if counts[node] > 1),
        key=lambda node: (-counts[node], node),
    )
    for distance in range(1, _PAIR_WINDOW + 1):
        yield from zip(shared, shared[distance:])


def _adjacent_pairs(operands: list[list[int]]) -> list[list[Pair]]:
    return [list(zip(nodes[::2], nodes[1::2])) for nodes in operands]
