"""A linear-chain conditional random field (CRF) with boolean labels.

The score of a label sequence is the sum of the feature weights of its true items, plus a transition
weight for each adjacent pair. The edge kind (0 or 1) selects which transition matrix applies.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby, repeat
from typing import NamedTuple

import numpy as np

_NO_EDGE = 2


class LabelledChain(NamedTuple):
    features: list[list[str]]
    edge_kinds: list[int]
    labels: list[bool]


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF model. `transitions[kind][previous][current]` scores adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], edge_kinds: Sequence[int]
    ) -> list[bool]:
        """Find the best labels with Viterbi. Unknown features are ignored; ties resolve to false."""
        best_false = best_true = 0.0
        backpointers = []
        for feature_names, kind in zip(features, edge_kinds):
            from_false, from_true = (
                self.transitions[kind] if backpointers else ((0, 0), (0, 0))
            )
            to_false = best_false + from_false[0], best_true + from_true[0]
            to_true = best_false + from_false[1], best_true + from_true[1]
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            best_false = max(to_false)
            best_true = max(to_true) + sum(
                map(self.weights.get, feature_names, repeat(0.0))
            )
        label, labels = best_true > best_false, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ChainCrf:
        return cls(**json.loads(text))


def fit_crf(
    chains: Sequence[LabelledChain], num_steps: int = 120, l2_penalty: float = 0.3
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with full-batch Adam."""
    feature_names = sorted(
        {name for chain in chains for item in chain.features for name in item}
    )
    if not feature_names:
        raise ValueError("There is nothing labelled to learn from.")
    batches = _batch_by_length(chains)
    positions, feature_ids, kinds, labels = _flatten_batches(
        batches, {name: i for i, name in enumerate(feature_names)}
    )
    shapes = [(len(batch), len(batch[-1].labels), 2, 2) for batch in batches]
    batch_ends = np.cumsum([batch_size * seq_len for batch_size, seq_len, *_ in shapes])
    observed = np.zeros((len(kinds), 2, 2))
    observed[np.arange(len(kinds)), np.roll(labels, 1), labels] = 1

    parameters = np.zeros(len(feature_names) + 8)
    weights = parameters[:-8]
    transitions = parameters[-8:].reshape(2, 2, 2)
    first_moment = second_moment = 0.0
    for step in range(1, num_steps + 1):
        scores = np.concatenate([transitions, np.zeros((1, 2, 2))])[kinds]
        scores[..., 1] += np.bincount(positions, weights[feature_ids], len(kinds))[
            :, None
        ]
        marginals = map(
            _edge_marginals, map(np.reshape, np.split(scores, batch_ends), shapes)
        )
        residuals = observed - np.concatenate(
            [batch.reshape(-1, 2, 2) for batch in marginals]
        )
        feature_grad = np.bincount(
            feature_ids, residuals[..., 1].sum(1)[positions], len(feature_names)
        )
        transition_grad = [residuals[kinds == kind].sum(0) for kind in (0, 1)]
        gradient = np.append(feature_grad, transition_grad) - l2_penalty * parameters
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters += (
            0.3
            * (1 - step / (num_steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return ChainCrf(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def _batch_by_length(chains: Sequence[LabelledChain]) -> list[list[LabelledChain]]:
    """Bucket chains by length. In each batch, the longest is last and under twice the shortest."""
    sorted_chains = sorted(
        (chain for chain in chains if chain.labels), key=lambda chain: len(chain.labels)
    )
    buckets = groupby(sorted_chains, lambda chain: len(chain.labels).bit_length())
    return [list(batch) for _, batch in buckets]


def _flatten_batches(
    batches: list[list[LabelledChain]], feature_to_id: dict[str, int]
) -> tuple[np.ndarray, ...]:
    """Return each feature occurrence's position and id, and each position's edge kind and label.

    Chains are padded to the longest in their batch. Padding positions have no features or edges, so
    they do not contribute to the gradient.
    """
    occurrences, kinds, labels = [], [], []
    for batch in batches:
        for chain in batch:
            for position, item in enumerate(chain.features, len(labels)):
                occurrences += [(position, feature_to_id[name]) for name in item]
            pad_length = len(batch[-1].labels) - len(chain.labels)
            kinds += [_NO_EDGE, *chain.edge_kinds[1:], *[_NO_EDGE] * pad_length]
            labels += [*chain.labels, *[False] * pad_length]
    return *np.array(occurrences).T, np.array(kinds), np.array(labels, int)


def _edge_marginals(scores: np.ndarray) -> np.ndarray:
    """Compute the (previous, current) label marginals at each position with forward-backward."""
    factors = np.exp(scores - scores.mean((2, 3), keepdims=True))
    forward, backward = np.ones((2, *scores.shape[:3]))
    for t in range(1, scores.shape[1]):
        alpha = np.einsum("pa,pab->pb", forward[:, t - 1], factors[:, t - 1])
        beta = np.einsum("pab,pb->pa", factors[:, -t], backward[:, -t])
        forward[:, t] = alpha / alpha.sum(1, keepdims=True)
        backward[:, -t - 1] = beta / beta.sum(1, keepdims=True)
    joint = forward[..., None] * factors * backward[..., None, :]
    return joint / joint.sum((2, 3), keepdims=True)
