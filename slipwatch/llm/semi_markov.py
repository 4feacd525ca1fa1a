"""Dynamic programming over segmentations for a semi-Markov CRF (Sarawagi and Cohen, 2004).

A segmentation covers the tokens with entities (typed candidate segments) and single *outside*
tokens. Its score is the sum of the entity scores and the transition scores between adjacent labels.
Outside is the last label. Its emission and self-transition scores are zero, so tokens between
candidates can be skipped and each *connected component* of overlapping or adjacent candidates is
an independent subproblem. All components are solved together, one token boundary per step.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from slipwatch.llm.arrays import sizes_to_offsets, concat_ranges

# A finite substitute for negative infinity, so subtracting it from itself does not give NaN.
_LOG_ZERO = -1e30

# Per epoch: the fraction of accumulated squared gradients dropped, and the learning rate multiplier.
_RMSPROP_UPDATE_RATE = 0.3
_LEARNING_RATE_DECAY = 0.95


class Lattice:
    """A graph with the token boundaries of all components as nodes and possible segments as edges.

    Args:
        starts: The start token index of each candidate, in ascending order.
        ends: The exclusive end token index of each candidate.
    """

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        max_ends = np.maximum.accumulate(ends)
        is_new_component = np.append(True, starts[1:] > max_ends[:-1])
        component_ids = np.cumsum(is_new_component) - 1
        offsets = starts[is_new_component]
        n_tokens = (
            max_ends[np.append(is_new_component[1:], True)] - offsets + 1
        )  # Add a trailing outside token.
        nodes = sizes_to_offsets(n_tokens + 1)
        self._firsts = nodes[:-1]
        self._lasts = nodes[1:] - 1
        self._depth = concat_ranges(0, n_tokens + 1)

        shift = (self._firsts - offsets)[component_ids]
        outside = concat_ranges(self._firsts, n_tokens)
        sources = np.append(starts + shift, outside)
        targets = np.append(ends + shift, outside + 1)
        self._order = np.lexsort((targets, self._depth[targets]))
        self._sources, self._targets = sources[self._order], targets[self._order]
        self._candidates = len(starts)

    def best(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate indices and types of the best segmentation (Viterbi decoding)."""
        edge_scores, alpha, entry_scores = self._forward(
            scores, transitions, np.maximum
        )
        edges, labels = np.nonzero(edge_scores == alpha[self._targets])
        best_edge = np.zeros(alpha.shape, np.int64)
        best_edge[self._targets[edges], labels] = edges

        types = np.full(len(self._order), -1)
        nodes = self._lasts
        labels = np.full(len(self._lasts), len(transitions) - 1)
        while len(nodes):
            edges = best_edge[nodes, labels]
            types[self._order[edges]] = labels
            has_predecessor = self._depth[self._sources[edges]] > 0
            nodes = self._sources[edges[has_predecessor]]
            labels = (alpha[nodes] + transitions.T[labels[has_predecessor]]).argmax(
                axis=1
            )
        selected = np.flatnonzero(types[: self._candidates] >= 0)
        return selected, types[selected]

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return marginal probabilities by candidate and type, and expected transition counts."""
        edge_scores, alpha, entry_scores = self._forward(
            scores, transitions, np.logaddexp
        )
        end_probs = np.zeros(alpha.shape)
        start_probs = np.zeros(alpha.shape)
        end_probs[self._lasts, -1] = 1
        marginals = np.zeros(edge_scores.shape)
        transition_counts = np.zeros(transitions.shape)
        for edges, nodes, _ in reversed(list(self._steps())):
            prev_probs = np.exp(
                alpha[nodes, :, None] + transitions - entry_scores[nodes, None, :]
            )
            transition_probs = prev_probs * start_probs[nodes, None, :]
            transition_counts += transition_probs.sum(axis=0)
            end_probs[nodes] += transition_probs.sum(axis=2)
            targets = self._targets[edges]
            edge_probs = end_probs[targets] * np.exp(
                edge_scores[edges] - alpha[targets]
            )
            np.add.at(start_probs, self._sources[edges], edge_probs)
            marginals[self._order[edges]] = edge_probs
        transition_counts[-1] += start_probs[self._firsts].sum(axis=0)
        return marginals[: self._candidates, :-1], transition_counts

    def _steps(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield, per depth, the incoming edges, their target nodes and each node's first edge."""
        depths = self._depth[self._targets]
        for start, end in pairwise(
            np.searchsorted(depths, np.arange(1, depths[-1] + 2))
        ):
            yield slice(start, end), *np.unique(
                self._targets[start:end], return_index=True
            )

    def _forward(
        self, scores: np.ndarray, transitions: np.ndarray, combine: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute forward scores per label: through each edge, into each node and out of it."""
        edge_scores = np.full((len(self._order), len(transitions)), _LOG_ZERO)
        edge_scores[: self._candidates, :-1], edge_scores[self._candidates :, -1] = (
            scores,
            0,
        )
        edge_scores = edge_scores[self._order]
        alpha, entry_scores = np.full(
            (2, len(self._depth), len(transitions)), _LOG_ZERO
        )
        entry_scores[self._firsts] = transitions[-1]
        for edges, nodes, edge_offsets in self._steps():
            edge_scores[edges] += entry_scores[self._sources[edges]]
            alpha[nodes] = combine.reduceat(edge_scores[edges], edge_offsets)
            entry_scores[nodes] = combine.reduce(
                alpha[nodes, :, None] + transitions, axis=1
            )
        return edge_scores, alpha, entry_scores


def fit_weights(
    lattice: Lattice,
    features: np.ndarray,
    gold: np.ndarray,
    epochs: int = 40,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transitions with RMSProp, maximising L2-penalised conditional log-likelihood.

    Args:
        features: The feature IDs of each candidate, where 0 means no feature.
        gold: Boolean ground-truth labels, indexed by candidate and entity type.
    """
    n_features = features.max() + 1
    n_types = gold.shape[1]
    weights = np.zeros((n_features, n_types))
    transitions = np.zeros((n_types + 1, n_types + 1))
    _, gold_counts = lattice.expectations(np.where(gold, 50.0, _LOG_ZERO), transitions)
    sq_grads = [np.ones(weights.shape), np.ones(transitions.shape)]
    for _ in range(epochs):
        scores = sum(weights.take(column, axis=0) for column in features.T)
        marginals, expected_counts = lattice.expectations(scores, transitions)
        errors = (
            np.repeat(residuals, features.shape[1])
            for residuals in (gold - marginals).T
        )
        weight_grad = np.column_stack(
            [np.bincount(features.ravel(), error) for error in errors]
        )
        grads = weight_grad, gold_counts - expected_counts
        for params, grad, sq_grad in zip(
            (weights, transitions), grads, sq_grads, strict=True
        ):
            grad -= l2_penalty * params
            sq_grad += grad**2 - _RMSPROP_UPDATE_RATE * sq_grad
            params += learning_rate * grad / np.sqrt(sq_grad + 1)
        weights[0] = transitions[-1, -1] = 0
        learning_rate *= _LEARNING_RATE_DECAY
    return weights, transitions
