"""A small neural network that predicts a word from its left and right context.

The context embeddings are concatenated and fed to one hidden layer. The output is a hierarchical
softmax over a Huffman tree (Morin and Bengio, 2005; Mikolov et al., 2013): a word's probability is
the product of the branch probabilities on its path. This is exactly normalised, yet costs about a
dozen dot products per word. Each branch's bias is set from the corpus counts, so an untrained
network is the unigram model, and training only has to learn the effect of the context.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from slipwatch.llm.arrays import (
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
)

# Words are scored in batches of this size so that their paths stay in the CPU cache.
_SCORING_BATCH = 1024

# Most path steps hit the tree's most frequent (*top*) nodes, which use dense matrix products.
_TOP_NODES = 128


class HuffmanTree(NamedTuple):
    """Each word's path as internal ``nodes`` and ``turns`` (1 or -1), at offsets in ``bounds``."""

    bounds: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    biases: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> HuffmanTree:
        n_words = len(counts)
        heap = sorted(zip(counts.tolist(), range(n_words), strict=True))
        parents = np.full(2 * n_words - 1, -1)
        signs = np.ones(2 * n_words - 1, np.float32)
        odds = np.zeros(n_words - 1, np.float32)
        for node in range(n_words - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left] = parents[right] = node
            signs[left], odds[node] = -1, right_count / left_count
            heapq.heappush(heap, (left_count + right_count, n_words + node))

        steps = []
        words = np.arange(n_words)
        nodes = np.arange(n_words)
        while len(words):
            words = words[parents[nodes] >= 0]
            nodes = nodes[parents[nodes] >= 0]
            steps.append((words, nodes))
            nodes = n_words + parents[nodes]
        words, nodes = map(np.concatenate, zip(*steps, strict=True))
        nodes = nodes[np.argsort(words, kind="stable")]
        offsets = sizes_to_offsets(np.bincount(words, minlength=n_words))
        return cls(
            offsets,
            parents[nodes].astype(np.int32),
            signs[nodes],
            np.log(odds)[parents[nodes]],
        )


class _ForwardPass(NamedTuple):
    """Intermediate values from the forward pass.

    ``targets``, ``turns`` and ``margins`` have one row per path step. Steps at top nodes come
    first, and ``cells`` holds their flat indices into the dense logits. ``nodes``, ``step_hidden``
    and ``step_weights`` cover the remaining steps.
    """

    neighbours: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    targets: np.ndarray
    turns: np.ndarray
    margins: np.ndarray
    cells: np.ndarray
    nodes: np.ndarray
    step_hidden: np.ndarray
    step_weights: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """A network over zero-based word ids, followed by any alias ids and then the padding id.

    Attributes:
        radius: Number of context words on each side.
        weights: The embeddings, tree node weights, hidden layer weights and hidden bias, stacked
            in one matrix so that they can be averaged and transferred together.
        aliases: Number of extra ids that are predicted as the last vocabulary word but have their
            own context embeddings.
    """

    tree: HuffmanTree
    radius: int
    weights: np.ndarray
    aliases: int = 0

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        radius: int,
        width: int,
        seed: int = 0,
        aliases: int = 0,
    ) -> WindowNetwork:
        rng = np.random.RandomState(seed)
        input_dim = 2 * radius * width
        blocks = [
            rng.normal(0, 0.1, (len(counts) + aliases + 1, width)),
            np.zeros((len(counts) - 1, width)),
            rng.normal(0, input_dim**-0.5, (input_dim, width)),
            np.zeros((1, width)),
        ]
        return cls(
            HuffmanTree.of(counts),
            radius,
            np.vstack(blocks).astype(np.float32),
            aliases,
        )

    @property
    def n_words(self) -> int:
        return len(self.tree.bounds) - 1

    @property
    def n_embeddings(self) -> int:
        return self.n_words + self.aliases + 1

    def pad(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated texts with padding around each, and every word's position."""
        positions = np.arange(len(ids)) + self.radius * (
            1 + parent_row_indices(np.diff(offsets))
        )
        padded = np.full(
            len(ids) + self.radius * len(offsets), self.n_embeddings - 1, np.int32
        )
        padded[positions] = ids
        return padded, positions

    def log_probabilities(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of the word at each position, with only that word masked."""
        scores = np.zeros(len(positions))
        for start in range(
            0, len(positions) if self.n_words > 1 else 0, _SCORING_BATCH
        ):
            fwd = self.forward(padded, positions[start : start + _SCORING_BATCH])
            step_log_probs = np.minimum(fwd.margins, 0) - np.log1p(
                np.exp(-np.abs(fwd.margins))
            )
            scores[start : start + _SCORING_BATCH] = np.bincount(
                fwd.targets, step_log_probs
            )
        return scores

    def forward(self, padded: np.ndarray, positions: np.ndarray) -> _ForwardPass:
        embeddings, w_lower, w_top, w_hidden, bias = self._blocks
        window_offsets = [
            offset for offset in range(-self.radius, self.radius + 1) if offset
        ]
        neighbours = padded.take(positions[:, None] + window_offsets)
        words = np.minimum(padded.take(positions), self.n_words - 1)
        inputs = embeddings.take(neighbours, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(inputs @ w_hidden + bias)

        starts, sizes = self._stretches.take(words, axis=0).T.reshape(2, -1)
        steps = concat_ranges(starts, sizes)
        targets = np.tile(np.arange(len(positions)), 2).repeat(sizes)
        nodes = self.tree.nodes.take(steps)
        split = sizes[: len(positions)].sum()
        cells = targets[:split] * len(w_top) + (nodes[:split] - len(w_lower))
        nodes = nodes[split:]
        pairs = hidden.take(targets[split:], axis=0), w_lower.take(nodes, axis=0)
        logits = np.concatenate(
            [(hidden @ w_top.T).take(cells), np.einsum("ij,ij->i", *pairs)]
        )
        turns = self.tree.turns.take(steps)
        margins = (logits + self.tree.biases.take(steps)) * turns
        return _ForwardPass(
            neighbours, inputs, hidden, targets, turns, margins, cells, nodes, *pairs
        )

    def gradient(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse log-probability gradient as ``weights`` row indices and values."""
        fwd, (_, w_lower, w_top, w_hidden, _) = (
            self.forward(padded, positions),
            self._blocks,
        )
        split = len(fwd.cells)
        grad_logits = fwd.turns * (1 - np.tanh(fwd.margins / 2)) / 2
        grad_top = np.zeros((len(positions), len(w_top)), np.float32)
        grad_lower = grad_logits[split:, None]
        grad_top.reshape(-1)[fwd.cells] = grad_logits[:split]
        grad_hidden = grad_top @ w_top
        _scatter_add_rows(
            grad_hidden, fwd.targets[split:], grad_lower * fwd.step_weights
        )
        grad_hidden *= 1 - fwd.hidden**2

        rows = np.concatenate([fwd.neighbours.ravel(), self.n_embeddings + fwd.nodes])
        codes, unique_rows = pd.factorize(rows)
        sparse_grads = np.zeros((len(unique_rows), self.weights.shape[1]), np.float32)
        _scatter_add_rows(
            sparse_grads, codes[: fwd.neighbours.size], grad_hidden @ w_hidden.T
        )
        _scatter_add_rows(
            sparse_grads, codes[fwd.neighbours.size :], grad_lower * fwd.step_hidden
        )
        dense_rows = np.arange(self.n_embeddings + len(w_lower), len(self.weights))
        grads = [
            sparse_grads,
            grad_top.T @ fwd.hidden,
            fwd.inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
        ]
        return np.concatenate([unique_rows, dense_rows]), np.vstack(grads)

    @cached_property
    def _blocks(self) -> list[np.ndarray]:
        """Views of ``weights``: embeddings, lower nodes, top nodes, hidden layer and its bias."""
        n_nodes = self.n_words - 1
        ends = self.n_embeddings + np.array([0, max(n_nodes - _TOP_NODES, 0), n_nodes])
        return np.split(self.weights, [*ends, len(self.weights) - 1])

    @cached_property
    def _stretches(self) -> np.ndarray:
        """The start offsets, then the lengths, of each word's top and lower path segments."""
        offsets = self.tree.bounds
        n_lower = row_sums(self.tree.nodes < len(self._blocks[1]), offsets)
        return np.column_stack(
            [offsets[:-1] + n_lower, offsets[:-1], np.diff(offsets) - n_lower, n_lower]
        )


class Trainer:
    """Trains a copy of a network with AdaGrad, using one accumulator per row of weights."""

    def __init__(self, network: WindowNetwork, rate: float, batch_size: int = 512):
        self.network = replace(network, weights=network.weights.copy())
        self._rate, self._batch_size = rate, batch_size
        self._squares = np.full(len(network.weights), 0.1, np.float32)

    def learn(self, padded: np.ndarray, positions: np.ndarray) -> None:
        weights = self.network.weights
        row_dtype = f"V{weights.strides[0]}"
        for start in range(0, len(positions), self._batch_size):
            rows, grads = self.network.gradient(
                padded, positions[start : start + self._batch_size]
            )
            sum_squares = self._squares.take(rows) + np.einsum("ij,ij->i", grads, grads)
            self._squares[rows] = sum_squares
            grads *= (self._rate / np.sqrt(sum_squares))[:, None]
            grads += weights.take(rows, axis=0)
            weights.view(row_dtype).put(rows, grads.view(row_dtype))


def _scatter_add_rows(out: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``rows`` of ``out`` in place, accumulating over duplicate indices."""
    values = values.astype(out.dtype, copy=False)
    if out.shape[1] % 2 == 0:
        # Run time scales with element count, so view each pair of floats as one complex number.
        out, values = (array.view(f"c{2 * array.itemsize}") for array in (out, values))
    flat_indices = np.arange(out.size).reshape(out.shape).take(rows, axis=0)
    np.add.at(out.reshape(-1), flat_indices.ravel(), values.ravel())
