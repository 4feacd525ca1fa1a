"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from slipwatch.llm.arrays import mix64
from slipwatch.llm.texts import HASH_BASE, blank_separated_words, window_hashes

# Gather ranks for this many shingles at a time so that they fit in the CPU cache.
_BLOCK = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures of any length from just two permutations.

    The first permutation maps a set to random positions in the universe. Signature value ``k`` is
    the set's minimum rank under the second permutation, circularly shifted by ``k`` positions. An
    element's ranks for the whole signature are therefore contiguous in one table.

    Attributes:
        bands: Number of LSH bands. Two sets are candidates if all values in any one band match.
        rows: Number of signature values per band.
        universe_bits: Shingle hashes are mapped to ``2 ** universe_bits`` positions.
    """

    bands: int = 32
    rows: int = 4
    universe_bits: int = 20
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in no band."""
        return (1 - similarity**self.rows) ** self.bands

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a set of hashes. An empty set's values exceed every rank."""
        permutation, shifted_ranks = _permutations(self)
        positions = permutation[(shingles >> (64 - self.universe_bits)).view(np.int64)]
        min_ranks = np.full(self.bands * self.rows, len(permutation), np.int32)
        for start in range(0, len(positions), _BLOCK):
            np.minimum(
                min_ranks,
                shifted_ranks[positions[start : start + _BLOCK]].min(axis=0),
                out=min_ranks,
            )
        return min_ranks

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket per signature and band by hashing the band's index and values."""
        banded = signatures.astype(np.uint64).reshape(-1, self.bands, self.rows)
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64) * HASH_BASE
        for row in range(self.rows):
            buckets = mix64(buckets + banded[:, :, row])
        return buckets


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    words = blank_separated_words(texts)
    shingle_hashes = window_hashes(words.hashes, shingle_size)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            yield window_hashes(words.hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            duplicates = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            yield (
                np.delete(sorted_hashes, duplicates)
                if len(duplicates)
                else sorted_hashes
            )


@lru_cache(maxsize=1)
def _permutations(minhash: CirculantMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a circular view of the second whose row ``i`` starts at ``i``."""
    rng = np.random.RandomState(minhash.seed)
    size = 1 << minhash.universe_bits
    permutation, ranks = (rng.permutation(size).astype(np.int32) for _ in range(2))
    num_hashes = minhash.bands * minhash.rows
    return permutation, sliding_window_view(
        np.resize(ranks, size + num_hashes - 1), num_hashes
    )
