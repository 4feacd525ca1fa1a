"""Greedy string tiling of two sequences of word hashes (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from slipwatch.llm.arrays import sizes_to_offsets
from slipwatch.llm.texts import HASH_BASE

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


class Tile(NamedTuple):
    """A run of words shared by an item and a document, with its word offset in each."""

    item_start: int
    doc_start: int
    length: int


class _TilingSequence:
    """Word hashes with their Karp-Rabin prefix sums and a mask of the words already tiled."""

    def __init__(self, words: np.ndarray, positions: np.ndarray):
        self.words = words.view(np.uint64)
        self.positions = positions
        self.marked = np.zeros(len(words), bool)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            self.words * np.full(len(words), HASH_BASE).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(len(words), _INVERSE_BASE).cumprod()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and hashes of all unmarked, contiguous windows of ``length`` words."""
        n_windows = len(self.words) - length + 1
        cum_marked = sizes_to_offsets(self.marked)
        is_contiguous = (
            self.positions[length - 1 :] - self.positions[:n_windows] == length - 1
        )
        starts = np.flatnonzero(
            is_contiguous & (cum_marked[length:] == cum_marked[:n_windows])
        )
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window overlaps no existing tile.

        Earlier tiles are at least as long as the window, so checking its endpoints is sufficient.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_tiles(
    item_words: np.ndarray,
    doc_words: np.ndarray,
    doc_positions: np.ndarray,
    min_length: int,
) -> list[Tile]:
    """Repeatedly tile the longest unmarked match until none has at least ``min_length`` words.

    Ties are broken by position in the item, then in the document. ``doc_words`` may consist of
    excerpts of the document: a tile never spans a gap in ``doc_positions``.
    """
    item = _TilingSequence(item_words, np.arange(len(item_words)))
    doc = _TilingSequence(doc_words, doc_positions)

    def has_no_match(length: int) -> bool:
        item_hashes = set(item.windows(length)[1].tolist())
        return not item_hashes or item_hashes.isdisjoint(
            doc.windows(length)[1].tolist()
        )

    tiles, length = [], min(len(item_words), len(doc_words))
    while length >= min_length:
        if has_no_match(length):
            length = (
                bisect_left(range(length), True, lo=min_length, key=has_no_match) - 1
            )
        if length >= min_length:
            tiles += _mark_matches(item, doc, length)
        length = min(length - 1, int(np.count_nonzero(~item.marked)))
    return tiles


def _mark_matches(
    item: _TilingSequence, doc: _TilingSequence, length: int
) -> list[Tile]:
    doc_starts_by_hash, tiles = defaultdict(deque), []
    for start, hashed in zip(
        *(column.tolist() for column in doc.windows(length)), strict=True
    ):
        doc_starts_by_hash[hashed].append(start)
    for start, hashed in zip(
        *(column.tolist() for column in item.windows(length)), strict=True
    ):
        if not item.is_free(start, length):
            continue
        candidates = doc_starts_by_hash[hashed]
        window = item.words[start : start + length]
        while candidates and not doc.is_free(candidates[0], length):
            candidates.popleft()
        for pos in candidates:
            if doc.is_free(pos, length) and np.array_equal(
                window, doc.words[pos : pos + length]
            ):
                item.marked[start : start + length] = doc.marked[pos : pos + length] = (
                    True
                )
                tiles.append(Tile(start, int(doc.positions[pos]), length))
                break
    return tiles
