"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from slipwatch.llm.arrays import sizes_to_offsets, mix64, concat_ranges, to_binary_array

# This byte never occurs in UTF-8, so it is a safe separator between texts.
SEPARATOR_BYTE = 0xFF

# The odd base of all polynomial hashes, which are computed modulo 2 ** 64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r\xff" for byte in range(256))


class Texts:
    """Texts in one UTF-8 buffer, with a separator before and after each. Nulls become empty texts.

    Text ``i`` is ``raw[starts[i] : starts[i + 1] - 1]``.
    """

    def __init__(self, column: pa.Array):
        texts = pc.fill_null(column.cast(pa.large_binary()), b"")
        separator = bytes([SEPARATOR_BYTE])
        self.raw = separator.join(
            [b"", *texts.to_numpy(zero_copy_only=False), separator * 8]
        )
        self.data = np.frombuffer(self.raw, np.uint8)
        self.starts = 1 + sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def char_starts(self) -> np.ndarray:
        """The starting byte offset of every character and separator."""
        return np.flatnonzero((self.data & 0xC0) != 0x80)

    def chars_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, counting each separator as one."""
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return the class of the character each byte belongs to. Separators have class 0."""
        ascii_table = bytes(classify(chr(byte)) for byte in range(128)).ljust(
            256, b"\0"
        )
        classes = np.frombuffer(bytearray(self.raw).translate(ascii_table), np.uint8)
        lead_offsets = np.flatnonzero(
            (self.data >= 0xC0) & (self.data != SEPARATOR_BYTE)
        )
        sizes = (
            2 + (self.data[lead_offsets] >= 0xE0) + (self.data[lead_offsets] >= 0xF0)
        )
        codes, uniques = pd.factorize(self._blocks(lead_offsets, sizes))
        class_by_code = np.array(
            [classify(char.decode()) for char in uniques.view("S8")], np.uint8
        )
        classes[concat_ranges(lead_offsets, sizes)] = np.repeat(
            class_by_code[codes], sizes
        )
        return classes

    def runs(self, mask: np.ndarray) -> Words:
        """Return the maximal runs of bytes where ``mask`` is true."""
        boundaries = np.flatnonzero(mask[1:] != mask[:-1])
        return Words(self, boundaries[0::2] + 1, boundaries[1::2] + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        sizes = ends - starts
        hashes = mix64(self._blocks(starts, sizes) + sizes.view(np.uint64) * HASH_BASE)
        multi_block = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[multi_block] - 1) // 8
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        positions = np.repeat(starts[multi_block], n_extra_blocks) + block_offsets
        blocks = self._blocks(
            positions, np.repeat(ends[multi_block], n_extra_blocks) - positions
        )
        block_hashes = mix64(mix64(blocks) + block_offsets.view(np.uint64))
        hashes[multi_block] += np.add.reduceat(
            block_hashes, sizes_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)

    def _blocks(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


@dataclass(frozen=True)
class Words:
    """Word spans in ``texts``, as ascending byte offsets with exclusive ends."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets per text: text ``i`` contains words ``bounds[i] : bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.texts.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        starts = self.starts[indices]
        sizes = self.ends[indices] - self.starts[indices]
        word_bytes = to_binary_array(
            self.texts.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        return word_bytes.cast(pa.string())


def blank_separated_words(column: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    texts = Texts(pc.ascii_lower(column))
    return texts.runs(np.frombuffer(texts.raw.translate(_NON_WHITESPACE_TABLE), bool))


def folded_words(column: pa.Array, categories: str = "LMN") -> Words:
    """Return lowercased runs of the given Unicode categories (default: letters, marks, numbers)."""
    texts = Texts(pc.utf8_lower(column))
    word_mask = texts.classes(lambda char: unicodedata.category(char)[0] in categories)
    return texts.runs(word_mask.view(bool))


def string_hashes(column: pa.Array) -> np.ndarray:
    """Hash each string as if it were a single word."""
    texts = Texts(column)
    return texts.hashes(texts.starts[:-1], texts.starts[1:] - 1)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive words."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= HASH_BASE
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(keys)
    index_by_code = np.empty(len(uniques), np.int64)
    index_by_code[codes] = np.arange(len(keys))
    return codes, index_by_code
