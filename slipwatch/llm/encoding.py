"""Corpus tokenisation that encodes each distinct pre-token only once.

A byte-level BPE tokenizer first splits a text with a fixed regex, and never merges across the
splits. Some split points can be detected from the two adjacent characters alone. Texts are split
at these points into *chunks*, nearly all of which are single pre-tokens. A text's token ids are
the concatenation of its chunks' ids.
"""

import codecs
import json
import os
import re
import struct
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from slipwatch.llm.arrays import from_binary_array, to_binary_array
from slipwatch.llm.texts import SEPARATOR_BYTE, Texts

ID_TYPE = "<u4"
ID_BYTES = np.dtype(ID_TYPE).itemsize

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# A worker clears its chunk cache once the estimated size exceeds this limit.
_CACHE_BYTES = 96 << 20
_ENTRY_OVERHEAD_BYTES = 130

# A word of Latin or basic Cyrillic letters, which is a single pre-token in every Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ]+")

# Byte-level vocabularies map printable bytes to Latin-1, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)

_PUNCTUATION = ".,;:!?"
_GAP, _BLANK, _UNSURE, _LETTER, _STOP, _OTHER = range(6)


class EncodedBatch(NamedTuple):
    """Token ids and chunk offsets for a batch of texts.

    Attributes:
        ids: The concatenated token ids of all texts.
        cuts: Chunk offsets into the texts' bytes. Each text separator is a chunk with no ids.
        id_cuts: Chunk offsets into ``ids``.
        firsts: The index of each text's first chunk, followed by the total number of chunks.
    """

    ids: np.ndarray
    cuts: np.ndarray
    id_cuts: np.ndarray
    firsts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Text offsets into ``ids``."""
        return self.id_cuts[self.firsts]


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer does not use standard byte-level splitting, each text is a single chunk.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._is_byte_level = _splits_at_byte_level(json.loads(definition))
        self._is_cut = _build_split_table(self._is_byte_level)
        self._forget()

    def encode(self, texts: Texts) -> EncodedBatch:
        char_classes = texts.classes(_classify_char)[: texts.starts[-1] + 1]
        class_pairs = (char_classes[:-1] * 8 + char_classes[1:]).tobytes()
        byte_offsets = (
            np.flatnonzero(np.frombuffer(class_pairs.translate(self._is_cut), bool)) + 1
        )
        chunks = to_binary_array(texts.data, byte_offsets).dictionary_encode()
        encoded_chunks = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = from_binary_array(
            encoded_chunks.take(chunks.indices), ID_TYPE
        )
        return EncodedBatch(
            ids, byte_offsets, id_offsets, np.searchsorted(byte_offsets, texts.starts)
        )

    def _look_up(self, chunks: list[bytes]) -> pa.Array:
        if self._held > _CACHE_BYTES:
            self._forget()
        get_cached = self._known.get
        packed_ids = [
            ids if (ids := get_cached(c)) is not None else self._learn(c)
            for c in chunks
        ]
        return pa.array(packed_ids, pa.large_binary())

    def _learn(self, chunk: bytes) -> bytes:
        """Encode and cache a chunk. Plain words need only BPE merges, which is several times faster."""
        text = chunk.decode()
        if self._is_byte_level and _PLAIN_WORD.fullmatch(text):
            byte_level_text, _ = codecs.charmap_decode(
                chunk, "strict", _BYTE_TO_UNICODE
            )
            ids = [token.id for token in self._merge(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = self._known[chunk] = struct.pack(f"<{len(ids)}I", *ids)
        self._held += len(chunk) + len(packed_ids) + _ENTRY_OVERHEAD_BYTES
        return packed_ids

    def _forget(self) -> None:
        self._known, self._held = {bytes([SEPARATOR_BYTE]): b""}, 0


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose chunk cache is reused across tasks."""
    return Encoder(definition)


def _classify_char(char: str) -> int:
    if char in " \t\n\r":
        return _BLANK
    if char.isspace() or not char.isprintable():
        return _UNSURE
    return (
        _LETTER
        if char.isascii() and char.isalpha()
        else _STOP if char in _PUNCTUATION else _OTHER
    )


def _build_split_table(split_within_texts: bool) -> bytes:
    """Build a table of the character class pairs to split between, indexed by ``8 * left + right``."""
    should_split = np.zeros((32, 8), bool)
    should_split[_GAP, :] = should_split[:, _GAP] = True
    should_split[[_LETTER, _STOP, _OTHER], _BLANK] = should_split[_LETTER, _STOP] = (
        split_within_texts
    )
    return should_split.tobytes()


def _splits_at_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or settings.get("normalizer"))
        and not any(map(_breaks_chunking, settings["added_tokens"]))
    )


def _breaks_chunking(added: dict) -> bool:
    """Return whether an added token could span a chunk boundary or occur inside a plain word."""
    char_classes = set(map(_classify_char, added["content"]))
    depends_on_context = added["lstrip"] or added["rstrip"] or added["single_word"]
    return (
        depends_on_context
        or bool(char_classes & {_BLANK, _STOP})
        or added["content"].isalpha()
    )
