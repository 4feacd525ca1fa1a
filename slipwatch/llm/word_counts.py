"""Corpus-wide word counts. Each batch is pre-aggregated before the shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwatch.llm.batches import Columns, map_slices
from slipwatch.llm.texts import Words, factorize_keys, folded_words


def count_words(texts: DataFrame, categories: str = "LMN") -> DataFrame:
    """Return the ``count`` and ``hash`` of each ``word`` in ``text``, grouped by ``label``.

    Args:
        categories: Unicode categories of word characters; see ``folded_words``.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = folded_words(batch["text"], categories)
        *columns, word_indices = tally(words, batch["label"], np.ones(len(batch)))
        return *columns, words.strings(word_indices)

    partial_counts = map_slices(
        texts, count_batch, "label string, hash bigint, count bigint, word string"
    )
    return partial_counts.groupBy("label", "hash", "word").agg(
        F.sum("count").alias("count")
    )


def tally(
    words: Words, labels: pa.Array, weights: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the label, hash, weighted count and one occurrence index per (label, word) pair.

    ``labels`` and ``weights`` have one entry per text, which applies to all of its words.
    """
    sizes = np.diff(words.bounds)
    encoded_labels = labels.dictionary_encode()
    label_codes = np.repeat(encoded_labels.indices.to_numpy().astype(np.uint64), sizes)
    group_ids, word_indices = factorize_keys(words.hashes + label_codes)
    counts = np.bincount(group_ids, np.repeat(weights, sizes)).astype(np.int64)
    hashes = words.hashes[word_indices].view(np.int64)
    return (
        encoded_labels.dictionary.take(label_codes[word_indices]),
        hashes,
        counts,
        word_indices,
    )


def count_words_per_text(
    words: Words, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the words at ``positions``, which must be in ascending order, per text.

    Return one occurrence index and the count of each text's distinct words, plus per-text offsets.
    """
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    group_ids, word_indices = factorize_keys(
        words.hashes[positions] + text_indices.astype(np.uint64)
    )
    offsets = np.searchsorted(text_indices[word_indices], np.arange(len(words.bounds)))
    return positions[word_indices], np.bincount(group_ids), offsets
