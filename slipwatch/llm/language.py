"""Word-based language identification with character n-gram backoff.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
(OOV) word is scored by its longest character n-grams seen in any language. A text's score is the
mean over its words (Jauhiainen, Lindén and Jauhiainen, 2016). Words are lowercased runs of
letters.

The model keeps every word and n-gram in the training data. Common features are broadcast to the
executors, and rare features are looked up with joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from slipwatch.llm.arrays import (
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
)
from slipwatch.llm.batches import (
    Columns,
    doc_id,
    map_partitions,
    map_slices,
    iter_slices,
    sanitized_text,
)
from slipwatch.llm.joins import Salting
from slipwatch.llm.texts import Texts, Words, factorize_keys, folded_words
from slipwatch.llm.word_counts import count_words, tally, count_words_per_text
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.scratch import stage_result

UNDETERMINED = "und"

_LETTERS_AND_MARKS = "LM"

# A feature unseen in a language is scored as _PENALTY times rarer than a single occurrence in the
# largest per-language training corpus. That corpus's feature count is floored at _MIN_TOTAL_COUNT.
_PENALTY = 10
_MIN_TOTAL_COUNT = 500_000

# Sampling this fraction of rows is enough to detect hot keys. The join itself uses all rows.
_PLANNING_FRACTION = 0.05


@dataclass(frozen=True)
class _FrequencyTable:
    """Lookup table of common words, or of common n-grams of one length.

    Each feature has one entry per language it occurs in. A *gain* is a log frequency relative to
    that of a feature unseen in the language.
    """

    hashes: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> _FrequencyTable:
        entries = entries.sort_by("hash")
        hashes, starts = np.unique(entries["hash"].to_numpy(), return_index=True)
        columns = entries["language"].to_numpy(), entries["gain"].to_numpy()
        return cls(
            pd.Index(hashes.view(np.uint64)), np.append(starts, len(entries)), *columns
        )

    def add(self, sums: np.ndarray, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Add feature gains to ``rows`` of ``sums`` in place, and return a mask of features found."""
        indices = self.hashes.get_indexer(hashes)
        is_known = indices >= 0
        rows, indices = rows[is_known], indices[is_known]
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        entry_indices = concat_ranges(self.bounds[indices], sizes)
        rows = np.repeat(rows, sizes)
        flat_indices = rows * sums.shape[1] + self.languages[entry_indices]
        np.add.at(sums.reshape(-1), flat_indices, self.gains[entry_indices])
        return is_known


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, with frequencies of words (length 0) and n-grams (length ``n``).

    Attributes:
        frequencies: Features that are common in at least one language, indexed by length.
        rare: The ``length``, ``hash``, ``word`` (null for n-grams) and ``gains`` of all other features.
    """

    languages: tuple[str, ...]
    frequencies: tuple[_FrequencyTable, ...]
    rare: DataFrame

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's language and score using ``identify_languages``. Driver only."""
        table = pa.table({"doc_id": np.arange(len(texts)), "text": texts})
        docs = self.rare.sparkSession.createDataFrame(table)
        predictions = identify_languages(docs, self).toArrow().sort_by("doc_id")
        return (
            predictions["lang_pred"].combine_chunks(),
            predictions["score"].to_numpy(),
        )


def fit_languages(
    docs: DataFrame,
    label_col: str = "lang",
    max_ngram_length: int = 5,
    min_frequency: float = 2e-6,
    max_entries: int = 10_000_000,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of all rows with a non-null ``label_col``.

    Args:
        min_frequency: A feature is common if it reaches this relative frequency among features of
            its type in any language. At most ``1 / min_frequency`` features do so per type and
            language. This affects performance, not scores.
        max_entries: Limit on the common feature entries broadcast to every executor, at about 30
            bytes each. A very large number of languages can exceed it, in which case the job fails
            and asks for a higher ``min_frequency``.
    """
    texts = docs.select(col(label_col).cast("string").alias("label"), sanitized_text())
    words = stage_result(
        count_words(texts.dropna(), _LETTERS_AND_MARKS), "language-words"
    )
    ngrams = stage_result(_count_ngrams(words, max_ngram_length), "language-ngrams")
    counts = ngrams.unionByName(
        words.withColumn("length", lit(0)), allowMissingColumns=True
    )

    totals = (
        counts.groupBy("length", "label").sum("count").limit(max_entries + 1).collect()
    )
    languages = tuple(sorted({row.label for row in totals}))
    language_ids = {language: index for index, language in enumerate(languages)}
    max_totals = [_MIN_TOTAL_COUNT] * (max_ngram_length + 1)
    for length, _, total in totals:
        max_totals[length] = max(max_totals[length], total)
    ddl = "length int, label string, total bigint, language int, largest bigint"
    totals = [(*row, language_ids[row.label], max_totals[row.length]) for row in totals]
    totals = broadcast(create_local_df(docs.sparkSession, ddl, totals))
    frequency = col("count") / col("total")
    entry = struct("language", log(frequency * col("largest") * _PENALTY))
    features = counts.join(totals, ["length", "label"]).groupBy(
        "length", "hash", "word"
    )
    features = features.agg(
        map_from_entries(collect_list(entry)).alias("gains"),
        (F.max(frequency) >= min_frequency).alias("common"),
    )
    features = stage_result(features, "language-features")
    common = features.where("common")
    common = common.select("length", "hash", explode("gains").alias("language", "gain"))
    if common.count() > max_entries:
        raise ValueError(
            f"the model has over {max_entries} entries; raise min_frequency"
        )
    entries = common.toArrow()
    by_length = (
        entries.filter(pc.field("length") == n) for n in range(max_ngram_length + 1)
    )
    frequencies = tuple(map(_FrequencyTable.of, by_length))
    return LanguageModel(
        languages, frequencies, features.where("NOT common").drop("common")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row.

    The score is the predicted language's per-word likelihood, normalised across languages.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    is empty. Ties are broken alphabetically by language. Null ids and duplicate rows are preserved.
    """
    if not model.languages:
        return docs.select(
            doc_id(), lit(UNDETERMINED).alias("lang_pred"), expr("0D AS score")
        )
    texts = _stage_common_words(docs, model)
    partial_scores = texts.selectExpr(
        "row", "doc_id", "n_words", "1L AS times", "gains"
    )
    partial_scores = partial_scores.unionByName(
        _score_uncommon_words(texts, model), allowMissingColumns=True
    )
    passthrough_cols = (F.max(name).alias(name) for name in ("doc_id", "n_words"))
    scores = partial_scores.groupBy("row").agg(
        *passthrough_cols, _sum_weighted_gains(model)
    )
    language = element_at(
        lit(list(model.languages)), expr("int(array_position(gains, top))")
    )
    confidence = expr(
        "1 / aggregate(gains, 0D, (odds, gain) -> odds + exp((gain - top) / n_words))"
    )
    return scores.withColumn("top", array_max("gains")).select(
        "doc_id",
        when(col("n_words") > 0, language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(col("n_words") > 0, confidence).otherwise(0.0).alias("score"),
    )


def _stage_common_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Stage each row's ``gains`` from common words, along with its remaining words and their counts.

    The remaining words are in ``word`` and their counts in ``times``. ``n_words`` is 0 if and only
    if the text contains no letters.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.frequencies[0])
    num_languages = len(model.languages)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words = folded_words(batch["text"], _LETTERS_AND_MARKS)
        codes, unique_indices = factorize_keys(words.hashes)
        gains = np.zeros((len(unique_indices), num_languages))
        is_common = broadcast_table.value.add(
            gains, words.hashes[unique_indices], np.arange(len(unique_indices))
        )
        gains_by_language = np.ascontiguousarray(gains.T)
        sums = np.column_stack(
            [row_sums(row[codes], words.bounds, float) for row in gains_by_language]
        )
        uncommon_indices, counts, offsets = count_words_per_text(
            words, np.flatnonzero(~is_common[codes])
        )
        uncommon_words = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), words.strings(uncommon_indices)
        )
        has_letter = pc.fill_null(
            pc.match_substring_regex(batch["text"], r"\pL"), False
        )
        num_words = np.where(has_letter, np.maximum(np.diff(words.bounds), 1), 0)
        return (
            batch["doc_id"],
            num_words,
            _matrix_to_list_array(sums),
            uncommon_words,
            to_list_array(counts, offsets),
        )

    ddl = "n_words bigint, gains array<double>, word array<string>, times array<bigint>"
    texts = map_slices(
        docs.select(doc_id(), sanitized_text()), score_batch, f"doc_id bigint, {ddl}"
    )
    return stage_result(
        texts.withColumn("row", monotonically_increasing_id()), "language-texts"
    )


def _score_uncommon_words(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``gains`` from rare and OOV words, with their weights in ``times``."""
    word_counts = texts.selectExpr("row", "inline(arrays_zip(word, times))")
    rare_words = model.rare.where("length = 0").select("word", "gains")
    salting = Salting.measure(word_counts.sample(_PLANNING_FRACTION, seed=0), "word")
    word_gains = salting.join(word_counts, rare_words, by="row", how="left")
    word_gains = word_gains.groupBy(
        "row", expr("if(gains IS NULL, word, NULL) AS unseen")
    )
    word_gains = word_gains.agg(
        F.sum("times").alias("times"), _sum_weighted_gains(model)
    )
    word_gains = stage_result(word_gains, "language-found")
    oov_words = word_gains.where("unseen IS NOT NULL").selectExpr(
        "row", "times", "unseen AS word"
    )
    # Use a hash as a surrogate key to avoid copying the word for each of its n-grams.
    oov_words = oov_words.withColumn("key", xxhash64("word"))
    backoff_gains = _score_with_ngram_backoff(
        oov_words.select("key", "word").distinct(), model
    )
    oov_gains = (
        Salting.measure(oov_words, "key")
        .join(oov_words, backoff_gains, by="row")
        .drop("key", "word")
    )
    rare_gains = word_gains.where("unseen IS NULL").selectExpr(
        "row", "1L AS times", "gains"
    )
    return rare_gains.unionByName(oov_gains)


def _score_with_ngram_backoff(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the mean ``gains`` of each word's longest known n-grams, if it has any, by ``key``."""
    broadcast_tables = words.sparkSession.sparkContext.broadcast(model.frequencies[1:])
    num_languages = len(model.languages)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for remaining in (
            batch[rows] for batch in batches for rows in iter_slices(batch["word"])
        ):
            for length in range(len(broadcast_tables.value), 0, -1):
                ngrams = _extract_char_ngrams(remaining["word"], length)
                sums = np.zeros((len(remaining), num_languages))
                sizes = np.diff(ngrams.bounds)
                is_common = broadcast_tables.value[length - 1].add(
                    sums, ngrams.hashes, parent_row_indices(sizes)
                )
                num_common = row_sums(is_common, ngrams.bounds)
                uncommon_hashes = to_list_array(
                    ngrams.hashes[~is_common], sizes_to_offsets(sizes - num_common)
                )
                yield remaining["key"], np.full(
                    len(remaining), length
                ), num_common, _matrix_to_list_array(sums), uncommon_hashes
                remaining = remaining.filter(num_common == 0)

    ddl = "key bigint, length int, known bigint, gains array<double>, others array<bigint>"
    partial_scores = stage_result(
        map_partitions(words, score_partition, ddl), "language-unseen"
    )
    uncommon_ngrams = partial_scores.selectExpr(
        "key", "length", "1L AS known", "explode(others) AS hash"
    )
    rare_ngrams = model.rare.where("length > 0").select("hash", "gains")
    rare_gains = (
        Salting.measure(uncommon_ngrams, "hash")
        .join(uncommon_ngrams, rare_ngrams, by="key")
        .drop("hash")
    )
    rare_gains = rare_gains.withColumn(
        "gains", array(*(col("gains")[i] for i in range(num_languages)))
    )
    partial_scores = (
        partial_scores.drop("others")
        .unionByName(rare_gains)
        .withColumn("times", lit(1))
    )
    sums = partial_scores.groupBy("key", "length").agg(
        F.sum("known").alias("known"), _sum_weighted_gains(model)
    )
    mean_gains = expr("max_by(transform(gains, gain -> gain / known), length) AS gains")
    return sums.where("known > 0").groupBy("key").agg(mean_gains)


def _sum_weighted_gains(model: LanguageModel) -> Column:
    """Sum ``times * gains`` per language. ``gains`` may be an array or a map column."""
    sums = (
        f"coalesce(sum(times * gains[{i}]), 0)" for i in range(len(model.languages))
    )
    return expr(f"array({', '.join(sums)}) AS gains")


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _count_ngrams(words: DataFrame, max_length: int) -> DataFrame:
    """Derive corpus n-gram counts from word counts. N-grams never cross word boundaries."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["word"])
        ):
            for length in range(1, max_length + 1):
                ngrams = _extract_char_ngrams(chunk["word"], length)
                *columns, unique_indices = tally(
                    ngrams, chunk["label"], chunk["count"].to_numpy()
                )
                yield np.full(len(unique_indices), length), *columns

    partial_counts = map_partitions(
        words, count_partition, "length int, label string, hash bigint, count bigint"
    )
    return partial_counts.groupBy("length", "label", "hash").agg(
        F.sum("count").alias("count")
    )


def _extract_char_ngrams(words: pa.Array, length: int) -> Words:
    """Extract each word's character n-grams, padding both ends with a space if ``length`` > 1."""
    padding = " " if length > 1 else ""
    texts = Texts(
        pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    )
    char_offsets = texts.chars_before(texts.starts)
    starts = concat_ranges(
        char_offsets[:-1], np.maximum(np.diff(char_offsets) - length, 0)
    )
    return Words(texts, texts.char_starts[starts], texts.char_starts[starts + length])
