"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context, and a document's score is
the sum of the log probabilities. The network trains on the entire corpus. Documents are partitioned
into shards of bounded size, tasks train on the shards in parallel, and Spark periodically averages
their weight updates (McDonald, Hall and Mann, 2010).

The network predicts the most frequent words (the *head*) individually and all others as one class
(the *tail*). That class's probability is split among the tail words in proportion to their counts
(Goodman, 2001). Those counts stay in a DataFrame, so the number of tail words is unbounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from slipwatch.llm.arrays import (
    from_binary_array,
    row_sums,
    to_binary_array,
    to_list_array,
)
from slipwatch.llm.batches import (
    Columns,
    doc_id,
    map_partitions,
    map_slices,
    row_key,
    iter_slices,
    sanitized_text,
)
from slipwatch.llm.joins import Salting
from slipwatch.llm.texts import folded_words
from slipwatch.llm.window_network import Trainer, WindowNetwork
from slipwatch.llm.word_counts import count_words, count_words_per_text
from slipwatch.sources.scratch import stage_result

_ID_TYPE = "<i4"
_MIN_SHARDS = 2

# Number of row blocks that weight updates are split into. Each block is aggregated by one task.
_BLOCKS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Attributes:
        vocabulary: Maximum head size. The head holds the most frequent words seen at least twice.
        radius: Number of context words on each side of the masked word.
        width: Dimension of the embeddings and the hidden layer.
        merges: Number of times shard updates are averaged during the single training epoch.
        shard_words: Approximate maximum number of words that one task trains on.
        rate: Learning rate.
        tail_embeddings: Number of hash buckets for embedding tail words used as context.
    """

    vocabulary: int = 50_000
    radius: int = 2
    width: int = 16
    merges: int = 3
    shard_words: int = 8_000_000
    rate: float = 0.2
    tail_embeddings: int = 1 << 17

    def __post_init__(self) -> None:
        if self.vocabulary < 1 or self.tail_embeddings < 1:
            raise ValueError("the head needs a word and the tail an embedding")


@dataclass(frozen=True)
class Vocabulary:
    """An index of head word hashes. Tail words are hashed into the id range after the head."""

    hashes: pd.Index
    tail_embeddings: int
    tail_count: int

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to vocabulary ids."""
        ids = self.hashes.get_indexer(hashes).astype(_ID_TYPE)
        tail_idx = np.flatnonzero(ids < 0)
        ids[tail_idx] = len(self.hashes) + hashes[tail_idx] % self.tail_embeddings
        return ids


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its head vocabulary, and the ``hash`` and ``count`` of each tail word."""

    vocabulary: Vocabulary
    network: WindowNetwork
    tail: DataFrame

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and pseudo-log-likelihood. Call only on the driver."""
        n_words, scores, hashes, freqs = _score_slice(
            texts, self.vocabulary, self.network
        )
        if len(hashes.values):
            hashes_df = self.tail.sparkSession.createDataFrame(
                pa.table({"hash": hashes.values})
            )
            counts = dict(self.tail.join(hashes_df, "hash", "left_semi").collect())
            log_counts = np.log(
                [counts.get(key, 1) for key in hashes.values.to_pylist()]
            )
            scores += row_sums(
                freqs.values.to_numpy() * log_counts, freqs.offsets.to_numpy(), float
            )
        return n_words, scores


def fit_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build the vocabulary and train a masked language model on every word in the corpus.

    Words are lowercased runs of letters and digits. Null and empty texts are ignored, and duplicate
    rows are each counted. A corpus with no words yields a model with an empty vocabulary.
    Partitioning affects the model only if a row has enough duplicates to span several shards.
    """
    vocabulary, counts, tail = _build_vocabulary(docs, training)
    aliases = training.tail_embeddings - 1
    network = WindowNetwork.untrained(
        counts, training.radius, training.width, aliases=aliases
    )
    if len(vocabulary.hashes):
        n_shards = max(
            _MIN_SHARDS, ceil(counts.sum() / (training.merges * training.shard_words))
        )
        encoded = _stage_encoded(docs, vocabulary, training.merges)
        for sharded in _partition_into_shards(encoded, training.merges, n_shards):
            delta = _average_weight_updates(
                _train_shards(sharded, network, training), network
            )
            network = replace(network, weights=network.weights + delta)
    return MaskedModel(vocabulary, network, tail)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``perplexity`` for each input row.

    Text with no words, including null text, has log likelihood 0 and null perplexity. Null ids and
    duplicate rows are preserved. Words not seen in training are given a count of 1.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *_score_slice(batch["text"], *model_bc.value)

    schema = "doc_id bigint, n_words bigint, score double, hash array<bigint>, times array<bigint>"
    partial_df = map_slices(
        docs.select(doc_id(), sanitized_text()), score_batch, schema
    )
    partial_df = stage_result(
        partial_df.withColumn("row", monotonically_increasing_id()), "scores"
    )
    tail_words = partial_df.selectExpr("row", "inline(arrays_zip(hash, times))")
    joined_df = Salting.from_counts(model.tail, "hash", "count").join(
        tail_words, model.tail, by="row"
    )
    log_counts = joined_df.groupBy("row").agg(
        expr("sum(times * ln(count)) AS log_counts")
    )
    scored_df = partial_df.join(log_counts, "row", "left").selectExpr(
        "doc_id", "n_words", "score + coalesce(log_counts, 0) AS log_likelihood"
    )
    return scored_df.withColumn(
        "perplexity", expr("exp(try_divide(-log_likelihood, n_words))")
    )


def _score_slice(
    texts: pa.Array, vocabulary: Vocabulary, network: WindowNetwork
) -> Columns:
    """Return each text's word count, partial score, tail word hashes and their term frequencies.

    The score assumes a corpus count of 1 for each tail word; the caller must add their log counts.
    """
    words = folded_words(texts)
    ids = vocabulary.encode(words.hashes)
    scores = network.log_probabilities(*network.pad(ids, words.bounds))
    tail_idx = np.flatnonzero(ids >= len(vocabulary.hashes))
    scores[tail_idx] -= log(vocabulary.tail_count)
    word_idx, freqs, offsets = count_words_per_text(words, tail_idx)
    tail_columns = to_list_array(words.hashes[word_idx], offsets), to_list_array(
        freqs, offsets
    )
    return np.diff(words.bounds), row_sums(scores, words.bounds, float), *tail_columns


def _build_vocabulary(
    docs: DataFrame, training: TrainingConfig
) -> tuple[Vocabulary, np.ndarray, DataFrame]:
    """Return the vocabulary, head counts followed by the tail total, and per-word tail counts."""
    word_counts = count_words(docs.select(lit("").alias("label"), sanitized_text()))
    words = stage_result(word_counts.select("hash", "count"), "vocabulary")
    # N words have at most sqrt(2N) distinct counts. Use their histogram to filter before sorting.
    histogram = sorted(words.groupBy("count").agg(F.count("*")).collect(), reverse=True)
    ranks = zip(histogram, accumulate(size for _, size in histogram), strict=True)
    min_count = next(
        (count for (count, _), rank in ranks if rank >= training.vocabulary), 0
    )
    candidates = words.where(col("count") >= max(2, min_count))
    head = (
        candidates.orderBy(desc("count"), "hash").limit(training.vocabulary).toArrow()
    )
    hashes = head["hash"].to_numpy()
    counts = head["count"].to_numpy()
    tail = words
    if len(head):
        tied = (col("count") == int(counts[-1])) & (col("hash") > int(hashes[-1]))
        tail = words.where((col("count") < int(counts[-1])) | tied)
    # Add 1 to reserve probability mass for an unseen word.
    tail_count = sum(count * size for count, size in histogram) - int(counts.sum()) + 1
    vocabulary = Vocabulary(
        pd.Index(hashes.view(np.uint64)), training.tail_embeddings, tail_count
    )
    return vocabulary, np.append(counts, tail_count), tail


def _stage_encoded(docs: DataFrame, vocabulary: Vocabulary, n_rounds: int) -> DataFrame:
    """Stage each row's ``ids``, hash (``lot``), training round (``turn``) and unique ``row`` id."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batch: pa.RecordBatch) -> Columns:
        words = folded_words(batch["text"])
        return batch["lot"], to_binary_array(
            vocabulary_bc.value.encode(words.hashes), words.bounds
        )

    row_hash = shiftrightunsigned(xxhash64(row_key()), 1).alias("lot")
    encoded = map_slices(
        docs.select(row_hash, sanitized_text()), encode, "lot bigint, ids binary"
    )
    sharding_columns = {
        "turn": col("lot") % n_rounds,
        "row": monotonically_increasing_id(),
    }
    return stage_result(encoded.withColumns(sharding_columns), "ids", folders="turn")


def _partition_into_shards(
    encoded: DataFrame, n_rounds: int, n_shards: int
) -> Iterator[DataFrame]:
    """Yield each training round's rows with one shard per partition.

    Duplicate rows hash to the same ``lot``, so hot keys are salted.
    """
    salted_df = Salting.measure(encoded, "lot").deal(encoded, by="row")
    shard_id = expr(f"int(pmod(lot DIV {n_rounds} - _salt, {n_shards}))")
    for round_idx in range(n_rounds):
        sharded = salted_df.where(col("turn") == round_idx).repartitionById(
            n_shards, shard_id
        )
        yield sharded.select("lot", "ids").sortWithinPartitions("lot")


def _train_shards(
    sharded: DataFrame, network: WindowNetwork, training: TrainingConfig
) -> DataFrame:
    """Train on each partition and return its updated weight ``rows`` and deltas per ``block``."""
    network_bc = sharded.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trainer = Trainer(network_bc.value, training.rate)
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["ids"])
        ):
            padded, positions = trainer.network.pad(
                *from_binary_array(chunk["ids"], _ID_TYPE)
            )
            rng = np.random.default_rng(chunk["lot"][0].as_py())
            trainer.learn(padded, rng.permutation(positions))
        delta = trainer.network.weights - network_bc.value.weights
        rows = np.flatnonzero(delta.any(axis=1))
        rows = rows[np.argsort(rows % _BLOCKS, kind="stable")]
        offsets = np.searchsorted(rows % _BLOCKS, np.arange(_BLOCKS + 1))
        updates = to_binary_array(delta[rows].ravel(), offsets * training.width)
        yield np.arange(_BLOCKS), to_binary_array(rows, offsets), updates

    return map_partitions(
        sharded, train_partition, "block int, rows binary, changes binary"
    )


def _average_weight_updates(updates: DataFrame, network: WindowNetwork) -> np.ndarray:
    """Average the deltas for each weight row over the shards that updated it."""
    height, width = network.weights.shape

    def unpack(rows: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return from_binary_array(rows, "<i8")[0], from_binary_array(values, "<f4")[
            0
        ].reshape(-1, width)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((height, width))
        shard_counts = np.zeros(height, np.int64)
        for batch in batches:
            rows, values = unpack(batch["rows"], batch["changes"])
            np.add.at(sums, rows, values.astype(float))
            shard_counts += np.bincount(rows, minlength=height)
        rows = np.flatnonzero(shard_counts)
        yield [rows.tobytes()], [
            (sums[rows] / shard_counts[rows, None]).astype("<f4").tobytes()
        ]

    means = map_partitions(
        updates.repartition("block"), average, "rows binary, changes binary"
    )
    rows, values = unpack(
        *(column.combine_chunks() for column in means.toArrow().columns)
    )
    delta = np.zeros_like(network.weights)
    delta[rows] = values
    return delta
