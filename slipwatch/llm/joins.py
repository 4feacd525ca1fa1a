"""Join helpers: salting for skewed keys, and Bloom filters to avoid shuffling non-matching rows."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, struct, xxhash64

from slipwatch.llm.batches import row_key
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.scratch import stage_result

# A key is hot if its rows exceed one split, so the number of splits bounds the number of hot keys.
_SPLITS_PER_TASK = 2
_MAX_SPLITS = 100_000
_MIN_ROWS_PER_SPLIT = 250

# At this many keys per word, the Bloom filter's false positive rate is about one in six.
_KEYS_PER_WORD = 16


@dataclass(frozen=True)
class Salting:
    """A salting plan that spreads the hot values of ``key`` across the tasks of a join.

    Attributes:
        salts: The number of salts for each hot key's hash, or ``None`` if there are no hot keys.
    """

    key: str
    salts: DataFrame | None

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> Salting:
        """Build a plan by counting rows per key. ``df`` should be materialised."""
        return cls._plan(df.groupBy(key).count(), key, "count", df.count())

    @classmethod
    def from_counts(cls, counts: DataFrame, key: str, count_col: str) -> Salting:
        """Build a plan from materialised row counts per key. Repeated keys use their largest count."""
        return cls._plan(
            counts, key, count_col, counts.agg(F.sum(count_col)).first()[0] or 0
        )

    @classmethod
    def _plan(
        cls, counts: DataFrame, key: str, count_col: str, total_rows: int
    ) -> Salting:
        spark = counts.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows_per_split = max(
            total_rows / min(num_partitions * _SPLITS_PER_TASK, _MAX_SPLITS),
            _MIN_ROWS_PER_SPLIT,
        )
        hot_keys = counts.filter(col(count_col) > rows_per_split).select(
            xxhash64(key), count_col
        )
        salts = {
            key_hash: ceil(count / rows_per_split)
            for key_hash, count in sorted(hot_keys.collect())
        }.items()
        return cls(
            key,
            (
                create_local_df(spark, "_hash bigint, _salts int", salts)
                if salts
                else None
            ),
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, by: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup`` on the key, salting hot keys with a hash of column ``by``."""
        if self.salts is None:
            return df.join(lookup, self.key, how)
        replicated_lookup = self._salted(
            lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )
        return (
            self.deal(df, by)
            .join(replicated_lookup, [self.key, "_salt"], how)
            .drop("_salt")
        )

    def deal(self, df: DataFrame, by: str) -> DataFrame:
        """Add a ``_salt`` column, derived from a hash of column ``by`` for hot keys and 0 otherwise."""
        if self.salts is None:
            return df.withColumn("_salt", lit(0))
        return self._salted(df, f"int(pmod(xxhash64({by}), coalesce(_salts, 1)))")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(
            broadcast(self.salts), xxhash64(self.key) == col("_hash"), "left"
        )
        return joined.select(*df.columns, expr(salt_expr).alias("_salt"))


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``2 ** index_bits`` 64-bit words.

    Each hash sets three bits in one word. There are no false negatives; an undersized filter only
    has a higher false positive rate.
    """

    index_bits: int = 20

    @property
    def capacity(self) -> int:
        """The maximum number of keys at which the filter still rejects most non-matching keys."""
        return _KEYS_PER_WORD << self.index_bits

    def words(self, keys: DataFrame, hash_expr: str) -> DataFrame:
        """Build the filter's non-zero words from the values of the SQL expression ``hash_expr``."""
        bitmasks = keys.selectExpr(
            f"{self._word(hash_expr)} AS _word", f"{self._bits(hash_expr)} AS _bits"
        )
        return bitmasks.groupBy("_word").agg(bit_or("_bits").alias("_bits"))

    def narrow(self, df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
        """Keep rows whose ``key`` is in ``keys``, plus false positives, without shuffling ``df``."""
        return self.split(df, keys, key)[0]

    def split(
        self, df: DataFrame, keys: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` may be in ``keys`` and definite non-matches."""
        hash_expr = f"xxhash64({key})"
        might_contain = expr(
            f"_word = {self._word(hash_expr)} AND (~_bits & {self._bits(hash_expr)}) = 0"
        )
        words = broadcast(self.words(keys, hash_expr))
        return df.join(words, might_contain, "left_semi"), df.join(
            words, might_contain, "left_anti"
        )

    def to_array(self, keys: DataFrame, hash_expr: str) -> np.ndarray:
        """Collect the filter into a dense array of words for ``probe``."""
        nonzero_words = self.words(keys, hash_expr).toArrow()
        words = np.zeros(1 << self.index_bits, np.int64)
        words[nonzero_words["_word"].to_numpy()] = nonzero_words["_bits"].to_numpy()
        return words.view(np.uint64)

    def probe(self, words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        probed_words = words[(hashes >> (64 - self.index_bits)).view(np.int64)]
        hits = np.flatnonzero((probed_words >> (hashes & 63)) & 1)
        for shift in (6, 12):
            hits = hits[(probed_words[hits] >> ((hashes[hits] >> shift) & 63)) & 1 == 1]
        return hits

    def _word(self, hash_expr: str) -> str:
        return f"shiftrightunsigned({hash_expr}, {64 - self.index_bits})"

    @staticmethod
    def _bits(hash_expr: str) -> str:
        bits = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return f"({' | '.join(bits)})"


def drop_rejected_rows(
    docs: DataFrame,
    rejected_keys: DataFrame,
    duplicate_keys: DataFrame | None = None,
    bloom: BloomFilter = BloomFilter(),
) -> DataFrame:
    """Drop documents whose ``row_key`` is in ``rejected_keys``, preserving all columns.

    Rows whose key is in ``duplicate_keys`` are deduplicated. If both sets of keys fit within the
    capacity of ``bloom``, only documents that pass the filter are shuffled, and the rest go
    straight to the result from a second scan. Otherwise all documents are joined, which gives the
    same result.
    """
    flagged_keys = rejected_keys.selectExpr("row_key", "true AS rejected")
    if duplicate_keys is not None:
        flagged_keys = flagged_keys.union(
            duplicate_keys.selectExpr("row_key", "false AS rejected")
        )
    flagged_keys = stage_result(flagged_keys, "marks")

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        if duplicate_keys is not None:
            row_number = F.row_number().over(
                Window.partitionBy("row_key").orderBy("row_key")
            )
            df = df.withColumn("copy", row_number).filter("copy = 1")
        return df.join(flagged_keys.filter("rejected"), "row_key", "left_anti").select(
            "document.*"
        )

    keyed_docs = docs.select(row_key(), struct("*").alias("document"))
    if flagged_keys.count() > bloom.capacity:
        return deduplicate_and_filter(keyed_docs)
    candidates, unmatched = bloom.split(keyed_docs, flagged_keys, "row_key")
    return unmatched.select("document.*").union(deduplicate_and_filter(candidates))
