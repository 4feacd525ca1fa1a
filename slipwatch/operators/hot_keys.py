"""Mitigate data skew by detecting hot keys and splitting their rows into slices.

A window sorts all rows of a key in one task, and adaptive query execution (AQE) cannot split it.
One shared login or placeholder patient would then create a straggler task. This module detects
such keys from a small sample and range-partitions their rows on the window's ordering column.
``operators.sequences`` propagates window state across slice boundaries, so the sample affects
only how the work is distributed and never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, rand

from slipwatch.sources.scratch import stage_result

SLICE_COLUMN = "_slice"

# Rows are distributed evenly across cores, within these per-task bounds. A task buffers its rows
# once per sort, and the detection rule has five sorts.
_FEWEST_TASK_ROWS = 10_000
_MOST_TASK_ROWS = 250_000

# A key is hot if its row count exceeds the split size: this session setting, or by default the
# average number of rows per task.
HOT_KEY_ROWS_CONF = "spark.slipwatch.hotKeyRows"

# Rows sampled per split, and how many of those become slice boundaries. With these values, one
# slice in nine million exceeds the split size.
_SAMPLES_PER_SPLIT = 128
_BOUNDARIES_PER_SPLIT = 16

# Boundaries are broadcast if their expected count is within this limit, and staged otherwise.
_MOST_BROADCAST_CUTS = 4_000_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to sort ``rows`` rows, adding full waves to bound task size."""
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, ceil(rows / (cores * _MOST_TASK_ROWS)))
    return min(cores * waves, 1 + rows // _FEWEST_TASK_ROWS)


def deal(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or let Spark choose the count if unset."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def exceeds_shuffle_capacity(spark: SparkSession, total: int) -> bool:
    """Return whether ``total`` rows are too many to sort in the session's shuffle partitions."""
    return total > int(spark.conf.get("spark.sql.shuffle.partitions")) * _MOST_TASK_ROWS


def repartition_if_large(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to fit ``total`` rows if they exceed the session's shuffle capacity.

    AQE does not split these partitions, so no key should be hot.
    """
    spark = rows.sparkSession
    return (
        deal(rows, estimate_task_count(spark, total), *keys)
        if exceeds_shuffle_capacity(spark, total)
        else rows
    )


def _fingerprint(keys: Sequence[str]) -> str:
    """Return SQL that hashes the key. A collision only causes a key to be sliced unnecessarily."""
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


@dataclass(frozen=True)
class HotKeys:
    """Skew-aware partitioning for windows over ``keys``. ``HotKeys(keys)`` applies no slicing.

    Attributes:
        keys: The window partition columns; empty for a global window.
        tasks: The task count, based on row count. AQE sizes partitions by bytes, so it would
            create too few for narrow rows that are sorted several times.
        cuts: The slice boundaries: one row per hot key, with its ``_fingerprint`` and, for each
            ordering column, the ascending values at which a new slice starts.
        most_cuts: An upper bound on the number of boundaries per key.
    """

    keys: tuple[str, ...]
    tasks: int | None = None
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        *order_cols: str,
        total: int | None = None,
    ) -> HotKeys:
        """Sample ``rows`` for hot keys, and choose slice boundaries for each of ``order_cols``.

        ``rows`` is also counted unless ``total`` is given, so pass a materialized table. It only
        needs a similar distribution to the rows that will be sliced, so the raw log can be used
        for anything derived from it.
        """
        spark = rows.sparkSession
        total = rows.count() if total is None else total
        cores = spark.sparkContext.defaultParallelism
        tasks = estimate_task_count(spark, total)
        split_size = max(int(spark.conf.get(HOT_KEY_ROWS_CONF, str(total // tasks))), 1)
        if total <= split_size:
            return cls(tuple(keys))

        samples_per_split = min(split_size, _SAMPLES_PER_SPLIT)
        boundary_exprs = (
            f"sort_array(collect_set(if(_is_cut, {c}, NULL))) AS _cuts_{c}"
            for c in order_cols
        )
        boundaries = (
            rows.selectExpr(f"{_fingerprint(keys)} AS _fingerprint", *order_cols)
            .sample(samples_per_split / split_size, seed=0)
            .withColumn(
                "_is_cut",
                rand(seed=1 << 40) < _BOUNDARIES_PER_SPLIT / samples_per_split,
            )
            .groupBy("_fingerprint")
            .agg(count("*").alias("_sampled"), *map(expr, boundary_exprs))
            .filter(col("_sampled") > (samples_per_split if keys else 0))
        )
        if total * _BOUNDARIES_PER_SPLIT <= split_size * _MOST_BROADCAST_CUTS:
            arrow_table = boundaries.toArrow()
            max_samples = max(arrow_table["_sampled"].to_pylist(), default=0)
            boundaries = (
                broadcast(spark.createDataFrame(arrow_table, boundaries.schema))
                if max_samples
                else None
            )
        else:
            boundaries = stage_result(boundaries, "cuts")
            (max_samples,) = boundaries.selectExpr("coalesce(max(_sampled), 0)").first()
        return (
            cls(tuple(keys), max(tasks, cores), boundaries, max_samples)
            if max_samples
            else cls(tuple(keys), tasks)
        )

    @property
    def found(self) -> bool:
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        """The columns to partition a window by, once ``cut`` has been applied."""
        return [*self.keys, SLICE_COLUMN] if self.found else list(self.keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into cold-key rows and hot-key rows, in that order."""
        return self._join(rows, "left_anti"), self._join(rows, "left_semi")

    def pin(self, rows: DataFrame) -> DataFrame:
        """Stage an expensive input if any key is hot, as hot-key rows are read more than once."""
        return stage_result(rows, "sliced") if self.found else rows

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, HotKeys], DataFrame]
    ) -> DataFrame:
        """Apply a per-key ``transform`` to cold and hot keys separately, slicing only hot keys.

        ``rows`` is scanned once per branch, so pass a materialized table and put all expensive
        steps in ``transform``. Anything it stages with ``pin`` then contains only hot-key rows.
        """
        if not self.found:
            return transform(rows, self)
        cold_rows, hot_rows = self.split(rows)
        return transform(cold_rows, HotKeys(self.keys, self.tasks)).unionByName(
            transform(hot_rows, self).drop(SLICE_COLUMN)
        )

    def cut(self, rows: DataFrame, axis: str, only_hot: bool = False) -> DataFrame:
        """Assign each row a slice index. Cold keys and null values go to slice 0.

        The binary search is unrolled so that it stays in generated code, which reads a key's
        boundaries directly from the join instead of copying them into every row.
        """
        if not self.found:
            return rows
        search_exprs, offset = [], "0"
        for bit in reversed(range(self.most_cuts.bit_length())):
            reaches_boundary = (
                f"try_element_at(_cuts_{axis}, {offset} + {1 << bit}) <= {axis}"
            )
            search_exprs.append(
                f"{offset} + if({reaches_boundary}, {1 << bit}, 0) AS _passed_{bit}"
            )
            offset = f"_passed_{bit}"
        input_cols = [name for name in rows.columns if name != SLICE_COLUMN]
        joined = self._join(rows, "inner" if only_hot else "left")
        return joined.select(*input_cols, *map(expr, search_exprs)).select(
            *input_cols, col(offset).alias(SLICE_COLUMN)
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition sliced rows so that all downstream windows share one shuffle."""
        return deal(rows, self.tasks, *self.partition)

    def keep_listed(self, rows: DataFrame, lookup: DataFrame, by: str) -> DataFrame:
        """Semi-join ``rows`` to ``lookup`` by key, using its partitioning unless it is broadcast.

        Hot-key rows are salted with a hash of ``by``, and lookup rows are replicated per salt.
        """
        rows, lookup = self._scatter(rows, lookup.select(*self.keys), by)
        return rows.join(
            self.spread(lookup).distinct(), self.partition, "left_semi"
        ).drop(SLICE_COLUMN)

    def look_up(self, rows: DataFrame, lookup: DataFrame, by: str) -> DataFrame:
        """Left-join ``lookup`` by key, salting hot keys as ``keep_listed`` does."""
        rows, lookup = self._scatter(rows, lookup, by)
        return rows.join(self.spread(lookup), self.partition, "left").drop(SLICE_COLUMN)

    def _scatter(
        self, rows: DataFrame, lookup: DataFrame, by: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each hot key's rows, and replicate its ``lookup`` rows for every salt value.

        The salt replaces any slice index left on the rows by an earlier window.
        """
        rows = rows.drop(SLICE_COLUMN)
        if not self.found:
            return rows, lookup
        salt_count = "coalesce(_sampled, 1)"
        salt_expr = f"pmod(xxhash64({by}), {salt_count}) AS {SLICE_COLUMN}"
        all_salts_expr = f"explode(sequence(0, {salt_count} - 1)) AS {SLICE_COLUMN}"
        return (
            self._join(rows, "left").selectExpr(*rows.columns, salt_expr),
            self._join(lookup, "left").selectExpr(*lookup.columns, all_salts_expr),
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        """Join ``rows`` to the slice boundaries on the key fingerprint.

        Without keys every fingerprint is 0. Deriving it from a column keeps this a hash join.
        """
        key_hash = (
            _fingerprint(self.keys) if self.keys else f"xxhash64({rows.columns[0]}) % 1"
        )
        return rows.join(self.cuts, expr(f"{key_hash} = _fingerprint"), how)
