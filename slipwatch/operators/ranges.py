"""Range joins, as-of joins and time-window counts, keyed by user or patient.

Joining on the user alone would compare all of a user's points with all of their ranges. Range
joins here add a time bucket to the join key. Counts and as-of lookups avoid a join entirely: they
union and sort both sides, then compute a running aggregate.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from slipwatch.functions.clock import (
    MICROSECOND,
    MINUTE,
    shift_timestamp,
    time_bucket_index,
)
from slipwatch.operators.hot_keys import HotKeys, deal
from slipwatch.operators.sequences import with_running_aggregates

BLOCK_COL = "_block"
BUCKET_COL = "_bucket"

# Block length as a multiple of the window length. At 4, a quarter of the rows are replicated.
_WINDOW_LENGTHS_PER_BLOCK = 4

# Approximate limits on the exploded range rows that Spark may broadcast: in total, or per range.
_MOST_PIECES = 1_000_000
_BUCKETS_PER_RANGE = 3


def join_ranges(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    at: str,
    bucket_size: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Join points to ranges on ``key`` and ``start_ts <= at <= stop_ts``.

    Each range is replicated into every time bucket that it overlaps, which also spreads a hot key
    over many tasks. A ``bucket_size`` somewhat shorter than a typical range works well. ``ranges``
    is scanned eagerly to measure its size, so it should be cheap to read.
    """
    exploded, bucket_size = _explode_into_buckets(
        ranges.withColumnRenamed(key, "_key"), bucket_size
    )
    in_range = expr(f"{key} = _key AND {at} >= start_ts AND {at} <= stop_ts")
    joined = points.join(
        exploded,
        in_range & (time_bucket_index(at, bucket_size) == col(BUCKET_COL)),
        how,
    )
    return joined.drop("_key", BUCKET_COL)


def prefilter_by_range_buckets(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    at: str,
    bucket_size: timedelta,
    tasks: int | None = None,
) -> DataFrame:
    """Keep the points whose time bucket overlaps a range with the same key.

    The result is a superset of the points within the ranges. It includes ``BUCKET_COL``, so that
    a downstream aggregation can reuse the join's shuffle. If the join needs a shuffle, ``tasks``
    sets its partition count.
    """
    exploded, bucket_size = _explode_into_buckets(ranges, bucket_size)
    range_buckets = deal(
        exploded.select(key, BUCKET_COL), tasks, key, BUCKET_COL
    ).distinct()
    return points.withColumn(BUCKET_COL, time_bucket_index(at, bucket_size)).join(
        range_buckets, [key, BUCKET_COL], "left_semi"
    )


def join_asof(
    probes: DataFrame,
    points: DataFrame,
    hot_keys: HotKeys,
    at: str,
    fields: Sequence[str],
) -> DataFrame:
    """Add a ``latest`` struct to each probe, holding its key's last point strictly before ``at``.

    Timestamp ties are broken by taking the point with the greatest ``fields``.
    """
    points = points.select(*hot_keys.keys, at, *fields)
    if hot_keys.found:
        # Slicing by time cannot separate identical rows, so deduplicate them before the sort.
        cold_points, hot_points = hot_keys.split(points)
        points = cold_points.union(hot_keys.pin(hot_points.distinct()))
    combined = _union_probes_and_points(hot_keys.pin(probes), points)
    point = when(col("_is_point"), struct(at, *fields))
    with_latest = with_running_aggregates(
        combined, hot_keys, [at, "_is_point"], {"latest": (F.max, point)}
    )
    return with_latest.filter("NOT _is_point").select(*probes.columns, "latest")


def count_points_in_spans(
    probes: DataFrame,
    points: DataFrame,
    hot_keys: HotKeys,
    at: str,
    spans: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """For each probe, count the points with the same key in each of the named ``spans``.

    A span is half-open, ``[start, end)``, and is empty if it ends before it starts. Its count is
    the difference of two running counts, however many points it contains. Probes must be distinct.
    """
    endpoints = [
        struct(lit(name).alias("_span"), lit(sign).alias("_sign"), timestamp.alias(at))
        for name, (start, end) in spans.items()
        for sign, timestamp in ((-1, start), (1, greatest(start, end)))
    ]
    combined = _union_probes_and_points(
        probes.select(
            *hot_keys.keys, struct("*").alias("_probe"), inline(array(*endpoints))
        ),
        points.select(*hot_keys.keys, at),
    )
    running_count_agg = {"_passed": (F.sum, col("_is_point").cast("bigint"))}
    counts = [
        expr(f"sum(if(_span = '{name}', _sign * _passed, 0)) AS {name}")
        for name in spans
    ]
    return (
        with_running_aggregates(
            combined, hot_keys, [at, "_is_point"], running_count_agg
        )
        .filter("NOT _is_point")
        .groupBy(*hot_keys.keys, "_probe")
        .agg(*counts)
        .select("_probe.*", *spans)
    )


def assign_time_blocks(
    rows: DataFrame, at: str, reach: timedelta, should_replicate: Column
) -> DataFrame:
    """Assign rows to time blocks, for window frames that extend no further than ``reach``.

    ``reach`` is negative for a lookback. A row that matches ``should_replicate`` and falls within
    the adjacent block's frames is replicated into that block and marked ``_is_copy``. Windows can
    then be partitioned by key and ``BLOCK_COL``, so that no task sorts more than a few hours of
    one key.
    """
    block_size = max(abs(reach), MINUTE) * _WINDOW_LENGTHS_PER_BLOCK
    target_block = when(
        should_replicate, time_bucket_index(shift_timestamp(at, -reach), block_size)
    ).otherwise(col("_home"))
    return (
        rows.withColumn("_home", time_bucket_index(at, block_size))
        .withColumn(BLOCK_COL, explode(sequence("_home", target_block)))
        .withColumn("_is_copy", col(BLOCK_COL) != col("_home"))
        .drop("_home")
    )


def with_trailing_counts(
    rows: DataFrame,
    key: str,
    at: str,
    span: timedelta,
    counted: Column,
    counts: Mapping[str, Sequence[str]],
    distincts: Mapping[str, str],
    tasks: int | None = None,
) -> DataFrame:
    """Add per-key rolling counts of the rows matching ``counted`` in ``at - span <= time < at``.

    ``counts`` maps each output column to the extra columns on which counted rows must match the
    current row. ``distincts`` maps each output column to the column whose distinct non-null values
    to count. The rows are sorted several times, so set ``tasks`` for large inputs.

    Occurrences of a value at most ``span`` apart form a run, and the value is in the window from
    the run's first occurrence until ``span`` after its last. A distinct count is therefore runs
    started minus runs expired, and its cost does not depend on the number of rows in the window.
    """
    span_micros = span // MICROSECOND
    rows = assign_time_blocks(rows, at, -span, counted).withColumn(
        "_tick", time_bucket_index(at, MICROSECOND)
    )
    rows = deal(rows, tasks, key, BLOCK_COL).withColumn(
        "_seen", when(counted, col("_tick"))
    )

    def build_window(*group_cols: str) -> WindowSpec:
        return Window.partitionBy(BLOCK_COL, key, *group_cols).orderBy("_tick")

    def count_active(start_col: str, end_col: str, window: WindowSpec) -> Column:
        started = count(start_col).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        expired = count(end_col).over(
            window.rangeBetween(Window.unboundedPreceding, -span_micros - 1)
        )
        return started - expired

    def mark_run_boundary(offset_fn: str, column: str) -> Column:
        neighbour = expr(f"{offset_fn}(_seen) IGNORE NULLS").over(build_window(column))
        is_boundary = coalesce(F.abs(neighbour - col("_seen")) > span_micros, lit(True))
        return when(isnotnull(column) & is_boundary, col("_seen"))

    run_boundaries = {
        f"_{offset_fn}_{name}": mark_run_boundary(offset_fn, column)
        for name, column in distincts.items()
        for offset_fn in ("lag", "lead")
    }
    row_counts = {
        name: count_active("_seen", "_seen", build_window(*group_cols))
        for name, group_cols in counts.items()
    }
    distinct_counts = {
        name: count_active(f"_lag_{name}", f"_lead_{name}", build_window())
        for name in distincts
    }
    # Columns that share a window are added together, so that they share its sort.
    grouped_counts = {
        name: row_counts.pop(name) for name, group_cols in counts.items() if group_cols
    }
    rows = rows.withColumns({**run_boundaries, **grouped_counts}).withColumns(
        {**distinct_counts, **row_counts}
    )
    return rows.filter("NOT _is_copy").drop(
        BLOCK_COL, "_is_copy", "_tick", "_seen", *run_boundaries
    )


def _explode_into_buckets(
    ranges: DataFrame, bucket_size: timedelta
) -> tuple[DataFrame, timedelta]:
    """Return one row per range and overlapping ``BUCKET_COL``, along with the bucket size used.

    Spark estimates the exploded rows to be no larger than the input ranges, so it would broadcast
    any number of them. If there are too many, either increase the bucket size or hint a sort-merge
    join.
    """
    ranges = ranges.filter("start_ts <= stop_ts")
    bucket_crossings = zeroifnull(
        F.sum(
            time_bucket_index("stop_ts", bucket_size)
            - time_bucket_index("start_ts", bucket_size)
        )
    )
    range_count, copy_count = ranges.agg(count("*"), bucket_crossings).first()
    is_large = range_count + copy_count > max(
        _MOST_PIECES, _BUCKETS_PER_RANGE * range_count
    )
    if is_large and 2 * range_count <= _MOST_PIECES:
        bucket_size = bucket_size * ceil(copy_count / (_MOST_PIECES - range_count))
        is_large = False
    buckets = sequence(
        time_bucket_index("start_ts", bucket_size),
        time_bucket_index("stop_ts", bucket_size),
    )
    exploded = ranges.withColumn(BUCKET_COL, explode(buckets))
    return exploded.hint("merge") if is_large else exploded, bucket_size


def _union_probes_and_points(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Union both sides, adding ``_is_point`` to sort probes before points on timestamp ties."""
    return probes.withColumn("_is_point", lit(False)).unionByName(
        points.withColumn("_is_point", lit(True)), allowMissingColumns=True
    )
