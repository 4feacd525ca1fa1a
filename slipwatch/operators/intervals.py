"""Merge, number and subtract time intervals defined by ``start_ts`` and ``stop_ts``."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lead, lit, when

from slipwatch.functions.clock import (
    HOUR,
    MICROSECOND,
    shift_timestamp,
    time_bucket_index,
)
from slipwatch.operators.hot_keys import HotKeys
from slipwatch.operators.sequences import with_running_aggregates
from slipwatch.sources.layouts import INTERVALS
from slipwatch.sources.scratch import stage_result


def merge_spans(
    spans: DataFrame, hot_keys: HotKeys, grain: timedelta = MICROSECOND
) -> DataFrame:
    """Merge each key's overlapping spans into intervals, numbered from 1 by ``seq``.

    Timestamps are compared in buckets of size ``grain``. A span merges into the current interval
    if it starts in an earlier bucket than the running maximum stop, so nested spans merge and
    adjacent ones do not. Each span must stop in a later bucket than it starts. ``span_count`` is
    summed, so a result can be merged again.
    """
    span_aggs = (
        F.min("start_ts").alias("start_ts"),
        F.max("stop_ts").alias("stop_ts"),
        F.sum("span_count").alias("span_count"),
    )
    spans = spans.groupBy(
        *hot_keys.keys, time_bucket_index("start_ts", grain).alias("start_tick")
    ).agg(*span_aggs)
    max_stop_agg = {"reach": (F.max, time_bucket_index("stop_ts", grain))}
    spans = with_running_aggregates(
        hot_keys.pin(spans), hot_keys, ["start_ts"], max_stop_agg, include_own=False
    )
    starts_interval = when(col("start_tick") < col("reach"), 0).otherwise(1)
    spans = with_running_aggregates(
        hot_keys.pin(spans), hot_keys, ["start_ts"], {"seq": (F.sum, starts_interval)}
    )
    return spans.groupBy(*hot_keys.keys, "seq").agg(*span_aggs)


def merge_by_hour(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge by clock hour: start 10:59 merges with stop 11:01, but 10:10 does not with 10:50.

    Spans that start in the same hour are pre-aggregated before the shuffle. That leaves at most
    8,760 rows per key per year, so no skew handling is needed.
    """
    return merge_spans(spans, HotKeys(keys), HOUR)


def event_spans(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert the events' access-log windows to spans keyed by user."""
    return events.selectExpr(
        "user_id",
        *extra_cols,
        "window_start AS start_ts",
        "window_stop AS stop_ts",
        "1L AS span_count"
    )


def merge_user_event_windows(events: DataFrame, *group_cols: str) -> DataFrame:
    """Merge the events' access-log windows per user and ``group_cols``."""
    return merge_by_hour(event_spans(events, *group_cols), "user_id", *group_cols).drop(
        "span_count"
    )


def assign_interval_ids(intervals: DataFrame) -> DataFrame:
    """Add a consecutive ``interval_id`` starting at 1, ordered by user and ``seq``."""
    intervals = stage_result(intervals, "intervals")
    user_ranges = HotKeys.measure(intervals, [], "user_id")
    id_agg = {"interval_id": (F.sum, lit(1))}
    return with_running_aggregates(
        intervals, user_ranges, ["user_id", "seq"], id_agg
    ).select(*INTERVALS.names)


def trim_overlaps(intervals: DataFrame) -> DataFrame:
    """Trim merged intervals, which may overlap within a clock hour, so that they are disjoint."""
    previous_stop = lag("stop_ts").over(Window.partitionBy("user_id").orderBy("seq"))
    return intervals.withColumn(
        "start_ts", greatest("start_ts", shift_timestamp(previous_stop, MICROSECOND))
    )


def find_uncovered_intervals(intervals: DataFrame, is_cover: Column) -> DataFrame:
    """Subtract each user's ``is_cover`` intervals from the rest, returning maximal intervals.

    Pass merged intervals to keep each user's partition small.
    """
    endpoints = intervals.select(
        "user_id",
        is_cover.alias("is_cover"),
        expr("stack(2, start_ts, 1, stop_ts, -1) AS (at, step)"),
    )
    user_window = Window.partitionBy("user_id").orderBy("at")
    is_requested = expr("sum(if(is_cover, 0, step))").over(user_window) > 0
    is_covered = expr("sum(if(is_cover, step, 0))").over(user_window) > 0
    return (
        endpoints.withColumn("is_open", is_requested & ~is_covered)
        .withColumn("was_open", lag("is_open", default=False).over(user_window))
        .filter("is_open != was_open")
        .withColumn("stop_ts", lead("at").over(user_window))
        .filter("is_open")
        .selectExpr("user_id", "at AS start_ts", "stop_ts")
    )
