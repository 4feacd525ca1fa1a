"""Queries that trace how interval bounds are derived and which access log rows they select.

The jobs merge windows with a running maximum, which does not track which event determines each
bound. Comparing each window with its neighbours does, and produces the same intervals as long as
all windows have the same length.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, zeroifnull

from slipwatch.functions.clock import count_hour_boundaries
from slipwatch.operators import access, worklist
from slipwatch.operators.hot_keys import HotKeys
from slipwatch.operators.intervals import merge_user_event_windows, assign_interval_ids
from slipwatch.operators.sequences import NEXT, PREVIOUS, with_neighbour
from slipwatch.plans.events import stored_events
from slipwatch.plans.intervals import pull_intervals
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study

_BOUND_COLUMNS = ("start_ts", "stop_ts")


def classify_boundaries(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Flag whether each stored event's window opens an interval, closes one, both or neither.

    Gaps to adjacent windows are measured in hour boundaries crossed. They are negative for an
    overlap, and 0 where the user has no previous or next window.
    """
    windows = stored_events(spark, source, study).selectExpr(
        "order_id", "user_id", "window_start AS start_ts", "window_stop AS stop_ts"
    )
    windows = stage_result(windows.distinct(), "windows")
    hot_keys = HotKeys.measure(windows, ["user_id"], "start_ts")
    sort_cols = [*_BOUND_COLUMNS, "order_id"]
    with_adjacent = with_neighbour(
        windows, hot_keys, PREVIOUS, sort_cols, _BOUND_COLUMNS, {"previous": ()}
    )
    with_adjacent = with_neighbour(
        with_adjacent, hot_keys, NEXT, sort_cols, _BOUND_COLUMNS, {"next": ()}, windows
    )
    gap_before = zeroifnull(count_hour_boundaries("previous.stop_ts", "start_ts"))
    gap_after = zeroifnull(count_hour_boundaries("stop_ts", "next.start_ts"))
    return with_adjacent.select(
        *windows.columns,
        gap_before.alias("hours_since_previous"),
        gap_after.alias("hours_until_next"),
        (gap_before >= 0).alias("opens"),
        (gap_after >= 0).alias("closes"),
    )


def gap_to_previous(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the gap in hours between each window and the user's previous window."""
    windows = classify_boundaries(spark, source, study)
    return windows.select("order_id", "user_id", "hours_since_previous")


def gap_to_next(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the gap in hours between each window and the user's next window."""
    windows = classify_boundaries(spark, source, study)
    return windows.select("order_id", "user_id", "hours_until_next")


def unpivot_endpoints(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Unpivot windows to one row per endpoint, flagging those that bound a merged interval."""
    is_outer = "if(bound = 'start_ts', opens, closes) AS is_outer"
    return (
        classify_boundaries(spark, source, study)
        .unpivot(
            ["order_id", "user_id", "opens", "closes"],
            list(_BOUND_COLUMNS),
            "bound",
            "bound_ts",
        )
        .selectExpr("order_id", "user_id", "bound", "bound_ts", is_outer)
    )


def filter_endpoints(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the interval endpoints, each with the event that determines it."""
    return unpivot_endpoints(spark, source, study).filter("is_outer").drop("is_outer")


def rank_endpoints(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Assign each endpoint its interval's ``seq``. A user has at most a dozen intervals a year."""
    seq = dense_rank().over(Window.partitionBy("user_id", "bound").orderBy("bound_ts"))
    return filter_endpoints(spark, source, study).withColumn("seq", seq.cast("bigint"))


def pivot_endpoints(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Pivot the endpoints back into intervals, as a cross-check of the merge."""
    intervals = rank_endpoints(spark, source, study).groupBy("user_id", "seq")
    return intervals.pivot("bound", list(_BOUND_COLUMNS)).agg(F.min("bound_ts"))


def interval_worklist(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the initial worklist for a new pull."""
    intervals = assign_interval_ids(
        merge_user_event_windows(stored_events(spark, source, study))
    )
    return worklist.create_worklist(intervals).drop("rows_loaded", "old_interval_id")


def project_access_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Project the access log to the eight extract columns."""
    return access.project_access_columns(Sources.of(spark, source)["access_log"])


def join_access_intervals(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the access log rows within an interval, before deduplication and validation."""
    sources = Sources.of(spark, source)
    intervals = pull_intervals(spark, sources, study)
    return access.join_access_intervals(
        access.read_log_for_spans(sources, intervals), intervals
    )
