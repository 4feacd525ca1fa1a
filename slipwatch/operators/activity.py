"""Derive sessions, action sequences and pre-order activity from the access log."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    struct,
    when,
)

from slipwatch.functions.clock import DAY, MICROSECOND, MINUTE, shift_timestamp
from slipwatch.operators.access import read_log_for_spans, deduplicate_user_actions
from slipwatch.operators.hot_keys import HotKeys, estimate_task_count
from slipwatch.operators.ranges import (
    BUCKET_COL,
    count_points_in_spans,
    join_asof,
    prefilter_by_range_buckets,
    with_trailing_counts,
)
from slipwatch.operators.sequences import (
    PREVIOUS,
    with_neighbour,
    with_running_aggregates,
)
from slipwatch.sources.catalog import Sources

_SESSION_ORDER = ("access_time", "access_instant", "patient_id")


def find_hot_users(access_log: DataFrame) -> HotKeys:
    """Find the users with too many access rows for a single task."""
    return HotKeys.measure(access_log, ["user_id"], "access_time")


def estimate_log_tasks(sources: Sources) -> int:
    """Estimate the number of tasks needed to sort the access log."""
    return estimate_task_count(sources.spark, sources["access_log"].count())


def get_actions_during_spans(
    sources: Sources, spans: DataFrame, bucket_size: timedelta = DAY
) -> DataFrame:
    """Return a superset of the distinct actions by each span's user, ``start_ts`` to ``stop_ts``.

    Deduplication uses every column, so the log is prefiltered to these users and times.
    """
    access_log = read_log_for_spans(sources, spans)
    prefiltered = prefilter_by_range_buckets(
        access_log,
        spans,
        "user_id",
        "access_time",
        bucket_size,
        estimate_log_tasks(sources),
    )
    return deduplicate_user_actions(prefiltered).drop(BUCKET_COL)


def get_actions_before_orders(
    sources: Sources, orders: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return a superset of the user's distinct actions within ``lookback`` before each order."""
    lookback_windows = orders.select(
        "user_id",
        shift_timestamp("order_ts", -lookback).alias("start_ts"),
        col("order_ts").alias("stop_ts"),
    )
    return get_actions_during_spans(sources, lookback_windows, max(lookback, MINUTE))


def count_window_rows(
    events: DataFrame, actions: DataFrame, *extra_keys: str
) -> DataFrame:
    """Add the ``access_rows`` and ``rows_before_order`` counts for each event's window.

    ``actions`` should be materialized. An action is counted if it matches the event on ``user_id``
    and any ``extra_keys``.
    """
    hot = HotKeys.measure(actions, ["user_id", *extra_keys], "access_time")
    start = col("window_start")
    end = shift_timestamp("window_stop", MICROSECOND)
    spans = {
        "access_rows": (start, end),
        "rows_before_order": (start, least("order_ts", end)),
    }
    return count_points_in_spans(events, actions, hot, "access_time", spans)


def with_last_chart(orders: DataFrame, access_log: DataFrame) -> DataFrame:
    """Add the patient and time of the user's latest chart access before each order."""
    chart_accesses = access_log.dropna(subset=["user_id", "patient_id"])
    joined = join_asof(
        orders.withColumn("access_time", col("order_ts")),
        chart_accesses,
        find_hot_users(access_log),
        "access_time",
        ["access_instant", "patient_id"],
    )
    return joined.selectExpr(
        *orders.columns,
        "latest.patient_id AS chart_patient_id",
        "latest.access_time AS chart_time",
        "latest.patient_id = patient_id AS same_patient",
    )


def with_recent_activity(
    orders: DataFrame,
    actions: DataFrame,
    lookback: timedelta,
    num_tasks: int | None = None,
) -> DataFrame:
    """Add the user's action, chart and workstation counts within ``lookback`` before each order."""
    actions = actions.selectExpr(
        "user_id", "access_time AS order_ts", "patient_id", "workstation_id"
    )
    trailing_counts = with_trailing_counts(
        orders.unionByName(actions, allowMissingColumns=True),
        key="user_id",
        at="order_ts",
        span=lookback,
        counted=isnull("order_id"),
        counts={"access_rows": (), "own_patient_rows": ("patient_id",)},
        distincts={"patients": "patient_id", "workstation_count": "workstation_id"},
        tasks=num_tasks,
    )
    return trailing_counts.filter(isnotnull("order_id")).selectExpr(
        *orders.columns,
        "access_rows",
        "own_patient_rows",
        "patients - least(own_patient_rows, 1) AS other_patients",
        "workstation_count",
    )


def sessions(access_log: DataFrame, idle: timedelta) -> DataFrame:
    """Sessionize each user's rows on gaps longer than ``idle`` and summarize each session.

    A session is identified by its start time, forward-filled with a running maximum. This lets
    even a continuously active shared login be distributed across many tasks.
    """
    return find_hot_users(access_log).apart(access_log, partial(_sessionize, idle=idle))


def _sessionize(access_log: DataFrame, hot: HotKeys, idle: timedelta) -> DataFrame:
    actions = hot.pin(
        deduplicate_user_actions(access_log).select("user_id", *_SESSION_ORDER)
    )
    preceding_aggs = {
        "last_time": (F.max, col("access_time")),
        "last_chart": (F.max, when(isnotnull("patient_id"), struct(*_SESSION_ORDER))),
    }
    actions = with_running_aggregates(
        actions, hot, _SESSION_ORDER, preceding_aggs, include_own=False
    )

    is_session_start = isnull("last_time") | (
        col("access_time") > shift_timestamp("last_time", idle)
    )
    session_start_agg = {
        "start_ts": (F.max, when(is_session_start, col("access_time")))
    }
    actions = with_running_aggregates(
        hot.pin(actions), hot, _SESSION_ORDER, session_start_agg
    )

    is_patient_switch = expr(
        "last_chart.patient_id != patient_id AND last_chart.access_time >= start_ts"
    )
    return actions.groupBy("user_id", "start_ts").agg(
        F.max("access_time").alias("stop_ts"),
        count("*").alias("access_rows"),
        count_distinct("patient_id").alias("patient_count"),
        count_if(is_patient_switch).alias("patient_switches"),
    )


def transitions(access_log: DataFrame) -> DataFrame:
    """Return consecutive action pairs per user and process, timestamped by the later action."""
    hot = HotKeys.measure(access_log, ["user_id", "process_id"], "access_time")
    return hot.apart(access_log, _pair_consecutive_actions)


def _pair_consecutive_actions(access_log: DataFrame, hot: HotKeys) -> DataFrame:
    sort_cols = ["access_time", "access_instant", "metric_id", "patient_id"]
    actions = access_log.dropna(subset=["user_id", "metric_id"]).select(
        *hot.keys, *sort_cols
    )
    value_cols = ["metric_id", "patient_id"]
    pairs = with_neighbour(
        hot.pin(actions.distinct()), hot, PREVIOUS, sort_cols, value_cols, {"last": ()}
    )
    return pairs.dropna(subset="last").selectExpr(
        "user_id",
        "access_time",
        "last.metric_id AS from_metric",
        "metric_id AS to_metric",
        "last.patient_id != patient_id AS is_switch",
    )
