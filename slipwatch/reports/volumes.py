"""Actual and estimated data volumes for the access log extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    make_dt_interval,
    sequence,
    try_divide,
)

from slipwatch.functions.clock import calendar_date
from slipwatch.operators.access import join_access_intervals, read_log_for_spans
from slipwatch.operators.activity import get_actions_during_spans, count_window_rows
from slipwatch.operators.enrichment import log_window
from slipwatch.operators.intervals import (
    event_spans,
    merge_user_event_windows,
    trim_overlaps,
)
from slipwatch.plans.events import stored_events
from slipwatch.plans.intervals import pull_intervals
from slipwatch.plans.search import Search
from slipwatch.reports.counts import order_year, sort_report
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study

# Rough planning estimate of the number of access rows in one event's window.
ROWS_PER_EVENT = 15_000


def estimate_log_volume(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    per_event: int = ROWS_PER_EVENT,
) -> DataFrame:
    """Estimate the yearly extract size at ``per_event`` rows per event, without reading the log."""
    by_year = stored_events(spark, source, study, target).groupBy(order_year())
    row_count = count("*")
    return sort_report(
        by_year.agg(
            row_count.alias("stored_rows"),
            (row_count * per_event).alias("estimated_rows"),
        )
    )


def stage_windowed_events(search: Search) -> DataFrame:
    """Stage every detected event with its patient and time window for reuse."""
    events_df = log_window(search.events(), search.study).select(
        "order_id", "user_id", "patient_id", "order_ts", "window_start", "window_stop"
    )
    return stage_result(events_df, "events")


def stage_window_actions(sources: Sources, events_df: DataFrame) -> DataFrame:
    """Stage the user, patient and timestamp of each action in or near the event windows."""
    actions_df = get_actions_during_spans(sources, event_spans(events_df))
    return stage_result(
        actions_df.select("user_id", "patient_id", "access_time"), "actions"
    )


def access_rows_per_event(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Count the access rows in each event's window to validate the ``ROWS_PER_EVENT`` estimate."""
    search = Search(spark, source, study)
    events_df = stage_windowed_events(search)
    actions_df = stage_window_actions(search.sources, events_df)
    wrong_patient_actions_df = actions_df.join(
        events_df, ["user_id", "patient_id"], "left_semi"
    )
    wrong_patient_counts_df = count_window_rows(
        events_df, stage_result(wrong_patient_actions_df, "charts"), "patient_id"
    )
    return (
        count_window_rows(events_df, actions_df)
        .select("order_id", "user_id", "access_rows", "rows_before_order")
        .join(
            wrong_patient_counts_df.selectExpr(
                "order_id", "access_rows AS wrong_patient_rows"
            ),
            "order_id",
        )
    )


def daily_pull_volume(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Report the number of active intervals and the fraction of log rows extracted per day."""
    intervals_df = pull_intervals(spark, source, study, target)
    interval_dates = sequence(calendar_date("start_ts"), calendar_date("stop_ts"))
    interval_counts_df = (
        intervals_df.select("user_id", explode(interval_dates).alias("log_date"))
        .groupBy("log_date")
        .agg(
            count("*").alias("open_intervals"),
            count_distinct("user_id").alias("open_users"),
        )
    )
    log_df = read_log_for_spans(Sources.of(spark, source), intervals_df).distinct()
    log_counts_df = (
        join_access_intervals(log_df, trim_overlaps(intervals_df), "left")
        .groupBy(calendar_date("access_time").alias("log_date"))
        .agg(count("*").alias("log_rows"), count("seq").alias("pulled_rows"))
    )
    return (
        interval_counts_df.join(log_counts_df, "log_date", "left")
        .fillna(0)
        .withColumn("pulled_share", try_divide("pulled_rows", "log_rows"))
    )


def lookback_sensitivity(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    lookback_days: Sequence[int] = (1, 7, 14, 30, 60),
) -> DataFrame:
    """Count the intervals, access rows and patients extracted for each lookback period, in days.

    A longer lookback extracts a superset of a shorter one, so the log is read only once to find
    the minimum lookback that covers each access key and each patient.
    """
    exploded_lookbacks = explode(lit(list(lookback_days)))
    windows_df = (
        stored_events(spark, source, study, target)
        .withColumn("days_before", exploded_lookbacks)
        .withColumn("window_start", col("reorder_ts") - make_dt_interval("days_before"))
    )
    intervals_df = stage_result(
        merge_user_event_windows(windows_df, "days_before"), "intervals"
    )
    key_cols = ["access_time", "process_id", "access_instant"]
    coverage_df = (
        join_access_intervals(
            read_log_for_spans(Sources.of(spark, source), intervals_df),
            intervals_df,
            "inner",
        )
        .groupingSets([key_cols, ["patient_id"]], *key_cols, "patient_id")
        .agg(F.min("days_before").alias("shortest"))
        .groupBy("shortest")
        .agg(count("access_time").alias("keys"), count("patient_id").alias("patients"))
        .withColumn("days_before", exploded_lookbacks)
        .filter("shortest <= days_before")
        .groupBy("days_before")
        .agg(
            F.sum("keys").alias("access_rows"), F.sum("patients").alias("patient_count")
        )
    )
    interval_counts_df = intervals_df.groupBy("days_before").agg(
        count("*").alias("interval_count")
    )
    return (
        create_local_df(spark, "days_before int", zip(lookback_days))
        .join(interval_counts_df, "days_before", "left")
        .join(coverage_df, "days_before", "left")
        .fillna(0)
    )
