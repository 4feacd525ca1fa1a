"""The study's analysis datasets, describing user activity around the time of each order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from slipwatch.functions.clock import HOUR, MINUTE, WEEK, hour_start, shift_timestamp
from slipwatch.operators.access import read_log_for_spans, deduplicate_user_actions
from slipwatch.operators.activity import (
    get_actions_before_orders,
    get_actions_during_spans,
    estimate_log_tasks,
    with_last_chart,
    with_recent_activity,
)
from slipwatch.operators.detection import reported_reorder
from slipwatch.operators.hot_keys import repartition_if_large
from slipwatch.operators.ranges import join_ranges
from slipwatch.operators.sequences import with_running_aggregates
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study


def last_chart_before_order(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Find the user's last chart access before each order and flag whether the patient matches."""
    search = Search(spark, source, study)
    orders = search.cohort.select("order_id", "user_id", "patient_id", "order_ts")
    return with_last_chart(orders, search.sources["access_log"]).select(
        "order_id", "chart_patient_id", "chart_time", "same_patient"
    )


def pre_order_activity(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    span: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Summarize the user's activity in the ``span`` before each order, including non-events."""
    search = Search(spark, source, study)
    orders = search.judged().select(
        "order_id", "user_id", "patient_id", "order_ts", "is_event"
    )
    actions = get_actions_before_orders(
        search.sources, search.sources["order_log"], span
    )
    enriched_orders = with_recent_activity(
        orders, actions, span, estimate_log_tasks(search.sources)
    )
    return enriched_orders.drop("user_id", "patient_id", "order_ts")


def matched_control_orders(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    per_event: int = 4,
    washout: timedelta = HOUR,
) -> DataFrame:
    """Match each event to the same user's latest control orders within the look-back window.

    A control is an order that was never cancelled, is not an event's reorder, and precedes the
    event by at least ``washout``. Each user's controls are numbered chronologically, so an event
    can equi-join to the latest ones by position without being compared with the rest. In both
    joins the event side sets the number of tasks, so the controls are not shuffled when the
    events can be broadcast.
    """
    search = Search(spark, source, study)
    hot_keys = search.busy_users
    reorder_id = when(col("is_event"), reported_reorder()["order_id"]).alias(
        "reorder_id"
    )
    orders = search.judged().filter("is_event OR action_code IS NULL")
    orders = orders.select("order_id", "user_id", "order_ts", "is_event", reorder_id)
    orders = stage_result(orders, "orders")

    events = orders.filter("is_event")
    reorders = repartition_if_large(
        events.selectExpr("reorder_id AS order_id"), search.log_rows, "order_id"
    )
    controls = orders.filter("NOT is_event").join(reorders, "order_id", "left_anti")
    timeline = controls.unionByName(
        events.withColumn("order_ts", shift_timestamp("order_ts", -washout))
    )
    position_agg = {"position": (F.sum, expr("if(is_event, 0, 1)"))}
    timeline = with_running_aggregates(
        hot_keys.pin(timeline),
        hot_keys,
        ["order_ts", "is_event", "order_id"],
        position_agg,
    )
    timeline = stage_result(timeline, "numbered-controls")

    numbered_controls = timeline.filter("NOT is_event").selectExpr(
        "user_id", "position", "order_id AS control_id", "order_ts AS control_ts"
    )
    control_lookups = (
        timeline.filter("is_event")
        .withColumn("control_rank", explode(sequence(lit(1), lit(per_event))))
        .withColumn("position", expr("position - control_rank + 1"))
    )
    return (
        repartition_if_large(control_lookups, search.log_rows, "user_id", "position")
        .join(numbered_controls, ["user_id", "position"])
        .filter(
            col("control_ts") >= shift_timestamp("order_ts", washout - study.look_back)
        )
        .select("order_id", "control_rank", "control_id", "control_ts")
    )


def event_hour_vs_baseline(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Compare the user's activity in each event's hour with their preceding active hours.

    The log is pre-aggregated to hourly counts, and a user's events in the same hour share one
    baseline. Each event hour therefore joins to at most the 720 hours of its look-back window,
    regardless of the user's activity volume.
    """
    search = Search(spark, source, study)
    join_keys = ["user_id", "event_hour"]
    events = search.events().select(
        "order_id", "user_id", hour_start("order_ts").alias(join_keys[1])
    )
    events = stage_result(events, "events")
    comparison_spans = events.withColumns(
        {
            "start_ts": shift_timestamp("event_hour", -study.look_back),
            "stop_ts": col("event_hour"),
        }
    )
    hourly_counts = (
        get_actions_during_spans(search.sources, comparison_spans)
        .groupBy("user_id", hour_start("access_time").alias("active_hour"))
        .agg(count("*").alias("active_rows"))
    )
    hourly_counts = stage_result(hourly_counts, "hours")

    event_hours = (
        events.select(*join_keys)
        .distinct()
        .join(hourly_counts.toDF(*join_keys, "hour_rows"), join_keys, "left")
        .fillna({"hour_rows": 0})
    )
    baseline_spans = event_hours.withColumns(
        {
            "start_ts": shift_timestamp("event_hour", -study.look_back),
            "stop_ts": shift_timestamp("event_hour", -HOUR),
        }
    )
    baselines = (
        join_ranges(hourly_counts, baseline_spans, "user_id", "active_hour", WEEK)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("baseline_hours"),
            avg("active_rows").alias("baseline_mean"),
            expr("count_if(active_rows < hour_rows) / count(*) AS quieter_share"),
        )
    )
    return events.join(
        event_hours.join(baselines, join_keys, "left"), join_keys
    ).selectExpr(
        "order_id",
        "hour_rows",
        "coalesce(baseline_hours, 0) AS baseline_hours",
        "baseline_mean",
        "hour_rows / baseline_mean AS load_ratio",
        "quieter_share",
    )


def event_timeline(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    before: timedelta = 5 * MINUTE,
    after: timedelta = 20 * MINUTE,
) -> DataFrame:
    """List the user's actions around each event in time order, labelled by the chart accessed."""
    search = Search(spark, source, study)
    events = search.events().select(
        "order_id",
        "user_id",
        col("patient_id").alias("order_patient_id"),
        "reorder_patient_id",
        shift_timestamp("order_ts", -before).alias("start_ts"),
        shift_timestamp("order_ts", after).alias("stop_ts"),
    )
    events = stage_result(events, "events")
    action_columns = ("access_time", "access_instant", "metric_id", "patient_id")
    chart_label = (
        when(isnull("patient_id"), "none")
        .when(col("patient_id") == col("order_patient_id"), "order")
        .when(col("patient_id") == col("reorder_patient_id"), "reorder")
        .otherwise("other")
    )
    step_no = (
        row_number()
        .over(Window.partitionBy("order_id").orderBy(*action_columns))
        .cast("bigint")
    )
    access_log = read_log_for_spans(search.sources, events)
    return (
        join_ranges(access_log, events, "user_id", "access_time", before + after)
        .select("order_id", *action_columns, chart_label.alias("chart"))
        .distinct()
        .select(
            "order_id", step_no.alias("step_no"), "access_time", "metric_id", "chart"
        )
    )


def wrong_chart_viewers(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Find other users who accessed the wrong patient's chart while the order was active."""
    search = Search(spark, source, study)
    active_spans = search.events().selectExpr(
        "order_id",
        "patient_id",
        "user_id AS orderer_id",
        "order_ts AS start_ts",
        "retract_ts AS stop_ts",
    )
    active_spans = stage_result(active_spans, "events")

    def join_active_spans(df: DataFrame, how: str) -> DataFrame:
        return join_ranges(
            df, active_spans, "patient_id", "access_time", 5 * MINUTE, how
        )

    chart_views = deduplicate_user_actions(
        join_active_spans(read_log_for_spans(search.sources, active_spans), "left_semi")
    )
    return (
        join_active_spans(chart_views, "inner")
        .filter("user_id != orderer_id")
        .groupBy("order_id", col("user_id").alias("viewer_id"))
        .agg(
            count("*").alias("access_rows"), F.min("access_time").alias("first_access")
        )
    )
