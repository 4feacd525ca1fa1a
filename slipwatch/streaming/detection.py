"""Exact, incremental detection of retract-and-reorder events from order and edit streams."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.streaming import DataStreamWriter

from slipwatch.operators import cohort, detection
from slipwatch.plans.corrections import correct_matches
from slipwatch.plans.search import to_matches
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.layouts import MATCHES, TableSpec
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.pruning import build_range_filter
from slipwatch.sources.scratch import stage_result
from slipwatch.sources.table import StoredTable
from slipwatch.streaming.feeds import (
    run_available_now,
    build_foreach_batch_writer,
    union_orders_and_edits,
    user_cluster_key,
)
from slipwatch.streaming.replay import DEFAULT_NUM_BATCHES, Replay
from slipwatch.study import STANDARD, Study

_ORDERS = TableSpec.of(
    "order_id bigint, order_ts timestamp_ntz, user_id string, patient_id string, "
    "dispensable_id bigint, proc_id bigint, provider_id string, encounter_id bigint, "
    "session_key string"
).clustered("order_id")
_ROWS_SEEN = _ORDERS.plus(
    "is_order boolean, line_no int, action_code int, edit_ts timestamp_ntz"
)
_HISTORIES = _ORDERS.plus(
    "line_no int, action_code int, retract_ts timestamp_ntz, user_no int"
).clustered("user_no", "order_id")


def live_matches_table(outputs: Outputs) -> StoredTable:
    return outputs.table("live_matches", MATCHES.clustered("order_id"))


def maintain_matches(
    orders: DataFrame,
    edits: DataFrame,
    sources: Sources,
    outputs: Outputs,
    study: Study = STANDARD,
) -> DataStreamWriter:
    """Insert, update and delete stored events to match a batch search of all rows received.

    A late order can become the successor of an order of any age, and a late cancel line can
    replace an old one, so no watermark would give exact results. An event depends only on its own
    user's orders, so each micro-batch recomputes events for just the affected users.

    Two state tables keep that read small. Received rows are clustered by order id, to look up the
    order for a cancel line. Orders joined with their cancellations are clustered by user.
    """
    state_table = outputs.table("state/live_matches", _ROWS_SEEN)
    matches_table = live_matches_table(outputs)
    history_table = outputs.table("state/order_histories", _HISTORIES)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        batch_sources = _restrict_sources_to_orders(
            sources, batch_df.filter("is_order").select(*orders.columns)
        )
        eligible = cohort.filter_by_creator(
            cohort.filter_order_log(batch_sources, study), batch_sources, study
        )
        cancel_lines = batch_df.filter("NOT is_order").select(*edits.columns)
        incoming = state_table.append(union_orders_and_edits(eligible, cancel_lines))

        affected = state_table.read_near(incoming).join(
            incoming, "order_id", "left_semi"
        )
        changed = history_table.append(_with_cancellation(affected, study))
        user_orders = history_table.read_near(changed).join(
            changed, "user_id", "left_semi"
        )
        user_orders = stage_result(_get_latest_versions(user_orders), "histories")

        events = detection.find_events(
            user_orders, detection.busy_users(user_orders), study
        )
        encounters = batch_sources["encounters"].filter(
            build_range_filter(user_orders.dropna(subset="retract_ts"), "encounter_id")
        )
        current_matches = to_matches(
            events, batch_sources.with_frames(encounters=encounters)
        )
        correct_matches(matches_table, changed.select("user_id"), current_matches)

    combined = union_orders_and_edits(orders, cohort.cancel_lines(edits, study))
    return build_foreach_batch_writer(combined, outputs, "live_matches", process_batch)


def _restrict_sources_to_orders(sources: Sources, orders: DataFrame) -> Sources:
    """Refresh the sources, use ``orders`` as the log and prune order records to its id range."""
    refreshed = sources.refreshed()
    range_filter = build_range_filter(orders, "order_id")
    records = {
        name: refreshed[name].filter(range_filter)
        for name in ("med_orders", "proc_orders")
    }
    return refreshed.with_frames(order_log=orders, **records)


def _with_cancellation(state_df: DataFrame, study: Study) -> DataFrame:
    orders = cohort.deduplicate_orders(
        state_df.filter("is_order").select(*_ORDERS.names, user_cluster_key())
    )
    latest = cohort.get_latest_cancellations(state_df, study)
    cancellations = latest.withColumn("action_code", lit(study.cancel_action))
    return orders.join(cancellations, "order_id", "left")


def _get_latest_versions(histories: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_no`` per order, as every change appends a version."""
    row_num = row_number().over(Window.partitionBy("order_id").orderBy(desc("line_no")))
    return (
        histories.withColumn("age", row_num)
        .filter("age = 1")
        .drop("age", "line_no", "user_no")
    )


def stream_detect_retract_reorder(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay orders and edits through streaming detection and return the final events."""
    replay = Replay(spark, source, target, batches)
    orders = replay.table("order_log")
    edits = replay.table("order_edits")
    run_available_now(
        maintain_matches(orders, edits, replay.sources, replay.outputs, study)
    )
    return live_matches_table(replay.outputs).read()
