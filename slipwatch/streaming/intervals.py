"""Incrementally maintain each user's merged intervals as events are appended."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slipwatch.operators.intervals import event_spans, merge_by_hour
from slipwatch.plans.events import stored_events
from slipwatch.sources.catalog import Source
from slipwatch.sources.layouts import EVENTS, TableSpec
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result
from slipwatch.sources.table import StoredTable
from slipwatch.streaming.feeds import (
    run_available_now,
    build_foreach_batch_writer,
    user_cluster_key,
)
from slipwatch.streaming.replay import DEFAULT_NUM_BATCHES, Replay
from slipwatch.study import STANDARD, Study

LIVE_INTERVALS = TableSpec.of(
    "user_id string, seq bigint, start_ts timestamp_ntz, stop_ts timestamp_ntz, "
    "event_count bigint, user_no int"
).clustered("user_no")

_COUNTED = TableSpec.of(
    "order_id bigint, user_id string, start_ts timestamp_ntz, stop_ts timestamp_ntz"
).clustered("order_id")


def live_intervals_table(outputs: Outputs) -> StoredTable:
    return outputs.table("live_intervals", LIVE_INTERVALS)


def maintain_intervals(events: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Merge each micro-batch's event windows into the stored intervals of their users.

    Merging is associative, so a merged interval can replace its windows and earlier events are
    never reprocessed. A state table tracks the processed events to avoid double counting.
    """
    table = live_intervals_table(outputs)
    state_table = outputs.table("state/live_intervals", _COUNTED)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        incoming = stage_result(batch_df.distinct(), "windows", outputs.spark)
        new_windows = incoming.join(
            state_table.read_near(incoming), _COUNTED.names, "left_anti"
        )
        if not table.has_load(load_id):
            users = incoming.select("user_id", user_cluster_key())
            stored = table.read_near(users).join(users, "user_id", "left_semi")
            stored = stored.drop("seq", "user_no").withColumnRenamed(
                "event_count", "span_count"
            )
            merged = merge_by_hour(
                stored.unionByName(new_windows.drop("order_id")), "user_id"
            )
            merged = merged.withColumnRenamed("span_count", "event_count")
            table.replace_keys(users, merged.select("*", user_cluster_key()), [load_id])
        state_table.append(new_windows)

    return build_foreach_batch_writer(
        event_spans(events, "order_id"), outputs, "live_intervals", process_batch
    )


def stream_merge_intervals(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the event table, loading it first if needed, and return the final intervals."""
    replay = Replay(spark, source, target, batches)
    events = stored_events(spark, source, study, replay.outputs.folder)
    run_available_now(
        maintain_intervals(replay.copy(events, EVENTS, "events"), replay.outputs)
    )
    return live_intervals_table(replay.outputs).read().drop("user_no")
