"""Streaming jobs for the latest cancellation per order and for quick retractions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from slipwatch.functions.clock import count_minute_boundaries
from slipwatch.operators import cohort
from slipwatch.sources.catalog import Source
from slipwatch.sources.layouts import TableSpec
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result
from slipwatch.sources.table import StoredTable
from slipwatch.streaming.feeds import (
    run_available_now,
    build_foreach_batch_writer,
    union_orders_and_edits,
)
from slipwatch.streaming.replay import DEFAULT_NUM_BATCHES, Replay
from slipwatch.study import STANDARD, Study

CANCELLATIONS = TableSpec.of(
    "order_id bigint, line_no int, retract_ts timestamp_ntz",
    cluster_by=("order_id",),
    skip_by="order_id",
)

QUICK_RETRACTIONS = TableSpec.of(
    "order_id bigint, line_no int, user_id string, patient_id string, order_ts timestamp_ntz, "
    "edit_ts timestamp_ntz, retract_period bigint",
    skip_by="order_id",
)

_ROWS_SEEN = TableSpec.of(
    "order_id bigint, is_order boolean, user_id string, patient_id string, "
    "order_ts timestamp_ntz, line_no int, edit_ts timestamp_ntz",
    skip_by="order_id",
)


def cancellations_table(outputs: Outputs) -> StoredTable:
    return outputs.table("cancellations", CANCELLATIONS)


def quick_retractions_table(outputs: Outputs) -> StoredTable:
    return outputs.table("quick_retractions", QUICK_RETRACTIONS)


def maintain_cancellations(
    edits: DataFrame, outputs: Outputs, study: Study = STANDARD
) -> DataStreamWriter:
    """Upsert each order's latest cancellation, unless the stored ``line_no`` is equal or higher."""
    table = cancellations_table(outputs)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        incoming = cohort.get_latest_cancellations(batch_df, study).select(
            *CANCELLATIONS.names
        )
        incoming = stage_result(incoming, "cancellations", outputs.spark)
        stored = table.read_near(incoming).selectExpr(
            "order_id AS stored_id", "line_no AS highest"
        )
        updates = incoming.join(
            stored, expr("order_id = stored_id AND line_no <= highest"), "anti"
        )
        table.replace_keys(updates.select("order_id"), updates)

    return build_foreach_batch_writer(
        cohort.cancel_lines(edits, study), outputs, "cancellations", process_batch
    )


def report_quick_retractions(
    orders: DataFrame, edits: DataFrame, outputs: Outputs, study: Study = STANDARD
) -> DataStreamWriter:
    """Join cancel lines to their orders and append those within the retraction limit.

    Either side may arrive first. A row is emitted once both are present.
    """
    state_table = outputs.table("state/quick_retractions", _ROWS_SEEN)
    output_table = quick_retractions_table(outputs)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        incoming = state_table.append(batch_df.distinct())
        state_df = state_table.read_near(incoming)
        retractions = (
            state_df.filter("NOT is_order")
            .select("order_id", "line_no", "edit_ts")
            .join(incoming, "order_id", "left_semi")
            .join(state_df.filter("is_order").drop("line_no", "edit_ts"), "order_id")
            .withColumn(
                "retract_period", count_minute_boundaries("order_ts", "edit_ts")
            )
            .filter(col("retract_period") <= study.retract_limit)
            .join(
                output_table.read_near(incoming), ["order_id", "line_no"], "left_anti"
            )
        )
        output_table.append(retractions.distinct())

    combined = union_orders_and_edits(orders, cohort.cancel_lines(edits, study))
    return build_foreach_batch_writer(
        combined.select(*_ROWS_SEEN.names), outputs, "quick_retractions", process_batch
    )


def stream_latest_cancellation(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the edit history as a stream and return the latest cancellation for each order."""
    replay = Replay(spark, source, target, batches)
    run_available_now(
        maintain_cancellations(replay.table("order_edits"), replay.outputs, study)
    )
    return cancellations_table(replay.outputs).read()


def stream_quick_retractions(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay orders and edits and return every cancel line within the retraction limit."""
    replay = Replay(spark, source, target, batches)
    orders = replay.table("order_log")
    edits = replay.table("order_edits")
    run_available_now(report_quick_retractions(orders, edits, replay.outputs, study))
    return quick_retractions_table(replay.outputs).read()
