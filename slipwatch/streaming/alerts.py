"""Early alerts for likely wrong-patient orders, raised while staff can still intervene.

The exact rule depends on orders that may not have arrived yet, so its events can be withdrawn. An
alert relies only on immutable facts: a quick cancellation, and the same user ordering the same item
for another patient soon afterwards. It is raised in the micro-batch where the last fact arrives.

The facts are five rows from four independent feeds: two orders, their item records, and the
cancellation. The watermark is defined on ``arrival_ts``, since item records have no event time.
Rows may be out of order and of any age, as long as they arrive within ``max_lateness`` of the
order they belong to. After that the watermark evicts them, which bounds the state size.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, coalesce, col, explode, expr, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from slipwatch.functions.clock import (
    DAY,
    as_utc_timestamp,
    count_minute_boundaries,
    shift_timestamp,
    time_bucket_index,
)
from slipwatch.operators import cohort
from slipwatch.operators.arrivals import ROW_KEYS, with_arrival
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.layouts import TableSpec
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result
from slipwatch.sources.table import StoredTable
from slipwatch.streaming.feeds import run_available_now, build_foreach_batch_writer
from slipwatch.streaming.replay import DEFAULT_NUM_BATCHES, Replay
from slipwatch.study import STANDARD, Study

ALERTS = TableSpec.of(
    "order_id bigint, user_id string, patient_id string, order_ts timestamp_ntz, "
    "retract_ts timestamp_ntz, reorder_id bigint, reorder_patient_id string, "
    "reorder_ts timestamp_ntz, alert_ts timestamp_ntz",
    skip_by="order_id",
)

LATE_ROWS = TableSpec.of(
    "source_table string, order_id bigint, row_ts timestamp_ntz, arrival_ts timestamp_ntz"
)

_FACTS = LATE_ROWS.plus(
    "user_id string, patient_id string, item bigint, creator_id string"
)


def alerts_table(outputs: Outputs) -> StoredTable:
    """Return the alerts table. ``alert_ts`` is the latest arrival time of an alert's input rows."""
    return outputs.table("alerts", ALERTS)


def late_rows_table(outputs: Outputs) -> StoredTable:
    """Return the table of late orders and cancellations whose alerts may have been missed."""
    return outputs.table("late_for_alerts", LATE_ROWS)


def build_alert_facts(
    tables: Mapping[str, DataFrame], study: Study = STANDARD
) -> DataFrame:
    """Union the alert inputs from the four order tables. Each must have an ``arrival_ts``."""

    def select_facts(table_name: str, df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS source_table", "order_id", "arrival_ts", *extra_exprs
        )

    orders = cohort.filter_standard_orders(tables["order_log"], study)
    cancellations = cohort.cancel_lines(tables["order_edits"], study)
    fact_dfs = [
        select_facts(
            "order_log", orders, "order_ts AS row_ts", "user_id", "patient_id"
        ),
        select_facts("order_edits", cancellations, "edit_ts AS row_ts"),
        select_facts(
            "med_orders", tables["med_orders"], "dispensable_id AS item", "creator_id"
        ),
        select_facts(
            "proc_orders", tables["proc_orders"], "proc_id AS item", "creator_id"
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs)


def raise_alerts(
    facts: DataFrame,
    sources: Sources,
    outputs: Outputs,
    study: Study = STANDARD,
    max_lateness: timedelta = DAY,
) -> DataStreamWriter:
    """Append one alert per suspect order, and record rows delayed by more than ``max_lateness``.

    Patients and accounts are looked up again in each micro-batch, only for its few suspect orders.
    """
    alerts_sink = alerts_table(outputs)
    late_rows_sink = late_rows_table(outputs)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        staged = stage_result(batch_df, "suspects", outputs.spark)
        late_rows = staged.filter("reorder_id IS NULL")
        suspects = staged.filter("reorder_id IS NOT NULL")
        if not (late_rows_sink.has_load(load_id) or late_rows.isEmpty()):
            late_rows_sink.append(late_rows, [load_id])
        if not suspects.isEmpty():
            eligible = _filter_eligible(suspects, sources.refreshed(), study)
            new_alerts = eligible.join(
                alerts_sink.read_near(suspects), "order_id", "left_anti"
            )
            earliest_alert = min_by(
                struct("*"), struct("alert_ts", "reorder_id", "retract_ts")
            )
            alerts_sink.append(
                new_alerts.groupBy("order_id")
                .agg(earliest_alert.alias("own"))
                .select("own.*")
            )

    late_facts = facts.filter(
        col("arrival_ts") > shift_timestamp("row_ts", max_lateness)
    ).select(*LATE_ROWS.names)
    stream = _detect_suspect_orders(facts, study, max_lateness).unionByName(
        late_facts, allowMissingColumns=True
    )
    return build_foreach_batch_writer(stream, outputs, "alerts", process_batch)


def stream_early_alerts(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
    max_lateness: timedelta = DAY,
) -> DataFrame:
    """Replay the period's orders, item records and edits in arrival order, and return the alerts.

    A missing arrival time falls back to the row's event time, then to its order's timestamp.
    A long history is split into more than ``num_batches`` micro-batches, to keep the state small.
    """
    replay = Replay(spark, source, target, num_batches, stateful=True)
    sources, _ = cohort.prune_sources_to_period(replay.sources, study.period)
    facts = build_alert_facts(
        {name: with_arrival(sources, name) for name in ROW_KEYS}, study
    )
    order_ts = expr("max(if(source_table = 'order_log', row_ts, NULL))")
    arrival_ts = coalesce(
        "arrival_ts", "row_ts", order_ts.over(Window.partitionBy("order_id"))
    )
    facts = stage_result(facts.withColumn("arrival_ts", arrival_ts), "facts")
    facts_stream = replay.copy(
        facts.dropna(subset="arrival_ts"), _FACTS, "as_received", "arrival_ts"
    )
    run_available_now(
        raise_alerts(facts_stream, replay.sources, replay.outputs, study, max_lateness)
    )
    return alerts_table(replay.outputs).read()


def _detect_suspect_orders(
    facts: DataFrame, study: Study, max_lateness: timedelta
) -> DataFrame:
    """Return a stream of quickly cancelled orders joined to their likely reorders."""
    # Build the orders stream twice: if it were reused, Spark would watermark only one side.
    orders = _join_order_items(facts, max_lateness)
    reorders = _join_order_items(facts, max_lateness)
    cancellations = _nest_as_struct(
        "cancel", _with_arrival_watermark(facts, max_lateness, "order_edits")
    )
    within_retract_limit = (
        count_minute_boundaries("order_ts", "cancel.row_ts") <= study.retract_limit
    )
    retract_condition = (
        expr("cancel.order_id = order_id")
        & within_retract_limit
        & _within_lateness_bound("cancel", max_lateness)
    )

    # Adding a time bucket to the join key spreads a hot user/item pair over many state keys.
    bucket_size = timedelta(minutes=study.reorder_limit + 1)
    cancel_bucket = time_bucket_index("cancel.row_ts", bucket_size)
    retracted = orders.join(cancellations, retract_condition).drop("cancel_at")
    retracted = retracted.withColumn(
        "slot", explode(array(cancel_bucket, cancel_bucket + 1))
    )
    reorder_condition = (
        expr("again.user_id = user_id AND again.lane = lane AND again.item = item")
        & (time_bucket_index("again.order_ts", bucket_size) == col("slot"))
        & expr("again.patient_id != patient_id AND again.order_id > order_id")
        & expr("again.order_ts > cancel.row_ts AND again.order_ts != order_ts")
        & (
            count_minute_boundaries("cancel.row_ts", "again.order_ts")
            <= study.reorder_limit
        )
        & _within_lateness_bound("again", max_lateness)
    )
    return retracted.join(
        _nest_as_struct("again", reorders), reorder_condition
    ).selectExpr(
        "order_id",
        "user_id",
        "patient_id",
        "creator_id",
        "order_ts",
        "cancel.row_ts AS retract_ts",
        "again.order_id AS reorder_id",
        "again.patient_id AS reorder_patient_id",
        "again.creator_id AS reorder_creator_id",
        "again.order_ts AS reorder_ts",
        "greatest(arrival_ts, cancel.arrival_ts, again.arrival_ts) AS alert_ts",
    )


def _join_order_items(facts: DataFrame, max_lateness: timedelta) -> DataFrame:
    """Join orders to their item records, giving one row per order and order type (``lane``)."""
    item_records = _nest_as_struct(
        "record",
        _with_arrival_watermark(facts, max_lateness, "med_orders", "proc_orders"),
    )
    join_condition = expr("record.order_id = order_id") & _within_lateness_bound(
        "record", max_lateness
    )
    orders_with_items = _with_arrival_watermark(facts, max_lateness, "order_log").join(
        item_records, join_condition
    )
    return orders_with_items.selectExpr(
        "order_id",
        "user_id",
        "patient_id",
        "row_ts AS order_ts",
        "record.source_table AS lane",
        "record.item",
        "record.creator_id",
        "greatest(arrival_ts, record.arrival_ts) AS arrival_ts",
        "arrived_at",
    )


def _with_arrival_watermark(
    facts: DataFrame, max_lateness: timedelta, *table_names: str
) -> DataFrame:
    source_rows = facts.filter(col("source_table").isin(*table_names))
    timestamped = source_rows.withColumn("arrived_at", as_utc_timestamp("arrival_ts"))
    return timestamped.withWatermark(
        "arrived_at", f"{max_lateness.total_seconds():.0f} seconds"
    )


def _nest_as_struct(name: str, df: DataFrame) -> DataFrame:
    """Nest all but the watermark column in a struct, to avoid ambiguous column names in a join."""
    row_struct = struct(*df.drop("arrived_at").columns)
    return df.select(row_struct.alias(name), col("arrived_at").alias(f"{name}_at"))


def _within_lateness_bound(name: str, max_lateness: timedelta) -> Column:
    """Build the arrival time range condition that lets Spark evict stream-stream join state."""
    interval = f"INTERVAL {max_lateness.total_seconds():.0f} SECONDS"
    return expr(
        f"{name}_at >= arrived_at - {interval} AND {name}_at <= arrived_at + {interval}"
    )


def _filter_eligible(suspects: DataFrame, sources: Sources, study: Study) -> DataFrame:
    """Keep suspects whose order and reorder were both created by a person for a valid patient."""
    # Filter to this batch's patients first, to avoid shuffling all patients in every micro-batch.
    patient_ids = suspects.selectExpr(
        "explode(array(patient_id, reorder_patient_id)) AS patient_id"
    )
    valid_patients = (
        sources["valid_patients"]
        .join(patient_ids, "patient_id", "left_semi")
        .toDF("valid_id")
    )
    excluded_creators = cohort.get_excluded_creators(
        cohort.get_background_users(sources["user_accounts"], study)
    )
    for prefix in ("", "reorder_"):
        suspects = suspects.join(
            valid_patients, expr(f"{prefix}patient_id = valid_id"), "left_semi"
        )
        suspects = suspects.join(
            excluded_creators, expr(f"{prefix}creator_id <=> barred_id"), "left_anti"
        )
    return suspects
