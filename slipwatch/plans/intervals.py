"""Plan the access-log pull: merge intervals, maintain the worklist and find uncovered ranges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slipwatch.functions.clock import timestamp_ntz_literal
from slipwatch.operators.hot_keys import HotKeys
from slipwatch.operators.intervals import (
    merge_user_event_windows,
    merge_spans,
    assign_interval_ids,
    find_uncovered_intervals,
)
from slipwatch.operators.worklist import carry_over_outcomes
from slipwatch.plans.events import stored_events
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source
from slipwatch.sources.layouts import INTERVALS
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result
from slipwatch.sources.table import StoredTable
from slipwatch.study import STANDARD, Study


def pull_intervals(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Return the stored events' merged windows, staged so Spark has size statistics for joins."""
    events_df = stored_events(spark, source, study, target)
    return stage_result(merge_user_event_windows(events_df), "intervals")


def merge_intervals(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Merge each user's overlapping windows into numbered intervals, stored as a new table.

    Raises ``FileExistsError`` without writing anything if the intervals table already exists.
    """
    outputs = Outputs(spark, target)
    if outputs.intervals.exists():
        raise FileExistsError(f"the table {outputs.intervals.path} exists already")
    events_df = stored_events(spark, source, study, outputs.folder)
    outputs.intervals.replace(assign_interval_ids(merge_user_event_windows(events_df)))
    return outputs.intervals.read()


def update_worklist(events_df: DataFrame, worklist_table: StoredTable) -> DataFrame:
    """Rebuild the worklist from ``events_df``, preserving the outcomes of unchanged intervals."""
    worklist_table.replace(
        carry_over_outcomes(
            assign_interval_ids(merge_user_event_windows(events_df)),
            worklist_table.read(),
        )
    )
    return worklist_table.read().select(*INTERVALS.names, "status", "old_interval_id")


def rebuild_worklist(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Update the worklist from the event table; new and extended intervals become pending."""
    events_df = stored_events(spark, source, study, target)
    return update_worklist(events_df, Outputs(spark, target).worklist)


def unpulled_ranges(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    pulled_until: date = date(2022, 1, 1),
) -> DataFrame:
    """Return the parts of later events' windows not covered by events before ``pulled_until``."""
    events_df = stored_events(spark, source, study, target)
    flagged_df = events_df.withColumn(
        "is_pulled", col("order_ts") < timestamp_ntz_literal(pulled_until)
    )
    return find_uncovered_intervals(
        merge_user_event_windows(flagged_df, "is_pulled"), col("is_pulled")
    )


def merge_nested_intervals(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Find the periods in which each patient had an active order that was later cancelled."""
    cancelled_df = Search(spark, source, study).cohort.filter("retract_ts > order_ts")
    spans_df = cancelled_df.selectExpr(
        "patient_id", "order_ts AS start_ts", "retract_ts AS stop_ts", "1 AS span_count"
    )
    spans_df = stage_result(spans_df, "standing-orders")
    return merge_spans(spans_df, HotKeys.measure(spans_df, ["patient_id"], "start_ts"))
