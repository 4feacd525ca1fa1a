"""The retract-and-reorder rule as commonly described, for comparison with the implemented rule.

An order is cancelled within ten minutes, and within ten more the same user orders the same item
for another patient, with no order for anyone else in between. Unlike the implemented rule, this
uses elapsed time and searches forward from the cancellation rather than from the order.

Each retraction is added to its user's order sequence as a *probe* row at the cancellation time, and
window functions look ahead from it. This avoids a self-join, however many orders the user has.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    posexplode,
    when,
)

from slipwatch.functions.clock import shift_timestamp
from slipwatch.operators.detection import LANES
from slipwatch.operators.ranges import BLOCK_COL, assign_time_blocks
from slipwatch.study import Study


def find_described_reorders(orders: DataFrame, study: Study) -> DataFrame:
    """Return the earliest ``described_reorder_id`` for each order that matches the described rule.

    A reorder qualifies in one of two ways. Either it has the earliest order timestamp after the
    cancellation, so no order can intervene, or it is for the first patient after the cancellation
    and is placed no later than the first order for any other patient.
    """
    reorder_limit = timedelta(minutes=study.reorder_limit)
    retract_deadline = shift_timestamp(
        "order_ts", timedelta(minutes=study.retract_limit)
    )
    is_retracted = col("retract_ts").between(col("order_ts"), retract_deadline)
    timeline = (
        orders.withColumn("is_probe", explode(array(lit(False), lit(True))))
        .filter(~col("is_probe") | is_retracted)
        .withColumn("at", expr("if(is_probe, retract_ts, order_ts)"))
        .withColumn(
            "this", expr("if(is_probe, NULL, struct(at, order_id, patient_id))")
        )
    )
    timeline = assign_time_blocks(timeline, "at", reorder_limit, ~col("is_probe"))
    timeline = _with_next_order_and_patient_change(timeline, "first", "change")

    timeline = timeline.select("*", posexplode(array(*(lane.item for lane in LANES))))
    timeline = timeline.withColumnsRenamed({"pos": "lane", "col": "item"}).dropna(
        subset="item"
    )
    timeline = _with_next_order_and_patient_change(
        timeline, "first_alike", "change_alike", "lane", "item"
    )
    timeline = timeline.withColumn(
        "sought", expr("if(is_probe, first.patient_id, patient_id)")
    )
    timeline = timeline.withColumns(
        {
            "for_first_patient": _next_non_null("this", "lane", "item", "sought"),
            "for_anyone_else": expr(
                "if(first_alike.patient_id != patient_id, first_alike, change_alike)"
            ),
        }
    )

    immediate_reorder = when(
        expr("for_anyone_else.at = first.at"), col("for_anyone_else")
    )
    uninterrupted_reorder = when(
        expr(
            "sought != patient_id AND (change IS NULL OR for_first_patient.at <= change.at)"
        ),
        col("for_first_patient"),
    )
    return (
        timeline.withColumn("reorder", least(immediate_reorder, uninterrupted_reorder))
        .filter(
            col("is_probe")
            & (col("reorder.at") <= shift_timestamp("at", reorder_limit))
        )
        .groupBy("order_id")
        .agg(F.min("reorder")["order_id"].alias("described_reorder_id"))
    )


def _next_non_null(column: str, *partition_cols: str) -> Column:
    """Return the next non-null value. Probe rows sort after orders with the same timestamp."""
    window_spec = Window.partitionBy(BLOCK_COL, "user_id", *partition_cols).orderBy(
        "at", "is_probe", "order_id"
    )
    return expr(f"lead({column}) IGNORE NULLS").over(window_spec)


def _with_next_order_and_patient_change(
    df: DataFrame, next_order_col: str, patient_change_col: str, *partition_cols: str
) -> DataFrame:
    """Add each probe row's next order, and the first order after that where the patient changes."""
    patient_change = expr(
        f"if(this.patient_id != {next_order_col}.patient_id, {next_order_col}, NULL)"
    )
    return (
        df.withColumn(next_order_col, _next_non_null("this", *partition_cols))
        .withColumn(patient_change_col, patient_change)
        .withColumn(
            patient_change_col, _next_non_null(patient_change_col, *partition_cols)
        )
    )
