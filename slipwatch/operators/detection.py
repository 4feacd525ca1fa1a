"""The retract-and-reorder detection rule.

An order is a wrong-patient *event* if its user cancelled it quickly and soon afterwards ordered
the same item for another patient, who is also the patient of the user's very next order. Items
are matched separately for each item type (a *lane*), because an order can be a medication, a
procedure or both.

The rule only compares adjacent orders of the same user, so it needs a few sorts and no
self-join. It takes one shuffle, or two if any user is a hot key.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, first, least, lit, when

from slipwatch.functions.clock import count_minute_boundaries
from slipwatch.operators.hot_keys import HotKeys
from slipwatch.operators.sequences import NEXT, PREVIOUS, with_neighbour
from slipwatch.study import Study

RULE_INPUT_COLUMNS = (
    "order_id",
    "order_ts",
    "user_id",
    "patient_id",
    "dispensable_id",
    "proc_id",
    "action_code",
    "retract_ts",
)

SUCCESSOR_FIELDS = ("order_id", "order_ts", "patient_id")


class Lane(NamedTuple):
    """Column names for one item type: its item id and the columns that detection adds."""

    item: str
    successor: str
    reorder: str
    gap: str


MEDICATION = Lane("dispensable_id", "med_next", "med_reorder", "med_gap")
PROCEDURE = Lane("proc_id", "proc_next", "proc_reorder", "proc_gap")
LANES = (MEDICATION, PROCEDURE)


def busy_users(orders: DataFrame, row_count: int | None = None) -> HotKeys:
    """Detect hot user keys: users with too many orders for one task."""
    return HotKeys.measure(orders, ["user_id"], "order_id", "order_ts", total=row_count)


def nullify_unless_cancelled(orders: DataFrame, *columns: str) -> DataFrame:
    """Set the columns to null on orders that were not cancelled, as those cannot be events."""
    return orders.withColumns(
        {name: expr(f"if(action_code IS NULL, NULL, {name})") for name in columns}
    )


def find_successors(
    orders: DataFrame, hot_keys: HotKeys, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``next_patient_id`` to every order, and each lane's successor to the cancelled ones.

    The next patient comes from the user's next order of any kind, ordered by time. A successor is
    the user's next order of the same item, ordered by id. ``group_cols`` further partition the
    windows, so that many independent searches can run in one query.
    """
    orders = hot_keys.pin(orders)
    item_keys = {lane.successor: [*group_cols, lane.item] for lane in LANES}
    by_id = ["order_id"]
    by_time = ["order_ts", "order_id"]
    result = with_neighbour(orders, hot_keys, NEXT, by_id, SUCCESSOR_FIELDS, item_keys)
    result = nullify_unless_cancelled(result, *item_keys)
    result = with_neighbour(
        result, hot_keys, NEXT, by_time, ["patient_id"], {"next": group_cols}, orders
    )
    return result.withColumn("next_patient_id", col("next.patient_id"))


def mark_candidates(orders: DataFrame) -> DataFrame:
    """Add ``is_candidate``: the order has a next patient and a successor in at least one lane."""
    has_successor = " OR ".join(f"{lane.successor} IS NOT NULL" for lane in LANES)
    is_candidate = expr(f"next_patient_id IS NOT NULL AND ({has_successor})")
    return orders.withColumn("is_candidate", is_candidate)


def propagate_batch_successors(orders: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add each lane's candidate reorder.

    When an item is ordered several times with the same timestamp, each duplicate's successor is
    just the next duplicate. All candidates in such a batch therefore use the last one's successor.
    """
    reorders = {}
    for lane in LANES:
        batch_window = Window.partitionBy(
            *hot_keys.partition, "is_candidate", "order_ts", lane.item
        )
        reorders[lane.reorder] = first(lane.successor).over(
            batch_window.orderBy(desc("order_id"))
        )
    return orders.withColumns(reorders)


def retract_minutes() -> Column:
    """Return the minutes from order to cancellation, negative if the cancellation is earlier."""
    return count_minute_boundaries("order_ts", "retract_ts")


def lane_gap(lane: Lane) -> Column:
    """Return the minutes from cancellation to the lane's reorder, or null if not a correction."""
    reorder_ts = f"{lane.reorder}.order_ts"
    reorder_patient = f"{lane.reorder}.patient_id"
    is_correction = expr(
        f"{reorder_patient} = next_patient_id AND {reorder_patient} != patient_id "
        f"AND {reorder_ts} != order_ts AND {reorder_ts} > retract_ts"
    )
    return when(is_correction, count_minute_boundaries("retract_ts", reorder_ts))


def add_detection_columns(
    orders: DataFrame, hot_keys: HotKeys, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add all columns that the rule evaluates, without applying its two time limits."""
    orders = propagate_batch_successors(
        mark_candidates(find_successors(orders, hot_keys, group_cols)), hot_keys
    )
    return orders.withColumns(
        {
            "retract_period": retract_minutes(),
            **{lane.gap: lane_gap(lane) for lane in LANES},
        }
    )


def shortest_gap() -> Column:
    """Return the minimum cancellation-to-reorder gap across lanes."""
    return least(*(lane.gap for lane in LANES))


def flag_events(
    orders: DataFrame, hot_keys: HotKeys, study: Study, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_event`` to every order, so that rates need no join back to their denominator.

    A filter on the flag is pushed down below the batch windows, which then sort only candidates.
    """
    within_limits = (col("retract_period") <= study.retract_limit) & (
        shortest_gap() <= study.reorder_limit
    )
    is_event = col("is_candidate") & coalesce(within_limits, lit(False))
    return add_detection_columns(orders, hot_keys, group_cols).withColumn(
        "is_event", is_event
    )


def reported_reorder() -> Column:
    """Return the reorder to report for an event.

    For an order in both lanes, the medication reorder takes precedence regardless of which lane
    matched, so an event's ``reorder_period`` can exceed the limit.
    """
    return coalesce(MEDICATION.reorder, PROCEDURE.reorder)


def resolve_reorder(flagged_orders: DataFrame) -> DataFrame:
    """Filter to events and add their reorder columns."""
    reorder = reported_reorder()
    return flagged_orders.filter("is_event").withColumns(
        {
            "retract_period": col("retract_period").cast("int"),
            "reorder_id": reorder["order_id"],
            "reorder_ts": reorder["order_ts"],
            "reorder_patient_id": reorder["patient_id"],
            "reorder_period": count_minute_boundaries(
                "retract_ts", reorder["order_ts"]
            ).cast("int"),
        }
    )


def find_events(orders: DataFrame, hot_keys: HotKeys, study: Study) -> DataFrame:
    """Return the orders that are events, shuffling passthrough values only for cancelled orders."""
    passthrough_cols = [
        name for name in orders.columns if name not in RULE_INPUT_COLUMNS
    ]
    return resolve_reorder(
        flag_events(
            nullify_unless_cancelled(orders, *passthrough_cols), hot_keys, study
        )
    )


def previous_order(orders: DataFrame, id_ranges: HotKeys) -> DataFrame:
    """Return the user, patient and timestamp of the preceding order by id, across all users."""
    fields = ["user_id", "patient_id", "order_ts"]
    orders = id_ranges.pin(orders.select("order_id", *fields))
    with_previous = with_neighbour(
        orders, id_ranges, PREVIOUS, ["order_id"], fields, {"prev": ()}
    )
    return with_previous.selectExpr(
        "order_id", *(f"prev.{field} AS prev_{field}" for field in fields)
    )
