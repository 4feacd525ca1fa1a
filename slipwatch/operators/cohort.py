"""Build the cohort: the orders eligible for a search, with their items and cancellations.

Eligibility filters run before orders are compared with their neighbours, so an excluded order is
never treated as a "next order". There are no join hints: Spark broadcasts a side only if its
measured size allows, and otherwise splits skewed partitions itself. A log too large for the
session's shuffle partitions is repartitioned across more tasks instead, with hot patient keys split.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    lit,
    max_by,
    row_number,
)

from slipwatch.functions.clock import DAY, timestamp_ntz_literal
from slipwatch.functions.labels import label_in
from slipwatch.operators.hot_keys import (
    HotKeys,
    exceeds_shuffle_capacity,
    repartition_if_large,
)
from slipwatch.sources.catalog import Sources
from slipwatch.study import Period, Study


def in_period(period: Period) -> Column:
    """Check whether the order was placed in the period."""
    order_ts = col("order_ts")
    return (order_ts >= timestamp_ntz_literal(period.start)) & (
        order_ts < timestamp_ntz_literal(period.end)
    )


def has_searched_mode(study: Study) -> Column:
    return label_in("order_mode", study.order_mode, ignore_case=study.ignore_case)


def has_searched_description(study: Study) -> Column:
    """Check that the description is non-null and does not mark a free-text order."""
    is_excluded = label_in(
        "order_desc", *study.excluded_descriptions, ignore_case=study.ignore_case
    )
    return isnotnull("order_desc") & ~is_excluded


def filter_date_range(orders: DataFrame, period: Period) -> DataFrame:
    """Keep the orders placed in the period."""
    return orders.filter(in_period(period))


def filter_standard_orders(orders: DataFrame, study: Study) -> DataFrame:
    """Keep the orders that have a user, the study's order mode and a specific item."""
    return orders.filter(
        isnotnull("user_id")
        & has_searched_mode(study)
        & has_searched_description(study)
    )


def filter_valid_patients(
    orders: DataFrame, valid_patients: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Drop orders for test records and unknown patients. ``hot`` handles skew in a large join."""
    if hot:
        return hot.keep_listed(orders, valid_patients, "order_id")
    return orders.join(valid_patients, "patient_id", "left_semi")


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep one row per order, removing exact duplicates caused by redelivery.

    Spark also applies the rank filter before the shuffle, and for rows with string columns it is
    faster than ``dropDuplicates``.
    """
    row_num = row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    return orders.withColumn("copy_no", row_num).filter("copy_no = 1").drop("copy_no")


def join_subtypes(orders: DataFrame, sources: Sources) -> DataFrame:
    """Add the items, creator and department from the medication and procedure records.

    An order may have both records, or neither.
    """
    med_orders = sources["med_orders"].selectExpr(
        "order_id",
        "medication_id",
        "dispensable_id",
        "creator_id AS med_creator_id",
        "dept_id AS med_dept_id",
    )
    proc_orders = sources["proc_orders"].select(
        "order_id", "proc_id", "creator_id", "dept_id"
    )
    return (
        orders.join(med_orders, "order_id", "left")
        .join(proc_orders, "order_id", "left")
        .withColumns(
            {
                "creator_id": coalesce("med_creator_id", "creator_id"),
                "dept_id": coalesce("dept_id", "med_dept_id"),
            }
        )
        .drop("med_creator_id", "med_dept_id")
    )


def get_background_users(user_accounts: DataFrame, study: Study) -> DataFrame:
    """Return the user IDs of interfaces and other non-human accounts."""
    is_background = col("record_type") == study.background_record_type
    return user_accounts.filter(is_background).select("user_id")


def get_excluded_creators(background_users: DataFrame) -> DataFrame:
    """Return the creator IDs whose orders are excluded, as ``barred_id``.

    An unknown creator might be a background account, so null is also excluded if any account is.
    """
    return background_users.selectExpr("explode(array(user_id, NULL)) AS barred_id")


def exclude_background(orders: DataFrame, background_users: DataFrame) -> DataFrame:
    """Drop the orders that a background account created, or may have created."""
    return orders.join(
        get_excluded_creators(background_users),
        expr("creator_id <=> barred_id"),
        "left_anti",
    )


def cancel_lines(order_edits: DataFrame, study: Study) -> DataFrame:
    """Return the edit lines that cancel an order."""
    return order_edits.filter(col("action_code") == study.cancel_action)


def get_latest_cancellations(order_edits: DataFrame, study: Study) -> DataFrame:
    """Return each order's cancellation with the highest line number, regardless of timestamp."""
    return (
        cancel_lines(order_edits, study)
        .groupBy("order_id")
        .agg(
            F.max("line_no").alias("line_no"),
            max_by("edit_ts", "line_no").alias("retract_ts"),
            count_distinct("line_no").alias("cancel_lines"),
        )
    )


def join_cancellations(
    orders: DataFrame, cancellations: DataFrame, study: Study
) -> DataFrame:
    """Add ``retract_ts`` and an ``action_code`` that flags cancellations even without a timestamp."""
    flagged_cancellations = cancellations.select(
        "order_id", "retract_ts", lit(study.cancel_action).alias("action_code")
    )
    return orders.join(flagged_cancellations, "order_id", "left")


def prune_sources_to_period(sources: Sources, period: Period) -> tuple[Sources, int]:
    """Return the sources pruned to the period's order ID range, and the period's log row count.

    Only the log has the order timestamp. IDs mostly increase over time, so an ID range filter lets
    Parquet skip most of the other order tables, and a one-month search avoids shuffling all history.
    """
    date_ranges = [(period.start, period.end - DAY)]
    order_log = filter_date_range(sources.on_days("order_log", date_ranges), period)
    min_id, max_id, log_row_count = order_log.selectExpr(
        "min(order_id)", "max(order_id)", "count(*)"
    ).first()
    in_range = col("order_id").between(min_id, max_id)
    detail_tables = ("order_edits", "med_orders", "proc_orders")
    pruned_tables = {name: sources[name].filter(in_range) for name in detail_tables}
    return (
        sources.with_frames(order_log=order_log.filter(in_range), **pruned_tables),
        log_row_count,
    )


def filter_order_log(
    sources: Sources, study: Study, log_row_count: int = 0
) -> DataFrame:
    """Apply the eligibility filters on the order log's own columns, then deduplicate."""
    order_log = filter_date_range(sources["order_log"], study.period)
    is_large = exceeds_shuffle_capacity(order_log.sparkSession, log_row_count)
    hot = (
        HotKeys.measure(order_log, ["patient_id"], total=log_row_count)
        if is_large
        else None
    )
    orders = filter_standard_orders(order_log, study)
    orders = filter_valid_patients(orders, sources["valid_patients"], hot)
    return deduplicate_orders(repartition_if_large(orders, log_row_count, "order_id"))


def filter_by_creator(orders: DataFrame, sources: Sources, study: Study) -> DataFrame:
    """Join the subtype records and keep only the orders created by human users."""
    background_users = get_background_users(sources["user_accounts"], study)
    return exclude_background(join_subtypes(orders, sources), background_users)


def cohort(sources: Sources, study: Study, log_row_count: int = 0) -> DataFrame:
    """Return the eligible orders with their items and cancellations, as input for detection.

    The patient filter runs first and the creator filter last, so everything in between shares one
    shuffle by order ID. Each task sorts its partition of all four order tables at once, so pass
    the period's ``log_row_count`` to keep tasks small.
    """
    cancellations = get_latest_cancellations(
        repartition_if_large(sources["order_edits"], log_row_count, "order_id"), study
    )
    orders = join_cancellations(
        filter_order_log(sources, study, log_row_count), cancellations, study
    )
    return filter_by_creator(orders, sources, study)


def join_role(orders: DataFrame, sources: Sources) -> DataFrame:
    """Add ``user_role``, the type of the ordering provider."""
    roles = sources["providers"].selectExpr("provider_id", "provider_type AS user_role")
    return orders.join(roles, "provider_id", "left")


def join_service(
    orders: DataFrame, sources: Sources, log_row_count: int = 0
) -> DataFrame:
    """Add the ``service`` of the hospital encounter.

    For a full cohort, pass the period's ``log_row_count`` to keep tasks small.
    """
    services = (
        sources["encounters"]
        .join(sources.code_names("service", "service_code", "service"), "service_code")
        .select("encounter_id", "service")
    )
    if not exceeds_shuffle_capacity(orders.sparkSession, log_row_count):
        return orders.join(services, "encounter_id", "left")
    hot = HotKeys.measure(sources["order_log"], ["encounter_id"], total=log_row_count)
    return hot.look_up(orders, services, "order_id")


def join_order_context(
    orders: DataFrame, sources: Sources, log_row_count: int = 0
) -> DataFrame:
    """Add ``user_role`` and the ``service`` of the hospital encounter.

    Detection needs neither, so a search joins them only to the small set of detected events.
    """
    return join_role(join_service(orders, sources, log_row_count), sources)
