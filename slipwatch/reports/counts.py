"""Event counts and summaries of the dates, users, patients and departments involved."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, month, year

from slipwatch.functions.clock import calendar_date
from slipwatch.functions.labels import label, same_label_yn
from slipwatch.functions.rates import count_aggregates
from slipwatch.operators import enrichment, masking
from slipwatch.operators.cohort import join_role
from slipwatch.operators.constraints import meets_constraints
from slipwatch.plans.events import event_detail, stored_events
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source
from slipwatch.sources.layouts import EVENTS
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study


def order_year() -> Column:
    return year("order_ts").alias("order_year")


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a report by its first column, ascending with nulls first."""
    return report.orderBy(report.columns[0])


def count_events(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Count the events in the study period."""
    return Search(spark, source, study).events().agg(count("*").alias("event_count"))


def count_by_year(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Count detected events and valid event table rows per order year."""
    search = Search(spark, source, study)
    matches = stage_result(search.matches(), "matches")
    valid_rows = enrichment.event_rows(matches, search.sources, study).filter(
        meets_constraints(EVENTS)
    )
    event_counts = matches.groupBy(order_year()).agg(count("*").alias("event_count"))
    valid_counts = valid_rows.groupBy(order_year()).agg(count("*").alias("stored_rows"))
    return sort_report(
        event_counts.join(valid_counts, "order_year", "left").fillna({"stored_rows": 0})
    )


def count_by_month(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Count events by month of the year, aggregated across all years."""
    by_month = (
        Search(spark, source, study)
        .events()
        .groupBy(month("order_ts").alias("order_month"))
    )
    return sort_report(by_month.agg(count("*").alias("event_count")))


def count_roles(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Count the events whose ordering provider has a role, and the number of distinct roles."""
    search = Search(spark, source, study)
    return join_role(search.events("provider_id"), search.sources).agg(
        count("user_role").alias("role_rows"),
        count_distinct(label("user_role")).alias("distinct_roles"),
    )


def event_date_span(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Return the earliest and latest order dates in the event table."""
    order_date = calendar_date("order_ts")
    events = stored_events(spark, source, study, target)
    return events.agg(
        F.min(order_date).alias("first_date"), F.max(order_date).alias("last_date")
    )


def orders_per_flagged_user(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Count orders and events for each user with at least one event."""
    user_counts = (
        Search(spark, source, study)
        .judged()
        .groupBy("user_id")
        .agg(*count_aggregates())
    )
    return user_counts.filter("event_count > 0")


def distinct_subjects(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """List the distinct patients and ordering users involved in events."""
    return masking.get_distinct_subjects(
        event_detail(spark, source, study), "patient", "user"
    )


def department_flows(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Count stored events by order and reorder department to show which pairs get confused."""
    flows = (
        stored_events(spark, source, study, target)
        .groupBy(label("order_dept_name"), label("reorder_dept_name"))
        .agg(count_distinct("order_id").alias("event_count"))
    )
    total_outgoing = F.sum("event_count").over(Window.partitionBy("order_dept_name"))
    dept_match = same_label_yn(
        "order_dept_name", "reorder_dept_name", study.ignore_case
    )
    return flows.withColumns(
        {"flow_share": col("event_count") / total_outgoing, "dept_match_yn": dept_match}
    )
