"""Backfill the event table by month, reproducing the scheduled monthly loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from slipwatch.functions.clock import month_start
from slipwatch.functions.rates import count_aggregates
from slipwatch.operators import enrichment
from slipwatch.operators.constraints import meets_constraints
from slipwatch.operators.detection import resolve_reorder
from slipwatch.plans.search import MATCH_CONTEXT, Search, to_matches
from slipwatch.sources.catalog import Source
from slipwatch.sources.layouts import EVENTS, TableSpec
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Period, Study, first_of_next_month

LOADED, REFUSED = "loaded", "refused"

BACKFILL_STATUS = TableSpec.of(
    "month_start date, order_count bigint, event_count bigint, bad_rows bigint, status string, "
    "stored_rows bigint"
)


def backfill_monthly_loads(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Load each month of the period atomically and return the backfill status table.

    Months are searched independently, but in a single pass over the sources. A month is rejected
    if any of its rows violates the event table's constraints. Reruns skip loaded months and retry
    rejected ones. The period must consist of whole months.
    """
    if (study.period.start.day, study.period.end.day) != (1, 1):
        raise ValueError("a backfill starts and ends on the first day of a month")
    outputs = Outputs(spark, target)
    status_table = outputs.table("monthly_ledger", BACKFILL_STATUS)
    loaded_months = {
        row.month_start
        for row in status_table.read().filter(col("status") == LOADED).collect()
    }
    pending_months = [
        month for month in study.period.months() if month not in loaded_months
    ]
    if not pending_months:
        return status_table.read()

    search = Search(
        spark,
        source,
        study.over(Period(pending_months[0], first_of_next_month(pending_months[-1]))),
    )
    evaluated_df = search.judged_by_month(*MATCH_CONTEXT).filter(
        col("month_start").isin(pending_months)
    )
    evaluated_df = stage_result(evaluated_df, "judged")
    matches_df = to_matches(resolve_reorder(evaluated_df), search.sources)
    events_df = enrichment.event_rows(matches_df, search.sources, study)
    events_df = stage_result(
        events_df.withColumn("month_start", month_start("order_ts")), "event-rows"
    )
    outcomes = _build_monthly_outcomes(
        pending_months, evaluated_df, events_df
    ).collect()

    # Check the event table's own load history, in case a run stopped before writing the status table.
    valid_months = [
        outcome.month_start for outcome in outcomes if outcome.status == LOADED
    ]
    missing_months = [
        month
        for month in valid_months
        if not outputs.events.has_load(_format_load_name(month))
    ]
    outputs.events.append(
        events_df.filter(col("month_start").isin(missing_months)),
        map(_format_load_name, missing_months),
    )
    status_table.replace_where(
        col("month_start").isin(pending_months),
        create_local_df(spark, BACKFILL_STATUS.ddl, outcomes),
    )
    return status_table.read()


def _build_monthly_outcomes(
    months: Sequence[date], evaluated_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    search_counts_df = evaluated_df.groupBy("month_start").agg(*count_aggregates())
    validation_counts_df = events_df.groupBy("month_start").agg(
        count("*").alias("built_rows"),
        count_if(~meets_constraints(EVENTS)).alias("bad_rows"),
    )
    is_valid = col("bad_rows") == 0
    return (
        create_local_df(events_df.sparkSession, "month_start date", zip(months))
        .join(search_counts_df, "month_start", "left")
        .join(validation_counts_df, "month_start", "left")
        .fillna(0)
        .withColumn("status", when(is_valid, LOADED).otherwise(REFUSED))
        .withColumn("stored_rows", when(is_valid, col("built_rows")).otherwise(0))
        .select(*BACKFILL_STATUS.names)
    )


def _format_load_name(month: date) -> str:
    return f"month {month:%Y-%m}"
