"""Enrich events and load them into the event table."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from slipwatch.operators import enrichment
from slipwatch.operators.cohort import in_period
from slipwatch.operators.constraints import (
    ValidationResult,
    validate_rows,
    meets_constraints,
)
from slipwatch.plans.search import Search
from slipwatch.session import run_concurrently
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.layouts import EVENTS
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Period, Study

OVERLAPPING_RUNS = (
    Period(date(2021, 1, 1), date(2022, 7, 1)),
    Period(date(2022, 1, 1), date(2023, 1, 1)),
)


def validate_events(rows: DataFrame) -> ValidationResult:
    """Materialize enriched events once and split them into valid and rejected rows."""
    return validate_rows(stage_result(rows, "event-rows"), EVENTS)


def append_events(
    events: ValidationResult, outputs: Outputs, load_name: str | None = None
) -> None:
    """Append valid events and quarantine invalid ones with their rejection reason.

    The table has no key, so appending the same events again creates duplicates. Pass a
    ``load_name`` to make the append idempotent.
    """
    load_name = load_name or uuid4().hex
    outputs.events.create_if_absent()
    if not outputs.rejected_events.has_load(load_name):
        outputs.rejected_events.append(events.rejected, [load_name])
    if not outputs.events.has_load(load_name):
        outputs.events.append(events.storable, [load_name])


def replace_events(events: ValidationResult, outputs: Outputs, period: Period) -> None:
    """Overwrite the stored and rejected events whose order time falls within ``period``."""
    outputs.rejected_events.replace_where(in_period(period), events.rejected)
    load_name = f"reload from {period.start} to {period.end}"
    outputs.events.replace_where(in_period(period), events.storable, [load_name])


def event_detail(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Enrich each event with the patient, encounter, staff and department of its order record."""
    search = Search(spark, source, study)
    return enrichment.event_detail(search.matches(), search.sources)


def classify_department(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Label each event's department as emergency, intensive care or other."""
    classified_df = enrichment.classify_department(
        event_detail(spark, source, study), study
    )
    return classified_df.select("order_id", "order_kind", "dept_id", "dept_type")


def join_user_facts(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Join each event to all reporting attributes of its ordering user."""
    detail_df = event_detail(spark, source, study).select(
        "order_id", "order_kind", "user_id"
    )
    joined_df = enrichment.join_user_attributes(detail_df, Sources.of(spark, source))
    return joined_df.select(*dict.fromkeys([*detail_df.columns, *joined_df.columns]))


def build_event_table(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Build enriched events with the event table's 31 columns, without validating them."""
    search = Search(spark, source, study)
    return enrichment.event_rows(
        stage_result(search.matches(), "matches"), search.sources, study
    )


def load_event_table(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Detect, enrich, validate and append the period's events, then return the stored table."""
    outputs = Outputs(spark, target)
    append_events(validate_events(build_event_table(spark, source, study)), outputs)
    return outputs.events.read()


def stored_events(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Return the target's event table, loading it first if no load has completed.

    Without a target, return the rows that a load would write, without storing them.
    """
    if not target:
        return build_event_table(spark, source, study).filter(meets_constraints(EVENTS))
    outputs = Outputs(spark, target)
    if not outputs.events.has_any_load():
        append_events(
            validate_events(build_event_table(spark, source, study)),
            outputs,
            "first load",
        )
    return outputs.events.read()


def reload_period(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Reprocess the period and overwrite only its events, removing duplicate and stale rows."""
    outputs = Outputs(spark, target)
    replace_events(
        validate_events(build_event_table(spark, source, study)), outputs, study.period
    )
    return outputs.events.read()


def search_periods(
    sources: Sources, study: Study, periods: Sequence[Period]
) -> list[ValidationResult]:
    """Return validated events for each period. Each search uses only that period's orders."""

    def search_period(period: Period) -> ValidationResult:
        return validate_events(
            build_event_table(sources.spark, sources, study.over(period))
        )

    return run_concurrently(
        sources.spark, *(partial(search_period, period) for period in periods)
    )


def append_overlapping_runs(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    runs: Sequence[Period] = OVERLAPPING_RUNS,
) -> DataFrame:
    """Append each period's search results and return total and distinct row counts per event."""
    outputs = Outputs(spark, target)
    for events in search_periods(Sources.of(spark, source), study, runs):
        append_events(events, outputs)
    return (
        outputs.events.read()
        .groupBy(*EVENTS.names)
        .count()
        .groupBy("order_id", "order_kind")
        .agg(F.sum("count").alias("stored_rows"), count("*").alias("distinct_rows"))
    )
