"""Wrong-patient order detection pipeline, from source tables to detected events."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slipwatch.functions.clock import month_start, timestamp_ntz_literal
from slipwatch.operators import cohort, detection, enrichment
from slipwatch.operators.hot_keys import HotKeys
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.layouts import MATCHES, Field, TableSpec
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study, default_period

# Order columns that must pass through detection to build the matches table.
MATCH_CONTEXT = ("provider_id", "encounter_id", "session_key")


class Search:
    """Exposes each stage of a search as a DataFrame for downstream jobs and reports.

    The constructor scans the order log to prune the order tables in ``sources`` to the study
    period. Detection shuffles and sorts every order, so it selects only the rule input columns
    and the cohort columns requested in ``extra_columns``.
    """

    def __init__(self, spark: SparkSession, source: Source, study: Study = STANDARD):
        self.study = study
        sources = Sources.of(spark, source)
        self.sources, self.log_rows = cohort.prune_sources_to_period(
            sources, study.period
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """The eligible orders, with their items and cancellations."""
        return cohort.cohort(self.sources, self.study, self.log_rows)

    @cached_property
    def busy_users(self) -> HotKeys:
        return detection.busy_users(self.sources["order_log"], self.log_rows)

    def staged(self, *extra_columns: str) -> Search:
        """Return a copy of this search with its cohort materialized for repeated reads."""
        staged = copy(self)
        staged.cohort = stage_result(self.rule_input(*extra_columns), "cohort")
        return staged

    def rule_input(self, *extra_columns: str) -> DataFrame:
        return self.cohort.select(
            *dict.fromkeys([*detection.RULE_INPUT_COLUMNS, *extra_columns])
        )

    def judged(self, *extra_columns: str) -> DataFrame:
        """Return all eligible orders with an ``is_event`` flag."""
        return detection.flag_events(
            self.rule_input(*extra_columns), self.busy_users, self.study
        )

    def judged_by_month(self, *extra_columns: str) -> DataFrame:
        """Flag events as ``judged`` does, but independently within each ``month_start``."""
        orders = self.rule_input(*extra_columns).withColumn(
            "month_start", month_start("order_ts")
        )
        return detection.flag_events(
            orders, self.busy_users, self.study, ["month_start"]
        )

    def events(self, *extra_columns: str) -> DataFrame:
        """Return the orders detected as events, with their reorder and both patients."""
        return detection.find_events(
            self.rule_input(*extra_columns), self.busy_users, self.study
        )

    def matches(self, *extra_columns: str) -> DataFrame:
        """Return the events in the matches table schema."""
        return to_matches(
            self.events(*MATCH_CONTEXT, *extra_columns), self.sources, extra_columns
        )


def to_matches(
    events: DataFrame, sources: Sources, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert events with the ``MATCH_CONTEXT`` columns to the matches table schema."""
    columns = dict.fromkeys([*MATCHES.names, *extra_columns])
    return cohort.join_order_context(events, sources).select(*columns)


def _stage_matches(matches: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite the target's matches table, keeping columns outside the declared schema."""
    table = outputs.table(
        "matches", TableSpec(tuple(Field(*column) for column in matches.dtypes))
    )
    table.replace(matches)
    return table.read()


def latest_cancellation(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Reduce the edit history to the one cancellation that counts for each order."""
    return cohort.get_latest_cancellations(
        Sources.of(spark, source)["order_edits"], study
    )


def eligible_orders(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the standard orders entered by human users for valid patients in the period."""
    search = Search(spark, source, study)
    return cohort.join_order_context(
        search.cohort, search.sources, search.log_rows
    ).select(
        "order_id",
        "order_ts",
        "retract_ts",
        "action_code",
        "patient_id",
        "user_id",
        "dispensable_id",
        "proc_id",
        "service",
        "user_role",
        "session_key",
    )


def order_successors(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return each order's next patient and, if cancelled, the next order for the same item."""
    search = Search(spark, source, study)
    successor_exprs = [
        f"{lane.successor}.{field} AS {lane.successor}_{field.removeprefix('order_')}"
        for lane in detection.LANES
        for field in detection.SUCCESSOR_FIELDS
    ]
    orders = detection.find_successors(search.rule_input(), search.busy_users)
    return orders.selectExpr("order_id", "user_id", "next_patient_id", *successor_exprs)


def previous_order(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Add the previous order's user, patient and time to each eligible order, ordering by ID."""
    search = Search(spark, source, study)
    id_ranges = HotKeys.measure(search.sources["order_log"], [], "order_id")
    return detection.previous_order(search.cohort, id_ranges)


def detect_retract_reorder(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Find orders that were quickly cancelled and reordered for another patient.

    Overwrites the target's ``matches`` table. ``study.period`` sets the start and end dates, and
    ``extra_columns`` lists additional order columns to keep, such as ``patient_id``.
    """
    return _stage_matches(
        Search(spark, source, study).matches(*extra_columns), Outputs(spark, target)
    )


def scheduled_search(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    start: date | None = None,
    end: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Search the previous month or the given dates, adding period and run time audit columns.

    ``run_time`` defaults to the current time. Overwrites the target's ``matches`` table.
    """
    run_time = run_time or datetime.now()
    period = default_period(run_time.date(), start, end)
    audit_columns = {
        "period_start": lit(period.start),
        "period_end": lit(period.end),
        "detected_at": timestamp_ntz_literal(run_time),
    }
    matches = Search(spark, source, study.over(period)).matches()
    return _stage_matches(matches.withColumns(audit_columns), Outputs(spark, target))


def search_previous_month(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    run_time: datetime = datetime(2022, 7, 15, 6),
) -> DataFrame:
    """Rerun the scheduled search as of an earlier run time to reproduce its results."""
    return scheduled_search(spark, source, study, target, run_time=run_time)


def review_listing(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """List every event with readable order, encounter and department labels."""
    search = Search(spark, source, study)
    return enrichment.review_listing(search.matches(), search.sources)
