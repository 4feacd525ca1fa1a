"""Restartable end-to-end pipeline: search, review, event load, interval merge and extraction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from slipwatch.operators import enrichment
from slipwatch.operators.access import extract_from_log
from slipwatch.operators.intervals import merge_user_event_windows, assign_interval_ids
from slipwatch.operators.worklist import carry_over_outcomes, assign_interval_outcomes
from slipwatch.plans.events import append_events, validate_events
from slipwatch.plans.pulls import FINISHED_PULL, merge_pulled_rows
from slipwatch.plans.search import Search
from slipwatch.session import run_concurrently
from slipwatch.sources.catalog import Source
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.outputs import Outputs
from slipwatch.study import STANDARD, Study


def run_surveillance(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Run all stages for the period and return row and user counts for each output table.

    Each stage reads the persisted output of upstream stages and commits the run name as a load ID
    together with its own output, so a restarted run skips exactly the completed stages. A run for
    another period appends its events to the same target and extends the extract. A run is rejected
    if its other settings differ from the target's.
    """
    outputs = Outputs(spark, target)
    load_id = run_name(study)
    outputs.runs.check(study)
    if outputs.runs.is_unfinished() or not outputs.worklist.has_load(load_id):
        search = Search(spark, source, study)
        outputs.begin_run("run_surveillance", study)
        outputs.create_tables()
        if not outputs.matches.has_load(load_id):
            outputs.matches.replace(search.matches(), [load_id])
        branches = (_write_review_listing, _load_and_pull)
        run_concurrently(
            spark, *(partial(branch, search, outputs) for branch in branches)
        )
        outputs.runs.finish()
    return summarize_outputs(outputs)


def run_name(study: Study) -> str:
    """Return the load ID that identifies the study period's results in each table."""
    return f"surveillance from {study.period.start} to {study.period.end}"


def record_outcomes(outputs: Outputs, load_id: str) -> None:
    """Update the worklist with each interval's extracted row count and any errors."""
    worklist = carry_over_outcomes(outputs.intervals.read(), outputs.worklist.read())
    updated_worklist = assign_interval_outcomes(
        worklist, outputs.access.read(), outputs.rejected_access.read(), partly=True
    )
    outputs.worklist.replace(updated_worklist, [load_id])


def summarize_outputs(outputs: Outputs) -> DataFrame:
    """Count the rows and distinct users stored in each output table."""
    tables = outputs.results
    rows = create_local_df(outputs.spark, "output_name string", zip(tables))
    for name, table in tables.items():
        table_rows = table.read().selectExpr(
            f"'{name}' AS output_name", "user_id", "true AS is_stored"
        )
        rows = rows.unionByName(table_rows, allowMissingColumns=True)
    return rows.groupBy("output_name").agg(
        count("is_stored").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
    )


def _write_review_listing(search: Search, outputs: Outputs) -> None:
    if not outputs.review.has_load(load_id := run_name(search.study)):
        listing = enrichment.review_listing(outputs.matches.read(), search.sources)
        outputs.review.replace(listing, [load_id])


def _load_and_pull(search: Search, outputs: Outputs) -> None:
    load_id = run_name(search.study)
    if not outputs.events.has_load(load_id):
        event_rows = enrichment.event_rows(
            outputs.matches.read(), search.sources, search.study
        )
        append_events(validate_events(event_rows), outputs, load_id)

    if not outputs.intervals.has_load(load_id):
        merged_intervals = merge_user_event_windows(outputs.events.read())
        outputs.intervals.replace(assign_interval_ids(merged_intervals), [load_id])

    if not outputs.worklist.has_load(load_id):
        extracted_rows = extract_from_log(search.sources, outputs.intervals.read())
        merge_pulled_rows(
            extracted_rows, outputs.access, outputs.rejected_access, [FINISHED_PULL]
        )
        record_outcomes(outputs, load_id)
