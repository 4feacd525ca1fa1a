"""Publish study results as plain Parquet directories that any SQL engine can read correctly."""

from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from slipwatch.functions.clock import month_start
from slipwatch.operators.enrichment import event_detail
from slipwatch.plans.exports import export_access, export_events
from slipwatch.plans.pulls import is_pulled
from slipwatch.session import run_concurrently
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.files import Folder
from slipwatch.sources.layouts import MATCHES
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result

# Maps each published table to its timestamp column and user ID column.
PUBLISHED_TABLES = {
    "events": ("order_ts", "user_id"),
    "intervals": ("start_ts", "user_id"),
    "access": ("access_time", "user_id"),
    "masked_events": ("order_ts", "masked_user_id"),
    "masked_access": ("access_time", "masked_user_id"),
}

# Marks a directory as a published table. Readers ignore names that start with an underscore.
_MARKER_FILE = "_PUBLISHED"


def publish_results(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Publish the target's results as five Parquet tables and read back their monthly counts.

    Each table is a subdirectory of ``publish_dir``, which defaults to ``<target>/published``. All
    five are fully written before any is swapped in, so a table never mixes versions. Previous
    versions are kept under ``_superseded``. An interrupted swap can leave a table missing or stale
    until the next publication. Masked tables are re-exported with the target's persistent masks.
    """
    outputs = Outputs(spark, target)
    publish_dir, version_id = publish_dir or f"{outputs.folder}/published", uuid4().hex
    _check_publishable(outputs, publish_dir)
    tables = {
        name: outputs.results[name].read() for name in ("events", "intervals", "access")
    }
    tables["masked_events"] = export_events(
        _build_event_details(Sources.of(spark, source), outputs), outputs
    )
    tables["masked_access"] = export_access(tables["access"], outputs)

    def write_draft(name: str) -> None:
        draft_path = f"{publish_dir}/_drafts/{version_id}/{name}"
        tables[name].write.parquet(draft_path)
        Folder(spark, draft_path).publish_text(_MARKER_FILE, version_id)

    run_concurrently(spark, *(partial(write_draft, name) for name in tables))
    folder = Folder(spark, publish_dir)
    for name in tables:
        if folder.holds(name):
            folder.rename(name, f"_superseded/{version_id}/{name}")
        folder.rename(f"_drafts/{version_id}/{name}", name)
    return reduce(
        DataFrame.unionByName,
        (_count_rows_by_month(spark, publish_dir, name) for name in PUBLISHED_TABLES),
    )


def _check_publishable(outputs: Outputs, publish_dir: str) -> None:
    prerequisites = {
        "the latest run": not outputs.runs.is_unfinished(),
        "the event load": outputs.events.has_any_load(),
        "the interval merge": outputs.intervals.exists(),
        "the access pull": is_pulled(outputs),
    }
    if incomplete_steps := [
        step for step, is_done in prerequisites.items() if not is_done
    ]:
        raise RuntimeError(
            f"not finished in {outputs.folder}: {', '.join(incomplete_steps)}"
        )
    folder = Folder(outputs.spark, publish_dir)
    for name in PUBLISHED_TABLES:
        if folder.holds(name) and not folder.holds(f"{name}/{_MARKER_FILE}"):
            raise FileExistsError(
                f"{publish_dir}/{name} exists, and is not an earlier publication"
            )


def _build_event_details(sources: Sources, outputs: Outputs) -> DataFrame:
    """Build details for all stored events, including those rejected for exceeding length limits."""
    match_dfs = [
        table.read().select(*MATCHES.names)
        for table in (outputs.events, outputs.rejected_events)
    ]
    return event_detail(
        stage_result(match_dfs[0].union(match_dfs[1]).distinct(), "matches"), sources
    )


def _count_rows_by_month(spark: SparkSession, publish_dir: str, name: str) -> DataFrame:
    time_col, user_col = PUBLISHED_TABLES[name]
    return (
        spark.read.parquet(f"{publish_dir}/{name}")
        .groupBy(
            lit(name).alias("table_name"), month_start(time_col).alias("month_start")
        )
        .agg(
            count("*").alias("row_count"), count_distinct(user_col).alias("user_count")
        )
    )
