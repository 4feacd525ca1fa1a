"""Update a study's output tables with new and late-arriving data."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from slipwatch.functions.clock import timestamp_ntz_literal
from slipwatch.operators import access, enrichment
from slipwatch.operators.arrivals import filter_received_before
from slipwatch.operators.cohort import in_period
from slipwatch.operators.intervals import merge_user_event_windows, assign_interval_ids
from slipwatch.plans.events import validate_events
from slipwatch.plans.pulls import FINISHED_PULL
from slipwatch.plans.search import Search
from slipwatch.plans.surveillance import record_outcomes, run_name
from slipwatch.session import run_concurrently
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.layouts import ACCESS_KEY
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.pruning import build_range_filter
from slipwatch.sources.scratch import short_lived_stages, stage_result
from slipwatch.sources.table import StoredTable
from slipwatch.study import STANDARD, Study

# These columns can be renumbered or reworded without changing the meaning of a row.
_DIFF_IGNORED_COLUMNS = ("interval_id", "seq", "reason")


def update_surveillance(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Update the output tables to match a full refresh and return change counts per table.

    Deletes events that no longer qualify and access rows that no interval covers any more. New
    source rows cannot be identified reliably, so the period is searched again and the days covered
    by its intervals are reread. In the event table and the extract, only files with changed rows
    are rewritten. An interrupted update can be rerun, and then reports both attempts' changes.

    With ``as_of``, only orders, edits and records received before that date according to
    ``order_deliveries`` are included, along with access rows timestamped before it.
    """
    sources = Sources.of(spark, source)
    outputs = Outputs(spark, target)
    search = Search(
        spark, filter_received_before(sources, as_of) if as_of else sources, study
    )
    start_versions = outputs.begin_run("update_surveillance", study)
    load_id = run_name(study)
    with short_lived_stages(spark):
        outputs.matches.replace(search.matches(), [load_id])
        lookups = enrichment.prune_sources_to_events(
            outputs.matches.read(), search.sources
        )
        review = enrichment.review_listing(outputs.matches.read(), lookups)
        write_review = partial(outputs.review.replace, review, [load_id])
        run_concurrently(
            spark, write_review, partial(_update_events, lookups, study, outputs)
        )
        intervals = assign_interval_ids(merge_user_event_windows(outputs.events.read()))
        outputs.intervals.replace(intervals, [load_id])
        _update_extract(sources, outputs, as_of)
        record_outcomes(outputs, load_id)
    outputs.runs.finish()
    changes = (
        _summarize_changes(name, table, start_versions[name])
        for name, table in outputs.results.items()
    )
    return reduce(DataFrame.unionByName, changes)


def _update_events(sources: Sources, study: Study, outputs: Outputs) -> None:
    event_rows = enrichment.event_rows(outputs.matches.read(), sources, study)
    events = validate_events(event_rows)
    load_id = run_name(study)
    period_filter = in_period(study.period)
    _sync_table(
        outputs.rejected_events, events.rejected, ["order_id"], load_id, period_filter
    )
    _sync_table(outputs.events, events.storable, ["order_id"], load_id, period_filter)


def _update_extract(sources: Sources, outputs: Outputs, as_of: date | None) -> None:
    intervals = outputs.intervals.read()
    access_log = access.read_log_for_spans(sources, intervals)
    if as_of:
        access_log = access_log.filter(
            col("access_time") < timestamp_ntz_literal(as_of)
        )
    changes = stage_result(
        access.diff_extract(access_log, intervals, outputs.access.read()), "changes"
    )
    rejected_rows = changes.filter(isnotnull("reason")).drop("net")
    _sync_table(outputs.rejected_access, rejected_rows, ACCESS_KEY, FINISHED_PULL)
    deleted_keys = stage_result(
        changes.filter("net < 0").select(*ACCESS_KEY), "withdrawn"
    )
    outputs.access.replace_keys(
        deleted_keys, changes.filter("net > 0"), [FINISHED_PULL]
    )


def _sync_table(
    table: StoredTable,
    source_df: DataFrame,
    key: Sequence[str],
    load_id: str,
    predicate: Column | str = "true",
) -> None:
    """Sync the rows matching ``predicate`` with ``source_df``, replacing only changed keys."""
    target_df = table.read().filter(predicate)
    if target_df.isEmpty():
        table.append(source_df, [load_id])
        return
    source_df = stage_result(source_df.select(*target_df.columns), "wanted")
    changed_keys = stage_result(
        _compute_net_changes(target_df, source_df).select(*key), "changed"
    )
    table.replace_keys(
        changed_keys, source_df.join(changed_keys, list(key), "left_semi"), [load_id]
    )


def _compute_net_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with ``net`` as the new count minus the old."""
    signed_rows = old.withColumn("net", lit(-1)).unionByName(
        new.withColumn("net", lit(1))
    )
    return (
        signed_rows.groupBy(*old.columns)
        .agg(F.sum("net").alias("net"))
        .filter("net != 0")
    )


def _summarize_changes(name: str, table: StoredTable, version: int) -> DataFrame:
    old, new = (
        df.drop(*_DIFF_IGNORED_COLUMNS) for df in table.rewritten_since(version)
    )
    # Rows outside the old rows' value ranges must be inserts, so they can skip the shuffle.
    in_old_range = lit(True)
    if column := table.layout.skip_by:
        in_old_range = coalesce(build_range_filter(old, column), isnull(column))
    net_changes = _compute_net_changes(old, new.filter(in_old_range)).select("net")
    inserts = new.filter(~in_old_range).selectExpr("1L AS net")
    current_rows = table.read().selectExpr("bigint(NULL) AS net")
    return current_rows.union(net_changes.union(inserts)).selectExpr(
        f"'{name}' AS output_name",
        "count_if(net IS NULL) AS row_count",
        "coalesce(sum(greatest(net, 0)), 0) AS added_rows",
        "coalesce(sum(greatest(-net, 0)), 0) AS removed_rows",
    )
