"""Pull access-log rows into the keyed extract table.

Every write is a merge by key that commits the quarantine table before the extract, so any pull
can be interrupted and rerun without losing or duplicating rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from slipwatch.functions.clock import timestamp_ntz_literal
from slipwatch.operators import access
from slipwatch.operators.intervals import merge_user_event_windows, assign_interval_ids
from slipwatch.operators.worklist import (
    DONE,
    PENDING,
    create_worklist,
    assign_interval_outcomes,
)
from slipwatch.plans.events import stored_events
from slipwatch.plans.intervals import pull_intervals
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.layouts import ACCESS, ACCESS_KEY
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import short_lived_stages, stage_result
from slipwatch.sources.table import StoredTable
from slipwatch.study import STANDARD, Study

NUMBERED_ACCESS = ACCESS.plus("load_no int")

# Load name recorded on the extract with a pull's final rows, marking the pull as complete.
FINISHED_PULL = "finished pull"


def is_pulled(outputs: Outputs) -> bool:
    """Return whether the extract has a completed pull and no later pull is incomplete."""
    return (
        outputs.access.has_load(FINISHED_PULL)
        and not outputs.runs.is_unfinished()
        and outputs.worklist.read().filter(col("status") == PENDING).isEmpty()
    )


def merge_pulled_rows(
    pulled_df: DataFrame,
    extract_table: StoredTable,
    quarantine_table: StoredTable,
    load_names: Sequence[str] = (),
) -> None:
    """Merge distinct pulled rows into the extract by key.

    Existing rows are kept and new rows are inserted. Invalid rows are quarantined with their
    rejection reason, along with any stored row whose key now has a conflicting version.
    """
    with short_lived_stages(extract_table.spark):
        pulled_df = stage_result(pulled_df, "pulled", extract_table.spark)
        stored_df = extract_table.read_near(pulled_df)
        rejected_df = _quarantine_invalid_rows(pulled_df, stored_df, quarantine_table)
        _merge_valid_rows(pulled_df, stored_df, rejected_df, extract_table, load_names)


def add_numbered_load(
    sources: Sources, events_df: DataFrame, outputs: Outputs, load_no: int
) -> DataFrame:
    """Incrementally load an extract in which ``load_no`` records the load that inserted each row.

    Researchers who have the earlier deliveries then only need the new rows.
    """
    extract_table = outputs.table("numbered_access", NUMBERED_ACCESS)
    quarantine_table = outputs.table("rejected_numbered_access", ACCESS.quarantine())
    pulled_df = access.extract_from_log(
        sources, stage_result(merge_user_event_windows(events_df), "intervals")
    )
    merge_pulled_rows(
        pulled_df.withColumn("load_no", lit(load_no)), extract_table, quarantine_table
    )
    return extract_table.read()


def pull_pending(
    sources: Sources, outputs: Outputs, wave_size: int | None = None
) -> None:
    """Pull the worklist's pending intervals, loading each one atomically.

    By default, all intervals are pulled in one scan of the log. With ``wave_size``, they are
    pulled in batches of that size, earliest first. Each batch reads only the dates it covers, and
    an interruption loses at most one batch of work.
    """
    is_pending = col("status") == PENDING
    while not (worklist_df := outputs.worklist.read()).filter(is_pending).isEmpty():
        in_batch = is_pending
        if wave_size:
            sort_key = struct("start_ts", "interval_id")
            batch_df = worklist_df.filter(is_pending).orderBy(sort_key).limit(wave_size)
            last_start_ts, last_id = batch_df.agg(F.max(sort_key)).first()[0]
            is_included_tie = (
                col("start_ts") == timestamp_ntz_literal(last_start_ts)
            ) & (col("interval_id") <= last_id)
            in_batch &= (
                col("start_ts") < timestamp_ntz_literal(last_start_ts)
            ) | is_included_tie
        with short_lived_stages(outputs.spark):
            _pull_batch(sources, outputs, worklist_df, in_batch)
    outputs.access.record(FINISHED_PULL)


def extract_access_logs(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Store the access rows that fall within their user's intervals and return the extract."""
    return _run_full_pull(Sources.of(spark, source), study, target).access.read()


def rejected_access_rows(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Pull the access log and return the quarantined rows with their rejection reasons."""
    return _run_full_pull(
        Sources.of(spark, source), study, target
    ).rejected_access.read()


def top_up_numbered_extract(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    load_no: int = 1,
) -> DataFrame:
    """Pull access rows for all stored events and tag newly inserted rows with ``load_no``."""
    events_df = stored_events(spark, source, study, target)
    return add_numbered_load(
        Sources.of(spark, source), events_df, Outputs(spark, target), load_no
    )


def pull_interval_worklist(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    resume: bool = False,
    wave_size: int | None = None,
) -> DataFrame:
    """Pull the access log using a worklist and return each interval's status and error.

    A fresh run overwrites the worklist with every interval pending. With ``resume``, an
    existing worklist is kept and only its pending intervals are pulled.
    """
    outputs = Outputs(spark, target)
    if not (resume and outputs.worklist.exists()):
        intervals_df = merge_user_event_windows(
            stored_events(spark, source, study, target)
        )
        outputs.worklist.replace(create_worklist(assign_interval_ids(intervals_df)))
    pull_pending(Sources.of(spark, source), outputs, wave_size)
    return outputs.worklist.read().drop("old_interval_id")


def _run_full_pull(sources: Sources, study: Study, target: str | None) -> Outputs:
    outputs = Outputs(sources.spark, target)
    outputs.access.create_if_absent()
    pulled_df = access.extract_from_log(
        sources, pull_intervals(sources.spark, sources, study, target)
    )
    merge_pulled_rows(
        pulled_df, outputs.access, outputs.rejected_access, [FINISHED_PULL]
    )
    return outputs


def _pull_batch(
    sources: Sources, outputs: Outputs, worklist_df: DataFrame, in_batch: Column
) -> None:
    batch_df = worklist_df.filter(in_batch)
    other_intervals_df = worklist_df.filter(~in_batch)
    # A conflicting version of a key may fall in another user's interval that is not yet pulled.
    candidates_df = access.extract_access_rows(
        access.read_log_for_spans(sources, batch_df), worklist_df
    )
    pulled_df = candidates_df = stage_result(candidates_df, "pulled")
    reference_df = stored_df = outputs.access.read_near(pulled_df)
    if not other_intervals_df.isEmpty():
        pulled_df = stage_result(
            access.join_access_intervals(candidates_df, batch_df), "pulled"
        )
        reference_df = stored_df.unionByName(candidates_df)
    rejected_df = _quarantine_invalid_rows(
        pulled_df, reference_df, outputs.rejected_access
    )
    outcomes_df = stage_result(
        assign_interval_outcomes(batch_df, pulled_df, rejected_df), "outcomes"
    )
    loadable_df = access.join_access_intervals(
        pulled_df, outcomes_df.filter(col("status") == DONE)
    )
    _merge_valid_rows(loadable_df, stored_df, rejected_df, outputs.access)
    outputs.worklist.replace(other_intervals_df.unionByName(outcomes_df))


def _quarantine_invalid_rows(
    pulled_df: DataFrame, reference_df: DataFrame, quarantine_table: StoredTable
) -> DataFrame:
    """Quarantine invalid rows and key conflicts within or across pulls; return all rejected rows."""
    comparison_df = reference_df.select(*ACCESS.names).union(
        quarantine_table.read_near(pulled_df).drop("reason")
    )
    invalid_df = access.bad_rows(pulled_df.select(*ACCESS.names), comparison_df)
    quarantine_table.replace_keys(pulled_df.select(*ACCESS_KEY), invalid_df)
    return quarantine_table.read()


def _merge_valid_rows(
    pulled_df: DataFrame,
    stored_df: DataFrame,
    rejected_df: DataFrame,
    extract_table: StoredTable,
    load_names: Sequence[str] = (),
) -> None:
    """Insert valid rows with a new key and delete any stored row whose key has been rejected."""
    rejected_keys_df = rejected_df.select(*ACCESS_KEY)
    key_cols = list(ACCESS_KEY)
    new_df = pulled_df.join(
        rejected_keys_df.unionByName(stored_df.select(*key_cols)), key_cols, "left_anti"
    )
    extract_table.replace_keys(
        stored_df.select(*key_cols).join(rejected_keys_df, key_cols, "left_semi"),
        new_df,
        load_names,
    )
