"""Correct stored events for late-arriving orders and edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from slipwatch.operators import cohort, detection
from slipwatch.plans.search import MATCH_CONTEXT, to_matches
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result
from slipwatch.sources.table import StoredTable
from slipwatch.study import STANDARD, Study


def merge_late_edits(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    edits: str | None = None,
) -> DataFrame:
    """Apply late-arriving edits to the target's matches and return each event's change type.

    ``edits`` is a Parquet file or directory with the schema of the site's edit table. If omitted,
    every row of that table is treated as new.
    """
    sources = Sources.of(spark, source)
    matches_table = Outputs(spark, target).matches
    if not matches_table.exists():
        raise FileNotFoundError(
            f"{matches_table.path} does not exist; run detect_retract_reorder first"
        )
    if not edits:
        return apply_late_edits(matches_table, sources, sources["order_edits"], study)
    raw_edits_df = spark.read.schema(sources.site_schema("order_edits")).parquet(edits)
    return apply_late_edits(
        matches_table, sources, sources.adopt("order_edits", raw_edits_df), study
    )


def compare_matches(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per order in either input, with ``change_kind`` and ``old``/``new`` structs."""
    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        old_df.selectExpr("order_id", "struct(*) AS old")
        .join(new_df.selectExpr("order_id", "struct(*) AS new"), "order_id", "full")
        .withColumn("change_kind", change_kind)
    )


def correct_matches(
    matches_table: StoredTable, users_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Insert, update and delete the stored events of ``users_df`` to match ``current_df``.

    Returns the diff for these users. Only files with a changed event are rewritten.
    """
    stored_df = matches_table.read()
    affected_df = stored_df.join(users_df, "user_id", "left_semi").select(
        *stored_df.columns
    )
    diff_df = stage_result(compare_matches(affected_df, current_df), "changes")
    changed_df = diff_df.filter("change_kind != 'unchanged'")
    matches_table.replace_keys(
        changed_df.select("order_id"), changed_df.dropna(subset="new").select("new.*")
    )
    return diff_df


def apply_late_edits(
    matches_table: StoredTable,
    sources: Sources,
    late_edits_df: DataFrame,
    study: Study = STANDARD,
) -> DataFrame:
    """Apply late-arriving edits to stored events and return each event's change type.

    A cancellation can also affect the events of orders signed together with the cancelled order,
    but never those of another user, so only users with a new cancellation are reprocessed.

    ``sources`` must contain all previously delivered edits. The result is the same if it also
    contains the late edits, or if they are delivered twice.
    """
    order_log_df = sources["order_log"]
    cancelled_df = order_log_df.join(
        cohort.cancel_lines(late_edits_df, study), "order_id", "left_semi"
    )
    users_df = stage_result(cancelled_df.select("user_id").distinct(), "users")
    affected_sources = sources.with_frames(
        order_log=order_log_df.join(users_df, "user_id", "left_semi"),
        order_edits=sources["order_edits"].unionByName(late_edits_df),
    )
    orders_df = cohort.cohort(affected_sources, study).select(
        *detection.RULE_INPUT_COLUMNS, *MATCH_CONTEXT
    )
    events_df = detection.find_events(
        orders_df, detection.busy_users(order_log_df), study
    )

    stored_df = matches_table.read()
    unaffected_df = stored_df.join(users_df, "user_id", "left_anti").select(
        *stored_df.columns
    )
    unchanged_df = unaffected_df.selectExpr(
        "order_id", "struct(*) AS old", "struct(*) AS new", "'unchanged' AS change_kind"
    )
    diff_df = correct_matches(matches_table, users_df, to_matches(events_df, sources))
    return diff_df.unionByName(unchanged_df).selectExpr(
        "order_id",
        "change_kind",
        "old.retract_ts AS old_retract_ts",
        "old.reorder_id AS old_reorder_id",
        "new.retract_ts AS new_retract_ts",
        "new.reorder_id AS new_reorder_id",
    )
