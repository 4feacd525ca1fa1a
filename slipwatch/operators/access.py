"""Select access log rows by interval and validate them for the keyed extract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, when

from slipwatch.functions.clock import DAY
from slipwatch.operators.constraints import violation_reason
from slipwatch.operators.ranges import join_ranges
from slipwatch.sources.catalog import Sources
from slipwatch.sources.layouts import ACCESS, ACCESS_KEY
from slipwatch.sources.pruning import collect_date_ranges
from slipwatch.sources.scratch import stage_result

KEY_CONFLICT = "key_conflict"


def deduplicate_user_actions(access_log: DataFrame) -> DataFrame:
    """Drop rows with a null user and deduplicate redelivered rows."""
    return access_log.filter(isnotnull("user_id")).distinct()


def read_log_for_spans(sources: Sources, spans: DataFrame) -> DataFrame:
    """Read the access log for the days that overlap any ``start_ts`` to ``stop_ts`` span."""
    return sources.on_days("access_log", collect_date_ranges(spans))


def join_access_intervals(
    access_rows: DataFrame, intervals: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Range-join access rows to the same user's intervals, with inclusive bounds."""
    return join_ranges(access_rows, intervals, "user_id", "access_time", DAY, how)


def project_access_columns(access_log: DataFrame) -> DataFrame:
    """Select the extract's eight columns, dropping workstation, deployment and sign-in."""
    return access_log.select(*ACCESS.names)


def extract_access_rows(access_log: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the distinct rows within the intervals, projected to the extract's columns."""
    return join_access_intervals(
        project_access_columns(access_log), intervals
    ).distinct()


def extract_from_log(sources: Sources, intervals: DataFrame) -> DataFrame:
    """Extract the rows for materialized intervals, reading only the days they cover."""
    return extract_access_rows(read_log_for_spans(sources, intervals), intervals)


def bad_rows(extracted: DataFrame, other_extracts: DataFrame) -> DataFrame:
    """Return the rows that violate the extract's constraints, with a ``reason`` column.

    These are ``extracted`` rows that exceed a length limit, and all versions of a conflicting key.
    Rows from ``other_extracts`` are also returned if they conflict with an extracted row.
    """
    candidates = extracted.unionByName(_find_key_conflicts(other_extracts, extracted))
    conflicts = candidates.groupBy(*ACCESS_KEY).count().filter("count > 1")
    conflicts = stage_result(conflicts, "conflicts")
    reason = violation_reason(ACCESS, when(isnotnull("count"), KEY_CONFLICT))
    return (
        candidates.join(conflicts, list(ACCESS_KEY), "left")
        .select(*ACCESS.names, reason.alias("reason"))
        .filter(isnotnull("reason"))
        .distinct()
    )


def diff_extract(
    access_log: DataFrame, intervals: DataFrame, stored_extract: DataFrame
) -> DataFrame:
    """Compute the changes that sync a stored extract with the valid rows within the intervals.

    ``net`` is 1 for an insert and -1 for a delete. Invalid rows are also returned, with their
    ``reason``. Deduplication, conflict detection and the diff share a single shuffle by key.
    """
    extracted = join_access_intervals(project_access_columns(access_log), intervals)
    conflict_reason = when(col("versions") > 1, KEY_CONFLICT)
    return (
        extracted.withColumn("is_pulled", lit(True))
        .unionByName(stored_extract.withColumn("is_pulled", lit(False)))
        .repartition(*ACCESS_KEY)
        .groupBy(*ACCESS.names)
        .agg(
            expr("any(is_pulled) AS is_wanted"), expr("any(NOT is_pulled) AS is_stored")
        )
        .withColumn(
            "versions", count_if("is_wanted").over(Window.partitionBy(*ACCESS_KEY))
        )
        .withColumn(
            "reason", when(col("is_wanted"), violation_reason(ACCESS, conflict_reason))
        )
        .withColumn("net", expr("int(is_wanted AND reason IS NULL) - int(is_stored)"))
        .filter("net != 0 OR reason IS NOT NULL")
        .select(*ACCESS.names, "reason", "net")
    )


def _find_key_conflicts(df: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return the rows that have the same key as an extracted row but different values."""
    value_struct = (
        f"struct({', '.join(name for name in ACCESS.names if name not in ACCESS_KEY)})"
    )
    extracted = extracted.selectExpr(
        *(f"{key} AS _{key}" for key in ACCESS_KEY), f"{value_struct} AS _other"
    )
    same_key = " AND ".join(f"{key} = _{key}" for key in ACCESS_KEY)
    return df.join(
        extracted, expr(f"{same_key} AND {value_struct} <> _other"), "left_semi"
    )
