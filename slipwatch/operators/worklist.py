"""Build and update the worklist, which tracks the extraction status of each interval."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    when,
    zeroifnull,
)

from slipwatch.operators.access import KEY_CONFLICT, join_access_intervals
from slipwatch.sources.layouts import INTERVALS, WORKLIST

PENDING, DONE, FAILED = 0, 1, 2

ERROR_KEY_CONFLICT = 1
ERROR_VALUE_DOES_NOT_FIT = 2


def create_worklist(intervals_df: DataFrame, status: int = PENDING) -> DataFrame:
    """Create a worklist with every interval set to ``status``."""
    populated_cols = {*INTERVALS.names, "status"}
    return intervals_df.withColumn("status", lit(status)).selectExpr(
        *(
            name if name in populated_cols else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type, *_ in WORKLIST.fields
        )
    )


def assign_interval_outcomes(
    worklist_df: DataFrame,
    pulled_df: DataFrame,
    rejected_df: DataFrame,
    partly: bool = False,
) -> DataFrame:
    """Mark each interval as failed if it contains a rejected row, and as done otherwise.

    A failed interval reports zero loaded rows unless ``partly`` allows partial loads. In that
    case, ``pulled_df`` must contain only the rows that were stored.
    """
    access_df = pulled_df.unionByName(rejected_df, allowMissingColumns=True)
    counts_df = (
        join_access_intervals(access_df, worklist_df, "inner")
        .groupBy("interval_id")
        .agg(
            count_if(isnull("reason")).alias("pulled"),
            count("reason").alias("rejected"),
            count_if(col("reason").contains(KEY_CONFLICT)).alias("conflicting"),
        )
    )
    is_failed = col("rejected") > 0
    error_number = when(col("conflicting") > 0, ERROR_KEY_CONFLICT).when(
        is_failed, ERROR_VALUE_DOES_NOT_FIT
    )
    error_message = format_string(
        "rejected rows: %d, of which with a conflicting key: %d",
        "rejected",
        "conflicting",
    )
    outcome_cols = {
        "status": when(is_failed, FAILED).otherwise(DONE),
        "error_number": error_number,
        "error_message": when(is_failed, error_message),
        "rows_loaded": when(is_failed & lit(not partly), 0).otherwise(
            zeroifnull("pulled")
        ),
    }
    return (
        worklist_df.join(counts_df, "interval_id", "left")
        .withColumns(outcome_cols)
        .select(*WORKLIST.names)
    )


def carry_over_outcomes(
    intervals_df: DataFrame, old_worklist_df: DataFrame
) -> DataFrame:
    """Build a worklist from ``intervals_df``, preserving outcomes where the bounds are unchanged.

    IDs shift whenever events are added, so the join key is user, start time and stop time.
    """
    outcomes_df = old_worklist_df.drop("seq", "old_interval_id").withColumnRenamed(
        "interval_id", "old_interval_id"
    )
    joined_df = intervals_df.join(
        outcomes_df, ["user_id", "start_ts", "stop_ts"], "left"
    )
    return joined_df.fillna({"status": PENDING}).select(*WORKLIST.names)
