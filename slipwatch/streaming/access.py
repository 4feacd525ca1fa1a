"""Streaming jobs that maintain the access log extract and hourly activity counts per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import DataStreamWriter

from slipwatch.functions.clock import HOUR, hour_start, time_bucket_index
from slipwatch.operators.access import project_access_columns, extract_access_rows
from slipwatch.plans.intervals import pull_intervals
from slipwatch.plans.pulls import FINISHED_PULL, merge_pulled_rows
from slipwatch.sources.catalog import Source
from slipwatch.sources.layouts import SOURCES, TableSpec
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import stage_result
from slipwatch.sources.table import StoredTable
from slipwatch.streaming.feeds import run_available_now, build_foreach_batch_writer
from slipwatch.streaming.replay import DEFAULT_NUM_BATCHES, Replay
from slipwatch.study import STANDARD, Study

HOURLY_ACCESS = TableSpec.of(
    "user_id string, hour_start timestamp_ntz, access_rows bigint, patient_count bigint, "
    "hour_no bigint",
    cluster_by=("hour_no", "user_id"),
    skip_by="hour_no",
)

_ROWS_SEEN = SOURCES["access_log"].plus("hour_no bigint").clustered("hour_no")


def hourly_access_table(outputs: Outputs) -> StoredTable:
    return outputs.table("hourly_access", HOURLY_ACCESS)


def maintain_extract(
    access_log: DataFrame, intervals: DataFrame, outputs: Outputs
) -> DataStreamWriter:
    """Merge incoming rows that fall within the intervals into the extract by key.

    Keys are checked against both the extract and the quarantine table, so conflicting versions
    are detected no matter how many micro-batches apart they arrive.
    """

    def process_batch(batch_df: DataFrame, _: str) -> None:
        merge_pulled_rows(
            extract_access_rows(batch_df, intervals),
            outputs.access,
            outputs.rejected_access,
        )

    return build_foreach_batch_writer(
        project_access_columns(access_log), outputs, "access", process_batch
    )


def maintain_hourly_access(access_log: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Upsert exact row and patient counts per user and clock hour, recomputing affected hours."""
    state_table = outputs.table("state/hourly_access", _ROWS_SEEN)
    hourly_table = hourly_access_table(outputs)
    key_cols = ["user_id", "hour_no"]

    def process_batch(batch_df: DataFrame, _: str) -> None:
        new_rows = state_table.append(batch_df)
        hourly_counts = (
            state_table.read_near(new_rows)
            .join(
                stage_result(new_rows.select(*key_cols).distinct(), "hours"),
                key_cols,
                "left_semi",
            )
            .distinct()
            .groupBy(*key_cols, hour_start("access_time").alias("hour_start"))
            .agg(
                count("*").alias("access_rows"),
                count_distinct("patient_id").alias("patient_count"),
            )
        )
        hourly_counts = stage_result(hourly_counts, "hours")
        hourly_table.replace_keys(hourly_counts.select(*key_cols), hourly_counts)

    bucketed_log = access_log.dropna(subset="user_id").withColumn(
        "hour_no", time_bucket_index("access_time", HOUR)
    )
    return build_foreach_batch_writer(
        bucketed_log, outputs, "hourly_access", process_batch
    )


def stream_access_extract(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the access log as a stream joined to the intervals, and return the final extract."""
    replay = Replay(spark, source, target, num_batches)
    intervals = pull_intervals(spark, source, study, target)
    run_available_now(
        maintain_extract(replay.table("access_log"), intervals, replay.outputs)
    )
    replay.outputs.access.record(FINISHED_PULL)
    return replay.outputs.access.read()


def stream_hourly_access(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the access log as a stream, and return the final hourly counts per user."""
    replay = Replay(spark, source, target, num_batches)
    run_available_now(
        maintain_hourly_access(replay.table("access_log"), replay.outputs)
    )
    return hourly_access_table(replay.outputs).read().drop("hour_no")
