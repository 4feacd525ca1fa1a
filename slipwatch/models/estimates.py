"""Quick estimates for sizing a data request, each from one lightweight scan of a large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    month,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from slipwatch.functions.clock import elapsed_seconds
from slipwatch.functions.labels import label
from slipwatch.operators.access import join_access_intervals, read_log_for_spans
from slipwatch.operators.cohort import join_role
from slipwatch.plans.intervals import pull_intervals
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source, Sources
from slipwatch.study import STANDARD, Study

# A sketch of 2^14 hashes is exact up to that many ids, and has a 0.8% standard error above that.
_SKETCH_BITS = 14


def approx_distinct_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the log's distinct patients and users per month, per year and overall.

    Only monthly sketches are built from the log. Yearly and overall counts use their unions.
    """

    def build_sketch(entity: str) -> Column:
        # Hash the id first because the sketch would skip an empty string.
        hashed_id = when(isnotnull(f"{entity}_id"), xxhash64(f"{entity}_id"))
        return theta_sketch_agg(hashed_id, _SKETCH_BITS).alias(entity)

    def estimate_distinct(entity: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(entity, _SKETCH_BITS)).alias(
            f"{entity}_count"
        )

    return (
        Sources.of(spark, source)["access_log"]
        .groupBy(
            year("access_time").alias("log_year"),
            month("access_time").alias("log_month"),
        )
        .agg(build_sketch("patient"), build_sketch("user"))
        .rollup("log_year", "log_month")
        .agg(estimate_distinct("patient"), estimate_distinct("user"))
    )


def approx_cancel_delays(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the order-to-cancellation delay in seconds, by role.

    Each is an observed delay with a rank error of at most 0.01% of the role's cancellations.
    """
    search = Search(spark, source, study)
    delay = elapsed_seconds("order_ts", "retract_ts")
    return (
        join_role(search.cohort.dropna(subset="retract_ts"), search.sources)
        .groupBy(label("user_role"))
        .agg(
            count("*").alias("cancelled_orders"),
            lit(list(percents)).alias("pct"),
            percentile_approx(delay, [p / 100 for p in percents], 10_000).alias(
                "delay_seconds"
            ),
        )
        .select(
            "user_role", "cancelled_orders", inline(arrays_zip("pct", "delay_seconds"))
        )
        .select("user_role", "pct", "cancelled_orders", "delay_seconds")
    )


def approx_heavy_users(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find accounts with at least ``1 / one_in`` of the access rows, such as shared logins.

    Partial aggregation before the shuffle costs no more than a sketch, so the counts are exact.
    """
    users = Sources.of(spark, source)["access_log"].select("user_id").dropna()
    return (
        users.groupBy("user_id")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", users.agg(count("*")).scalar())
        .filter(col("estimated_rows") * one_in >= col("total_rows"))
    )


def approx_extract_volume(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Estimate the extract's row count per year, using only the log's user ids and timestamps.

    Scans two columns once, for the days the intervals cover. Sampling would read just as much, so
    all rows are counted. Unlike the extract, the count includes duplicate and invalid rows.
    """
    intervals = pull_intervals(spark, source, study, target)
    years = explode(sequence(year("start_ts"), year("stop_ts"))).alias("log_year")
    interval_counts = (
        intervals.select(years)
        .groupBy("log_year")
        .agg(count("*").alias("interval_count"))
    )
    row_counts = (
        join_access_intervals(
            read_log_for_spans(Sources.of(spark, source), intervals), intervals
        )
        .groupBy(year("access_time").alias("log_year"))
        .agg(count("*").alias("estimated_rows"))
    )
    return interval_counts.join(row_counts, "log_year", "left").fillna(0)
