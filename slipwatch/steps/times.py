"""The jobs' date and time calculations, applied to the source timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import month, year

from slipwatch.functions import clock
from slipwatch.operators.cohort import deduplicate_orders
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source, Sources
from slipwatch.study import STANDARD, Study


def minute_boundaries(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the minute boundaries crossed and seconds elapsed from order to cancellation."""
    minutes = clock.count_minute_boundaries("order_ts", "retract_ts")
    return _compare_with_elapsed_time(
        Search(spark, source, study), minutes.alias("minutes")
    )


def hour_boundaries(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the hour boundaries crossed and seconds elapsed from order to cancellation."""
    hours = clock.count_hour_boundaries("order_ts", "retract_ts")
    return _compare_with_elapsed_time(
        Search(spark, source, study), hours.alias("hours")
    )


def date_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's reporting date, year and month."""
    return deduplicate_orders(Sources.of(spark, source)["order_log"]).select(
        "order_id",
        clock.calendar_date("order_ts").alias("order_date"),
        year("order_ts").alias("order_year"),
        month("order_ts").alias("order_month"),
    )


def _compare_with_elapsed_time(search: Search, boundary_count: Column) -> DataFrame:
    elapsed = clock.elapsed_seconds("order_ts", "retract_ts").alias("elapsed_seconds")
    return search.cohort.dropna(subset="retract_ts").select(
        "order_id", boundary_count, elapsed
    )
