"""User activity reports over the full access log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from slipwatch.functions.clock import MINUTE
from slipwatch.operators.activity import sessions, transitions
from slipwatch.sources.catalog import Source, Sources


def access_sessions(
    spark: SparkSession, source: Source, idle: timedelta = 5 * MINUTE
) -> DataFrame:
    """Sessionize the access log by user and count the patient switches in each session."""
    return sessions(Sources.of(spark, source)["access_log"], idle)


def metric_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between consecutive actions, and how many of them switch patients."""
    total_outgoing = F.sum("transition_count").over(Window.partitionBy("from_metric"))
    return (
        transitions(Sources.of(spark, source)["access_log"])
        .groupBy("from_metric", "to_metric")
        .agg(
            count("*").alias("transition_count"),
            count_if("is_switch").alias("switch_count"),
        )
        .withColumn("transition_share", col("transition_count") / total_outgoing)
    )
