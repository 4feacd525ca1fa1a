"""Predict the size of an event's extract before the access log is available."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, year

from slipwatch.functions.clock import WEEK, hour_start
from slipwatch.operators.activity import count_window_rows
from slipwatch.operators.ranges import join_ranges
from slipwatch.plans.search import Search
from slipwatch.reports.volumes import (
    ROWS_PER_EVENT,
    stage_window_actions,
    stage_windowed_events,
)
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study

FEATURES = ["ordering_hours", "signings"]


def predict_window_volume(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Predict the access row count of each event's window from the user's ordering activity in it.

    The model is trained on the study period's first year, and predictions for later events are
    returned with the actual counts. Falls back to ``ROWS_PER_EVENT`` if the training set is empty.
    """
    sources = Sources.of(spark, source)
    events = stage_windowed_events(Search(spark, sources, study))
    dataset = count_window_rows(events, stage_window_actions(sources, events)).join(
        count_ordering_in_window(events, sources["order_log"]), "order_id", "left"
    )
    dataset = dataset.select("order_id", "order_ts", "access_rows", *FEATURES).fillna(0)
    dataset = stage_result(dataset, "cases")
    is_training = year("order_ts") == study.period.start.year
    train_df = dataset.filter(is_training)
    holdout_df = dataset.filter(~is_training)

    if train_df.isEmpty():
        predictions = holdout_df.withColumn("prediction", lit(float(ROWS_PER_EVENT)))
    else:
        # The variance of a count grows with its mean, so down-weight high-volume windows.
        weighted_df = train_df.withColumn("weight", 1 / (1 + col("signings")))
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        regression = LinearRegression(labelCol="access_rows", weightCol="weight")
        predictions = (
            Pipeline(stages=[assembler, regression])
            .fit(weighted_df)
            .transform(holdout_df)
        )
    return predictions.select(
        "order_id",
        "access_rows",
        greatest("prediction", lit(0.0)).alias("predicted_rows"),
    )


def count_ordering_in_window(events: DataFrame, order_log: DataFrame) -> DataFrame:
    """Count the user's hours with orders and distinct signing times in each event's window."""
    hourly_counts = order_log.groupBy(
        "user_id", hour_start("order_ts").alias("hour")
    ).agg(count_distinct("order_ts").alias("signings"))
    windows = events.selectExpr(
        "order_id", "user_id", "window_start AS start_ts", "window_stop AS stop_ts"
    )
    return (
        join_ranges(hourly_counts, windows, "user_id", "hour", WEEK)
        .groupBy("order_id")
        .agg(count("*").alias("ordering_hours"), F.sum("signings").alias("signings"))
    )
