"""Detect deviations from a user's usual access patterns just before a wrong-patient order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least

from slipwatch.functions.clock import DAY, MICROSECOND, MINUTE, shift_timestamp
from slipwatch.operators.activity import transitions
from slipwatch.operators.hot_keys import HotKeys
from slipwatch.operators.ranges import (
    BUCKET_COL,
    count_points_in_spans,
    join_ranges,
    prefilter_by_range_buckets,
)
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source
from slipwatch.sources.scratch import stage_result, stage_concurrently
from slipwatch.study import STANDARD, Study


def unusual_access_sequences(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    lead_up: timedelta = 15 * MINUTE,
    prior_steps: float = 10.0,
) -> DataFrame:
    """Score the access sequence before each event against the user's look-back history.

    The model is a Markov chain over metrics, fitted per event on the look-back window excluding
    the ``lead_up`` window. It is smoothed towards the global transition probabilities with a weight
    of ``prior_steps`` transitions, so the global model dominates for users with little history.

    Each event gets ``step_count`` (its number of transitions), ``novel_steps`` (those absent from
    the user's look-back) and the mean ``surprisal`` in bits. ``excess_surprisal`` is the surprisal
    under the user's model minus that under the global model. Both surprisal columns are null if
    the lead-up has no transitions.
    """
    search = Search(spark, source, study)
    events = search.events().select(
        "order_id",
        "user_id",
        shift_timestamp("order_ts", -study.look_back).alias("learn_from"),
        shift_timestamp("order_ts", -lead_up).alias("start_ts"),
        shift_timestamp("order_ts", -MICROSECOND).alias("stop_ts"),
    )
    all_transitions = transitions(search.sources["access_log"]).drop("is_switch")
    events, all_transitions = stage_concurrently(events=events, steps=all_transitions)

    lookback_windows = events.withColumn("start_ts", least("learn_from", "start_ts"))
    user_transitions = prefilter_by_range_buckets(
        all_transitions, lookback_windows, "user_id", "access_time", DAY
    )
    user_transitions = stage_result(user_transitions.drop(BUCKET_COL), "steps")

    transition_cols = ["from_metric", "to_metric"]
    lead_up_counts = (
        join_ranges(user_transitions, events, "user_id", "access_time", lead_up)
        .groupBy(*events.columns, *transition_cols)
        .agg(count("*").alias("times"))
    )
    lead_up_counts = _with_lookback_counts(
        lead_up_counts, user_transitions, "own_steps", *transition_cols
    )
    lead_up_counts = _with_lookback_counts(
        lead_up_counts, user_transitions, "own_departures", "from_metric"
    )

    global_prob = col("count") / F.sum("count").over(Window.partitionBy("from_metric"))
    global_model = (
        all_transitions.groupBy(*transition_cols)
        .count()
        .select(*transition_cols, global_prob.alias("common_chance"))
    )
    user_prob = (col("own_steps") + prior_steps * col("common_chance")) / (
        col("own_departures") + prior_steps
    )
    scores = (
        lead_up_counts.join(global_model, transition_cols)
        .withColumn("own_chance", user_prob)
        .groupBy("order_id")
        .agg(
            expr("sum(times) AS step_count"),
            expr("sum(if(own_steps = 0, times, 0)) AS novel_steps"),
            _weighted_mean_log2("1 / own_chance").alias("surprisal"),
            _weighted_mean_log2("common_chance / own_chance").alias("excess_surprisal"),
        )
    )
    scored = events.select("order_id", "user_id").join(scores, "order_id", "left")
    return scored.fillna(0, subset=["step_count", "novel_steps"])


def _weighted_mean_log2(ratio_expr: str) -> Column:
    return expr(f"sum(times * log2({ratio_expr})) / sum(times)")


def _with_lookback_counts(
    lead_up_counts: DataFrame,
    user_transitions: DataFrame,
    output_col: str,
    *match_cols: str,
) -> DataFrame:
    """For each lead-up transition, count the user's look-back transitions matching ``match_cols``."""
    keys = ["user_id", *match_cols]
    hot = HotKeys.measure(user_transitions, keys, "access_time")
    spans = {output_col: (col("learn_from"), col("start_ts"))}
    return count_points_in_spans(
        hot.pin(lead_up_counts), user_transitions, hot, "access_time", spans
    )
