"""Validation reports for the detection rule: near misses, sensitivity and alternative rules."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from slipwatch.functions.clock import count_minute_boundaries
from slipwatch.operators import detection
from slipwatch.operators.described_rule import find_described_reorders
from slipwatch.plans.search import Search, review_listing
from slipwatch.reports.counts import order_year
from slipwatch.sources.catalog import Source
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study


def retraction_outcomes(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Label each order cancelled within the retract limit with why it is or is not an event."""
    successor = coalesce(*(lane.successor for lane in detection.LANES))
    successor_ts = successor["order_ts"]
    outcome = (
        when(col("is_event"), "event")
        .when(successor.isNull(), "no_successor")
        .when(successor["patient_id"] == col("patient_id"), "same_patient")
        .when(successor_ts <= col("retract_ts"), "not_after_cancel")
        .when(
            count_minute_boundaries("retract_ts", successor_ts) > study.reorder_limit,
            "too_late",
        )
        .otherwise("sequence")
    )
    classified_df = Search(spark, source, study).judged()
    return classified_df.filter(col("retract_period") <= study.retract_limit).select(
        "order_id",
        "user_id",
        successor["order_id"].alias("successor_id"),
        outcome.alias("outcome"),
    )


def limit_sensitivity(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    limits: Sequence[int] = (1, 2, 5, 10, 15, 30, 60),
) -> DataFrame:
    """Count events and distinct users for every pair of retract and reorder limits.

    An order's successors do not depend on the limits, so a single search covers all pairs.
    """
    search = Search(spark, source, study)
    exploded_limits = explode(lit(list(limits)))
    events_df = (
        detection.add_detection_columns(search.rule_input(), search.busy_users)
        .filter("is_candidate")
        .withColumn("retract_limit", exploded_limits)
        .filter("retract_period <= retract_limit")
        .withColumn("reorder_limit", exploded_limits)
        .filter(detection.shortest_gap() <= col("reorder_limit"))
    )
    limit_pairs_df = create_local_df(
        spark, "retract_limit int, reorder_limit int", product(limits, limits)
    )
    return (
        events_df.select(*limit_pairs_df.columns, "user_id")
        .unionByName(limit_pairs_df, allowMissingColumns=True)
        .groupBy(*limit_pairs_df.columns)
        .agg(
            count("user_id").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )


def compare_described_rule(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Compare the events detected by the rule as described with those from the rule as coded."""
    search = Search(spark, source, study).staged()
    coded_df = search.events().selectExpr("order_id", "reorder_id AS coded_reorder_id")
    agreement = (
        when(isnull("coded_reorder_id"), "described_only")
        .when(isnull("described_reorder_id"), "coded_only")
        .when(col("described_reorder_id") == col("coded_reorder_id"), "same")
        .otherwise("other_reorder")
    )
    described_df = find_described_reorders(search.rule_input(), study)
    return described_df.join(coded_df, "order_id", "full").withColumn(
        "agreement", agreement
    )


def month_boundary_differences(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the events that differ between monthly searches and a single full-period search."""
    search = Search(spark, source, study).staged()
    join_keys = ["order_id", "order_ts"]
    full_period_df = search.events().selectExpr(
        *join_keys, "reorder_id AS long_reorder_id"
    )
    monthly_df = detection.resolve_reorder(search.judged_by_month())
    difference = (
        when(isnull("monthly_reorder_id"), "lost")
        .when(isnull("long_reorder_id"), "gained")
        .otherwise("changed")
    )
    return (
        full_period_df.join(
            monthly_df.selectExpr(*join_keys, "reorder_id AS monthly_reorder_id"),
            join_keys,
            "full",
        )
        .filter("long_reorder_id IS DISTINCT FROM monthly_reorder_id")
        .withColumn("difference", difference)
    )


def review_sample(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    per_stratum: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample events for chart review, stratified by year and order type, with sampling weights.

    Events are ranked by a seeded hash of their ID, so the sample does not depend on row order.
    Each Spark task keeps only the top ``per_stratum`` rows of each stratum before the shuffle.
    """
    stratum_cols = ["order_year", "order_type"]
    review_df = review_listing(spark, source, study).select(
        "order_id", order_year(), "order_type", "reorder_id", "order_name"
    )
    review_df = stage_result(review_df, "review")
    stratum_sizes_df = review_df.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        xxhash64(lit(seed), "order_id"), "order_id"
    )
    sample_df = review_df.withColumn("lot", row_number().over(sample_window)).filter(
        col("lot") <= per_stratum
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample_df.join(stratum_sizes_df, stratum_cols).select(
        *review_df.columns, "stratum_size", weight.alias("weight")
    )
