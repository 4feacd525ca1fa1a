"""Confidence intervals for event rates."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    percentile,
    sequence,
    when,
    xxhash64,
)

from slipwatch.functions.rates import rate, count_aggregates
from slipwatch.plans.search import Search
from slipwatch.reports.counts import order_year
from slipwatch.sources.catalog import Source
from slipwatch.study import STANDARD, Study


def bootstrap_event_rate(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return each year's rate and 95% confidence interval, resampling users rather than orders."""
    user_totals = (
        Search(spark, source, study)
        .judged()
        .groupBy(order_year(), "user_id")
        .agg(*count_aggregates())
    )
    return bootstrap_rates(user_totals, "order_year", resamples, seed)


def bootstrap_rates(
    user_totals: DataFrame, group_col: str, resamples: int, seed: int
) -> DataFrame:
    """Return each group's rate and its 2.5th and 97.5th percentiles over resamples of its users.

    Uses the Poisson bootstrap: a user's weight depends only on a hash of the user and the
    resample. All resamples are therefore aggregated in one pass, and only their totals are
    shuffled. Resample 0 is the original data.
    """
    is_resample = col("resample") > 0
    weight = when(is_resample, _poisson_from_hash(col("hash"))).otherwise(1)
    totals = (
        user_totals.repartition(
            user_totals.sparkSession.sparkContext.defaultParallelism,
            "user_id",
            group_col,
        )
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("hash", xxhash64(lit(seed), group_col, "user_id", "resample"))
        .withColumn("weight", weight)
        .groupBy(group_col, "resample")
        .agg(
            count("*").alias("user_count"),
            expr("sum(weight * event_count) AS event_count"),
            expr("sum(weight * order_count) AS order_count"),
        )
    )
    return totals.groupBy(group_col).agg(
        F.max("user_count").alias("user_count"),
        F.max(when(~is_resample, rate())).alias("rate"),
        percentile(when(is_resample, rate()), 0.025).alias("rate_low"),
        percentile(when(is_resample, rate()), 0.975).alias("rate_high"),
    )


def _poisson_from_hash(hash_col: Column) -> Column:
    """Convert a uniform 64-bit hash to a Poisson variate with mean 1."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    return sum((hash_col > int((p - 0.5) * 2**64)).cast("int") for p in cdf)
