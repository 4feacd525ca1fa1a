"""Empirical Bayes rate smoothing, so that users with few orders can be ranked fairly."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode

from slipwatch.functions.rates import rate, count_aggregates
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study

# Search ranges for the prior's log-odds and log-concentration. The likelihood is flat outside them,
# and an unbounded search would diverge if there are no events or no variation between users.
_LOG_ODDS_BOUNDS = (-30.0, 30.0)
_LOG_CONCENTRATION_GRID = np.arange(-10.0, 21.0)

_lgamma = np.vectorize(math.lgamma, otypes=[float])


def smoothed_user_rates(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Shrink each user's event rate towards a beta prior fitted on all users."""
    user_counts = (
        Search(spark, source, study)
        .judged()
        .groupBy("user_id")
        .agg(*count_aggregates())
    )
    user_counts = stage_result(user_counts, "users")
    prior_a, prior_b = fit_beta_prior(user_counts)
    smoothed_rate = rate(
        col("event_count") + prior_a, col("order_count") + prior_a + prior_b
    )
    return user_counts.withColumns(
        {
            "prior_a": lit(prior_a),
            "prior_b": lit(prior_b),
            "smoothed_rate": smoothed_rate,
        }
    )


def fit_beta_prior(user_counts: DataFrame) -> tuple[float, float]:
    """Return the beta parameters that maximise the beta-binomial likelihood of per-user counts.

    The likelihood depends only on the histograms of event, non-event and total order counts per
    user. With N orders, each has at most sqrt(2N) distinct values, so Spark aggregates the users
    into three small histograms and the optimisation runs on the driver.
    """
    exploded_counts = posexplode(
        expr("array(event_count, order_count - event_count, order_count)")
    )
    rows = (
        user_counts.select(exploded_counts.alias("kind", "size"))
        .groupBy("kind", "size")
        .count()
        .collect()
    )
    table = np.array(sorted(rows), dtype=float).reshape(-1, 3)
    event_hist, non_event_hist, order_hist = (
        table[table[:, 0] == kind, 1:].T for kind in range(3)
    )

    def to_beta_params(
        log_odds: float, log_concentration: float
    ) -> tuple[float, float]:
        b = math.exp(log_concentration) / (1 + math.exp(log_odds))
        return b * math.exp(log_odds), b

    def log_likelihood(log_odds: float, log_concentration: float) -> float:
        a, b = to_beta_params(log_odds, log_concentration)
        return (
            _sum_log_rising_factorials(a, *event_hist)
            + _sum_log_rising_factorials(b, *non_event_hist)
            - _sum_log_rising_factorials(a + b, *order_hist)
        )

    def fit_log_odds(log_concentration: float) -> float:
        return _golden_section_search(
            lambda log_odds: log_likelihood(log_odds, log_concentration),
            *_LOG_ODDS_BOUNDS,
        )

    def profile_log_likelihood(log_concentration: float) -> float:
        return log_likelihood(fit_log_odds(log_concentration), log_concentration)

    # Grid search first: the likelihood is unimodal in log-odds, but not always in concentration.
    grid_optimum = max(_LOG_CONCENTRATION_GRID, key=profile_log_likelihood)
    log_concentration = _golden_section_search(
        profile_log_likelihood, grid_optimum - 1, grid_optimum + 1
    )
    return to_beta_params(fit_log_odds(log_concentration), log_concentration)


def _sum_log_rising_factorials(
    base: float, sizes: np.ndarray, frequencies: np.ndarray
) -> float:
    """Return the frequency-weighted sum of log(base * (base + 1) * ... * (base + size - 1))."""
    return frequencies @ (_lgamma(base + sizes) - math.lgamma(base))


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function by golden-section search."""
    best_x = low + (high - low) * 0.381966
    best_value = objective(best_x)
    while high - low > 1e-4:
        far_bound = high if high - best_x > best_x - low else low
        candidate_x = best_x + (far_bound - best_x) * 0.381966
        if (value := objective(candidate_x)) > best_value:
            best_x, candidate_x, best_value = candidate_x, best_x, value
        low, high = (low, candidate_x) if candidate_x > best_x else (candidate_x, high)
    return best_x
