"""Estimate odds ratios for risk factors associated with wrong-patient orders."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import hour, isnotnull, lit, weekday

from slipwatch.functions.rates import count_aggregates
from slipwatch.operators.enrichment import is_emergency, is_intensive_care
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source
from slipwatch.sources.literals import create_local_df
from slipwatch.study import STANDARD, Study


class Likelihood(NamedTuple):
    """The log-likelihood, its gradient and its negative Hessian at a given coefficient vector."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def risk_factors(study: Study) -> dict[str, Column]:
    """Return non-null boolean risk factors for orders joined to their department columns."""
    factors = {
        "night": ~hour("order_ts").between(7, 18),
        "weekend": weekday("order_ts") >= 5,
        "ed": is_emergency(study),
        "icu": is_intensive_care(study),
        "medication": isnotnull("dispensable_id"),
    }
    return {name: condition.eqNullSafe(True) for name, condition in factors.items()}


def risk_factor_odds(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Estimate each risk factor's odds ratio for an event, adjusted for the other factors.

    Five binary factors give 32 covariate patterns, whose counts are sufficient statistics for the
    likelihood. The orders are therefore scanned once rather than once per iteration.
    """
    search = Search(spark, source, study)
    terms = {"intercept": lit(True), **risk_factors(study)}
    pattern_counts = (
        search.judged("dept_id")
        .join(search.sources["departments"], "dept_id", "left")
        .groupBy(*(condition.alias(name) for name, condition in terms.items()))
        .agg(*count_aggregates())
    )
    table = np.array(pattern_counts.collect(), dtype=np.int64).reshape(
        -1, len(terms) + 2
    )
    design = table[:, :-2]
    order_counts = table[:, -2]
    event_counts = table[:, -1]
    term_stats = (
        order_counts @ design,
        event_counts @ design,
        np.exp(fit_ridge_logistic(design, order_counts, event_counts)),
    )
    return create_local_df(
        spark,
        "term string, order_count bigint, event_count bigint, odds_ratio double",
        zip(terms, *(stat.tolist() for stat in term_stats), strict=True),
    )


def fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit an L2-penalised logistic regression to binomial counts and return its coefficients."""

    def binomial_log_likelihood(coefficients: np.ndarray) -> Likelihood:
        logits = design @ coefficients
        probs = np.exp(-np.logaddexp(0, -logits))
        return Likelihood(
            successes @ logits - trials @ np.logaddexp(0, logits),
            design.T @ (successes - trials * probs),
            (design.T * (trials * probs * (1 - probs))) @ design,
        )

    return maximise_with_ridge(binomial_log_likelihood, design.shape[1])[0]


def maximise_with_ridge(
    log_likelihood: Callable[[np.ndarray], Likelihood], num_coefficients: int
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise a concave log-likelihood with an L2 penalty, using Newton's method.

    Returns the coefficients and the penalised information matrix at the solution. The penalty,
    half the sum of squared coefficients, keeps them finite even for a factor with no events.
    """

    def penalised_log_likelihood(beta: np.ndarray) -> Likelihood:
        value, gradient, information = log_likelihood(beta)
        return Likelihood(
            value - beta @ beta / 2,
            gradient - beta,
            information + np.eye(num_coefficients),
        )

    coefficients = np.zeros(num_coefficients)
    current = penalised_log_likelihood(coefficients)
    for _ in range(100):
        step = np.linalg.solve(current.information, current.gradient)
        if np.abs(step).max() < 1e-12:
            break
        # Backtrack only on large steps: small ones cannot overshoot, and rounding error dominates.
        candidate = penalised_log_likelihood(coefficients + step)
        while (
            step @ current.gradient > 1e-9 * (1 - current.value)
            and candidate.value < current.value
        ):
            step /= 2
            candidate = penalised_log_likelihood(coefficients + step)
        coefficients = coefficients + step
        current = candidate
    return coefficients, current.information
