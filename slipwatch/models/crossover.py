"""Case-crossover analysis of user activity before wrong-patient orders versus control orders."""

from datetime import timedelta
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, lit, when

from slipwatch.functions.clock import MINUTE
from slipwatch.models.odds import Likelihood, maximise_with_ridge
from slipwatch.operators.activity import (
    get_actions_before_orders,
    estimate_log_tasks,
    with_recent_activity,
)
from slipwatch.operators.cohort import deduplicate_orders
from slipwatch.reports.exposures import matched_control_orders
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study

COVARIATES = ("access_rows", "own_patient_rows", "other_patients", "workstation_count")

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def case_crossover_odds(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    lookback: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Estimate the odds ratio of an event per unit of activity before an order.

    Fits a conditional logistic regression on matched sets of an event and the same user's control
    orders, so time-invariant user effects cancel out. A ridge penalty keeps every estimate finite.
    Each Newton step is one aggregation over the staged sets.
    """
    sets = stage_result(
        _build_matched_sets(Sources.of(spark, source), study, lookback), "matched-sets"
    )
    n_sets, event_means, control_means = sets.selectExpr(
        "count(*)",
        _covariate_array_sql("avg(event[{k}])"),
        _covariate_array_sql(
            "sum(aggregate(controls, 0D, (sum, c) -> sum + c[{k}])) / sum(size(controls))"
        ),
    ).first()
    coefficients, information = maximise_with_ridge(
        partial(_conditional_likelihood, sets), len(COVARIATES)
    )
    margins = _Z_95 * np.sqrt(np.diag(np.linalg.inv(information)))
    odds_ratios = np.exp(
        [coefficients, coefficients - margins, coefficients + margins]
    ).tolist()
    return create_local_df(
        spark,
        "term string, set_count bigint, event_mean double, control_mean double, "
        "odds_ratio double, odds_low double, odds_high double",
        zip(
            COVARIATES,
            [n_sets] * len(COVARIATES),
            event_means,
            control_means,
            *odds_ratios,
            strict=True,
        ),
    )


def _build_matched_sets(
    sources: Sources, study: Study, lookback: timedelta
) -> DataFrame:
    """Return the ``event`` and ``controls`` covariates for each event that has controls."""
    matched = stage_result(
        matched_control_orders(sources.spark, sources, study), "controls"
    )
    members = matched.selectExpr(
        "order_id AS event_id", "explode(array(order_id, control_id)) AS order_id"
    ).distinct()
    order_log = sources["order_log"].select(
        "order_id", "user_id", "patient_id", "order_ts"
    )
    orders = stage_result(
        deduplicate_orders(order_log.join(members, "order_id", "left_semi")), "members"
    )
    actions = get_actions_before_orders(sources, orders, lookback)
    order_activity = with_recent_activity(
        orders, actions, lookback, estimate_log_tasks(sources)
    )
    covariates = array(*COVARIATES).cast("array<double>")
    is_event = F.expr("order_id = event_id")
    return (
        members.join(order_activity, "order_id")
        .groupBy("event_id")
        .agg(
            F.max(when(is_event, covariates)).alias("event"),
            collect_list(when(~is_event, covariates)).alias("controls"),
        )
    )


def _conditional_likelihood(sets: DataFrame, coefficients: np.ndarray) -> Likelihood:
    """Compute the conditional log-likelihood, its gradient and the information matrix.

    Covariates are expressed as differences (``gaps``) from the event's, so the event scores zero.
    """

    def expectation_sql(expr: str) -> str:
        return f"aggregate(zip_with(shares, gaps, (p, g) -> p * {expr}), 0D, (a, b) -> a + b)"

    indices = range(len(COVARIATES))
    pairs = product(indices, indices)
    score = " + ".join(f"g[{k}] * coefficients[{k}]" for k in indices)
    set_stats = sets.withColumn("coefficients", lit(coefficients)).selectExpr(
        "transform(controls, c -> zip_with(c, event, (a, b) -> a - b)) AS gaps",
        f"transform(gaps, g -> {score}) AS scores",
        "greatest(array_max(scores), 0D) AS top",
        "top + ln(aggregate(scores, exp(-top), (sum, s) -> sum + exp(s - top))) AS log_total",
        "transform(scores, s -> exp(s - log_total)) AS shares",
        f"{_covariate_array_sql(expectation_sql('g[{k}]'))} AS means",
    )
    sum_exprs = [
        "-log_total",
        *(f"-means[{k}]" for k in indices),
        *(
            f"{expectation_sql(f'g[{j}] * g[{k}]')} - means[{j}] * means[{k}]"
            for j, k in pairs
        ),
    ]
    totals = np.array(
        set_stats.selectExpr(
            *(f"coalesce(sum({expr}), 0D)" for expr in sum_exprs)
        ).first()
    )
    log_likelihood, gradient, information = np.split(totals, [1, 1 + len(COVARIATES)])
    return Likelihood(
        log_likelihood[0], gradient, information.reshape(len(COVARIATES), -1)
    )


def _covariate_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(k=k) for k in range(len(COVARIATES)))})"
