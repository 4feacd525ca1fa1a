"""Validate the models against reference computations and holdout data."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from slipwatch.models.bootstrap import bootstrap_event_rate
from slipwatch.models.clusters import user_activity_clusters
from slipwatch.models.crossover import COVARIATES, case_crossover_odds
from slipwatch.models.odds import fit_ridge_logistic, risk_factor_odds
from slipwatch.models.risk import order_risk_scores
from slipwatch.models.shrinkage import fit_beta_prior, smoothed_user_rates
from slipwatch.models.window_volume import predict_window_volume
from slipwatch.sources.literals import create_local_df
from tests.hospital import Hospital, at, generate_dense_hospital
from tests.support import assert_same_rows, collect_sorted_rows, select

USER_COUNTS_SQL = (
    "SELECT user_id, count(*), count(*) FILTER (is_event) FROM judged_orders"
)

MATCHED_SETS_SQL = f"""
SELECT list([{", ".join(COVARIATES)}] ORDER BY a.order_id <> event_id)
FROM (SELECT DISTINCT order_id AS event_id, unnest([order_id, control_id]) AS member_id
      FROM matched_control_orders)
JOIN pre_order_activity a ON a.order_id = member_id GROUP BY event_id
"""

ORDER_TERMS_SQL = """
SELECT true, hour(order_ts) < 7 OR hour(order_ts) >= 19, isodow(order_ts) >= 6,
       (rtrim(specialty, ' ') = 'Emergency Medicine') IS TRUE, (rtrim(icu_yn, ' ') = 'Y') IS TRUE,
       dispensable_id IS NOT NULL, is_event
FROM judged_orders LEFT JOIN departments USING (dept_id)
"""

HOLDOUT_LABELS_SQL = (
    "SELECT order_id, is_event FROM judged_orders WHERE year(order_ts) = 2022"
)

WINDOW_ROWS_SQL = """
SELECT order_id, access_rows FROM access_rows_per_event JOIN detect_retract_reorder USING (order_id)
WHERE year(order_ts) = {year}
"""


def test_bootstrap_matches_user_level_resampling(spark, sample):
    yearly_rates = collect_sorted_rows(bootstrap_event_rate(spark, sample))
    assert [year for year, *_ in yearly_rates] == [2021, 2022]
    assert collect_sorted_rows(bootstrap_event_rate(spark, sample)) == yearly_rates
    for year, user_count, rate, ci_low, ci_high in yearly_rates:
        users = select(
            sample, f"{USER_COUNTS_SQL} WHERE year(order_ts) = {year} GROUP BY ALL"
        )
        orders, events = np.array([counts for _, *counts in sorted(users)]).T
        resamples = np.random.default_rng(0).integers(
            len(users), size=(20_000, len(users))
        )
        rates = 1e5 * events[resamples].sum(axis=1) / orders[resamples].sum(axis=1)
        assert (user_count, rate) == (
            len(users),
            pytest.approx(1e5 * events.sum() / orders.sum()),
        )
        assert 0.01 < (rates < ci_low).mean() < 0.045
        assert 0.01 < (rates > ci_high).mean() < 0.045


@pytest.mark.parametrize("data", ["sample", "crowded", "empty"])
def test_odds_ratios_maximise_penalised_likelihood(spark, request, data):
    folder = request.getfixturevalue(data)
    observations = np.array(select(folder, ORDER_TERMS_SQL), dtype=float).reshape(-1, 7)
    design = observations[:, :-1]
    labels = observations[:, -1]
    names, orders, events, ratios = zip(
        *risk_factor_odds(spark, folder).collect(), strict=True
    )
    assert names == ("intercept", "night", "weekend", "ed", "icu", "medication")
    assert (orders, events) == (tuple(design.sum(axis=0)), tuple(labels @ design))
    coefficients = np.log(ratios)
    gradient = (
        labels - 1 / (1 + np.exp(-design @ coefficients))
    ) @ design - coefficients
    assert np.abs(gradient).max() < 1e-8


def test_logistic_fit_handles_large_counts_and_separation():
    design = np.array([[1, 0, 0], [1, 1, 0], [1, 0, 1]])
    trials = np.array([10**12] * 3)
    successes = np.array([10**9, 5 * 10**11, 0])
    intercept, balanced_coef, zero_event_coef = fit_ridge_logistic(
        design, trials, successes
    )
    assert (intercept, balanced_coef) == pytest.approx(
        (-math.log(999), math.log(999)), rel=1e-6
    )
    assert -30 < zero_event_coef < -10


def mean_log_likelihood(user_counts, a, b):
    def log_beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    return np.mean(
        [log_beta(k + a, n - k + b) - log_beta(a, b) for n, k in user_counts]
    )


def assert_best_prior(user_counts, a, b):
    assert 0 < a < math.inf and 0 < b < math.inf
    grid = np.exp(np.arange(-12, 16, 0.4))
    candidates = [(x, y) for x in grid for y in grid]
    candidates += [(a * x, b * y) for x in (0.95, 1, 1.05) for y in (0.95, 1, 1.05)]
    best_log_likelihood = max(
        mean_log_likelihood(user_counts, *prior) for prior in candidates
    )
    assert mean_log_likelihood(user_counts, a, b) > best_log_likelihood - 2e-4


def test_smoothed_rates_lie_between_observed_rate_and_prior_mean(spark, sample):
    users = collect_sorted_rows(smoothed_user_rates(spark, sample))
    assert_same_rows(
        [user[:3] for user in users], select(sample, f"{USER_COUNTS_SQL} GROUP BY ALL")
    )
    assert_best_prior([user[1:3] for user in users], *users[0][3:5])
    for _, orders, events, a, b, smoothed_rate in users:
        low, high = sorted([1e5 * events / orders, 1e5 * a / (a + b)])
        assert low <= smoothed_rate <= high


@pytest.mark.parametrize(
    "users",
    [
        [(5, 0), (900, 0)],
        [(100, 10)] * 5,
        [(50, 0), (50, 0), (50, 50)],
        [(3, 1)],
        [(2_000_000, 50_000), (40, 9), (7, 0), (300, 1)],
    ],
    ids=["no events", "all alike", "all or nothing", "one user", "one huge user"],
)
def test_beta_prior_fit_handles_edge_cases(spark, users):
    counts_df = create_local_df(spark, "order_count bigint, event_count bigint", users)
    assert_best_prior(users, *fit_beta_prior(counts_df))


def test_risk_scores_meet_auc_and_calibration_targets_on_holdout(
    spark, large_sample, tmp_path
):
    scored_df = order_risk_scores(
        spark, large_sample, model_folder=str(tmp_path / "model")
    )
    orders = pd.DataFrame(collect_sorted_rows(scored_df), columns=scored_df.columns)
    assert Path(tmp_path, "model", "metadata").exists()
    labels = orders[["order_id", "is_event"]].itertuples(index=False)
    assert_same_rows(labels, select(large_sample, HOLDOUT_LABELS_SQL))

    num_positives = orders.is_event.sum()
    num_negatives = (~orders.is_event).sum()
    auc = (
        orders.score.rank()[orders.is_event].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc > 0.75
    assert orders.score.between(0, 1).all()
    assert orders.score.mean() == pytest.approx(orders.is_event.mean(), rel=0.4)


def test_risk_scores_have_no_leakage_from_future_labels_or_access(
    spark, crowded, tmp_path
):
    truncated_hospital = generate_dense_hospital(seed=1)
    cutoff = at("2022-06-01 00:00")
    for table, time_col, table_cutoff in (
        ("order_edits", "edit_ts", at("2022-02-01 00:00")),
        ("access_log", "access_time", cutoff),
    ):
        rows = truncated_hospital.tables[table]
        rows[:] = [row for row in rows if row.get(time_col, at("10:00")) < table_cutoff]
    early_orders = select(
        crowded, f"SELECT order_id FROM eligible_orders WHERE order_ts < '{cutoff}'"
    )

    def get_early_scores(folder):
        scores = collect_sorted_rows(
            order_risk_scores(spark, folder), "order_id", "score"
        )
        return {
            order_id: score for order_id, score in scores if (order_id,) in early_orders
        }

    scores = get_early_scores(crowded)
    assert scores and get_early_scores(
        truncated_hospital.write(tmp_path)
    ) == pytest.approx(scores, abs=1e-4)


def test_window_volume_outperforms_previous_year_median_baseline(spark, large_sample):
    events = collect_sorted_rows(predict_window_volume(spark, large_sample))
    holdout_rows = select(large_sample, WINDOW_ROWS_SQL.format(year=2022))
    assert_same_rows([event[:2] for event in events], holdout_rows)
    _, actual, predicted = np.array(events).T
    median = np.median(
        [count for _, count in select(large_sample, WINDOW_ROWS_SQL.format(year=2021))]
    )
    assert predicted.min() >= 0
    assert np.abs(actual - predicted).mean() < 0.5 * np.abs(actual - median).mean()


def test_models_fall_back_when_training_year_has_no_events(spark, tmp_path):
    hospital = Hospital()
    hospital.order(1, "A", "2021-06-01 10:00")
    hospital.slip(2, "2022-06-01 10:00")
    folder = hospital.write(tmp_path)
    assert collect_sorted_rows(order_risk_scores(spark, folder)) == [
        (2, True, 0.0),
        (3, False, 0.0),
    ]
    assert collect_sorted_rows(predict_window_volume(spark, folder)) == [
        (2, 0, 15_000.0)
    ]


def test_models_train_on_single_event(spark, tmp_path):
    hospital = Hospital()
    hospital.slip(1, "2021-06-01 10:00")
    hospital.slip(3, "2022-06-01 03:00", dept_id=None, proc=1, med=None, user_id="NEW")
    hospital.access("2021-06-01 09:00")
    folder = hospital.write(tmp_path)
    assert all(
        0 < score < 1
        for *_, score in collect_sorted_rows(order_risk_scores(spark, folder))
    )
    assert collect_sorted_rows(predict_window_volume(spark, folder)) == [
        (3, 0, pytest.approx(1.0))
    ]


def best_kmeans_cost(profiles, num_clusters, starts):
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centres = profiles[rng.choice(len(profiles), 1)]
        while len(centres) < num_clusters:
            weights = ((profiles[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack(
                [centres, profiles[rng.choice(len(weights), p=weights / weights.sum())]]
            )
        for _ in range(25):
            sq_distances = ((profiles[:, None] - centres) ** 2).sum(axis=2)
            centres = (
                pd.DataFrame(profiles)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", ["crowded", "sample"])
def test_crossover_odds_maximise_penalised_likelihood(spark, request, data):
    folder = request.getfixturevalue(data)
    matched_sets = [
        np.array(members, float) for (members,) in select(folder, MATCHED_SETS_SQL)
    ]
    fitted = (
        case_crossover_odds(spark, folder)
        .toPandas()
        .set_index("term")
        .loc[list(COVARIATES)]
    )
    coefficients = np.log(fitted.odds_ratio.to_numpy())

    gradient = -coefficients
    information = np.eye(len(COVARIATES))
    for members in matched_sets:
        weights = np.exp(members @ coefficients)
        gradient = gradient + members[0] - np.average(members, 0, weights)
        information += np.cov(members.T, aweights=weights, bias=True)
    ci_factors = np.exp(1.96 * np.sqrt(np.diag(np.linalg.inv(information))))
    assert np.abs(gradient).max() < 1e-6 and set(fitted.set_count) == {
        len(matched_sets)
    }
    assert np.allclose(fitted.odds_high / fitted.odds_ratio, ci_factors)
    assert np.allclose(fitted.odds_ratio / fitted.odds_low, ci_factors)
    assert np.allclose(
        fitted.event_mean, np.mean([members[0] for members in matched_sets], axis=0)
    )
    assert np.allclose(
        fitted.control_mean,
        np.vstack([members[1:] for members in matched_sets]).mean(axis=0),
    )


def test_crossover_odds_equal_ridge_prior_without_matched_sets(spark, empty):
    expected = [
        (term, 0, None, None, 1.0, math.exp(-1.96), math.exp(1.96))
        for term in COVARIATES
    ]
    assert_same_rows(collect_sorted_rows(case_crossover_odds(spark, empty)), expected)


@pytest.fixture(scope="module")
def many_metrics(tmp_path_factory):
    """Write sources with three user groups and 21,000 extra metrics that each occur once."""
    hospital = Hospital()
    for i in range(42_000):
        metric_id = i if i >= 21_000 else i % 3
        hospital.access("10:00", f"U{i % 6}", process_id=str(i), metric_id=metric_id)
    return hospital.write(tmp_path_factory.mktemp("many_metrics"))


@pytest.mark.parametrize("data", ["crowded", "large_sample", "many_metrics"])
def test_clusters_have_low_cost_and_exact_centroid_distances(spark, request, data):
    folder = request.getfixturevalue(data)
    actions = pd.DataFrame(
        select(folder, "SELECT user_id, metric_id FROM distinct_access")
    )
    counts = pd.crosstab(actions[0], actions[1])
    clustered_df = user_activity_clusters(spark, folder)
    users = pd.DataFrame(
        collect_sorted_rows(clustered_df), columns=clustered_df.columns
    ).set_index("user_id")
    assert users.access_rows.to_dict() == counts.sum(axis=1).to_dict()
    assert users.cluster_no.between(0, 7).all()

    profiles = counts.loc[users.index].div(users.access_rows, axis=0)
    by_cluster = profiles.groupby(users.cluster_no)
    assigned_dists = np.linalg.norm(profiles - by_cluster.transform("mean"), axis=1)
    all_dists = np.linalg.norm(
        profiles.to_numpy()[:, None] - by_cluster.mean().to_numpy(), axis=2
    )
    assert users.centre_distance.to_numpy() == pytest.approx(assigned_dists, abs=1e-12)
    assert (assigned_dists <= all_dists.min(axis=1) + 1e-12).mean() >= 0.99
    best_cost = best_kmeans_cost(profiles.to_numpy(), min(8, len(users)), starts=30)
    assert (assigned_dists**2).sum() <= 1.15 * best_cost + 1e-12


@pytest.mark.parametrize(
    "job",
    [
        bootstrap_event_rate,
        order_risk_scores,
        predict_window_volume,
        smoothed_user_rates,
        user_activity_clusters,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty, job):
    assert collect_sorted_rows(job(spark, empty)) == []
