"""Check that estimates and samples stay within their documented error bounds."""

from collections import Counter

import pytest

from slipwatch import Sources
from slipwatch.models.estimates import (
    approx_cancel_delays,
    approx_distinct_subjects,
    approx_extract_volume,
)
from slipwatch.reports.validity import review_sample
from tests.support import assert_same_rows, collect_sorted_rows, select

DISTINCT_SUBJECTS_SQL = """
SELECT year(access_time), month(access_time), count(DISTINCT patient_id), count(DISTINCT user_id)
FROM access_log GROUP BY ROLLUP (year(access_time), month(access_time))
"""

SORTED_DELAYS_SQL = """
SELECT rtrim(user_role, ' '), list_sort(list(date_diff('microsecond', order_ts, retract_ts) / 1e6))
FROM eligible_orders WHERE retract_ts IS NOT NULL GROUP BY ALL
"""


def test_distinct_counts_are_exact_at_low_cardinality(spark, crowded):
    estimates = collect_sorted_rows(approx_distinct_subjects(spark, crowded))
    assert_same_rows(estimates, select(crowded, DISTINCT_SUBJECTS_SQL))


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    log_df = spark.range(600_000).selectExpr(
        "make_timestamp_ntz(2021, 1 + id % 3, 1, 0, 0, 0) AS access_time",
        "string(id div 2) AS patient_id",
        "string(NULL) AS user_id",
    )

    def estimate_distinct(df):
        return collect_sorted_rows(
            approx_distinct_subjects(spark, Sources(spark, frames={"access_log": df}))
        )

    estimates = estimate_distinct(log_df)
    assert (
        estimate_distinct(log_df.union(log_df.sample(0.5, 1)).repartition(5))
        == estimates
    )
    for _, month, patient_count, user_count in estimates:
        assert (
            patient_count == pytest.approx(200_000 if month else 300_000, rel=0.03)
            and user_count == 0
        )


@pytest.mark.parametrize("data", ["crowded", "large_sample"])
def test_cancel_delay_percentiles_are_observed_values_within_rank_error(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    delays_by_role = dict(select(folder, SORTED_DELAYS_SQL))
    estimates = collect_sorted_rows(approx_cancel_delays(spark, folder))
    assert len(estimates) == 7 * len(delays_by_role)
    for role, percentile, count, delay in estimates:
        ranks = [
            rank
            for rank, value in enumerate(delays_by_role[role], start=1)
            if value == delay
        ]
        assert count == len(delays_by_role[role])
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_extract_volume_scans_access_log_once_with_column_pruning(spark, crowded):
    plan = (
        approx_extract_volume(spark, crowded)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "access_time" in line
    ]
    assert "ReadSchema: struct<access_time:timestamp_ntz,user_id:string>" in scan


def test_review_sample_has_exact_stratum_sizes_and_is_deterministic_per_seed(
    spark, crowded
):
    select_clause = (
        "SELECT order_id, year(order_ts), order_type, reorder_id, order_name"
    )
    events = select(crowded, f"{select_clause} FROM review_listing")
    stratum_sizes = Counter(event[1:3] for event in events)
    assert min(stratum_sizes.values()) < 50 < max(stratum_sizes.values())

    sampled_rows = collect_sorted_rows(review_sample(spark, crowded))
    assert Counter(row[1:3] for row in set(sampled_rows)) == {
        key: min(n, 50) for key, n in stratum_sizes.items()
    }
    for *event, size, weight in sampled_rows:
        assert tuple(event) in events and size == stratum_sizes[tuple(event[1:3])]
        assert weight == size / min(size, 50)

    sources = Sources(spark, crowded)
    repartitioned_sources = sources.with_frames(
        order_log=sources["order_log"].repartition(5)
    )
    assert (
        collect_sorted_rows(review_sample(spark, repartitioned_sources)) == sampled_rows
    )
    assert collect_sorted_rows(review_sample(spark, crowded, seed=1)) != sampled_rows


@pytest.mark.parametrize(
    "job",
    [
        approx_cancel_delays,
        approx_distinct_subjects,
        approx_extract_volume,
        review_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert collect_sorted_rows(job(spark, empty)) == []
