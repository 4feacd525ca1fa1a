"""Check query plan structure when tables are too large to broadcast."""

import re
from datetime import timedelta
from functools import partial

import pytest

from slipwatch.operators import hot_keys
from slipwatch.operators.activity import get_actions_during_spans, sessions, transitions
from slipwatch.plans.intervals import pull_intervals
from slipwatch.plans.search import Search
from slipwatch.reports.counts import count_by_month, count_by_year
from slipwatch.reports.exposures import pre_order_activity
from slipwatch.reports.volumes import daily_pull_volume, estimate_log_volume
from slipwatch.sources.catalog import Sources
from slipwatch.sources.scratch import stage_result
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def search(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return Search(session, sample)


@pytest.fixture(scope="module")
def plan(search):
    return search.events()._jdf.queryExecution().executedPlan().toString()


def test_no_broadcast_when_auto_broadcast_is_disabled(plan):
    assert "Broadcast" not in plan


def test_each_order_table_is_shuffled_by_id_once(plan):
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 4


def test_rule_window_functions_share_one_shuffle(plan):
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", plan)) == 1
    assert "SinglePartition" not in plan


def test_orders_are_deduplicated_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit \[order_id.*Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(action_code,4)" in plan
    assert "GreaterThanOrEqual(order_ts," in plan
    assert plan.count("LessThanOrEqual(order_id,") == 4
    assert "session_key" not in plan and "authorizer_id" not in plan


def test_sliced_search_partitions_windows_by_slice_and_uses_codegen_for_slice_lookup(
    slicing_spark, crowded
):
    plan = (
        Search(slicing_spark, crowded)
        .events()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    partition_specs = re.findall(
        r"lead\(_w\d+#\d+, 1, null\) windowspecdefinition\((\S+ \S+)", plan
    )
    assert len(partition_specs) == 3 and all(
        "_slice" in spec for spec in partition_specs
    )
    assert not re.search(
        "SinglePartition|NestedLoop|SortMergeJoin|lambdafunction", plan
    )


@pytest.mark.parametrize(
    "read", [partial(sessions, idle=timedelta(minutes=15)), transitions]
)
def test_only_hot_key_rows_are_staged_for_slicing(spark, monkeypatch, read):
    def make_log_df(session):
        return session.range(3000).selectExpr(
            "if(id % 3 = 0, 'shared', string(id % 100)) AS user_id",
            "'desk' AS process_id",
            "TIMESTAMP_NTZ '2021-06-01' + (id + 20 * (id DIV 90)) * INTERVAL 1 MINUTE access_time",
            "id AS access_instant",
            "id % 7 AS metric_id",
            "string(id % 11) AS patient_id",
        )

    def stage_result_spy(df, purpose):
        staged_dfs.append(stage_result(df, purpose))
        return staged_dfs[-1]

    slicing_session = spark.newSession()
    staged_dfs = []
    slicing_session.conf.set(hot_keys.HOT_KEY_ROWS_CONF, "100")
    monkeypatch.setattr(hot_keys, "stage_result", stage_result_spy)
    assert_same_rows(
        collect_sorted_rows(read(make_log_df(slicing_session))),
        collect_sorted_rows(read(make_log_df(spark))),
    )
    assert {df.count() for df in staged_dfs} == {1000}


def actions_in_intervals(spark, folder):
    return get_actions_during_spans(
        Sources(spark, folder), pull_intervals(spark, folder)
    )


@pytest.mark.parametrize(
    "job", [actions_in_intervals, pre_order_activity, daily_pull_volume]
)
def test_access_log_is_filtered_before_deduplication(spark, sample, job):
    lines = (
        job(spark, sample)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    )
    unpruned_indices = [i for i, line in enumerate(lines) if "audit_session_id" in line]
    (dedup_index,) = [i for i in unpruned_indices if "Aggregate" in lines[i]]
    dedup_subplan = "\n".join(lines[dedup_index : unpruned_indices[-1]])
    assert re.search(r"Filter .*access_time#\d+( as date\))? >=", dedup_subplan)
    assert "LeftSemi" in dedup_subplan or job is daily_pull_volume


@pytest.mark.parametrize("report", [count_by_year, count_by_month, estimate_log_volume])
def test_report_is_sorted_by_its_first_column(spark, sample, report):
    result_df = report(spark, sample)
    sort_keys = [row[0] for row in result_df.collect()]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) > 1
    assert result_df._jdf.queryExecution().optimizedPlan().nodeName() == "Sort"
