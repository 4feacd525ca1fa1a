"""The number of rows sorted per task stays bounded, even with very few shuffle partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from slipwatch.definitions import build_definition_sql
from slipwatch.functions.clock import MINUTE
from slipwatch.operators import hot_keys
from slipwatch.operators.cohort import join_service, filter_valid_patients
from slipwatch.operators.hot_keys import (
    HotKeys,
    exceeds_shuffle_capacity,
    estimate_task_count,
)
from slipwatch.operators.ranges import prefilter_by_range_buckets, with_trailing_counts
from slipwatch.operators.sequences import NEXT, with_neighbour, with_running_aggregates
from slipwatch.plans.search import Search, eligible_orders
from slipwatch.reports import exposures
from slipwatch.reports.exposures import matched_control_orders
from slipwatch.reports.rates import department_event_rates, event_rate_cube
from slipwatch.sources.catalog import Sources
from slipwatch.sources.scratch import stage_result
from tests.support import assert_equals_sql, collect_sorted_rows

TASK_ROWS = 10_000


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "_MOST_TASK_ROWS", TASK_ROWS)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session.range(16 * TASK_ROWS).selectExpr(
        "id",
        "if(id % 5 = 0, -1, id % 1000) AS user_id",
        "TIMESTAMP_NTZ '2021-01-01' + id * INTERVAL 1 SECOND AS seen",
    )


def max_rows_per_task(rows, count_expr):
    """Evaluate ``count_expr`` for each partition and return the largest count."""
    return max(
        count
        for _, count in rows.groupBy(spark_partition_id()).agg(count_expr).collect()
    )


def test_task_count_scales_with_row_count(spark):
    rows = spark.range(1000).selectExpr("id AS user_id", "id")
    for total_rows in (10_000_000, 60_000_000):
        assert (
            total_rows
            / HotKeys.measure(rows, ["user_id"], "id", total=total_rows).tasks
            <= 250_000
        )


def test_hot_key_neighbour_lookup_has_bounded_task_size(rows):
    skew = HotKeys.measure(rows, ["user_id"], "seen")
    result_df = with_neighbour(rows, skew, NEXT, ["seen"], ["id"], {"next": ()})
    assert skew.found and max_rows_per_task(result_df, F.count("next")) < 2 * TASK_ROWS


def test_range_prefilter_and_trailing_counts_have_bounded_task_size(rows):
    rows.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    num_tasks = estimate_task_count(rows.sparkSession, rows.count())
    ranges_df = rows.selectExpr("user_id", "seen AS start_ts", "seen AS stop_ts")
    candidates_df = prefilter_by_range_buckets(
        rows, ranges_df, "user_id", "seen", MINUTE, num_tasks
    ).distinct()
    assert max_rows_per_task(candidates_df, F.count("id")) < 2 * TASK_ROWS
    count_specs = {"recent": ()}
    counts_df = with_trailing_counts(
        rows, "user_id", "seen", MINUTE, lit(True), count_specs, {}, num_tasks
    )
    assert max_rows_per_task(counts_df, expr("count_if(recent >= 0)")) < 2 * TASK_ROWS


@pytest.mark.parametrize(
    "users", ["true", "user_id >= 0"], ids=["shared login", "even"]
)
def test_running_aggregates_have_bounded_task_size(rows, users):
    rows = rows.filter(users)
    skew = HotKeys.measure(rows, ["user_id"], "seen")
    result_df = with_running_aggregates(
        rows, skew, ["seen"], {"latest": (F.max, col("id"))}
    )
    assert max_rows_per_task(result_df, F.count("latest")) < 2 * TASK_ROWS


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_cohort_join_has_bounded_task_size(rows, empty, broadcast_limit):
    session = rows.sparkSession
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    empty_sources = Sources(session, empty)

    def make_source_df(name, *columns):
        return empty_sources[name].unionByName(
            rows.selectExpr(*columns), allowMissingColumns=True
        )

    order_id_expr = "id AS order_id"
    patient_id_expr = "string(id) AS patient_id"
    order_exprs = (
        "seen AS order_ts",
        "string(user_id) AS user_id",
        "'Standard' AS order_mode",
    )
    sources = empty_sources.with_frames(
        order_log=make_source_df(
            "order_log",
            order_id_expr,
            patient_id_expr,
            *order_exprs,
            "'ITEM' AS order_desc",
        ),
        order_edits=make_source_df(
            "order_edits", order_id_expr, "1 AS line_no", "4 AS action_code"
        ),
        med_orders=make_source_df("med_orders", order_id_expr, "id AS dispensable_id"),
        proc_orders=make_source_df("proc_orders", order_id_expr, "id AS proc_id"),
        valid_patients=make_source_df("valid_patients", patient_id_expr),
    )
    joined_count = expr("count(action_code, dispensable_id, proc_id)")
    assert (
        0
        < max_rows_per_task(Search(session, sources).cohort, joined_count)
        < 2 * TASK_ROWS
    )


def test_placeholder_patient_lookup_has_bounded_task_size(rows):
    rows.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    orders_df = rows.selectExpr(
        "id AS order_id", "string(nullif(user_id, 1)) AS patient_id"
    )
    valid_patients_df = orders_df.filter(
        "order_id < 2000 AND NOT patient_id <=> '2'"
    ).select("patient_id")
    skew = HotKeys.measure(orders_df, ["patient_id"])
    filtered_df = filter_valid_patients(orders_df, valid_patients_df, skew)
    assert (
        skew.found
        and max_rows_per_task(filtered_df, F.count("order_id")) < 2 * TASK_ROWS
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        orders_df.filter("patient_id != '2'"), "patient_id", "order_id"
    )


def test_cohort_split_across_many_tasks_matches_sql_definition(
    rows, crowded, monkeypatch
):
    monkeypatch.setattr(hot_keys, "_FEWEST_TASK_ROWS", 100)
    monkeypatch.setattr(hot_keys, "_MOST_TASK_ROWS", 100)
    session = rows.sparkSession
    order_log_df = Sources(session, crowded)["order_log"]
    assert (
        exceeds_shuffle_capacity(session, order_log_df.count())
        and HotKeys.measure(order_log_df, ["patient_id"]).found
    )
    orders_df = eligible_orders(session, crowded)
    assert_equals_sql(
        orders_df.dtypes,
        collect_sorted_rows(orders_df),
        crowded,
        build_definition_sql("eligible_orders"),
    )


@pytest.fixture
def judged_sources(rows, empty, monkeypatch):
    """Stub the detection rule's output with synthetic orders so that only the report logic runs."""
    session = rows.sparkSession
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    classified_df = rows.selectExpr(
        "id AS order_id",
        "seen AS order_ts",
        "string(user_id) AS user_id",
        "string(nullif(user_id, -1)) AS provider_id",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id END AS encounter_id",
        "id % 3 AS dept_id",
        "id % 97 = 0 AS is_event",
        "if(id % 97 = 0, 4, NULL) AS action_code",
        "named_struct('order_id', id + 1000) AS med_reorder",
        "named_struct('order_id', id + 1000) AS proc_reorder",
    )
    monkeypatch.setattr(Search, "judged", lambda search, *extra_columns: classified_df)
    empty_sources = Sources(session, empty)
    return empty_sources.with_frames(
        order_log=empty_sources["order_log"].unionByName(
            classified_df, allowMissingColumns=True
        ),
        encounters=rows.selectExpr("id AS encounter_id", "id % 3 AS service_code"),
        code_names=session.range(2).selectExpr(
            "id AS code", "'service' AS code_set", "string(id) AS code_name"
        ),
        providers=session.range(900).selectExpr(
            "string(id) AS provider_id", "string(id % 7) AS provider_type"
        ),
    )


def rows_sorted_per_task(df, column):
    """Execute ``df`` and return the highest mean rows per task among sorts containing ``column``."""

    def iter_sort_task_sizes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_sort_task_sizes(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_sort_task_sizes(node.plan())
        elif node.nodeName() == "Sort" and column in node.schema().fieldNames():
            upstream = node.child()
            while upstream.nodeName() != "ShuffleQueryStage":
                upstream = upstream.children().head()
            shuffle_records = (
                upstream.shuffle().metrics().apply("shuffleRecordsWritten").value()
            )
            yield shuffle_records / node.execute().getNumPartitions()
        for child_index in range(node.children().size()):
            yield from iter_sort_task_sizes(node.children().apply(child_index))

    df.collect()
    return max(iter_sort_task_sizes(df._jdf.queryExecution().executedPlan()), default=0)


def test_cube_service_and_role_lookups_have_bounded_task_size(judged_sources):
    cube_df = event_rate_cube(judged_sources.spark, judged_sources)
    assert 0 < rows_sorted_per_task(cube_df, "is_event") < 2 * TASK_ROWS
    (grand_total,) = (row for row in cube_df.collect() if row.total_level == 7)
    assert (grand_total.order_count, grand_total.event_count) == (160_000, 1650)


def test_lookup_ignores_hot_key_slices_from_upstream_window(rows):
    skew = HotKeys.measure(rows, ["user_id"], "seen")
    windowed_df = with_running_aggregates(
        rows, skew, ["seen"], {"latest": (F.max, col("id"))}
    )
    lookup_df = rows.selectExpr("user_id", "string(user_id) AS name").distinct()
    joined_df = skew.look_up(windowed_df, lookup_df, "id")
    assert (
        skew.found
        and joined_df.filter("name = string(user_id)").count() == rows.count()
    )


def test_null_and_placeholder_encounter_lookups_have_bounded_task_size(judged_sources):
    orders_df = judged_sources["order_log"].select("order_id", "encounter_id")
    joined_df = join_service(orders_df, judged_sources, orders_df.count())
    assert (
        max_rows_per_task(joined_df, expr("count(coalesce(service, order_id))"))
        < 2 * TASK_ROWS
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        join_service(orders_df, judged_sources)
    )


def test_department_rates_aggregate_orders_before_role_lookup(judged_sources):
    rates_df = department_event_rates(judged_sources.spark, judged_sources)
    assert 0 < rows_sorted_per_task(rates_df, "provider_id") < 2 * TASK_ROWS
    assert sum(row.order_count for row in rates_df.collect()) == 160_000


def test_control_filtering_and_lookup_have_bounded_task_size(
    judged_sources, monkeypatch
):
    def spy_stage_result(rows, purpose):
        task_sizes.append(rows_sorted_per_task(rows, "order_ts"))
        return stage_result(rows, purpose)

    task_sizes = []
    monkeypatch.setattr(hot_keys, "stage_result", spy_stage_result)
    monkeypatch.setattr(exposures, "stage_result", spy_stage_result)
    controls_df = matched_control_orders(judged_sources.spark, judged_sources)
    assert 0 < max(task_sizes) < 2 * TASK_ROWS
    assert 0 < rows_sorted_per_task(controls_df, "control_id") < 2 * TASK_ROWS


@pytest.mark.parametrize(
    "report", [event_rate_cube, department_event_rates, matched_control_orders]
)
def test_report_split_across_many_tasks_matches_sql_definition(
    rows, crowded, monkeypatch, report
):
    monkeypatch.setattr(hot_keys, "_FEWEST_TASK_ROWS", 100)
    monkeypatch.setattr(hot_keys, "_MOST_TASK_ROWS", 100)
    rows.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = report(rows.sparkSession, crowded)
    assert_equals_sql(
        result_df.dtypes,
        collect_sorted_rows(result_df),
        crowded,
        build_definition_sql(report.__name__),
    )
