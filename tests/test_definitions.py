"""Check that every job with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from slipwatch.definitions import list_definition_names, build_definition_sql
from slipwatch.jobs import all_jobs
from tests.support import assert_equals_sql, collect_sorted_rows

JOBS = {
    name: job for name, job in all_jobs().items() if name in list_definition_names()
}

# Step queries only expose intermediate results of other jobs, so one edge-case dataset is enough.
CASES = [
    (data, name)
    for data in ("sample", "crowded", "empty")
    for name, job in JOBS.items()
    if data == "crowded" or not job.__module__.startswith("slipwatch.steps")
]

SLICED_JOBS = [
    "access_rows_per_event",
    "access_sessions",
    "classify_boundaries",
    "correction_delays",
    "detect_retract_reorder",
    "last_chart_before_order",
    "matched_control_orders",
    "merge_nested_intervals",
    "metric_transitions",
    "month_boundary_differences",
    "order_successors",
    "previous_order",
    "retraction_outcomes",
    "unusual_access_sequences",
]

COSTLY_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


class Result(NamedTuple):
    folder: str
    types: list[tuple]
    rows: list[tuple]
    plan: str


@pytest.fixture(scope="module")
def results(request, spark, slicing_spark, sample, crowded, empty):
    """Yield a future per selected case. Cases run concurrently, as one small job underuses Spark."""
    inputs = {
        "sample": (spark, sample),
        "crowded": (spark, crowded),
        "empty": (spark, empty),
        "sliced": (slicing_spark, crowded),
    }

    def run_job(data: str, name: str) -> Result:
        session, folder = inputs[data]
        df = JOBS[name](session, folder)
        plan = df._jdf.queryExecution().executedPlan().toString()
        return Result(folder, df.dtypes, collect_sorted_rows(df), plan)

    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_job, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("data", "name"), CASES + [("sliced", name) for name in SLICED_JOBS]
)
def test_job_matches_sql_definition(results, data, name):
    result = results[data, name].result()
    assert_equals_sql(
        result.types, result.rows, result.folder, build_definition_sql(name)
    )
    assert result.rows or data == "empty"
    assert not [operator for operator in COSTLY_OPERATORS if operator in result.plan]
