"""Jobs started on an empty target recover fully from an interruption before any given commit."""

from contextlib import ExitStack
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from slipwatch import Outputs
from slipwatch.plans import events
from slipwatch.plans.exports import masked_access_export
from slipwatch.plans.intervals import merge_intervals
from slipwatch.plans.pulls import extract_access_logs, pull_interval_worklist
from slipwatch.session import run_concurrently
from slipwatch.sources.scratch import stage_result
from slipwatch.streaming.intervals import stream_merge_intervals
from tests.hospital import Hospital
from tests.support import Stopped, collect_sorted_rows, stop_after_commits

JOBS = [
    merge_intervals,
    extract_access_logs,
    pull_interval_worklist,
    masked_access_export,
    stream_merge_intervals,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write sources and run the event search once for all attempts, since it commits nothing."""
    hospital = Hospital.with_ward()
    hospital.slip(10, "10:00")
    hospital.slip(20, "11:00", session_key="S" * 255)
    hospital.access("09:00")
    source_dir = hospital.write(tmp_path_factory.mktemp("restarts"))
    events_df = stage_result(events.build_event_table(spark, source_dir), "events")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(events, "build_event_table", lambda *_: events_df)
        yield source_dir


@pytest.mark.parametrize("job", JOBS)
def test_rerun_after_interruption_at_each_commit_matches_clean_run(
    spark, folder, tmp_path, job
):
    def run_and_collect(target):
        result_df = job(spark, folder, target=str(target)).drop("masked_user_id")
        tables = (
            table for table in Outputs(spark, target).results.values() if table.exists()
        )
        return collect_sorted_rows(result_df), [
            collect_sorted_rows(table.read()) for table in tables
        ]

    def run_until_interrupted(target):
        with pytest.raises((Stopped, StreamingQueryException)):
            job(spark, folder, target=str(target))

    baseline = run_and_collect(tmp_path / "clean")
    num_commits = len(list(tmp_path.glob("clean/**/manifests/*.json")))
    assert len(baseline[0]) == 1 and num_commits >= 3

    targets = [
        tmp_path / f"after-{max_commits}-commits" for max_commits in range(num_commits)
    ]
    with ExitStack() as stack:
        for max_commits, target in enumerate(targets):
            stack.enter_context(stop_after_commits(max_commits, under=target.name))
        run_concurrently(
            spark, *(partial(run_until_interrupted, target) for target in targets)
        )
    assert (
        run_concurrently(spark, *(partial(run_and_collect, path) for path in targets))
        == [baseline] * num_commits
    )
