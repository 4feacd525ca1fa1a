"""Test access log extraction, both standalone and as the final stage of the full pipeline."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from slipwatch import Outputs, Sources
from slipwatch.operators.access import KEY_CONFLICT
from slipwatch.operators.worklist import DONE, FAILED, PENDING
from slipwatch.plans.events import load_event_table
from slipwatch.plans.pulls import (
    add_numbered_load,
    extract_access_logs,
    pull_interval_worklist,
)
from slipwatch.plans.surveillance import run_surveillance
from slipwatch.reports.volumes import daily_pull_volume
from slipwatch.sources.layouts import ACCESS_KEY
from tests.hospital import Hospital, at
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_rows,
    select,
    stop_after_commits,
)

DONE_INTERVAL_ROWS_SQL = """
SELECT * FROM extract_access_logs a SEMI JOIN interval_outcomes i
ON status = 1 AND i.user_id = a.user_id AND access_time BETWEEN start_ts AND stop_ts
"""


@pytest.fixture(scope="module")
def overlapping(tmp_path_factory):
    """Two intervals overlapping 22:10-22:50 on 1 June, with rows on and just outside the bounds."""
    hospital = Hospital.with_ward()
    hospital.slip(10, "2021-06-01 10:45")
    hospital.slip(20, "2021-07-01 22:05")
    for time in (
        "05-02 10:49:59",
        "05-02 10:50",
        "06-01 22:30",
        "07-02 10:10",
        "07-02 10:10:01",
    ):
        hospital.access(f"2021-{time}")
        hospital.access(f"2021-{time}", workstation_id="ANOTHER")
        hospital.access(f"2021-{time}", user="U2")
    return hospital.write(tmp_path_factory.mktemp("overlapping"))


def test_extract_uses_inclusive_bounds_and_deduplicates_overlaps(spark, overlapping):
    assert collect_sorted_rows(
        extract_access_logs(spark, overlapping), "access_time"
    ) == [
        (at("2021-05-02 10:50"),),
        (at("2021-06-01 22:30"),),
        (at("2021-07-02 10:10"),),
    ]
    overlap_day_df = daily_pull_volume(spark, overlapping).filter("open_intervals = 2")
    assert collect_sorted_rows(overlap_day_df, "log_rows", "pulled_rows") == [(3, 2)]


def test_worklist_counts_shared_row_in_both_intervals(spark, overlapping, target):
    worklist_df = pull_interval_worklist(spark, overlapping, target=target, wave_size=1)
    assert collect_sorted_rows(worklist_df, "status", "rows_loaded") == [
        (DONE, 2),
        (DONE, 2),
    ]
    assert Outputs(spark, target).access.read().count() == 3


def test_extract_files_are_sorted_by_key_and_rejected_rows_have_a_reason(
    spark, crowded, target
):
    for uri in extract_access_logs(spark, crowded, target=target).inputFiles():
        keys = pq.read_table(uri, columns=list(ACCESS_KEY))
        assert keys.equals(
            keys.sort_by([(column, "ascending") for column in ACCESS_KEY])
        )
    rejected_df = Outputs(spark, target).rejected_access.read()
    expected = select(
        crowded, "SELECT * EXCLUDE (is_bad) FROM screened_rows WHERE is_bad"
    )
    assert_same_rows(collect_sorted_rows(rejected_df.drop("reason")), expected)
    reasons = {reason for (reason,) in collect_sorted_rows(rejected_df, "reason")}
    assert {KEY_CONFLICT, "process_id_too_long"} <= reasons


@pytest.mark.parametrize(
    "stops", [False, True], ids=["in one go", "stopped and resumed"]
)
def test_worklist_loads_each_interval_atomically(spark, crowded, target, stops):
    outputs = Outputs(spark, target)
    load_event_table(spark, crowded, target=target)
    if stops:
        with pytest.raises(Stopped), stop_after_commits(6):
            pull_interval_worklist(spark, crowded, target=target, wave_size=12)
        statuses = [
            status
            for _, status in collect_sorted_rows(
                outputs.worklist.read(), "seq", "status"
            )
        ]
        assert len(statuses) - statuses.count(PENDING) == 12

    worklist_df = pull_interval_worklist(spark, crowded, target=target, resume=True)
    assert_same_rows(
        collect_sorted_rows(worklist_df.drop("error_number", "error_message")),
        select(crowded, "SELECT * FROM interval_outcomes"),
    )
    errors_df = worklist_df.selectExpr(
        "status", "isnotnull(error_number)", "isnotnull(error_message)"
    )
    assert set(collect_sorted_rows(errors_df)) == {
        (DONE, False, False),
        (FAILED, True, True),
    }
    assert_same_rows(
        collect_sorted_rows(outputs.access.read()),
        select(crowded, DONE_INTERVAL_ROWS_SQL),
    )


def test_incremental_load_adds_new_rows_and_removes_invalidated_rows(
    spark, tmp_path, target
):
    hospital = Hospital.with_ward()
    outputs = Outputs(spark, target)
    hospital.slip(10, "10:00")
    hospital.access("08:00", access_instant=Decimal(8))
    hospital.access("09:00", access_instant=Decimal(9))
    initial_sources = Sources(spark, hospital.write(tmp_path / "first"))
    events_df = load_event_table(spark, initial_sources, target=target)
    assert add_numbered_load(initial_sources, events_df, outputs, 1).count() == 2

    hospital.access("09:00", access_instant=Decimal(9), metric_id=None)
    hospital.access("11:00", access_instant=Decimal(11))
    updated_sources = Sources(spark, hospital.write(tmp_path / "second"))
    for load_no in (2, 3):
        extract_df = add_numbered_load(updated_sources, events_df, outputs, load_no)
        assert collect_sorted_rows(extract_df, "access_time", "load_no") == [
            (at("08:00"), 1),
            (at("11:00"), 2),
        ]


def test_repeatedly_interrupted_run_produces_same_outputs(spark, crowded, target):
    for max_commits in (5, 1, 1, 1, 1, 1, 2, 3):
        with pytest.raises(Stopped), stop_after_commits(max_commits):
            run_surveillance(spark, crowded, target=target)
    summary = collect_sorted_rows(run_surveillance(spark, crowded, target=target))
    assert_same_rows(summary, select(crowded, "SELECT * FROM run_surveillance"))
    assert all(row_count > 0 for _, row_count, _ in summary)

    with stop_after_commits(0):
        assert (
            collect_sorted_rows(run_surveillance(spark, crowded, target=target))
            == summary
        )
