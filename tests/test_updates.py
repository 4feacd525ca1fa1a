"""Tests for incrementally updating a stored study and publishing its results."""

from datetime import date
from pathlib import Path

import duckdb
import pytest

from slipwatch import Outputs, Study
from slipwatch.operators.worklist import DONE, FAILED
from slipwatch.plans import updates
from slipwatch.plans.publication import PUBLISHED_TABLES, publish_results
from slipwatch.plans.surveillance import run_surveillance
from slipwatch.plans.updates import update_surveillance
from slipwatch.sources.scratch import stage_result
from tests.hospital import Hospital, at
from tests.support import Stopped, collect_sorted_rows, stop_after_commits

JULY = date(2021, 7, 1)


@pytest.fixture(scope="module")
def revised(tmp_path_factory):
    """In July, a second cancellation invalidates one event and a late-arriving row adds another."""
    hospital = Hospital.with_ward()
    for order_id, user_id in ((10, "U1"), (20, "U2"), (30, "U3")):
        hospital.slip(order_id, "10:00", user_id=user_id)
        hospital.access("09:00", user_id, process_id=user_id)
    hospital.access("09:30", "U1")
    hospital.access("09:30", "U3")
    hospital.edit(20, 2, "2021-07-01 00:00")
    hospital.add_receipts({("med_orders", 31): at("2021-07-09 12:00")})
    return hospital.write(tmp_path_factory.mktemp("revised"))


def published(target, query):
    with duckdb.connect() as connection:
        for name in PUBLISHED_TABLES:
            connection.read_parquet(
                f"{target}/published/{name}/**/*.parquet"
            ).create_view(name)
        return sorted(connection.sql(query).fetchall())


def test_late_rows_propagate_to_outputs_and_publication_after_restarts(
    spark, revised, target
):
    outputs = Outputs(spark, target)
    update_surveillance(spark, revised, target=target, as_of=JULY)
    publish_results(spark, revised, target)
    masked_user_ids = dict(
        published(target, "SELECT order_id, masked_user_id FROM masked_events")
    )
    assert list(masked_user_ids) == [10, 20]

    with pytest.raises(Stopped), stop_after_commits(6):
        update_surveillance(spark, revised, target=target)
    with pytest.raises(RuntimeError, match="not finished .* the latest run"):
        publish_results(spark, revised, target)
    with pytest.raises(RuntimeError, match="first start update_surveillance"):
        run_surveillance(spark, revised, target=target)
    assert collect_sorted_rows(update_surveillance(spark, revised, target=target)) == [
        ("access", 2, 1, 2),
        ("events", 2, 1, 1),
        ("intervals", 2, 1, 1),
        ("matches", 2, 1, 1),
        ("rejected_access", 2, 2, 0),
        ("rejected_events", 0, 0, 0),
        ("review", 2, 1, 1),
    ]
    worklist_rows = collect_sorted_rows(
        outputs.worklist.read(), "user_id", "status", "rows_loaded"
    )
    assert worklist_rows == [("U1", FAILED, 1), ("U3", FAILED, 1)]
    with stop_after_commits(0):
        run_surveillance(spark, revised, target=target)

    with pytest.raises(Stopped), stop_after_commits(6):
        publish_results(spark, revised, target)
    assert published(target, "SELECT order_id FROM events") == [(10,), (20,)]
    assert [
        row[2:] for row in collect_sorted_rows(publish_results(spark, revised, target))
    ] == [(2, 2)] * 5
    join_clause = "masked_events JOIN masked_access USING (masked_user_id)"
    joined_rows = published(target, f"SELECT order_id, process_id FROM {join_clause}")
    assert joined_rows == [(10, "U1"), (30, "U3")]
    assert (masked_user_ids[10],) in published(
        target, "SELECT masked_user_id FROM masked_access"
    )
    assert {path.name for path in Path(target, "published").glob("[!_]*")} == set(
        PUBLISHED_TABLES
    )


def test_target_rejects_config_mismatch_and_publish_does_not_overwrite_unrelated_dirs(
    spark, revised, tmp_path, target
):
    with pytest.raises(
        RuntimeError, match="the event load, the interval merge, the access pull"
    ):
        publish_results(spark, revised, target)
    update_surveillance(spark, revised, target=target, as_of=JULY)
    worklist_rows = collect_sorted_rows(
        Outputs(spark, target).worklist.read(), "status", "rows_loaded"
    )
    assert worklist_rows == [(DONE, 1), (DONE, 2)]
    rerun_report_df = update_surveillance(spark, revised, target=target, as_of=JULY)
    assert (
        collect_sorted_rows(rerun_report_df, "added_rows", "removed_rows")
        == [(0, 0)] * 7
    )

    for job in (run_surveillance, update_surveillance):
        with pytest.raises(ValueError, match="made with retract_limit 10"):
            job(spark, revised, Study(retract_limit=2), target)
    (tmp_path / "shared" / "events").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not an earlier publication"):
        publish_results(spark, revised, target, str(tmp_path / "shared"))


def test_update_does_not_stage_unchanged_access_rows(
    spark, tmp_path, target, monkeypatch
):
    def spy_stage_result(rows, purpose):
        staged_df = stage_result(rows, purpose)
        if "access_time" in staged_df.columns:
            staged_times.update(collect_sorted_rows(staged_df, "access_time"))
        return staged_df

    hospital = Hospital.with_ward()
    staged_times = set()
    hospital.slip(10, "10:00")
    for time in ("06:00", "07:00", "08:00"):
        hospital.access(time)
    update_surveillance(spark, hospital.write(tmp_path / "first"), target=target)

    hospital.tables["access_log"][-1]["metric_id"] = None
    hospital.access("06:00")
    hospital.access("07:00", metric_id=2)
    hospital.access("09:00", access_instant=9)
    monkeypatch.setattr(updates, "stage_result", spy_stage_result)
    report_df = update_surveillance(
        spark, hospital.write(tmp_path / "second"), target=target
    )
    assert {("access", 3, 2, 2), ("rejected_access", 2, 2, 0)} <= set(
        collect_sorted_rows(report_df)
    )
    assert staged_times == {(at(time),) for time in ("07:00", "08:00", "09:00")}
    stored_rows = collect_sorted_rows(
        Outputs(spark, target).access.read(), "access_time", "metric_id"
    )
    assert stored_rows == [(at("06:00"), 1), (at("08:00"), None), (at("09:00"), 1)]
