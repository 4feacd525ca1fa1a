import json
from operator import attrgetter

import pyarrow.parquet as pq
import pytest

from slipwatch import Outputs
from slipwatch.cli import build_parser, main
from slipwatch.jobs import all_jobs
from slipwatch.sources.layouts import EVENTS, INTERVALS, SOURCES
from slipwatch.sources.literals import create_local_df
from slipwatch.streaming import access, alerts, cancellations, detection, intervals
from tests.hospital import Hospital, at, deliver
from tests.support import collect_sorted_rows


@pytest.fixture
def hospital():
    hospital = Hospital.with_ward()
    hospital.slip(10, "2021-06-01 10:00")
    hospital.slip(20, "2021-06-20 10:00")
    hospital.access("2021-06-10 10:00")
    return hospital


def test_help_lists_all_jobs_with_descriptions():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())
    assert "Reduce the edit history" in help_text


def test_runs_for_consecutive_periods_accumulate_in_target(
    spark, hospital, tmp_path, target, capsys
):
    base_args = [
        "run_surveillance",
        "--source",
        hospital.write(tmp_path),
        "--target",
        target,
    ]
    outputs = Outputs(spark, target)
    main([*base_args, "--start", "2021-06-01", "--end", "2021-06-15"])
    assert "rejected_access" in capsys.readouterr().out
    assert (outputs.events.read().count(), outputs.access.read().count()) == (1, 0)

    main([*base_args, "--start", "2021-06-15", "--end", "2021-07-01"])
    assert (outputs.events.read().count(), outputs.access.read().count()) == (2, 1)
    assert outputs.intervals.read().count() == 1


def test_site_config_maps_columns_and_overrides_study_settings(
    spark, hospital, tmp_path
):
    folder = hospital.write(tmp_path)
    site_path = tmp_path / "site.json"
    output_path = tmp_path / "result"
    patients = pq.read_table(tmp_path / "valid_patients.parquet")
    pq.write_table(patients.rename_columns(["CHART"]), tmp_path / "charts.parquet")
    tables = {
        "valid_patients": {"file": "charts.parquet", "columns": {"patient_id": "CHART"}}
    }
    site_path.write_text(
        json.dumps({"tables": tables, "study": {"look_back": {"days": 1}}})
    )
    main(
        [
            "log_window",
            "--source",
            folder,
            "--site",
            str(site_path),
            "--output",
            str(output_path),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_path)), "window_start"
    ) == [
        (at("2021-05-31 10:05"),),
        (at("2021-06-19 10:05"),),
    ]


def test_passes_options_to_job_on_staged_sources(spark, hospital, tmp_path, target):
    main(["ingest_sources", "--source", hospital.write(tmp_path), "--target", target])
    output_path = str(tmp_path / "result")
    staged_args = ["--source", target, "--staged", "--output", output_path]
    main(["limit_sensitivity", *staged_args, "--limits", "2", "3"])
    assert collect_sorted_rows(spark.read.parquet(output_path).drop("user_count")) == [
        (2, 2, 0),
        (2, 3, 0),
        (3, 2, 2),
        (3, 3, 2),
    ]


def test_late_edit_and_numbered_load_commands(spark, hospital, tmp_path, target):
    path_args = ["--source", hospital.write(tmp_path), "--target", target]
    main(["detect_retract_reorder", *path_args])
    hospital.edit(10, 2, "2021-06-02 10:00")
    deliver(
        hospital.tables["order_edits"][-1:], SOURCES["order_edits"], tmp_path / "late"
    )
    main(["merge_late_edits", *path_args, "--edits", str(tmp_path / "late")])
    assert collect_sorted_rows(Outputs(spark, target).matches.read(), "order_id") == [
        (20,)
    ]

    main(
        [
            "top_up_numbered_extract",
            *path_args,
            "--load-no",
            "4",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "load_no"
    ) == [(4,)]


@pytest.mark.parametrize(
    "job", ["search_previous_month", "append_overlapping_runs", "unpulled_ranges"]
)
def test_required_dates_do_not_default_to_standard_period(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "--source", "anywhere"])
    assert "required" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    [
        ("matches", detection.live_matches_table, 2),
        ("alerts", alerts.alerts_table, 2),
        ("cancellations", cancellations.cancellations_table, 2),
        ("retractions", cancellations.quick_retractions_table, 2),
        ("intervals", intervals.live_intervals_table, 1),
        ("extract", attrgetter("access"), 1),
        ("hours", access.hourly_access_table, 1),
    ],
)
def test_follow_processes_all_available_input(
    spark, hospital, tmp_path, target, stream, table, rows
):
    feeds_dir = tmp_path / "feeds"
    outputs = Outputs(spark, target)
    for name in ("order_log", "order_edits", "med_orders", "proc_orders", "access_log"):
        deliver(hospital.tables[name], SOURCES[name], feeds_dir / name)
    june_window = {
        "window_start": at("2021-06-01 00:00"),
        "window_stop": at("2021-07-01 12:00"),
    }
    deliver(
        [{"order_id": 1, "user_id": "U1", **june_window}], EVENTS, feeds_dir / "events"
    )
    outputs.intervals.append(
        create_local_df(spark, INTERVALS.ddl, [(1, "U1", 1, *june_window.values())])
    )

    path_args = [
        "--source",
        hospital.write(tmp_path),
        "--feeds",
        str(feeds_dir),
        "--target",
        target,
    ]
    main(["follow", stream, *path_args])
    assert table(outputs).read().count() == rows
