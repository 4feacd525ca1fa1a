"""Streaming results match batch results regardless of arrival order, including after a restart."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from slipwatch import Binding, Outputs, Sources
from slipwatch.operators.arrivals import ROW_KEYS
from slipwatch.plans.intervals import pull_intervals
from slipwatch.session import build_stateful_session
from slipwatch.sources.layouts import EVENTS, SOURCES
from slipwatch.streaming import (
    access,
    alerts,
    cancellations,
    detection,
    intervals,
    replay,
)
from slipwatch.streaming.feeds import run_available_now, read_feed, with_arrival_time
from tests.hospital import Hospital, at, generate_dense_hospital, deliver
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    select,
    stop_after_commits,
)

LAYOUTS = {**SOURCES, "events": EVENTS}

EVENTS_RECEIVED_WITHIN_A_DAY_SQL = """
SELECT e.order_id FROM detect_retract_reorder e JOIN (
    SELECT order_id, source_table, line_no, min(arrival_ts) AS arrival FROM order_deliveries
    GROUP BY ALL
) d ON d.order_id IN (e.order_id, e.reorder_id)
GROUP BY ALL HAVING max(arrival) - min(arrival) <= INTERVAL 1 DAY
"""


class Feeds:
    """Landing directories that serve as file stream sources in tests."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def deliver(self, name, rows):
        deliver(rows, LAYOUTS[name], self.folder / name)

    def scatter(self, name, rows, num_files=3):
        """Write the rows across several files in random order, duplicating 10% of them."""
        rng = random.Random(name)
        rows = rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 10)
        for file_index in range(num_files):
            self.deliver(name, rows[file_index::num_files])

    def __getitem__(self, name):
        return read_feed(
            self.spark, str(self.folder / name), LAYOUTS[name], files_per_batch=1
        )


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, tmp_path / "feeds")


@pytest.fixture
def outputs(spark, target):
    return Outputs(spark, target)


@pytest.fixture
def scattered(feeds):
    tables = generate_dense_hospital(seed=1).tables
    for name in ("order_log", "order_edits", "access_log"):
        feeds.scatter(name, tables[name])
    return feeds


def run_with_restart(writer, commits):
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_after_commits(
        commits
    ):
        run_available_now(writer)
    run_available_now(writer)


def test_streamed_matches_equal_batch_result(spark, scattered, crowded, outputs):
    writer = detection.maintain_matches(
        scattered["order_log"],
        scattered["order_edits"],
        Sources(spark, crowded),
        outputs,
    )
    run_with_restart(writer, commits=5)
    assert_same_rows(
        collect_sorted_rows(detection.live_matches_table(outputs).read()),
        select(crowded, "SELECT * FROM detect_retract_reorder"),
    )


def test_streamed_cancellations_equal_batch_result(scattered, crowded, outputs):
    writer = cancellations.maintain_cancellations(scattered["order_edits"], outputs)
    run_with_restart(writer, commits=1)
    assert_same_rows(
        collect_sorted_rows(cancellations.cancellations_table(outputs).read()),
        select(crowded, "SELECT * FROM stream_latest_cancellation"),
    )


def test_streamed_quick_retractions_equal_batch_result(scattered, crowded, outputs):
    writer = cancellations.report_quick_retractions(
        scattered["order_log"], scattered["order_edits"], outputs
    )
    run_with_restart(writer, commits=5)
    assert_same_rows(
        collect_sorted_rows(cancellations.quick_retractions_table(outputs).read()),
        select(crowded, "SELECT * FROM stream_quick_retractions"),
    )


def test_streamed_access_extract_equals_batch_result(
    spark, scattered, crowded, outputs
):
    intervals_df = pull_intervals(spark, crowded)
    run_with_restart(
        access.maintain_extract(scattered["access_log"], intervals_df, outputs),
        commits=3,
    )
    assert_same_rows(
        collect_sorted_rows(outputs.access.read()),
        select(crowded, "SELECT * FROM extract_access_logs"),
    )
    assert_same_rows(
        collect_sorted_rows(outputs.rejected_access.read()),
        select(crowded, "SELECT * FROM rejected_access_rows"),
    )


def test_streamed_hourly_access_equals_batch_result(scattered, crowded, outputs):
    run_with_restart(
        access.maintain_hourly_access(scattered["access_log"], outputs), commits=3
    )
    assert_same_rows(
        collect_sorted_rows(access.hourly_access_table(outputs).read().drop("hour_no")),
        select(crowded, "SELECT * FROM stream_hourly_access"),
    )


def test_multi_file_source_is_streamed_in_place(spark, crowded, tmp_path, target):
    """The files have an extra partition column and modification times that are months apart."""
    edits = generate_dense_hospital(seed=1).tables["order_edits"]
    source_dir = tmp_path / "order_edits.parquet"
    for site in range(5):
        deliver(edits[site::5], SOURCES["order_edits"], source_dir / f"site={site}")
    for age_months, file in enumerate(source_dir.glob("*/*.parquet")):
        os.utime(file, (0, file.stat().st_mtime - age_months * 30 * 86_400))

    assert (
        Sources(spark, str(tmp_path))["order_edits"].columns
        == SOURCES["order_edits"].names
    )
    assert_same_rows(
        collect_sorted_rows(
            cancellations.stream_latest_cancellation(
                spark, str(tmp_path), target=target
            )
        ),
        select(crowded, "SELECT * FROM stream_latest_cancellation"),
    )
    assert not Path(target, "feeds").exists()
    assert (
        len(list(Path(target, "checkpoints/cancellations/commits").glob("[0-9]"))) == 3
    )


def test_stateful_session_uses_one_partition_per_core_and_preserves_other_config(spark):
    batch_session = spark.newSession()
    batch_session.conf.set("spark.sql.shuffle.partitions", "5000")
    batch_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    stateful_conf = build_stateful_session(batch_session).conf
    num_cores = spark.sparkContext.defaultParallelism
    assert stateful_conf.get("spark.sql.shuffle.partitions") == str(num_cores)
    assert stateful_conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"
    assert batch_session.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_late_window_merges_intervals_and_duplicates_count_once(feeds, outputs):
    def make_event(order_id, user_id, start, stop):
        window = {"window_start": at(start), "window_stop": at(stop)}
        return {"order_id": order_id, "user_id": user_id, **window}

    early_events = [
        make_event(1, "U1", "08:00", "11:00"),
        make_event(2, "U1", "12:00", "15:00"),
    ]
    feeds.deliver("events", [*early_events, make_event(3, "U1", "20:00", "23:00")])
    feeds.deliver("events", [make_event(4, "U2", "08:00", "11:00")])
    writer = intervals.maintain_intervals(feeds["events"], outputs)
    run_available_now(writer)
    assert intervals.live_intervals_table(outputs).read().count() == 4

    feeds.deliver("events", [*early_events, make_event(5, "U1", "10:00", "13:00")])
    run_with_restart(writer, commits=0)
    assert collect_sorted_rows(
        intervals.live_intervals_table(outputs).read().drop("user_no")
    ) == [
        ("U1", 1, at("08:00"), at("15:00"), 3),
        ("U1", 2, at("20:00"), at("23:00"), 1),
        ("U2", 1, at("08:00"), at("11:00"), 1),
    ]


def test_running_stream_emits_permanent_alerts_immediately_and_evicts_old_state(
    spark, feeds, outputs, tmp_path
):
    hospital = Hospital.with_ward()
    hospital.write(tmp_path)
    hospital.slip(1, "10:00")
    hospital.order(3, "C", "10:06")
    hospital.edit(1, 2, "10:40")
    for order_id in range(10, 60):
        hospital.order(order_id, "D", "10:30", "10:31", med=order_id, user_id="U2")
    hospital.order(99, "E", "10:50", "11:30")

    def land_file(name, row_slice, arrival_time="2021-06-01 12:00"):
        existing_files = set(feeds.folder.glob("*/*"))
        feeds.deliver(name, hospital.tables[name][row_slice])
        (file,) = set(feeds.folder.glob("*/*")) - existing_files
        os.utime(file, (0, at(arrival_time).timestamp()))
        file.rename(tmp_path / "live" / name / file.name)

    def await_alerts_and_state_size():
        query.processAllAvailable()
        state_size = sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )
        return (
            collect_sorted_rows(
                alerts.alerts_table(outputs).read(), "order_id", "reorder_id"
            ),
            state_size,
        )

    for name in [*ROW_KEYS, "valid_patients"]:
        (tmp_path / "live" / name).mkdir(parents=True)
    sources = Sources(
        spark, str(tmp_path), {"valid_patients": Binding("live/valid_patients")}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    live_feeds = Feeds(session, tmp_path / "live")
    facts = alerts.build_alert_facts(
        {name: with_arrival_time(live_feeds[name]) for name in ROW_KEYS}
    )
    query = alerts.raise_alerts(facts, sources, outputs).start()
    try:
        land_file("valid_patients", slice(None))
        for name in ("order_log", "med_orders", "order_edits"):
            land_file(name, slice(1))
        land_file("order_log", slice(1, 2))
        assert await_alerts_and_state_size()[0] == []
        land_file("med_orders", slice(1, 2))
        assert await_alerts_and_state_size()[0] == [(1, 2)]

        for name in ("order_log", "med_orders", "order_edits"):
            land_file(name, slice(-1))
        alert_rows, state_size_before = await_alerts_and_state_size()
        assert alert_rows == [(1, 2)] and state_size_before > 200
        for name in ("order_log", "med_orders", "order_edits"):
            land_file(name, slice(-1, None), "2021-06-20 12:00")
        alert_rows, state_size_after = await_alerts_and_state_size()
        assert alert_rows == [(1, 2)] and state_size_after < 10
    finally:
        query.stop()
    late_rows = collect_sorted_rows(
        alerts.late_rows_table(outputs).read(), "source_table", "order_id"
    )
    assert late_rows == [("order_edits", 99), ("order_log", 99)]


def test_alerts_in_arrival_order_meet_timely_recall_and_precision_thresholds(
    spark, sample
):
    alerted_ids = collect_sorted_rows(
        alerts.stream_early_alerts(spark, sample), "order_id"
    )
    event_ids = set(select(sample, "SELECT order_id FROM detect_retract_reorder"))
    timely_ids = set(select(sample, EVENTS_RECEIVED_WITHIN_A_DAY_SQL))
    assert len(alerted_ids) == len(set(alerted_ids)) and len(timely_ids) > 0.8 * len(
        event_ids
    )
    assert len(timely_ids.intersection(alerted_ids)) >= 0.99 * len(timely_ids)
    assert len(event_ids.intersection(alerted_ids)) >= 0.7 * len(alerted_ids)


def test_stateful_replay_splits_long_history_into_small_ordered_batches(
    spark, target, monkeypatch
):
    monkeypatch.setattr(replay, "_MOST_STATEFUL_ROWS", 100)
    rows_per_batch = 100 * spark.sparkContext.defaultParallelism
    batches = []
    history_df = spark.range(6 * rows_per_batch).selectExpr(
        "format_string('%09d', id) AS patient_id"
    )
    replayer = replay.Replay(
        spark, "", target, replay.DEFAULT_NUM_BATCHES, stateful=True
    )
    stream_df = replayer.copy(
        history_df, SOURCES["valid_patients"], "patients", "patient_id"
    )
    writer = stream_df.writeStream.option("checkpointLocation", f"{target}/checkpoint")
    run_available_now(
        writer.foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
        )
    )
    assert max(map(len, batches)) < 1.5 * rows_per_batch
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        history_df
    )
