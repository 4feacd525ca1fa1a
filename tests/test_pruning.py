"""Data skipping limits the history scanned for short date ranges and small batches."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit

from slipwatch import Binding, Outputs, Sources
from slipwatch.operators.access import extract_from_log, extract_access_rows
from slipwatch.plans.ingest import ingest_sources, read_staged_sources
from slipwatch.sources.layouts import SOURCES
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.pruning import build_range_filter, within
from slipwatch.sources.table import StoredTable
from slipwatch.streaming import access, detection, intervals
from slipwatch.streaming.feeds import run_available_now
from tests.support import collect_sorted_rows, count_scanned_rows

NUM_ROWS = 60_000

SPARSE_SPANS = [
    ("U1", datetime(2021, 3, 1, 12), datetime(2021, 3, 31, 12)),
    ("U2", datetime(2022, 9, 9, 0), datetime(2022, 9, 9, 23)),
]


@pytest.fixture(scope="module")
def session(spark):
    """Create a session that writes small Parquet pages, so page skipping works on small tables."""
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "100")
    return session


@pytest.fixture(scope="module")
def history(session):
    """Generate one row every 15 minutes for 625 days, with the columns of all streamed tables."""
    ts_expr = "TIMESTAMP_NTZ '2021-01-01' + id * INTERVAL 15 MINUTES"
    base_df = session.range(NUM_ROWS).selectExpr(
        "id AS order_id",
        "'U' || id % 500 AS user_id",
        "'A' AS patient_id",
        "'P1' AS process_id",
        "'Standard' AS order_mode",
        "'AN ITEM' AS order_desc",
        "1 AS line_no",
        "4 AS action_code",
        "CAST(hash(id) AS decimal(16,6)) AS access_instant",
        f"{ts_expr} + INTERVAL 2 HOURS AS window_stop",
        *(
            f"{ts_expr} AS {name}"
            for name in ("access_time", "order_ts", "edit_ts", "window_start")
        ),
    )
    fields = {f for name in ("access_log", "order_log") for f in SOURCES[name].fields}
    null_cols = {
        f.name: lit(None).cast(f.type) for f in fields if f.name not in base_df.columns
    }
    return base_df.withColumns(null_cols)


def assert_pull_prunes_dates(sources, log_df):
    ddl = "user_id string, start_ts timestamp_ntz, stop_ts timestamp_ntz"
    spans_df = create_local_df(sources.spark, ddl, SPARSE_SPANS)
    extract_df = extract_from_log(sources, spans_df)
    assert 32 * 96 <= count_scanned_rows(extract_df) <= 37 * 96
    assert (
        collect_sorted_rows(extract_df)
        == collect_sorted_rows(extract_access_rows(log_df, spans_df))
        != []
    )


def test_pull_from_staged_sources_prunes_by_date(session, history, empty, target):
    log_df = history.select(*SOURCES["access_log"].names)
    raw_sources = Sources(session, empty, frames={"access_log": log_df.repartition(4)})
    ingest_sources(session, raw_sources, target)
    assert_pull_prunes_dates(read_staged_sources(session, target), log_df)


def test_pull_from_site_log_prunes_by_bound_date_column(session, history, tmp_path):
    history.selectExpr("*", "date(access_time) AS day").write.parquet(
        str(tmp_path / "log")
    )
    bindings = {"access_log": Binding(file="log", date="day")}
    assert_pull_prunes_dates(Sources(session, str(tmp_path), bindings), history)


@pytest.mark.parametrize("stream", ["hours", "intervals", "matches"])
def test_small_batch_with_late_arriving_row_prunes_state_scan(
    session, history, empty, tmp_path, monkeypatch, stream
):
    landing_dir = str(tmp_path / "feed")
    outputs = Outputs(session, tmp_path / "target")
    history.write.parquet(landing_dir)
    feed_df = session.readStream.schema(history.schema).parquet(landing_dir)
    log_df, orders_df, edits_df = (
        feed_df.select(*SOURCES[name].names)
        for name in ("access_log", "order_log", "order_edits")
    )
    patients_df = create_local_df(session, "patient_id string", ["A"])
    sources = Sources(session, empty, frames={"valid_patients": patients_df})
    writer = {
        "hours": access.maintain_hourly_access(log_df, outputs),
        "intervals": intervals.maintain_intervals(feed_df, outputs),
        "matches": detection.maintain_matches(orders_df, edits_df, sources, outputs),
    }[stream]
    run_available_now(writer)

    scanned_counts = []
    original_read_near = StoredTable.read_near

    def read_near_spy(table, df):
        scanned_counts.append(count_scanned_rows(original_read_near(table, df)))
        return original_read_near(table, df)

    monkeypatch.setattr(StoredTable, "read_near", read_near_spy)
    history.filter(col("order_id").isin(7, NUM_ROWS - 1)).write.parquet(
        landing_dir, mode="append"
    )
    assert not run_available_now(writer).lastProgress.stateOperators
    assert 0 < min(scanned_counts) and max(scanned_counts) < NUM_ROWS / 50


def test_range_filters_skip_largest_gaps_without_false_negatives(spark):
    values_df = spark.range(100).selectExpr("id * id AS id")
    matched_ids = {
        row[0]
        for row in collect_sorted_rows(
            spark.range(-5, 11_000).filter(build_range_filter(values_df, "id"))
        )
    }
    assert {n * n for n in range(100)} <= matched_ids and len(matched_ids) < 5000
    assert spark.range(5).filter(build_range_filter(values_df.limit(0), "id")).isEmpty()

    date_ranges = [
        (date(2021, 1, 3), date(2021, 1, 4)),
        (date(2021, 1, 1), date(2021, 1, 9)),
    ]
    date_col = date_add(lit(date(2020, 12, 31)), col("id").cast("int"))
    assert (
        spark.range(20).filter(within(date_col, date_ranges, timedelta(2))).count() == 9
    )
