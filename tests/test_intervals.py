import pytest

from slipwatch import Outputs
from slipwatch.operators.hot_keys import HotKeys
from slipwatch.operators.intervals import (
    merge_by_hour,
    merge_spans,
    assign_interval_ids,
)
from slipwatch.operators.worklist import DONE, FAILED, PENDING
from slipwatch.plans.events import load_event_table
from slipwatch.plans.intervals import merge_intervals, rebuild_worklist, unpulled_ranges
from slipwatch.plans.pulls import pull_interval_worklist
from slipwatch.sources.literals import create_local_df
from tests.hospital import Hospital, at
from tests.support import collect_sorted_rows

# (input spans, merged by clock hour, merged by exact timestamp). None means nothing merges.
CASES = {
    "single": ("08:00-12:00", None, None),
    "overlap": ("08:00-12:00 10:00-14:00", "08:00-14:00", "08:00-14:00"),
    "chain": ("08:00-12:00 11:00-15:00 14:00-18:00", "08:00-18:00", "08:00-18:00"),
    "apart": ("08:00-12:00 14:00-18:00", None, None),
    "touching": ("08:00-12:00 12:00-16:00", None, None),
    "overlap inside an hour": ("06:50-10:50 10:10-14:10", None, "06:50-14:10"),
    "overlap across an hour": ("07:01-11:01 10:59-14:59", "07:01-14:59", "07:01-14:59"),
    "repeated": ("08:00-12:00 08:00-12:00", "08:00-12:00", "08:00-12:00"),
    "nested": ("00:00-10:00 01:00-02:00 03:00-04:00", "00:00-10:00", "00:00-10:00"),
}


def bounds(spans: str) -> list[tuple]:
    return [tuple(map(at, span.split("-"))) for span in spans.split()]


def make_spans_df(spark, spans_by_user: dict[str, str]):
    rows = [
        (user, *span, 1)
        for user, spans in spans_by_user.items()
        for span in bounds(spans)
    ]
    ddl = "user_id string, start_ts timestamp_ntz, stop_ts timestamp_ntz, span_count bigint"
    return create_local_df(spark, ddl, rows)


@pytest.mark.parametrize(
    ("merge", "column"),
    [
        (lambda spans_df: merge_by_hour(spans_df, "user_id"), 1),
        (lambda spans_df: merge_spans(spans_df, HotKeys(("user_id",))), 2),
    ],
    ids=["by hour", "by instant"],
)
def test_interval_merge_is_correct_and_idempotent(spark, merge, column):
    merged_df = merge(
        make_spans_df(spark, {case: specs[0] for case, specs in CASES.items()})
    )
    expected = [
        (case, seq, *interval)
        for case, specs in sorted(CASES.items())
        for seq, interval in enumerate(bounds(specs[column] or specs[0]), start=1)
    ]
    assert collect_sorted_rows(merged_df.drop("span_count")) == expected
    assert collect_sorted_rows(merge(merged_df)) == collect_sorted_rows(merged_df)


def test_interval_ids_follow_user_code_point_order(spark):
    two_spans = "08:00-09:00 10:00-11:00"
    spans_df = make_spans_df(
        spark, dict.fromkeys(["u1", "Ü", "U2", "U10", "￮", "𝒰"], two_spans)
    )
    numbered_df = assign_interval_ids(merge_by_hour(spans_df, "user_id"))
    expected_order = [
        (user, seq) for user in ["U10", "U2", "u1", "Ü", "￮", "𝒰"] for seq in (1, 2)
    ]
    assert collect_sorted_rows(numbered_df, "interval_id", "user_id", "seq") == [
        (interval_id, *interval)
        for interval_id, interval in enumerate(expected_order, start=1)
    ]


def test_merge_intervals_ignores_duplicate_events_and_rejects_overwrite(
    spark, tmp_path, target
):
    hospital = Hospital.with_ward()
    hospital.slip(1, "2021-04-01 10:00")
    folder = hospital.write(tmp_path)
    load_event_table(spark, folder, target=target)
    assert load_event_table(spark, folder, target=target).count() == 2

    expected = [(1, "U1", 1, at("2021-03-02 10:05"), at("2021-04-01 22:05"))]
    assert (
        collect_sorted_rows(merge_intervals(spark, folder, target=target)) == expected
    )
    with pytest.raises(FileExistsError):
        merge_intervals(spark, folder, target=target)
    assert collect_sorted_rows(Outputs(spark, target).intervals.read()) == expected


def test_rebuild_worklist_preserves_status_of_unchanged_intervals(
    spark, tmp_path, target
):
    initial_hospital = Hospital.with_ward()
    for order_id, user in ((10, "DONE"), (20, "EXTENDED"), (30, "FAILED")):
        initial_hospital.slip(order_id, "10:00", user_id=user)
    initial_hospital.access("09:00", "FAILED", patient_id="Z" * 19)
    pull_interval_worklist(
        spark, initial_hospital.write(tmp_path / "before"), target=target
    )

    later_hospital = Hospital.with_ward()
    later_hospital.slip(40, "2021-06-10 10:00", user_id="EXTENDED")
    later_hospital.slip(50, "2021-06-10 10:00", user_id="ADDED")
    folder = later_hospital.write(tmp_path / "later")
    load_event_table(spark, folder, target=target)
    rebuilt_df = rebuild_worklist(spark, folder, target=target)
    assert collect_sorted_rows(
        rebuilt_df, "interval_id", "user_id", "status", "old_interval_id"
    ) == [
        (1, "ADDED", PENDING, None),
        (2, "DONE", DONE, 1),
        (3, "EXTENDED", PENDING, None),
        (4, "FAILED", FAILED, 3),
    ]


def test_unpulled_ranges_exclude_pulled_time_and_merge_when_adjacent(spark, tmp_path):
    hospital = Hospital.with_ward()
    hospital.slip(10, "2021-12-20 10:00")
    hospital.slip(20, "2022-01-05 10:00")
    hospital.slip(30, "2022-02-04 22:00")
    assert collect_sorted_rows(unpulled_ranges(spark, hospital.write(tmp_path))) == [
        ("U1", at("2021-12-20 22:05"), at("2022-02-05 10:05"))
    ]
