"""Tests for event enrichment and event table loads."""

from datetime import date

import pytest

from slipwatch import Outputs, Period, Sources, Study
from slipwatch.operators.constraints import validate_rows, list_violations
from slipwatch.plans.backfill import backfill_monthly_loads
from slipwatch.plans.corrections import apply_late_edits
from slipwatch.plans.events import build_event_table, load_event_table, reload_period
from slipwatch.plans.search import detect_retract_reorder, review_listing
from slipwatch.sources.layouts import Field, TableSpec
from slipwatch.sources.literals import create_local_df
from tests.hospital import Hospital
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_rows,
    select,
    stop_after_commits,
)

SUMMER_STUDY = Study(Period(date(2021, 6, 1), date(2021, 9, 1)))


def test_enrichment_joins_drop_and_fan_out_events(spark, tmp_path):
    hospital = Hospital.with_ward()
    hospital.add("departments", dept_id=2, has_flags=False)
    hospital.add("user_accounts", user_id="CLERK", record_type=1)
    hospital.add("providers", provider_id="R1", user_id="U1", provider_type="Physician")
    hospital.add("providers", provider_id="R2", user_id="CLERK", provider_type="Clerk")
    hospital.add("providers", provider_id="R3", user_id="CLERK", provider_type="Nurse")
    hospital.slip(10, "08:00", dept_id=2)
    hospital.slip(20, "09:00", provider_id="R1", creator_id="CLERK")
    hospital.slip(30, "10:00", proc=1)
    folder = hospital.write(tmp_path)

    assert collect_sorted_rows(
        review_listing(spark, folder), "order_id", "order_type"
    ) == [
        (10, "Medication"),
        (20, "Medication"),
        (30, "Procedure"),
    ]
    events_df = build_event_table(spark, folder)
    assert collect_sorted_rows(
        events_df, "order_id", "order_kind", "user_role", "creator_provider_type"
    ) == [
        (20, "Medication Order", "Physician", "Clerk"),
        (20, "Medication Order", "Physician", "Nurse"),
        (30, "Medication Order", None, None),
        (30, "Procedure Order", None, None),
    ]


def test_locations_match_by_name(spark, tmp_path):
    hospital = Hospital.with_ward()
    for dept_id, name in ((2, "Ward  "), (3, "WARD"), (4, None)):
        hospital.add("departments", dept_id=dept_id, has_flags=True, loc_name=name)
    for order_id, order_dept_id, reorder_dept_id in (
        (10, 1, 2),
        (20, 1, 3),
        (30, 4, 4),
    ):
        user_id = f"U{order_id}"
        hospital.order(
            order_id, "A", "10:00", "10:03", dept_id=order_dept_id, user_id=user_id
        )
        hospital.order(
            order_id + 1, "B", "10:05", dept_id=reorder_dept_id, user_id=user_id
        )
    events_df = build_event_table(spark, hospital.write(tmp_path))
    assert collect_sorted_rows(events_df, "order_id", "dept_match_yn") == [
        (10, "Y"),
        (20, "N"),
        (30, "N"),
    ]


def test_constraints_count_code_points_and_report_all_violations(spark):
    table_spec = TableSpec(
        (Field("id", "int", required=True), Field("name", "string", 2))
    )
    df = create_local_df(
        spark, table_spec.ddl, [(1, "𝒵𝒵"), (2, None), (3, "ab "), (None, "abc")]
    )
    valid_df, rejected_df = validate_rows(df, table_spec)
    assert collect_sorted_rows(valid_df) == [(1, "𝒵𝒵"), (2, None)]
    assert collect_sorted_rows(rejected_df) == [
        (None, "abc", "id_null,name_too_long"),
        (3, "ab ", "name_too_long"),
    ]
    assert collect_sorted_rows(list_violations(df, table_spec, "id")) == [
        (None, "id", "null", None),
        (None, "name", "too_long", 3),
        (3, "name", "too_long", 3),
    ]


def test_stored_and_rejected_rows_reconcile_with_built_events(spark, crowded, target):
    stored_df = load_event_table(spark, crowded, target=target)
    rejected_df = Outputs(spark, target).rejected_events.read()
    assert rejected_df.filter("reason LIKE '%session_key_too_long%'").count() > 0
    assert_same_rows(
        collect_sorted_rows(stored_df)
        + collect_sorted_rows(rejected_df.drop("reason")),
        select(crowded, "SELECT * FROM build_event_table"),
    )


def test_reload_overwrites_only_its_period_and_recovers_from_interruption(
    spark, tmp_path, target
):
    before = Hospital.with_ward()
    after = Hospital.with_ward()
    before.slip(10, "2021-05-31 10:00")
    before.slip(20, "2021-06-01 00:00")
    before.slip(30, "2021-07-01 10:00", session_key="S" * 255)
    before.slip(40, "2021-09-01 00:00")
    after.slip(30, "2021-07-01 10:00")
    load_event_table(spark, before.write(tmp_path / "before"), target=target)
    corrected_source = after.write(tmp_path / "after")
    outputs = Outputs(spark, target)

    with pytest.raises(Stopped), stop_after_commits(1):
        reload_period(spark, corrected_source, SUMMER_STUDY, target)
    assert collect_sorted_rows(outputs.events.read(), "order_id") == [
        (10,),
        (20,),
        (40,),
    ]
    for _ in range(2):
        reloaded_df = reload_period(spark, corrected_source, SUMMER_STUDY, target)
        assert collect_sorted_rows(reloaded_df, "order_id") == [(10,), (30,), (40,)]
    assert outputs.rejected_events.read().isEmpty()


def test_backfill_loads_each_month_atomically_and_exactly_once(spark, tmp_path, target):
    def write_source(folder, session_key):
        hospital = Hospital.with_ward()
        hospital.slip(10, "2021-06-10 10:00")
        hospital.slip(20, "2021-07-10 10:00")
        hospital.slip(30, "2021-07-20 10:00", session_key=session_key)
        return hospital.write(folder)

    dirty_source = write_source(tmp_path / "dirty", "S" * 255)
    events_table = Outputs(spark, target).events
    with pytest.raises(Stopped), stop_after_commits(1):
        backfill_monthly_loads(spark, dirty_source, SUMMER_STUDY, target)
    assert collect_sorted_rows(
        backfill_monthly_loads(spark, dirty_source, SUMMER_STUDY, target)
    ) == [
        (date(2021, 6, 1), 2, 1, 0, "loaded", 1),
        (date(2021, 7, 1), 4, 2, 1, "refused", 0),
        (date(2021, 8, 1), 0, 0, 0, "loaded", 0),
    ]
    assert collect_sorted_rows(events_table.read(), "order_id") == [(10,)]

    load_log_df = backfill_monthly_loads(
        spark, write_source(tmp_path / "clean", "S1"), SUMMER_STUDY, target
    )
    assert collect_sorted_rows(load_log_df, "status", "stored_rows") == [
        ("loaded", n) for n in (0, 1, 2)
    ]
    backfill_monthly_loads(spark, str(tmp_path / "never read"), SUMMER_STUDY, target)
    assert collect_sorted_rows(events_table.read(), "order_id") == [(10,), (20,), (30,)]


def test_backfill_rejects_partial_month(spark, empty):
    with pytest.raises(ValueError, match="first day of a month"):
        backfill_monthly_loads(
            spark, empty, Study(Period(date(2021, 1, 20), date(2021, 3, 1)))
        )


def test_merging_late_edits_matches_full_recompute(spark, crowded, target):
    sources = Sources(spark, crowded)
    matches_table = Outputs(spark, target).matches
    edits_df = sources["order_edits"]
    initial_sources = sources.with_frames(order_edits=edits_df.filter("line_no < 3"))
    detect_retract_reorder(spark, initial_sources, target=target)

    def apply_remaining_edits():
        changes_df = apply_late_edits(
            matches_table, initial_sources, edits_df.filter("line_no = 3")
        )
        return {kind for (kind,) in collect_sorted_rows(changes_df, "change_kind")}

    assert apply_remaining_edits() == {"inserted", "updated", "deleted", "unchanged"}
    assert apply_remaining_edits() == {"unchanged"}
    expected = select(crowded, "SELECT * FROM detect_retract_reorder")
    assert_same_rows(collect_sorted_rows(matches_table.read()), expected)
