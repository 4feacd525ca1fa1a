from uuid import UUID

from slipwatch import Outputs
from slipwatch.plans.exports import mask_ids, masked_access_export, masked_event_export
from tests.hospital import Hospital
from tests.support import assert_same_rows, collect_sorted_rows, select


def unmask_rows(export_df, masks_df):
    """Return the exported rows with each masked ID replaced by the original ID."""
    original_ids = {
        (f"masked_{kind}_id", mask): subject_id
        for kind, subject_id, mask in collect_sorted_rows(masks_df)
    }
    return [
        [
            (
                original_ids[name, value]
                if name.startswith("masked_") and value is not None
                else value
            )
            for name, value in zip(export_df.columns, row, strict=True)
        ]
        for row in collect_sorted_rows(export_df)
    ]


def test_assigns_unique_guid_to_each_user_and_creator(spark, crowded):
    masks = collect_sorted_rows(mask_ids(spark, crowded))
    assert_same_rows(
        [row[:2] for row in masks], select(crowded, "SELECT * FROM masked_subjects")
    )
    assert sorted({str(UUID(mask)) for *_, mask in masks}) == sorted(
        mask for *_, mask in masks
    )


def test_masks_are_stable_within_a_target_and_differ_across_targets(
    spark, tmp_path, target
):
    hospital = Hospital.with_ward()
    hospital.slip(10, "10:00")
    initial_masks = set(
        collect_sorted_rows(
            mask_ids(spark, hospital.write(tmp_path / "first"), target=target)
        )
    )
    hospital.slip(20, "11:00", user_id="U2")
    updated_source = hospital.write(tmp_path / "grown")
    updated_masks = set(
        collect_sorted_rows(mask_ids(spark, updated_source, target=target))
    )
    assert initial_masks < updated_masks and [
        row[:2] for row in updated_masks - initial_masks
    ] == [("user", "U2")]
    assert not updated_masks & set(collect_sorted_rows(mask_ids(spark, updated_source)))


def test_exports_round_trip_through_shared_mask_mapping(spark, crowded, target):
    events_df = masked_event_export(spark, crowded, target=target)
    access_df = masked_access_export(spark, crowded, target=target)
    masks_df = Outputs(spark, target).masks.read()
    assert masks_df.count() == masks_df.select("kind", "subject_id").distinct().count()

    event_columns = (
        "order_id, order_kind, order_ts, retract_period, reorder_period, user_role, service, "
        "specialty, user_id, creator_id, patient_id"
    )
    access_columns = "access_time, process_id, access_instant, metric_id, action_code, user_id, patient_id"
    assert_same_rows(
        unmask_rows(events_df, masks_df),
        select(crowded, f"SELECT {event_columns} FROM event_detail"),
    )
    assert_same_rows(
        unmask_rows(access_df, masks_df),
        select(crowded, f"SELECT {access_columns} FROM extract_access_logs"),
    )
    assert collect_sorted_rows(
        masked_event_export(spark, crowded, target=target)
    ) == collect_sorted_rows(events_df)
