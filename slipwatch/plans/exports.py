"""Pseudonymized research exports, with staff and patient IDs replaced by random masks.

All exports in a target share one mask mapping, so they can be joined to each other and across
reruns. The mapping is stored under ``private`` and the exports under ``exports``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slipwatch.operators.masking import (
    apply_masks,
    get_distinct_subjects,
    generate_masks,
)
from slipwatch.plans.events import event_detail
from slipwatch.plans.pulls import extract_access_logs, is_pulled
from slipwatch.sources.catalog import Source
from slipwatch.sources.layouts import TableSpec
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import short_lived_stages, stage_result
from slipwatch.study import STANDARD, Study

EVENT_EXPORT = TableSpec.of(
    "order_id bigint, order_kind string, order_ts timestamp_ntz, retract_period int, "
    "reorder_period int, user_role string, service string, specialty string, "
    "masked_user_id string, masked_creator_id string, masked_patient_id string"
)

ACCESS_EXPORT = TableSpec.of(
    "access_time timestamp_ntz, process_id string, access_instant decimal(16,6), "
    "metric_id bigint, action_code int, masked_user_id string, masked_patient_id string"
)


def extend_masks(df: DataFrame, outputs: Outputs, *subject_kinds: str) -> DataFrame:
    """Store a mask for each unmapped subject in ``df`` and return the full mask mapping."""
    outputs.masks.append(
        generate_masks(get_distinct_subjects(df, *subject_kinds), outputs.masks.read())
    )
    return outputs.masks.read()


def mask_ids(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Assign a persistent random GUID to each ordering user and order creator in the events."""
    subject_kinds = ("user", "creator")
    masks_df = extend_masks(
        event_detail(spark, source, study), Outputs(spark, target), *subject_kinds
    )
    return masks_df.filter(col("kind").isin(*subject_kinds))


def masked_event_export(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Export the event details with user, creator and patient IDs masked."""
    return export_events(event_detail(spark, source, study), Outputs(spark, target))


def masked_access_export(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    target: str | None = None,
) -> DataFrame:
    """Export the access extract with user and patient IDs masked and encounter IDs dropped.

    Pulls the access log first unless the target already has a completed pull.
    """
    outputs = Outputs(spark, target)
    if is_pulled(outputs):
        return export_access(outputs.access.read(), outputs)
    return export_access(extract_access_logs(spark, source, study, target), outputs)


def export_events(detail_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite the target's masked export of event details."""
    subject_kinds = ("patient", "user", "creator")
    return _write_masked_export(
        stage_result(detail_df, "detail"),
        outputs,
        "events",
        EVENT_EXPORT,
        subject_kinds,
    )


def export_access(access_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite the target's masked export of access rows."""
    return _write_masked_export(
        access_df, outputs, "access", ACCESS_EXPORT, ("patient", "user")
    )


def _write_masked_export(
    df: DataFrame,
    outputs: Outputs,
    name: str,
    table_spec: TableSpec,
    subject_kinds: tuple[str, ...],
) -> DataFrame:
    export_table = outputs.table(f"exports/{name}", table_spec)
    # Any staged data from the private mask mapping must be deleted when the export ends.
    with short_lived_stages(outputs.spark):
        export_table.replace(
            apply_masks(df, extend_masks(df, outputs, *subject_kinds), *subject_kinds)
        )
    return export_table.read()
