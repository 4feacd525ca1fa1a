"""Enrich detected events to build the review listing and the event table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from slipwatch.functions.clock import calendar_date, shift_timestamp
from slipwatch.functions.labels import UNKNOWN, label_in, same_label_yn
from slipwatch.sources.catalog import Sources
from slipwatch.sources.layouts import DETAIL, EVENTS, MATCHES, REVIEW
from slipwatch.sources.scratch import stage_result, stage_concurrently
from slipwatch.study import Study

# The event table's two order kinds, and the specialty of an emergency department.
PROCEDURE_ORDER = "Procedure Order"
MEDICATION_ORDER = "Medication Order"
EMERGENCY_SPECIALTY = "Emergency Medicine"

REVIEW_LABELS = ("enc_type_code", "enc_type", "order_name", "dept_name")


def union_subtype_records(sources: Sources) -> DataFrame:
    """Union procedure and medication records into one schema, so each lookup is joined once."""
    common_cols = (
        "order_id",
        "patient_id",
        "encounter_id",
        "dept_id",
        "creator_id",
        "authorizer_id",
    )
    procedures = sources["proc_orders"].selectExpr(
        *common_cols,
        "biller_id",
        "proc_id AS code",
        "'procedure' AS code_set",
        f"'{PROCEDURE_ORDER}' AS order_kind",
    )
    medications = sources["med_orders"].selectExpr(
        *common_cols,
        "medication_id AS code",
        "'medication' AS code_set",
        f"'{MEDICATION_ORDER}' AS order_kind",
    )
    return procedures.unionByName(medications, allowMissingColumns=True)


def prune_sources_to_events(matches: DataFrame, sources: Sources) -> Sources:
    """Filter the order subtype tables to these stored events and stage them for reuse."""
    order_ids = matches.selectExpr("explode(array(order_id, reorder_id)) AS order_id")
    order_ids, tables = stage_result(order_ids, "named-orders"), (
        "med_orders",
        "proc_orders",
    )
    records = {
        name: sources[name].join(order_ids, "order_id", "left_semi") for name in tables
    }
    return sources.with_frames(
        **dict(zip(tables, stage_concurrently(**records), strict=True))
    )


def _get_encounter_types(sources: Sources) -> DataFrame:
    type_names = sources.code_names("encounter_type", "enc_type_code", "enc_type")
    return (
        sources["encounters"]
        .drop("service_code")
        .join(type_names, "enc_type_code", "left")
    )


def join_review_lookups(matches: DataFrame, sources: Sources) -> DataFrame:
    """Add ``procedure`` and ``medication`` label structs, each null if its record is missing."""
    item_names = sources["code_names"].withColumnRenamed("code_name", "order_name")
    labelled = (
        matches.join(union_subtype_records(sources), "order_id", "left")
        .join(_get_encounter_types(sources), "encounter_id", "left")
        .join(item_names, ["code_set", "code"], "left")
        .join(sources["departments"], "dept_id", "left")
    )
    return labelled.groupBy(*matches.columns).agg(
        *(
            F.max(when(col("code_set") == kind, struct(*REVIEW_LABELS))).alias(kind)
            for kind in ("procedure", "medication")
        )
    )


def label_order_type(rows: DataFrame) -> DataFrame:
    """Add ``order_type`` based on which subtype record exists, preferring the procedure."""
    order_type = (
        when(isnotnull("procedure"), "Procedure")
        .when(isnotnull("medication"), "Medication")
        .otherwise(UNKNOWN)
    )
    return rows.withColumn("order_type", order_type)


def coalesce_attributes(rows: DataFrame) -> DataFrame:
    """Take each label from the procedure record, falling back to the medication record."""
    return rows.withColumns(
        {
            name: coalesce(f"procedure.{name}", f"medication.{name}")
            for name in REVIEW_LABELS
        }
    )


def review_listing(matches: DataFrame, sources: Sources) -> DataFrame:
    """Return exactly one row per event, with readable labels where the sources have them."""
    labelled = join_review_lookups(matches.select(*MATCHES.names), sources)
    return coalesce_attributes(label_order_type(labelled)).select(*REVIEW.names)


def event_detail(matches: DataFrame, sources: Sources) -> DataFrame:
    """Add patient, encounter, staff and department from the event's subtype record.

    An event yields zero, one or two rows: one per record kind that its order and reorder have in
    common, provided the order's department has a flag record.
    """
    records = union_subtype_records(sources)
    reorders = records.selectExpr(
        "order_id AS reorder_id",
        "order_kind",
        "dept_id AS reorder_dept_id",
        "encounter_id AS reorder_encounter_id",
    )
    return (
        matches.select(*MATCHES.names)
        .join(records, "order_id")
        .join(sources["departments"].filter("has_flags"), "dept_id")
        .join(reorders, ["reorder_id", "order_kind"])
        .select(*DETAIL.names)
    )


def join_creator_profile(detail: DataFrame, sources: Sources) -> DataFrame:
    """Add the class, template and provider type of the account that entered the order.

    The join fans out to one row per provider record if an account has several.
    """
    accounts = sources["user_accounts"]
    templates = accounts.selectExpr(
        "user_id AS template_id", "user_name AS creator_template"
    )
    provider_types = sources["providers"].selectExpr(
        "user_id AS creator_id", "provider_type AS creator_provider_type"
    )
    profiles = (
        accounts.selectExpr("user_id AS creator_id", "class_id", "template_id")
        .join(provider_types, "creator_id", "left")
        .join(
            sources.code_names("user_class", "class_id", "creator_class"),
            "class_id",
            "left",
        )
        .join(templates, "template_id", "left")
        .drop("class_id", "template_id")
    )
    return detail.join(profiles, "creator_id", "left")


def join_encounter_types(detail: DataFrame, sources: Sources) -> DataFrame:
    """Add the encounter types of the order and the reorder."""
    types = _get_encounter_types(sources).select("encounter_id", "enc_type")
    reorder_types = types.toDF("reorder_encounter_id", "reorder_enc_type")
    return detail.join(types, "encounter_id", "left").join(
        reorder_types, "reorder_encounter_id", "left"
    )


def join_calendar(rows: DataFrame, sources: Sources) -> DataFrame:
    """Add the week and weekday of the order date from the site's calendar."""
    with_date = rows.withColumn("calendar_date", calendar_date("order_ts"))
    return with_date.join(sources["calendar_days"], "calendar_date", "left").drop(
        "calendar_date"
    )


def join_locations(detail: DataFrame, sources: Sources) -> DataFrame:
    """Add the name, specialty and place of service of both orders' locations."""
    for prefix, join_key in (("order", "dept_id"), ("reorder", "reorder_dept_id")):
        locations = sources["departments"].selectExpr(
            f"dept_id AS {join_key}",
            f"loc_name AS {prefix}_dept_name",
            f"loc_specialty AS {prefix}_dept_specialty",
            f"pos_type AS {prefix}_pos_type",
        )
        detail = detail.join(locations, join_key, "left")
    return detail


def flag_department_match(rows: DataFrame, study: Study) -> DataFrame:
    """Add ``dept_match_yn``. Locations match by name, since several departments share one."""
    match = same_label_yn("order_dept_name", "reorder_dept_name", study.ignore_case)
    return rows.withColumn("dept_match_yn", match)


def log_window(events: DataFrame, study: Study) -> DataFrame:
    """Add the time window around the reorder to extract from the user's access log."""
    return events.withColumns(
        {
            "window_start": shift_timestamp("reorder_ts", -study.look_back),
            "window_stop": shift_timestamp("reorder_ts", study.look_ahead),
        }
    )


def event_rows(matches: DataFrame, sources: Sources, study: Study) -> DataFrame:
    """Build the 31 columns of the event table, without validating them against its constraints."""
    detail = event_detail(matches, sources)
    for join_fn in (
        join_encounter_types,
        join_creator_profile,
        join_calendar,
        join_locations,
    ):
        detail = join_fn(detail, sources)
    return log_window(flag_department_match(detail, study), study).select(*EVENTS.names)


def join_user_attributes(detail: DataFrame, sources: Sources) -> DataFrame:
    """Add every attribute of the ordering user's account."""
    return detail.join(sources["user_accounts"], "user_id", "left")


def is_emergency(study: Study) -> Column:
    return label_in("specialty", EMERGENCY_SPECIALTY, ignore_case=study.ignore_case)


def is_intensive_care(study: Study) -> Column:
    return label_in("icu_yn", "Y", ignore_case=study.ignore_case)


def classify_department(detail: DataFrame, study: Study) -> DataFrame:
    """Add ``dept_type``: ED, ICU or unknown, in that order of precedence."""
    dept_type = when(is_emergency(study), "ED").when(is_intensive_care(study), "ICU")
    return detail.withColumn("dept_type", dept_type.otherwise(UNKNOWN))
