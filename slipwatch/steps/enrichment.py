"""Individual lookups used to build the review listing and the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slipwatch.operators import enrichment
from slipwatch.operators.constraints import meets_constraints
from slipwatch.plans.events import build_event_table, event_detail
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.layouts import DETAIL, EVENTS
from slipwatch.study import STANDARD, Study


def join_review_lookups(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the review labels from each event's procedure and medication records."""
    label_exprs = [
        f"{record_type}.{label} AS {record_type}_{label}"
        for record_type in ("procedure", "medication")
        for label in enrichment.REVIEW_LABELS
    ]
    return _build_review_lookups(Search(spark, source, study)).selectExpr(
        "order_id", *label_exprs
    )


def label_order_type(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Label each event as a procedure or a medication for review."""
    labeled = enrichment.label_order_type(
        _build_review_lookups(Search(spark, source, study))
    )
    return labeled.select("order_id", "order_type")


def consolidate_attributes(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the coalesced encounter type, item and department for each event."""
    coalesced = enrichment.coalesce_attributes(
        _build_review_lookups(Search(spark, source, study))
    )
    return coalesced.select("order_id", *enrichment.REVIEW_LABELS)


def procedure_detail(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the event details from procedure records."""
    detail = event_detail(spark, source, study)
    return detail.filter(col("order_kind") == enrichment.PROCEDURE_ORDER)


def medication_detail(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the event details from medication records."""
    detail = event_detail(spark, source, study)
    return detail.filter(col("order_kind") == enrichment.MEDICATION_ORDER)


def join_creator_profile(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the class, template and provider types of each event's creator."""
    sources = Sources.of(spark, source)
    return _select_added_columns(
        enrichment.join_creator_profile(event_detail(spark, sources, study), sources)
    )


def join_encounter_types(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the encounter types of each event's order and reorder."""
    sources = Sources.of(spark, source)
    return _select_added_columns(
        enrichment.join_encounter_types(event_detail(spark, sources, study), sources)
    )


def join_calendar(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return each event's week and weekday."""
    sources = Sources.of(spark, source)
    return _select_added_columns(
        enrichment.join_calendar(event_detail(spark, sources, study), sources)
    )


def join_locations(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the locations of each event's order and reorder."""
    sources = Sources.of(spark, source)
    return _select_added_columns(
        enrichment.join_locations(event_detail(spark, sources, study), sources)
    )


def flag_department_match(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Flag whether each event's order and reorder have the same department name."""
    flagged = enrichment.flag_department_match(
        join_locations(spark, source, study), study
    )
    return flagged.select(
        "order_id",
        "order_kind",
        "order_dept_name",
        "reorder_dept_name",
        "dept_match_yn",
    )


def log_window(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the access log time window to extract for each detected event."""
    events = enrichment.log_window(Search(spark, source, study).events(), study)
    return events.select("order_id", "user_id", "window_start", "window_stop")


def conform_schema(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Flag whether each enriched row meets the event table's constraints."""
    is_valid = meets_constraints(EVENTS).alias("fits")
    return build_event_table(spark, source, study).select(
        "order_id", "order_kind", is_valid
    )


def _build_review_lookups(search: Search) -> DataFrame:
    return enrichment.join_review_lookups(
        search.events().select("order_id"), search.sources
    )


def _select_added_columns(enriched: DataFrame) -> DataFrame:
    """Select the event detail key and the columns added by a lookup."""
    added_cols = [name for name in enriched.columns if name not in DETAIL.names]
    return enriched.select("order_id", "order_kind", *added_cols)
