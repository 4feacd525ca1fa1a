"""Individual eligibility filters, each applied to the full order log."""

from pyspark.sql import DataFrame, SparkSession

from slipwatch.operators import cohort
from slipwatch.sources.catalog import Source, Sources
from slipwatch.study import STANDARD, Study


def scan_source(
    spark: SparkSession, source: Source, table: str = "order_log"
) -> DataFrame:
    """Validate a source table's schema and return the table as the jobs read it."""
    sources = Sources.of(spark, source)
    sources.check([table])
    return sources[table]


def filter_date_range(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the order log rows within the study period."""
    return cohort.filter_date_range(
        Sources.of(spark, source)["order_log"], study.period
    )


def filter_standard_orders(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the order log rows that have a user, the study's order mode and a specific item."""
    return cohort.filter_standard_orders(Sources.of(spark, source)["order_log"], study)


def keep_valid_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order log rows for valid patients."""
    sources = Sources.of(spark, source)
    order_log = sources["order_log"]
    return cohort.filter_valid_patients(order_log, sources["valid_patients"]).select(
        *order_log.columns
    )


def background_users(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the interface and other background accounts whose orders are excluded."""
    return cohort.get_background_users(
        Sources.of(spark, source)["user_accounts"], study
    )


def exclude_background(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the order and creator IDs of orders known to be created by a person."""
    sources = Sources.of(spark, source)
    orders = cohort.join_subtypes(
        cohort.deduplicate_orders(sources["order_log"]), sources
    )
    human_orders = cohort.exclude_background(
        orders, background_users(spark, sources, study)
    )
    return human_orders.select("order_id", "creator_id")


def join_order_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's items, creator, hospital service and provider role."""
    sources = Sources.of(spark, source)
    orders = cohort.join_subtypes(
        cohort.deduplicate_orders(sources["order_log"]), sources
    )
    return cohort.join_order_context(orders, sources).select(
        "order_id", "dispensable_id", "proc_id", "creator_id", "service", "user_role"
    )
