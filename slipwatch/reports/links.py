"""Graph reports that treat events as order-to-reorder and patient-to-patient edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, nullif

from slipwatch.operators.graphs import (
    symmetrize_edges,
    connected_components,
    resolve_chains,
)
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study


def reorder_chains(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Resolve each event to its final order, following reorders that are themselves events."""
    events = Search(spark, source, study).events()
    edges = events.selectExpr(
        "order_id AS node",
        "reorder_id AS target",
        "reorder_patient_id AS payload",
        "patient_id",
    )
    edges = stage_result(edges, "links")
    resolved_chains = resolve_chains(edges).join(
        edges.select("node", "patient_id"), "node"
    )
    return resolved_chains.selectExpr(
        "node AS order_id",
        "target AS final_order_id",
        "hops",
        "payload AS final_patient_id",
        "payload = patient_id AS back_to_start",
    )


def patient_mixup_groups(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Group patients who were mistaken for one another into connected components.

    Large components suggest similar patient names or placeholder charts.
    """
    events = Search(spark, source, study).events()
    edges = events.selectExpr("patient_id AS node", "reorder_patient_id AS other")
    edges = stage_result(edges, "links")
    degrees = symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(
        count("*").alias("link_ends"),
        count_distinct(nullif("other", "node")).alias("partner_count"),
    )
    members = stage_result(degrees.join(connected_components(edges), "node"), "members")
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        expr("sum(link_ends) div 2 AS group_events"),
    )
    # Materialize first: Spark cannot split a skewed join that reads directly from an aggregate.
    return members.join(
        stage_result(component_stats, "groups"), "component"
    ).selectExpr(
        "node AS patient_id", "group_id", "group_size", "group_events", "partner_count"
    )
