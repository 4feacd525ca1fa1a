"""Individual conditions of the retract-and-reorder rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from slipwatch.operators.detection import MEDICATION, PROCEDURE, Lane, retract_minutes
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source
from slipwatch.study import STANDARD, Study


def flag_retractions(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return each eligible order's minutes to cancellation if within the limit, otherwise null."""
    minutes = retract_minutes()
    retract_period = when(minutes <= study.retract_limit, minutes).alias(
        "retract_period"
    )
    return Search(spark, source, study).cohort.select("order_id", retract_period)


def next_patient(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return each eligible order's patient and the patient on the same user's next order."""
    return (
        Search(spark, source, study)
        .judged()
        .select("order_id", "patient_id", "next_patient_id")
    )


def next_same_medication(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return each cancelled medication order with its user's next order of that product."""
    return _select_successors(Search(spark, source, study), MEDICATION)


def next_same_procedure(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return each cancelled procedure order with its user's next order of that procedure."""
    return _select_successors(Search(spark, source, study), PROCEDURE)


def filter_candidates(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the candidate events: orders that have a next patient and a successor."""
    return _candidates(Search(spark, source, study)).select(
        "order_id", "user_id", "order_ts"
    )


def batch_successor_medication(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return each medication candidate's own successor and its batch-level successor."""
    return _select_batch_successors(Search(spark, source, study), MEDICATION)


def batch_successor_procedure(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return each procedure candidate's own successor and its batch-level successor."""
    return _select_batch_successors(Search(spark, source, study), PROCEDURE)


def match_medication(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the orders that match the rule as medications, with the matching reorder."""
    return _select_matches(Search(spark, source, study), MEDICATION)


def match_procedure(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the orders that match the rule as procedures, with the matching reorder."""
    return _select_matches(Search(spark, source, study), PROCEDURE)


def resolve_reorder(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Return the single reorder reported for each event, and the patients on both orders."""
    events = Search(spark, source, study).events()
    return events.select(
        "order_id",
        "patient_id",
        "reorder_id",
        "reorder_patient_id",
        "reorder_ts",
        "reorder_period",
    )


def _candidates(search: Search) -> DataFrame:
    return search.judged().filter("is_candidate")


def _select_successors(search: Search, order_type: Lane) -> DataFrame:
    cancelled = search.judged().dropna(subset=["action_code", order_type.item])
    return cancelled.selectExpr(
        "order_id",
        order_type.item,
        f"{order_type.successor}.order_id AS successor_id",
        f"{order_type.successor}.order_ts AS successor_ts",
        f"{order_type.successor}.patient_id AS successor_patient_id",
    )


def _select_batch_successors(search: Search, order_type: Lane) -> DataFrame:
    candidates = _candidates(search).dropna(subset=order_type.item)
    return candidates.selectExpr(
        "order_id",
        f"{order_type.successor}.order_id AS own_successor_id",
        f"{order_type.reorder}.order_id AS batch_successor_id",
    )


def _select_matches(search: Search, order_type: Lane) -> DataFrame:
    matched = search.events().filter(col(order_type.gap) <= search.study.reorder_limit)
    return matched.selectExpr(
        "order_id",
        f"{order_type.reorder}.order_id AS reorder_id",
        f"{order_type.gap} AS reorder_period",
    )
