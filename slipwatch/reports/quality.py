"""Data quality reports on missing, duplicate and dropped records upstream of the event table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from slipwatch.operators import cohort, enrichment
from slipwatch.operators.constraints import (
    meets_constraints,
    list_violations,
    repeated_keys,
)
from slipwatch.plans.events import build_event_table, event_detail
from slipwatch.plans.search import Search
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.layouts import ACCESS, ACCESS_KEY, EVENTS, SOURCES
from slipwatch.sources.scratch import stage_result
from slipwatch.study import STANDARD, Study

# Maps each parent table to the foreign keys that reference its first column.
FOREIGN_KEYS = {
    "order_log": (
        "order_edits.order_id",
        "med_orders.order_id",
        "proc_orders.order_id",
    ),
    "valid_patients": ("order_log.patient_id", "access_log.patient_id"),
    "providers": ("order_log.provider_id",),
    "encounters": (
        "order_log.encounter_id",
        "med_orders.encounter_id",
        "proc_orders.encounter_id",
    ),
    "departments": ("med_orders.dept_id", "proc_orders.dept_id"),
    "user_accounts": (
        "order_log.user_id",
        "med_orders.creator_id",
        "proc_orders.creator_id",
        "access_log.user_id",
        "user_accounts.template_id",
    ),
}

ELIGIBILITY_STEPS = ("period", "user", "patient", "mode", "description", "creator")


def source_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Check source referential integrity, since orphaned keys drop events or leave null fields."""
    sources = Sources.of(spark, source)
    return reduce(
        DataFrame.unionByName,
        [_count_orphans(sources, parent_table) for parent_table in FOREIGN_KEYS],
    )


def _count_orphans(sources: Sources, parent_table: str) -> DataFrame:
    """Count orphaned references to ``parent_table``, using a union and group-by to avoid joins."""
    columns = [
        f"{parent_table}.{SOURCES[parent_table].names[0]}",
        *FOREIGN_KEYS[parent_table],
    ]
    origins = dict(enumerate(column.split(".") for column in columns))
    key_dfs = [
        sources[table].selectExpr(f"{column} AS value", f"{origin} AS origin")
        for origin, (table, column) in origins.items()
    ]
    key_counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("value")
        .agg(
            *(
                expr(f"count_if(origin = {origin}) AS uses_{origin}")
                for origin in origins
            )
        )
        .withColumn("is_orphan", expr("value IS NOT NULL AND uses_0 = 0"))
    )
    checks = [
        f"""struct(
            '{table}' AS table_name,
            '{column}' AS column_name,
            coalesce(sum(uses_{origin}), 0) AS row_count,
            coalesce(sum(uses_{origin}) FILTER (WHERE value IS NULL), 0) AS null_rows,
            coalesce(sum(uses_{origin}) FILTER (WHERE is_orphan), 0) AS orphan_rows,
            count_if(is_orphan AND uses_{origin} > 0) AS orphan_values)"""
        for origin, (table, column) in origins.items()
        if origin > 0
    ]
    return key_counts.selectExpr(f"array({', '.join(checks)}) AS checks").select(
        inline("checks")
    )


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate access log keys, distinguishing exact duplicates from conflicting rows."""
    return repeated_keys(
        Sources.of(spark, source)["access_log"], ACCESS_KEY, ACCESS.names
    )


def peek_access_log(
    spark: SparkSession, source: Source, num_rows: int = 1
) -> DataFrame:
    """Return the first access log rows in key order, to show how far back the log goes."""
    return Sources.of(spark, source)["access_log"].orderBy(*ACCESS_KEY).limit(num_rows)


def cohort_attrition(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Count the orders dropped by each eligibility filter, for the study's cohort flow diagram."""
    sources = Sources.of(spark, source)
    order_flags = sources["order_log"].select(
        "order_id",
        "patient_id",
        cohort.in_period(study.period).alias("passes_period"),
        isnotnull("user_id").alias("passes_user"),
        cohort.has_searched_mode(study).alias("passes_mode"),
        cohort.has_searched_description(study).alias("passes_description"),
    )
    # Materialize first: Spark cannot split a skewed join that reads directly from an aggregate.
    valid_patients = stage_result(sources["valid_patients"].distinct(), "patients")
    valid_patients = valid_patients.withColumn("passes_patient", lit(True))
    excluded_creators = cohort.get_excluded_creators(
        cohort.get_background_users(sources["user_accounts"], study)
    )
    excluded_creators = stage_result(
        excluded_creators.distinct(), "creators"
    ).withColumn("is_barred", lit(True))
    orders = cohort.deduplicate_orders(
        order_flags.join(valid_patients, "patient_id", "left").drop("patient_id")
    )
    orders = (
        cohort.join_subtypes(orders, sources)
        .join(excluded_creators, expr("creator_id <=> barred_id"), "left")
        .withColumn("passes_creator", isnull("is_barred"))
    )

    steps = []
    is_eligible = lit(True)
    previous_count = count("*")
    for step_no, name in enumerate(ELIGIBILITY_STEPS, start=1):
        is_eligible &= col(f"passes_{name}")
        remaining = count_if(is_eligible)
        steps.append(
            struct(lit(step_no), lit(name), previous_count - remaining, remaining)
        )
        previous_count = remaining
    attrition = orders.agg(array(*steps).alias("steps")).select(inline("steps"))
    return attrition.toDF("step_no", "step_name", "dropped", "remaining")


def audit_matches(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Count the events and their distinct orders and reorders."""
    events = Search(spark, source, study).events()
    return _count_rows_and_distinct_ids(
        events, orders="order_id", reorders="reorder_id"
    )


def audit_detail(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Count event detail rows and distinct IDs to show what enrichment dropped or duplicated."""
    return _count_rows_and_distinct_ids(
        event_detail(spark, source, study),
        orders="order_id",
        reorders="reorder_id",
        encounters="encounter_id",
        reorder_encounters="reorder_encounter_id",
    )


def _count_rows_and_distinct_ids(df: DataFrame, **id_columns: str) -> DataFrame:
    distinct_counts = [
        count_distinct(column).alias(f"distinct_{name}")
        for name, column in id_columns.items()
    ]
    return df.agg(count("*").alias("row_count"), *distinct_counts)


def event_limit_violations(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Summarize event table constraint violations by order and column."""
    return (
        list_violations(build_event_table(spark, source, study), EVENTS, "order_id")
        .groupBy("order_id", "column_name", "problem")
        .agg(count("*").alias("bad_rows"), F.max("length").alias("longest"))
    )


def enrichment_losses(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Classify each event as dropped, rejected, multiplied or kept in the event table."""
    search = Search(spark, source, study)
    matches = stage_result(search.matches(), "matches")
    event_rows = enrichment.event_rows(matches, search.sources, study)
    # Building event rows preserves every detail row, and each event has one per order kind.
    row_counts = event_rows.groupBy("order_id").agg(
        count_distinct("order_kind").alias("detail_rows"),
        count("*").alias("built_rows"),
        count_if(meets_constraints(EVENTS)).alias("stored_rows"),
    )
    outcome = (
        when(col("detail_rows") == 0, "dropped")
        .when(col("stored_rows") == 0, "rejected")
        .when(col("stored_rows") > 1, "multiplied")
        .otherwise("kept")
    )
    events = matches.select("order_id").join(row_counts, "order_id", "left")
    return events.fillna(0).withColumn("fate", outcome)
