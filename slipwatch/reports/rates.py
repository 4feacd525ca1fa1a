"""Event rates per 100,000 orders, by time, location, role, item and workload."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    hour,
    isnotnull,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
)

from slipwatch.functions.clock import (
    HOUR,
    MICROSECOND,
    WEEK,
    elapsed_seconds,
    hour_start,
    month_start,
    time_bucket_index,
)
from slipwatch.functions.labels import label
from slipwatch.functions.rates import rate, count_aggregates
from slipwatch.operators.cohort import join_role, join_service
from slipwatch.operators.enrichment import join_calendar
from slipwatch.operators.percentiles import exact_percentiles
from slipwatch.operators.ranges import with_trailing_counts
from slipwatch.plans.search import Search
from slipwatch.reports.counts import order_year
from slipwatch.sources.catalog import Source, Sources
from slipwatch.study import STANDARD, Study


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("order_count", "event_count")]


def _count_by_hour(search: Search) -> DataFrame:
    """Count orders and events per clock hour and join the calendar columns."""
    hourly_df = (
        search.judged()
        .groupBy(hour_start("order_ts").alias("order_ts"))
        .agg(*count_aggregates())
    )
    return join_calendar(hourly_df, search.sources)


def _count_by_role(orders_df: DataFrame, sources: Sources, *keys: str) -> DataFrame:
    """Count orders and events by ``keys`` and role, aggregating by provider before the join."""
    provider_counts_df = orders_df.groupBy("provider_id", *keys).agg(
        *count_aggregates()
    )
    return (
        join_role(provider_counts_df, sources)
        .groupBy(*keys, label("user_role"))
        .agg(*_sum_count_columns())
    )


def weekly_event_rate(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    trailing_weeks: int = 13,
) -> DataFrame:
    """Compute the event rate per calendar week and the rolling rate over ``trailing_weeks``."""
    by_week = _count_by_hour(Search(spark, source, study)).groupBy("week_begin")
    has_week = isnotnull("week_begin")
    trailing_window = (
        Window.partitionBy(has_week)
        .orderBy(time_bucket_index("week_begin", MICROSECOND))
        .rangeBetween(-((trailing_weeks - 1) * WEEK // MICROSECOND), 0)
    )
    trailing_rate = rate(
        F.sum("event_count").over(trailing_window),
        F.sum("order_count").over(trailing_window),
    )
    return by_week.agg(*_sum_count_columns()).withColumns(
        {"rate": rate(), "trailing_rate": when(has_week, trailing_rate)}
    )


def hour_weekday_rates(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Compute the event rate by weekday and hour of day to show night and weekend effects."""
    return (
        _count_by_hour(Search(spark, source, study))
        .groupBy("day_of_week", hour("order_ts").alias("order_hour"))
        .agg(*_sum_count_columns())
        .withColumn("rate", rate())
    )


def event_rate_cube(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Compute the event rate by year, provider role and hospital service, with all subtotals.

    ``total_level`` is the grouping ID, which distinguishes subtotals from unknown values. Its
    bits 4, 2 and 1 are set when year, role and service, respectively, are rolled up.
    """
    search = Search(spark, source, study)
    dimensions = ("order_year", "user_role", "service")
    classified_df = search.judged("provider_id", "encounter_id")
    orders_df = join_service(classified_df, search.sources, search.log_rows).select(
        "provider_id", "is_event", order_year(), label("service")
    )
    return (
        _count_by_role(orders_df, search.sources, "order_year", "service")
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("total_level"), *_sum_count_columns())
        .select(
            "total_level",
            *dimensions,
            "order_count",
            "event_count",
            rate().alias("rate"),
        )
    )


def department_event_rates(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Compare each department's observed event count with the count expected from its role mix."""
    search = Search(spark, source, study)
    role_window = Window.partitionBy("user_role")
    role_event_fraction = F.sum("event_count").over(role_window) / F.sum(
        "order_count"
    ).over(role_window)
    return (
        _count_by_role(
            search.judged("provider_id", "dept_id"), search.sources, "dept_id"
        )
        .withColumn("expected_events", col("order_count") * role_event_fraction)
        .groupBy("dept_id")
        .agg(*_sum_count_columns(), F.sum("expected_events").alias("expected_events"))
        .join(search.sources["departments"], "dept_id", "left")
        .select(
            "dept_id",
            "dept_name",
            "order_count",
            "event_count",
            rate().alias("rate"),
            "expected_events",
            try_divide("event_count", "expected_events").alias("event_ratio"),
        )
    )


def top_event_items(
    spark: SparkSession, source: Source, study: Study = STANDARD, top_n: int = 20
) -> DataFrame:
    """Rank the medications and the procedures most often ordered for the wrong patient."""
    search = Search(spark, source, study)
    unpivot_expr = "stack(2, 'medication', medication_id, 'procedure', proc_id) AS (code_set, item_id)"
    rank_window = Window.partitionBy("code_set").orderBy(
        desc("event_count"), "order_count", "item_id"
    )
    item_names_df = search.sources["code_names"].withColumnsRenamed(
        {"code": "item_id", "code_name": "item_name"}
    )
    return (
        search.judged("medication_id")
        .selectExpr("is_event", unpivot_expr)
        .dropna(subset="item_id")
        .groupBy("code_set", "item_id")
        .agg(*count_aggregates())
        .filter("event_count > 0")
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= top_n)
        .join(item_names_df, ["code_set", "item_id"], "left")
        .select(
            "code_set",
            "item_rank",
            "item_id",
            "item_name",
            "order_count",
            "event_count",
        )
    )


def session_event_rate(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Compute the monthly event rate per ordering session, so orders signed together count once."""
    fallback_session_key = when(isnull("session_key"), col("order_id"))
    return (
        Search(spark, source, study)
        .judged("session_key")
        .groupBy("user_id", "session_key", fallback_session_key)
        .agg(F.min("order_ts").alias("first_ts"), *count_aggregates())
        .groupBy(month_start("first_ts").alias("month_start"))
        .agg(
            count("*").alias("session_count"),
            F.sum("order_count").alias("order_count"),
            count_if(col("event_count") > 0).alias("event_sessions"),
        )
        .withColumn("rate", rate("event_sessions", "session_count"))
    )


def workload_event_rates(
    spark: SparkSession, source: Source, study: Study = STANDARD, span: timedelta = HOUR
) -> DataFrame:
    """Compute the event rate by how many patients the user ordered for in the trailing ``span``."""
    search = Search(spark, source, study)
    orders_df = with_trailing_counts(
        search.judged(),
        key="user_id",
        at="order_ts",
        span=span,
        counted=lit(True),
        counts={},
        distincts={"recent_patients": "patient_id"},
        tasks=search.busy_users.tasks,
    )
    return (
        orders_df.groupBy("recent_patients")
        .agg(*count_aggregates())
        .withColumn("rate", rate())
    )


def correction_delays(
    spark: SparkSession, source: Source, study: Study = STANDARD
) -> DataFrame:
    """Compute the exact median and 90th percentile of seconds to cancel and to reorder, by role."""
    search = Search(spark, source, study)
    steps = ("retract", "reorder")
    percentiles = (50, 90)
    delays_df = (
        join_role(search.events("provider_id"), search.sources)
        .select(
            label("user_role"),
            elapsed_seconds("order_ts", "retract_ts").alias("retract"),
            elapsed_seconds("retract_ts", "reorder_ts").alias("reorder"),
        )
        .unpivot("user_role", list(steps), "step", "seconds")
    )
    percentile_cols = [
        expr(
            f"max(p{percentile}) FILTER (WHERE step = '{step}') AS {step}_p{percentile}"
        )
        for step in steps
        for percentile in percentiles
    ]
    return (
        exact_percentiles(delays_df, ["user_role", "step"], "seconds", percentiles)
        .groupBy("user_role")
        .agg(F.max("value_count").alias("event_count"), *percentile_cols)
    )
