"""Predict at order time whether an order is for the wrong patient."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, hour, isnotnull, lit, log1p, rtrim

from slipwatch.functions.clock import elapsed_seconds
from slipwatch.models.odds import risk_factors
from slipwatch.operators.activity import with_last_chart
from slipwatch.operators.cohort import join_role
from slipwatch.plans.search import Search
from slipwatch.reports.counts import order_year
from slipwatch.sources.catalog import Source
from slipwatch.sources.scratch import new_scratch_path, stage_result
from slipwatch.study import STANDARD, Study

_NON_FEATURE_COLUMNS = ("order_id", "order_year", "is_event")


def order_risk_scores(
    spark: SparkSession,
    source: Source,
    study: Study = STANDARD,
    model_folder: str | None = None,
) -> DataFrame:
    """Train an event classifier on the study period's first year and score all later orders.

    The model is saved to ``model_folder``, which must not already exist, and reloaded for scoring.
    If the first year has no events, training is skipped and every score is 0.
    """
    orders = stage_result(order_features(Search(spark, source, study)), "features")
    is_training = col("order_year") == study.period.start.year
    train_df = orders.filter(is_training)
    holdout_df = orders.filter(~is_training)
    if train_df.filter("is_event").isEmpty():
        return holdout_df.select("order_id", "is_event", lit(0.0).alias("score"))

    model_folder = model_folder or new_scratch_path(spark, "risk-model")
    fit_risk_model(train_df).save(model_folder)
    scored = PipelineModel.load(model_folder).transform(holdout_df)
    return scored.select(
        "order_id", "is_event", vector_to_array("probability")[1].alias("score")
    )


def order_features(search: Search) -> DataFrame:
    """Return each order's label, with categorical features that use only data known at order time."""
    context_cols = ("provider_id", "dept_id", "dispensable_id", "proc_id")
    orders = search.judged(*context_cols).select(
        "order_id", "user_id", "patient_id", "order_ts", "is_event", *context_cols
    )
    orders = join_role(
        with_last_chart(orders, search.sources["access_log"]), search.sources
    )
    features: dict[str, Column] = {
        **risk_factors(search.study),
        "procedure": isnotnull("proc_id"),
        "time_of_day": floor(hour("order_ts") / 3),
        "role": rtrim("user_role"),
        "department": col("dept_id"),
        "in_own_chart": col("same_patient"),
        "chart_age": floor(log1p(elapsed_seconds("chart_time", "order_ts"))),
    }
    return orders.join(search.sources["departments"], "dept_id", "left").select(
        "order_id",
        order_year(),
        "is_event",
        *(value.cast("string").alias(name) for name, value in features.items()),
    )


def fit_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features. Null and unseen categories get no weight.

    Orders with identical features and labels are aggregated into weighted rows first, so each
    iteration scans only the distinct combinations.
    """
    feature_cols = [
        name for name in train_df.columns if name not in _NON_FEATURE_COLUMNS
    ]
    pattern_counts = train_df.groupBy(
        *feature_cols, col("is_event").cast("double").alias("label")
    ).count()
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=1 << 14
    )
    regression = LogisticRegression(weightCol="count", regParam=0.005, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(
        stage_result(pattern_counts, "order-kinds")
    )
