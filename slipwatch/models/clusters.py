"""Activity-based user peer groups, for sites whose recorded roles are missing or coarse."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from slipwatch.operators.access import deduplicate_user_actions
from slipwatch.operators.hot_keys import HotKeys
from slipwatch.operators.sequences import with_running_aggregates
from slipwatch.session import run_concurrently
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.scratch import stage_result


def user_activity_clusters(
    spark: SparkSession,
    source: Source,
    clusters: int = 8,
    starts: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster users by action distribution and compute each user's distance to their centroid."""
    profiles = activity_profiles(Sources.of(spark, source)["access_log"])
    assignments = stage_result(
        _assign_clusters(profiles, clusters, starts, seed), "members"
    )
    shares = assignments.select(
        "user_id", "access_rows", "cluster_no", inline("shares")
    )
    centroids = (
        shares.groupBy("cluster_no", "metric_no")
        .agg(F.sum("share").alias("total"))
        .join(assignments.groupBy("cluster_no").count(), "cluster_no")
        .selectExpr("cluster_no", "metric_no", "total / count AS mean")
    )
    centroid_stats = centroids.groupBy("cluster_no").agg(
        expr("count(*) AS all_metrics"), expr("sum(mean * mean) AS all_squares")
    )
    user_stats = (
        shares.join(centroids, ["cluster_no", "metric_no"])
        .groupBy("user_id", "access_rows", "cluster_no")
        .agg(
            expr("count(*) AS own_metrics"),
            expr("sum(mean * mean) AS own_squares"),
            expr("sum(pow(share - mean, 2)) AS apart"),
        )
    )
    # A user's missing metrics count as zero, so each contributes the squared centroid value.
    missing_squares = (
        "if(own_metrics < all_metrics, greatest(all_squares - own_squares, 0), 0)"
    )
    return user_stats.join(centroid_stats, "cluster_no").selectExpr(
        "user_id",
        "access_rows",
        "cluster_no",
        f"sqrt(apart + {missing_squares}) AS centre_distance",
    )


def activity_profiles(access_log: DataFrame) -> DataFrame:
    """Return each user's row count and, in ``shares``, the fraction for each of their metrics."""
    counts = deduplicate_user_actions(access_log.dropna(subset="metric_id")).groupBy(
        "user_id", "metric_id"
    )
    counts = stage_result(counts.count(), "metric-counts")
    metrics = stage_result(counts.select("metric_id").distinct(), "metrics")
    ranges = HotKeys.measure(metrics, [], "metric_id")
    ranked_metrics = with_running_aggregates(
        metrics, ranges, ["metric_id"], {"rank": (F.sum, lit(1))}
    )
    counts_by_user = (
        counts.join(ranked_metrics, "metric_id")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("access_rows"),
            sort_array(collect_list(struct("rank", "count"))).alias("tally"),
        )
    )
    to_share = (
        "t -> struct(int(t.rank - 1) AS metric_no, t.count / access_rows AS share)"
    )
    profiles = counts_by_user.selectExpr(
        "user_id", "access_rows", f"transform(tally, {to_share}) AS shares"
    )
    return stage_result(profiles, "profiles")


def _assign_clusters(
    profiles: DataFrame, clusters: int, starts: int, seed: int
) -> DataFrame:
    """Assign clusters using the best of several k-means runs, to avoid a poor local optimum."""
    (n_features,) = profiles.selectExpr("max(array_max(shares.metric_no)) + 1").first()
    if not n_features:
        return profiles.withColumn("cluster_no", lit(0))
    # The only built-in way to create a sparse vector is to parse its serialised form.
    fields = f"0 AS type, {n_features} AS size, shares.metric_no AS indices, shares.share AS values"
    vector_json = expr(f"to_json(struct(struct({fields}) AS vector))")
    parsed = from_json(vector_json, StructType().add("vector", VectorUDT()))
    vectors = profiles.withColumn("features", parsed["vector"])
    # The block solver fails if there are fewer distinct profiles than clusters.
    estimators = [
        KMeans(
            k=clusters,
            predictionCol="cluster_no",
            maxIter=50,
            seed=seed + run,
            solver="row",
        )
        for run in range(starts)
    ]
    fit_tasks = [partial(estimator.fit, vectors) for estimator in estimators]
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
