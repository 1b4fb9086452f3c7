"""Cluster postcodes by their hourly traffic profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import utc_hour_of_day
from viewtally.operators.scaling import materialise
from viewtally.session import run_concurrently


def build_hourly_profiles(views: DataFrame, min_views: int) -> DataFrame:
    """Return a ``profile`` of view shares by UTC hour of day for each postcode with at least ``min_views`` views."""
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, views, 0)) / sum(views)" for hour in range(24)
    )
    return (
        views.groupBy("postcode", utc_hour_of_day("event_time").alias("hour"))
        .agg(F.count("*").alias("views"))
        .groupBy("postcode")
        .agg(
            F.sum("views").alias("view_count"),
            F.expr(f"array({shares_sql}) AS profile"),
        )
        .filter(f"view_count >= {min_views}")
    )


def cluster_hourly_profiles(
    views: DataFrame, num_clusters: int = 4, min_views: int = 50, num_runs: int = 4
) -> DataFrame:
    """Cluster the hourly profiles with k-means, weighting all postcodes equally regardless of traffic.

    A single run may merge two real clusters and assign another to a few outliers, so the lowest-cost run is used.
    """
    profiles = materialise(build_hourly_profiles(views, min_views)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return profiles.selectExpr("postcode", "view_count", "0 AS cluster_id")

    def fit(seed: int) -> KMeansModel:
        # The row solver, unlike the block solver, handles fewer distinct profiles than clusters.
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-6, solver="row"
        ).fit(profiles)

    models = run_concurrently(
        views.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).selectExpr(
        "postcode", "view_count", "prediction AS cluster_id"
    )
