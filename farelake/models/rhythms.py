"""Clustering of pickup locations by hourly demand profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.bronze import valid_trips
from farelake.overlap import run_concurrently
from farelake.schemas import PICKUP
from farelake.scratch import checkpoint

_HOURS = range(24)
_PROFILES_PER_TASK = 100_000


def build_hourly_profiles(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return `trip_count` and `profile` (24 hourly shares) per location with enough pickups."""
    pickups = valid_trips(trips.filter(F.col("pulocationid").isNotNull()))
    shares_sql = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    return (
        pickups.withColumn("hour", F.hour(PICKUP))
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("trip_count"),
            F.expr(f"array({shares_sql})").alias("profile"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Cluster locations with k-means, using each cluster's minimum location id as `cluster_id`.

    `squared_distance` is measured from a location's profile to its cluster's unweighted centroid.
    """
    profiles = checkpoint(profiles)
    assignments = checkpoint(
        profiles.join(
            _label_distinct_profiles(profiles, num_clusters, num_runs), "profile"
        )
    )
    centroids = assignments.groupBy("label").agg(
        F.min("pulocationid").alias("cluster_id"),
        F.expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})").alias(
            "centre"
        ),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(centroids, "label").select(
        "pulocationid",
        "trip_count",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )


def _label_distinct_profiles(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    """Assign a cluster `label` to each distinct profile."""
    distinct_profiles = profiles.groupBy("profile").agg(
        F.min("pulocationid").alias("label"), F.count("*").alias("weight")
    )
    profile_count = distinct_profiles.count()
    if profile_count <= num_clusters:
        return distinct_profiles.drop("weight")

    # k-means initialisation depends on partitioning and row order, so make both deterministic.
    points = checkpoint(
        distinct_profiles.repartition(1 + profile_count // _PROFILES_PER_TASK, "label")
        .sortWithinPartitions("label")
        .withColumn("features", array_to_vector(F.col("profile")))
    )
    labelled = _fit_best_kmeans(points, num_clusters, num_runs).transform(points)
    return labelled.select("profile", F.col("prediction").alias("label"))


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters."""
    kmeans = KMeans(k=num_clusters, weightCol="weight", maxIter=100, tol=1e-9)
    fit_jobs = [
        partial(kmeans.copy().setSeed(seed).fit, points) for seed in range(num_runs)
    ]
    models = run_concurrently(points.sparkSession, *fit_jobs)
    for model in sorted(models, key=lambda m: round(m.summary.trainingCost, 9)):
        if all(model.summary.clusterSizes):
            return model
    # Fall back to distinct data points as centroids, so every cluster has at least one point.
    return kmeans.setInitMode("random").setMaxIter(0).fit(points)
