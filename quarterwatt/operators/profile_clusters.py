"""Cluster assets by their daily production profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import ColumnOrName
from quarterwatt.functions.timegrid import local_hour

NUM_CLUSTERS = 4
HOURS_PER_DAY = 24

_FIRST_ITERATIONS = 500
_MAX_ATTEMPTS = 8


def build_load_profiles(measured: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute each asset's mean load per local hour, normalized by its capacity.

    Assets without a positive capacity, or with no measurements for some hour, are dropped.
    """
    capacity = F.col("capacity_kw")
    return (
        measured.groupBy("asset_id", local_hour("delivery_start").alias("hour"))
        .agg(F.avg("measured_kw").alias("kw"))
        .groupBy("asset_id")
        .agg(F.sort_array(F.collect_list(F.struct("hour", "kw"))).alias("hours"))
        .filter(F.size("hours") == HOURS_PER_DAY)
        .join(assets.filter(capacity > 0), "asset_id")
        .select(
            "asset_id",
            F.transform("hours.kw", lambda kw: kw / capacity).alias("profile"),
        )
    )


def assign_clusters(profiles: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a ``cluster`` column to materialized profiles by running k-means to convergence.

    With at most ``clusters`` distinct profiles, each forms its own cluster. A run that leaves a
    cluster empty or hits the iteration limit is retried with more iterations and init steps.
    """
    if profiles.select("profile").distinct().count() <= clusters:
        return profiles.withColumn("cluster", F.col("profile"))
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    for attempt in range(_MAX_ATTEMPTS):
        max_iterations = _FIRST_ITERATIONS * 2**attempt
        model = KMeans(
            predictionCol="cluster",
            k=clusters,
            initSteps=2 + attempt,
            tol=0.0,
            maxIter=max_iterations,
            seed=attempt,
        ).fit(features)
        has_all_clusters = (
            all(model.summary.clusterSizes) and len(model.clusterCenters()) == clusters
        )
        if has_all_clusters and model.summary.numIter < max_iterations:
            return model.transform(features).drop("features")
    raise RuntimeError(f"k-means did not settle on {clusters} non-empty clusters")


def compute_centroids(members: DataFrame) -> DataFrame:
    """Return each cluster's id (its minimum asset id), size and mean profile."""
    profile = F.col("profile")
    return members.groupBy("cluster").agg(
        F.min("asset_id").alias("cluster_id"),
        F.count("*").alias("assets"),
        F.array(*(F.avg(profile[hour]) for hour in range(HOURS_PER_DAY))).alias(
            "mean_profile"
        ),
    )


def describe_members(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each asset's mean load, cluster id and Euclidean distance to its centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) ** 2
    )
    return members.join(F.broadcast(centroids), "cluster").select(
        "asset_id",
        (_array_sum("profile") / HOURS_PER_DAY).alias("mean_load"),
        "cluster_id",
        F.sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _array_sum(values: ColumnOrName) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
