"""Cluster pickup zones by their hourly demand profiles."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.literals import nested_array_literal
from flagfall.schema import PICKUP_TIME
from flagfall.storage.scratch import materialize

_MAX_SEED_ATTEMPTS = 20


def zone_demand_clusters(
    trips: DataFrame, k: int = 4, min_trips: int = 24
) -> DataFrame:
    """Group the zones with at least `min_trips` pickups into `k` clusters using k-means.

    There are fewer clusters only if there are fewer distinct profiles. `cluster_id` is the lowest
    zone id in the cluster, and `distance` is the Euclidean distance from a profile to its centroid.
    """
    profiles = materialize(hourly_profiles(trips, min_trips), "profiles")
    k = profiles.select("profile").distinct().limit(k).count()
    if k > 1:
        features = profiles.withColumn("features", array_to_vector("profile"))
        model = _fit_without_empty_cluster(features, k)
        centroids = nested_array_literal(np.array(model.clusterCenters()))
        squared_diffs = F.zip_with(
            "profile", F.get(centroids, "prediction"), lambda a, b: (a - b) * (a - b)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        assignments = model.transform(features).withColumn("distance", distance)
    else:
        assignments = profiles.withColumns(
            {"prediction": F.lit(0), "distance": F.lit(0.0)}
        )
    cluster_id = (
        F.min("pulocationid").over(Window.partitionBy("prediction")).alias("cluster_id")
    )
    return assignments.select(
        "pulocationid", "trip_count", "profile", cluster_id, "distance"
    )


def hourly_profiles(trips: DataFrame, min_trips: int = 1) -> DataFrame:
    """Return each zone's `trip_count` and `profile`, its share of pickups by hour of day."""
    pickups = trips.dropna(subset=["pulocationid", PICKUP_TIME])
    hourly_counts = pickups.groupBy(
        "pulocationid", F.hour(PICKUP_TIME).alias("hour")
    ).count()
    zones = hourly_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trip_count"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.zeroifnull(F.try_element_at("by_hour", hour))
        / F.col("trip_count"),
    )
    eligible_zones = zones.filter(zones.trip_count >= min_trips)
    return eligible_zones.select("pulocationid", "trip_count", profile.alias("profile"))


def _fit_without_empty_cluster(features: DataFrame, k: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new seed if any cluster ends up empty."""
    for seed in range(_MAX_SEED_ATTEMPTS):
        model = KMeans(k=k, seed=seed, initSteps=k, maxIter=1000, tol=1e-12).fit(
            features
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty from each of {_MAX_SEED_ATTEMPTS} starts"
    )
