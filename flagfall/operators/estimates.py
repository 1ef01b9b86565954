"""Approximate aggregates from sketches and samples whose size is independent of trip volume."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.money import money_mean
from flagfall.functions.rules import has_route
from flagfall.functions.times import pickup_date
from flagfall.joins import broadcast_if_small, join_null_safe
from flagfall.schema import PICKUP_TIME, ROUTE_KEYS
from flagfall.storage.scratch import materialize

# 2^14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def approx_distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate the distinct route count for each date and its trailing seven-day window.

    Weekly estimates merge the daily HyperLogLog sketches, so the trips are scanned only once.
    """
    valid_trips = trips.filter(has_route() & F.col(PICKUP_TIME).isNotNull())
    daily_sketches = valid_trips.groupBy(pickup_date().alias("day")).agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), _HLL_LG_CONFIG_K).alias("routes"),
    )
    exploded = daily_sketches.withColumn(
        "trip_date", F.explode(F.sequence("day", F.date_add("day", 6)))
    )
    is_same_day = exploded.day == exploded.trip_date
    estimates = exploded.groupBy("trip_date").agg(
        F.max(F.when(is_same_day, exploded.trips)).alias("trip_count"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("routes"))).alias("day_routes"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("week_routes"),
    )
    days_with_trips = estimates.filter(estimates.trip_count.isNotNull())
    return days_with_trips.withColumn(
        "week_routes", F.greatest("day_routes", "week_routes")
    )


def sample_per_zone(
    trips: DataFrame, size: int, seed: int = 0, margin: float = 8.0
) -> DataFrame:
    """Sample `size` trips per pickup zone (all, if it has fewer), uniformly without replacement.

    The trips with the lowest random draws are selected. To avoid shuffling the rest, draws are
    prefiltered at `margin` standard deviations above the zone's expected cutoff. If any zone is
    undersampled, the threshold is doubled and sampling is retried. Adds `zone_trips`, the zone's
    total trip count.
    """
    zone_counts = trips.groupBy("pulocationid").agg(F.count("*").alias("zone_trips"))
    zone_counts = materialize(zone_counts, "zone-sizes")
    target_count = (
        zone_counts.agg(F.sum(F.least("zone_trips", F.lit(size)))).first()[0] or 0
    )
    draws = trips.withColumn("draw", F.rand(seed))
    draws = join_null_safe(
        draws, broadcast_if_small(zone_counts), ["pulocationid"], "inner"
    )
    rank = F.row_number().over(Window.partitionBy("pulocationid").orderBy("draw"))
    threshold = size + margin * (math.sqrt(size) + margin)
    while True:
        candidates = draws.filter(draws.draw * draws.zone_trips < threshold).withColumn(
            "place", rank
        )
        sample = materialize(
            candidates.filter(candidates.place <= size).drop("draw", "place"), "sample"
        )
        if sample.count() == target_count:
            return sample
        threshold *= 2


def zone_fare_estimates(sample: DataFrame) -> DataFrame:
    """Return each zone's trip count, sample size and estimated mean fare from `sample_per_zone`."""
    return sample.groupBy("pulocationid").agg(
        F.max("zone_trips").alias("trip_count"),
        F.count("*").alias("sample_count"),
        money_mean("fare_amount").alias("estimated_avg_fare"),
    )
