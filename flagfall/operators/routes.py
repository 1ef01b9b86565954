"""Route and speed statistics. A route is an ordered pair of pickup and drop-off zone."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.money import cents
from flagfall.functions.rules import (
    has_fare,
    has_plausible_duration,
    has_route,
    positive_or_null,
)
from flagfall.functions.times import HOUR_SECONDS, ends_after_start, trip_seconds
from flagfall.joins import broadcast_if_small
from flagfall.operators.ranking import MEDIAN, exact_quantiles
from flagfall.operators.zones import with_zone_names
from flagfall.schema import PICKUP_TIME, ROUTE_KEYS
from flagfall.storage.scratch import materialize


def trips_by_route(trips: DataFrame) -> DataFrame:
    """Return the `trip_count` per route."""
    return (
        trips.filter(has_route())
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("trip_count"))
    )


def zone_flows(trips: DataFrame) -> DataFrame:
    """Return `trips_by_route`, adding a self-loop with 0 trips for each zone that lacks one."""
    route = F.struct(*ROUTE_KEYS, "trip_count")
    zero_count = F.lit(0).alias("trip_count")
    self_loops = [
        F.struct(*(F.col(zone).alias(key) for key in ROUTE_KEYS), zero_count)
        for zone in ROUTE_KEYS
    ]
    routes = trips_by_route(trips).select(F.inline(F.array(route, *self_loops)))
    return routes.groupBy(*ROUTE_KEYS).agg(F.sum("trip_count").alias("trip_count"))


def heavy_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least `min_share` of all trips with a route.

    Route cardinality is low, so an exact count is as cheap as a frequent-items sketch.
    """
    routes = trips_by_route(trips)
    total_trips = routes.select(F.sum("trip_count")).scalar()
    return routes.filter(F.col("trip_count") / total_trips >= min_share)


def route_statistics(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p90 duration and the mean distance and fare per route.

    Only trips with a positive duration are included, and the means ignore non-positive values.
    """
    routes = exact_quantiles(
        trips.filter(has_route() & ends_after_start()),
        ROUTE_KEYS,
        trip_seconds(),
        {"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)},
        totals={
            "distance_sum": F.sum(positive_or_null("trip_distance")),
            "distance_count": F.count(positive_or_null("trip_distance")),
            "fare_sum": F.sum(positive_or_null("fare_amount")),
            "fare_count": F.count(positive_or_null("fare_amount")),
        },
    )
    return routes.select(
        *ROUTE_KEYS,
        "trip_count",
        "median_seconds",
        "p90_seconds",
        F.try_divide("distance_sum", "distance_count").alias("avg_distance"),
        F.try_divide("fare_sum", "fare_count").alias("avg_fare"),
    )


def route_fare_outliers(
    trips: DataFrame, factor: float = 3, min_trips: int = 10
) -> DataFrame:
    """Return the trips whose fare exceeds `factor` times the exact median fare of their route.

    Only positive fares are included, and routes with fewer than `min_trips` of them are skipped.
    """
    valid_trips = trips.filter(has_fare() & has_route())
    medians = exact_quantiles(
        valid_trips, ROUTE_KEYS, F.col("fare_amount"), {"median_fare": MEDIAN}
    )
    baselines = materialize(
        medians.filter(medians.trip_count >= min_trips), "route-fares"
    )
    with_median = valid_trips.join(broadcast_if_small(baselines), list(ROUTE_KEYS))
    return with_median.filter(
        cents("fare_amount") > factor * cents("median_fare")
    ).select(
        "vendorid",
        PICKUP_TIME,
        *ROUTE_KEYS,
        "trip_distance",
        "fare_amount",
        "median_fare",
        F.col("trip_count").alias("route_trips"),
    )


def borough_hour_speeds(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip speed percentiles by pickup borough and hour of day, at 0.1 mph resolution.

    `slow_mph` is the 10th percentile. `relative_speed` divides the median by the trip-weighted
    mean of the borough's hourly medians, so congestion shows as a value below 1. Only trips with a
    positive distance and a plausible duration are included.
    """
    valid_trips = trips.filter((F.col("trip_distance") > 0) & has_plausible_duration())
    hourly_speeds = exact_quantiles(
        with_zone_names(valid_trips, zones, ["borough"]).withColumn(
            "pickup_hour", F.hour(PICKUP_TIME)
        ),
        ["borough", "pickup_hour"],
        F.rint(F.col("trip_distance") * (10 * HOUR_SECONDS) / trip_seconds()) / 10,
        {"median_mph": MEDIAN, "slow_mph": Fraction(1, 10)},
    )
    borough_window = Window.partitionBy("borough")
    weighted_sum = F.sum(hourly_speeds.median_mph * hourly_speeds.trip_count).over(
        borough_window
    )
    baseline_mph = weighted_sum / F.sum("trip_count").over(borough_window)
    return hourly_speeds.withColumn(
        "relative_speed", F.try_divide("median_mph", baseline_mph)
    )
