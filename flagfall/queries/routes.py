"""Queries on zone-to-zone routes and the route graph."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import flow_rank, network, routes
from flagfall.queries.folder import load_trips, load_zones
from flagfall.queries.sql_terms import HAS_ROUTE, TRIPS_WITH_ZONES, DURATION_SECONDS

ROUTE_STATISTICS_SQL = f"""
    SELECT
        pulocationid, dolocationid, count(*) AS trip_count,
        list_sort(list({DURATION_SECONDS}))[(trip_count + 1) // 2] AS median_seconds,
        list_sort(list({DURATION_SECONDS}))[(9 * trip_count + 9) // 10] AS p90_seconds,
        avg(trip_distance) FILTER (trip_distance > 0) AS avg_distance,
        avg(fare_amount) FILTER (fare_amount > 0) AS avg_fare
    FROM trips
    WHERE {HAS_ROUTE} AND tpep_dropoff_datetime > tpep_pickup_datetime
    GROUP BY pulocationid, dolocationid
"""


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p90 duration, mean distance and mean fare for each route."""
    return routes.route_statistics(load_trips(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
    WITH charged AS (
        FROM trips WHERE fare_amount > 0
    ), usual AS (
        SELECT
            pulocationid, dolocationid, count(*) AS route_trips,
            list_sort(list(fare_amount))[(route_trips + 1) // 2] AS median_fare
        FROM charged
        GROUP BY pulocationid, dolocationid
    )
    SELECT
        vendorid, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
        median_fare, route_trips
    FROM charged JOIN usual USING (pulocationid, dolocationid)
    WHERE route_trips >= 10 AND fare_amount::DECIMAL(18, 2) > 3 * median_fare::DECIMAL(18, 2)
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare exceeds three times the median for their route."""
    return routes.route_fare_outliers(load_trips(spark, data_dir))


BOROUGH_HOUR_SPEEDS_SQL = f"""
    WITH speeds AS (
        SELECT
            borough, hour(tpep_pickup_datetime)::INT AS pickup_hour, {DURATION_SECONDS} AS seconds,
            round_even(trip_distance * 36000 / seconds, 0) / 10 AS mph
        FROM {TRIPS_WITH_ZONES}
        WHERE trip_distance > 0 AND seconds BETWEEN 1 AND 10800
    ), hours AS (
        SELECT
            borough, pickup_hour, count(*) AS trip_count,
            list_sort(list(mph))[(trip_count + 1) // 2] AS median_mph,
            list_sort(list(mph))[(trip_count + 9) // 10] AS slow_mph
        FROM speeds
        GROUP BY borough, pickup_hour
    )
    SELECT
        *,
        median_mph * sum(trip_count) OVER alike / nullif(sum(median_mph * trip_count) OVER alike, 0)
            AS relative_speed
    FROM hours
    WINDOW alike AS (PARTITION BY borough)
"""


def borough_hour_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip speed statistics by pickup borough and hour of day."""
    return routes.borough_hour_speeds(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


HEAVY_ROUTES_SQL = f"""
    SELECT pulocationid, dolocationid, count(*) AS estimated_trips
    FROM trips
    WHERE {HAS_ROUTE}
    GROUP BY pulocationid, dolocationid
    QUALIFY 500 * estimated_trips >= sum(estimated_trips) OVER ()
"""


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with at least 1 in 500 trips. Despite its name, `estimated_trips` is exact."""
    heavy_hitters = routes.heavy_routes(load_trips(spark, data_dir))
    return heavy_hitters.withColumnRenamed("trip_count", "estimated_trips")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by how often a random walk over passenger flows visits them."""
    return flow_rank.zone_flow_rank(load_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with few direct trips."""
    return network.zone_fastest_paths(load_trips(spark, data_dir))


ZONE_MARKETS_SQL = """
    WITH RECURSIVE flows AS (
        SELECT pulocationid, dolocationid, count(*) AS trips
        FROM trips
        WHERE pulocationid <> dolocationid
        GROUP BY ALL
    ), links AS (
        SELECT
            pulocationid AS zone_id,
            first(dolocationid ORDER BY trips DESC, dolocationid) AS top_destination
        FROM flows
        GROUP BY ALL
    ), neighbours(one, other) AS (
        FROM links UNION SELECT top_destination, zone_id FROM links
    ), reachable(zone_id, member) AS (
        SELECT DISTINCT id, id FROM (SELECT unnest([pulocationid, dolocationid]) AS id FROM flows)
        UNION SELECT zone_id, other FROM reachable JOIN neighbours ON member = one
    )
    SELECT zone_id, top_destination, min(member) AS market_id, count(*) AS market_size
    FROM reachable LEFT JOIN links USING (zone_id)
    GROUP BY ALL
"""


def zone_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets: the connected components formed by linking each zone to its top destination."""
    return network.zone_markets(load_trips(spark, data_dir))
