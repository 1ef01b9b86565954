"""Queries on zone activity and the zone lookup table."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import zones
from flagfall.plans import lookup
from flagfall.queries.folder import table_path, load_trips, load_zones
from flagfall.queries.sql_terms import REVENUE, SUSPICIOUS, TIP_PCT, ZONE_EDITION
from flagfall.storage.scratch import create_scratch_path

PICKUPS_BY_ZONE_SQL = (
    "SELECT pulocationid, count(*) AS trip_count FROM trips GROUP BY ALL"
)


def pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup zone."""
    return zones.pickups_by_zone(load_trips(spark, data_dir))


DROPOFFS_BY_ZONE_SQL = (
    "SELECT dolocationid, count(*) AS dropoff_count FROM trips GROUP BY ALL"
)


def dropoffs_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by drop-off zone."""
    return zones.dropoffs_by_zone(load_trips(spark, data_dir))


TOP_PICKUP_ZONES_SQL = f"""
    {PICKUPS_BY_ZONE_SQL} ORDER BY trip_count DESC, pulocationid NULLS FIRST LIMIT 10
"""


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten zones with the most pickups."""
    return zones.top_pickup_zones(load_trips(spark, data_dir))


ZONE_ACTIVITY_SQL = f"""
    SELECT
        pulocationid AS zone_id, trip_count AS pickup_count, dropoff_count,
        trip_count + dropoff_count AS total_activity
    FROM ({PICKUPS_BY_ZONE_SQL}) JOIN ({DROPOFFS_BY_ZONE_SQL}) ON pulocationid = dolocationid
    ORDER BY total_activity DESC, zone_id
"""


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their combined pickup and drop-off count."""
    return zones.zone_activity(load_trips(spark, data_dir))


PICKUP_SELF_JOIN_SQL = """
    SELECT pulocationid AS zone_id, 2 * count(*) AS total_activity
    FROM trips
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
    ORDER BY total_activity DESC, zone_id
"""


def pickup_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone activity using pickup counts as a proxy for drop-off counts."""
    return zones.pickup_activity(load_trips(spark, data_dir))


ZONE_LOOKUP_COVERAGE_SQL = """
    WITH ids(zone_id) AS (
        SELECT locationid FROM zones
        UNION SELECT pulocationid FROM trips
        UNION SELECT dolocationid FROM trips
    ), counted AS (
        SELECT
            zone_id,
            zone_id IN (SELECT locationid FROM zones) AS listed,
            (SELECT count(*) FROM trips WHERE pulocationid = zone_id) AS pickup_count,
            (SELECT count(*) FROM trips WHERE dolocationid = zone_id) AS dropoff_count
        FROM ids
        WHERE zone_id IS NOT NULL
    )
    SELECT
        *,
        if(
            pickup_count > 0,
            if(dropoff_count > 0, 'both', 'pickup_only'),
            if(dropoff_count > 0, 'dropoff_only', 'never')
        ) AS seen
    FROM counted
"""


def zone_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each zone ID is in the lookup and has pickups, drop-offs, both or neither."""
    return zones.zone_lookup_coverage(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


ZONE_SCORECARD_SQL = f"""
    SELECT
        locationid, zone, borough,
        count(pulocationid) AS pickup_count,
        (SELECT count(*) FROM trips WHERE dolocationid = locationid) AS dropoff_count,
        coalesce({REVENUE}, 0) AS revenue,
        avg(fare_amount) FILTER (fare_amount > 0) AS avg_fare,
        {TIP_PCT} AS tip_pct,
        count(*) FILTER ({SUSPICIOUS}) AS fraud_count,
        rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank
    FROM zones LEFT JOIN trips ON pulocationid = locationid
    GROUP BY locationid, zone, borough
"""


def zone_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary metrics for each zone in the lookup."""
    return zones.zone_scorecard(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


REFRESH_ZONE_LOOKUP_SQL = f"""
    WITH edition AS {ZONE_EDITION}, merged AS (
        SELECT *, 'kept' AS outcome FROM zones ANTI JOIN edition USING (locationid)
        UNION ALL SELECT *, 'unchanged' FROM (FROM edition INTERSECT FROM zones)
        UNION ALL
        SELECT *, if(locationid IN (SELECT locationid FROM zones), 'updated', 'inserted')
        FROM (FROM edition EXCEPT FROM zones)
    )
    SELECT *, (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickup_count
    FROM merged
"""


def refresh_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new version of the zone lookup and report how many trips each change affects."""
    input_paths = (
        table_path(data_dir, name) for name in ("zones", "zone_lines", "trips")
    )
    return lookup.refresh_zone_lookup(
        spark, *input_paths, create_scratch_path(spark, "zones")
    )
