"""Queries on suspicious trips: fare over 50, distance under a mile and at least one passenger."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.rules import LOOSE_RULE
from flagfall.operators import screening
from flagfall.queries.folder import load_trips
from flagfall.queries.sql_terms import PICKUP_DATE, SUSPICIOUS

SUSPICIOUS_TRIPS_SQL = f"SELECT * FROM trips WHERE {SUSPICIOUS}"


def suspicious_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potentially fraudulent trips with all their columns."""
    return screening.suspicious_trips(load_trips(spark, data_dir))


SUSPICIOUS_TRIP_COUNT_SQL = (
    f"SELECT count(*) AS fraud_count FROM trips WHERE {SUSPICIOUS}"
)


def suspicious_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count potentially fraudulent trips."""
    return screening.suspicious_trip_count(load_trips(spark, data_dir))


SUSPICIOUS_LOOSE_COUNT_SQL = """
    SELECT count(*) AS fraud_count FROM trips WHERE fare_amount > 50 AND trip_distance < 1
"""


def suspicious_loose_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count potentially fraudulent trips regardless of passenger count."""
    return screening.suspicious_trip_count(load_trips(spark, data_dir), LOOSE_RULE)


SUSPICIOUS_PREVIEW_SQL = f"""
    SELECT vendorid, tpep_pickup_datetime, fare_amount, trip_distance, passenger_count
    FROM trips
    WHERE {SUSPICIOUS}
    ORDER BY
        fare_amount DESC, vendorid NULLS FIRST, tpep_pickup_datetime NULLS FIRST,
        trip_distance, passenger_count
    LIMIT 10
"""


def suspicious_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten suspicious trips with the highest fares."""
    return screening.suspicious_preview(load_trips(spark, data_dir))


SUSPICIOUS_BY_ZONE_SQL = f"""
    SELECT pulocationid, count(*) AS fraud_count, avg(fare_amount) AS avg_fraud_fare
    FROM trips
    WHERE {SUSPICIOUS}
    GROUP BY ALL
"""


def suspicious_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean fare of suspicious trips by pickup zone."""
    return screening.suspicious_by_zone(load_trips(spark, data_dir))


SORTED_SUSPICIOUS_ZONES_SQL = f"""
    {SUSPICIOUS_BY_ZONE_SQL} ORDER BY fraud_count DESC, pulocationid NULLS FIRST
"""


def sorted_suspicious_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup zones sorted by descending suspicious trip count."""
    return screening.sorted_suspicious_zones(load_trips(spark, data_dir))


SUSPICIOUS_THRESHOLD_SWEEP_SQL = """
    WITH thresholds AS (
        SELECT min_fare, unnest([0.5, 1, 2, 5])::DOUBLE AS max_distance
        FROM (SELECT unnest([20, 50, 100])::DOUBLE AS min_fare)
    )
    SELECT
        min_fare, max_distance,
        count(fare_amount) AS loose_count,
        count(*) FILTER (passenger_count > 0) AS strict_count,
        sum(if(passenger_count > 0, fare_amount, 0)::DECIMAL(18, 2))::DOUBLE AS strict_fare
    FROM thresholds LEFT JOIN trips ON fare_amount > min_fare AND trip_distance < max_distance
    GROUP BY ALL
"""


def suspicious_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged trips for twelve combinations of fare and distance thresholds."""
    return screening.suspicious_threshold_sweep(load_trips(spark, data_dir))


SUSPICIOUS_RATE_BY_VENDOR_DAY_SQL = f"""
    WITH counts AS (
        SELECT
            vendorid, {PICKUP_DATE} AS trip_date,
            count(*) AS trip_count, count(*) FILTER ({SUSPICIOUS}) AS fraud_count
        FROM trips
        GROUP BY ALL
    )
    SELECT
        *,
        fraud_count / trip_count AS fraud_rate,
        (
            SELECT sum(other.fraud_count) / sum(other.trip_count)
            FROM counts AS other
            WHERE other.trip_date IS NOT DISTINCT FROM own.trip_date
                AND other.vendorid IS DISTINCT FROM own.vendorid
        ) AS others_rate
    FROM counts AS own
"""


def suspicious_rate_by_vendor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter vendor's daily suspicious trip rate with that of all other vendors."""
    return screening.suspicious_rate_by_vendor_day(load_trips(spark, data_dir))


SUSPICIOUS_HOTSPOTS_SQL = f"""
    SELECT
        pulocationid, count(*) AS trip_count, count(*) FILTER ({SUSPICIOUS}) AS fraud_count,
        fraud_count / trip_count AS fraud_rate,
        (fraud_count + 4.5 - 3 * sqrt(fraud_count * (1 - fraud_rate) + 2.25)) / (trip_count + 9)
            AS rate_floor,
        sum(fraud_count) OVER () / sum(trip_count) OVER () AS city_rate,
        rate_floor > city_rate AS is_hotspot
    FROM trips
    GROUP BY pulocationid
"""


def suspicious_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pickup zones whose suspicious trip rate is significantly above the citywide rate."""
    return screening.suspicious_hotspots(load_trips(spark, data_dir))
