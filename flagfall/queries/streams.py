"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.queries.demand import DAILY_TRIPS_SQL, ZONE_BUSY_SPELLS_SQL
from flagfall.queries.folder import table_path
from flagfall.queries.sql_terms import (
    TRIPS_WITH_ZONES,
    RECORD_REVENUE,
    RECORDS,
    REVENUE,
    SUSPICIOUS,
)
from flagfall.schema import RIDE_KEYS
from flagfall.storage.scratch import create_scratch_path
from flagfall.streaming import alerts, ingest, matching, summaries

SUSPICIOUS_ALERTS_SQL = f"""
    SELECT
        vendorid, tpep_pickup_datetime, pulocationid, zone, borough,
        fare_amount, trip_distance, passenger_count
    FROM {TRIPS_WITH_ZONES}
    WHERE {SUSPICIOUS}
"""


def stream_suspicious_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per suspicious trip, enriched with its zone name."""
    input_paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    return alerts.stream_alerts(
        spark, *input_paths, create_scratch_path(spark, "alerts")
    )


INGESTED_TOTALS_SQL = f"""
    SELECT date AS day_text, zone, count(*) AS trip_count, {RECORD_REVENUE} AS revenue
    FROM {RECORDS}
    GROUP BY ALL
"""


def stream_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of raw lines and return trip counts and revenue by day and zone."""
    output_path = create_scratch_path(spark, "ingest")
    return ingest.stream_records(spark, table_path(data_dir, "trip_lines"), output_path)


TIMED_MOVING_AVG_SQL = f"""
    SELECT *, avg(daily_trips) OVER centred AS moving_avg
    FROM ({DAILY_TRIPS_SQL})
    WHERE trip_date IS NOT NULL
    WINDOW centred AS (ORDER BY trip_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""


def stream_daily_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily trip counts and their moving average, including late-arriving trips."""
    output_path = create_scratch_path(spark, "daily-demand")
    return summaries.stream_daily_demand(
        spark, table_path(data_dir, "trips"), output_path
    )


HOURLY_ZONE_TOTALS_SQL = f"""
    SELECT
        pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        count(*) AS trip_count, {REVENUE} AS revenue, count(*) FILTER ({SUSPICIOUS}) AS fraud_count
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
"""


def stream_zone_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain trip counts, revenue and suspicious trip counts by pickup zone and hour."""
    output_path = create_scratch_path(spark, "hourly-totals")
    return summaries.stream_hourly_totals(
        spark, table_path(data_dir, "trips"), output_path
    )


STORED_SPELLS_SQL = ZONE_BUSY_SPELLS_SQL


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming pickups into periods of continuous activity for each zone."""
    output_path = create_scratch_path(spark, "spells")
    return summaries.stream_busy_spells(
        spark, table_path(data_dir, "trips"), output_path
    )


DISTINCT_TRIPS_SQL = "SELECT * FROM trips UNION SELECT * FROM next_trips"


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records within and across the `trips` and `next_trips` datasets."""
    input_glob = table_path(data_dir, "{trips,next_trips}")
    return matching.stream_distinct_trips(
        spark, input_glob, create_scratch_path(spark, "distinct-trips")
    )


REFUNDED_CHARGES_SQL = f"""
    SELECT DISTINCT {", ".join(RIDE_KEYS)}, charge.total_amount AS amount
    FROM trips AS charge JOIN trips AS refund USING ({", ".join(RIDE_KEYS)})
    WHERE charge.total_amount > 0 AND refund.total_amount = -charge.total_amount
"""


def stream_refunded_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges that have a matching refund, regardless of arrival order."""
    output_path = create_scratch_path(spark, "refunded")
    return matching.stream_refunded_charges(
        spark, table_path(data_dir, "trips"), output_path
    )
