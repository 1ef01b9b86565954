"""Revenue queries. Revenue is the sum of `total_amount`, net of refunds."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import revenue
from flagfall.queries.files import parse_trip_lines, parse_zone_lines
from flagfall.queries.folder import load_trips, load_zones
from flagfall.queries.sql_terms import (
    TRIPS_WITH_ZONES,
    PICKUP_DATE,
    RECORD_REVENUE,
    RECORDS,
    REVENUE,
    ZONE_NAMES,
)
from flagfall.sources.trip_records import as_trips

REVENUE_BY_ZONE_SQL = (
    f"SELECT pulocationid, {REVENUE} AS revenue FROM trips GROUP BY ALL"
)


def revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by pickup zone ID."""
    return revenue.revenue_by_zone(load_trips(spark, data_dir))


ZONE_PAYMENT_REVENUE_SQL = f"""
    SELECT
        pulocationid, payment_type,
        {REVENUE} AS revenue, count(*) AS trip_count, avg(total_amount) AS avg_fare
    FROM trips
    GROUP BY ALL
"""


def zone_payment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and trip counts by pickup zone and payment type."""
    return revenue.zone_payment_revenue(load_trips(spark, data_dir))


TOP_ZONE_PAYMENTS_SQL = f"""
    {ZONE_PAYMENT_REVENUE_SQL}
    ORDER BY revenue DESC NULLS LAST, pulocationid NULLS FIRST, payment_type NULLS FIRST
    LIMIT 10
"""


def top_zone_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (pickup zone, payment type) pairs by revenue."""
    return revenue.top_zone_payments(load_trips(spark, data_dir))


ZONE_REVENUE_BY_ID_SQL = f"""
    SELECT pulocationid, zone, borough, {REVENUE} AS revenue
    FROM {TRIPS_WITH_ZONES}
    GROUP BY ALL
    ORDER BY revenue DESC NULLS LAST, pulocationid NULLS FIRST
"""


def zone_revenue_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup zones with their names and boroughs, sorted by descending revenue."""
    return revenue.zone_revenue_by_id(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


ZONE_REVENUE_BY_ID_UNHINTED_SQL = f"""
    SELECT pulocationid, zone, {REVENUE} AS revenue FROM {TRIPS_WITH_ZONES} GROUP BY ALL
"""


def zone_revenue_by_id_unhinted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and revenue for each pickup zone ID, without using a join hint."""
    return revenue.zone_revenue_by_id_unhinted(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


ZONE_REVENUE_BY_NAME_BOROUGH_SQL = f"""
    SELECT zone, borough, {REVENUE} AS revenue
    FROM {TRIPS_WITH_ZONES}
    GROUP BY ALL
    ORDER BY revenue DESC NULLS LAST, zone NULLS FIRST, borough NULLS FIRST
"""


def zone_revenue_by_name_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by zone name and borough, highest first."""
    trips = load_trips(spark, data_dir)
    zones = load_zones(spark, data_dir)
    return revenue.zone_revenue_by_name_borough(trips, zones)


ZONE_REVENUE_BY_NAME_SQL = (
    f"SELECT zone, {REVENUE} AS revenue FROM {TRIPS_WITH_ZONES} GROUP BY ALL"
)


def zone_revenue_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by zone name, regardless of borough."""
    return revenue.zone_revenue_by_name(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


ZONE_REVENUE_DEFAULT_LABEL_SQL = f"""
    SELECT zone_id, coalesce(zone, 'Unknown') AS zone, revenue
    FROM (SELECT zone AS zone_id, {RECORD_REVENUE} AS revenue FROM {RECORDS} GROUP BY ALL)
    LEFT JOIN {ZONE_NAMES} ON zone_id = locationid
    ORDER BY revenue DESC, zone_id
"""


def zone_revenue_default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by revenue from the raw files, defaulting missing names to `Unknown`."""
    trips = as_trips(parse_trip_lines(spark, data_dir))
    return revenue.zone_revenue_default_label(trips, parse_zone_lines(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
    SELECT
        (3 - bit_count(grouping(borough, pulocationid, payment_type)))::INT AS depth,
        borough, pulocationid, payment_type, count(*) AS trip_count, {REVENUE} AS revenue
    FROM {TRIPS_WITH_ZONES}
    GROUP BY ROLLUP (borough, pulocationid, payment_type)
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by borough, zone and payment type, including the citywide total."""
    return revenue.revenue_rollup(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


TOP_ZONES_PER_BOROUGH_DAY_SQL = f"""
    WITH totals AS (
        SELECT {PICKUP_DATE} AS trip_date, borough, pulocationid, zone, {REVENUE} AS revenue
        FROM trips JOIN zones ON pulocationid = locationid
        WHERE tpep_pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
        GROUP BY ALL
    )
    SELECT trip_date, borough, row_number() OVER best::INT AS pos, pulocationid, zone, revenue
    FROM totals
    WINDOW best AS (PARTITION BY trip_date, borough ORDER BY revenue DESC, pulocationid)
    QUALIFY pos <= 3
"""


def top_zones_per_borough_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones by revenue for each borough and day."""
    return revenue.top_zones_per_borough_day(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


BOROUGH_FLOW_MATRIX_SQL = f"""
    SELECT
        origin.borough AS from_borough, target.borough AS to_borough,
        count(*) AS trip_count, {REVENUE} AS revenue,
        trip_count / sum(trip_count) OVER (PARTITION BY from_borough) AS trip_share
    FROM trips
    LEFT JOIN zones AS origin ON pulocationid = origin.locationid
    LEFT JOIN zones AS target ON dolocationid = target.locationid
    GROUP BY from_borough, to_borough
"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and revenue by origin and destination borough."""
    return revenue.borough_flow_matrix(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )
