"""Queries on fares."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import fares
from flagfall.queries.folder import load_trips
from flagfall.queries.sql_terms import TIP_PCT, TOTAL_FARE

POSITIVE_FARE_TRIPS_SQL = "SELECT * FROM trips WHERE fare_amount > 0"


def positive_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive fare."""
    return fares.positive_fare_trips(load_trips(spark, data_dir))


FARE_THRESHOLD_COUNT_SQL = (
    "SELECT count(*) AS trip_count FROM trips WHERE fare_amount > 20"
)


def fare_threshold_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with a fare over 20."""
    return fares.fare_threshold_count(load_trips(spark, data_dir))


LONG_EXPENSIVE_COUNT_SQL = f"{FARE_THRESHOLD_COUNT_SQL} AND trip_distance > 5"


def long_expensive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with a fare over 20 and a distance over five miles."""
    return fares.long_expensive_count(load_trips(spark, data_dir))


FARE_SUMMARY_SQL = f"""
    SELECT
        {TOTAL_FARE} AS total_fare, avg(fare_amount) AS avg_fare, count(*) AS trip_count,
        max(fare_amount) AS max_fare, min(fare_amount) AS min_fare
    FROM trips
    WHERE fare_amount > 0
"""


def fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean, count, maximum and minimum of positive fares."""
    return fares.fare_summary(load_trips(spark, data_dir))


AVG_FARE_BY_PAYMENT_SQL = """
    SELECT payment_type, avg(fare_amount) AS avg_fare FROM trips GROUP BY ALL
"""


def avg_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare per payment type."""
    return fares.avg_fare_by_payment(load_trips(spark, data_dir))


FARE_DECILE_REVENUE_SQL = f"""
    WITH placed AS (
        SELECT *, 1 + 10 * (rank() OVER (ORDER BY fare_amount) - 1) // count(*) OVER () AS decile
        FROM trips
        WHERE fare_amount > 0
    )
    SELECT
        decile::INT AS decile, count(*) AS trip_count,
        min(fare_amount) AS min_fare, max(fare_amount) AS max_fare, {TOTAL_FARE} AS total_fare,
        total_fare / (SELECT {TOTAL_FARE} FROM placed) AS fare_share, {TIP_PCT} AS tip_pct
    FROM placed
    GROUP BY decile
"""


def fare_decile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fare revenue and tip percentage by fare decile."""
    return fares.fare_decile_revenue(load_trips(spark, data_dir))
