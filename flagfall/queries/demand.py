"""Queries on demand over time."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import demand, timeline
from flagfall.plans.report import REPORT_DAYS
from flagfall.queries.folder import DELIVERY_MONTH, load_trips, load_zones
from flagfall.queries.sql_terms import TRIPS_WITH_ZONES, PICKUP_DATE, REVENUE

DAILY_TRIPS_SQL = f"""
    SELECT {PICKUP_DATE} AS trip_date, count(*) AS daily_trips FROM trips GROUP BY ALL
"""


def daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup date."""
    return demand.daily_trips(load_trips(spark, data_dir))


DAILY_MOVING_AVG_SQL = f"""
    SELECT *, avg(daily_trips) OVER centred AS moving_avg
    FROM ({DAILY_TRIPS_SQL})
    WINDOW centred AS (ORDER BY trip_date NULLS FIRST ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""


def daily_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts with a centred seven-row moving average."""
    return demand.daily_moving_avg(load_trips(spark, data_dir))


FIRST_DAYS_MOVING_AVG_SQL = (
    f"{DAILY_MOVING_AVG_SQL} ORDER BY trip_date NULLS FIRST LIMIT 10"
)


def first_days_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and their moving average for the first ten dates."""
    return demand.first_days_moving_avg(load_trips(spark, data_dir))


TRIPS_ON_DAYS_SQL = f"""
    SELECT pickup_date, (SELECT count(*) FROM trips WHERE {PICKUP_DATE} = pickup_date) AS trip_count
    FROM (VALUES (DATE '2024-01-01'), (DATE '2024-01-15')) AS days(pickup_date)
"""


def trips_on_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips on 1 and 15 January 2024 directly from the source table."""
    return demand.trips_on_days(load_trips(spark, data_dir), REPORT_DAYS)


ZONE_DAILY_TREND_SQL = f"""
    WITH january AS (
        SELECT pulocationid, {PICKUP_DATE} AS trip_date, count(*) AS trips
        FROM trips
        WHERE pulocationid IS NOT NULL AND trip_date BETWEEN '2024-01-01' AND '2024-01-31'
        GROUP BY ALL
    ), calendar AS (
        SELECT pulocationid, DATE '2024-01-01' + unnest(range(31))::INT AS trip_date
        FROM (SELECT DISTINCT pulocationid FROM january)
    )
    SELECT
        pulocationid, trip_date, coalesce(trips, 0) AS daily_trips,
        avg(daily_trips) OVER (in_order ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS moving_avg,
        daily_trips - lag(daily_trips, 7) OVER in_order AS week_change
    FROM calendar LEFT JOIN january USING (pulocationid, trip_date)
    WINDOW in_order AS (PARTITION BY pulocationid ORDER BY trip_date)
"""


def zone_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's daily trips per zone, with moving average and week-over-week change."""
    return demand.zone_daily_trend(load_trips(spark, data_dir), DELIVERY_MONTH)


WEEKDAY_HOUR_DEMAND_SQL = f"""
    SELECT
        borough,
        isodow(tpep_pickup_datetime)::INT AS weekday,
        hour(tpep_pickup_datetime)::INT AS pickup_hour,
        count(*) AS trip_count,
        trip_count / sum(trip_count) OVER (PARTITION BY borough) AS trip_share,
        avg(fare_amount) FILTER (fare_amount > 0) AS avg_fare
    FROM {TRIPS_WITH_ZONES}
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY borough, weekday, pickup_hour
"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and fares by borough, weekday and hour for shift planning."""
    return demand.weekday_hour_demand(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


ZONE_HOURLY_BALANCE_SQL = """
    WITH events(zone_id, time, leaves) AS (
        SELECT pulocationid, tpep_pickup_datetime, true FROM trips
        UNION ALL SELECT dolocationid, tpep_dropoff_datetime, false FROM trips
    )
    SELECT
        zone_id, date_trunc('hour', time) AS hour_start,
        count(*) FILTER (leaves) AS pickup_count, count(*) FILTER (NOT leaves) AS dropoff_count,
        dropoff_count - pickup_count AS net_inflow,
        sum(net_inflow) OVER (PARTITION BY zone_id ORDER BY hour_start)::BIGINT AS running_inflow
    FROM events
    WHERE zone_id IS NOT NULL AND time IS NOT NULL
    GROUP BY zone_id, hour_start
"""


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and cumulative net cab inflow (drop-offs minus pickups) per zone."""
    return timeline.zone_hourly_balance(load_trips(spark, data_dir))


_PICKUP_GAPS = """(
    SELECT *, epoch_us(time) - epoch_us(lag(time) OVER in_order) AS gap_us
    FROM (SELECT pulocationid, tpep_pickup_datetime AS time, total_amount FROM trips)
    WHERE pulocationid IS NOT NULL AND time IS NOT NULL
    WINDOW in_order AS (PARTITION BY pulocationid ORDER BY time)
)"""
ZONE_PICKUP_GAPS_SQL = f"""
    SELECT
        pulocationid, time::DATE AS trip_date, count(*) AS gap_count,
        avg(gap_us) / 1e6 AS avg_gap_seconds, max(gap_us) / 1e6 AS max_gap_seconds,
        count(*) FILTER (gap_us > 600000000) AS long_gap_count
    FROM {_PICKUP_GAPS}
    WHERE gap_us IS NOT NULL
    GROUP BY ALL
"""


def zone_pickup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time between consecutive pickups per zone and day."""
    return timeline.zone_pickup_gaps(load_trips(spark, data_dir))


ZONE_BUSY_SPELLS_SQL = f"""
    WITH numbered AS (
        SELECT *, sum(if(gap_us > 600000000, 1, 0)) OVER in_order AS spell
        FROM {_PICKUP_GAPS}
        WINDOW in_order AS (PARTITION BY pulocationid ORDER BY time)
    )
    SELECT
        pulocationid, min(time) AS first_pickup, max(time) AS last_pickup,
        count(*) AS trip_count, {REVENUE} AS revenue
    FROM numbered
    GROUP BY pulocationid, spell
"""


def zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups, starting a new session after a gap of over ten minutes."""
    return timeline.zone_busy_spells(load_trips(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = """
    WITH rides AS (
        FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    ), events(time, change) AS (
        SELECT tpep_pickup_datetime, 1 FROM rides
        UNION ALL SELECT tpep_dropoff_datetime, -1 FROM rides
    )
    SELECT time::DATE AS trip_date, level AS peak_trips, time AS peak_time
    FROM (SELECT *, sum(change) OVER (ORDER BY time)::BIGINT AS level FROM events)
    WHERE change = 1
    QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY level DESC, time) = 1
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, which is the required fleet size."""
    return timeline.peak_concurrent_trips(load_trips(spark, data_dir))
