"""Queries on tips as a percentage of the fare, for trips with a positive fare."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import tips
from flagfall.queries.folder import load_trips
from flagfall.queries.sql_terms import TIP_PCT

ZONE_TIP_PCT_SQL = f"""
    SELECT pulocationid, {TIP_PCT} AS tip_pct, count(*) AS trip_count
    FROM trips
    WHERE fare_amount > 0
    GROUP BY ALL
"""


def zone_tip_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip percentage by pickup zone."""
    return tips.zone_tip_pct(load_trips(spark, data_dir))


TIP_PCT_TRIP_MEAN_SQL = f"SELECT {TIP_PCT} AS overall_avg FROM trips"


def tip_pct_trip_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean tip percentage, weighting each trip equally."""
    return tips.mean_tip_pct(load_trips(spark, data_dir), "trip")


TIP_PCT_ZONE_MEAN_SQL = f"SELECT avg(tip_pct) AS overall_avg FROM ({ZONE_TIP_PCT_SQL})"


def tip_pct_zone_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean tip percentage, weighting each zone equally."""
    return tips.mean_tip_pct(load_trips(spark, data_dir), "zone")


ZONES_ABOVE_TRIP_MEAN_TIP_SQL = f"""
    SELECT *
    FROM (SELECT *, ({TIP_PCT_TRIP_MEAN_SQL}) AS overall_avg FROM ({ZONE_TIP_PCT_SQL}))
    WHERE tip_pct > overall_avg
    ORDER BY tip_pct DESC, pulocationid NULLS FIRST
"""


def zones_above_trip_mean_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup zones whose tip percentage exceeds the mean across trips."""
    return tips.zones_above_mean_tip(load_trips(spark, data_dir), "trip")


ZONES_ABOVE_ZONE_MEAN_TIP_SQL = f"""
    SELECT *
    FROM (SELECT *, ({TIP_PCT_ZONE_MEAN_SQL}) AS overall_avg FROM ({ZONE_TIP_PCT_SQL}))
    WHERE tip_pct > overall_avg
    ORDER BY tip_pct DESC, pulocationid NULLS FIRST
"""


def zones_above_zone_mean_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup zones whose tip percentage exceeds the mean across zones."""
    return tips.zones_above_mean_tip(load_trips(spark, data_dir), "zone")
