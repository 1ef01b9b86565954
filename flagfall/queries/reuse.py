"""Queries that use SQL views, caching and repartitioning."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import reuse
from flagfall.plans import sql_report, views
from flagfall.queries.folder import table_path, load_trips, load_zones
from flagfall.queries.sql_terms import TRIPS_WITH_ZONES, PICKUP_DATE, REVENUE
from flagfall.storage.scratch import create_scratch_path

REVENUE_PER_ZONE_NAME_SQL = (
    f"SELECT zone, {REVENUE} AS revenue FROM {TRIPS_WITH_ZONES} GROUP BY ALL"
)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by zone name using SQL on the `taxi_trips` and `zone_lookup` views."""
    views.register_views(load_trips(spark, data_dir), load_zones(spark, data_dir))
    return views.run_statement(spark, "zone_revenue_by_name")


DATED_TRIPS_VIEW_SQL = f"SELECT *, {PICKUP_DATE} AS pickup_date FROM trips"


def dated_trips_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with their pickup date from the `taxi_partitioned` view."""
    views.register_views(load_trips(spark, data_dir))
    return spark.table("taxi_partitioned")


EXPENSIVE_TRIP_COUNTS_SQL = """
    SELECT count(*) AS trip_count, count(*) FILTER (trip_distance > 5) AS long_trip_count
    FROM trips
    WHERE fare_amount > 20
"""


def cached_subset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache trips with a fare over 20, then count all of them and those over five miles."""
    return reuse.cached_subset_counts(load_trips(spark, data_dir))


def cached_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same counts as `cached_subset_counts` using SQL on the `cached_trips` table."""
    views.register_views(load_trips(spark, data_dir))
    return views.cached_table_counts(spark)


LONG_EXPENSIVE_TRIPS_SQL = f"""
    SELECT trips.*, zone, borough FROM {TRIPS_WITH_ZONES} WHERE fare_amount > 20 AND trip_distance > 5
"""


def cached_trips_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query `cached_trips` for long, expensive trips and join them to the zone lookup."""
    query = """
        SELECT cached_trips.*, zone, borough
        FROM cached_trips LEFT JOIN zone_lookup ON pulocationid = locationid
        WHERE trip_distance > 5
    """
    input_paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    return sql_report.run_sql(
        spark, *input_paths, query, create_scratch_path(spark, "answer")
    )


REPARTITIONED_COUNTS_SQL = """
    SELECT unnest([4, 8, 16]) AS partitions, count(*) AS trip_count
    FROM trips
    WHERE fare_amount > 20
"""


def repartitioned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with a fare over 20 after repartitioning into 4, 8 and 16 partitions."""
    return reuse.repartitioned_counts(load_trips(spark, data_dir))
