"""Queries that write an initial delivery and then load the next one incrementally."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans import compaction, deliveries
from flagfall.queries.folder import table_path, load_trips
from flagfall.queries.sql_terms import PICKUP_DATE, REVENUE
from flagfall.schema import TRIP_SCHEMA
from flagfall.sources.parquet import with_pickup_date, write_trips_by_date
from flagfall.storage.days import day_partitioned_writer
from flagfall.storage.scratch import create_scratch_path

_SAME_RECORD_CONDITION = " AND ".join(
    f"trips.{name} IS NOT DISTINCT FROM next_trips.{name}" for name in TRIP_SCHEMA.names
)
MERGE_NEXT_DELIVERY_SQL = f"""
    WITH fates(pickup_date, fate) AS (
        SELECT {PICKUP_DATE}, 'stored' FROM trips
        UNION ALL
        SELECT {PICKUP_DATE}, if(EXISTS (FROM trips WHERE {_SAME_RECORD_CONDITION}), 'skipped', 'added')
        FROM next_trips
    )
    SELECT
        pickup_date,
        count(*) FILTER (fate = 'stored') AS stored_count,
        count(*) FILTER (fate = 'added') AS added_count,
        count(*) FILTER (fate = 'skipped') AS skipped_count,
        count(*) FILTER (fate <> 'skipped') AS trip_count
    FROM fates
    GROUP BY ALL
"""


def merge_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next delivery, handling late and resent rows, and return counts per partition."""
    dataset_path = create_scratch_path(spark, "trips-by-date")
    write_trips_by_date(load_trips(spark, data_dir), dataset_path)
    return deliveries.merge_delivery(
        spark, table_path(data_dir, "next_trips"), dataset_path
    )


UPSERT_DAILY_ZONE_TOTALS_SQL = f"""
    SELECT
        {PICKUP_DATE} AS trip_date, pulocationid, count(*) AS trip_count, {REVENUE} AS revenue,
        if(bool_and(is_next), 'inserted', if(bool_or(is_next), 'updated', 'unchanged')) AS outcome
    FROM (SELECT *, false AS is_next FROM trips UNION ALL SELECT *, true FROM next_trips)
    GROUP BY ALL
"""


def upsert_daily_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both deliveries and return daily pickup zone totals with each row's latest outcome."""
    totals_path = create_scratch_path(spark, "daily-zone-totals")
    initial_path = table_path(data_dir, "trips")
    next_path = table_path(data_dir, "next_trips")
    deliveries.upsert_daily_zone_totals(
        spark, initial_path, totals_path, delivery="trips"
    )
    return deliveries.upsert_daily_zone_totals(
        spark, next_path, totals_path, delivery="next_trips"
    )


def compact_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both deliveries, compact small files and return a summary per date partition."""
    dataset_path = create_scratch_path(spark, "trips-by-date")
    for name in ("trips", "next_trips"):
        trips = with_pickup_date(load_trips(spark, data_dir, name))
        day_partitioned_writer(trips, "pickup_date").mode("append").parquet(
            dataset_path
        )
    return compaction.compact_trips(spark, dataset_path)
