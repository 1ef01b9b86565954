"""Jobs that maintain the zone lookup table."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.zones import upsert_zone_lookup, pickups_by_zone
from flagfall.sources.parquet import read_trips, save_table
from flagfall.sources.zones import read_zone_updates, read_zones, read_zones_by_header
from flagfall.storage.files import check_locations


def load_zone_lookup(spark: SparkSession, zones_path: str, output: str) -> DataFrame:
    """Validate a lookup CSV, resolving its columns by name, and save it as a typed table."""
    check_locations(spark, [zones_path], output)
    return save_table(read_zones_by_header(spark, zones_path), output)


def refresh_zone_lookup(
    spark: SparkSession,
    zones_path: str,
    edition_path: str,
    trips_path: str,
    output: str,
) -> DataFrame:
    """Save the lookup with CSV updates upserted; return each zone's outcome and pickup count."""
    check_locations(spark, [zones_path, edition_path, trips_path], output)
    pickups = pickups_by_zone(read_trips(spark, trips_path)).toDF(
        "locationid", "pickup_count"
    )
    zones = read_zones(spark, zones_path)
    updates = read_zone_updates(spark, edition_path)
    merged = upsert_zone_lookup(zones, updates)
    save_table(merged.drop("outcome"), output)
    return merged.join(pickups, "locationid", "left").fillna({"pickup_count": 0})
