"""Jobs that validate, quarantine and sample trips for auditing."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.estimates import sample_per_zone, zone_fare_estimates
from flagfall.operators.fares import positive_fare_trips
from flagfall.operators.quality import (
    ROUTE_NAME_COLUMNS,
    VALID,
    curated_records,
    verdicts_by_vendor,
    with_verdict,
)
from flagfall.schema import TRIP_SCHEMA
from flagfall.sources.parquet import read_trips, save_table, with_pickup_date
from flagfall.sources.zones import read_zones
from flagfall.storage.files import HadoopFileSystem, check_locations, replacing
from flagfall.tuning import unsorted_writes

# One partition directory for valid trips, plus one per failure verdict in `with_verdict`.
_VERDICT_FOLDERS = 7


def validate_delivery(
    spark: SparkSession, trips_path: str, zones_path: str, output: str, month: date
) -> DataFrame:
    """Split a monthly delivery into valid and invalid trips, and return a per-vendor report.

    Valid trips go to `<output>/valid`, and invalid ones to `<output>/quarantine` with their
    verdict. The delivery is read once and both tables are replaced together. The report is
    computed from the output tables, so it reflects what was actually written.
    """
    check_locations(spark, [trips_path, zones_path], output)
    classified = with_verdict(
        read_trips(spark, trips_path), read_zones(spark, zones_path), month
    )
    writer = classified.write.partitionBy("verdict")
    with unsorted_writes(spark, _VERDICT_FOLDERS):
        valid, quarantine = _save_by_verdict(classified, writer, output, "valid")
    return verdicts_by_vendor(
        valid.withColumn("verdict", F.lit(VALID)).unionByName(quarantine)
    )


def curate_month(
    spark: SparkSession,
    trips_paths: Sequence[str],
    zones_path: str,
    output: str,
    month: date,
) -> DataFrame:
    """Build a month's curated trips from deliveries that may overlap or contain duplicates.

    Valid, non-refunded records are deduplicated, enriched with zone names and written to
    `<output>/trips`. All other records go to `<output>/quarantine` with the reason in `verdict`.
    Both tables are partitioned by pickup date and replaced together.
    """
    check_locations(spark, [*trips_paths, zones_path], output)
    deliveries = (
        read_trips(spark, path).select(TRIP_SCHEMA.names) for path in trips_paths
    )
    raw_trips = reduce(DataFrame.union, deliveries)
    zones = read_zones(spark, zones_path)
    classified = with_pickup_date(curated_records(raw_trips, zones, month))
    # Each task already holds a contiguous range of pickup times, so it writes to few partitions.
    writer = classified.write.partitionBy("verdict", "pickup_date")
    trips, _ = _save_by_verdict(classified, writer, output, "trips")
    return trips.select(*TRIP_SCHEMA.names, "pickup_date", *ROUTE_NAME_COLUMNS)


def draw_audit_sample(
    spark: SparkSession, trips_path: str, output: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Save a sample of positive-fare trips, stratified by pickup zone, and estimate mean fares."""
    check_locations(spark, [trips_path], output)
    sample = sample_per_zone(
        positive_fare_trips(read_trips(spark, trips_path)), size, seed
    )
    return zone_fare_estimates(save_table(sample, output))


def _save_by_verdict(
    classified: DataFrame, writer: DataFrameWriter, output: str, valid_table: str
) -> tuple[DataFrame, DataFrame]:
    """Write all verdict partitions to quarantine, then move the valid one to `valid_table`."""
    spark = classified.sparkSession
    with replacing(spark, output) as target:
        fs = HadoopFileSystem(spark, target)
        valid_path = f"{target}/quarantine/verdict={VALID}"
        writer.parquet(f"{target}/quarantine")
        fs.make_folder(valid_path)
        fs.move(valid_path, f"{target}/{valid_table}")
    return (
        spark.read.schema(classified.drop("verdict").schema).parquet(
            f"{output}/{valid_table}"
        ),
        spark.read.schema(classified.schema).parquet(f"{output}/quarantine"),
    )
