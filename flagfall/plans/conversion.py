"""Jobs that convert trips to another file format, partitioning or schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.sources.layouts import read_trips_any_schema
from flagfall.sources.parquet import (
    read_trips,
    read_trips_by_date,
    save_table,
    write_trips_by_date,
)
from flagfall.sources.trip_csv import read_exported_trips, write_trips_csv
from flagfall.storage.files import check_locations


def export_csv(spark: SparkSession, trips_path: str, output: str) -> DataFrame:
    """Overwrite `output` with the trips as CSV files with headers, and read them back."""
    check_locations(spark, [trips_path], output)
    write_trips_csv(read_trips(spark, trips_path), output)
    return read_exported_trips(spark, output)


def store_by_date(spark: SparkSession, trips_path: str, output: str) -> DataFrame:
    """Overwrite `output` with the trips partitioned by pickup date, and read them back."""
    check_locations(spark, [trips_path], output)
    write_trips_by_date(read_trips(spark, trips_path), output)
    return read_trips_by_date(spark, output)


def unify_deliveries(
    spark: SparkSession, deliveries: Iterable[tuple[str, str]], output: str
) -> DataFrame:
    """Normalize deliveries to a common schema and overwrite `output` with their union.

    `deliveries` holds (name, path) pairs. The `delivery` column names each row's source delivery.
    """
    deliveries = list(deliveries)
    check_locations(spark, [path for _, path in deliveries], output)
    delivery_dfs = [
        read_trips_any_schema(spark, path).withColumn("delivery", F.lit(name))
        for name, path in deliveries
    ]
    return save_table(reduce(DataFrame.union, delivery_dfs), output)
