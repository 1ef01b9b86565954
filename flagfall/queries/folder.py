"""The data directory layout, with each table stored as `<name>.parquet`.

trips       the delivery for `DELIVERY_MONTH`
next_trips  the following delivery
zones       the zone lookup table
trip_lines  an archive of raw trip CSV files
zone_lines  an archive of a new version of the lookup CSV
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.parquet import read_trips
from flagfall.sources.zones import read_zones

DELIVERY_MONTH = date(2024, 1, 1)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def load_trips(spark: SparkSession, data_dir: str, name: str = "trips") -> DataFrame:
    """Load the named trip table from the data directory."""
    return read_trips(spark, table_path(data_dir, name))


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup table from the data directory."""
    return read_zones(spark, table_path(data_dir, "zones"))
