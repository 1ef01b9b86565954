"""Parquet readers and writers for trips and result tables."""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from flagfall.errors import InputError
from flagfall.functions.times import pickup_date
from flagfall.schema import TRIP_SCHEMA, conform_to_schema
from flagfall.storage.days import Day, day_partitioned_writer, read_day_partitions
from flagfall.storage.files import HadoopFileSystem, replacing

DATED_TRIP_SCHEMA = StructType([*TRIP_SCHEMA, StructField("pickup_date", DateType())])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trips from a Parquet file, directory or glob and validate the schema."""
    try:
        source_df = spark.read.parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_READ_FILE_FOOTER" not in str(error):
            raise
        raise InputError(f"trips at {path}: not readable as Parquet") from error
    return conform_to_schema(source_df, TRIP_SCHEMA, f"trips at {path}")


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Add `pickup_date`, which is null for a trip without a pickup time."""
    return trips.withColumn("pickup_date", pickup_date())


def write_trips_by_date(trips: DataFrame, path: str) -> None:
    """Write trips partitioned by pickup date, overwriting the entire dataset at `path`."""
    with replacing(trips.sparkSession, path) as target_path:
        day_partitioned_writer(with_pickup_date(trips), "pickup_date").parquet(
            target_path
        )


def read_trips_by_date(
    spark: SparkSession, path: str, days: Iterable[Day] | None = None
) -> DataFrame:
    """Read trips partitioned by pickup date, optionally pruning partitions to the given days."""
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no trips are stored at {path}")
    if days is None:
        return spark.read.schema(DATED_TRIP_SCHEMA).parquet(path)
    return read_day_partitions(spark, path, DATED_TRIP_SCHEMA, "pickup_date", days)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    with replacing(rows.sparkSession, path) as target_path:
        rows.write.parquet(target_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Check whether `path`, or a file directly under it, has a `.parquet` extension."""
    return path.rstrip("/").endswith(".parquet") or HadoopFileSystem(
        spark, path
    ).matches(f"{path}/*.parquet")
