"""Read and write Parquet datasets partitioned by day."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.storage.files import HadoopFileSystem

# A partition value: a date, an ISO date string, or None for rows with a null date.
Day = date | str | None

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NUM_SALT_BUCKETS = 8


def day_partition_name(day_column: str, day: Day) -> str:
    """Return the partition directory name for `day`."""
    return f"{day_column}={day or _NULL_PARTITION}"


def collect_distinct_days(df: DataFrame, day_column: str) -> list[Day]:
    """Collect the distinct days in `df`. The result scales with the date range, not row count."""
    days_df = df.select(day_column).distinct().select(F.col(day_column).cast("string"))
    return [day for (day,) in days_df.collect()]


def is_in_days(day_column: str, days: Sequence[Day]) -> Column:
    """Return a predicate for rows whose `day_column` is in `days`. It never evaluates to null."""
    matches_date = F.col(day_column).isin([day for day in days if day is not None])
    return F.when(F.isnull(day_column), None in days).otherwise(matches_date)


def day_partitioned_writer(
    df: DataFrame, day_column: str, slot_column: str | None = None
) -> DataFrameWriter:
    """Return a writer that partitions `df` by day while limiting the number of small files.

    Rebalancing coalesces small days into a few tasks and splits large days across many. It uses
    compressed size, which underestimates days with many duplicates, so days are also salted.

    For deduplicated data, pass a `slot_column` that numbers the time slots of a day. Days are then
    split and files sorted by slot, so queries for a few slots can skip most files and pages.
    """
    salt = (
        F.col(slot_column)
        if slot_column
        else F.spark_partition_id() % _NUM_SALT_BUCKETS
    )
    rebalanced_df = (
        df.withColumn("_salt", salt)
        .hint("rebalance", day_column, "_salt")
        .drop("_salt")
    )
    if slot_column:
        rebalanced_df = rebalanced_df.sortWithinPartitions(day_column, slot_column)
    return rebalanced_df.write.partitionBy(day_column)


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    day_column: str,
    days: Iterable[Day],
) -> DataFrame:
    """Read the partitions for `days` without listing the files of any other partition."""
    partition_names = {day_partition_name(day_column, day) for day in days}
    paths = [
        f"{path}/{name}"
        for name in HadoopFileSystem(spark, path).names(path)
        if name in partition_names
    ]
    reader = spark.read.schema(schema)
    return (
        reader.option("basePath", path).parquet(*paths) if paths else reader.parquet()
    )
