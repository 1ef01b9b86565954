"""Read and write the full trip table as a directory of CSV files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.fields import parse_fields, split_csv
from flagfall.schema import TRIP_SCHEMA
from flagfall.sources.lines import open_lines
from flagfall.storage.files import replacing

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    # The default format would truncate timestamps to milliseconds.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Strings may contain newlines and multiline CSV is not splittable, so keep files small.
    "maxRecordsPerFile": 1_000_000,
}


def write_trips_csv(trips: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files of the 19 trip columns, writing nulls as empty fields."""
    with replacing(trips.sparkSession, path) as write_path:
        trips.select(TRIP_SCHEMA.names).write.options(
            **CSV_OPTIONS, **_WRITE_OPTIONS
        ).csv(write_path)


def read_exported_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_trips_csv` losslessly, failing on a malformed row."""
    # A null sentinel that matches no field prevents quoted empty strings from being read as null.
    reader = spark.read.options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(path, schema=TRIP_SCHEMA, multiLine=True, mode="FAILFAST")


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw, possibly malformed CSV files into the trip schema.

    Headers and blank lines are skipped, and every other line produces one row. Fields that are
    missing, empty or invalid for their column's type become null, and extra fields are ignored.
    """
    lines = open_lines(spark, path).data_lines().filter(F.trim("line") != "")
    fields_df = lines.select(split_csv(F.col("line")).alias("fields"))
    return fields_df.select(parse_fields(F.col("fields"), TRIP_SCHEMA))
