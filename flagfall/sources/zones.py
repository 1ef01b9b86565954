"""Read the zone lookup from Parquet, CSV or raw lines (names only), and write it as CSV."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.errors import InvalidZoneLineError, SchemaError
from flagfall.functions.fields import (
    parse_fields,
    parse_integer,
    parse_text,
    split_csv,
    unquote,
)
from flagfall.schema import ZONE_SCHEMA, ZONE_TEXT_COLUMNS, conform_to_schema
from flagfall.sources.lines import open_lines
from flagfall.sources.parquet import contains_parquet
from flagfall.sources.trip_csv import CSV_OPTIONS
from flagfall.storage.files import replacing

# When parsing by position, any line containing this text is treated as a header.
_HEADER_MARKER = "LocationID"
_OPTIONAL_COLUMNS = ("service_zone",)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup for joining, with one row per id, from a Parquet table or a CSV file."""
    if contains_parquet(spark, path):
        return conform_to_schema(
            spark.read.parquet(path), ZONE_SCHEMA, f"zones at {path}"
        )
    return read_zones_by_header(spark, path)


def read_zones_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV, resolving columns by header name regardless of order or case.

    Skips blank lines and repeated headers, and keeps the last line per id. Raises `SchemaError`
    eagerly if a required column is missing, a lookup column is repeated or an id is not an integer.
    """
    source = open_lines(spark, path)
    label = f"zones at {path}"
    header = source.header() or ""
    header_names = [name.strip().lower() for name in next(csv.reader([header]), [])]
    errors = [
        f"column {name} is {'named twice' if name in header_names else 'missing'}"
        for name in ZONE_SCHEMA.names
        if header_names.count(name) != 1
        and (name in header_names or name not in _OPTIONAL_COLUMNS)
    ]
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")

    def get_field(name: str) -> Column:
        return (
            F.get("fields", header_names.index(name))
            if name in header_names
            else F.lit("")
        )

    parsed_df = (
        _with_line_position(source.lines())
        .filter((F.col("line") != header) & (F.trim("line") != ""))
        .withColumn("fields", split_csv(F.col("line")))
        .withColumn("locationid", parse_integer(get_field("locationid")))
        .withColumns({name: parse_text(get_field(name)) for name in ZONE_TEXT_COLUMNS})
    )
    if (
        invalid_row := parsed_df.filter(F.isnull("locationid"))
        .select(get_field("locationid"), "line")
        .first()
    ):
        raise SchemaError(
            f"{label}: the id {invalid_row[0]!r} in {invalid_row.line!r} is not an integer"
        )
    return _keep_last_line_per_id(parsed_df)


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup CSV with one row per line, skipping headers and blank lines.

    Empty fields and unparseable ids become null. Duplicate ids are preserved.
    """
    lines = _read_data_lines(spark, path).filter(F.trim("line") != "")
    return _parse_by_position(lines).drop("place")


def read_zone_updates(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-edited lookup CSV, skipping lines without an id and keeping the last per id."""
    parsed_df = _parse_by_position(_with_line_position(open_lines(spark, path).lines()))
    return _keep_last_line_per_id(parsed_df.filter(F.col("locationid").isNotNull()))


def read_zone_names(spark: SparkSession, path: str) -> DataFrame:
    """Read `locationid` and `zone` by splitting on every comma, keeping the last line per id.

    Raises `InvalidZoneLineError` eagerly, before any trips are read, if a line is malformed.
    """
    fields = F.split("line", ",")
    parsed_df = _read_data_lines(spark, path).withColumns(
        {
            "locationid": parse_integer(F.get(fields, 0)),
            "zone": unquote(F.get(fields, 2)),
        }
    )
    invalid_row = parsed_df.filter(
        F.col("locationid").isNull() | F.col("zone").isNull()
    ).first()
    if invalid_row:
        raise InvalidZoneLineError(
            f"{path}: expected an integer id and three fields in {invalid_row.line!r}"
        )
    return parsed_df.groupBy("locationid").agg(F.max_by("zone", "place").alias("zone"))


def write_zones_csv(zones: DataFrame, path: str) -> None:
    """Overwrite `path` with the lookup CSV, using the standard header and empty fields for nulls."""
    renamed_df = zones.select(ZONE_SCHEMA.names).toDF(
        _HEADER_MARKER, "Borough", "Zone", "service_zone"
    )
    with replacing(zones.sparkSession, path) as write_path:
        renamed_df.write.options(**CSV_OPTIONS).csv(write_path)


def _parse_by_position(lines: DataFrame) -> DataFrame:
    fields_df = lines.select("place", split_csv(F.col("line")).alias("fields"))
    return fields_df.select(*parse_fields(F.col("fields"), ZONE_SCHEMA), "place")


def _keep_last_line_per_id(df: DataFrame) -> DataFrame:
    latest_df = df.groupBy("locationid").agg(
        F.max_by(F.struct(*ZONE_TEXT_COLUMNS), "place").alias("texts")
    )
    return latest_df.select("locationid", "texts.*")


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    return _with_line_position(open_lines(spark, path).lines()).filter(
        ~F.col("line").contains(_HEADER_MARKER)
    )


def _with_line_position(lines: DataFrame) -> DataFrame:
    return lines.select("line", F.struct("file_name", "position").alias("place"))
