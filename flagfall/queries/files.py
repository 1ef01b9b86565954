"""Queries that read, convert and load files."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import reuse
from flagfall.operators.demand import count_trips_on_days
from flagfall.plans import conversion, loading
from flagfall.plans.report import REPORT_DAYS
from flagfall.queries.folder import table_path, load_trips
from flagfall.queries.sql_terms import INSPECTED_LINES, PICKUP_DATE, RECORDS, ZONE_NAMES
from flagfall.sources.lines import open_lines
from flagfall.sources.parquet import read_trips_by_date, write_trips_by_date
from flagfall.sources.trip_records import parse_records
from flagfall.sources.zones import read_zone_names
from flagfall.storage.scratch import create_scratch_path

ALL_TRIPS_SQL = "SELECT * FROM trips"


def scan_trips_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips from Parquet and validate their schema."""
    return load_trips(spark, data_dir)


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trips to CSV and read them back. The round trip is lossless."""
    return conversion.export_csv(
        spark, table_path(data_dir, "trips"), create_scratch_path(spark, "csv")
    )


FORMAT_ROW_COUNTS_SQL = """
    SELECT unnest(['parquet', 'csv']) AS format, count(*) AS row_count FROM trips
"""


def format_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the Parquet source and its CSV export to verify the export."""
    trips_by_format = {
        "parquet": load_trips(spark, data_dir),
        "csv": export_trips_csv(spark, data_dir),
    }
    return reuse.format_row_counts(trips_by_format)


DATED_TRIPS_SQL = f"SELECT *, {PICKUP_DATE} AS pickup_date FROM trips"


def write_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips partitioned by pickup date and return the written dataset."""
    output = create_scratch_path(spark, "trips-by-date")
    return conversion.store_by_date(spark, table_path(data_dir, "trips"), output)


SCAN_PRUNED_DAYS_SQL = f"""
    SELECT pickup_date, count(tpep_pickup_datetime) AS trip_count
    FROM (VALUES (DATE '2024-01-01'), (DATE '2024-01-15')) AS days(pickup_date)
    LEFT JOIN ({DATED_TRIPS_SQL}) USING (pickup_date)
    GROUP BY ALL
"""


def scan_pruned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips on 1 and 15 January 2024 using partition pruning on a date-partitioned copy."""
    path = create_scratch_path(spark, "trips-by-date")
    write_trips_by_date(load_trips(spark, data_dir), path)
    return count_trips_on_days(
        read_trips_by_date(spark, path, REPORT_DAYS), REPORT_DAYS
    )


PARSE_TRIP_LINES_SQL = f"SELECT * FROM {RECORDS}"


def parse_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw trip files into typed records, skipping headers and malformed lines."""
    return parse_records(
        open_lines(spark, table_path(data_dir, "trip_lines")).data_lines()
    )


PARSE_ZONE_LINES_SQL = f"SELECT * FROM {ZONE_NAMES}"


def parse_zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw zone lookup lines into one name per zone id."""
    return read_zone_names(spark, table_path(data_dir, "zone_lines"))


REJECTED_TRIP_LINES_SQL = f"""
    SELECT file_name, line_no, line, reason FROM {INSPECTED_LINES} WHERE reason <> 'header'
"""


def rejected_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed trip lines and return them with file name, line number and reason."""
    output = create_scratch_path(spark, "quarantine")
    return loading.quarantine_lines(spark, table_path(data_dir, "trip_lines"), output)


LOAD_TRIP_FILES_SQL = f"""
    SELECT
        file_name, count(*) AS line_count,
        count(*) FILTER (reason = 'header') AS header_count,
        count(*) FILTER (reason IS NULL) AS loaded_count,
        count(*) FILTER (reason <> 'header') AS rejected_count,
        sum(if(reason IS NULL, total, 0)::DECIMAL(38, 9))::DOUBLE AS revenue
    FROM {INSPECTED_LINES}
    GROUP BY ALL
"""


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trip files and return load statistics per file."""
    output = create_scratch_path(spark, "load")
    return loading.load_trip_files(spark, table_path(data_dir, "trip_lines"), output)
