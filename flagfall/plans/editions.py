"""Run all three editions of the ten-question report concurrently on one delivery."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.plans.sql_report import run_sql_report
from flagfall.plans.steps import run_steps
from flagfall.plans.text_report import run_text_report
from flagfall.plans.trip_report import run_trip_report
from flagfall.sources.parquet import read_trips, save_table
from flagfall.sources.trip_csv import write_trips_csv
from flagfall.sources.zones import read_zones, write_zones_csv
from flagfall.storage.files import check_locations

_AMOUNT_TOLERANCE = 0.005


def compare_editions(
    spark: SparkSession, trips_path: str, zones_path: str, output: str
) -> DataFrame:
    """Compare the results of the main, SQL and text editions of the report.

    The text edition reads CSV exports from `<output>/trips_csv` and `<output>/zones_csv`. Each
    edition writes to its own directory, and `<output>/comparison` holds their labels and amounts
    in one row per `section` and `pos`. `amounts_agree` is null where fewer than two editions have
    an amount.
    """
    check_locations(spark, [trips_path, zones_path], output)
    trips = read_trips(spark, trips_path)
    zones = read_zones(spark, zones_path)

    def export_and_run_text_report() -> DataFrame:
        csv_paths = f"{output}/trips_csv", f"{output}/zones_csv"
        write_trips_csv(trips, csv_paths[0])
        write_zones_csv(zones, csv_paths[1])
        return run_text_report(spark, *csv_paths, f"{output}/text")

    reports = run_steps(
        spark,
        {
            "main": lambda: run_trip_report(
                spark, trips_path, zones_path, f"{output}/main"
            ),
            "sql": lambda: run_sql_report(
                spark, trips_path, zones_path, f"{output}/sql"
            ),
            "text": export_and_run_text_report,
        },
    )
    return save_table(_compare_reports(reports), f"{output}/comparison")


def _compare_reports(reports: dict[str, DataFrame]) -> DataFrame:
    labelled = (
        report.withColumn("edition", F.lit(name)) for name, report in reports.items()
    )
    pivot_columns = (
        F.max(F.when(F.col("edition") == name, F.col(column))).alias(f"{name}_{column}")
        for name in reports
        for column in ("label", "amount")
    )
    is_match = F.when(
        F.count("amount") > 1, F.max("amount") - F.min("amount") < _AMOUNT_TOLERANCE
    )
    grouped = reduce(DataFrame.union, labelled).groupBy("section", "pos")
    return grouped.agg(*pivot_columns, is_match.alias("amounts_agree"))
