"""Jobs that run the SQL version of the ten-question report or a user-supplied SQL query."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.rules import STRICT_RULE, FraudRule
from flagfall.plans.report import REPORT_DAYS, save_report
from flagfall.plans.steps import run_steps
from flagfall.plans.views import (
    cached_table_counts,
    cached_trips,
    register_totals,
    register_views,
    run_statement,
)
from flagfall.sources.parquet import read_trips, save_table
from flagfall.sources.zones import read_zones
from flagfall.storage.files import check_locations


def run_sql_report(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output: str,
    days: Sequence[date] = REPORT_DAYS,
    top: int = 10,
    rule: FraudRule = STRICT_RULE,
) -> DataFrame:
    """Run the ten-question report in SQL and leave the views registered for later queries.

    Unlike the main report, this version compares tips with the mean across zones and ranks
    revenue by zone name and borough.
    """
    check_locations(spark, [trips_path, zones_path], output)
    register_views(read_trips(spark, trips_path), read_zones(spark, zones_path))
    step_results = run_steps(
        spark,
        {
            "totals": lambda: register_totals(spark, rule),
            "expensive": lambda: cached_table_counts(spark),
        },
    )
    run_report_query = partial(run_statement, spark, rule=rule, top=top)
    report_dfs = {
        "size": run_report_query("row_count"),
        "suspicious": run_report_query("suspicious_trip_count"),
        "suspicious_preview": run_report_query("suspicious_preview"),
        "fares": run_report_query("fare_summary"),
        "zone_payment": run_report_query("top_zone_payments"),
        "pickups": run_report_query("top_pickup_zones"),
        "moving_avg": run_report_query("first_days_moving_avg"),
        "tip_mean": run_report_query("tip_pct_zone_mean"),
        "tips": run_report_query("zones_above_zone_mean_tip"),
        "revenue": run_report_query("zone_revenue_by_name_borough"),
        "activity": run_report_query("zone_activity"),
        "days": reduce(
            DataFrame.union,
            (run_report_query("trips_on_day", day=day) for day in set(days)),
        ),
        "expensive": step_results["expensive"],
    }
    return save_report(spark, report_dfs, output, revenue_keys=["zone", "borough"])


def run_sql(
    spark: SparkSession, trips_path: str, zones_path: str, statement: str, output: str
) -> DataFrame:
    """Run a SQL query over the trips, zone lookup and cached expensive trips, and save the result.

    The available views are `taxi_trips`, `taxi_partitioned`, `zone_lookup` and `cached_trips`.
    """
    check_locations(spark, [trips_path, zones_path], output)
    register_views(read_trips(spark, trips_path), read_zones(spark, zones_path))
    with cached_trips(spark):
        return save_table(spark.sql(statement), output)
