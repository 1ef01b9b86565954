"""The main variant of the ten-question trip report."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.rules import STRICT_RULE, FraudRule
from flagfall.functions.times import pickup_date
from flagfall.operators.demand import count_trips_on_days, first_days_with_moving_avg
from flagfall.operators.ranking import rank_by_measure
from flagfall.operators.revenue import ZONE_PAYMENT_KEYS, rank_named_revenue
from flagfall.operators.screening import suspicious_evidence
from flagfall.operators.tips import (
    zones_above_mean_tip_from_sums,
    mean_tip_pct_from_sums,
)
from flagfall.operators.totals import TripTotals
from flagfall.operators.zones import rank_activity
from flagfall.plans.report import REPORT_DAYS, save_report
from flagfall.plans.steps import run_steps
from flagfall.sources.parquet import read_trips, read_trips_by_date, write_trips_by_date
from flagfall.sources.zones import read_zones
from flagfall.storage.files import check_locations
from flagfall.storage.scratch import drop_materialized

REVENUE_KEYS = ("pulocationid", "zone", "borough")


def run_trip_report(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output: str,
    days: Sequence[date] = REPORT_DAYS,
    top: int = 10,
    rule: FraudRule = STRICT_RULE,
) -> DataFrame:
    """Run the ten-question report on a delivery and write its trips partitioned by pickup date.

    The partitioned copy goes to `<output>/trips_by_date` and is used to count trips on `days`.
    """
    with main_questions(
        spark, trips_path, zones_path, output, days, top, rule
    ) as results:
        return save_report(spark, results, output, REVENUE_KEYS)


@contextmanager
def main_questions(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output: str,
    days: Sequence[date] = REPORT_DAYS,
    top: int = 10,
    rule: FraudRule = STRICT_RULE,
) -> Iterator[dict[str, DataFrame]]:
    """Yield a DataFrame per question, after one scan to copy the trips and one to aggregate them."""
    check_locations(spark, [trips_path, zones_path], output)
    trips = read_trips(spark, trips_path)
    zones = read_zones(spark, zones_path)
    partitioned_path = f"{output}/trips_by_date"
    step_results = run_steps(
        spark,
        {
            "copy": lambda: write_trips_by_date(trips, partitioned_path),
            "totals": lambda: TripTotals.compute(trips, pickup_date(), rule),
        },
    )
    totals = step_results["totals"]
    yield {
        "size": totals.table_size(),
        "suspicious": totals.suspicious_trip_count(),
        "suspicious_preview": suspicious_evidence(trips, rule).limit(top),
        "fares": totals.fare_summary(),
        "zone_payment": rank_by_measure(
            totals.zone_payment_revenue(), "revenue", ZONE_PAYMENT_KEYS, top
        ),
        "pickups": rank_by_measure(
            totals.pickups_by_zone(), "trip_count", ["pulocationid"], top
        ),
        "moving_avg": first_days_with_moving_avg(totals.daily_trips(), top),
        "tip_mean": mean_tip_pct_from_sums(totals.zone_tip_sums(), "trip"),
        "tips": zones_above_mean_tip_from_sums(totals.zone_tip_sums(), "trip", top),
        "revenue": rank_named_revenue(totals.revenue_by_zone(), zones, top),
        "activity": rank_activity(
            totals.pickups_by_zone(), totals.dropoffs_by_zone(), top
        ),
        "days": count_trips_on_days(
            read_trips_by_date(spark, partitioned_path, days), days
        ),
        "expensive": totals.cached_subset_counts(),
    }
    drop_materialized(totals.table)
