"""Text edition of the ten-question report, computed directly from raw CSV lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.rules import LOOSE_RULE, FraudRule
from flagfall.operators.demand import count_trips_on_days, first_days_with_moving_avg
from flagfall.operators.ranking import rank_by_measure
from flagfall.operators.revenue import ZONE_PAYMENT_KEYS, rank_labelled_revenue
from flagfall.operators.tips import (
    zones_above_mean_tip_from_sums,
    mean_tip_pct_from_sums,
)
from flagfall.operators.totals import TripTotals
from flagfall.operators.zones import rank_doubled_pickups
from flagfall.plans.report import REPORT_DAYS, save_report
from flagfall.sources.lines import open_lines
from flagfall.sources.trip_records import as_trips, parse_records
from flagfall.sources.zones import read_zone_names
from flagfall.storage.files import check_locations
from flagfall.storage.scratch import drop_materialized


def run_text_report(
    spark: SparkSession,
    lines_path: str,
    zones_path: str,
    output: str,
    days: Sequence[date] = REPORT_DAYS,
    top: int = 5,
    rule: FraudRule = LOOSE_RULE,
) -> DataFrame:
    """Run the ten-question report on raw trip and zone lookup lines, parsing the trips once.

    Malformed trip lines are dropped. Parsed records do not distinguish zero passengers from a
    missing value, so the fraud rule ignores passenger count. They also have no drop-off zone, so
    zone activity counts pickups twice.
    """
    check_locations(spark, [lines_path, zones_path], output)
    zone_names = read_zone_names(spark, zones_path)
    records = parse_records(open_lines(spark, lines_path).data_lines())
    totals = TripTotals.compute(as_trips(records), F.col("date"), rule)
    pickups = totals.pickups_by_zone()
    questions = {
        "size": totals.table_size().select("row_count"),
        "suspicious": totals.suspicious_trip_count(),
        "fares": totals.fare_summary().select("total_fare", "avg_fare", "max_fare"),
        "zone_payment": rank_by_measure(
            totals.zone_payment_revenue(), "revenue", ZONE_PAYMENT_KEYS, top
        ),
        "pickups": rank_by_measure(pickups, "trip_count", ["pulocationid"], top),
        "moving_avg": first_days_with_moving_avg(totals.daily_trips(), top),
        "tip_mean": mean_tip_pct_from_sums(totals.zone_tip_sums(), "zone"),
        "tips": zones_above_mean_tip_from_sums(totals.zone_tip_sums(), "zone", top),
        "revenue": rank_labelled_revenue(totals.revenue_by_zone(), zone_names, k=top),
        "activity": rank_doubled_pickups(pickups, top),
        "days": _count_text_days(totals.daily_trips(), days),
        "expensive": totals.cached_subset_counts(),
    }
    report = save_report(
        spark, questions, output, revenue_keys=["zone_id"], revenue_label=["zone"]
    )
    drop_materialized(totals.table)
    return report


def _count_text_days(daily: DataFrame, days: Sequence[date]) -> DataFrame:
    """Count trips on the given days. Dates are unvalidated strings, so only ISO format matches."""
    is_report_day = daily.trip_date.isin([day.isoformat() for day in days])
    parsed = daily.withColumn(
        "pickup_date", F.when(is_report_day, daily.trip_date).cast("date")
    )
    return count_trips_on_days(parsed, days, weight="daily_trips")
