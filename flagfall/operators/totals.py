"""Pre-aggregated totals that serve many queries from a single pass over the trips."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.money import money_sum
from flagfall.functions.rules import (
    FraudRule,
    positive_or_null,
    is_expensive,
    is_long,
    tip_pct,
)
from flagfall.operators.revenue import ZONE_PAYMENT_KEYS, count_and_revenue
from flagfall.storage.scratch import materialize

_COUNT_COLUMNS = (
    "trip_count",
    "amount_count",
    "fraud_count",
    "expensive_count",
    "long_trip_count",
    "fare_count",
    "pct_count",
)


@dataclass(frozen=True)
class TripTotals:
    """Additive metrics per pickup zone and payment type, per day, and per drop-off zone.

    Each query method matches the operator of the same name, without rescanning the trips.
    Each zone has only a few rows regardless of the number of trips or days, so a single task can
    group and join them without a shuffle.
    """

    table: DataFrame
    column_count: int

    @classmethod
    def compute(
        cls, trips: DataFrame, trip_date: Column, rule: FraudRule
    ) -> "TripTotals":
        """Scan the trips once and materialize their totals in scratch storage."""
        totals = _roll_up_totals(cls.plan(trips, trip_date, rule))
        return cls(materialize(totals, "trip-totals"), len(trips.columns))

    @staticmethod
    def plan(trips: DataFrame, trip_date: Column, rule: FraudRule) -> DataFrame:
        """Build the single-pass aggregation that `compute` runs."""
        fare = positive_or_null("fare_amount")
        with_date = trips.withColumn("trip_date", trip_date)
        keys = [*ZONE_PAYMENT_KEYS, "trip_date"]
        if "dolocationid" in trips.columns:
            grouped = with_date.groupingSets(
                [keys, ["dolocationid"]], *keys, "dolocationid"
            )
            is_dropoff = F.grouping("dolocationid") == 0
        else:
            grouped = with_date.groupBy(*keys)
            is_dropoff = F.lit(False)
        return grouped.agg(
            is_dropoff.alias("is_dropoff"),
            *count_and_revenue(),
            F.count("total_amount").alias("amount_count"),
            F.count_if(rule.matches()).alias("fraud_count"),
            F.count_if(is_expensive()).alias("expensive_count"),
            F.count_if(is_expensive() & is_long()).alias("long_trip_count"),
            F.count(fare).alias("fare_count"),
            money_sum(fare).alias("total_fare"),
            F.max(fare).alias("max_fare"),
            F.min(fare).alias("min_fare"),
            F.sum(tip_pct()).alias("pct_sum"),
            F.count(tip_pct()).alias("pct_count"),
        )

    @cached_property
    def cells(self) -> DataFrame:
        return self.table.filter("NOT is_dropoff AND NOT is_day").coalesce(1)

    def dropoffs_by_zone(self) -> DataFrame:
        dropoff_totals = self.table.filter("is_dropoff").coalesce(1)
        return dropoff_totals.select(
            "dolocationid", F.col("trip_count").alias("dropoff_count")
        )

    def table_size(self) -> DataFrame:
        return self.cells.agg(
            _sum_counts("trip_count").alias("row_count"),
            F.lit(self.column_count).alias("column_count"),
        )

    def suspicious_trip_count(self) -> DataFrame:
        return self.cells.agg(_sum_counts("fraud_count"))

    def cached_subset_counts(self) -> DataFrame:
        expensive_count = _sum_counts("expensive_count").alias("trip_count")
        return self.cells.agg(expensive_count, _sum_counts("long_trip_count"))

    def fare_summary(self) -> DataFrame:
        return self.cells.agg(
            money_sum("total_fare").alias("total_fare"),
            _mean_from_totals("total_fare", "fare_count").alias("avg_fare"),
            _sum_counts("fare_count").alias("trip_count"),
            F.max("max_fare").alias("max_fare"),
            F.min("min_fare").alias("min_fare"),
        )

    def zone_payment_revenue(self) -> DataFrame:
        return self.cells.groupBy(*ZONE_PAYMENT_KEYS).agg(
            money_sum("revenue").alias("revenue"),
            _sum_counts("trip_count"),
            _mean_from_totals("revenue", "amount_count").alias("avg_fare"),
        )

    def pickups_by_zone(self) -> DataFrame:
        return self.cells.groupBy("pulocationid").agg(_sum_counts("trip_count"))

    def revenue_by_zone(self) -> DataFrame:
        return self.cells.groupBy("pulocationid").agg(
            money_sum("revenue").alias("revenue")
        )

    def daily_trips(self) -> DataFrame:
        daily_totals = self.table.filter("is_day")
        return daily_totals.select(
            "trip_date", F.col("trip_count").alias("daily_trips")
        )

    def zone_tip_sums(self) -> DataFrame:
        totals_with_fares = self.cells.filter(F.col("fare_count") > 0)
        return totals_with_fares.groupBy("pulocationid").agg(
            F.sum("pct_sum").alias("pct_sum"),
            _sum_counts("pct_count"),
            _sum_counts("fare_count").alias("trip_count"),
        )


def _roll_up_totals(totals: DataFrame) -> DataFrame:
    """Roll up `TripTotals.plan` by zone and by day separately, as no query needs both dimensions."""
    keys = ("is_dropoff", *ZONE_PAYMENT_KEYS, "dolocationid")
    zone_keys = [key for key in keys if key in totals.columns]
    day_keys = ["is_dropoff", "trip_date"]
    rolled_up = totals.groupingSets([zone_keys, day_keys], *zone_keys, "trip_date").agg(
        (F.grouping("trip_date") == 0).alias("is_day"),
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "pct_sum")),
        *(money_sum(name).alias(name) for name in ("revenue", "total_fare")),
        F.max("max_fare").alias("max_fare"),
        F.min("min_fare").alias("min_fare"),
    )
    return rolled_up.filter("NOT (is_dropoff AND is_day)")


def _sum_counts(count_column: str) -> Column:
    return F.zeroifnull(F.sum(count_column)).alias(count_column)


def _mean_from_totals(amount_column: str, count_column: str) -> Column:
    return F.try_divide(money_sum(amount_column), F.sum(count_column))
