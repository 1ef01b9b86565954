"""Match refunds to the charges they reverse.

A refund has the same ride keys as its charge and a negated total. Charges and refunds are counted
per ride and amount instead of being joined, which avoids join fan-out on duplicate rows.
"""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.money import cents, money_sum_or_zero
from flagfall.functions.times import HOUR_SECONDS, midnight, slot_start
from flagfall.operators.repeats import RangePartitionSpec, deduplicate_with_counts
from flagfall.schema import PICKUP_TIME, RIDE_KEYS


def refund_matching(trips: DataFrame) -> DataFrame:
    """Return matched and orphan refund counts and the cancelled amount per pickup zone.

    Each row is matched at most once, and rows with a null ride key never match.
    """
    entries = trips.filter(_is_charge() | _is_refund()).withColumn(
        "amount", F.abs("total_amount")
    )
    has_ride_keys = reduce(and_, map(F.isnotnull, RIDE_KEYS))
    # Null out the ride keys and amount of unmatchable rows so they aggregate to one row per zone.
    match_keys = (
        F.when(has_ride_keys, F.col(name)).alias(name)
        for name in (*RIDE_KEYS, "amount")
    )
    ride_counts = entries.groupBy(
        F.col("pulocationid").alias("zone_id"), *match_keys
    ).agg(
        F.count_if(_is_charge()).alias("charges"),
        F.count_if(_is_refund()).alias("refunds"),
    )
    matched_count = F.when(
        ride_counts.amount.isNotNull(), F.least("charges", "refunds")
    ).otherwise(0)
    return ride_counts.groupBy(ride_counts.zone_id.alias("pulocationid")).agg(
        F.sum("charges").alias("charge_count"),
        F.sum("refunds").alias("refund_count"),
        F.sum(matched_count).alias("matched_count"),
        F.sum(ride_counts.refunds - matched_count).alias("orphan_count"),
        money_sum_or_zero(matched_count * cents("amount") / 100).alias(
            "cancelled_amount"
        ),
    )


def deduplicate_and_flag_refunds(trips: DataFrame) -> DataFrame:
    """Deduplicate trips and add `refunded`, which is true for charges with a matching refund.

    A single shuffle co-locates each record with its duplicates and refunds. The result is
    range-partitioned by pickup hour.
    """
    amount = F.abs("total_amount")
    # Records with a null pickup time are assigned to the first hour of `date.min`.
    pickup_hour = slot_start(F.greatest(PICKUP_TIME, midnight(date.min)), HOUR_SECONDS)
    # The salt splits skewed hours. Unmatchable records need not be co-located by ride.
    salt = F.when(_is_matchable(), F.xxhash64(*RIDE_KEYS, amount)).otherwise(
        F.xxhash64(*trips.columns)
    )
    deduplicated = deduplicate_with_counts(
        trips, ranges_of=RangePartitionSpec(pickup_hour, salt)
    )
    match_window = Window.partitionBy(PICKUP_TIME, salt, *RIDE_KEYS, amount, "_range")
    is_refunded = (
        _is_matchable() & _is_charge() & F.bool_or(_is_refund()).over(match_window)
    )
    return deduplicated.select(*trips.columns, is_refunded.alias("refunded"))


def select_ledger_entries(trips: DataFrame) -> DataFrame:
    """Select the ride keys and `total_amount` of matchable trips. Supports streaming input."""
    return trips.select(*RIDE_KEYS, "total_amount").dropna()


def find_new_refund_matches(
    existing_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Return the rides and amounts whose first charge-refund match is completed by `new_entries`.

    Both arguments must be outputs of `select_ledger_entries`.
    """
    entries = existing_entries.withColumn("old", F.lit(True)).unionByName(
        new_entries.withColumn("old", F.lit(False))
    )
    is_matched = F.bool_or(_is_charge()) & F.bool_or(_is_refund())
    was_matched = F.bool_or(_is_charge() & entries.old) & F.bool_or(
        _is_refund() & entries.old
    )
    rides = entries.groupBy(*RIDE_KEYS, F.abs("total_amount").alias("amount")).agg(
        (is_matched & ~was_matched).alias("is_new")
    )
    return rides.filter("is_new").drop("is_new")


def _is_matchable() -> Column:
    return reduce(and_, map(F.isnotnull, (*RIDE_KEYS, "total_amount")))


def _is_charge() -> Column:
    return F.col("total_amount") > 0


def _is_refund() -> Column:
    return F.col("total_amount") < 0
