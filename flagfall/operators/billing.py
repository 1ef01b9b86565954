"""Charge and revenue reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.money import cents, money_sum
from flagfall.operators.repeats import deduplicate_with_counts
from flagfall.schema import CHARGE_COLUMNS


def charge_reconciliation(trips: DataFrame) -> DataFrame:
    """Reconcile trip totals against their itemised charges, per vendor and payment type.

    `overcharged` sums the amounts by which totals exceed their charges, and `undercharged` sums
    the shortfalls. Null charges count as 0, and trips with a null total are excluded.
    """
    itemised_cents = sum(
        cents(F.coalesce(column, F.lit(0.0))) for column in CHARGE_COLUMNS
    )
    billed_trips = _filter_non_null_totals(trips).withColumn(
        "excess", (cents("total_amount") - itemised_cents) / 100
    )
    return billed_trips.groupBy("vendorid", "payment_type").agg(
        F.count("*").alias("trip_count"),
        F.count_if(billed_trips.excess != 0).alias("mismatch_count"),
        _sum_of_positive(billed_trips.excess).alias("overcharged"),
        _sum_of_positive(-billed_trips.excess).alias("undercharged"),
    )


def net_revenue_bridge(trips: DataFrame) -> DataFrame:
    """Reconcile reported revenue to net revenue, per pickup zone.

    `reported` includes duplicate rows. `net_revenue` is deduplicated, so it equals both
    `reported` minus `repeated`, and `charged` minus `refunded`.
    """
    deduplicated = deduplicate_with_counts(_filter_non_null_totals(trips))
    total = F.col("total_amount")
    return deduplicated.groupBy("pulocationid").agg(
        money_sum(deduplicated.copies * cents(total) / 100).alias("reported"),
        money_sum((deduplicated.copies - 1) * cents(total) / 100).alias("repeated"),
        _sum_of_positive(total).alias("charged"),
        _sum_of_positive(-total).alias("refunded"),
        money_sum(total).alias("net_revenue"),
    )


def _filter_non_null_totals(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("total_amount").isNotNull())


def _sum_of_positive(amount: Column) -> Column:
    return money_sum(F.greatest(F.lit(0.0), amount))
