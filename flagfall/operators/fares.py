"""Fare counts and summary statistics."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.money import money_mean, money_sum
from flagfall.functions.rules import (
    EXPENSIVE_FARE_THRESHOLD,
    LONG_DISTANCE_THRESHOLD,
    has_fare,
    is_expensive,
    is_long,
    tip_pct,
)
from flagfall.operators.ranking import exact_quantiles
from flagfall.storage.scratch import materialize

_BUCKETS_PER_DOUBLING = 8


def positive_fare_trips(trips: DataFrame) -> DataFrame:
    """Return the trips with a positive fare."""
    return trips.filter(has_fare())


def fare_threshold_count(
    trips: DataFrame, min_fare: float = EXPENSIVE_FARE_THRESHOLD
) -> DataFrame:
    """Return a single row with the `trip_count` of fares above `min_fare`."""
    return trips.filter(is_expensive(min_fare)).agg(F.count("*").alias("trip_count"))


def long_expensive_count(
    trips: DataFrame,
    min_fare: float = EXPENSIVE_FARE_THRESHOLD,
    min_distance: float = LONG_DISTANCE_THRESHOLD,
) -> DataFrame:
    """Return `fare_threshold_count` for trips longer than `min_distance` miles."""
    return fare_threshold_count(trips.filter(is_long(min_distance)), min_fare)


def fare_summary(trips: DataFrame) -> DataFrame:
    """Return a single row with the sum, mean, count, maximum and minimum of positive fares."""
    return positive_fare_trips(trips).agg(
        money_sum("fare_amount").alias("total_fare"),
        money_mean("fare_amount").alias("avg_fare"),
        F.count("*").alias("trip_count"),
        F.max("fare_amount").alias("max_fare"),
        F.min("fare_amount").alias("min_fare"),
    )


def avg_fare_by_payment(trips: DataFrame) -> DataFrame:
    """Return the mean fare per payment type, including zero and negative fares."""
    return trips.groupBy("payment_type").agg(
        money_mean("fare_amount").alias("avg_fare")
    )


def zone_fare_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return percentiles of positive fares per pickup zone, in columns such as `p50_fare`.

    Metered fares have low cardinality, so an exact histogram is faster than a sketch.
    """
    quantiles = {
        f"p{percentile}_fare": Fraction(percentile, 100) for percentile in percentiles
    }
    charged_trips = positive_fare_trips(trips)
    return exact_quantiles(
        charged_trips, ["pulocationid"], F.col("fare_amount"), quantiles
    )


def fare_decile_revenue(trips: DataFrame) -> DataFrame:
    """Return fare revenue and mean tip percentage per decile of positive fares (1 is the lowest).

    Deciles are exact. Ties share a decile, so a very common fare can leave other deciles empty.
    """
    histogram = (
        positive_fare_trips(trips)
        .groupBy("fare_amount")
        .agg(
            F.count("*").alias("trip_count"),
            money_sum("fare_amount").alias("total_fare"),
            F.sum(tip_pct()).alias("pct_sum"),
            F.count(tip_pct()).alias("pct_count"),
        )
    )
    histogram = _with_cumulative_counts(materialize(histogram, "prices"))
    decile = F.expr("1 + 10 * cheaper_trips DIV all_trips").cast("int")
    return histogram.groupBy(decile.alias("decile")).agg(
        F.sum("trip_count").alias("trip_count"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
        money_sum("total_fare").alias("total_fare"),
        (money_sum("total_fare") / F.max("all_fares")).alias("fare_share"),
        F.try_divide(F.sum("pct_sum"), F.sum("pct_count")).alias("tip_pct"),
    )


def _with_cumulative_counts(histogram: DataFrame) -> DataFrame:
    """Add the number of trips below each fare, and the grand totals.

    The cumulative count combines a running count within each fare bucket with a per-bucket
    offset, which avoids sorting all fares in a single task.
    """
    histogram = histogram.withColumn(
        "band", F.floor(F.log2("fare_amount") * _BUCKETS_PER_DOUBLING)
    )
    bucket_totals = histogram.groupBy("band").agg(
        F.sum("trip_count").alias("trips"), money_sum("total_fare").alias("fares")
    )
    offsets = bucket_totals.select(
        "band",
        (F.sum("trips").over(Window.orderBy("band")) - F.col("trips")).alias(
            "below_band"
        ),
        F.sum("trips").over(Window.partitionBy()).alias("all_trips"),
        F.sum("fares").over(Window.partitionBy()).alias("all_fares"),
    )
    running_count = F.sum("trip_count").over(
        Window.partitionBy("band").orderBy("fare_amount")
    )
    lower_fare_count = F.col("below_band") + running_count - F.col("trip_count")
    return histogram.join(offsets, "band").withColumn("cheaper_trips", lower_fare_count)
