"""Tip metrics per pickup zone. A tip percentage is always a mean of ratios, not a ratio of sums."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.rules import has_fare, tip_pct
from flagfall.operators.ranking import rank_by_measure

# Whether the overall mean gives equal weight to each trip or to each zone.
Baseline = Literal["trip", "zone"]


def zone_tip_pct(trips: DataFrame) -> DataFrame:
    """Compute the mean tip percentage and the count of positive fares per pickup zone."""
    return zone_tip_sums(trips).select(
        "pulocationid", _zone_mean().alias("tip_pct"), "trip_count"
    )


def mean_tip_pct(trips: DataFrame, baseline: Baseline = "trip") -> DataFrame:
    """Return a single row with `overall_avg`, the mean tip percentage across trips or zones."""
    return mean_tip_pct_from_sums(zone_tip_sums(trips), baseline)


def zones_above_mean_tip(
    trips: DataFrame, baseline: Baseline = "trip", k: int | None = None
) -> DataFrame:
    """Return the pickup zones whose tip percentage exceeds the `baseline` mean, highest first."""
    return zones_above_mean_tip_from_sums(zone_tip_sums(trips), baseline, k)


def zone_tip_sums(trips: DataFrame) -> DataFrame:
    """Compute the sum and count of tip percentages and the count of positive fares per pickup zone."""
    return (
        trips.filter(has_fare())
        .groupBy("pulocationid")
        .agg(
            F.sum(tip_pct()).alias("pct_sum"),
            F.count(tip_pct()).alias("pct_count"),
            F.count("*").alias("trip_count"),
        )
    )


def mean_tip_pct_from_sums(zone_sums: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute `mean_tip_pct` from rows with the `zone_tip_sums` schema."""
    numerator, denominator = _mean_numerator_denominator(baseline)
    return zone_sums.agg(F.try_divide(numerator, denominator).alias("overall_avg"))


def zones_above_mean_tip_from_sums(
    zone_sums: DataFrame, baseline: Baseline, k: int | None = None
) -> DataFrame:
    """Compute `zones_above_mean_tip` from rows with the `zone_tip_sums` schema.

    The overall mean uses a window over one row per zone, which avoids a second pass over the trips.
    """
    numerator, denominator = (
        expr.over(Window.partitionBy())
        for expr in _mean_numerator_denominator(baseline)
    )
    zone_tips = zone_sums.select(
        "pulocationid",
        _zone_mean().alias("tip_pct"),
        "trip_count",
        F.try_divide(numerator, denominator).alias("overall_avg"),
    )
    return rank_by_measure(
        zone_tips.filter(zone_tips.tip_pct > zone_tips.overall_avg),
        "tip_pct",
        ["pulocationid"],
        k,
    )


def _zone_mean() -> Column:
    return F.try_divide("pct_sum", "pct_count")


def _mean_numerator_denominator(baseline: Baseline) -> tuple[Column, Column]:
    if baseline == "trip":
        return F.sum("pct_sum"), F.sum("pct_count")
    if baseline == "zone":
        return F.sum(_zone_mean()), F.count(_zone_mean())
    raise ValueError(f"baseline must be 'trip' or 'zone', not {baseline!r}")
