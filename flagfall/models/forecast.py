"""Forecast next week's pickups per zone and hour.

A forecast is the product of the zone's baseline daily pickups for the day type (workday or
weekend), a citywide day-of-week factor, and the hour's share of the day. The first two are medians,
across weeks and across matching weekdays, and the third weights every day equally. This makes the
forecast robust to holidays, events and heavily duplicated meter records at any data volume.

A month contains each hour of the week only four or five times, too few for a low-volume zone. The
hourly share is therefore shrunk towards the zone's share for that hour across all days of the same
type, which is in turn shrunk towards the citywide profile. High-volume zones keep their own pattern.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.times import (
    is_weekend,
    month_bounds,
    picked_up_between,
    pickup_date,
)
from flagfall.schema import PICKUP_TIME
from flagfall.storage.scratch import materialize

# At this many expected pickups, the observed count and the prior mean have equal weight.
_ZONE_PRIOR = 5
_WEEKDAY_PRIOR = 100


def forecast_week(trips: DataFrame, zones: DataFrame, month: date) -> DataFrame:
    """Return `forecast_trips` for every listed zone and each hour of the week after `month`."""
    start, end = month_bounds(month)
    history = materialize(_hourly_pickups(trips, start, end), "hourly-pickups")
    history = history.withColumns(_day_type_columns())
    baselines = _baseline_daily_pickups(history, zones, start, end)
    share_of_day = F.col("pickups") / F.sum("pickups").over(
        Window.partitionBy("locationid", "day")
    )
    observed_shares = (
        history.withColumn("share", share_of_day)
        .groupBy("locationid", "weekday", "hour")
        .agg(F.sum("share").alias("shares"))
    )
    forecast_grid = (
        zones.select("locationid", _explode_date_range(end, end + timedelta(days=7)))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumns(_day_type_columns())
        .join(observed_shares, ["locationid", "weekday", "hour"], "left")
        .join(baselines, ["locationid", "weekend"])
        .join(_weekday_factors(history, start, end), "weekday")
        .withColumn("pickups", F.zeroifnull("shares") * F.col("level"))
    )

    def sum_pickups_by(*keys: str) -> Column:
        return F.sum("pickups").over(Window.partitionBy("weekend", *keys))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.zeroifnull(F.try_divide(numerator, denominator))

    zone_total = sum_pickups_by("locationid")
    day_total = sum_pickups_by("locationid", "weekday")
    city_prior = zone_total * safe_divide(sum_pickups_by("hour"), sum_pickups_by())
    zone_posterior = _posterior_mean(
        sum_pickups_by("locationid", "hour"), city_prior, _ZONE_PRIOR
    )
    day_posterior = _posterior_mean(
        F.col("pickups"),
        zone_posterior * safe_divide(day_total, zone_total),
        _WEEKDAY_PRIOR,
    )
    share = F.when(day_total > 0, safe_divide(day_posterior, day_total)).otherwise(
        safe_divide(zone_posterior, zone_total)
    )
    forecast = F.col("level") * F.col("weekday_factor") * share
    return forecast_grid.select(
        "locationid", _hour_start(), forecast.alias("forecast_trips")
    )


def with_actual_trips(
    forecast: DataFrame, later_trips: DataFrame, month: date
) -> DataFrame:
    """Join `actual_trips` from a later batch to the forecast for the week after `month`."""
    _, start = month_bounds(month)
    actual = _hourly_pickups(later_trips, start, start + timedelta(days=7)).select(
        "locationid", _hour_start(), F.col("pickups").alias("actual_trips")
    )
    return forecast.join(actual, ["locationid", "hour_start"], "left").fillna(
        {"actual_trips": 0}
    )


def _hourly_pickups(trips: DataFrame, start: date, end: date) -> DataFrame:
    grouped = trips.filter(picked_up_between(start, end)).groupBy(
        F.col("pulocationid").alias("locationid"),
        pickup_date().alias("day"),
        F.hour(PICKUP_TIME).alias("hour"),
    )
    return grouped.agg(F.count("*").alias("pickups"))


def _baseline_daily_pickups(
    history: DataFrame, zones: DataFrame, start: date, end: date
) -> DataFrame:
    """Return `level` per zone and day type: the median across weeks of mean daily pickups."""
    calendar = zones.select(
        "locationid", _explode_date_range(start, end), F.lit(0).alias("pickups")
    )
    counts = calendar.withColumn("days", F.lit(1)).union(
        history.select(*calendar.columns, F.lit(0))
    )
    weekly = counts.groupBy(
        "locationid", is_weekend("day").alias("weekend"), F.weekofyear("day")
    ).agg(F.try_divide(F.sum("pickups"), F.sum("days")).alias("per_day"))
    return weekly.groupBy("locationid", "weekend").agg(
        F.median("per_day").alias("level")
    )


def _weekday_factors(history: DataFrame, start: date, end: date) -> DataFrame:
    """Return each weekday's citywide median pickups relative to the average for its day type."""
    calendar = history.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(start, end)
    )
    counts = history.select("day", "pickups").union(
        calendar.withColumn("pickups", F.lit(0))
    )
    daily = (
        counts.groupBy("day")
        .agg(F.sum("pickups").alias("pickups"))
        .withColumns(_day_type_columns())
    )
    medians = daily.groupBy("weekend", "weekday").agg(
        F.median("pickups").alias("pickups")
    )
    factor = F.try_divide(
        "pickups", F.avg("pickups").over(Window.partitionBy("weekend"))
    )
    return medians.select(
        "weekday", F.coalesce(factor, F.lit(1.0)).alias("weekday_factor")
    )


def _day_type_columns() -> dict[str, Column]:
    return {"weekday": F.weekday("day"), "weekend": is_weekend("day")}


def _posterior_mean(count: Column, expected: Column, prior_strength: float) -> Column:
    """Return the posterior mean of a Poisson count under a gamma prior centred on `expected`."""
    return expected * (count + prior_strength) / (expected + prior_strength)


def _explode_date_range(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1)))).alias(
        "day"
    )


def _hour_start() -> Column:
    since_midnight = F.make_dt_interval(hours=F.col("hour"))
    return (F.col("day").cast("timestamp_ntz") + since_midnight).alias("hour_start")
