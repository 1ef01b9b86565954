"""Trip demand by day and hour.

All windows run over aggregated counts, so their size scales with the date range, not trip volume.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.money import money_sum
from flagfall.functions.rules import positive_or_null
from flagfall.functions.times import month_bounds, picked_up_between, pickup_date
from flagfall.operators.zones import with_zone_names
from flagfall.schema import PICKUP_TIME

_ONE_DAY = timedelta(days=1)


def daily_trips(trips: DataFrame) -> DataFrame:
    """Count trips per observed pickup date. Trips without a pickup time get a null date."""
    return trips.groupBy(pickup_date().alias("trip_date")).agg(
        F.count("*").alias("daily_trips")
    )


def daily_moving_avg(
    trips: DataFrame, preceding: int = 3, following: int = 3
) -> DataFrame:
    """Return `daily_trips` with a centred `moving_avg`."""
    return with_moving_avg(daily_trips(trips), preceding, following)


def first_days_moving_avg(trips: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` rows of `daily_moving_avg`, ordered by date."""
    return first_days_with_moving_avg(daily_trips(trips), n)


def with_moving_avg(
    daily_counts: DataFrame, preceding: int = 3, following: int = 3
) -> DataFrame:
    """Add `moving_avg` to daily counts.

    The window frame is row-based, so it skips missing dates and shrinks at both ends of the series.
    """
    window = Window.orderBy("trip_date").rowsBetween(-preceding, following)
    return daily_counts.withColumn("moving_avg", F.avg("daily_trips").over(window))


def first_days_with_moving_avg(
    daily_counts: DataFrame, n: int, preceding: int = 3, following: int = 3
) -> DataFrame:
    """Return the first `n` rows of `with_moving_avg`, computed from only the required dates."""
    required_days = daily_counts.orderBy("trip_date").limit(n + following)
    return (
        with_moving_avg(required_days, preceding, following)
        .orderBy("trip_date")
        .limit(n)
    )


def trips_on_days(trips: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return `trip_count` for each `pickup_date` in `days`, with 0 for dates without trips."""
    date_filter = reduce(
        or_, (picked_up_between(day, day + _ONE_DAY) for day in days), F.lit(False)
    )
    return count_trips_on_days(
        trips.filter(date_filter).select(pickup_date().alias("pickup_date")), days
    )


def count_trips_on_days(
    df: DataFrame, days: Sequence[date], weight: str | None = None
) -> DataFrame:
    """Compute `trips_on_days` from a `pickup_date` column and an optional `weight` column."""
    requested_date = F.explode(
        F.lit([day.isoformat() for day in days]).cast("array<date>")
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        requested_date, F.lit(0)
    )
    filtered = df.filter(F.col("pickup_date").isin(*days))
    counts = filtered.select(
        "pickup_date", (F.col(weight) if weight else F.lit(1)).alias("trips")
    )
    return (
        counts.union(zero_counts)
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("trip_count"))
    )


def zone_daily_trend(trips: DataFrame, month: date) -> DataFrame:
    """Return zero-filled daily counts for each zone with pickups in the month containing `month`.

    `moving_avg` covers three calendar days on either side, within the month. `week_change` is the
    difference from seven days earlier.
    """
    start, end = month_bounds(month)
    month_trips = trips.filter(
        picked_up_between(start, end) & F.col("pulocationid").isNotNull()
    )
    counts = month_trips.groupBy(
        "pulocationid", pickup_date().alias("trip_date")
    ).count()
    count_maps = counts.groupBy("pulocationid").agg(
        F.map_from_entries(F.collect_list(F.struct("trip_date", "count"))).alias(
            "by_date"
        )
    )
    date_spine = count_maps.withColumn(
        "trip_date", F.explode(F.sequence(F.lit(start), F.lit(end - _ONE_DAY)))
    )
    daily_count = F.coalesce(F.try_element_at("by_date", "trip_date"), F.lit(0))
    series = date_spine.select(
        "pulocationid", "trip_date", daily_count.alias("daily_trips")
    )
    zone_window = Window.partitionBy("pulocationid").orderBy("trip_date")
    return series.withColumns(
        {
            "moving_avg": F.avg("daily_trips").over(zone_window.rowsBetween(-3, 3)),
            "week_change": F.col("daily_trips")
            - F.lag("daily_trips", 7).over(zone_window),
        }
    )


def weekday_hour_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup counts and mean positive fare by borough, weekday (Monday is 1) and hour."""
    pickups = trips.filter(F.col(PICKUP_TIME).isNotNull()).withColumns(
        {"weekday": F.weekday(pickup_date()) + 1, "pickup_hour": F.hour(PICKUP_TIME)}
    )
    fare = positive_or_null("fare_amount")
    zone_stats = pickups.groupBy("pulocationid", "weekday", "pickup_hour").agg(
        F.count("*").alias("trips"),
        money_sum(fare).alias("fares"),
        F.count(fare).alias("charged"),
    )
    group_keys = ("borough", "weekday", "pickup_hour")
    borough_stats = (
        with_zone_names(zone_stats, zones, ["borough"])
        .groupBy(*group_keys)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.try_divide(money_sum("fares"), F.sum("charged")).alias("avg_fare"),
        )
    )
    share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("borough")
    )
    return borough_stats.select(
        *group_keys, "trip_count", share.alias("trip_share"), "avg_fare"
    )
