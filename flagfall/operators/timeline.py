"""Time series analysis and sessionization of pickups and drop-offs.

Sorting a busy zone, or the whole city, in one task would not scale. Trips are therefore
pre-aggregated in parallel within short time slots, and only one summary row per slot is sorted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flagfall.functions.times import (
    HOUR_SECONDS,
    ends_after_start,
    interval_seconds,
    slot_start,
)
from flagfall.operators.revenue import count_and_revenue, summed_count_and_revenue
from flagfall.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS

LONG_GAP_SECONDS = 600

# Slot lengths must divide a day evenly, so that no slot spans midnight.
_ZONE_SLOT_SECONDS = 600
_CITY_SLOT_SECONDS = 60


def zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per zone and hour, with the net and cumulative inflow of cabs."""
    events = _explode_trip_events(trips, zone_id=ROUTE_KEYS).filter(
        F.col("zone_id").isNotNull()
    )
    hourly_events = events.withColumn("hour_start", slot_start("time", HOUR_SECONDS))
    counts = hourly_events.groupBy("zone_id", "hour_start").agg(
        F.count_if(F.col("change") > 0).alias("pickup_count"),
        F.count_if(F.col("change") < 0).alias("dropoff_count"),
    )
    net_inflow = F.col("dropoff_count") - F.col("pickup_count")
    zone_window = Window.partitionBy("zone_id").orderBy("hour_start")
    return counts.withColumns(
        {
            "net_inflow": net_inflow,
            "running_inflow": F.sum(net_inflow).over(zone_window),
        }
    )


def zone_pickup_gaps(
    trips: DataFrame, long_gap_seconds: int = LONG_GAP_SECONDS
) -> DataFrame:
    """Summarize the gaps between consecutive pickups, per zone and date of the later pickup.

    Gaps can span midnight and days without trips. Simultaneous pickups have a gap of 0.
    """
    gap_threshold = F.lit(timedelta(seconds=long_gap_seconds))
    zero_interval = F.lit(timedelta(0))
    pickups = trips.dropna(subset=["pulocationid", PICKUP_TIME])
    counts_by_time = pickups.groupBy(
        "pulocationid", F.col(PICKUP_TIME).alias("time")
    ).count()

    slot_window = Window.partitionBy("pulocationid", "slot").orderBy("time")
    slots = (
        counts_by_time.withColumn("slot", slot_start("time", _ZONE_SLOT_SECONDS))
        .withColumn("gap", F.col("time") - F.lag("time").over(slot_window))
        .groupBy("pulocationid", "slot")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            (F.sum("count") - 1).alias("inner_count"),
            F.max("gap").alias("inner_max"),
            F.count_if(F.col("gap") > gap_threshold).alias("inner_long"),
        )
    )

    previous_pickup = F.lag("last_time").over(
        Window.partitionBy("pulocationid").orderBy("slot")
    )
    slots = slots.withColumn("entry_gap", F.col("first_time") - previous_pickup)
    gap_count = F.sum("inner_count") + F.count("entry_gap")
    total_gap = F.sum(
        slots.last_time - slots.first_time + F.coalesce("entry_gap", zero_interval)
    )
    max_gap = F.max(F.greatest("inner_max", "entry_gap", zero_interval))
    daily_gaps = slots.groupBy(
        "pulocationid", slots.slot.cast("date").alias("trip_date")
    ).agg(
        gap_count.alias("gap_count"),
        F.try_divide(interval_seconds(total_gap), gap_count).alias("avg_gap_seconds"),
        interval_seconds(max_gap).alias("max_gap_seconds"),
        (F.sum("inner_long") + F.count_if(slots.entry_gap > gap_threshold)).alias(
            "long_gap_count"
        ),
    )
    return daily_gaps.filter(daily_gaps.gap_count > 0)


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each date's peak trip concurrency, measured at pickups, and when it first occurred.

    A trip is active from pickup (inclusive) to drop-off (exclusive), even across midnight.
    """
    events = _explode_trip_events(trips.filter(ends_after_start()))
    net_change = F.sum("change")
    spans = events.groupBy("time").agg(
        net_change.alias("net"),
        F.when(F.max("change") > 0, net_change).alias("peak"),
        F.col("time").alias("peak_time"),
    )
    slot_spans = _merge_spans(spans, slot_start("time", _CITY_SLOT_SECONDS))
    daily_spans = _merge_spans(slot_spans, F.col("time").cast("date"))
    peaks = daily_spans.select(
        F.col("time").alias("trip_date"),
        _peak_since_start(Window.orderBy("time")).alias("peak_trips"),
        "peak_time",
    )
    return peaks.filter(peaks.peak_trips.isNotNull())


def zone_busy_spells(
    trips: DataFrame, max_gap_seconds: int = LONG_GAP_SECONDS
) -> DataFrame:
    """Sessionize each zone's pickups, starting a new session when a gap exceeds `max_gap_seconds`."""
    return merge_sessions(
        build_partial_sessions(trips, max_gap_seconds), max_gap_seconds
    )


def build_partial_sessions(
    trips: DataFrame, max_gap_seconds: int = LONG_GAP_SECONDS
) -> DataFrame:
    """Build one partial session per zone and slot. A slot of `max_gap_seconds` cannot hold a longer gap."""
    valid_trips = trips.filter(F.col("pulocationid").isNotNull())
    with_slot = valid_trips.withColumn("slot", slot_start(PICKUP_TIME, max_gap_seconds))
    partial_sessions = with_slot.groupBy("pulocationid", "slot").agg(
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
        *count_and_revenue(),
    )
    return partial_sessions.drop("slot")


def merge_sessions(
    sessions: DataFrame, max_gap_seconds: int = LONG_GAP_SECONDS
) -> DataFrame:
    """Merge the sessions of a zone that overlap or are at most `max_gap_seconds` apart."""
    zone_window = Window.partitionBy("pulocationid").orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_pickup") - previous_end > F.lit(
        timedelta(seconds=max_gap_seconds)
    )
    with_session_id = sessions.withColumn("after_break", is_new_session).withColumn(
        "spell", F.count_if("after_break").over(zone_window)
    )
    merged = with_session_id.groupBy("pulocationid", "spell").agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        *summed_count_and_revenue(),
    )
    return merged.drop("spell")


def _explode_trip_events(
    trips: DataFrame, **extra_columns: tuple[str, str]
) -> DataFrame:
    """Explode each trip into pickup and drop-off events, with a `time` and a `change` of +1 or -1.

    `extra_columns` maps each additional output column to its (pickup, drop-off) source columns.
    """
    source_columns = {"time": (PICKUP_TIME, DROPOFF_TIME), **extra_columns}
    event_columns = (
        F.when(F.col("change") > 0, F.col(pickup)).otherwise(F.col(dropoff)).alias(name)
        for name, (pickup, dropoff) in source_columns.items()
    )
    return trips.withColumn("change", F.explode(F.lit([1, -1]))).select(
        "change", *event_columns
    )


def _merge_spans(spans: DataFrame, period: Column) -> DataFrame:
    """Merge the spans of each period into one.

    A span starts at `time` and changes the active trip count by `net`. Its `peak` is the highest
    concurrency at a pickup, relative to the count before the span, or null if it has no pickup.
    """
    period_window = Window.partitionBy("period").orderBy("time")
    levels = spans.withColumn("period", period).withColumn(
        "level", _peak_since_start(period_window)
    )
    peak_sort_key = F.when(
        levels.level.isNotNull(), F.struct(-levels.level, "peak_time")
    )
    return levels.groupBy(levels.period.alias("time")).agg(
        F.sum("net").alias("net"),
        F.max("level").alias("peak"),
        F.min(peak_sort_key)["peak_time"].alias("peak_time"),
    )


def _peak_since_start(window: WindowSpec) -> Column:
    return F.sum("net").over(window) - F.col("net") + F.col("peak")
