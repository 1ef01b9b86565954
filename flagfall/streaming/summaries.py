"""Incrementally update summary tables from streaming trips, including arbitrarily late data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.demand import daily_trips, with_moving_avg
from flagfall.operators.revenue import hourly_zone_totals, summed_count_and_revenue
from flagfall.operators.timeline import (
    LONG_GAP_SECONDS,
    merge_sessions,
    build_partial_sessions,
)
from flagfall.schema import PICKUP_TIME
from flagfall.storage.days import collect_distinct_days
from flagfall.storage.files import check_no_overlap
from flagfall.storage.scratch import cached
from flagfall.storage.store import Transaction, Table
from flagfall.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    read_trip_stream,
)

DAILY_DEMAND = Table(
    "daily_demand",
    "trip_date date, daily_trips bigint, moving_avg double, month_start date",
    day_column="month_start",
)
HOURLY_TOTALS = Table(
    "hourly_totals",
    "pulocationid bigint, hour_start timestamp_ntz, trip_count bigint, revenue double, "
    "fraud_count bigint, trip_date date",
    day_column="trip_date",
)
SESSIONS = Table(
    "spells",
    "pulocationid bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, "
    "trip_count bigint, revenue double, end_date date",
    day_column="end_date",
)


def stream_daily_demand(
    spark: SparkSession,
    trips_path: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily trip counts and their centred moving average in `<output>/daily_demand`."""
    check_no_overlap(spark, trips_path, output)
    pickups = _read_trips_with_pickup_time(spark, trips_path, pace).select(PICKUP_TIME)
    store = run_foreach_batch("daily", pickups, _update_daily_demand, output, pace)
    return store.read(DAILY_DEMAND).drop("month_start")


def stream_hourly_totals(
    spark: SparkSession,
    trips_path: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly trip counts, revenue and fraud counts per zone in `<output>/hourly_totals`."""
    check_no_overlap(spark, trips_path, output)
    trips = _read_trips_with_pickup_time(spark, trips_path, pace).select(
        PICKUP_TIME,
        "pulocationid",
        "total_amount",
        "fare_amount",
        "trip_distance",
        "passenger_count",
    )
    store = run_foreach_batch("hourly", trips, _upsert_hourly_totals, output, pace)
    return store.read(HOURLY_TOTALS).drop("trip_date")


def stream_busy_spells(
    spark: SparkSession,
    trips_path: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize pickups per zone and maintain the sessions in `<output>/spells`."""
    check_no_overlap(spark, trips_path, output)
    trips = _read_trips_with_pickup_time(spark, trips_path, pace)
    pickups = trips.select(PICKUP_TIME, "pulocationid", "total_amount")
    store = run_foreach_batch("spells", pickups, _merge_sessions, output, pace)
    return store.read(SESSIONS).drop("end_date")


def _read_trips_with_pickup_time(
    spark: SparkSession, path: str, pace: TriggerConfig
) -> DataFrame:
    return read_trip_stream(spark, path, pace).filter(F.col(PICKUP_TIME).isNotNull())


def _update_daily_demand(batch: DataFrame, change: Transaction) -> None:
    """Recompute the full series (one row per day), since a new date shifts nearby window frames."""
    existing_df = change.store.read(DAILY_DEMAND).select("trip_date", "daily_trips")
    by_date = existing_df.union(daily_trips(batch)).groupBy("trip_date")
    counts = by_date.agg(F.sum("daily_trips").alias("daily_trips"))
    daily_demand = with_moving_avg(counts).withColumn(
        "month_start", F.trunc("trip_date", "month")
    )
    change.replace_days(DAILY_DEMAND, daily_demand)


def _upsert_hourly_totals(batch: DataFrame, change: Transaction) -> None:
    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("trip_date", "pulocationid", "hour_start").agg(
            *summed_count_and_revenue(), F.sum("fraud_count").alias("fraud_count")
        )

    hourly_totals = hourly_zone_totals(batch).withColumn(
        "trip_date", F.col("hour_start").cast("date")
    )
    change.upsert(HOURLY_TOTALS, hourly_totals, merge_totals)


def _merge_sessions(batch: DataFrame, change: Transaction) -> None:
    """Merge the batch into the stored sessions, rewriting only the partitions that may change."""
    with cached(_with_end_date(build_partial_sessions(batch))) as new_sessions:
        candidates = _filter_candidate_sessions(
            _prune_session_partitions(change.store.read(SESSIONS), new_sessions),
            new_sessions,
        )
        affected_days = collect_distinct_days(
            new_sessions.unionByName(candidates), "end_date"
        )
        sessions = merge_sessions(
            new_sessions.unionByName(change.store.read(SESSIONS, affected_days))
        )
        change.replace_days(SESSIONS, _with_end_date(sessions), affected_days)


def _prune_session_partitions(
    sessions: DataFrame, new_sessions: DataFrame
) -> DataFrame:
    """Prune partitions whose sessions ended too early to merge with any of `new_sessions`."""
    min_end_date = new_sessions.agg(
        (F.min("first_pickup") - _session_gap()).cast("date").cast("string")
    ).first()[0]
    return sessions.filter(F.col("end_date") >= F.lit(min_end_date).cast("date"))


def _session_gap() -> Column:
    return F.lit(timedelta(seconds=LONG_GAP_SECONDS))


def _filter_candidate_sessions(
    sessions: DataFrame, new_sessions: DataFrame
) -> DataFrame:
    """Return sessions that, padded by the gap, overlap a day with a new session in their zone."""
    gap = _session_gap()
    date_bounds = (F.col("first_pickup") - gap).cast("date"), (
        F.col("last_pickup") + gap
    ).cast("date")
    session_days = sessions.withColumn("day", F.explode(F.sequence(*date_bounds)))
    new_zone_days = new_sessions.select(
        "pulocationid", F.col("end_date").alias("day")
    ).distinct()
    return session_days.join(new_zone_days, ["pulocationid", "day"], "left_semi").drop(
        "day"
    )


def _with_end_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("end_date", F.col("last_pickup").cast("date"))
