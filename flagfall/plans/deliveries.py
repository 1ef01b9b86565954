"""Jobs that incrementally update stored tables from a new delivery of trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.joins import join_null_safe
from flagfall.operators.repeats import find_new_rows
from flagfall.operators.revenue import daily_zone_totals, summed_count_and_revenue
from flagfall.sources.parquet import read_trips, with_pickup_date
from flagfall.storage.days import collect_distinct_days, is_in_days
from flagfall.storage.files import check_locations
from flagfall.storage.scratch import materialize
from flagfall.storage.store import Store, Table

# Partition by month, since each day has only one row per zone.
DAILY_ZONE_TOTALS = Table(
    "",
    "trip_date date, pulocationid bigint, trip_count bigint, revenue double, "
    "first_delivery string, last_delivery string, month_start date",
    day_column="month_start",
)


def merge_delivery(spark: SparkSession, trips_path: str, output: str) -> DataFrame:
    """Append a delivery to the date-partitioned trips at `output`, skipping existing rows.

    Only dates present in both the table and the delivery are compared, and no file is rewritten.
    Returns the existing, added, skipped and final row counts per pickup date.
    """
    check_locations(spark, [trips_path], output)
    delivery = with_pickup_date(read_trips(spark, trips_path))
    store = Store(spark, output)
    table = Table("", delivery.schema, "pickup_date")
    store.recover()
    before = materialize(
        _count_rows_per_day(store.read(table), delivery), "rows-per-day"
    )
    overlap_days = collect_distinct_days(
        before.filter("stored_count > 0 AND delivered_count > 0"), "pickup_date"
    )
    is_overlap_day = is_in_days("pickup_date", overlap_days)
    late_rows = find_new_rows(
        delivery.filter(is_overlap_day), store.read(table, overlap_days)
    )
    new_rows = delivery.filter(~is_overlap_day).union(late_rows)
    store.apply(uuid.uuid4().hex, lambda txn: txn.append(table, new_rows))

    after = (
        store.read(table).groupBy("pickup_date").agg(F.count("*").alias("trip_count"))
    )
    added_count = F.col("trip_count") - F.col("stored_count")
    return join_null_safe(before, after, ["pickup_date"], "inner").select(
        "pickup_date",
        "stored_count",
        added_count.alias("added_count"),
        (F.col("delivered_count") - added_count).alias("skipped_count"),
        "trip_count",
    )


def upsert_daily_zone_totals(
    spark: SparkSession, trips_path: str, output: str, delivery: str
) -> DataFrame:
    """Upsert a delivery into the running trip and revenue totals per day and pickup zone.

    The `delivery` name is the idempotency key: each name is applied only once. Returns the full
    table at `output` with each row's `outcome`: `inserted` or `updated` by this delivery, or
    `unchanged`.
    """
    check_locations(spark, [trips_path], output)
    totals = daily_zone_totals(read_trips(spark, trips_path)).withColumns(
        {
            "first_delivery": F.lit(None).cast("string"),
            "last_delivery": F.lit(delivery),
            "month_start": F.trunc("trip_date", "month"),
        }
    )
    is_in_delivery = F.col("last_delivery") == delivery

    def merge_totals(df: DataFrame) -> DataFrame:
        last_delivery = F.when(F.bool_or(is_in_delivery), delivery).otherwise(
            F.max("last_delivery")
        )
        return df.groupBy("month_start", "trip_date", "pulocationid").agg(
            *summed_count_and_revenue(),
            F.coalesce(F.max("first_delivery"), F.lit(delivery)).alias(
                "first_delivery"
            ),
            last_delivery.alias("last_delivery"),
        )

    store = Store(spark, output)
    store.apply(
        delivery, lambda txn: txn.upsert(DAILY_ZONE_TOTALS, totals, merge_totals)
    )
    outcome = (
        F.when(F.col("first_delivery") == delivery, "inserted")
        .when(is_in_delivery, "updated")
        .otherwise("unchanged")
    )
    return store.read(DAILY_ZONE_TOTALS).select(
        "trip_date", "pulocationid", "trip_count", "revenue", outcome.alias("outcome")
    )


def _count_rows_per_day(existing: DataFrame, delivery: DataFrame) -> DataFrame:
    rows = existing.select("pickup_date", F.lit(True).alias("old")).union(
        delivery.select("pickup_date", F.lit(False))
    )
    return rows.groupBy("pickup_date").agg(
        F.count_if(rows.old).alias("stored_count"),
        F.count_if(~rows.old).alias("delivered_count"),
    )
