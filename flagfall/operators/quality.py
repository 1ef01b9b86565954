"""Data profiling and quality checks for incoming deliveries."""

from collections import defaultdict
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

from flagfall.functions.rules import has_fare
from flagfall.functions.times import ends_after_start, month_bounds, picked_up_between
from flagfall.operators.refunds import deduplicate_and_flag_refunds
from flagfall.operators.revenue import count_and_revenue
from flagfall.operators.zones import with_zone_names
from flagfall.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS

VALID = "valid"
ROUTE_NAME_COLUMNS = (
    "pickup_zone",
    "pickup_borough",
    "dropoff_zone",
    "dropoff_borough",
)

_REQUIRED_COLUMNS = (
    PICKUP_TIME,
    DROPOFF_TIME,
    "trip_distance",
    "fare_amount",
    "total_amount",
)


def table_size(rows: DataFrame) -> DataFrame:
    """Return a single row with `row_count` and `column_count`."""
    return rows.agg(
        F.count("*").alias("row_count"), F.lit(len(rows.columns)).alias("column_count")
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, minimum and maximum.

    Columns of the same type are profiled together in a single scan, and value counts are
    partially aggregated before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for field in rows.schema:
        columns_by_type[field.dataType].append(field.name)
    profiles = (
        _profile_columns_of_type(rows.select(names), dtype)
        for dtype, names in columns_by_type.items()
    )
    return reduce(DataFrame.union, profiles)


def with_verdict(trips: DataFrame, zones: DataFrame, month: date) -> DataFrame:
    """Validate trips delivered for `month` and add `verdict`: the first failed check or `valid`."""
    enriched = trips
    for join_key, flag_name in (
        ("pulocationid", "pickup_listed"),
        ("dolocationid", "dropoff_listed"),
    ):
        enriched = with_zone_names(
            enriched, zones.withColumn(flag_name, F.lit(True)), [flag_name], join_key
        )
    verdict = (
        F.when(reduce(or_, map(F.isnull, _REQUIRED_COLUMNS)), "missing_value")
        .when(~picked_up_between(*month_bounds(month)), "outside_month")
        .when(~ends_after_start(), "bad_duration")
        .when(~has_fare(), "bad_fare")
        .when(F.col("trip_distance") <= 0, "bad_distance")
        .when(F.isnull("pickup_listed") | F.isnull("dropoff_listed"), "unknown_zone")
        .otherwise(VALID)
    )
    return enriched.select(*trips.columns, verdict.alias("verdict"))


def curated_records(trips: DataFrame, zones: DataFrame, month: date) -> DataFrame:
    """Deduplicate trips and add `ROUTE_NAME_COLUMNS` and a validation `verdict`.

    Extends the checks in `with_verdict` with the `bad_total` and `refunded` verdicts.
    """
    records = with_verdict(deduplicate_and_flag_refunds(trips), zones, month)
    verdict = (
        F.when(F.col("verdict") != VALID, F.col("verdict"))
        .when(F.col("total_amount") <= 0, "bad_total")
        .when(F.col("refunded"), "refunded")
        .otherwise(VALID)
    )
    for join_key, names in zip(
        ROUTE_KEYS, (ROUTE_NAME_COLUMNS[:2], ROUTE_NAME_COLUMNS[2:])
    ):
        lookup = zones.select("locationid", "zone", "borough").toDF(
            "locationid", *names
        )
        records = with_zone_names(records, lookup, names, join_key)
    return records.select(*trips.columns, *ROUTE_NAME_COLUMNS, verdict.alias("verdict"))


def verdicts_by_vendor(validated_trips: DataFrame) -> DataFrame:
    """Return trip count and revenue per vendor and verdict from the output of `with_verdict`."""
    return validated_trips.groupBy("vendorid", "verdict").agg(*count_and_revenue())


def _profile_columns_of_type(rows: DataFrame, dtype: DataType) -> DataFrame:
    """Compute `column_profile` for columns that all have type `dtype`."""
    unpivoted = rows.select(
        F.posexplode(F.array(*rows.columns)).alias("index", "value")
    )
    # Zero-count placeholders give every column a profile row, even if the table is empty.
    placeholders = rows.sparkSession.range(len(rows.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    value_counts = unpivoted.groupBy("index", "value").count().union(placeholders)
    numeric_value = (
        value_counts.value if isinstance(dtype, NumericType) else F.lit(None)
    )
    timestamp_value = (
        value_counts.value if isinstance(dtype, TimestampNTZType) else F.lit(None)
    )
    profile = value_counts.groupBy("index").agg(
        F.get(F.lit([name.lower() for name in rows.columns]), "index").alias(
            "column_name"
        ),
        F.sum("count").alias("row_count"),
        F.sum(F.when(value_counts.value.isNull(), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(numeric_value.cast("double")).alias("min_number"),
        F.max(numeric_value.cast("double")).alias("max_number"),
        F.min(timestamp_value.cast("timestamp_ntz")).alias("min_time"),
        F.max(timestamp_value.cast("timestamp_ntz")).alias("max_time"),
    )
    return profile.drop("index")
