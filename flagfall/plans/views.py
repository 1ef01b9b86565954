"""The SQL interface: temp views with fixed names, and the statements in `sql/` that query them.

    taxi_trips        trip records
    zone_lookup       the zone lookup table
    taxi_partitioned  trip records with a `pickup_date` column

After `register_totals`:

    trip_totals       additive aggregates per pickup zone, payment type and pickup date
    zone_totals       `trip_totals` rolled up by pickup zone and payment type
    day_totals        `trip_totals` rolled up by pickup date
    zone_dropoffs     trip count per drop-off zone
    all_totals        the union of `trip_totals` and `zone_dropoffs`
    zone_tips         `tip_pct` and `trip_count` per pickup zone

Inside a `cached_trips` block:

    cached_trips      trips above the fare threshold, with all columns
"""

from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.rules import (
    EXPENSIVE_FARE_THRESHOLD,
    LONG_DISTANCE_THRESHOLD,
    STRICT_RULE,
    FraudRule,
    is_expensive,
)
from flagfall.sources.parquet import with_pickup_date
from flagfall.storage.scratch import materialize

_DEFAULT_PARAMETERS = {
    "min_fare": EXPENSIVE_FARE_THRESHOLD,
    "min_distance": LONG_DISTANCE_THRESHOLD,
    "top": 10,
}


def register_views(trips: DataFrame, zones: DataFrame | None = None) -> None:
    """Create or replace temp views for the DataFrames in their session. No data is persisted."""
    trips.createOrReplaceTempView("taxi_trips")
    with_pickup_date(trips).createOrReplaceTempView("taxi_partitioned")
    if zones is not None:
        zones.createOrReplaceTempView("zone_lookup")


def register_totals(spark: SparkSession, rule: FraudRule = STRICT_RULE) -> None:
    """Aggregate the trips in one scan and register the totals as views for downstream statements."""
    totals = materialize(run_statement(spark, "trip_totals", rule), "trip-totals")
    totals.createOrReplaceTempView("all_totals")
    totals.filter("NOT is_dropoff").createOrReplaceTempView("trip_totals")
    # Only a few rows per zone and one per day: use one partition to group and join without a shuffle.
    rollup = materialize(
        run_statement(spark, "rolled_up_totals"), "summed-trip-totals"
    ).coalesce(1)
    for view, predicate in (
        ("zone_totals", "NOT is_dropoff AND NOT is_day"),
        ("day_totals", "is_day"),
        ("zone_dropoffs", "is_dropoff"),
    ):
        rollup.filter(predicate).drop("is_day").createOrReplaceTempView(view)
    run_statement(spark, "zone_tip_pct").createOrReplaceTempView("zone_tips")


def run_statement(
    spark: SparkSession, name: str, rule: FraudRule = STRICT_RULE, **parameters: object
) -> DataFrame:
    """Run `sql/<name>.sql` against the views, with `parameters` overriding the default thresholds."""
    statement = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    fraud_parameters = {
        "fraud_fare": rule.min_fare,
        "fraud_distance": rule.max_distance,
        "flag_empty_cabs": not rule.require_passengers,
    }
    return spark.sql(
        statement, args={**_DEFAULT_PARAMETERS, **fraud_parameters, **parameters}
    )


@contextmanager
def cached_trips(
    spark: SparkSession,
    name: str = "cached_trips",
    min_fare: float = EXPENSIVE_FARE_THRESHOLD,
) -> Iterator[None]:
    """Register trips above `min_fare` as a lazily cached temp view and drop it on exit."""
    spark.table("taxi_trips").filter(is_expensive(min_fare)).createOrReplaceTempView(
        name
    )
    try:
        spark.sql("CACHE LAZY TABLE IDENTIFIER(:name)", args={"name": name})
        yield
    finally:
        spark.catalog.dropTempView(name)


def cached_table_counts(
    spark: SparkSession,
    name: str = "cached_trips",
    min_fare: float = EXPENSIVE_FARE_THRESHOLD,
    min_distance: float = LONG_DISTANCE_THRESHOLD,
) -> DataFrame:
    """Count expensive trips and their long-distance subset using SQL on a cached view."""
    with cached_trips(spark, name, min_fare):
        counts = run_statement(
            spark, "cached_table_counts", cache=name, min_distance=min_distance
        )
        return materialize(counts, "table-counts")
