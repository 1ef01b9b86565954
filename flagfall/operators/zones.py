"""Traffic metrics per zone and operations on the zone lookup table.

The lookup has one row per `locationid`. Trips are aggregated by zone id before joining it, so a
busy zone never skews a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.money import money_mean, money_sum
from flagfall.functions.rules import STRICT_RULE, FraudRule, positive_or_null, tip_pct
from flagfall.joins import broadcast_if_small
from flagfall.operators.ranking import rank_by_measure
from flagfall.schema import ZONE_TEXT_COLUMNS


def with_zone_names(
    df: DataFrame,
    zones: DataFrame,
    name_columns: Sequence[str] = ("zone", "borough"),
    join_key: str = "pulocationid",
) -> DataFrame:
    """Left join the lookup's `name_columns` on `join_key`. Null or unmatched ids get null names."""
    lookup = zones.select(F.col("locationid").alias(join_key), *name_columns)
    return df.join(broadcast_if_small(lookup), join_key, "left")


def pickups_by_zone(trips: DataFrame) -> DataFrame:
    """Return the `trip_count` per pickup zone."""
    return trips.groupBy("pulocationid").agg(F.count("*").alias("trip_count"))


def dropoffs_by_zone(trips: DataFrame) -> DataFrame:
    """Return the `dropoff_count` per drop-off zone."""
    return trips.groupBy("dolocationid").agg(F.count("*").alias("dropoff_count"))


def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` zones by pickup count."""
    return rank_by_measure(pickups_by_zone(trips), "trip_count", ["pulocationid"], k)


def zone_activity(trips: DataFrame, k: int | None = None) -> DataFrame:
    """Rank the zones that have both pickups and drop-offs by their combined count."""
    return rank_activity(pickups_by_zone(trips), dropoffs_by_zone(trips), k)


def pickup_activity(trips: DataFrame, k: int | None = None) -> DataFrame:
    """Compute `total_activity` for trips without a drop-off zone by self-joining the pickup counts."""
    pickups = pickups_by_zone(trips)
    return rank_activity(pickups, pickups, k).select("zone_id", "total_activity")


def rank_doubled_pickups(pickups: DataFrame, k: int | None = None) -> DataFrame:
    """Compute `pickup_activity` from the output of `pickups_by_zone`, without a join."""
    activity = pickups.selectExpr(
        "pulocationid AS zone_id", "2 * trip_count AS total_activity"
    )
    return rank_by_measure(
        activity.filter("zone_id IS NOT NULL"), "total_activity", ["zone_id"], k
    )


def rank_activity(
    pickups: DataFrame, dropoffs: DataFrame, k: int | None = None
) -> DataFrame:
    """Compute `zone_activity` from two DataFrames of (zone id, count).

    Both inputs are already partitioned by id, so a sort-merge join needs no further shuffle.
    """
    dropoffs = dropoffs.toDF("zone_id", "dropoff_count").hint("merge")
    joined = pickups.toDF("zone_id", "pickup_count").join(dropoffs, "zone_id")
    activity = joined.withColumn(
        "total_activity", F.col("pickup_count") + F.col("dropoff_count")
    )
    return rank_by_measure(activity, "total_activity", ["zone_id"], k)


def zone_lookup_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Report whether each id in either input is in the lookup (`listed`) and how trips use it (`seen`)."""
    pickups = pickups_by_zone(trips).toDF("zone_id", "pickup_count")
    dropoffs = dropoffs_by_zone(trips).toDF("zone_id", "dropoff_count")
    zone_ids = (
        zones.select(F.col("locationid").alias("zone_id"), F.lit(True).alias("listed"))
        .unionByName(pickups, allowMissingColumns=True)
        .unionByName(dropoffs, allowMissingColumns=True)
        .filter(F.col("zone_id").isNotNull())
    )
    defaults = {"listed": False, "pickup_count": 0, "dropoff_count": 0}
    coverage = zone_ids.groupBy("zone_id").agg(
        *(F.max(name).alias(name) for name in defaults)
    )
    has_pickups = F.col("pickup_count") > 0
    has_dropoffs = F.col("dropoff_count") > 0
    usage = (
        F.when(has_pickups & has_dropoffs, "both")
        .when(has_pickups, "pickup_only")
        .when(has_dropoffs, "dropoff_only")
        .otherwise("never")
    )
    return coverage.fillna(defaults).withColumn("seen", usage)


def zone_scorecard(
    trips: DataFrame, zones: DataFrame, rule: FraudRule = STRICT_RULE
) -> DataFrame:
    """Compute demand, revenue, tip and fraud metrics for every zone in the lookup, even without trips."""
    pickups = trips.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.count("*").alias("pickup_count"),
        money_sum("total_amount").alias("revenue"),
        money_mean(positive_or_null("fare_amount")).alias("avg_fare"),
        F.avg(tip_pct()).alias("tip_pct"),
        F.count_if(rule.matches()).alias("fraud_count"),
    )
    dropoffs = dropoffs_by_zone(trips).withColumnRenamed("dolocationid", "locationid")
    metrics = zones.join(pickups, "locationid", "left").join(
        dropoffs, "locationid", "left"
    )
    return metrics.fillna(
        0, ["pickup_count", "dropoff_count", "revenue", "fraud_count"]
    ).select(
        "locationid",
        "zone",
        "borough",
        "pickup_count",
        "dropoff_count",
        "revenue",
        "avg_fare",
        "tip_pct",
        "fraud_count",
        F.rank().over(Window.orderBy(F.desc("revenue"))).alias("revenue_rank"),
    )


def upsert_zone_lookup(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the zone lookup and return the result with each id's `outcome`.

    The outcome is `inserted`, `updated`, `unchanged`, or `kept` if the id is not in `updates`.
    """
    attributes = F.struct(*ZONE_TEXT_COLUMNS)
    joined = zones.select("locationid", attributes.alias("old")).join(
        updates.select("locationid", attributes.alias("new")), "locationid", "full"
    )
    outcome = (
        F.when(joined.old.isNull(), "inserted")
        .when(joined.new.isNull(), "kept")
        .when(joined.old == joined.new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumns({"texts": F.coalesce("new", "old"), "outcome": outcome})
    return merged.select("locationid", "texts.*", "outcome")
