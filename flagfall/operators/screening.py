"""Rule-based fraud screening, with counts and rates by zone, vendor and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.money import money_mean, money_sum
from flagfall.functions.rules import STRICT_RULE, FraudRule
from flagfall.functions.times import pickup_date
from flagfall.operators.ranking import rank_by_measure
from flagfall.operators.zones import with_zone_names
from flagfall.schema import PICKUP_TIME

_EVIDENCE_COLUMNS = ("fare_amount", "trip_distance", "passenger_count")


def suspicious_trips(trips: DataFrame, rule: FraudRule = STRICT_RULE) -> DataFrame:
    """Return the trips flagged by `rule`, with all columns."""
    return trips.filter(rule.matches())


def suspicious_trip_count(trips: DataFrame, rule: FraudRule = STRICT_RULE) -> DataFrame:
    """Return a single row with the number of flagged trips as `fraud_count`."""
    return suspicious_trips(trips, rule).agg(F.count("*").alias("fraud_count"))


def suspicious_evidence(trips: DataFrame, rule: FraudRule = STRICT_RULE) -> DataFrame:
    """Select the vendor, pickup time and rule input columns of the flagged trips."""
    return suspicious_trips(trips, rule).select(
        "vendorid", PICKUP_TIME, *_EVIDENCE_COLUMNS
    )


def suspicious_preview(
    trips: DataFrame, n: int = 10, rule: FraudRule = STRICT_RULE
) -> DataFrame:
    """Return the top `n` rows of `suspicious_evidence` by fare."""
    evidence = suspicious_evidence(trips, rule)
    return rank_by_measure(evidence, "fare_amount", evidence.columns, n)


def suspicious_alerts(
    trips: DataFrame, zones: DataFrame, rule: FraudRule = STRICT_RULE
) -> DataFrame:
    """Build one alert per flagged trip, with its pickup zone name. `trips` may be a stream."""
    enriched = with_zone_names(suspicious_trips(trips, rule), zones)
    return enriched.select(
        "vendorid", PICKUP_TIME, "pulocationid", "zone", "borough", *_EVIDENCE_COLUMNS
    )


def suspicious_by_zone(trips: DataFrame, rule: FraudRule = STRICT_RULE) -> DataFrame:
    """Compute the count and mean fare of flagged trips per pickup zone."""
    by_zone = suspicious_trips(trips, rule).groupBy("pulocationid")
    return by_zone.agg(
        F.count("*").alias("fraud_count"),
        money_mean("fare_amount").alias("avg_fraud_fare"),
    )


def sorted_suspicious_zones(
    trips: DataFrame, rule: FraudRule = STRICT_RULE
) -> DataFrame:
    """Return `suspicious_by_zone` sorted by `fraud_count` descending."""
    return rank_by_measure(
        suspicious_by_zone(trips, rule), "fraud_count", ["pulocationid"]
    )


def suspicious_threshold_sweep(
    trips: DataFrame,
    min_fares: Sequence[float] = (20, 50, 100),
    max_distances: Sequence[float] = (0.5, 1, 2, 5),
) -> DataFrame:
    """Evaluate the fraud rule for every pair of thresholds in a single pass over the trips.

    `loose_count` ignores passengers; `strict_count` and `strict_fare` require them.
    """
    loosest_rule = FraudRule(
        min(min_fares), max(max_distances), require_passengers=False
    )
    fare = F.col("fare_amount")
    distance = F.col("trip_distance")
    has_passengers = F.col("passenger_count") > 0
    # Count each trip once, in the bucket of the strictest threshold pair that it matches.
    buckets = suspicious_trips(trips, loosest_rule).groupBy(
        F.coalesce(
            *(F.when(fare > bound, bound) for bound in sorted(min_fares)[::-1])
        ).alias("above"),
        F.coalesce(
            *(F.when(distance < bound, bound) for bound in sorted(max_distances))
        ).alias("below"),
    )
    counts = buckets.agg(
        F.count("*").alias("loose_count"),
        F.count_if(has_passengers).alias("strict_count"),
        money_sum(F.when(has_passengers, fare)).alias("strict_fare"),
    )
    # A placeholder row keeps every threshold pair in the output even if no trip matches.
    placeholder = trips.sparkSession.range(1, numPartitions=1).select()
    grid = (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("min_fare", F.explode(F.lit(sorted(set(map(float, min_fares))))))
        .withColumn(
            "max_distance", F.explode(F.lit(sorted(set(map(float, max_distances)))))
        )
    )
    matches_thresholds = (grid.above >= grid.min_fare) & (
        grid.below <= grid.max_distance
    )

    def zero_if_unmatched(column: str) -> Column:
        return F.zeroifnull(F.when(matches_thresholds, F.col(column)))

    return grid.groupBy("min_fare", "max_distance").agg(
        F.sum(zero_if_unmatched("loose_count")).alias("loose_count"),
        F.sum(zero_if_unmatched("strict_count")).alias("strict_count"),
        money_sum(zero_if_unmatched("strict_fare")).alias("strict_fare"),
    )


def suspicious_rate_by_vendor_day(
    trips: DataFrame, rule: FraudRule = STRICT_RULE
) -> DataFrame:
    """Compute each vendor's daily fraud rate and the combined rate of all other vendors that day."""
    counts = trips.groupBy("vendorid", pickup_date().alias("trip_date")).agg(
        F.count("*").alias("trip_count"),
        F.count_if(rule.matches()).alias("fraud_count"),
    )

    def sum_other_vendors(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("trip_date")) - F.col(column)

    return counts.withColumns(
        {
            "fraud_rate": F.col("fraud_count") / F.col("trip_count"),
            "others_rate": F.try_divide(
                sum_other_vendors("fraud_count"), sum_other_vendors("trip_count")
            ),
        }
    )


def suspicious_hotspots(
    trips: DataFrame, rule: FraudRule = STRICT_RULE, z_score: float = 3.0
) -> DataFrame:
    """Compute the fraud rate per pickup zone and flag zones significantly above the citywide rate.

    Raw counts favour busy zones and raw rates favour small samples, so the test uses `rate_floor`,
    the lower bound of the Wilson score interval at `z_score` standard deviations. `is_hotspot`
    is true if that bound exceeds `city_rate`.
    """
    counts = trips.groupBy("pulocationid").agg(
        F.count("*").alias("trip_count"),
        F.count_if(rule.matches()).alias("fraud_count"),
    )
    fraud_count = counts.fraud_count
    rate = counts.fraud_count / counts.trip_count
    margin = z_score * F.sqrt(z_score**2 + 4 * fraud_count * (1 - rate))
    global_window = Window.partitionBy()
    rates = counts.withColumns(
        {
            "fraud_rate": rate,
            "rate_floor": 2
            * fraud_count
            * rate
            / (2 * fraud_count + z_score**2 + margin),
            "city_rate": F.sum(fraud_count).over(global_window)
            / F.sum("trip_count").over(global_window),
        }
    )
    return rates.withColumn("is_hotspot", rates.rate_floor > rates.city_rate)
