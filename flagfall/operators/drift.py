"""Distribution drift detection between consecutive data deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.rules import tip_pct
from flagfall.functions.times import trip_seconds
from flagfall.schema import PICKUP_TIME

# Conventional thresholds for the population stability index (PSI).
MODERATE_DRIFT_THRESHOLD = 0.1
MAJOR_DRIFT_THRESHOLD = 0.25

# Added to every count to keep the PSI finite when a bucket appears in only one delivery.
_SMOOTHING = 0.5


def delivery_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the distribution drift of each trip `measure` between two deliveries.

    This detects issues that row-level checks miss, such as a missing vendor or a change from miles
    to kilometres. Values are bucketed, with a separate bucket for nulls. `moved_share` is the total
    variation distance: the share of trips that must change bucket for the distributions to match.
    `stability_index` is the PSI, and `drift` classifies it as `none`, `moderate` or `major`.
    """
    measures = _bucketed_measures()

    def count_by_bucket(trips: DataFrame, is_later: bool) -> DataFrame:
        unpivoted = trips.select(
            F.posexplode(F.array(*measures.values())).alias("index", "band")
        )
        return (
            unpivoted.groupBy("index", "band")
            .count()
            .withColumn("is_later", F.lit(is_later))
        )

    def smoothed_share(in_delivery: Column) -> Column:
        count = F.sum(F.when(in_delivery, F.col("count")).otherwise(0)) + _SMOOTHING
        return count / F.sum(count).over(Window.partitionBy("index"))

    counts = count_by_bucket(baseline, False).union(count_by_bucket(current, True))
    shares = counts.groupBy("index", "band").agg(
        smoothed_share(~counts.is_later).alias("before"),
        smoothed_share(counts.is_later).alias("after"),
    )
    share_delta = shares.after - shares.before
    metrics = shares.groupBy("index").agg(
        F.get(F.lit(list(measures)), "index").alias("measure"),
        F.count("*").alias("band_count"),
        (F.sum(F.abs(share_delta)) / 2).alias("moved_share"),
        F.sum(share_delta * F.log(shares.after / shares.before)).alias(
            "stability_index"
        ),
    )
    severity = (
        F.when(metrics.stability_index >= MAJOR_DRIFT_THRESHOLD, "major")
        .when(metrics.stability_index >= MODERATE_DRIFT_THRESHOLD, "moderate")
        .otherwise("none")
    )
    return metrics.drop("index").withColumn("drift", severity)


def _bucketed_measures() -> dict[str, Column]:
    return {
        "vendor": F.col("vendorid"),
        "tariff": F.col("ratecodeid"),
        "payment_type": F.col("payment_type"),
        "passengers": F.col("passenger_count"),
        "pickup_zone": F.col("pulocationid"),
        "pickup_hour": F.hour(PICKUP_TIME),
        "distance": _equal_width_bucket(F.col("trip_distance"), top=20, bands=20),
        "duration": _equal_width_bucket(trip_seconds(), top=3600, bands=12),
        "fare": _equal_width_bucket(F.col("fare_amount"), top=100, bands=20),
        "tip_pct": _equal_width_bucket(tip_pct(), top=40, bands=8),
    }


def _equal_width_bucket(value: Column, top: float, bands: int) -> Column:
    """Assign equal-width buckets from 0 to `top`, plus an underflow and an overflow bucket."""
    return F.width_bucket(value, F.lit(0), F.lit(top), bands)
