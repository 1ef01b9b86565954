"""Revenue by zone, borough, payment type and time.

Revenue is the sum of `total_amount` with refunds included, exact to the cent, and null for a
group without amounts. Trips are always aggregated by zone id before joining the zone lookup.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.money import money_mean, money_sum
from flagfall.functions.rules import STRICT_RULE, FraudRule
from flagfall.functions.times import HOUR_SECONDS, pickup_date, slot_start
from flagfall.operators.ranking import rank_by_measure
from flagfall.operators.zones import with_zone_names
from flagfall.schema import PICKUP_TIME, ROUTE_KEYS

ZONE_PAYMENT_KEYS = ("pulocationid", "payment_type")


def count_and_revenue() -> tuple[Column, Column]:
    """Return the `trip_count` and `revenue` aggregate expressions for trip-level rows."""
    return F.count("*").alias("trip_count"), money_sum("total_amount").alias("revenue")


def summed_count_and_revenue() -> tuple[Column, Column]:
    """Return expressions that sum `trip_count` and `revenue` over pre-aggregated rows."""
    return F.sum("trip_count").alias("trip_count"), money_sum("revenue").alias(
        "revenue"
    )


def revenue_by_zone(trips: DataFrame) -> DataFrame:
    """Sum revenue per pickup zone id."""
    return trips.groupBy("pulocationid").agg(money_sum("total_amount").alias("revenue"))


def zone_payment_revenue(trips: DataFrame) -> DataFrame:
    """Aggregate revenue and trips by pickup zone and payment type. `avg_fare` averages `total_amount`."""
    return trips.groupBy(*ZONE_PAYMENT_KEYS).agg(
        money_sum("total_amount").alias("revenue"),
        F.count("*").alias("trip_count"),
        money_mean("total_amount").alias("avg_fare"),
    )


def top_zone_payments(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` (pickup zone id, payment type) pairs by revenue."""
    return rank_by_measure(zone_payment_revenue(trips), "revenue", ZONE_PAYMENT_KEYS, k)


def zone_revenue_by_id(
    trips: DataFrame, zones: DataFrame, k: int | None = None
) -> DataFrame:
    """Rank pickup zone ids by revenue, adding zone and borough names. Unmatched ids are retained."""
    return rank_named_revenue(revenue_by_zone(trips), zones, k)


def rank_named_revenue(
    revenue: DataFrame, zones: DataFrame, k: int | None = None
) -> DataFrame:
    """Compute `zone_revenue_by_id` from the output of `revenue_by_zone`."""
    enriched = with_zone_names(revenue, zones).select(
        "pulocationid", "zone", "borough", "revenue"
    )
    return rank_by_measure(enriched, "revenue", ["pulocationid"], k)


def zone_revenue_by_id_unhinted(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zone name and revenue per pickup zone id, unordered and without a join hint."""
    join_condition = F.col("pulocationid") == F.col("locationid")
    enriched = revenue_by_zone(trips).join(zones, join_condition, "left")
    return enriched.select("pulocationid", "zone", "revenue")


def zone_revenue_by_name_borough(
    trips: DataFrame, zones: DataFrame, k: int | None = None
) -> DataFrame:
    """Rank (zone name, borough) pairs by pickup revenue, combining ids that share both."""
    group_keys = ("zone", "borough")
    return rank_by_measure(
        _revenue_by_names(trips, zones, group_keys), "revenue", group_keys, k
    )


def zone_revenue_by_name(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum pickup revenue per zone name, across boroughs. Unmatched ids form one null group."""
    return _revenue_by_names(trips, zones, ["zone"])


def zone_revenue_default_label(
    trips: DataFrame, zones: DataFrame, default: str = "Unknown", k: int | None = None
) -> DataFrame:
    """Rank pickup zones (`zone_id`) by revenue, filling missing zone names with `default`."""
    return rank_labelled_revenue(revenue_by_zone(trips), zones, default, k)


def rank_labelled_revenue(
    revenue: DataFrame, zones: DataFrame, default: str = "Unknown", k: int | None = None
) -> DataFrame:
    """Compute `zone_revenue_default_label` from the output of `revenue_by_zone`."""
    enriched = with_zone_names(revenue, zones, ["zone"]).fillna({"zone": default})
    labelled = enriched.select(
        F.col("pulocationid").alias("zone_id"), "zone", "revenue"
    )
    return rank_by_measure(labelled, "revenue", ["zone_id"], k)


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip counts and revenue with subtotals.

    `depth` is 0 for the city, 1 for a borough, 2 for a pickup zone and 3 for a payment type within
    a zone. It distinguishes subtotal nulls from null keys in the data.
    """
    levels = ("borough", *ZONE_PAYMENT_KEYS)
    base_totals = trips.groupBy(*ZONE_PAYMENT_KEYS).agg(*count_and_revenue())
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    # Unlike a rollup, a global aggregate returns the grand total row even for empty input.
    grand_total = base_totals.agg(
        F.lit(0).alias("depth"), *summed_count_and_revenue()
    ).fillna({"trip_count": 0})
    grouping_sets = [levels[:size] for size in range(1, len(levels) + 1)]
    subtotals = with_zone_names(base_totals, zones, ["borough"]).groupingSets(
        grouping_sets, *levels
    )
    return (
        subtotals.agg(depth, *summed_count_and_revenue())
        .unionByName(grand_total, allowMissingColumns=True)
        .select("depth", *levels, "trip_count", "revenue")
    )


def top_zones_per_borough_day(
    trips: DataFrame, zones: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` zones in the lookup by pickup revenue per borough and day, ranked in `pos`."""
    totals = daily_zone_totals(trips.dropna(subset=[PICKUP_TIME, "total_amount"]))
    matched = totals.join(
        zones.withColumnRenamed("locationid", "pulocationid"), "pulocationid"
    )
    rank_window = Window.partitionBy("trip_date", "borough").orderBy(
        F.desc("revenue"), "pulocationid"
    )
    top_zones = matched.withColumn("pos", F.row_number().over(rank_window)).filter(
        F.col("pos") <= k
    )
    return top_zones.select(
        "trip_date", "borough", "pos", "pulocationid", "zone", "revenue"
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue between boroughs. `trip_share` sums to 1 per `from_borough`."""
    routes = trips.groupBy(*ROUTE_KEYS).agg(*count_and_revenue())
    borough_columns = ("from_borough", "to_borough")
    for join_key, column in zip(ROUTE_KEYS, borough_columns):
        routes = with_zone_names(
            routes, zones, ["borough"], join_key
        ).withColumnRenamed("borough", column)
    flows = routes.groupBy(*borough_columns).agg(*summed_count_and_revenue())
    outbound_count = F.sum("trip_count").over(Window.partitionBy("from_borough"))
    return flows.withColumn("trip_share", F.col("trip_count") / outbound_count)


def daily_zone_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue per pickup date and pickup zone id."""
    return trips.groupBy(pickup_date().alias("trip_date"), "pulocationid").agg(
        *count_and_revenue()
    )


def hourly_zone_totals(trips: DataFrame, rule: FraudRule = STRICT_RULE) -> DataFrame:
    """Aggregate trips with a pickup time into hourly trip count, revenue and fraud count per pickup zone."""
    hourly = trips.withColumn("hour_start", slot_start(PICKUP_TIME, HOUR_SECONDS))
    return hourly.groupBy("pulocationid", "hour_start").agg(
        *count_and_revenue(), F.count_if(rule.matches()).alias("fraud_count")
    )


def _revenue_by_names(
    trips: DataFrame, zones: DataFrame, name_columns: Sequence[str]
) -> DataFrame:
    enriched = with_zone_names(revenue_by_zone(trips), zones, name_columns)
    return enriched.groupBy(*name_columns).agg(money_sum("revenue").alias("revenue"))
