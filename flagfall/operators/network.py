"""Graph algorithms with zones as vertices and travelled routes as edges.

Each algorithm scans the trips once to materialize the edges, then iterates over the edges only.
Every iteration is also materialized, so executor loss recomputes at most one iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.times import ends_after_start, trip_seconds
from flagfall.joins import broadcast_if_small
from flagfall.operators.ranking import MEDIAN, exact_quantiles
from flagfall.operators.routes import zone_flows
from flagfall.schema import ROUTE_KEYS
from flagfall.storage.scratch import materialize, replace_materialized


def zone_fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest path by travel time for every reachable pair of zones.

    Edges are routes with at least `min_trips` trips, weighted by median duration. `seconds` is
    the minimum total duration, and `legs` is the fewest hops that achieve it.
    """
    valid_trips = _filter_inter_zone_trips(trips).filter(ends_after_start())
    routes = exact_quantiles(
        valid_trips, ROUTE_KEYS, trip_seconds(), {"seconds": MEDIAN}
    )
    edges = routes.filter(routes.trip_count >= min_trips).select(
        *ROUTE_KEYS, "seconds", F.lit(1)
    )
    paths = materialize(edges.toDF("from_zone", "to_zone", "seconds", "legs"), "paths")
    max_hops = 1
    while not paths.filter(paths.legs == max_hops).isEmpty():
        paths = replace_materialized(
            paths, _extend_shortest_paths(paths, max_hops), "paths"
        )
        max_hops *= 2
    return paths


def zone_markets(trips: DataFrame) -> DataFrame:
    """Group zones into markets by linking each to its most frequent destination other than itself.

    A market is a weakly connected component, identified by its minimum zone ID.
    """
    sort_key = F.when(
        F.col("trip_count") > 0, F.struct(-F.col("trip_count"), "dolocationid")
    )
    edges = (
        zone_flows(_filter_inter_zone_trips(trips))
        .groupBy(F.col("pulocationid").alias("zone_id"))
        .agg(F.min(sort_key)["dolocationid"].alias("top_destination"))
    )
    zone_id = F.col("zone_id")
    initial_columns = {
        "ahead": F.coalesce("top_destination", zone_id),
        "lowest": zone_id,
        "anchor": zone_id,
    }
    state = materialize(edges.withColumns(initial_columns), "markets")
    while not _components_converged(state):
        state = replace_materialized(state, _jump_pointers(state), "markets")
    market_window = Window.partitionBy("anchor")
    return state.select(
        "zone_id",
        "top_destination",
        F.min("zone_id").over(market_window).alias("market_id"),
        F.count("*").over(market_window).alias("market_size"),
    )


def _filter_inter_zone_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("pulocationid") != F.col("dolocationid"))


def _extend_shortest_paths(paths: DataFrame, max_hops: int) -> DataFrame:
    """Extend the shortest paths from at most `max_hops` hops to at most twice as many.

    Any longer shortest path starts with one of exactly `max_hops` hops, so only those are extended.
    """
    prefixes = paths.filter(paths.legs == max_hops).toDF(
        "from_zone", "via", "head_seconds", "head_legs"
    )
    # The join fans out, so the prefixes need more partitions than their input size would suggest.
    prefixes = prefixes.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "from_zone"
    )
    suffixes = broadcast_if_small(paths.withColumnRenamed("from_zone", "via"))
    extended = prefixes.join(suffixes, "via").select(
        "from_zone",
        "to_zone",
        (F.col("head_seconds") + F.col("seconds")).alias("seconds"),
        (F.col("head_legs") + F.col("legs")).alias("legs"),
    )
    candidates = paths.union(extended.filter(extended.from_zone != extended.to_zone))
    # Encode the (seconds, legs) ordering as one number to avoid a sort-based aggregation.
    base = 2 * max_hops + 1
    min_costs = candidates.groupBy("from_zone", "to_zone").agg(
        F.min(F.col("seconds") * base + F.col("legs")).alias("cost")
    )
    return min_costs.selectExpr(
        "from_zone",
        "to_zone",
        f"cost DIV {base} AS seconds",
        f"int(cost % {base}) AS legs",
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Double each zone's walk by appending the walk of its `ahead` zone (pointer jumping).

    Every walk eventually enters its component's only cycle. The minimum zone ID in the second
    half of the walk (`anchor`) then converges to the same label for the whole component.
    """
    successors = state.select("zone_id", "ahead", "lowest").toDF(
        "ahead", "further", "anchor"
    )
    return (
        state.drop("anchor")
        .join(broadcast_if_small(successors), "ahead")
        .select(
            "zone_id",
            "top_destination",
            F.col("further").alias("ahead"),
            F.least("lowest", "anchor").alias("lowest"),
            "anchor",
        )
    )


def _components_converged(state: DataFrame) -> bool:
    target_labels = state.select("zone_id", "anchor").toDF(
        "top_destination", "target_anchor"
    )
    edges = state.join(broadcast_if_small(target_labels), "top_destination")
    return edges.filter(F.col("anchor") != F.col("target_anchor")).isEmpty()
