"""PageRank over the zone graph, weighted by trip count.

A random walk starts in every zone, follows outgoing trips and terminates at each step with a fixed
probability. A zone's PageRank is its share of all visits. Its state is the accumulated `visits`
and the residual mass (`moving`). Each iteration is one join and one aggregation.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.literals import nested_array_literal
from flagfall.joins import broadcast_if_small
from flagfall.operators.routes import zone_flows
from flagfall.schema import ROUTE_KEYS
from flagfall.storage.scratch import (
    drop_materialized,
    materialize,
    replace_materialized,
)

# Number of power iterations to run before the state is materialized and extrapolated.
_STEPS_PER_PASS = 8


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each zone's PageRank `score` from a random walk over passenger trips.

    With probability `damping` the walk follows an outgoing trip. Otherwise, or if the zone has no
    pickups, it teleports to a random zone. The L1 error of the scores is at most `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    outgoing_count = F.sum("trip_count").over(Window.partitionBy("pulocationid"))
    transition_prob = F.zeroifnull(
        F.try_divide(damping * F.col("trip_count"), outgoing_count)
    )
    edges = materialize(
        zone_flows(trips).select(*ROUTE_KEYS, transition_prob.alias("chance")), "flows"
    )
    state = edges.filter("pulocationid = dolocationid").selectExpr(
        "pulocationid AS zone_id", "0D AS visits", "1D AS moving"
    )
    history = state
    transitions = broadcast_if_small(edges)
    while True:
        history = replace_materialized(
            history, _run_power_iterations(state, transitions), "flow-rank"
        )
        state, total_visits, residual_norm = _extrapolate_state(history)
        max_remaining_visits = residual_norm / (1 - damping)
        if 2 * max_remaining_visits <= tolerance * total_visits:
            drop_materialized(edges)
            return state.select("zone_id", (state.visits / total_visits).alias("score"))


def _run_power_iterations(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one pass and return each zone's initial `visits` and residual history (`waves`).

    `waves` holds the initial residual and the residual after each iteration. The history is carried
    as a single array along each zone's self-loop, so all iterations have the same narrow schema
    and reuse the same generated code.
    """
    state = state.selectExpr("zone_id", "array(visits) AS past", "moving")
    join_condition = F.expr("zone_id = pulocationid")
    destination = F.expr("dolocationid AS zone_id")
    aggregations = (
        F.expr(
            "first(past || array(moving)) FILTER (WHERE pulocationid = dolocationid) AS past"
        ),
        F.expr("sum(moving * chance) AS moving"),
    )
    for _ in range(_STEPS_PER_PASS):
        state = (
            state.join(edges, join_condition).groupBy(destination).agg(*aggregations)
        )
    residuals_expr = f"slice(past, 2, {_STEPS_PER_PASS}) || array(moving) AS waves"
    return state.selectExpr("zone_id", "past[0] AS visits", residuals_expr)


def _extrapolate_state(history: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the extrapolated state, its total visits and the L1 norm of its residual.

    The iteration is linear, so any affine combination of iterates is also a valid state. Minimising
    the residual by least squares (reduced rank extrapolation) takes far fewer steps than plain
    power iteration. The last iterate is kept if it is better, so convergence is never slower.
    """
    size = _STEPS_PER_PASS + 1
    outer_product = F.expr(
        "flatten(transform(waves, one -> transform(waves, other -> one * other)))"
    )
    gram = _sum_arrays(history, outer_product, size * size).reshape(size, size)
    weights = np.linalg.solve(
        gram / (gram.trace() or 1) + 1e-15 * np.eye(size), np.ones(size)
    )
    candidates = [
        (
            F.col("visits") + _weighted_sum(1 - coefficients.cumsum()),
            _weighted_sum(coefficients),
        )
        for coefficients in (weights / weights.sum(), np.eye(size)[-1])
    ]
    metrics = F.array(
        *(
            metric
            for visits, residual in candidates
            for metric in (visits, F.abs(residual))
        )
    )
    totals = _sum_arrays(history, metrics, 4).reshape(2, 2).tolist()
    best_index = 0 if totals[0][1] < totals[1][1] else 1
    state = history.select("zone_id", *candidates[best_index]).toDF(
        "zone_id", "visits", "moving"
    )
    return state, *totals[best_index]


def _weighted_sum(weights: np.ndarray) -> Column:
    weighted = F.zip_with(
        "waves",
        nested_array_literal(weights),
        lambda residual, weight: residual * weight,
    )
    return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)


def _sum_arrays(df: DataFrame, array_col: Column, size: int) -> np.ndarray:
    """Sum an array column of length `size` element-wise across all rows."""
    totals = dict(
        df.select(F.posexplode(array_col)).groupBy("pos").sum("col").collect()
    )
    return np.array([totals.get(index, 0.0) for index in range(size)])
