"""Test the graph operators against single-machine reference implementations."""

import heapq
import random
from collections import defaultdict
from statistics import median_low

import numpy as np
import pytest

from flagfall.operators.flow_rank import zone_flow_rank
from flagfall.operators.network import zone_fastest_paths, zone_markets
from flagfall.schema import DROPOFF_TIME, PICKUP_TIME
from tests.builders import make_edge_case_trips, route_trips
from tests.comparing import assert_rows_equal


def extract_routes(rows):
    routes = [(row["pulocationid"], row["dolocationid"], row) for row in rows]
    return [route for route in routes if None not in route]


def solve_page_rank(rows, damping):
    routes = extract_routes(rows)
    zones = sorted({zone for origin, target, _ in routes for zone in (origin, target)})
    transitions = np.zeros((len(zones), len(zones)))
    for origin, target, _ in routes:
        transitions[zones.index(origin), zones.index(target)] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(zones), (1 - damping) / len(zones))
    return dict(
        zip(
            zones,
            np.linalg.solve(np.eye(len(zones)) - damping * transitions.T, teleport),
        )
    )


def dijkstra_paths(rows):
    durations = defaultdict(list)
    for origin, target, row in extract_routes(rows):
        start, end = row[PICKUP_TIME], row[DROPOFF_TIME]
        if origin != target and start and end and end > start:
            durations[origin, target].append(int((end - start).total_seconds()))
    edges = {
        route: median_low(times)
        for route, times in durations.items()
        if len(times) >= 3
    }
    for source in {origin for origin, _ in edges}:
        queue, visited = [(0, 0, source)], set()
        while queue:
            seconds, hops, zone = heapq.heappop(queue)
            if zone in visited:
                continue
            visited.add(zone)
            if zone != source:
                yield source, zone, seconds, hops
            for (origin, target), cost in edges.items():
                if origin == zone:
                    heapq.heappush(queue, (seconds + cost, hops + 1, target))


@pytest.mark.parametrize(
    ("rows", "damping"),
    [
        pytest.param(make_edge_case_trips(seed=21), 0.85, id="odd trips"),
        pytest.param(
            route_trips(1, 2) + route_trips(2, 1) + route_trips(3, 1), 0.5, id="shuttle"
        ),
        pytest.param(
            [route_trips(0, zone)[0] for zone in range(1, 9)], 0.85, id="dead ends"
        ),
        pytest.param(
            [route_trips(zone, zone + 1)[0] for zone in range(45)], 0.6, id="chain"
        ),
        pytest.param(route_trips(4, 4) + route_trips(None, 5), 0.85, id="one zone"),
    ],
)
def test_flow_rank_matches_exact_page_rank(make_trips, rows, damping):
    scores = dict(zone_flow_rank(make_trips(rows), damping).collect())
    assert scores == pytest.approx(solve_page_rank(rows, damping), abs=1e-10)


def test_fastest_paths_match_dijkstra_on_edge_case_trips(make_trips):
    rows = make_edge_case_trips(seed=22)
    assert_rows_equal(zone_fastest_paths(make_trips(rows)), dijkstra_paths(rows))


def test_fastest_paths_follow_long_chains_and_prefer_fewer_hops_on_ties(make_trips):
    rng = random.Random(4)
    edges = {(zone, (zone + 1) % 21): rng.choice([0.5, 10, 20]) for zone in range(21)}
    for _ in range(12):
        shortcut = rng.randrange(21), rng.randrange(21)
        edges[shortcut] = 10 * rng.randrange(1, 30)
    edges |= {(30, 31): 10, (31, 32): 10, (30, 32): 20}
    rows = [
        row
        for route, cost in edges.items()
        for row in route_trips(*route, 3, seconds=cost)
    ]
    expected = list(dijkstra_paths(rows))
    assert (30, 32, 20, 1) in expected and max(path[3] for path in expected) > 8
    assert_rows_equal(zone_fastest_paths(make_trips(rows)), expected)


def test_markets_handle_long_chains_cycles_and_isolated_zones(make_trips):
    chain = random.Random(1).sample(range(100, 120), 20)
    cycle = [14, 11, 16, 10, 13, 15, 12]
    edges = (
        dict(zip(chain, chain[1:])) | dict(zip(cycle, cycle[1:] + cycle[:1])) | {5: 16}
    )
    rows = [row for edge in edges.items() for row in route_trips(*edge, 2)]
    rows += route_trips(5, 40, 2) + route_trips(5, 5, 9) + route_trips(41, 41)
    expected = [
        *((zone, edges.get(zone), 100, 20) for zone in chain),
        *((zone, edges[zone], 5, 8) for zone in [5, *cycle]),
        (40, None, 40, 1),
    ]
    assert_rows_equal(zone_markets(make_trips(rows)), expected)
