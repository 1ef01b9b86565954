"""Check the time-bucketed timeline operators against plain Python reference implementations."""

from collections import defaultdict
from itertools import pairwise

import pytest

from flagfall.operators.timeline import (
    peak_concurrent_trips,
    zone_busy_spells,
    zone_pickup_gaps,
)
from flagfall.schema import DROPOFF_TIME, PICKUP_TIME
from tests.builders import at, make_edge_case_trips, trip
from tests.comparing import assert_rows_equal

ROWS = make_edge_case_trips(seed=11)


def sorted_pickups_by_zone():
    by_zone = defaultdict(list)
    for row in ROWS:
        if row["pulocationid"] is not None and row[PICKUP_TIME] is not None:
            by_zone[row["pulocationid"]].append(row[PICKUP_TIME])
    return {zone: sorted(times) for zone, times in by_zone.items()}


@pytest.mark.parametrize("long_gap", [0, 299, 600])
def test_pickup_gaps_match_python_reference(make_trips, long_gap):
    gaps_by_zone_date = defaultdict(list)
    for zone, times in sorted_pickups_by_zone().items():
        for earlier, later in pairwise(times):
            gaps_by_zone_date[zone, later.date()].append(
                (later - earlier).total_seconds()
            )
    expected = [
        (
            *key,
            len(gaps),
            sum(gaps) / len(gaps),
            max(gaps),
            sum(gap > long_gap for gap in gaps),
        )
        for key, gaps in gaps_by_zone_date.items()
    ]
    assert_rows_equal(zone_pickup_gaps(make_trips(ROWS), long_gap), expected)


@pytest.mark.parametrize("max_gap", [300, 601, 7200])
def test_pickup_sessions_match_python_reference(make_trips, max_gap):
    expected = []
    for zone, times in sorted_pickups_by_zone().items():
        sessions = [[times[0]]]
        for earlier, later in pairwise(times):
            if (later - earlier).total_seconds() > max_gap:
                sessions.append([])
            sessions[-1].append(later)
        expected += [
            (zone, session[0], session[-1], len(session)) for session in sessions
        ]
    assert_rows_equal(
        zone_busy_spells(make_trips(ROWS), max_gap).drop("revenue"), expected
    )


def test_peak_concurrency_matches_python_reference(make_trips):
    intervals = [(row[PICKUP_TIME], row[DROPOFF_TIME]) for row in ROWS]
    valid_intervals = [
        (start, end) for start, end in intervals if start and end and start < end
    ]
    daily_peaks = {}
    for pickup in sorted({start for start, _ in valid_intervals}):
        active_count = sum(start <= pickup < end for start, end in valid_intervals)
        if active_count > daily_peaks.get(pickup.date(), (0,))[0]:
            daily_peaks[pickup.date()] = (active_count, pickup)
    assert_rows_equal(
        peak_concurrent_trips(make_trips(ROWS)),
        [(day, *peak) for day, peak in daily_peaks.items()],
    )


def test_back_to_back_trips_are_not_counted_as_concurrent(make_trips):
    rows = [
        trip("2024-01-01 23:50", 600),
        trip("2024-01-02 00:00", 3 * 86_400),
        trip("2024-01-04"),
    ]
    peaks = peak_concurrent_trips(make_trips(rows)).drop("trip_date")
    assert_rows_equal(
        peaks,
        [(1, at("2024-01-01 23:50")), (1, at("2024-01-02")), (2, at("2024-01-04"))],
    )
