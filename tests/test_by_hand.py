"""Test queries against hand-computed results for null keys, ties and boundary values."""

from datetime import date

import pytest

from flagfall.queries.catalog import QUERIES
from tests.builders import at, refund_of, route_trips, trip, write_data_folder
from tests.comparing import assert_rows_equal, collect_rows

JANUARY_10 = date(2024, 1, 10)
ZONES = [(1, "North", "A"), (2, "North", "B"), (3, "north", "C"), (4, None, None)]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name, trips, zones=ZONES):
        return collect_rows(
            QUERIES[query_name](spark, write_data_folder(tmp_path, trips, zones=zones))
        )

    return run_query


def suspicious_trip(fare=60.0, **overrides):
    return trip(**{"fare_amount": fare, "trip_distance": 0.5, **overrides})


def test_threshold_sweep_uses_exclusive_fare_and_distance_bounds(ask):
    trips = [
        suspicious_trip(50.0),
        suspicious_trip(50.01, trip_distance=1.0, passenger_count=None),
    ]
    actual = ask("suspicious_threshold_sweep", [*trips, suspicious_trip(None)])
    expected = [(20, 1, 1, 1, 50), (20, 2, 2, 1, 50), (20, 5, 2, 1, 50)]
    expected += [(50, 2, 1, 0, 0), (50, 5, 1, 0, 0)]
    assert len(actual) == 12
    assert_rows_equal([row for row in actual if row[2:] != (0, 0, 0)], expected)


def test_vendor_rate_is_compared_with_other_vendors_on_same_day(ask):
    trips = [
        suspicious_trip(),
        *[trip()] * 3,
        suspicious_trip(vendorid=None),
        suspicious_trip(pickup=None),
    ]
    assert_rows_equal(
        ask("suspicious_rate_by_vendor_day", trips),
        [
            (1, JANUARY_10, 4, 1, 0.25, 1),
            (None, JANUARY_10, 1, 1, 1, 0.25),
            (1, None, 1, 1, 1, None),
        ],
    )


def test_suspicious_zones_sort_nulls_first_on_ties(ask):
    trips = [suspicious_trip(pulocationid=zone) for zone in (2, None, 9)]
    trips += [
        suspicious_trip(61.0, pulocationid=9),
        suspicious_trip(50.0),
        suspicious_trip(passenger_count=0),
    ]
    assert ask("sorted_suspicious_zones", trips) == [
        (9, 2, 60.5),
        (None, 1, 60),
        (2, 1, 60),
    ]


def test_equal_fares_share_a_decile(ask):
    trips = [
        *[trip()] * 3,
        trip(fare_amount=70.0, tip_amount=None),
        trip(fare_amount=0.0),
    ]
    expected = [(1, 3, 10, 10, 30, 0.3, 20), (8, 1, 70, 70, 70, 0.7, None)]
    assert_rows_equal(ask("fare_decile_revenue", trips), expected)


def test_avg_fare_includes_refunds_and_distinguishes_zero_from_null(ask):
    fares = [(0, 10.0), (0, -4.0), (0, 0.0), (0, None), (None, None)]
    trips = [trip(payment_type=payment, fare_amount=fare) for payment, fare in fares]
    assert_rows_equal(ask("avg_fare_by_payment", trips), [(0, 2), (None, None)])


def test_top_payments_sort_null_keys_first_and_null_revenue_last(ask):
    totals = [(1, 1, 5.0), (1, 1, None), (1, None, 5.0)]
    totals += [(None, 2, 7.0), (None, 2, -2.0), (0, 0, None)]
    trips = [
        trip(pulocationid=zone, payment_type=payment, total_amount=total)
        for zone, payment, total in totals
    ]
    expected = [
        (None, 2, 5, 2, 2.5),
        (1, None, 5, 1, 5),
        (1, 1, 5, 2, 5),
        (0, 0, None, 1, None),
    ]
    assert ask("top_zone_payments", trips) == expected


def test_rollup_distinguishes_null_keys_from_subtotals(ask):
    trips = [trip(), trip(pulocationid=None, payment_type=None, total_amount=None)]
    north_keys = [(1, "North", None, None), (2, "North", 1, None), (3, "North", 1, 1)]
    assert_rows_equal(
        ask("revenue_rollup", trips),
        [(0, None, None, None, 2, 13.7), *((*keys, 1, 13.7) for keys in north_keys)]
        + [(depth, None, None, None, 1, None) for depth in (1, 2, 3)],
    )


def test_rollup_returns_grand_total_for_empty_input(ask):
    assert ask("revenue_rollup", []) == [(0, None, None, None, 0, None)]


def test_top_three_zones_per_borough_break_ties_by_lowest_id(ask):
    totals = {1: 5.0, 2: 5.0, 5: 5.0, 6: 5.01, 3: -1.0, 4: 2.0, 99: 9.0}
    trips = [
        trip(pulocationid=zone, total_amount=total) for zone, total in totals.items()
    ]
    zones = [*ZONES, (5, "North", "E"), (6, "North", "F")]
    actual = ask("top_zones_per_borough_day", [*trips, trip(None)], zones)
    north_rows = [
        ("North", 1, 6, "F", 5.01),
        ("North", 2, 1, "A", 5),
        ("North", 3, 2, "B", 5),
    ]
    other_rows = [("north", 1, 3, "C", -1), (None, 1, 4, None, 2)]
    assert_rows_equal(actual, [(JANUARY_10, *row) for row in north_rows + other_rows])


def test_flow_matrix_groups_unmatched_zones_with_null_boroughs(ask):
    trips = route_trips(1, 2) + route_trips(2, 4, 2) + route_trips(1, 99)
    assert_rows_equal(
        ask("borough_flow_matrix", trips + route_trips(None, 3, total_amount=None)),
        [("North", "North", 1, 13.7, 0.25), ("North", None, 3, 41.1, 0.75)]
        + [(None, "north", 1, None, 1)],
    )


def test_zones_without_trips_tie_and_rank_above_negative_revenue(ask):
    trips = [
        suspicious_trip(100.0),
        trip(tip_amount=None),
        refund_of(trip(pulocationid=3)),
    ]
    assert_rows_equal(
        ask("zone_scorecard", trips),
        [
            (1, "A", "North", 2, 0, 27.4, 55, 2, 1, 1),
            (2, "B", "North", 0, 3, 0, None, None, 0, 2),
            (4, None, None, 0, 0, 0, None, None, 0, 2),
            (3, "C", "north", 1, 0, -13.7, None, None, 0, 4),
        ],
    )


def test_lookup_coverage_classifies_ids_by_pickup_and_dropoff_usage(ask):
    trips = route_trips(1, 1, 2) + route_trips(99, None) + route_trips(None, 4)
    used_zones = [(1, True, 2, 2, "both"), (99, False, 1, 0, "pickup_only")]
    used_zones += [(4, True, 0, 1, "dropoff_only")]
    unused_zones = [(zone, True, 0, 0, "never") for zone in (2, 3)]
    assert_rows_equal(ask("zone_lookup_coverage", trips), used_zones + unused_zones)


def test_week_starts_at_midnight_on_monday(ask):
    trips = [
        trip("2024-01-07 23:59:59.999999", fare_amount=0.0),
        *[trip("2024-01-08")] * 3,
    ]
    assert_rows_equal(
        ask("weekday_hour_demand", [*trips, trip(None), trip(pulocationid=99)]),
        [
            ("North", 7, 23, 1, 0.25, None),
            ("North", 1, 0, 3, 0.75, 10),
            (None, 3, 12, 1, 1, 10),
        ],
    )


def test_pickups_and_dropoffs_are_bucketed_by_hour_independently(ask):
    trips = (
        route_trips(1, 1, pickup="2024-01-10 11:50")
        + route_trips(None, 1, 2)
        + [trip(None)]
    )
    assert_rows_equal(
        ask("zone_hourly_balance", trips),
        [
            (1, at("2024-01-10 11:00"), 1, 0, -1, -1),
            (1, at("2024-01-10 12:00"), 0, 3, 3, 2),
        ],
    )


def test_route_quantiles_are_not_interpolated(ask):
    trips = [
        trip(seconds=seconds, trip_distance=0.0) for seconds in (0, 0.5, 20.9, 30, 40)
    ]
    assert ask("route_statistics", trips + route_trips(1, None)) == [
        (1, 2, 4, 20, 40, None, 10)
    ]


def test_column_profile_is_case_and_whitespace_sensitive(ask):
    trips = [
        trip(store_and_fwd_flag=flag, extra=None)
        for flag in ("N", "N", "n", "N ", "", None)
    ]
    trips[0] |= {"fare_amount": -3.0, "tpep_pickup_datetime": at("2009-01-01")}
    profile = {row[0]: row[1:] for row in ask("trip_column_profile", trips)}
    assert len(profile) == 19
    assert profile["store_and_fwd_flag"] == (6, 1, 4, None, None, None, None)
    assert profile["extra"] == (6, 6, 0, None, None, None, None)
    assert profile["fare_amount"] == (6, 0, 2, -3, 10, None, None)
    assert profile["tpep_pickup_datetime"][-2:] == (
        at("2009-01-01"),
        at("2024-01-10 12:00"),
    )


def test_duplicates_match_on_all_columns_with_null_safe_equality(ask):
    near_duplicates = [
        trip("2024-01-10 12:00:00.000001"),
        trip(store_and_fwd_flag="n"),
        refund_of(trip()),
    ]
    actual = ask("repeated_trips", [trip(), *near_duplicates, *[trip(None)] * 3])
    assert actual == [(*trip(None).values(), 3)]
