"""Test the operators on small trip datasets with hand-computed expected results."""

from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from flagfall.functions.rules import LOOSE_RULE, STRICT_RULE, FraudRule
from flagfall.functions.times import pickup_date
from flagfall.operators import (
    demand,
    fares,
    quality,
    reuse,
    revenue,
    screening,
    tips,
    zones,
)
from flagfall.operators.billing import charge_reconciliation, net_revenue_bridge
from flagfall.operators.drift import delivery_drift
from flagfall.operators.ranking import MEDIAN, exact_quantiles
from flagfall.operators.refunds import refund_matching
from flagfall.operators.routes import (
    borough_hour_speeds,
    heavy_routes,
    route_fare_outliers,
)
from flagfall.operators.totals import TripTotals
from flagfall.queries.folder import load_trips
from tests.builders import refund_of, route_trips, trip
from tests.comparing import assert_rows_equal, collect_rows

COLUMNS = (
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
BORDERLINE_TRIPS = [
    ("2024-01-01 00:00", 1, 0.5, 56, 57, 1, 60, 6, 70),
    ("2024-01-01 23:59:59.999999", 0, 0.5, 56, 1, 1, 80, 8, 90),
    ("2024-01-02 08:00", None, 0.2, 56, 1, 2, 100, 10, 110),
    ("2024-01-03 08:00", 1, 0.5, 56, 56, 2, 50, 5, 56),
    ("2024-01-04 08:00", 2, 1.0, 57, 56, 1, 55, 11, 67),
    ("2024-01-05 08:00", 1, 5.0, 1, 2, 1, 30, 15, 46),
    ("2024-01-15 08:00", 1, 6.0, 999, 1, 1, 20, 2, 23),
    ("2024-01-15 09:00", 1, 9.0, 998, 1, 1, 40, 8, 49),
    ("2024-01-16 08:00", 1, 2.0, 57, None, None, 0, 1, 1),
    ("2009-01-01 08:00", 1, 2.0, None, 57, 4, -10, 0, -11),
    (None, 1, 3.0, 1, 57, 1, None, None, None),
]


@pytest.fixture
def trips(make_trips):
    return make_trips(
        [trip(time, **dict(zip(COLUMNS, values))) for time, *values in BORDERLINE_TRIPS]
    )


@pytest.fixture
def lookup(make_zones):
    return make_zones(
        [
            (1, "North", "Twin"),
            (2, "East", "Bay"),
            (56, "East", "Twin"),
            (57, "East", "Twin"),
        ]
    )


@pytest.mark.parametrize(
    ("rule", "flagged"),
    [(STRICT_RULE, 1), (LOOSE_RULE, 3), (FraudRule(49.99, 1.01), 3)],
)
def test_fraud_thresholds_are_exclusive(trips, rule, flagged):
    assert collect_rows(screening.suspicious_trip_count(trips, rule)) == [(flagged,)]


def test_fare_thresholds_are_exclusive(trips):
    assert collect_rows(fares.fare_summary(trips)) == [(435, 54.375, 8, 100, 20)]
    assert collect_rows(fares.fare_threshold_count(trips)) == [(7,)]
    assert collect_rows(fares.long_expensive_count(trips)) == [(1,)]
    assert collect_rows(
        reuse.cached_subset_counts(trips, min_fare=19, min_distance=4)
    ) == [(8, 3)]


def test_daily_counts_include_last_microsecond_and_zero_fill_empty_days(trips):
    jan_1, jan_10, jan_15 = (date(2024, 1, day) for day in (1, 10, 15))
    counts = demand.trips_on_days(trips, [jan_1, jan_10, jan_15, jan_1])
    assert_rows_equal(counts, [(jan_1, 2), (jan_10, 0), (jan_15, 2)])
    assert demand.trips_on_days(trips, []).collect() == []


def test_moving_average_window_spans_gaps_and_shrinks_at_boundaries(trips):
    expected = [5 / 4, 6 / 5, 7 / 6, 8 / 7, 9 / 7, 9 / 7, 7 / 6, 6 / 5, 5 / 4]
    series = demand.daily_moving_avg(trips).orderBy("trip_date").collect()
    assert series[0].trip_date is None
    assert [day.moving_avg for day in series] == expected
    assert demand.first_days_moving_avg(trips, n=2).collect() == series[:2]


def test_zone_revenue_aggregates_at_each_grain(trips, lookup):
    assert collect_rows(revenue.zone_revenue_by_id(trips, lookup)) == [
        (56, "Twin", "East", 326),
        (57, "Twin", "East", 68),
        (998, None, None, 49),
        (1, "Twin", "North", 46),
        (999, None, None, 23),
        (None, None, None, -11),
    ]
    by_name_borough = revenue.zone_revenue_by_name_borough(trips, lookup)
    assert collect_rows(by_name_borough) == [
        ("Twin", "East", 394),
        (None, None, 61),
        ("Twin", "North", 46),
    ]
    assert_rows_equal(
        revenue.zone_revenue_by_name(trips, lookup), [("Twin", 440), (None, 61)]
    )
    labelled = revenue.zone_revenue_default_label(trips, lookup, default="?", k=3)
    assert collect_rows(labelled) == [
        (56, "Twin", 326),
        (57, "Twin", 68),
        (998, "?", 49),
    ]


def test_zone_activity_requires_pickups_and_dropoffs_and_breaks_ties_by_id(trips):
    assert collect_rows(zones.zone_activity(trips)) == [
        (1, 2, 4, 6),
        (56, 4, 2, 6),
        (57, 2, 3, 5),
    ]
    assert collect_rows(zones.pickup_activity(trips, k=2)) == [(56, 8), (1, 4)]


@pytest.mark.parametrize(
    ("baseline", "mean", "above"), [("trip", 17.5, [1, 57, 998]), ("zone", 22, [1])]
)
def test_zones_above_mean_tip_depend_on_baseline(trips, baseline, mean, above):
    assert collect_rows(tips.mean_tip_pct(trips, baseline)) == [(mean,)]
    assert [
        zone[0] for zone in tips.zones_above_mean_tip(trips, baseline).collect()
    ] == above


def test_rejects_unknown_tip_baseline(trips):
    with pytest.raises(ValueError, match="baseline"):
        tips.mean_tip_pct(trips, "borough")


def test_daily_trend_covers_all_days_of_leap_year_february(make_trips):
    trips = make_trips(
        [trip("2024-02-01"), trip("2024-02-29 23:59"), trip("2024-03-01")]
    )
    series = (
        demand.zone_daily_trend(trips, date(2024, 2, 14)).orderBy("trip_date").collect()
    )
    assert [day.daily_trips for day in series] == [1, *[0] * 27, 1]
    assert [day.week_change for day in series] == [*[None] * 7, -1, *[0] * 20, 1]


def test_exact_quantiles_count_duplicate_values(spark):
    df = spark.range(10).select(
        F.lit("all").alias("key"), F.greatest("id", F.lit(4)).alias("n")
    )
    quantiles = {"median": MEDIAN, "p51": Fraction(51, 100), "p70": Fraction(7, 10)}
    assert collect_rows(exact_quantiles(df, ["key"], F.col("n"), quantiles)) == [
        ("all", 10, 4, 5, 6)
    ]


def test_fare_at_exactly_three_times_median_is_not_an_outlier(make_trips):
    rows = [trip(fare_amount=fare) for fare in [7.1] * 8 + [21.3, 21.31]]
    rare_route = route_trips(5, 6, 8, fare_amount=1.0) + route_trips(
        5, 6, fare_amount=99.0
    )
    outliers = route_fare_outliers(make_trips(rows + rare_route))
    assert_rows_equal(
        outliers.select("fare_amount", "median_fare", "route_trips"), [(21.31, 7.1, 10)]
    )


def test_heavy_route_share_threshold_is_inclusive(make_trips):
    trips = make_trips(
        route_trips(1, 2, 4483) + route_trips(2, 1, 9) + route_trips(3, 3, 8)
    )
    assert_rows_equal(heavy_routes(trips), [(1, 2, 4483), (2, 1, 9)])


def test_each_charge_matches_at_most_one_refund(make_trips):
    charge = trip(total_amount=10.1)
    null_vendor_charge = trip(vendorid=None)
    rows = (
        [charge] * 3
        + [refund_of(charge)] * 4
        + [null_vendor_charge, refund_of(null_vendor_charge)]
    )
    assert collect_rows(refund_matching(make_trips(rows))) == [(1, 4, 5, 3, 2, 30.3)]


def test_totals_are_reconciled_to_the_cent(make_trips):
    rows = [
        trip(),
        trip(fare_amount=0.1, extra=0.2, total_amount=3.5, airport_fee=None),
        trip(total_amount=13.71),
        trip(congestion_surcharge=2.25),
        trip(total_amount=None),
    ]
    assert collect_rows(charge_reconciliation(make_trips(rows))) == [
        (1, 1, 4, 2, 0.01, 2.25)
    ]


def test_net_revenue_counts_each_record_once(make_trips):
    charge = trip(total_amount=10.1)
    rows = [charge] * 4 + [refund_of(charge)] * 2 + [trip(total_amount=0.2)]
    assert collect_rows(net_revenue_bridge(make_trips(rows))) == [
        (1, 20.4, 20.2, 10.3, 10.1, 0.2)
    ]


def test_drift_detects_unit_change_but_ignores_lower_row_count(make_trips):
    miles = [trip(trip_distance=tenths / 10) for tenths in range(1, 60)] * 5
    kilometres = [
        {**row, "trip_distance": row["trip_distance"] * 1.609} for row in miles
    ]
    drift_report = delivery_drift(make_trips(miles * 3), make_trips(kilometres))
    severities = dict(drift_report.select("measure", "drift").collect())
    assert severities.pop("distance") == "major" and set(severities.values()) == {
        "none"
    }


def test_hotspots_require_high_fraud_rate_and_sufficient_sample_size(make_trips):
    rows = []
    for zone, normal_count, flagged_count in [
        (1, 1800, 200),
        (2, 50, 50),
        (3, 1, 1),
        (4, 9, 0),
    ]:
        rows += route_trips(zone, 9, normal_count)
        rows += route_trips(zone, 9, flagged_count, fare_amount=70.0, trip_distance=0.1)
    zone_rates = screening.suspicious_hotspots(make_trips(rows))
    assert_rows_equal(
        zone_rates.filter("is_hotspot").select("pulocationid", "fraud_rate"), [(2, 0.5)]
    )


def test_rush_hour_speed_is_lower_than_night_speed(make_trips, lookup):
    night_rows = [trip("2024-01-10 03:00", seconds) for seconds in (240, 240, 240, 360)]
    rush_hour_rows = [
        trip("2024-01-10 08:00", seconds) for seconds in (720, 720, 720, 720, 0, 86_400)
    ]
    speeds = borough_hour_speeds(make_trips(night_rows + rush_hour_rows), lookup)
    assert_rows_equal(
        speeds, [("North", 3, 4, 30.0, 20.0, 1.5), ("North", 8, 4, 10.0, 10.0, 0.5)]
    )


def test_single_pass_totals_match_individual_operators(spark, odd_dir):
    trips = load_trips(spark, odd_dir)
    totals = TripTotals.compute(trips, pickup_date(), STRICT_RULE)
    for operator in (
        quality.table_size,
        screening.suspicious_trip_count,
        reuse.cached_subset_counts,
        fares.fare_summary,
        revenue.zone_payment_revenue,
        revenue.revenue_by_zone,
        zones.pickups_by_zone,
        demand.daily_trips,
        tips.zone_tip_sums,
    ):
        from_totals = getattr(totals, operator.__name__)()
        assert from_totals.dtypes == operator(trips).dtypes
        assert_rows_equal(from_totals, operator(trips))
