"""Test sketch-based and sample-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import fmean, pstdev

import pytest

from flagfall.operators.estimates import sample_per_zone
from flagfall.plans.audits import draw_audit_sample
from flagfall.queries import estimates
from flagfall.schema import TRIP_SCHEMA
from tests.builders import trip, write_trips
from tests.comparing import open_duckdb, collect_rows

FARES_SQL = """
    SELECT pulocationid, list_sort(list(fare_amount)) FROM trips WHERE fare_amount > 0 GROUP BY ALL
"""
ROUTES_SQL = """
    SELECT tpep_pickup_datetime::DATE AS day, list(pulocationid || '-' || dolocationid)
    FROM trips
    WHERE day IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_as_dict(sql, data_dir):
    with open_duckdb(data_dir) as connection:
        return dict(connection.sql(sql).fetchall())


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    fares = query_as_dict(FARES_SQL, data_dir)
    zone_estimates = estimates.approx_fare_quantiles(spark, data_dir).collect()
    assert len(zone_estimates) == len(fares)
    for zone, count, *quantiles in zone_estimates:
        assert count == len(fares[zone]) and quantiles == sorted(quantiles)
        for probability, fare in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(fares[zone], fare) + 1, bisect_right(fares[zone], fare) + 1
            )
            assert (
                min(abs(rank - math.ceil(probability * count)) for rank in ranks)
                <= count / 1000 + 1
            )


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    routes = query_as_dict(ROUTES_SQL, data_dir)
    daily_estimates = estimates.approx_distinct_routes(spark, data_dir).collect()
    assert len(daily_estimates) == len(routes)
    for day, count, day_estimate, week_estimate in daily_estimates:
        week_routes = {
            route
            for days_ago in range(7)
            for route in routes.get(day - timedelta(days_ago), [])
        }
        assert count == len(routes[day])
        assert day_estimate == pytest.approx(len(set(routes[day])), rel=0.05, abs=2)
        assert week_estimate == pytest.approx(len(week_routes), rel=0.05, abs=2)


def test_sampled_means_are_exact_for_small_zones_and_close_for_large_ones(
    spark, data_dir
):
    fares = query_as_dict(FARES_SQL, data_dir)
    zone_estimates = estimates.sampled_zone_estimates(spark, data_dir).collect()
    assert len(zone_estimates) == len(fares)
    outlier_flags = []
    for zone, count, sample_count, mean in zone_estimates:
        assert (count, sample_count) == (len(fares[zone]), min(count, 200))
        if count <= 200:
            assert mean == pytest.approx(fmean(fares[zone]))
        else:
            outlier_flags.append(
                abs(mean - fmean(fares[zone]))
                > 3 * pstdev(fares[zone]) / math.sqrt(200)
            )
    assert sum(outlier_flags) <= math.ceil(len(outlier_flags) / 10)


def test_per_zone_sample_is_uniform_without_oversampling_margin(make_trips):
    rows = [
        trip(pulocationid=zone, vendorid=pos)
        for zone in range(400)
        for pos in range(10)
    ]
    sample = sample_per_zone(make_trips(rows), size=3, margin=0).collect()
    assert Counter(row.pulocationid for row in sample) == dict.fromkeys(range(400), 3)
    assert len({(row.pulocationid, row.vendorid) for row in sample}) == 1200
    position_counts = Counter(row.vendorid for row in sample)
    assert all(
        abs(position_counts[pos] - 120) < 4 * math.sqrt(400 * 0.3 * 0.7)
        for pos in range(10)
    )


def test_audit_sample_saves_full_rows_and_is_deterministic_per_seed(spark, tmp_path):
    rows = [trip(fare_amount=float(fare)) for fare in range(-5, 500)]
    trips_path = write_trips(tmp_path / "trips", rows, files=2)

    def write_and_read_sample(seed):
        draw_audit_sample(
            spark, trips_path, str(tmp_path / "audit"), size=20, seed=seed
        )
        return set(
            collect_rows(
                spark.read.parquet(str(tmp_path / "audit")).select(TRIP_SCHEMA.names)
            )
        )

    sample = write_and_read_sample(seed=1)
    assert len(sample) == 20 and sample <= {tuple(row.values()) for row in rows[6:]}
    assert write_and_read_sample(seed=1) == sample != write_and_read_sample(seed=77)
