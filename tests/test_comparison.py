"""Test that comparison variants reuse identical stages but report independent results."""

import pytest

from flagfall.plans import comparison
from flagfall.plans.views import run_statement
from tests.builders import trip, write_trips, write_zones
from tests.comparing import assert_rows_equal
from tests.measuring import measured

SUSPICIOUS_TRIP = trip(fare_amount=60.0, trip_distance=0.1, total_amount=70.0)


@pytest.fixture
def run(spark, tmp_path):
    zones_path = write_zones(
        tmp_path / "zones", [(1, "North", "Quay"), (2, "North", "Quay")]
    )

    def run_job(job, rows):
        return job(
            spark,
            write_trips(tmp_path / "trips", rows),
            zones_path,
            f"{tmp_path}/output",
        )

    return run_job


def expected_variant_rows(test_name, row_count, total=None, variants=("api", "sql")):
    return [(test_name, variant, row_count, total) for variant in variants]


def test_api_and_sql_variants_with_same_plan_share_one_scan(spark, tmp_path, run):
    rows = [SUSPICIOUS_TRIP] * 1000
    with measured(spark, tmp_path) as metrics:
        run(comparison.run_comparison, rows)
    # 15 trials plus the export, minus one reused scan each for the filter and window queries.
    assert metrics.read_rows // len(rows) == 14


def test_timed_trials_do_not_share_scans(spark, tmp_path, run):
    rows = [SUSPICIOUS_TRIP, trip(fare_amount=60.0, trip_distance=9.0)] * 500
    with measured(spark, tmp_path) as metrics:
        run(comparison.time_trials, rows)
    # 15 trials, the export, two uncached counts and one scan to populate the cache.
    assert metrics.read_rows // len(rows) == 19


def test_report_shows_mismatch_between_api_and_sql(monkeypatch, run):
    def run_with_higher_min_fare(spark, name):
        return run_statement(spark, name, min_fare=50)

    monkeypatch.setattr(comparison, "run_statement", run_with_higher_min_fare)
    report = run(comparison.run_comparison, [SUSPICIOUS_TRIP, trip(fare_amount=30.0)])
    expected = [("filter", "api", 2, None), ("filter", "sql", 1, None)]
    assert_rows_equal(report.filter("test = 'filter'"), expected)


def test_groups_null_keys_and_counts_duplicates(run):
    same_zone_name_trip = trip(pulocationid=2, fare_amount=30.0, total_amount=35.0)
    rows = [
        SUSPICIOUS_TRIP,
        SUSPICIOUS_TRIP,
        same_zone_name_trip,
        dict.fromkeys(trip()),
    ]
    expected = [
        *expected_variant_rows("filter", 3),
        *expected_variant_rows("aggregation", 2, 50.0),
        ("join", "api", 3, 175.0),
        ("join", "sql", 2, 175.0),
        *expected_variant_rows("window", 2, 4.0),
        *expected_variant_rows("complex", 1, 60.0),
        *expected_variant_rows("format", 4, variants=("parquet", "csv")),
        *expected_variant_rows("partitions", 3, variants=("4", "8", "16")),
    ]
    assert_rows_equal(run(comparison.run_comparison, rows), expected)


def test_empty_input_returns_one_row_per_variant(run):
    report = run(comparison.run_comparison, [])
    assert_rows_equal(report.select("row_count", "total"), [(0, None)] * 15)
