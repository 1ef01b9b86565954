"""Tests for batch job outputs, idempotency and recovery after an interruption."""

from datetime import date
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest

from flagfall.errors import InvalidZoneLineError, SchemaError
from flagfall.functions.rules import FraudRule
from flagfall.plans import all_reports, views
from flagfall.plans.audits import validate_delivery
from flagfall.plans.comparison import compare_caching, run_comparison, time_trials
from flagfall.plans.conversion import store_by_date
from flagfall.plans.deliveries import merge_delivery, upsert_daily_zone_totals
from flagfall.plans.loading import load_trip_files, quarantine_lines
from flagfall.plans.lookup import refresh_zone_lookup
from flagfall.plans.report import read_report
from flagfall.plans.sql_report import run_sql, run_sql_report
from flagfall.plans.text_report import run_text_report
from flagfall.plans.trip_report import run_trip_report
from flagfall.plans.views import cached_trips, register_views
from flagfall.sources.parquet import read_trips_by_date
from tests.builders import (
    TRIP_HEADER,
    ZONE_HEADER,
    to_csv_line,
    trip,
    write_text,
    write_trips,
    write_zones,
)
from tests.comparing import (
    assert_rows_equal,
    is_cache_empty,
    get_physical_plan,
    collect_rows,
)
from tests.stopping import stopped_at_move

FIFTH, TENTH, TWENTIETH = (date(2024, 1, day) for day in (5, 10, 20))


@pytest.fixture
def trips_path(tmp_path):
    suspicious = [
        trip(fare_amount=60.0 + extra, trip_distance=0.1) for extra in range(12)
    ]
    return write_trips(
        tmp_path / "trips", [*suspicious, trip("2024-01-05", pulocationid=2)]
    )


@pytest.fixture
def zones_path(tmp_path):
    lines = [ZONE_HEADER, '1,"North","Quay","Core"', '2,"East","Bay","Core"']
    return write_text(tmp_path / "zones.csv", lines, "\r\n")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def section(report, name):
    return collect_rows(
        report.filter(report.section == name).orderBy("pos").select("label", "amount")
    )


def test_trip_report_writes_tables_and_date_partitioned_trips(
    spark, trips_path, zones_path, output
):
    report = run_trip_report(
        spark, trips_path, zones_path, output, days=[FIFTH, TWENTIETH]
    )
    assert section(report, "revenue") == [("1|Quay|North", 164.4), ("2|Bay|East", 13.7)]
    assert section(report, "jan_05") + section(report, "jan_20") == [("", 1), ("", 0)]
    assert_rows_equal(read_report(spark, output), report)
    assert spark.read.parquet(f"{output}/questions/suspicious_preview").count() == 10
    assert read_trips_by_date(spark, f"{output}/trips_by_date", [TENTH]).count() == 12


def test_sql_report_can_rerun_and_keeps_views_registered(
    spark, trips_path, zones_path, output
):
    run_sql_report(spark, trips_path, zones_path, output)
    report = run_sql_report(spark, trips_path, zones_path, output, top=1)
    assert section(report, "revenue") == [("Quay|North", 164.4)]
    statement = """
        SELECT /*+ BROADCAST(z) */ z.Zone FROM taxi_partitioned JOIN zone_lookup z
        ON PULocationID = LocationID WHERE pickup_date = '2024-01-05'
    """
    assert collect_rows(spark.sql(statement)) == [("Bay",)]
    assert not spark.catalog.tableExists("cached_trips")


@pytest.mark.parametrize("job", [run_trip_report, run_sql_report])
def test_report_applies_custom_fraud_rule(spark, tmp_path, zones_path, output, job):
    rows = [trip(passenger_count=count) for count in (0, 1, None)] + [
        trip(trip_distance=2.5)
    ]
    rule = FraudRule(min_fare=9, max_distance=2.5, require_passengers=False)
    report = job(
        spark, write_trips(tmp_path / "trips", rows), zones_path, output, rule=rule
    )
    assert section(report, "suspicious") == [("", 3)]
    assert spark.read.parquet(f"{output}/questions/suspicious_preview").count() == 3


def test_benchmark_trials_run_sequentially(spark, trips_path, zones_path, output):
    trials = (
        time_trials(spark, trips_path, zones_path, output)
        .orderBy("run_order")
        .collect()
    )
    tests = [
        "filter",
        "aggregation",
        "join",
        "window",
        "complex",
        "format",
        "partitions",
        "cache",
    ]
    variants = [
        *["api", "sql"] * 5,
        "parquet",
        "csv",
        "4",
        "8",
        "16",
        "uncached",
        "cached",
    ]
    assert [(row.run_order, row.variant) for row in trials] == list(
        enumerate(variants, start=1)
    )
    assert [(row.test, row.slowdown) for row in trials if row.winner] == [
        (t, 1) for t in tests
    ]
    assert [row.row_count for row in trials[10:]] == [13, 13, 12, 12, 12, 0, 0]
    assert all(
        0 < a.seconds <= b.start_seconds - a.start_seconds for a, b in pairwise(trials)
    )


@pytest.mark.parametrize(
    "job",
    [
        run_trip_report,
        run_sql_report,
        run_comparison,
        partial(validate_delivery, month=FIFTH),
    ],
)
@pytest.mark.parametrize(
    ("lines", "fault"),
    [
        (
            ["LocationID,Zone,zone", "1,Quay,Quay"],
            "borough is missing; column zone is named twice",
        ),
        ([ZONE_HEADER, "North,1,Quay,Core"], "the id 'North'"),
    ],
)
def test_job_fails_fast_on_invalid_lookup(
    spark, tmp_path, trips_path, output, job, lines, fault
):
    with pytest.raises(SchemaError, match=fault):
        job(spark, trips_path, write_text(tmp_path / "bad.csv", lines), output)
    assert not Path(output).exists()


def test_sql_report_caches_all_trip_columns(spark, make_trips, monkeypatch):
    register_views(make_trips([trip(fare_amount=21.0, vendorid=7), trip()]))
    query = "SELECT vendorid FROM cached_trips"
    monkeypatch.setattr(views, "run_statement", lambda *_, **__: spark.sql(query))
    assert collect_rows(views.cached_table_counts(spark)) == [(7,)]


def test_sql_cache_is_isolated_between_runs(
    spark, tmp_path, trips_path, zones_path, output
):
    other_path = write_trips(
        tmp_path / "others", [trip(fare_amount=20.0), trip(fare_amount=20.01)]
    )
    for path, count in [(trips_path, 12), (other_path, 1)]:
        result = run_sql(
            spark, path, zones_path, "SELECT count(extra) FROM cached_trips", output
        )
        assert collect_rows(result) == [(count,)] and is_cache_empty(spark)


def test_cached_and_uncached_counts_match(spark, tmp_path, output):
    rows = [
        trip(),
        *(trip(fare_amount=21.0, trip_distance=miles) for miles in (5.0, 5.1, None)),
    ]
    report = compare_caching(spark, write_trips(tmp_path / "trips", rows), output)
    assert_rows_equal(
        report.select("variant", "row_count"), [("uncached", 1), ("cached", 1)]
    )
    assert is_cache_empty(spark)


def test_cached_table_is_used_and_released_on_error(spark, make_trips):
    register_views(make_trips([trip(fare_amount=20.0), trip(fare_amount=20.01)]))
    with pytest.raises(ZeroDivisionError), cached_trips(spark):
        cached_df = spark.sql("SELECT vendorid, fare_amount FROM cached_trips")
        assert collect_rows(cached_df) == [
            (1, 20.01)
        ] and "In-memory table" in get_physical_plan(cached_df)
        raise ZeroDivisionError
    assert is_cache_empty(spark) and not spark.catalog.tableExists("cached_trips")


def test_text_report_reads_raw_csv_files(spark, tmp_path, zones_path, output):
    write_text(
        tmp_path / "raw" / "a.csv",
        [TRIP_HEADER, to_csv_line(), to_csv_line(fare_amount="x")],
    )
    missing_zone_line = to_csv_line(pulocationid="", total_amount="99")
    write_text(tmp_path / "raw" / "b.csv", [TRIP_HEADER, missing_zone_line])
    report = run_text_report(spark, str(tmp_path / "raw"), zones_path, output)
    assert section(report, "revenue") == [("Unknown", 99), ("Quay", 13.7)]
    assert section(report, "activity") == [("0", 2), ("1", 2)]
    with pytest.raises(InvalidZoneLineError):
        run_text_report(
            spark, str(tmp_path / "raw"), write_text(tmp_path / "z", ["x,y,z"]), output
        )


def test_reports_validate_inputs_before_writing(spark, tmp_path, trips_path, output):
    with pytest.raises(FileNotFoundError, match="absent"):
        all_reports.run_all_reports(spark, trips_path, str(tmp_path / "absent"), output)
    with pytest.raises(SchemaError, match="locationid is missing"):
        run_trip_report(spark, trips_path, trips_path, output)
    assert not Path(output).exists()


def test_run_all_reports_continues_after_failure(
    spark, monkeypatch, trips_path, zones_path, output
):
    def failing_job(*args):
        raise OSError("disk full")

    monkeypatch.setattr(all_reports, "run_trip_report", failing_job)
    assert collect_rows(
        all_reports.run_all_reports(spark, trips_path, zones_path, output)
    ) == [
        ("trip_analysis_report", 1, False, None, None),
        ("sql_analysis_report", 2, True, 13, 12),
        ("api_comparison_report", 3, True, 13, 12),
    ]


@pytest.mark.parametrize("move", [1, 3, 8])
def test_interrupted_load_resumes_with_unprocessed_files(spark, tmp_path, output, move):
    raw_dir = tmp_path / "raw"
    write_text(
        raw_dir / "a.csv", [TRIP_HEADER, to_csv_line(), to_csv_line(), "cut short"]
    )
    write_text(
        raw_dir / "b.csv",
        [TRIP_HEADER, to_csv_line(payment_type="?"), TRIP_HEADER, to_csv_line()],
    )
    with stopped_at_move(move):
        load_trip_files(spark, str(raw_dir), output, files_per_step=1)
    write_text(raw_dir / "c.csv", [TRIP_HEADER])
    expected_stats = [
        ("a.csv", 4, 1, 2, 1, 27.4),
        ("b.csv", 4, 2, 1, 1, 13.7),
        ("c.csv", 1, 1, 0, 0, 0),
    ]
    for _ in range(2):
        assert_rows_equal(load_trip_files(spark, str(raw_dir), output), expected_stats)
    assert spark.read.parquet(f"{output}/records").count() == 3
    quarantine = spark.read.parquet(f"{output}/quarantine")
    rejected = [("a.csv", 4, "too_few_fields"), ("b.csv", 2, "bad_integer")]
    assert_rows_equal(quarantine.drop("line"), rejected)


@pytest.mark.parametrize("job", [load_trip_files, quarantine_lines])
def test_rejects_duplicate_input_file_names(spark, tmp_path, output, job):
    for month in ("january", "february"):
        write_text(tmp_path / "raw" / month / "part.csv", [TRIP_HEADER, to_csv_line()])
    with pytest.raises(ValueError, match="several input files are named part.csv"):
        job(spark, str(tmp_path / "raw" / "*"), output)


def test_rejected_lines_are_quarantined_without_truncation(spark, tmp_path, output):
    long_line = to_csv_line(tip_amount="?") * 400
    path = write_text(tmp_path / "a.csv", [TRIP_HEADER, to_csv_line(), long_line, ""])
    quarantine_lines(spark, path, output)
    expected = [
        ("a.csv", 3, long_line, "bad_number"),
        ("a.csv", 4, "", "too_few_fields"),
    ]
    assert_rows_equal(spark.read.parquet(output), expected)


@pytest.fixture
def delivery_path(spark, tmp_path, output):
    """Seed the target dataset and return the path of a delivery to merge into it.

    The delivery resends one existing trip per day and duplicates a new trip across two files.
    """
    existing_rows = [
        trip("2024-01-05"),
        trip("2024-01-05"),
        trip(),
        trip(None, vendorid=None),
    ]
    store_by_date(spark, write_trips(tmp_path / "stored", existing_rows), output)
    new_rows = [trip(store_and_fwd_flag="n")] * 2 + [trip("2024-01-20")]
    return write_trips(tmp_path / "delivery", existing_rows[1:] + new_rows, files=2)


def test_merge_inserts_only_new_rows_and_skips_unchanged_partitions(
    spark, delivery_path, output
):
    def get_partition_mtimes():
        return {
            file: file.stat().st_mtime_ns for file in Path(output).glob("*2024-01-05/*")
        }

    mtimes_before = get_partition_mtimes()
    assert_rows_equal(
        merge_delivery(spark, delivery_path, output),
        [
            (FIFTH, 2, 0, 1, 2),
            (TENTH, 1, 2, 1, 3),
            (TWENTIETH, 0, 1, 0, 1),
            (None, 1, 0, 1, 1),
        ],
    )
    assert_rows_equal(
        merge_delivery(spark, delivery_path, output),
        [
            (FIFTH, 2, 0, 1, 2),
            (TENTH, 3, 0, 3, 3),
            (TWENTIETH, 1, 0, 1, 1),
            (None, 1, 0, 1, 1),
        ],
    )
    assert get_partition_mtimes() == mtimes_before != {}


@pytest.mark.parametrize("move", [1, 3])
def test_interrupted_merge_completes_on_rerun(spark, delivery_path, output, move):
    with stopped_at_move(move):
        merge_delivery(spark, delivery_path, output)
    merge_delivery(spark, delivery_path, output)
    daily_counts = read_trips_by_date(spark, output).groupBy("pickup_date").count()
    assert_rows_equal(daily_counts, [(FIFTH, 2), (TENTH, 3), (TWENTIETH, 1), (None, 1)])


def test_totals_upsert_applies_delivery_exactly_once(spark, tmp_path, output):
    first_batch = [
        trip(),
        trip(pulocationid=2),
        trip(None, pulocationid=None, total_amount=None),
    ]
    second_batch = [trip(total_amount=0.1), trip("2024-01-20"), first_batch[2]]
    upsert_daily_zone_totals(
        spark, write_trips(tmp_path / "first", first_batch), output, "week-2"
    )
    second_path = write_trips(tmp_path / "second", second_batch)
    with stopped_at_move(3):
        upsert_daily_zone_totals(spark, second_path, output, "week-1")
    expected = [
        (TENTH, 1, 2, 13.8, "updated"),
        (TENTH, 2, 1, 13.7, "unchanged"),
        (TWENTIETH, 1, 1, 13.7, "inserted"),
        (None, None, 2, None, "updated"),
    ]
    for _ in range(2):
        assert_rows_equal(
            upsert_daily_zone_totals(spark, second_path, output, "week-1"), expected
        )


def test_zone_lookup_refresh_is_idempotent(spark, tmp_path, trips_path, zones_path):
    v1_path = write_zones(
        tmp_path / "v1", [(1, "North", "quay", "Core"), (3, None, None, None)]
    )
    v2_path = str(tmp_path / "v2")
    v3_path = str(tmp_path / "v3")
    changes = refresh_zone_lookup(spark, v1_path, zones_path, trips_path, v2_path)
    outcomes = changes.select("locationid", "outcome", "pickup_count")
    assert_rows_equal(
        outcomes, [(1, "updated", 12), (2, "inserted", 1), (3, "kept", 0)]
    )
    rerun_changes = refresh_zone_lookup(spark, v2_path, zones_path, trips_path, v3_path)
    assert_rows_equal(
        rerun_changes.select("outcome"), [("unchanged",), ("unchanged",), ("kept",)]
    )
    assert_rows_equal(spark.read.parquet(v3_path), spark.read.parquet(v2_path))


def test_validation_splits_trips_into_valid_and_quarantine(
    spark, tmp_path, zones_path, output
):
    cases = [
        (trip("2024-02-29 23:59:59"), "valid"),
        (trip("2024-03-01", total_amount=None), "missing_value"),
        (trip("2024-03-01", 0), "outside_month"),
        (trip("2024-02-01", 0, fare_amount=0.0), "bad_duration"),
        (trip("2024-02-01", fare_amount=0.0, trip_distance=0.0), "bad_fare"),
        (trip("2024-02-01", trip_distance=0.0, pulocationid=9), "bad_distance"),
        (trip("2024-02-01", dolocationid=None), "unknown_zone"),
    ]
    trips_path = write_trips(tmp_path / "february", [row for row, _ in cases])
    validate_delivery(spark, trips_path, zones_path, output, date(2024, 2, 1))
    assert_rows_equal(spark.read.parquet(f"{output}/valid"), [cases[0][0].values()])
    invalid_rows = [(*row.values(), reason) for row, reason in cases[1:]]
    assert_rows_equal(spark.read.parquet(f"{output}/quarantine"), invalid_rows)
