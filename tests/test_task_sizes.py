"""Jobs that process full trip rows must not buffer a whole input split in one task."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from flagfall.operators import repeats
from flagfall.operators.billing import net_revenue_bridge
from flagfall.operators.refunds import deduplicate_and_flag_refunds
from flagfall.plans.audits import curate_month, validate_delivery
from flagfall.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_SCHEMA
from flagfall.sources.parquet import read_trips
from flagfall.streaming.matching import stream_distinct_trips
from tests.builders import DST_GAP_TIME, refund_of, trip, write_trips, write_zones
from tests.comparing import assert_rows_equal, collect_rows
from tests.measuring import measured

JANUARY = date(2024, 1, 1)
N_VALID = 120_000
SPLIT_BYTES = N_VALID * len(TRIP_SCHEMA) * 8
INVALID_TRIPS = [
    trip(None),
    trip("2024-02-01"),
    trip(seconds=0),
    trip(fare_amount=0.0),
    trip(trip_distance=0.0),
    trip(dolocationid=9),
]


@pytest.fixture(scope="module")
def one_split(spark, tmp_path_factory):
    """Write one file with each invalid trip twice, followed by `N_VALID` distinct valid trips."""
    base_dir = tmp_path_factory.mktemp("one-split")
    time_offset = F.expr("make_dt_interval(0, 0, 0, step * 7)")
    valid_df = (
        read_trips(spark, write_trips(base_dir / "valid", [trip()]))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(N_VALID))))
        .withColumns(
            {
                column: F.col(column) + time_offset
                for column in (PICKUP_TIME, DROPOFF_TIME)
            }
        )
    )
    invalid_df = read_trips(spark, write_trips(base_dir / "faulty", INVALID_TRIPS * 2))
    invalid_df.union(valid_df.drop("step")).coalesce(1).write.parquet(
        f"{base_dir}/trips"
    )
    return f"{base_dir}/trips"


@pytest.fixture
def zones_path(tmp_path):
    return write_zones(tmp_path / "zones", [(1, "North", "Quay"), (2, "East", "Bay")])


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 5000)


def test_validation_does_not_buffer_input_split(spark, tmp_path, one_split, zones_path):
    with measured(spark, tmp_path) as metrics:
        report = validate_delivery(
            spark, one_split, zones_path, f"{tmp_path}/output", JANUARY
        )
    assert sorted(row.trip_count for row in report.collect()) == [2] * len(
        INVALID_TRIPS
    ) + [N_VALID]
    assert metrics.task_memory < SPLIT_BYTES / 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_duplicate_detection_does_not_buffer_input_split(
    spark, tmp_path, one_split, small_tasks
):
    with measured(spark, tmp_path) as metrics:
        duplicates = collect_rows(repeats.repeated_rows(read_trips(spark, one_split)))
    assert_rows_equal(duplicates, [(*row.values(), 2) for row in INVALID_TRIPS])
    assert metrics.task_memory < SPLIT_BYTES / 2


@pytest.mark.parametrize("n_rows", [1, 10**6, 10**8, 10**9, 10**12])
def test_rows_per_task_are_bounded_for_any_input_size(n_rows):
    assert n_rows / repeats._choose_partition_count(n_rows) <= repeats.MAX_ROWS_PER_TASK


def test_rows_colliding_on_hot_hash_are_counted_separately(make_trips):
    # Spark's hash functions skip nulls, so these two rows collide.
    hot_row = trip(extra=None, mta_tax=0.5)
    colliding_row = trip(extra=0.5, mta_tax=None)
    counts = repeats.deduplicate_with_counts(
        make_trips([hot_row] * 2000 + [colliding_row, trip(), trip()])
    )
    assert_rows_equal(
        counts,
        [
            (*hot_row.values(), 2000),
            (*colliding_row.values(), 1),
            (*trip().values(), 2),
        ],
    )


def test_duplicate_detection_handles_signed_zeros_nan_and_maps(make_trips):
    extras = (0.0, -0.0, float("nan"), -float("nan"))
    trips = make_trips(
        [trip(vendorid=n, extra=extra) for n in range(20) for extra in extras]
    )
    trips_with_map = trips.withColumn("notes", F.create_map("vendorid", "fare_amount"))
    assert [row.copies for row in repeats.repeated_rows(trips_with_map).collect()] == [
        2
    ] * 40


def test_micro_batch_does_not_buffer_input_split(
    spark, tmp_path, one_split, small_tasks, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with measured(spark, tmp_path) as metrics:
        distinct_trips = stream_distinct_trips(spark, one_split, f"{tmp_path}/output")
    assert distinct_trips.count() == N_VALID + len(INVALID_TRIPS)
    assert metrics.task_memory < SPLIT_BYTES / 2


def test_net_revenue_does_not_buffer_input_split(
    spark, tmp_path, one_split, small_tasks
):
    with measured(spark, tmp_path) as metrics:
        bridge = collect_rows(net_revenue_bridge(read_trips(spark, one_split)))
    net = 13.7 * (N_VALID + len(INVALID_TRIPS))
    duplicate_revenue = 13.7 * len(INVALID_TRIPS)
    assert_rows_equal(
        bridge, [(1, net + duplicate_revenue, duplicate_revenue, net, 0.0, net)]
    )
    assert metrics.task_memory < SPLIT_BYTES / 2


def test_curation_shuffles_each_trip_once(
    spark, tmp_path, one_split, zones_path, small_tasks
):
    late_refund_path = write_trips(
        tmp_path / "late", [refund_of(trip("2024-01-10 12:00:07"))]
    )
    with measured(spark, tmp_path) as metrics:
        curated_df = curate_month(
            spark,
            [one_split, late_refund_path],
            zones_path,
            f"{tmp_path}/output",
            JANUARY,
        )
    assert curated_df.count() == N_VALID - 1 and len(curated_df.inputFiles()) < 100
    assert N_VALID < metrics.shuffled_rows < 1.01 * N_VALID
    assert metrics.task_memory < SPLIT_BYTES


@pytest.mark.parametrize("pickup", ["2024-01-10", None])
def test_skewed_pickup_time_spans_partitions_and_refunds_still_match(
    make_trips, monkeypatch, pickup
):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 50)
    charges = [trip(pickup, total_amount=float(total)) for total in range(1, 401)]
    flagged_df = deduplicate_and_flag_refunds(
        make_trips(charges + [*map(refund_of, charges[:100])])
    )
    rows = flagged_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 500 and len({row.task for row in rows}) >= 10
    refunded_amounts = sorted(row.total_amount for row in rows if row.refunded)
    assert refunded_amounts == ([*range(1, 101)] if pickup else [])


def test_curation_scans_trips_only_twice(spark, tmp_path, one_split, zones_path):
    with measured(spark, tmp_path) as metrics:
        curate_month(spark, [one_split], zones_path, f"{tmp_path}/output", JANUARY)
    assert metrics.read_rows < 2.01 * N_VALID


def test_hot_row_adds_one_scan_and_keeps_partitions_balanced(
    spark, tmp_path, make_trips
):
    distinct_rows = [trip(f"2024-01-{1 + n % 20:02}", seconds=n) for n in range(4000)]
    trips = make_trips(distinct_rows + [trip()] * 4000)
    with measured(spark, tmp_path) as metrics:
        rows = (
            deduplicate_and_flag_refunds(trips)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(rows) == 4001 and metrics.read_rows < 3.01 * 8000
    max_partition_rows = max(Counter(row.task for row in rows).values())
    assert max_partition_rows < 4000 / spark.sparkContext.defaultParallelism + 100


@pytest.mark.parametrize("sized_hours", [2, 1000])
def test_deduplication_and_refund_matching_handle_edge_cases(
    make_trips, monkeypatch, sized_hours
):
    monkeypatch.setattr(repeats, "_MOST_SIZED_SLOTS", sized_hours)
    pickups = [
        "1600-01-01",
        "1969-12-31 23:59:59.999999",
        DST_GAP_TIME,
        "9999-12-31 23:00",
    ]
    charges = [
        *map(trip, pickups),
        *(trip(f"2024-01-10 {hour:02}:00") for hour in range(24)),
    ]
    unmatchable = [trip(None), trip(vendorid=None), dict.fromkeys(trip())]
    unflagged_rows = [*unmatchable, *map(refund_of, charges + unmatchable)]
    flagged_df = deduplicate_and_flag_refunds(
        make_trips((charges + unflagged_rows) * 2 + [trip(None)] * 1500)
    )
    assert_rows_equal(
        flagged_df,
        [(*row.values(), row in charges) for row in charges + unflagged_rows],
    )
