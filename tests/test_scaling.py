"""Check the physical plan properties that performance at scale depends on."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flagfall.operators import (
    demand,
    refunds,
    repeats,
    revenue,
    routes,
    screening,
    timeline,
    zones,
)
from flagfall.operators.billing import net_revenue_bridge
from flagfall.operators.reuse import expensive_subset
from flagfall.operators.tips import zones_above_mean_tip
from flagfall.plans.trip_report import main_questions
from flagfall.plans.views import register_totals, register_views, run_statement
from flagfall.queries.folder import table_path, load_trips, load_zones
from flagfall.queries.routes import ROUTE_FARE_OUTLIERS_SQL
from flagfall.sources.parquet import read_trips, write_trips_by_date
from tests.builders import make_edge_case_trips, trip, write_trips
from tests.comparing import (
    assert_matches_sql,
    is_cache_empty,
    get_physical_plan,
    collect_rows,
    shuffled_rows,
)


@pytest.fixture
def trips(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return load_trips(spark, small_dir)


def test_fraud_rule_uses_predicate_pushdown_and_column_pruning(trips):
    plan = get_physical_plan(screening.suspicious_trip_count(trips))
    assert "GreaterThan(fare_amount,50.0), LessThan(trip_distance,1.0)" in plan
    assert (
        "struct<passenger_count:bigint,trip_distance:double,fare_amount:double>" in plan
    )


def test_date_filter_is_pushed_down_as_timestamp_ranges(trips):
    pushed_filter = "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-15T00:00)"
    assert pushed_filter in get_physical_plan(
        demand.trips_on_days(trips, [date(2024, 1, 1), date(2024, 1, 15)])
    )


def test_top_k_avoids_global_sort(trips):
    plan = get_physical_plan(zones.top_pickup_zones(trips))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_activity_join_reuses_aggregation_partitioning(trips):
    plan = get_physical_plan(zones.zone_activity(trips, k=10))
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 2


def test_global_mean_comparison_scans_trips_once(trips):
    assert get_physical_plan(zones_above_mean_tip(trips, "trip")).count("FileScan") == 1


def test_lookup_is_broadcast_only_below_size_limit(
    spark, small_dir, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = load_trips(spark, small_dir), load_zones(spark, small_dir)
    assert "BroadcastHashJoin" in get_physical_plan(revenue.zone_revenue_by_id(*tables))
    assert "Broadcast" not in get_physical_plan(
        revenue.zone_revenue_by_id_unhinted(*tables)
    )
    monkeypatch.setattr("flagfall.joins.BROADCAST_LIMIT_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(revenue.zone_revenue_by_id(*tables))


def test_fare_outliers_match_sql_without_broadcast(spark, odd_dir, without_broadcasts):
    outliers = routes.route_fare_outliers(load_trips(spark, odd_dir))
    assert_matches_sql(outliers, ROUTE_FARE_OUTLIERS_SQL, odd_dir)
    assert "Broadcast" not in get_physical_plan(outliers)


def test_only_preview_rescans_trips_after_preaggregation(spark, small_dir, tmp_path):
    paths = table_path(small_dir, "trips"), table_path(small_dir, "zones")
    with main_questions(spark, *paths, str(tmp_path / "report")) as queries:
        trip_readers = [
            name for name, df in queries.items() if paths[0] in str(df.inputFiles())
        ]
    assert trip_readers == ["suspicious_preview"]


@pytest.mark.parametrize("statement", ["trips_on_day", "zone_activity"])
def test_sql_queries_read_only_preaggregated_totals(spark, trips, statement):
    register_views(trips)
    register_totals(spark)
    files = run_statement(spark, statement, day=date(2024, 1, 15)).inputFiles()
    assert files and all("trip-totals" in file for file in files)


def test_skew_join_splits_hot_incoming_key_across_tasks(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    existing_rows = make_edge_case_trips(seed=52, count=30)
    hot_row = trip("2024-01-20 08:17:31", fare_amount=12.34)
    incoming_path = write_trips(
        tmp_path / "delivered", existing_rows + [hot_row] * 30_000, files=8
    )
    existing_df = read_trips(spark, write_trips(tmp_path / "stored", existing_rows))
    count_df = (
        repeats.find_new_rows(read_trips(spark, incoming_path), existing_df)
        .groupBy()
        .count()
    )
    assert collect_rows(count_df) == [(30_000,)] and "skew=true" in get_physical_plan(
        count_df
    )


def test_partitioned_write_compacts_small_files(spark, tmp_path, configure):
    configure("spark.sql.files.minPartitionNum", "40")
    trips = read_trips(spark, write_trips(tmp_path / "spread", [trip()] * 40, files=40))
    write_trips_by_date(trips, str(tmp_path / "stored"))
    assert 0 < len(list(tmp_path.glob("stored/pickup_date=2024-01-10/*.parquet"))) <= 16


def test_partition_of_duplicates_is_written_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trips = read_trips(spark, write_trips(tmp_path / "copies", [trip()] * 800, files=8))
    configure("spark.sql.files.minPartitionNum", "8")
    write_trips_by_date(trips, str(tmp_path / "stored"))
    assert len(list(tmp_path.glob("stored/pickup_date=2024-01-10/*.parquet"))) > 2


def test_subset_queries_read_from_cache(spark, trips):
    with expensive_subset(trips) as subset:
        assert "InMemoryTableScan" in get_physical_plan(
            subset.filter(F.col("trip_distance") > 5)
        )
    assert is_cache_empty(spark)


@pytest.mark.parametrize(
    "operator",
    [
        net_revenue_bridge,
        refunds.refund_matching,
        repeats.repeated_rows,
        revenue.zone_payment_revenue,
        routes.route_statistics,
        timeline.peak_concurrent_trips,
        timeline.zone_busy_spells,
        timeline.zone_hourly_balance,
        timeline.zone_pickup_gaps,
    ],
)
def test_hot_key_duplicates_are_aggregated_before_shuffle(make_trips, operator):
    base_rows = make_edge_case_trips(seed=51, count=60)
    shuffled_count = shuffled_rows(
        operator(make_trips(base_rows + [trip("2024-01-20")] * 5000))
    )
    assert 0 < shuffled_count <= 2 * len(base_rows)
