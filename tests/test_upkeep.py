"""Tests for trip schema unification, curation and compaction, and for report comparisons and query plans."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flagfall.errors import SchemaError
from flagfall.plans.audits import curate_month
from flagfall.plans.compaction import compact_trips
from flagfall.plans.conversion import unify_deliveries
from flagfall.plans.editions import compare_editions
from flagfall.plans.explanations import explain_report
from flagfall.queries.deliveries import compact_trip_store
from flagfall.queries.sql_terms import PICKUP_DATE, REVENUE
from flagfall.sources.parquet import with_pickup_date
from tests.builders import refund_of, trip, write_trips, write_zones
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.stopping import stopped_at_move

FIFTH, TENTH = date(2024, 1, 5), date(2024, 1, 10)


@pytest.fixture
def zones_path(tmp_path):
    return write_zones(tmp_path / "zones", [(1, "North", "Quay"), (2, None, "Bay")])


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize("move", [1, 3, 5])
def test_interrupted_compaction_preserves_rows_and_skips_compact_partitions(
    spark, make_trips, output, move
):
    for rows in (
        [trip()] * 4 + [trip(None), trip("2024-01-05")],
        [trip()] * 2 + [trip(None)],
    ):
        delivery = with_pickup_date(make_trips(rows)).withColumn(
            "note", F.lit(len(rows))
        )
        delivery.write.partitionBy("pickup_date").parquet(output, mode="append")
    original_rows = collect_rows(spark.read.parquet(output))
    untouched_files = set(Path(output).glob("*01-05/*"))
    with stopped_at_move(move):
        compact_trips(spark, output, rows_per_file=4)
    partition_stats = compact_trips(spark, output, rows_per_file=4).drop(
        "revenue", "files_before"
    )
    assert_rows_equal(partition_stats, [(None, 2, 1), (FIFTH, 1, 1), (TENTH, 6, 2)])
    assert_rows_equal(spark.read.parquet(output), original_rows)
    files = set(Path(output).glob("pickup_date=*/*"))
    compact_trips(spark, output, rows_per_file=4, keep_versions=0)
    assert untouched_files < files == set(Path(output).glob("pickup_date=*/*"))
    assert spark.read.parquet(f"{output}/_changes/expired/*").count() == 2


def test_compacting_both_deliveries_preserves_totals(spark, odd_dir):
    sql = f"""
        SELECT {PICKUP_DATE} AS pickup_date, count(*) AS trip_count, {REVENUE} AS revenue,
            1::BIGINT AS files_after
        FROM (FROM trips UNION ALL FROM next_trips)
        GROUP BY ALL
    """
    assert_matches_sql(
        compact_trip_store(spark, odd_dir).drop("files_before"), sql, odd_dir
    )


def test_curation_quarantines_rejected_records_with_reason(
    spark, tmp_path, zones_path, output
):
    valid_trip = trip(vendorid=None)
    refunded_trip = trip()
    first_path = write_trips(
        tmp_path / "first",
        [valid_trip, valid_trip, refunded_trip, refunded_trip | {"extra": 9.0}],
    )
    second_path = write_trips(
        tmp_path / "second",
        [valid_trip, refund_of(valid_trip), refund_of(refunded_trip)],
    )
    assert curate_month(spark, [first_path], zones_path, output, TENTH).count() == 3
    curated_df = curate_month(
        spark, [second_path, first_path], zones_path, output, TENTH
    )
    assert_rows_equal(
        curated_df, [(*valid_trip.values(), TENTH, "Quay", "North", "Bay", None)]
    )
    rejection_reasons = spark.read.parquet(f"{output}/quarantine").select("verdict")
    assert_rows_equal(rejection_reasons, [("refunded",), ("bad_fare",)] * 2)


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        (lambda trips: trips.drop("fare_amount"), "fare_amount is missing"),
        (lambda trips: trips.withColumn("passenger_count", F.lit(1.5)), "holds 1.5"),
        (lambda trips: trips.withColumn("extra", F.lit(2**53 + 1)), "extra holds"),
        (lambda trips: trips.withColumn("vendorid", F.lit("1")), "vendorid is string"),
    ],
)
def test_incompatible_delivery_raises_schema_error(
    spark, tmp_path, make_trips, output, change, fault
):
    change(make_trips([trip()])).write.parquet(f"{tmp_path}/delivery")
    with pytest.raises(SchemaError, match=fault):
        unify_deliveries(spark, [("only", f"{tmp_path}/delivery")], output)
    assert not Path(output).exists()


def test_edition_comparison_reflects_rule_differences(
    spark, tmp_path, zones_path, output
):
    trips_path = write_trips(tmp_path / "trips", [trip(), trip(tip_amount=None)])
    comparison = compare_editions(spark, trips_path, zones_path, output)
    rows = {row[:2]: row[2:] for row in comparison.collect()}
    assert rows["rows", 1] == ("", 2, "", 2, "", 1, False)
    assert rows["max_fare", 1] == ("", 10, "", 10, "", 10, True)
    assert rows["columns", 1] == ("", 19, None, None, None, None, None)
    assert rows["revenue", 1] == (
        "1|Quay|North",
        27.4,
        "Quay|North",
        27.4,
        "Quay",
        13.7,
        False,
    )


def test_explain_report_writes_and_summarizes_query_plans(
    spark, tmp_path, zones_path, output
):
    plans_df = explain_report(
        spark, write_trips(tmp_path / "trips", [trip()]), zones_path, output
    )
    plans = {row.question: row for row in plans_df.collect()}
    assert {path.name for path in Path(output, "questions").iterdir()} < plans.keys()
    assert plans["avg_fare_api"].steps == plans["avg_fare_sql"].steps
    assert (plans["totals"].scans, plans["totals"].shuffles) == (1, 1)
    assert plans["revenue"].joins == "BroadcastHashJoin"
    assert "GreaterThan(fare_amount,50.0)" in plans["suspicious_preview"].pushed_filters
