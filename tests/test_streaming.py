"""Check that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flagfall.errors import InputError, SchemaError
from flagfall.queries import streams
from flagfall.queries.folder import table_path
from flagfall.storage.store import Store
from flagfall.streaming.alerts import stream_alerts
from flagfall.streaming.ingest import stream_records
from flagfall.streaming.matching import (
    DISTINCT_TRIPS,
    read_candidate_matches,
    stream_distinct_trips,
    stream_refunded_charges,
    with_slot,
)
from flagfall.streaming.runner import TriggerConfig
from flagfall.streaming.summaries import (
    stream_busy_spells,
    stream_daily_demand,
    stream_hourly_totals,
)
from tests.builders import (
    EDGE_CASE_ZONES,
    TRIP_HEADER,
    at,
    to_csv_line,
    make_edge_case_trips,
    refund_of,
    trip,
    write_data_folder,
    write_text,
    write_trips,
    write_zones,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    is_cache_empty,
    max_scanned_rows,
)
from tests.stopping import stopped_at_move

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
ROWS = make_edge_case_trips(seed=41, count=200)


@pytest.fixture(scope="module")
def all_at_once(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("whole"), ROWS, zones=EDGE_CASE_ZONES
    )


@pytest.mark.parametrize(
    ("stream", "sql"),
    [
        pytest.param(stream_daily_demand, streams.TIMED_MOVING_AVG_SQL, id="daily"),
        pytest.param(stream_hourly_totals, streams.HOURLY_ZONE_TOTALS_SQL, id="hourly"),
        pytest.param(stream_busy_spells, streams.STORED_SPELLS_SQL, id="spells"),
        pytest.param(stream_distinct_trips, streams.DISTINCT_TRIPS_SQL, id="distinct"),
        pytest.param(
            stream_refunded_charges, streams.REFUNDED_CHARGES_SQL, id="refunds"
        ),
    ],
)
def test_stream_resumes_after_mid_batch_crash(
    spark, tmp_path, all_at_once, stream, sql
):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    stream(spark, write_trips(input_dir, ROWS[:120]), output)
    with stopped_at_move(4):
        stream(
            spark,
            write_trips(input_dir, ROWS[120:], files=2),
            output,
            ONE_FILE_PER_BATCH,
        )
    assert_matches_sql(
        stream(spark, str(input_dir), output, ONE_FILE_PER_BATCH), sql, all_at_once
    )
    assert is_cache_empty(spark) and not spark.streams.active


def test_alerts_are_emitted_exactly_once_despite_old_file_mtime(
    spark, tmp_path, all_at_once
):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    zones_path = table_path(all_at_once, "zones")
    stream_alerts(spark, write_trips(input_dir, ROWS[:120]), zones_path, output)
    write_trips(input_dir, ROWS[120:], files=2)
    old_timestamp = at("2001-01-01").timestamp()
    os.utime(input_dir / "part-2.parquet", (old_timestamp, old_timestamp))
    for _ in range(2):
        alerts = stream_alerts(
            spark, str(input_dir), zones_path, output, ONE_FILE_PER_BATCH
        )
        assert_matches_sql(alerts, streams.SUSPICIOUS_ALERTS_SQL, all_at_once)


def test_late_pickups_merge_sessions_across_midnight_without_rewriting_other_days(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    initial_pickups = [
        "2024-01-01 12:00",
        "2024-01-02 23:52",
        "2024-01-03 00:12",
        "2024-01-06 00:05",
    ]
    late_pickups = ["2024-01-03 00:02", "2024-01-05 23:55", "2009-01-01"]
    stream_busy_spells(
        spark, write_trips(input_dir, [trip(ts) for ts in initial_pickups]), output
    )
    unaffected_files = set(Path(output).glob("spells/*2024-01-01/*"))
    assert_rows_equal(
        stream_busy_spells(
            spark, write_trips(input_dir, [trip(ts) for ts in late_pickups]), output
        ),
        [
            (1, at("2009-01-01"), at("2009-01-01"), 1, 13.7),
            (1, at("2024-01-01 12:00"), at("2024-01-01 12:00"), 1, 13.7),
            (1, at("2024-01-02 23:52"), at("2024-01-03 00:12"), 3, 41.1),
            (1, at("2024-01-05 23:55"), at("2024-01-06 00:05"), 2, 27.4),
        ],
    )
    assert set(Path(output).glob("spells/*2024-01-01/*")) == unaffected_files != set()


def test_refund_arriving_before_charge_is_reported_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    charge, refund = trip(), refund_of(trip())
    for batch, expected_count in [([refund], 0), ([charge], 1), ([charge, refund], 1)]:
        refunded_df = stream_refunded_charges(
            spark, write_trips(input_dir, batch), output
        )
        assert refunded_df.count() == expected_count
    assert spark.read.parquet(f"{output}/ledger").count() == 2


def test_late_row_does_not_scan_entire_date_partition(spark, tmp_path, make_trips):
    pickup_time = F.expr(
        "TIMESTAMP_NTZ '2024-01-10' + make_dt_interval(0, 0, 0, step * 7919 % 86400)"
    )
    trips = make_trips([trip()]).withColumn(
        "step", F.expr("explode(sequence(0L, 172799L))")
    )
    trips = trips.withColumns(
        {"tpep_pickup_datetime": pickup_time, "vendorid": F.col("step")}
    )
    trips.drop("step").write.parquet(f"{tmp_path}/inbox")
    stream_distinct_trips(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    late_df = with_slot(make_trips([trip("2024-01-10 03:20")]))
    candidates = read_candidate_matches(
        late_df, Store(spark, f"{tmp_path}/output"), DISTINCT_TRIPS
    )
    assert (
        candidates.count() == 1800
        and max_scanned_rows(candidates.distinct()) < 172_800 / 4
    )


def test_sequential_jobs_can_share_output_dir(spark, tmp_path):
    input_dir = write_trips(tmp_path / "inbox", [trip()])
    output = str(tmp_path / "output")
    assert stream_daily_demand(spark, input_dir, output).count() == 1
    assert stream_hourly_totals(spark, input_dir, output).count() == 1


def test_stream_rejects_existing_output_without_checkpoint(spark, tmp_path):
    input_dir = write_trips(tmp_path / "inbox", [trip()])
    output_copy = tmp_path / "copy"
    stream_daily_demand(spark, input_dir, str(tmp_path / "output"))
    shutil.copytree(
        tmp_path / "output", output_copy, ignore=shutil.ignore_patterns("_checkpoints")
    )
    with pytest.raises(FileNotFoundError, match="_checkpoints/daily is gone"):
        stream_daily_demand(spark, input_dir, str(output_copy))


def test_stream_can_start_with_empty_input_dir(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    assert stream_daily_demand(spark, str(input_dir), output).count() == 0
    assert (
        stream_daily_demand(spark, write_trips(input_dir, [trip()]), output).count()
        == 1
    )


def test_processing_time_trigger_ingests_new_files_while_running(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    write_trips(input_dir, [trip()])
    write_trips(tmp_path / "upload", [trip(), trip()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_demand,
            spark,
            str(input_dir),
            output,
            TriggerConfig("1 second"),
        )
        while not (future.done() or spark.streams.active):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "upload" / "part-0.parquet").rename(input_dir / "later.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result().select("daily_trips"), [(3,)])


def test_stream_rejects_schema_mismatch_and_output_inside_input(spark, tmp_path):
    with pytest.raises(SchemaError, match="fare_amount is missing"):
        stream_hourly_totals(
            spark, write_zones(tmp_path / "zones", []), str(tmp_path / "output")
        )
    input_dir = write_trips(tmp_path / "inbox", [trip()])
    with pytest.raises(InputError, match="overlaps"):
        stream_distinct_trips(spark, input_dir, f"{input_dir}/output")


def test_text_ingestion_quarantines_malformed_lines(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    write_text(input_dir / "a.csv", [TRIP_HEADER, to_csv_line(), "cut short"])
    with stopped_at_move(3):
        stream_records(spark, str(input_dir), output)
    write_text(
        input_dir / "b.csv",
        [TRIP_HEADER.upper(), to_csv_line(), to_csv_line(tpep_pickup_datetime="")],
    )
    totals = stream_records(spark, str(input_dir), output, ONE_FILE_PER_BATCH)
    assert_rows_equal(totals, [("2024-01-10", 1, 2, 27.4), ("", 1, 1, 13.7)])
    quarantine = spark.read.parquet(f"{output}/quarantine")
    assert_rows_equal(quarantine, [("a.csv", "cut short", "too_few_fields")])
