import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flagfall.errors import InvalidZoneLineError, InputError, SchemaError
from flagfall.plans.conversion import export_csv, store_by_date
from flagfall.schema import PICKUP_TIME, TRIP_SCHEMA, conform_to_schema
from flagfall.sources.lines import open_lines
from flagfall.sources.parquet import read_trips, read_trips_by_date
from flagfall.sources.trip_csv import read_trips_csv
from flagfall.sources.trip_records import inspect_lines, parse_records
from flagfall.sources.zones import (
    read_zone_updates,
    read_zone_names,
    read_zones,
    read_zones_csv,
)
from tests.builders import (
    TRIP_HEADER,
    ZONE_HEADER,
    at,
    to_csv_line,
    make_edge_case_trips,
    trip,
    write_text,
    write_trips,
)
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows


def test_conform_to_schema_normalizes_column_case_order_and_types(make_trips):
    trips = make_trips([trip()])
    raw_df = (
        trips.select(F.lit("kept").alias("Note"), *reversed(trips.columns))
        .withColumn("VendorID", F.col("vendorid").cast("int"))
        .withColumn("fare_amount", F.col("fare_amount").cast("decimal(9,2)"))
        .withColumn(PICKUP_TIME, F.col(PICKUP_TIME).cast("timestamp"))
    )
    conformed_df = conform_to_schema(raw_df, TRIP_SCHEMA, "trips")
    assert conformed_df.dtypes == [*trips.dtypes, ("Note", "string")]
    assert collect_rows(conformed_df) == [(*trip().values(), "kept")]


def test_schema_error_lists_all_missing_and_mistyped_columns(
    spark, make_trips, tmp_path
):
    invalid_df = (
        make_trips([trip()]).drop("tip_amount").withColumn("fare_amount", F.lit("10"))
    )
    invalid_df.write.parquet(str(tmp_path / "broken"))
    with pytest.raises(
        SchemaError, match="broken.*fare_amount is string.*tip_amount is missing"
    ):
        read_trips(spark, str(tmp_path / "broken"))


def test_non_parquet_input_raises_error_with_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="trips.csv: not readable as Parquet"):
        read_trips(
            spark, write_text(tmp_path / "trips.csv", [TRIP_HEADER, to_csv_line()])
        )


def test_csv_export_overwrites_target_and_is_lossless(spark, tmp_path):
    flags = ["\n", "\r", "#", "\\N", "null", "\t", '""', "\U0001f695", "é"]
    rows = make_edge_case_trips(seed=5, count=60) + [
        trip(store_and_fwd_flag=flag) for flag in flags
    ]
    rows.append(trip("0001-01-01 00:00:00.000001", trip_distance=5e-324, extra=1.7e308))
    output = str(tmp_path / "csv")
    export_csv(spark, write_trips(tmp_path / "earlier", [trip(vendorid=9)]), output)
    exported_df = export_csv(
        spark, write_trips(tmp_path / "trips", rows, files=3), output
    )
    expected = [tuple(row.values()) for row in rows]
    assert sorted(map(repr, collect_rows(exported_df))) == sorted(map(repr, expected))
    headers = [file.read_text().split("\n")[0] for file in Path(output).glob("*.csv")]
    assert headers == [",".join(TRIP_SCHEMA.names)] * 3


def test_exported_csv_can_be_read_as_raw_lines(spark, tmp_path):
    output = str(tmp_path / "csv")
    export_csv(
        spark,
        write_trips(tmp_path / "trips", [trip(passenger_count=None)] * 2, 2),
        output,
    )
    records = parse_records(open_lines(spark, output).data_lines())
    assert collect_rows(records) == [(10.0, 2.0, 0, 1, 1, 2.0, 13.7, "2024-01-10")] * 2


def test_store_by_date_archives_partitions_missing_from_new_data(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    output = tmp_path / "stored"
    store_by_date(
        spark, write_trips(tmp_path / "old", [trip("2024-01-05")]), str(output)
    )
    result = store_by_date(
        spark, write_trips(tmp_path / "new", [trip(), trip(None)]), str(output)
    )
    assert_rows_equal(result.select("pickup_date"), [(date(2024, 1, 10),), (None,)])
    assert not (output / "pickup_date=2024-01-05").exists()
    assert list(tmp_path.glob("_replaced/stored-*/pickup_date=2024-01-05/*.parquet"))


def test_read_by_date_prunes_other_partitions(spark, tmp_path):
    output = tmp_path / "stored"
    rows = [trip("2024-01-01"), trip("2024-01-02"), trip(None)]
    store_by_date(spark, write_trips(tmp_path / "trips", rows), str(output))
    # Add a corrupt file so that any read of this partition fails.
    (output / "pickup_date=2024-01-02" / "damaged.parquet").write_text("not Parquet")
    pruned_df = read_trips_by_date(
        spark, str(output), [date(2024, 1, 1), "2024-01-20", None]
    )
    assert_rows_equal(pruned_df.select(PICKUP_TIME), [(at("2024-01-01"),), (None,)])
    assert read_trips_by_date(spark, str(output), ["2024-01-20"]).collect() == []
    with pytest.raises(FileNotFoundError):
        read_trips_by_date(spark, str(tmp_path / "nowhere"), ["2024-01-01"])


def test_lines_matching_first_line_are_dropped_as_headers(spark, tmp_path):
    (tmp_path / "0-empty.csv.gz").write_bytes(gzip.compress(b""))
    write_text(tmp_path / "b.csv", ["other", "head", "2"] + ["3"] * 50, "\r\n")
    write_text(tmp_path / "a.csv", ["head", "1", "", "HEAD"])
    lines = open_lines(spark, str(tmp_path)).data_lines().select("line")
    assert_rows_equal(
        lines, [("1",), ("",), ("HEAD",), ("other",), ("2",)] + [("3",)] * 50
    )


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    for name in ("a.csv", "b.csv"):
        write_text(tmp_path / name, (f"{name} {line_no}" for line_no in range(1, 301)))
    source = open_lines(spark, str(tmp_path))
    assert source.lines().select("position.split").distinct().count() > 3
    numbered_lines = source.pick_numbered(source.lines(), F.col("line").endswith("7"))
    assert_rows_equal(
        numbered_lines.select("file_name", "line_no", "line"),
        [
            (name, line_no, f"{name} {line_no}")
            for name in ("a.csv", "b.csv")
            for line_no in range(7, 301, 10)
        ],
    )


def test_trip_csv_keeps_all_rows_and_nulls_unparseable_values(spark, tmp_path):
    dirty_line = to_csv_line(
        passenger_count="1.0",
        fare_amount='" 12.5"',
        tip_amount="NaN",
        extra='""',
        store_and_fwd_flag='"a,b"',
        tpep_dropoff_datetime="2024-01-10 12:10:00",
    )
    write_text(
        tmp_path / "a.csv",
        [TRIP_HEADER, to_csv_line() + ",surplus", "", "  ", dirty_line],
    )
    write_text(tmp_path / "b.csv", [TRIP_HEADER, "7"], "\r\n")
    null_fields = dict.fromkeys(
        ["passenger_count", "tip_amount", "extra", "tpep_dropoff_datetime"]
    )
    cleaned_trip = trip(fare_amount=12.5, store_and_fwd_flag="a,b", **null_fields)
    expected = [trip().values(), cleaned_trip.values(), (7, *[None] * 18)]
    assert_rows_equal(read_trips_csv(spark, str(tmp_path)), expected)


def test_rejection_reason_is_first_validation_failure(spark, tmp_path):
    reason_by_line = {
        to_csv_line(passenger_count="", pulocationid="", payment_type=""): None,
        to_csv_line(fare_amount="-1e1", tpep_pickup_datetime="", vendorid="x")
        + ",more": None,
        to_csv_line().rsplit(",", 2)[0]: None,
        to_csv_line(passenger_count="x").rsplit(",", 3)[0]: "too_few_fields",
        "": "too_few_fields",
        to_csv_line(payment_type=" ", tip_amount=""): "bad_integer",
        to_csv_line(trip_distance=""): "bad_number",
        to_csv_line(total_amount='"1"'): "bad_number",
    }
    lines = open_lines(spark, write_text(tmp_path / "a.csv", reason_by_line)).lines()
    assert_rows_equal(
        inspect_lines(lines).select("line", "reason"), reason_by_line.items()
    )


def test_parsing_splits_each_line_only_once(spark, tmp_path):
    lines = open_lines(spark, write_text(tmp_path / "a.csv", [to_csv_line()])).lines()
    assert (
        get_physical_plan(parse_records(lines).filter("fare > 5")).count("split(") == 1
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_zone_csv_is_read_raw_or_deduplicated_by_id(spark, tmp_path, line_end):
    lines = ['1,"A","Old","S"', "", 'x,"N/A","",', ZONE_HEADER, ' 1 ,"A","Bay, upper "']
    path = write_text(tmp_path / "zones.csv", [ZONE_HEADER, *lines], line_end)
    latest_row = (1, "A", "Bay, upper ", None)
    earlier_rows = [(1, "A", "Old", "S"), (None, "N/A", None, None)]
    assert_rows_equal(read_zones_csv(spark, path), [*earlier_rows, latest_row])
    assert_rows_equal(read_zone_updates(spark, path), [latest_row])
    with pytest.raises(SchemaError, match="the id 'x'"):
        read_zones(spark, path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_lookup_columns_are_resolved_by_header_name(spark, tmp_path, line_end):
    header = 'ZONE,"Note",borough,"LocationID"'
    lines = [
        "Old,,A,1",
        "  ",
        header,
        '"Bay, upper",x,"", +1 ',
        "LocationID pending,,N/A,2",
    ]
    zones = read_zones(
        spark, write_text(tmp_path / "zones.csv", [header, *lines], line_end)
    )
    assert_rows_equal(
        zones, [(1, None, "Bay, upper", None), (2, "N/A", "LocationID pending", None)]
    )


def test_zone_updates_allow_id_column_name_in_zone_name(spark, tmp_path):
    path = write_text(
        tmp_path / "zones.csv", [ZONE_HEADER, '900,"X","LocationID pending","y"']
    )
    assert_rows_equal(
        read_zone_updates(spark, path), [(900, "X", "LocationID pending", "y")]
    )


def test_zone_names_use_last_line_per_id(spark, tmp_path):
    lines = [ZONE_HEADER, '1,"A","Zeta"', '2,"A",,"S"', '+1,"A","Alpha "', "3,A,bare"]
    names = read_zone_names(spark, write_text(tmp_path / "zones.csv", lines, "\r\n"))
    assert_rows_equal(names, [(1, "Alpha "), (2, ""), (3, "bare")])


@pytest.mark.parametrize(
    "bad_line", ["", '1,"A"', '1.0,"A","B"', '"1","A","B"', "locationid,b,z"]
)
def test_malformed_lookup_line_fails_fast(spark, tmp_path, bad_line):
    path = write_text(tmp_path / "zones.csv", [ZONE_HEADER, bad_line, '1,"A","B"'])
    with pytest.raises(InvalidZoneLineError, match="zones.csv"):
        read_zone_names(spark, path)
