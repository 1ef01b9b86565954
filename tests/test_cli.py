import inspect

import pytest

from flagfall import cli
from flagfall.queries.catalog import QUERIES
from flagfall.queries.fares import fare_summary
from flagfall.queries.folder import table_path
from tests.builders import trip, write_trips
from tests.comparing import assert_rows_equal


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_required_options_match_job_signature(capsys, command):
    parameters = list(inspect.signature(cli.COMMANDS[command]).parameters.values())[1:]
    with pytest.raises(SystemExit):
        cli.main([command])
    required = capsys.readouterr().err.split("are required:")[1]
    assert required.count("--") == sum(p.default is p.empty for p in parameters)


def test_query_command_prints_and_saves_result(spark, capsys, small_dir, tmp_path):
    output = str(tmp_path / "result")
    options = ["--name", "fare_summary", "--data-dir", small_dir, "--output", output]
    assert cli.main(["query", *options]) == 0
    assert "total_fare" in capsys.readouterr().out
    assert_rows_equal(spark.read.parquet(output), fare_summary(spark, small_dir))


def test_options_are_converted_to_job_parameter_types(spark, odd_dir, tmp_path):
    inputs = [
        "--trips",
        table_path(odd_dir, "trips"),
        "--zones",
        table_path(odd_dir, "zones"),
    ]
    cli.main(
        [
            "validate",
            *inputs,
            "--output",
            str(tmp_path / "checked"),
            "--month",
            "2009-01",
        ]
    )
    valid_rows = spark.read.parquet(str(tmp_path / "checked" / "valid")).collect()
    assert {row.tpep_pickup_datetime.year for row in valid_rows} == {2009}

    cli.main(
        ["stream-alerts", *inputs, "--output", str(tmp_path), "--files-per-batch", "1"]
    )
    assert len(list(tmp_path.glob("_checkpoints/alerts/commits/[0-9]*"))) == 3


def test_fraud_thresholds_are_configurable(spark, odd_dir, tmp_path):
    rows = [trip(), trip(fare_amount=9.0), trip(passenger_count=0)]
    trips_path = write_trips(tmp_path / "trips", rows)
    inputs = ["--trips", trips_path, "--zones", table_path(odd_dir, "zones")]
    fraud_options = ["--fraud-fare", "9", "--fraud-miles", "2.5"]
    cli.main(
        ["stream-alerts", *inputs, *fraud_options, "--output", str(tmp_path / "output")]
    )
    assert spark.read.parquet(str(tmp_path / "output" / "alerts")).count() == 1


def test_sql_command_runs_ad_hoc_query_on_views(spark, odd_dir, tmp_path):
    trips_path = write_trips(
        tmp_path / "trips", [trip(), trip(), trip(pulocationid=999)]
    )
    statement = """
        SELECT Borough, count(*) AS trips
        FROM taxi_trips LEFT JOIN zone_lookup ON PULocationID = LocationID GROUP BY Borough
    """
    inputs = ["--trips", trips_path, "--zones", table_path(odd_dir, "zones")]
    cli.main(
        ["sql", *inputs, "--statement", statement, "--output", str(tmp_path / "result")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), [("North", 2), (None, 1)]
    )


def test_explain_prints_query_plan(capsys, small_dir):
    cli.main(
        [
            "query",
            "--name",
            "suspicious_trip_count",
            "--data-dir",
            small_dir,
            "--explain",
        ]
    )
    assert "PushedFilters" in capsys.readouterr().out


def test_list_command_prints_one_line_description_per_query(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_failed_reports_return_nonzero_exit_code(small_dir, tmp_path):
    zones_path = table_path(small_dir, "zones")
    options = ["--trips", zones_path, "--zones", zones_path, "--output", str(tmp_path)]
    assert cli.main(["all-reports", *options]) == 1


def test_missing_input_prints_one_line_error(capsys, tmp_path):
    assert cli.main(["export-csv", "--trips", "absent", "--output", str(tmp_path)]) == 1
    assert capsys.readouterr().err == "flagfall: input absent does not exist\n"
