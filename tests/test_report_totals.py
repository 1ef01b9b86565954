"""Check that report queries scan few rows and account for edge-case trips."""

from datetime import date

import pytest

from flagfall.plans.sql_report import run_sql_report
from flagfall.plans.trip_report import main_questions, run_trip_report
from flagfall.plans.views import register_totals, register_views, run_statement
from flagfall.schema import PICKUP_TIME
from tests.builders import DST_GAP_TIME, trip, write_trips, write_zones
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.measuring import measured

N_ZONES, N_DAYS = 12, 20
EVERY_ZONE_EVERY_DAY = [
    trip(f"2024-01-{day:02}", pulocationid=zone, dolocationid=zone)
    for zone in range(N_ZONES)
    for day in range(1, N_DAYS + 1)
]


@pytest.fixture
def zones_path(tmp_path):
    return write_zones(tmp_path / "zones", [(1, "North", "Quay"), (2, "East", "Bay")])


def assert_bounded_scan_without_shuffle(df):
    """Assert at most one input row per pickup zone, drop-off zone or day, and no shuffle."""
    input_df = df.sparkSession.read.parquet(*df.inputFiles())
    assert input_df.count() <= 2 * N_ZONES + N_DAYS
    assert "Exchange" not in get_physical_plan(df).replace("BroadcastExchange", "")


def test_main_queries_do_not_reaggregate_daily_zone_totals(spark, tmp_path, zones_path):
    trips_path = write_trips(tmp_path / "trips", EVERY_ZONE_EVERY_DAY, files=2)
    with main_questions(spark, trips_path, zones_path, f"{tmp_path}/output") as queries:
        for name in queries.keys() - {"suspicious_preview", "days", "revenue"}:
            assert_bounded_scan_without_shuffle(queries[name])


def test_sql_queries_do_not_reaggregate_daily_zone_totals(spark, make_trips):
    register_views(make_trips(EVERY_ZONE_EVERY_DAY))
    register_totals(spark)
    for statement in (
        "fare_summary",
        "first_days_moving_avg",
        "top_zone_payments",
        "trips_on_day",
        "zone_activity",
        "zones_above_zone_mean_tip",
    ):
        assert_bounded_scan_without_shuffle(
            run_statement(spark, statement, day=date(2024, 1, 15))
        )
    assert spark.table("trip_totals").count() == N_ZONES * N_DAYS


@pytest.mark.parametrize("job", [run_trip_report, run_sql_report])
def test_null_keys_and_duplicates_are_not_treated_as_subtotals(
    spark, tmp_path, zones_path, job
):
    null_trip = dict.fromkeys(trip())
    rows = (
        [trip(dolocationid=1)] * 3 + [null_trip] * 2 + [trip(None, payment_type=None)]
    )
    report = job(
        spark, write_trips(tmp_path / "trips", rows), zones_path, f"{tmp_path}/output"
    )
    expected = [
        ("rows", "", 6),
        ("pickups", "1", 4),
        ("pickups", "", 2),
        ("activity", "1", 7),
        ("zone_payment", "1|1", 41.1),
        ("zone_payment", "1|", 13.7),
        ("zone_payment", "|", None),
        ("moving_avg", "", 3),
        ("moving_avg", "2024-01-10", 3),
    ]
    actual = report.filter(report.section.isin([row[0] for row in expected]))
    assert_rows_equal(actual.drop("pos"), expected)


@pytest.mark.parametrize("job", [run_trip_report, run_sql_report])
def test_preview_skips_remaining_splits_at_limit(
    spark, tmp_path, zones_path, configure, job
):
    configure("spark.sql.files.minPartitionNum", "8")
    rows = [trip(fare_amount=60.0, trip_distance=0.1)] * 4000
    trips_path = write_trips(tmp_path / "trips", rows, files=8)
    with measured(spark, tmp_path) as metrics:
        job(spark, trips_path, zones_path, f"{tmp_path}/output")
    assert (
        spark.read.parquet(f"{tmp_path}/output/questions/suspicious_preview").count()
        == 10
    )
    assert metrics.read_rows < 2.25 * len(rows)


@pytest.mark.parametrize("job", [run_trip_report, run_sql_report])
@pytest.mark.parametrize(
    "pickups", [[], [None, None, DST_GAP_TIME, "1600-01-01 00:00:00.000001"]]
)
def test_preview_below_limit_has_all_matches(
    spark, tmp_path, zones_path, configure, job, pickups
):
    configure("spark.sql.files.minPartitionNum", "8")
    flagged = [
        trip(time, vendorid=None, fare_amount=60.0, trip_distance=0.1)
        for time in pickups
    ]
    trips_path = write_trips(tmp_path / "trips", [trip()] * 12 + flagged, files=8)
    job(spark, trips_path, zones_path, f"{tmp_path}/output")
    preview = spark.read.parquet(f"{tmp_path}/output/questions/suspicious_preview")
    columns = [
        "vendorid",
        PICKUP_TIME,
        "fare_amount",
        "trip_distance",
        "passenger_count",
    ]
    assert preview.columns == columns
    assert_rows_equal(
        preview, [tuple(row[name] for name in columns) for row in flagged]
    )
