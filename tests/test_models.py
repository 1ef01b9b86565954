"""Evaluate each model on held-out trips against a baseline it must match or beat."""

import math
import random
import shutil
from datetime import date
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from flagfall.models import effects
from flagfall.models.anomalies import trip_anomaly_scores
from flagfall.models.clusters import zone_demand_clusters
from flagfall.models.forecast import forecast_week
from flagfall.plans.modelling import (
    TARGETS,
    find_anomalies,
    forecast_demand,
    score_trips,
    train_model,
)
from flagfall.queries import models
from flagfall.queries.folder import table_path
from flagfall.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS
from tests.builders import at, make_edge_case_trips, trip, write_trips, write_zones
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def flooded_dir(small_dir, tmp_path_factory):
    """Copy the small dataset, duplicating one synthetic record to make up a third of the trips."""
    folder = tmp_path_factory.mktemp("flooded")
    for name in ("next_trips", "zones"):
        shutil.copy(table_path(small_dir, name), folder)
    rows = pq.read_table(table_path(small_dir, "trips")).to_pylist()
    duplicate = trip(
        "2024-01-10 17:30", 9000, trip_distance=30.0, fare_amount=95.0, tip_amount=0.0
    )
    write_trips(folder / "trips.parquet", rows + [duplicate] * (len(rows) // 2))
    return str(folder)


@pytest.fixture(params=["small_dir", "medium_dir", "flooded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def load_trips(data_dir, table_name):
    trips = pd.read_parquet(table_path(data_dir, table_name))
    seconds = np.floor((trips[DROPOFF_TIME] - trips[PICKUP_TIME]).dt.total_seconds())
    return trips.assign(seconds=seconds, miles=np.floor(trips.trip_distance))


def predict_baseline(training, scored, keys, target, statistic):
    """Predict the per-key training statistic, falling back to the global one for unseen keys."""
    group_stats = training.groupby(keys)[target].agg(statistic).rename("rule")
    return scored.join(group_stats, on=keys).rule.fillna(
        training[target].agg(statistic)
    )


def test_fare_model_beats_distance_bucket_median_baseline(spark, data_dir):
    valid_filter = "fare_amount > 0 and trip_distance > 0"
    scored = to_pandas(models.fare_prediction(spark, data_dir))
    scored["miles"] = np.floor(scored.trip_distance)
    training = load_trips(data_dir, "trips").query(valid_filter)
    baseline = predict_baseline(training, scored, ["miles"], "fare_amount", "median")
    assert len(scored) == len(load_trips(data_dir, "next_trips").query(valid_filter))
    mae = (scored.predicted_fare - scored.fare_amount).abs().mean(skipna=False)
    assert mae <= (baseline - scored.fare_amount).abs().mean()


def test_duration_model_beats_route_median_baseline(spark, data_dir):
    valid_filter = (
        "1 <= seconds <= 10800 and pulocationid.notna() and dolocationid.notna()"
    )
    scored = to_pandas(models.trip_duration_prediction(spark, data_dir))
    training = load_trips(data_dir, "trips").query(valid_filter)
    baseline = predict_baseline(training, scored, list(ROUTE_KEYS), "seconds", "median")
    assert len(scored) == len(load_trips(data_dir, "next_trips").query(valid_filter))
    mae = (scored.predicted_seconds - scored.seconds).abs().mean(skipna=False)
    assert mae <= (baseline - scored.seconds).abs().mean()


def test_tip_model_matches_zone_tip_rate_baseline(spark, data_dir):
    valid_filter = "payment_type == 1 and fare_amount > 0 and tip_amount.notna()"
    scored = to_pandas(models.tip_propensity(spark, data_dir))
    training = (
        load_trips(data_dir, "trips")
        .query(valid_filter)
        .eval("tipped = tip_amount > 0")
    )
    baseline = predict_baseline(training, scored, ["pulocationid"], "tipped", "mean")
    assert len(scored) == len(load_trips(data_dir, "next_trips").query(valid_filter))
    assert scored.tip_probability.between(0, 1).all()
    brier_score = ((scored.tip_probability - scored.tipped) ** 2).mean()
    assert brier_score <= 1.02 * ((baseline - scored.tipped) ** 2).mean()


@pytest.mark.parametrize("target", TARGETS)
@pytest.mark.parametrize(
    "training", [make_edge_case_trips(seed=31), []], ids=["odd", "none"]
)
def test_saved_model_handles_edge_cases_and_scores_duplicates_equally(
    spark, tmp_path, target, training
):
    model_path = str(tmp_path / "model")
    output = str(tmp_path / "scores")
    train_model(spark, target, write_trips(tmp_path / "training", training), model_path)
    unseen = [trip("2024-02-02", pulocationid=-1, dolocationid=-2, ratecodeid=77)] * 4
    trips_path = write_trips(
        tmp_path / "later", make_edge_case_trips(seed=32, count=80) + unseen, files=3
    )
    scored = score_trips(spark, target, model_path, trips_path, output).collect()
    for *_, prediction in scored:
        assert 0 <= prediction <= 1 if target == "tip" else 0 < prediction < math.inf
    assert len({row[-1] for row in scored if row.pulocationid == -1}) == 1


@pytest.mark.parametrize("target", TARGETS)
def test_base_estimate_is_unchanged_by_duplicating_all_rows(spark, tmp_path, target):
    rows = [trip()] * 9 + [
        trip(seconds=99, pulocationid=5, fare_amount=70.0, tip_amount=0.0)
    ]
    for copies in (1, 100):
        trips_path = write_trips(tmp_path / f"trips-{copies}", rows * copies)
        train_model(spark, target, trips_path, f"{tmp_path}/model-{copies}")
    assert_rows_equal(
        *(spark.read.parquet(f"{tmp_path}/model-{copies}/mean") for copies in (1, 100))
    )


def test_fare_model_distinguishes_very_long_distances(spark, tmp_path):
    rows = [
        trip(trip_distance=miles, fare_amount=3 * miles)
        for miles in (100.0, 200.0, 400.0)
    ]
    trips_path = write_trips(tmp_path / "trips", rows)
    model_path = str(tmp_path / "model")
    train_model(spark, "fare", trips_path, model_path)
    scored = score_trips(
        spark, "fare", model_path, trips_path, str(tmp_path / "scores")
    )
    assert_rows_equal(scored.select("predicted_fare"), [(300,), (600,), (1200,)])


def test_failed_training_preserves_previous_model(spark, tmp_path, monkeypatch):
    model_path = str(tmp_path / "model")
    low_fare_path = write_trips(tmp_path / "cheap", [trip()])
    train_model(spark, "fare", low_fare_path, model_path)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(
            effects, "_add_effects", Mock(side_effect=OSError("made-up failure"))
        )
        train_model(
            spark,
            "fare",
            write_trips(tmp_path / "dear", [trip(fare_amount=80.0)]),
            model_path,
        )
    scored = score_trips(
        spark, "fare", model_path, low_fare_path, str(tmp_path / "scores")
    )
    assert_rows_equal(scored.select("predicted_fare"), [(10.0,)])


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    forecast = to_pandas(models.zone_demand_forecast(spark, data_dir))

    def count_hourly_trips(table_name, offset_days):
        trips = load_trips(data_dir, table_name)
        hours = trips[PICKUP_TIME].dt.floor("h") + pd.Timedelta(days=offset_days)
        counts = trips.groupby([trips.pulocationid, hours]).size().to_dict()
        return np.array(
            [
                counts.get(key, 0)
                for key in zip(forecast.locationid, forecast.hour_start)
            ]
        )

    zones = pd.read_parquet(table_path(data_dir, "zones"))
    assert set(forecast.hour_start) == set(
        pd.date_range("2024-02-01", periods=168, freq="h")
    )
    assert (
        len(forecast)
        == len(forecast.drop_duplicates(["locationid", "hour_start"]))
        == 168 * len(zones)
    )
    assert (forecast.actual_trips == count_hourly_trips("next_trips", 0)).all()
    assert (forecast.forecast_trips >= 0).all()
    mse = ((forecast.forecast_trips - forecast.actual_trips) ** 2).mean()
    assert mse <= ((count_hourly_trips("trips", 7) - forecast.actual_trips) ** 2).mean()


def test_forecast_reproduces_steady_pattern_despite_holiday(make_trips, make_zones):
    rows = [trip(f"2024-01-{day:02} 08:30") for day in range(2, 32)] * 10
    forecast_rows = forecast_week(
        make_trips(rows), make_zones([(1,), (2,)]), date(2024, 1, 1)
    ).collect()
    for zone, hour_start, forecast in forecast_rows:
        assert forecast == pytest.approx(10 if (zone, hour_start.hour) == (1, 8) else 0)


def test_forecast_total_scales_linearly_with_trip_count(make_trips, make_zones):
    rng = random.Random(3)
    rows = [
        trip(f"2024-01-{rng.randint(1, 31):02} {rng.randint(10, 13)}:00")
        for _ in range(200)
    ]
    zones = make_zones([(1,)])
    month = date(2024, 1, 1)
    base_total, scaled_total = (
        sum(
            row[-1]
            for row in forecast_week(make_trips(rows * copies), zones, month).collect()
        )
        for copies in (1, 100)
    )
    assert scaled_total == pytest.approx(100 * base_total, rel=0.01)


def test_saved_forecast_covers_first_week_of_next_month(spark, tmp_path):
    trips_path = write_trips(
        tmp_path / "trips", [trip(f"2023-12-{day}") for day in range(10, 32)]
    )
    zones_path = write_zones(tmp_path / "zones", [(1,)])
    output = str(tmp_path / "forecast")
    forecast_demand(spark, trips_path, zones_path, output, date(2023, 12, 1))
    nonzero_hours = (
        spark.read.parquet(output).where("forecast_trips > 0").select("hour_start")
    )
    assert_rows_equal(nonzero_hours, [(at(f"2024-01-0{day}"),) for day in range(1, 8)])


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_zones_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    zones = to_pandas(models.zone_demand_clusters(spark, data_dir))
    trips = pd.read_parquet(table_path(data_dir, "trips"), dtype_backend="pyarrow")
    hours_by_zone = trips[PICKUP_TIME].dropna().dt.hour.groupby(trips.pulocationid)
    counts = {
        zone: np.bincount(hours, minlength=24)
        for zone, hours in hours_by_zone
        if len(hours) >= 24
    }
    totals = {zone: hourly_counts.sum() for zone, hourly_counts in counts.items()}
    assert dict(zip(zones.pulocationid, zones.trip_count)) == totals
    profiles = np.stack(zones.profile)
    assert np.allclose(
        profiles, [counts[zone] / counts[zone].sum() for zone in zones.pulocationid]
    )

    cluster_ids = sorted(set(zones.cluster_id))
    assert len(cluster_ids) == 4 and cluster_ids == list(
        zones.groupby("cluster_id").pulocationid.min()
    )
    centroids = np.stack(
        [
            profiles[zones.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        zones.distance, distances[zones.index, zones.cluster_id.map(cluster_ids.index)]
    )
    assert np.allclose(zones.distance, distances.min(axis=1))


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [
        ([8, 8], [0, 0]),
        ([8, 22, 8], [0, 1, 0]),
        ([8] * 40 + [1, 2, 3], [0] * 40 + [40, 41, 42]),
    ],
)
def test_few_distinct_profiles_form_one_cluster_each(make_trips, hours, clusters):
    rows = [
        trip(f"2024-01-05 {hour:02}:00", pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    result = zone_demand_clusters(make_trips(rows), min_trips=1)
    expected = [(zone, cluster, 0.0) for zone, cluster in enumerate(clusters)]
    assert_rows_equal(result.select("pulocationid", "cluster_id", "distance"), expected)


@pytest.mark.parametrize("flood", [0, 500])
def test_injected_anomalies_score_above_all_normal_trips(make_trips, flood):
    rng = random.Random(2)

    def make_metered_trip(miles, **overrides):
        seconds = 240 * miles * rng.uniform(0.8, 1.25)
        fare = round(3 + 2.5 * miles + seconds / 200, 2)
        tip = round(fare * rng.uniform(0, 0.3), 2)
        row = trip(
            seconds=seconds, trip_distance=miles, fare_amount=fare, tip_amount=tip
        )
        return row | overrides

    normal_rows = [make_metered_trip(rng.uniform(0.5, 12)) for _ in range(1000)]
    normal_rows += [
        make_metered_trip(9) | {column: None}
        for column in ("trip_distance", "fare_amount", DROPOFF_TIME)
    ]
    anomalies = [
        make_metered_trip(1.5, vendorid=2, fare_amount=30.0),
        make_metered_trip(1.5, vendorid=3, fare_amount=30.0, **{DROPOFF_TIME: None}),
        make_metered_trip(4, vendorid=4, tip_amount=60.0),
        make_metered_trip(0.5, vendorid=5, fare_amount=90.0),
    ]
    duplicates = [anomalies[0] | {"vendorid": 6}] * flood
    scored = to_pandas(
        trip_anomaly_scores(make_trips(normal_rows + anomalies + duplicates))
    )
    scored = scored.set_index("vendorid")
    assert scored.anomaly_score[[2, 3, 4, 5]].min() > scored.anomaly_score[1].max()
    assert list(scored.main_cause[[2, 4, 5]]) == ["fare", "tip", "fare"]
    assert list(scored.flagged_by_rule[[2, 3, 4, 5]]) == [False, False, False, True]


def test_anomaly_scores_are_finite_for_edge_case_trips(spark, odd_dir):
    scored = to_pandas(models.trip_anomaly_scores(spark, odd_dir))
    assert len(scored) == len(load_trips(odd_dir, "trips"))
    assert (
        np.isfinite(scored.anomaly_score).all() and scored.flagged_by_rule.notna().all()
    )


def test_saved_anomalies_are_rare_and_cover_rule_flagged_trips(
    spark, medium_dir, tmp_path
):
    trips = load_trips(medium_dir, "trips")
    rule_count = len(
        trips.query("fare_amount > 50 and trip_distance < 1 and passenger_count > 0")
    )
    causes = to_pandas(
        find_anomalies(spark, table_path(medium_dir, "trips"), str(tmp_path / "odd"))
    )
    anomaly_count = causes.trip_count.sum()
    model_only_count = causes.missed_count.sum()
    assert (
        anomaly_count
        == spark.read.parquet(str(tmp_path / "odd")).count()
        < 0.1 * len(trips)
    )
    assert (
        anomaly_count - model_only_count >= 0.95 * rule_count and model_only_count > 0
    )
