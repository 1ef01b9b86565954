"""Machine learning queries: prediction, forecasting, clustering and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.models import anomalies, clusters, forecast, predictors
from flagfall.queries.folder import DELIVERY_MONTH, load_trips, load_zones
from flagfall.storage.scratch import create_scratch_path


def fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `trips` and predict the fare of each trip in `next_trips`."""
    model_path = create_scratch_path(spark, "fare-model")
    predictors.train_fare_model(load_trips(spark, data_dir), model_path)
    return predictors.score_fares(load_trips(spark, data_dir, "next_trips"), model_path)


def trip_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `trips` and predict the duration of each trip in `next_trips` as of pickup time."""
    model_path = create_scratch_path(spark, "duration-model")
    predictors.train_duration_model(load_trips(spark, data_dir), model_path)
    return predictors.score_durations(
        load_trips(spark, data_dir, "next_trips"), model_path
    )


def tip_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `trips` and predict the tip probability of each card-paid trip in `next_trips`."""
    model_path = create_scratch_path(spark, "tip-model")
    predictors.train_tip_model(load_trips(spark, data_dir), model_path)
    return predictors.score_tips(load_trips(spark, data_dir, "next_trips"), model_path)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week after the delivery month."""
    trips = load_trips(spark, data_dir)
    zones = load_zones(spark, data_dir)
    week_forecast = forecast.forecast_week(trips, zones, DELIVERY_MONTH)
    return forecast.with_actual_trips(
        week_forecast, load_trips(spark, data_dir, "next_trips"), DELIVERY_MONTH
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by intraday demand profile, such as office or nightlife."""
    return clusters.zone_demand_clusters(load_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every trip to detect fraud that the fixed rule misses."""
    return anomalies.trip_anomaly_scores(load_trips(spark, data_dir))
