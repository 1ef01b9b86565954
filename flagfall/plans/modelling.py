"""Jobs for model training, trip scoring, demand forecasting and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.rules import STRICT_RULE, FraudRule
from flagfall.models import predictors
from flagfall.models.anomalies import trip_anomaly_scores
from flagfall.models.forecast import forecast_week
from flagfall.sources.parquet import read_trips, save_table
from flagfall.sources.zones import read_zones
from flagfall.storage.files import check_locations

# Prediction targets: name -> (training function, scoring function).
TARGETS = {
    "fare": (predictors.train_fare_model, predictors.score_fares),
    "duration": (predictors.train_duration_model, predictors.score_durations),
    "tip": (predictors.train_tip_model, predictors.score_tips),
}


def train_model(spark: SparkSession, target: str, trips_path: str, output: str) -> None:
    """Train a fare, duration or tip model on a delivery and save it."""
    check_locations(spark, [trips_path], output)
    train, _ = TARGETS[target]
    train(read_trips(spark, trips_path), output)


def score_trips(
    spark: SparkSession, target: str, model_path: str, trips_path: str, output: str
) -> DataFrame:
    """Apply a saved model to a delivery, and save the predictions."""
    check_locations(spark, [model_path, trips_path], output)
    _, score = TARGETS[target]
    return save_table(score(read_trips(spark, trips_path), model_path), output)


def forecast_demand(
    spark: SparkSession, trips_path: str, zones_path: str, output: str, month: date
) -> DataFrame:
    """Save a forecast of hourly pickups per zone for the week after the delivery's month."""
    check_locations(spark, [trips_path, zones_path], output)
    trips = read_trips(spark, trips_path)
    zones = read_zones(spark, zones_path)
    return save_table(forecast_week(trips, zones, month), output)


def find_anomalies(
    spark: SparkSession,
    trips_path: str,
    output: str,
    min_score: float = 6.0,
    rule: FraudRule = STRICT_RULE,
) -> DataFrame:
    """Save trips with an anomalous combination of fare, distance, duration and tip.

    Returns the anomaly count per main cause, and how many of those trips the fraud rule misses.
    """
    check_locations(spark, [trips_path], output)
    scored = trip_anomaly_scores(read_trips(spark, trips_path), rule)
    anomalies = save_table(scored.filter(scored.anomaly_score >= min_score), output)
    return anomalies.groupBy("main_cause").agg(
        F.count("*").alias("trip_count"),
        F.count_if(~anomalies.flagged_by_rule).alias("missed_count"),
    )
