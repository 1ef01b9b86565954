"""Streaming alerts for suspicious trips."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.rules import STRICT_RULE, FraudRule
from flagfall.operators.screening import suspicious_alerts
from flagfall.sources.zones import read_zones
from flagfall.storage.files import check_no_overlap
from flagfall.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    read_trip_stream,
)


def stream_alerts(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rule: FraudRule = STRICT_RULE,
) -> DataFrame:
    """Append an alert to `<output>/alerts` for each suspicious trip that arrives."""
    check_no_overlap(spark, trips_path, output)
    trips = read_trip_stream(spark, trips_path, pace)
    zones = read_zones(spark, zones_path)
    alerts = suspicious_alerts(trips, zones, rule)
    alerts_path = f"{output}/alerts"
    run_stream(
        "alerts",
        alerts.writeStream.format("parquet").option("path", alerts_path),
        output,
        pace,
    )
    return spark.read.schema(alerts.schema).parquet(alerts_path)
