"""Approximate queries: percentiles, sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import estimates, fares
from flagfall.plans.audits import draw_audit_sample
from flagfall.queries.folder import table_path, load_trips
from flagfall.storage.scratch import create_scratch_path


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper fare quantiles per pickup zone, as a basis for fraud thresholds."""
    return fares.zone_fare_quantiles(load_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct route count for each day and its trailing week."""
    return estimates.approx_distinct_routes(load_trips(spark, data_dir))


def sampled_zone_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pickup zone's mean fare from an audit sample of 200 trips."""
    return draw_audit_sample(
        spark, table_path(data_dir, "trips"), create_scratch_path(spark, "audit")
    )
