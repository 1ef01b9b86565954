"""Entry point that runs the main report, the SQL report and the API comparison."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.literals import create_literal_df
from flagfall.plans.comparison import run_comparison
from flagfall.plans.report import read_report
from flagfall.plans.sql_report import run_sql_report
from flagfall.plans.trip_report import run_trip_report
from flagfall.sources.parquet import save_table
from flagfall.storage.files import check_locations

_log = logging.getLogger(__name__)
_STATUS_SCHEMA = (
    "job string, run_order int, succeeded boolean, trip_count bigint, over_20 bigint"
)


def run_all_reports(
    spark: SparkSession, trips_path: str, zones_path: str, output: str
) -> DataFrame:
    """Run the main report, SQL report and comparison, each with its own output directory.

    A failed job is logged and does not stop the others. `<output>/status` has one row per job,
    with two metrics read back from its report that should match across all jobs.
    """
    check_locations(spark, [trips_path, zones_path], output)
    jobs = (
        ("trip_analysis_report", run_trip_report, _extract_report_metrics),
        ("sql_analysis_report", run_sql_report, _extract_report_metrics),
        ("api_comparison_report", run_comparison, _extract_comparison_metrics),
    )
    statuses = []
    for run_order, (name, job, extract_metrics) in enumerate(jobs, start=1):
        job_dir = f"{output}/{name}"
        try:
            job(spark, trips_path, zones_path, job_dir)
            outcome = {
                "succeeded": True,
                **extract_metrics(read_report(spark, job_dir)),
            }
        except Exception:
            _log.exception("%s failed", name)
            outcome = {"succeeded": False}
        statuses.append({"job": name, "run_order": run_order, **outcome})
    return save_table(
        create_literal_df(spark, statuses, _STATUS_SCHEMA), f"{output}/status"
    )


def _extract_report_metrics(report: DataFrame) -> dict[str, int]:
    amounts = {
        row.section: row.amount for row in report.filter(report.pos == 1).collect()
    }
    return {"trip_count": int(amounts["rows"]), "over_20": int(amounts["over_20"])}


def _extract_comparison_metrics(report: DataFrame) -> dict[str, int]:
    counts = {(row.test, row.variant): row.row_count for row in report.collect()}
    return {
        "trip_count": counts["format", "parquet"],
        "over_20": counts["filter", "api"],
    }
