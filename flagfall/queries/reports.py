"""Queries that run a report job end to end and return the saved report."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans import (
    all_reports,
    comparison,
    editions,
    explanations,
    sql_report,
    text_report,
    trip_report,
)
from flagfall.queries import demand, fares, quality, revenue, screening, tips, zones
from flagfall.queries.folder import table_path
from flagfall.queries.sql_terms import RECORD_REVENUE, RECORDS
from flagfall.storage.scratch import create_scratch_path


def _metric_sql(section: str, amount_expr: str, source_sql: str) -> str:
    return f"""
        SELECT '{section}' AS section, 1 AS pos, '' AS label, ({amount_expr})::DOUBLE AS amount
        FROM ({source_sql})
    """


def _listing(
    section: str,
    amount_expr: str,
    source_sql: str,
    label_cols: str,
    order: str | None = None,
    top: int = 10,
) -> str:
    keys = label_cols.split(", ")
    label_exprs = ", ".join(f"coalesce({key}::VARCHAR, '')" for key in keys)
    order = order or f"{amount_expr} DESC NULLS LAST, " + ", ".join(
        f"{key} NULLS FIRST" for key in keys
    )
    return f"""
        SELECT
            '{section}', row_number() OVER (ORDER BY {order})::INT AS pos,
            concat_ws('|', {label_exprs}), {amount_expr}::DOUBLE
        FROM ({source_sql})
        QUALIFY pos <= {top}
    """


_SHARED_SECTIONS = (
    _metric_sql("rows", "row_count", quality.TRIP_TABLE_SIZE_SQL),
    _metric_sql("suspicious", "fraud_count", screening.SUSPICIOUS_TRIP_COUNT_SQL),
    _metric_sql("total_fare", "total_fare", fares.FARE_SUMMARY_SQL),
    _metric_sql("avg_fare", "avg_fare", fares.FARE_SUMMARY_SQL),
    _metric_sql("max_fare", "max_fare", fares.FARE_SUMMARY_SQL),
    _metric_sql("min_fare", "min_fare", fares.FARE_SUMMARY_SQL),
    _metric_sql("fare_count", "trip_count", fares.FARE_SUMMARY_SQL),
    _metric_sql("over_20", "trip_count", fares.FARE_THRESHOLD_COUNT_SQL),
    _metric_sql("over_20_long", "trip_count", fares.LONG_EXPENSIVE_COUNT_SQL),
    _metric_sql("jan_01", "arg_min(trip_count, pickup_date)", demand.TRIPS_ON_DAYS_SQL),
    _metric_sql("jan_15", "arg_max(trip_count, pickup_date)", demand.TRIPS_ON_DAYS_SQL),
    _listing("pickups", "trip_count", zones.PICKUPS_BY_ZONE_SQL, "pulocationid"),
    _listing("activity", "total_activity", zones.ZONE_ACTIVITY_SQL, "zone_id"),
    _listing(
        "zone_payment",
        "revenue",
        revenue.ZONE_PAYMENT_REVENUE_SQL,
        "pulocationid, payment_type",
    ),
    _listing(
        "moving_avg",
        "moving_avg",
        demand.DAILY_MOVING_AVG_SQL,
        "trip_date",
        order="trip_date NULLS FIRST",
    ),
)
TRIP_ANALYSIS_REPORT_SQL = " UNION ALL ".join(
    [
        *_SHARED_SECTIONS,
        _metric_sql("columns", "column_count", quality.TRIP_TABLE_SIZE_SQL),
        _metric_sql("tip_mean", "overall_avg", tips.TIP_PCT_TRIP_MEAN_SQL),
        _listing("tips", "tip_pct", tips.ZONES_ABOVE_TRIP_MEAN_TIP_SQL, "pulocationid"),
        _listing(
            "revenue",
            "revenue",
            revenue.ZONE_REVENUE_BY_ID_SQL,
            "pulocationid, zone, borough",
        ),
    ]
)


def trip_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ten-question report on the delivery."""
    output = create_scratch_path(spark, "trip-report")
    return trip_report.run_trip_report(spark, *_trip_and_zone_paths(data_dir), output)


SQL_ANALYSIS_REPORT_SQL = " UNION ALL ".join(
    [
        *_SHARED_SECTIONS,
        _metric_sql("tip_mean", "overall_avg", tips.TIP_PCT_ZONE_MEAN_SQL),
        _listing("tips", "tip_pct", tips.ZONES_ABOVE_ZONE_MEAN_TIP_SQL, "pulocationid"),
        _listing(
            "revenue",
            "revenue",
            revenue.ZONE_REVENUE_BY_NAME_BOROUGH_SQL,
            "zone, borough",
        ),
    ]
)


def sql_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten-question report in Spark SQL against the temp views."""
    output = create_scratch_path(spark, "sql-report")
    return sql_report.run_sql_report(spark, *_trip_and_zone_paths(data_dir), output)


_TEXT_SECTIONS = (
    _metric_sql("rows", "count(*)", "FROM records"),
    _metric_sql(
        "suspicious", "count(*)", "FROM records WHERE fare > 50 AND distance < 1"
    ),
    _metric_sql(
        "total_fare", "sum(fare::DECIMAL(38, 9))", "FROM records WHERE fare > 0"
    ),
    _metric_sql("avg_fare", "avg(fare)", "FROM records WHERE fare > 0"),
    _metric_sql("max_fare", "max(fare)", "FROM records WHERE fare > 0"),
    _metric_sql("tip_mean", "avg(tip_pct)", "FROM per_zone"),
    _metric_sql("over_20", "count(*)", "FROM records WHERE fare > 20"),
    _metric_sql(
        "over_20_long", "count(*)", "FROM records WHERE fare > 20 AND distance > 5"
    ),
    _metric_sql("jan_01", "count(*)", "FROM records WHERE date = '2024-01-01'"),
    _metric_sql("jan_15", "count(*)", "FROM records WHERE date = '2024-01-15'"),
    _listing("pickups", "pickups", "FROM per_zone", "zone", top=5),
    _listing("activity", "(2 * pickups)", "FROM per_zone", "zone", top=5),
    _listing("tips", "tip_pct", "FROM generous", "zone", top=5),
    _listing("zone_payment", "revenue", "FROM per_payment", "zone, payment", top=5),
    _listing(
        "revenue", "revenue", "FROM labelled", "zone", "revenue DESC, zone_id", top=5
    ),
    _listing("moving_avg", "moving_avg", "FROM per_day", "date", "date", top=5),
)
TEXT_ANALYSIS_REPORT_SQL = f"""
    WITH records AS {RECORDS}, per_zone AS (
        SELECT zone, count(*) AS pickups, avg(100 * tip / fare) FILTER (fare > 0) AS tip_pct
        FROM records
        GROUP BY ALL
    ), generous AS (
        FROM per_zone WHERE tip_pct > (SELECT avg(tip_pct) FROM per_zone)
    ), per_payment AS (
        SELECT zone, payment, {RECORD_REVENUE} AS revenue FROM records GROUP BY ALL
    ), per_day AS (
        SELECT date, avg(count(*)) OVER centred AS moving_avg
        FROM records
        GROUP BY date
        WINDOW centred AS (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    ), labelled AS ({revenue.ZONE_REVENUE_DEFAULT_LABEL_SQL})
    {" UNION ALL ".join(_TEXT_SECTIONS)}
"""


def text_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten-question report directly on the raw trip and zone lines."""
    input_paths = table_path(data_dir, "trip_lines"), table_path(data_dir, "zone_lines")
    return text_report.run_text_report(
        spark, *input_paths, create_scratch_path(spark, "text-report")
    )


API_COMPARISON_REPORT_SQL = f"""
    SELECT
        'filter' AS test, unnest(['api', 'sql']) AS variant,
        trip_count AS row_count, NULL::DOUBLE AS total
    FROM ({fares.FARE_THRESHOLD_COUNT_SQL})
    UNION ALL SELECT 'aggregation', unnest(['api', 'sql']), count(*), sum(avg_fare)
    FROM ({fares.AVG_FARE_BY_PAYMENT_SQL})
    UNION ALL SELECT 'join', 'api', count(*), sum(revenue)
    FROM ({revenue.REVENUE_BY_ZONE_SQL})
    UNION ALL SELECT 'join', 'sql', count(*), sum(revenue)
    FROM ({revenue.ZONE_REVENUE_BY_NAME_SQL})
    UNION ALL SELECT 'window', unnest(['api', 'sql']), count(*), sum(moving_avg)
    FROM ({demand.DAILY_MOVING_AVG_SQL})
    UNION ALL SELECT 'complex', unnest(['api', 'sql']), count(*), sum(avg_fraud_fare)
    FROM ({screening.SUSPICIOUS_BY_ZONE_SQL})
    UNION ALL SELECT 'format', unnest(['parquet', 'csv']), count(*), NULL
    FROM trips
    UNION ALL SELECT 'partitions', unnest(['4', '8', '16']), trip_count, NULL
    FROM ({fares.FARE_THRESHOLD_COUNT_SQL})
"""


def api_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report result parity across the DataFrame API and SQL, Parquet and CSV, and partition counts."""
    output = create_scratch_path(spark, "comparison")
    return comparison.run_comparison(spark, *_trip_and_zone_paths(data_dir), output)


def timed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the DataFrame API, SQL, file formats, partition counts and caching sequentially."""
    output = create_scratch_path(spark, "timings")
    return comparison.time_trials(spark, *_trip_and_zone_paths(data_dir), output)


def compare_report_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the differences between the main, SQL and text variants of the report."""
    output = create_scratch_path(spark, "editions")
    return editions.compare_editions(spark, *_trip_and_zone_paths(data_dir), output)


def report_question_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the Spark execution plan of each query in the main report."""
    output = create_scratch_path(spark, "explained-report")
    return explanations.explain_report(spark, *_trip_and_zone_paths(data_dir), output)


REPORT_STATUS_SQL = """
    SELECT
        unnest(['trip_analysis_report', 'sql_analysis_report', 'api_comparison_report']) AS job,
        unnest([1, 2, 3]) AS run_order,
        true AS succeeded, count(*) AS trip_count, count(*) FILTER (fare_amount > 20) AS over_20
    FROM trips
"""


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main, SQL and comparison jobs sequentially and return each job's status."""
    output = create_scratch_path(spark, "all-reports")
    return all_reports.run_all_reports(spark, *_trip_and_zone_paths(data_dir), output)


def _trip_and_zone_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "trips"), table_path(data_dir, "zones")
