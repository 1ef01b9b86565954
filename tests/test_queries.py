"""Check each query against its reference SQL on sample, edge-case and empty tables."""

import pytest

from flagfall.queries import (
    deliveries,
    demand,
    fares,
    files,
    quality,
    reports,
    reuse,
    revenue,
    routes,
    screening,
    streams,
    tips,
    zones,
)
from flagfall.queries.catalog import QUERIES
from tests.comparing import (
    assert_matches_sql,
    is_cache_empty,
    open_duckdb,
    get_physical_plan,
)

SQL_BY_QUERY = {
    reports.trip_analysis_report: reports.TRIP_ANALYSIS_REPORT_SQL,
    reports.sql_analysis_report: reports.SQL_ANALYSIS_REPORT_SQL,
    reports.text_analysis_report: reports.TEXT_ANALYSIS_REPORT_SQL,
    reports.api_comparison_report: reports.API_COMPARISON_REPORT_SQL,
    reports.run_all_reports: reports.REPORT_STATUS_SQL,
    files.scan_trips_parquet: files.ALL_TRIPS_SQL,
    files.export_trips_csv: files.ALL_TRIPS_SQL,
    files.format_row_counts: files.FORMAT_ROW_COUNTS_SQL,
    files.write_by_pickup_date: files.DATED_TRIPS_SQL,
    files.scan_pruned_days: files.SCAN_PRUNED_DAYS_SQL,
    files.parse_trip_lines: files.PARSE_TRIP_LINES_SQL,
    files.parse_zone_lines: files.PARSE_ZONE_LINES_SQL,
    files.rejected_trip_lines: files.REJECTED_TRIP_LINES_SQL,
    files.load_trip_files: files.LOAD_TRIP_FILES_SQL,
    deliveries.merge_next_delivery: deliveries.MERGE_NEXT_DELIVERY_SQL,
    deliveries.upsert_daily_zone_totals: deliveries.UPSERT_DAILY_ZONE_TOTALS_SQL,
    reuse.cached_trips_sql: reuse.LONG_EXPENSIVE_TRIPS_SQL,
    reuse.sql_over_views: reuse.REVENUE_PER_ZONE_NAME_SQL,
    reuse.dated_trips_view: reuse.DATED_TRIPS_VIEW_SQL,
    reuse.cached_subset_counts: reuse.EXPENSIVE_TRIP_COUNTS_SQL,
    reuse.cached_table_counts: reuse.EXPENSIVE_TRIP_COUNTS_SQL,
    reuse.repartitioned_counts: reuse.REPARTITIONED_COUNTS_SQL,
    screening.suspicious_trips: screening.SUSPICIOUS_TRIPS_SQL,
    screening.suspicious_trip_count: screening.SUSPICIOUS_TRIP_COUNT_SQL,
    screening.suspicious_loose_count: screening.SUSPICIOUS_LOOSE_COUNT_SQL,
    screening.suspicious_preview: screening.SUSPICIOUS_PREVIEW_SQL,
    screening.suspicious_by_zone: screening.SUSPICIOUS_BY_ZONE_SQL,
    screening.sorted_suspicious_zones: screening.SORTED_SUSPICIOUS_ZONES_SQL,
    screening.suspicious_threshold_sweep: screening.SUSPICIOUS_THRESHOLD_SWEEP_SQL,
    screening.suspicious_rate_by_vendor_day: screening.SUSPICIOUS_RATE_BY_VENDOR_DAY_SQL,
    screening.suspicious_hotspots: screening.SUSPICIOUS_HOTSPOTS_SQL,
    fares.positive_fare_trips: fares.POSITIVE_FARE_TRIPS_SQL,
    fares.fare_threshold_count: fares.FARE_THRESHOLD_COUNT_SQL,
    fares.long_expensive_count: fares.LONG_EXPENSIVE_COUNT_SQL,
    fares.fare_summary: fares.FARE_SUMMARY_SQL,
    fares.avg_fare_by_payment: fares.AVG_FARE_BY_PAYMENT_SQL,
    fares.fare_decile_revenue: fares.FARE_DECILE_REVENUE_SQL,
    revenue.revenue_by_zone: revenue.REVENUE_BY_ZONE_SQL,
    revenue.zone_payment_revenue: revenue.ZONE_PAYMENT_REVENUE_SQL,
    revenue.top_zone_payments: revenue.TOP_ZONE_PAYMENTS_SQL,
    revenue.zone_revenue_by_id: revenue.ZONE_REVENUE_BY_ID_SQL,
    revenue.zone_revenue_by_id_unhinted: revenue.ZONE_REVENUE_BY_ID_UNHINTED_SQL,
    revenue.zone_revenue_by_name_borough: revenue.ZONE_REVENUE_BY_NAME_BOROUGH_SQL,
    revenue.zone_revenue_by_name: revenue.ZONE_REVENUE_BY_NAME_SQL,
    revenue.zone_revenue_default_label: revenue.ZONE_REVENUE_DEFAULT_LABEL_SQL,
    revenue.revenue_rollup: revenue.REVENUE_ROLLUP_SQL,
    revenue.top_zones_per_borough_day: revenue.TOP_ZONES_PER_BOROUGH_DAY_SQL,
    revenue.borough_flow_matrix: revenue.BOROUGH_FLOW_MATRIX_SQL,
    tips.zone_tip_pct: tips.ZONE_TIP_PCT_SQL,
    tips.tip_pct_trip_mean: tips.TIP_PCT_TRIP_MEAN_SQL,
    tips.tip_pct_zone_mean: tips.TIP_PCT_ZONE_MEAN_SQL,
    tips.zones_above_trip_mean_tip: tips.ZONES_ABOVE_TRIP_MEAN_TIP_SQL,
    tips.zones_above_zone_mean_tip: tips.ZONES_ABOVE_ZONE_MEAN_TIP_SQL,
    zones.pickups_by_zone: zones.PICKUPS_BY_ZONE_SQL,
    zones.dropoffs_by_zone: zones.DROPOFFS_BY_ZONE_SQL,
    zones.top_pickup_zones: zones.TOP_PICKUP_ZONES_SQL,
    zones.zone_activity: zones.ZONE_ACTIVITY_SQL,
    zones.pickup_self_join: zones.PICKUP_SELF_JOIN_SQL,
    zones.zone_lookup_coverage: zones.ZONE_LOOKUP_COVERAGE_SQL,
    zones.zone_scorecard: zones.ZONE_SCORECARD_SQL,
    zones.refresh_zone_lookup: zones.REFRESH_ZONE_LOOKUP_SQL,
    demand.daily_trips: demand.DAILY_TRIPS_SQL,
    demand.daily_moving_avg: demand.DAILY_MOVING_AVG_SQL,
    demand.first_days_moving_avg: demand.FIRST_DAYS_MOVING_AVG_SQL,
    demand.trips_on_days: demand.TRIPS_ON_DAYS_SQL,
    demand.zone_daily_trend: demand.ZONE_DAILY_TREND_SQL,
    demand.weekday_hour_demand: demand.WEEKDAY_HOUR_DEMAND_SQL,
    demand.zone_hourly_balance: demand.ZONE_HOURLY_BALANCE_SQL,
    demand.zone_pickup_gaps: demand.ZONE_PICKUP_GAPS_SQL,
    demand.zone_busy_spells: demand.ZONE_BUSY_SPELLS_SQL,
    demand.peak_concurrent_trips: demand.PEAK_CONCURRENT_TRIPS_SQL,
    routes.route_statistics: routes.ROUTE_STATISTICS_SQL,
    routes.route_fare_outliers: routes.ROUTE_FARE_OUTLIERS_SQL,
    routes.borough_hour_speeds: routes.BOROUGH_HOUR_SPEEDS_SQL,
    routes.approx_heavy_routes: routes.HEAVY_ROUTES_SQL,
    routes.zone_markets: routes.ZONE_MARKETS_SQL,
    quality.trip_table_size: quality.TRIP_TABLE_SIZE_SQL,
    quality.trip_column_profile: quality.TRIP_COLUMN_PROFILE_SQL,
    quality.validate_trips: quality.VALIDATE_TRIPS_SQL,
    quality.curate_month_trips: quality.CURATED_TRIPS_SQL,
    quality.repeated_trips: quality.REPEATED_TRIPS_SQL,
    quality.refund_matching: quality.REFUND_MATCHING_SQL,
    quality.charge_reconciliation: quality.CHARGE_RECONCILIATION_SQL,
    quality.net_revenue_bridge: quality.NET_REVENUE_BRIDGE_SQL,
    quality.delivery_drift: quality.DELIVERY_DRIFT_SQL,
    streams.stream_suspicious_alerts: streams.SUSPICIOUS_ALERTS_SQL,
    streams.stream_line_ingest: streams.INGESTED_TOTALS_SQL,
    streams.stream_daily_moving_avg: streams.TIMED_MOVING_AVG_SQL,
    streams.stream_zone_hourly_revenue: streams.HOURLY_ZONE_TOTALS_SQL,
    streams.stream_zone_busy_spells: streams.STORED_SPELLS_SQL,
    streams.stream_distinct_trips: streams.DISTINCT_TRIPS_SQL,
    streams.stream_refunded_charges: streams.REFUNDED_CHARGES_SQL,
}
# These queries return rows regardless of the input data.
FIXED_ROW_QUERIES = {
    reports.compare_report_editions,
    reports.report_question_plans,
    reports.timed_comparison,
}
QUERIES_WITHOUT_SQL = [
    query
    for query in QUERIES.values()
    if query not in {*SQL_BY_QUERY, *FIXED_ROW_QUERIES}
]
ORDERED_QUERIES = [
    demand.first_days_moving_avg,
    revenue.top_zone_payments,
    revenue.zone_revenue_by_id,
    revenue.zone_revenue_by_name_borough,
    revenue.zone_revenue_default_label,
    screening.sorted_suspicious_zones,
    screening.suspicious_preview,
    tips.zones_above_trip_mean_tip,
    tips.zones_above_zone_mean_tip,
    zones.pickup_self_join,
    zones.top_pickup_zones,
    zones.zone_activity,
]
LOOKUP_JOIN_QUERIES = [quality.validate_trips, streams.stream_suspicious_alerts]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir)
    assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)
    assert not any(
        operator in get_physical_plan(result) for operator in UNSCALABLE_OPERATORS
    )
    assert is_cache_empty(spark)


@pytest.mark.parametrize("query", LOOKUP_JOIN_QUERIES)
def test_lookup_join_matches_sql_without_broadcast(
    spark, odd_dir, without_broadcasts, query
):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_ordered_query_matches_sql_row_order(spark, odd_dir, query):
    def drop_floats(rows):
        return [
            [value for value in row if not isinstance(value, float)] for row in rows
        ]

    with open_duckdb(odd_dir) as connection:
        expected = connection.sql(SQL_BY_QUERY[query]).fetchall()
    assert drop_floats(query(spark, odd_dir).collect()) == drop_floats(expected)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
