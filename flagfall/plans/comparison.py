"""Benchmarks of the DataFrame API vs. SQL, file formats, partition counts and caching."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions.literals import create_literal_df
from flagfall.functions.money import money_sum
from flagfall.functions.rules import is_expensive, is_long
from flagfall.operators.demand import daily_moving_avg
from flagfall.operators.fares import avg_fare_by_payment, fare_threshold_count
from flagfall.operators.reuse import PARTITION_COUNTS, expensive_subset
from flagfall.operators.revenue import zone_revenue_by_id_unhinted
from flagfall.operators.screening import sorted_suspicious_zones
from flagfall.plans.steps import run_steps
from flagfall.plans.views import register_views, run_statement
from flagfall.sources.parquet import read_trips, save_table
from flagfall.sources.trip_csv import read_exported_trips, write_trips_csv
from flagfall.sources.zones import read_zones
from flagfall.storage.files import check_locations

_REPORT_SCHEMA = "test string, variant string, row_count bigint, total double"
_TIMING_SCHEMA = (
    "test string, variant string, run_order int, row_count bigint, start_seconds double, "
    "seconds double"
)


@dataclass(frozen=True)
class _BenchmarkCase:
    """One variant of a benchmark. Without a `measure` to sum, `result` holds a single count."""

    test: str
    variant: str
    result: DataFrame
    measure: str | None = None

    def summary(self) -> DataFrame:
        """Build the single-row report summary for this case."""
        if self.measure:
            metrics = self.result.agg(F.count("*"), money_sum(self.measure))
        else:
            metrics = self.result.select(self.result[0], F.lit(None).cast("double"))
        labelled = metrics.select(F.lit(self.test), F.lit(self.variant), "*")
        return labelled.toDF("test", "variant", "row_count", "total")

    def run(self) -> dict[str, object]:
        """Run this case as a separate query and return its report row with timings."""
        summary = self.summary()
        start_time = time.perf_counter()
        row = summary.first().asDict()
        return {
            **row,
            "started": start_time,
            "seconds": time.perf_counter() - start_time,
        }


def run_comparison(
    spark: SparkSession, trips_path: str, zones_path: str, output: str
) -> DataFrame:
    """Compare five DataFrame and SQL analyses, and row counts across formats and partitionings.

    Saves one row per `test` and `variant` to `<output>/report`, with the rows counted or returned
    (`row_count`) and the sum of its measure (`total`). All variants of a test match, except that
    the SQL join merges zones with the same name. The CSV export goes to `<output>/trips_csv`.
    Tests run concurrently, each as one query; `time_trials` times each variant in isolation.
    """
    check_locations(spark, [trips_path, zones_path], output)
    trips = read_trips(spark, trips_path)
    zones = read_zones(spark, zones_path)
    register_views(trips, zones)
    csv_path = f"{output}/trips_csv"

    def export_and_count() -> list[dict]:
        write_trips_csv(trips, csv_path)
        return [_build_csv_case(spark, csv_path).run()]

    steps = {"format (csv, with its export)": export_and_count}
    cases = (*_build_partition_cases(trips), *_build_api_and_sql_cases(trips, zones))
    for test, variants in groupby(cases, key=lambda case: case.test):
        steps[test] = partial(_run_cases_in_one_query, spark, list(variants))
    rows = chain.from_iterable(run_steps(spark, steps).values())
    return save_table(
        create_literal_df(spark, rows, _REPORT_SCHEMA), f"{output}/report"
    )


def time_trials(
    spark: SparkSession, trips_path: str, zones_path: str, output: str
) -> DataFrame:
    """Benchmark DataFrame vs. SQL, formats, partition counts and caching, one case at a time.

    Saves `<output>/timings` with each case's `row_count`, start offset, duration in `seconds`,
    `slowdown` relative to the fastest variant of its test, and a `winner` flag for that variant.
    """
    start_time = time.perf_counter()
    check_locations(spark, [trips_path, zones_path], output)
    trips = read_trips(spark, trips_path)
    zones = read_zones(spark, zones_path)
    register_views(trips, zones)
    write_trips_csv(trips, f"{output}/trips_csv")
    csv_case = _build_csv_case(spark, f"{output}/trips_csv")
    parquet_case, *partition_cases = _build_partition_cases(trips)
    cases = [
        *_build_api_and_sql_cases(trips, zones),
        parquet_case,
        csv_case,
        *partition_cases,
    ]
    return _save_timings(
        spark,
        start_time,
        [*map(_BenchmarkCase.run, cases), *_run_cache_benchmarks(trips)],
        output,
    )


def compare_caching(spark: SparkSession, trips_path: str, output: str) -> DataFrame:
    """Time two counts of the expensive trips with and without caching, as in `time_trials`."""
    start_time = time.perf_counter()
    check_locations(spark, [trips_path], output)
    return _save_timings(
        spark, start_time, _run_cache_benchmarks(read_trips(spark, trips_path)), output
    )


def _run_cases_in_one_query(
    spark: SparkSession, trials: Sequence[_BenchmarkCase]
) -> list[dict]:
    """Compute the report rows for the given cases in a single query.

    Each case keeps its own plan. When two plans are identical up to a shuffle, Spark reuses the
    exchange, so the scan and shuffle run only once.
    """
    # A union of only single-row summaries would run every case's final stage in one task.
    empty = create_literal_df(spark, [], _REPORT_SCHEMA)
    summaries = reduce(DataFrame.union, (case.summary() for case in trials), empty)
    return [row.asDict() for row in summaries.collect()]


def _save_timings(
    spark: SparkSession, began: float, rows: list[dict], output: str
) -> DataFrame:
    timing_rows = (
        {**row, "run_order": run_order, "start_seconds": row["started"] - began}
        for run_order, row in enumerate(rows, start=1)
    )
    duration_window = Window.partitionBy("test").orderBy("seconds", F.desc("run_order"))
    timings = create_literal_df(spark, timing_rows, _TIMING_SCHEMA).withColumns(
        {
            "slowdown": F.col("seconds") / F.first("seconds").over(duration_window),
            "winner": F.row_number().over(duration_window) == 1,
        }
    )
    return save_table(timings, f"{output}/timings")


def _run_cache_benchmarks(trips: DataFrame) -> list[dict]:
    """Time counting expensive trips, then the long ones. Cached timing includes cache warm-up."""

    def time_counts(variant: str, expensive_trips: DataFrame) -> dict:
        first, second = (
            _BenchmarkCase("cache", variant, subset.groupBy().count()).run()
            for subset in (expensive_trips, expensive_trips.filter(is_long()))
        )
        seconds = second["started"] + second["seconds"] - first["started"]
        return {**second, "started": first["started"], "seconds": seconds}

    uncached = time_counts("uncached", trips.filter(is_expensive()))
    with expensive_subset(trips, columns=["trip_distance"]) as subset:
        return [uncached, time_counts("cached", subset)]


def _build_csv_case(spark: SparkSession, path: str) -> _BenchmarkCase:
    return _BenchmarkCase(
        "format", "csv", read_exported_trips(spark, path).groupBy().count()
    )


def _build_partition_cases(trips: DataFrame) -> Iterator[_BenchmarkCase]:
    yield _BenchmarkCase("format", "parquet", trips.groupBy().count())
    for n_partitions in PARTITION_COUNTS:
        yield _BenchmarkCase(
            "partitions",
            str(n_partitions),
            fare_threshold_count(trips.repartition(n_partitions)),
        )


def _build_api_and_sql_cases(
    trips: DataFrame, zones: DataFrame
) -> Iterator[_BenchmarkCase]:
    tests = (
        ("filter", fare_threshold_count(trips), "fare_threshold_count", None),
        ("aggregation", avg_fare_by_payment(trips), "avg_fare_by_payment", "avg_fare"),
        (
            "join",
            zone_revenue_by_id_unhinted(trips, zones),
            "zone_revenue_by_name",
            "revenue",
        ),
        ("window", daily_moving_avg(trips), "daily_moving_avg", "moving_avg"),
        (
            "complex",
            sorted_suspicious_zones(trips),
            "sorted_suspicious_zones",
            "avg_fraud_fare",
        ),
    )
    for test, api_result, statement, measure in tests:
        yield _BenchmarkCase(test, "api", api_result, measure)
        yield _BenchmarkCase(
            test, "sql", run_statement(trips.sparkSession, statement), measure
        )
