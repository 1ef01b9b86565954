"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = ("trips", "next_trips", "zones", "trip_lines", "zone_lines")

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match, including duplicates, in any order and within a float tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).to_view(table)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match DuckDB's result for `sql`."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} instead of {expected_dtypes}"
        assert_rows_equal(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the maximum number of rows written by a single shuffle."""
    return _max_metric(df, "Exchange", "shuffleRecordsWritten")


def max_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the row count of its largest scan. The query must have a shuffle."""
    return _max_metric(df, "Scan", "numOutputRows")


def _max_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    def get_subtree_max(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return get_subtree_max(node.plan())
        child_maxima = [
            get_subtree_max(node.children().apply(i))
            for i in range(node.children().size())
        ]
        value = node.metrics().get(metric)
        is_match = node.nodeName().startswith(node_prefix) and value.isDefined()
        return max([value.get().value() if is_match else 0, *child_maxima])

    df.collect()
    return get_subtree_max(df._jdf.queryExecution().executedPlan().executedPlan())


def is_cache_empty(spark: SparkSession) -> bool:
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = (
        collect_rows(rows)
        if isinstance(rows, DataFrame)
        else [tuple(row) for row in rows]
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    return value is not None, (
        float(f"{value:.10g}") if isinstance(value, float) else value
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
