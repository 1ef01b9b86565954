"""Trip counts over cached subsets, different partition counts and different storage formats."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rules import (
    EXPENSIVE_FARE_THRESHOLD,
    LONG_DISTANCE_THRESHOLD,
    is_expensive,
    is_long,
)
from flagfall.operators.fares import fare_threshold_count
from flagfall.storage.scratch import cached, materialize

PARTITION_COUNTS = (4, 8, 16)


@contextmanager
def expensive_subset(
    trips: DataFrame,
    min_fare: float = EXPENSIVE_FARE_THRESHOLD,
    columns: Sequence[str] = ("*",),
) -> Iterator[DataFrame]:
    """Yield the trips above `min_fare`, cached for the duration of the `with` block."""
    with cached(trips.filter(is_expensive(min_fare)).select(*columns)) as subset:
        yield subset


def cached_subset_counts(
    trips: DataFrame,
    min_fare: float = EXPENSIVE_FARE_THRESHOLD,
    min_distance: float = LONG_DISTANCE_THRESHOLD,
) -> DataFrame:
    """Count the expensive trips, and the long ones among them, from one cached subset.

    The counts are materialized eagerly so that the cache can be released before returning.
    """
    with expensive_subset(trips, min_fare, ["trip_distance"]) as subset:
        counts = subset.agg(
            F.count("*").alias("trip_count"),
            F.count_if(is_long(min_distance)).alias("long_trip_count"),
        )
        return materialize(counts, "subset-counts")


def repartitioned_counts(
    trips: DataFrame,
    partition_counts: Sequence[int] = PARTITION_COUNTS,
    min_fare: float = EXPENSIVE_FARE_THRESHOLD,
) -> DataFrame:
    """Count the expensive trips after repartitioning to each of `partition_counts`."""

    def count_with_partitions(n_partitions: int) -> DataFrame:
        counts = fare_threshold_count(trips.repartition(n_partitions), min_fare)
        return counts.select(F.lit(n_partitions).alias("partitions"), "trip_count")

    return reduce(DataFrame.union, map(count_with_partitions, partition_counts))


def format_row_counts(tables_by_format: Mapping[str, DataFrame]) -> DataFrame:
    """Return a table's `row_count` in each storage `format`."""
    counts = (
        df.agg(F.lit(format_name).alias("format"), F.count("*").alias("row_count"))
        for format_name, df in tables_by_format.items()
    )
    return reduce(DataFrame.union, counts)
