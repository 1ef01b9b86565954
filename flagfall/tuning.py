"""Helpers that override costly Spark optimizer defaults."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEGABYTE = 1024 * 1024

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df` from file or cache statistics, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step to the plan that blocks predicate pushdown.

    Spark pushes a filter on a derived column below the projection, evaluating the expression
    twice. This hurts performance when the expression is expensive, as in parsing.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def collect_as_local_relation(df: DataFrame) -> DataFrame:
    """Eagerly collect a small DataFrame into a local relation. The rows stay in the JVM."""
    spark, jdf = df.sparkSession, df._jdf
    local_jdf = spark._jsparkSession.createDataFrame(jdf.collectAsList(), jdf.schema())
    return DataFrame(local_jdf, spark)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write to up to `folders` partition directories concurrently.

    By default, Spark first sorts each task's rows by partition, buffering them in memory.
    """
    previous_value = spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)
    # Spark falls back to sorting as soon as the number of open files reaches this limit.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, folders + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_value)
