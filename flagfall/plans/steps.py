"""Concurrent execution of a job's independent steps."""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.parquet import save_table

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8

_log = logging.getLogger(__name__)


def run_steps(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> dict[str, Result]:
    """Run the steps concurrently, so small steps can use the cores that large ones leave idle.

    Each step's name is used as its Spark job description and logged with its elapsed time.
    """

    def run_step(name: str) -> Result:
        spark.sparkContext.setJobDescription(name)
        start_time = time.perf_counter()
        result = steps[name]()
        _log.info("%s took %.2f s", name, time.perf_counter() - start_time)
        return result

    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name)
            for name in steps
        }
    return {name: future.result() for name, future in futures.items()}


def save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Save each table to `<output_dir>/<name>` concurrently and return the saved tables."""
    steps = {
        name: partial(save_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    }
    return run_steps(spark, steps)
