"""Collect a job's task metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Peak execution memory of any single task, in bytes, and total rows read and shuffled."""

    task_memory: int = 0
    read_rows: int = 0
    shuffled_rows: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[TaskMetrics]:
    """Log Spark events under `folder`. The yielded metrics are populated when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_dir = folder / "events"
    log_dir.mkdir()
    conf = jvm.org.apache.spark.SparkConf()
    for key in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{key}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    metrics = TaskMetrics()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "log").read_text().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    metrics.task_memory = max(task["Peak Execution Memory"] for task in tasks)
    metrics.read_rows = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    shuffle_writes = (task["Shuffle Write Metrics"] for task in tasks)
    metrics.shuffled_rows = sum(
        shuffle["Shuffle Records Written"] for shuffle in shuffle_writes
    )
