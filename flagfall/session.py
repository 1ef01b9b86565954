"""SparkSession builders tuned for these jobs. Any classic (non-Connect) session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Adaptive query execution splits partitions skewed by high-volume days or hot join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column costs more than planning a short query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat similar query plans; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
# In local mode with small datasets, per-task overhead dominates the runtime.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
    "spark.driver.memory": "6g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from `spark-submit`."""
    builder = SparkSession.builder.appName("flagfall")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session, tuned for up to a few million trips."""
    return build_session(
        {"spark.master": f"local[{cores}]", **LOCAL_SETTINGS, **(settings or {})}
    )
