"""Compaction of the small files left by appends to a dataset partitioned by pickup date."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.errors import InputError
from flagfall.joins import join_null_safe
from flagfall.operators.revenue import count_and_revenue, summed_count_and_revenue
from flagfall.schema import PICKUP_TIME
from flagfall.sources.parquet import DATED_TRIP_SCHEMA
from flagfall.storage.days import collect_distinct_days
from flagfall.storage.files import HadoopFileSystem
from flagfall.storage.retention import expired_versions
from flagfall.storage.scratch import materialize
from flagfall.storage.store import KEEP_VERSIONS, Store, Table


def compact_trips(
    spark: SparkSession,
    output: str,
    rows_per_file: int = 1_000_000,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Compact the date partitions that have more files than their row count requires.

    Row contents are unchanged, and the new files are sorted by pickup time. Also works on the
    `trips` and `ledger` tables of a stopped stream. Returns each day's trip count, revenue,
    `files_before` and `files_after`. Superseded versions beyond `keep_versions` expire and are
    listed for removal under `<output>/_changes/expired`.
    """
    if rows_per_file < 1:
        raise InputError("a file has to hold at least one row")
    if not HadoopFileSystem(spark, output).exists(output):
        raise FileNotFoundError(f"no trips are stored at {output}")
    store = Store(spark, output, keep_versions)
    change_id = f"compaction-{uuid.uuid4().hex}"
    store.recover()
    table = _table_with_merged_schema(spark, store, output)
    before = materialize(_daily_file_stats(store.read(table)), "files-per-day")

    target_files = F.ceil(F.col("trip_count") / rows_per_file)
    fragmented_days = before.filter(F.col("files") > target_files).select(
        "pickup_date", target_files.alias("needed")
    )
    if days := collect_distinct_days(fragmented_days, "pickup_date"):
        compacted = _repartition_into_files(store.read(table, days), fragmented_days)
        store.apply(change_id, lambda txn: txn.rewrite_days(table, compacted))
    expired = expired_versions(spark, output, keep_versions)
    if not expired.isEmpty():
        expired.write.parquet(f"{output}/_changes/expired/{change_id}")

    after = _daily_file_stats(store.read(table)).withColumnRenamed(
        "files", "files_after"
    )
    files_before = before.select("pickup_date", F.col("files").alias("files_before"))
    return join_null_safe(after, files_before, ["pickup_date"], "inner").select(
        "pickup_date", "trip_count", "revenue", "files_before", "files_after"
    )


def _table_with_merged_schema(spark: SparkSession, store: Store, path: str) -> Table:
    """Return the table with its schema merged across all files, so a rewrite drops no columns."""
    default_table = Table("", DATED_TRIP_SCHEMA, "pickup_date")
    if store.is_unwritten(default_table):
        return default_table
    merged = spark.read.parquet(path, mergeSchema=True).drop("pickup_date")
    return Table("", merged.schema.add("pickup_date", "date"), "pickup_date")


def _daily_file_stats(trips: DataFrame) -> DataFrame:
    file_stats = trips.groupBy("pickup_date", "_metadata.file_path").agg(
        *count_and_revenue()
    )
    return file_stats.groupBy("pickup_date").agg(
        *summed_count_and_revenue(), F.count("*").alias("files")
    )


def _repartition_into_files(trips: DataFrame, fragmented_days: DataFrame) -> DataFrame:
    """Repartition each day's trips into one Spark partition per output file.

    Rows are assigned by source file and row index, which avoids skew regardless of content and
    is deterministic across task retries. `fragmented_days` has one row per day.
    """
    file_offset = F.sum("needed").over(Window.orderBy("pickup_date")) - F.col("needed")
    layout = F.broadcast(fragmented_days.withColumn("first_file", file_offset))
    row_key = F.hash("_metadata.file_path") + F.col("_metadata.row_index")
    joined = join_null_safe(
        trips.withColumn("_place", row_key), layout, ["pickup_date"], "inner"
    )
    partition_id = (F.col("first_file") + F.pmod("_place", "needed")).cast("int")
    n_files = fragmented_days.agg(F.sum("needed")).first()[0]
    repartitioned = joined.repartitionById(n_files, partition_id).select(trips.columns)
    return repartitioned.sortWithinPartitions("pickup_date", PICKUP_TIME)
