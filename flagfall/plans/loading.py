"""Jobs that ingest raw trip files and quarantine malformed lines."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.money import money_sum_or_zero
from flagfall.sources.lines import LineSource, file_batches, open_lines
from flagfall.sources.parquet import save_table
from flagfall.sources.trip_records import (
    HEADER,
    RECORD_SCHEMA,
    is_rejected,
    classify_lines,
    select_valid_records,
)
from flagfall.storage.files import check_locations
from flagfall.storage.scratch import cached
from flagfall.storage.store import Transaction, Store, Table

RECORDS = Table("records", RECORD_SCHEMA)
QUARANTINE = Table(
    "quarantine", "file_name string, line_no bigint, line string, reason string"
)
LOADED_FILES = Table(
    "loaded_files",
    "file_name string, line_count bigint, header_count bigint, loaded_count bigint, "
    "rejected_count bigint, revenue double",
)


def quarantine_lines(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Save the trip lines that the parser rejects, with their file, line number and reason."""
    check_locations(spark, [lines_path], output)
    source = open_lines(spark, lines_path)
    source.check_unique_names()
    lines = classify_lines(source.lines(), F.col("line") == source.header())
    return save_table(_select_rejected_lines(source, lines), output)


def load_trip_files(
    spark: SparkSession, lines_path: str, output: str, files_per_step: int = 2000
) -> DataFrame:
    """Incrementally load new raw trip files and return load statistics for every file.

    Each batch commits its records, rejected lines and file statistics atomically, so a rerun
    resumes with the pending files and never loads a file twice.
    """
    check_locations(spark, [lines_path], output)
    source = open_lines(spark, lines_path)
    store = Store(spark, output)
    source.check_unique_names()
    store.recover()
    is_header = F.col("line") == source.header()
    pending_files = source.file_names().join(
        store.read(LOADED_FILES), "file_name", "left_anti"
    )
    with cached(pending_files):
        for file_names in file_batches(pending_files, files_per_step):
            with cached(classify_lines(source.lines(file_names), is_header)) as lines:
                store.apply(uuid.uuid4().hex, partial(_load_batch, source, lines))
    return store.read(LOADED_FILES)


def _load_batch(source: LineSource, lines: DataFrame, change: Transaction) -> None:
    is_valid = F.col("reason").isNull()
    file_stats = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("reason") == HEADER).alias("header_count"),
        F.count_if(is_valid).alias("loaded_count"),
        F.count_if(is_rejected()).alias("rejected_count"),
        money_sum_or_zero(F.when(is_valid, F.col("total"))).alias("revenue"),
    )
    change.append(RECORDS, select_valid_records(lines))
    change.append(QUARANTINE, _select_rejected_lines(source, lines))
    change.append(LOADED_FILES, file_stats)


def _select_rejected_lines(source: LineSource, lines: DataFrame) -> DataFrame:
    lines_with_position = lines.select("file_name", "position", "line", "reason")
    rejected = source.pick_numbered(lines_with_position, is_rejected())
    return rejected.select("file_name", "line_no", "line", "reason")
