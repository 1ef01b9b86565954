"""Streaming ingestion of raw trip lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.money import money_sum
from flagfall.schema import TRIP_SCHEMA
from flagfall.sources.trip_records import (
    RECORD_SCHEMA,
    is_rejected,
    classify_lines,
    select_valid_records,
)
from flagfall.storage.files import check_no_overlap
from flagfall.storage.scratch import cached
from flagfall.storage.store import Transaction, Table
from flagfall.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    read_line_stream,
)

RECORDS = Table("records", RECORD_SCHEMA)
QUARANTINE = Table("quarantine", "file_name string, line string, reason string")


def stream_records(
    spark: SparkSession,
    lines_path: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append parsed records to `<output>/records` and malformed lines to `<output>/quarantine`.

    Returns the trip count and revenue of all stored records per `day_text` and `zone`.
    """
    check_no_overlap(spark, lines_path, output)
    store = run_foreach_batch(
        "lines", read_line_stream(spark, lines_path, pace), _ingest_batch, output, pace
    )
    return (
        store.read(RECORDS)
        .groupBy(F.col("date").alias("day_text"), "zone")
        .agg(F.count("*").alias("trip_count"), money_sum("total").alias("revenue"))
    )


def _ingest_batch(batch: DataFrame, change: Transaction) -> None:
    # A stream has no first line, so detect headers by a case-insensitive match on the column names.
    is_header = F.lower("line") == ",".join(TRIP_SCHEMA.names)
    with cached(classify_lines(batch, is_header)) as lines:
        change.append(RECORDS, select_valid_records(lines))
        change.append(
            QUARANTINE,
            lines.filter(is_rejected()).select("file_name", "line", "reason"),
        )
