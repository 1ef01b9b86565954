"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.joins import broadcast_if_small
from flagfall.storage.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_LIMIT_ROWS = 200_000


def coalesce_to_empty(col_name: str) -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` reads it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def wrap_rows(df: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"))


def unwrap_rows(wrapped_df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing columns with the same names."""
    passthrough_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return wrapped_df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in result_cols.items()),
    )


def wrap_with_doc_key(docs_df: DataFrame) -> DataFrame:
    """Wrap documents and add a non-null `key` that distinguishes texts with the same ID.

    Keys sort by document ID, nulls last.
    """
    doc_id = F.col("row.doc_id").cast("long")
    key = F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(coalesce_to_empty("row.text")).alias("text_hash"),
    )
    return wrap_rows(docs_df).withColumn("key", key)


def select_key_and_text(docs_df: DataFrame) -> DataFrame:
    """Select each document's `key` and `text`, replacing null text with an empty string."""
    return wrap_with_doc_key(docs_df).select(
        "key", coalesce_to_empty("row.text").alias("text")
    )


def broadcast_if_within_limits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged DataFrame if it is within both the byte and row limits.

    Byte size alone is unreliable, since rows for duplicate texts compress to almost nothing.
    """
    return broadcast_if_small(df) if df.count() <= _BROADCAST_LIMIT_ROWS else df


def join_findings(
    docs_df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap documents and join them to `findings_df`, which must be staged and unique on `key`."""
    return wrap_with_doc_key(docs_df).join(
        broadcast_if_within_limits(findings_df), "key", how
    )


def staged(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared scratch storage and clean up its shuffle files.

    Spark would otherwise keep those files until garbage collection, so disk usage would
    accumulate across an operator's passes.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
