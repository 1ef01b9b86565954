"""Materialize intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from flagfall.errors import InputError
from flagfall.storage.files import HadoopFileSystem

# The scratch directory backing each DataFrame returned by `materialize` in this process.
_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """A path of its own below the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flagfall-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/flagfall/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and gives the planner accurate size statistics, which it needs to
    decide whether the data can be broadcast.
    """
    path = create_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _SCRATCH_PATHS[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by `materialize`. Others are ignored."""
    for df in dfs:
        if path := _SCRATCH_PATHS.pop(df, None):
            HadoopFileSystem(df.sparkSession, path).remove(path)


def replace_materialized(
    previous_df: DataFrame, rows: DataFrame, label: str
) -> DataFrame:
    """Materialize the next iteration's `rows`, then delete the scratch files of `previous_df`."""
    materialized_df = materialize(rows, label)
    drop_materialized(previous_df)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist `rows` to executor memory and disk, and unpersist when the block exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
