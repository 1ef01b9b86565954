"""Read file streams and run streaming queries with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from flagfall.schema import LINE_SCHEMA, TRIP_SCHEMA
from flagfall.sources.lines import read_text
from flagfall.sources.parquet import contains_parquet, read_trips
from flagfall.storage.files import HadoopFileSystem
from flagfall.storage.store import Transaction, Store

_NO_INPUT_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    With an `interval`, such as "1 minute", the stream keeps polling for new files. Without one,
    it processes the available files and stops. `files_per_batch` limits the micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()


def read_trip_stream(
    spark: SparkSession, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream trips from Parquet files at `path`, which can be a file, directory or glob.

    A declared column missing from the files would be read as null, so the schema is validated
    up front if any files exist.
    """
    try:
        read_trips(spark, path)
    except AnalysisException as error:
        if error.getCondition() not in _NO_INPUT_ERROR_CLASSES:
            raise
    reader = _create_stream_reader(spark, trigger_config).schema(TRIP_SCHEMA)
    return reader.parquet(_to_stream_path(spark, path)).select(TRIP_SCHEMA.names)


def read_line_stream(
    spark: SparkSession, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream `file_name` and `line` from text files or Parquet line archives at `path`."""
    reader = _create_stream_reader(spark, trigger_config)
    stream_path = _to_stream_path(spark, path)
    if contains_parquet(spark, path):
        return (
            reader.schema(LINE_SCHEMA).parquet(stream_path).select("file_name", "line")
        )
    return read_text(reader, stream_path).select("file_name", "line")


def run_stream(
    job_name: str, writer: DataStreamWriter, output: str, trigger_config: TriggerConfig
) -> None:
    """Run a streaming query until it terminates, resuming from the job's checkpoint in `output`."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(
        checkpointLocation=_checkpoint_path(job_name, output)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    job_name: str,
    stream: DataFrame,
    write_fn: Callable[[DataFrame, Transaction], None],
    output: str,
    trigger_config: TriggerConfig,
) -> Store:
    """Run a stateless stream, applying each batch as one transaction on the store at `output`.

    A batch is already planned when `write_fn` receives it, so select and filter on `stream` first.
    """
    spark = stream.sparkSession
    checkpoint_dir = _checkpoint_path(job_name, output)
    store = Store(spark, output)
    # A new checkpoint would restart batch ids at 0, so its first batches would be skipped as replays.
    if store.has_applied(f"{job_name}-0") and not HadoopFileSystem(
        spark, output
    ).exists(checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone; restore it or start with a new output"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(f"{job_name}-{batch_id}", partial(write_fn, batch))

    run_stream(
        job_name, stream.writeStream.foreachBatch(process_batch), output, trigger_config
    )
    return store


def _checkpoint_path(job_name: str, output: str) -> str:
    """Return the checkpoint path, nested in `output` so that both are kept or deleted together."""
    return f"{output}/_checkpoints/{job_name}"


def _create_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which can miss copied files.
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a matching glob, since Spark streams only from directories and globs."""
    if not HadoopFileSystem(spark, path).is_file(path):
        return path
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"
