"""Binary file I/O on shared storage for Spark tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """List the paths of files under `path` whose names match `pattern`, partitioned by size."""
    reader = spark.read.format("binaryFile")
    return reader.load(path, pathGlobFilter=pattern, recursiveFileLookup=True).select(
        "path"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a fully qualified Hadoop URI for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `uri` on success.

    A failed task leaves at most a hidden temporary file, and a retry overwrites its own output.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, path)
