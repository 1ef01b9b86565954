"""File operations on any Hadoop-compatible file system configured for the cluster."""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from flagfall.errors import InputError

_MAX_CONCURRENT_MOVES = 8


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any file or directory matches the glob `pattern`."""
        return bool(self._system.globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file."""
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names in `directory` that Spark does not hide, or [] if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, whose parent directory must exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Run independent moves concurrently, since each one blocks on storage I/O."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(lambda move: self.move(*move), list(moves)))

    def modified(self, pattern: str) -> dict[str, int]:
        """Map the fully qualified URI of each glob match to its modification time."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in statuses
        }

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on paths the caller created in this run."""
        self._system.delete(self._path(path), True)

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of `path`."""
        return self._system.makeQualified(self._path(path)).toString()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a write path whose contents replace `path` when the block exits successfully.

    Spark's overwrite mode deletes first, so a failed job or a mistyped path would lose data. Here
    the existing output stays readable until the new one is complete, and is then moved to a
    sibling `_replaced` directory.
    """
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path):
        yield path
        return
    parent, _, name = fs.absolute(path).rpartition("/")
    version = f"{name}-{uuid.uuid4().hex}"
    staging_dir = f"{parent}/_incoming"
    backup_dir = f"{parent}/_replaced"
    yield f"{staging_dir}/{version}"
    fs.make_folder(backup_dir)
    fs.move(path, f"{backup_dir}/{version}")
    fs.move(f"{staging_dir}/{version}", path)
    spark.catalog.refreshByPath(path)


def check_locations(
    spark: SparkSession, input_paths: Iterable[str], output: str
) -> None:
    """Fail fast if an input path is missing or overlaps `output`."""
    for path in input_paths:
        if not HadoopFileSystem(spark, path).matches(path):
            raise FileNotFoundError(f"input {path} does not exist")
        check_no_overlap(spark, path, output)


def check_no_overlap(spark: SparkSession, path: str, output: str) -> None:
    """Raise `InputError` if the input `path` and `output` are equal or one contains the other."""
    source, target = (
        HadoopFileSystem(spark, p).absolute(p).rstrip("/") + "/" for p in (path, output)
    )
    if source.startswith(target) or target.startswith(source):
        raise InputError(f"output {output} overlaps input {path}")
