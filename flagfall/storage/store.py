"""Transactions on plain Parquet tables, applied exactly once across job restarts.

A transaction is first written to a staging directory. A single rename then commits it by marking
it as pending, after which either this run or the next moves its files into the tables.

    <root>/<table>/...                 the tables, readable by any Parquet reader
    <root>/_changes/staging/<random>   being written, or abandoned by an interrupted run
    <root>/_changes/pending/<id>       fully written, being moved into the tables
    <root>/_changes/applied/<id>       complete; holds the partitions it superseded

A store supports one writer at a time and requires atomic directory renames.

A job that repeatedly overwrites a partition, such as a stream, deletes its own older versions.
Data written by earlier jobs is never deleted; `flagfall.storage.retention` lists expired versions.
"""

import re
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall.errors import InputError
from flagfall.storage.days import (
    Day,
    day_partition_name,
    day_partitioned_writer,
    collect_distinct_days,
    read_day_partitions,
)
from flagfall.storage.files import HadoopFileSystem
from flagfall.storage.scratch import cached

KEEP_VERSIONS = 1


@dataclass(frozen=True)
class Table:
    """A table in a subdirectory of the store, or at its root if `name` is empty.

    The table is optionally partitioned by `day_column` and sorted within files by `slot_column`.
    """

    name: str
    schema: StructType | str
    day_column: str | None = None
    slot_column: str | None = None


class Transaction:
    """A set of staged writes. None is visible in a table until all have been staged."""

    def __init__(self, store: "Store", files: HadoopFileSystem, staging_dir: str):
        self.store = store
        self._files = files
        self._stage = staging_dir

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._write(table, df, f"{self._stage}/append/{table.name}")

    def replace_days(
        self, table: Table, df: DataFrame, days: Iterable[Day] = ()
    ) -> None:
        """Overwrite the day partitions present in `df` and truncate any others listed in `days`."""
        path = f"{self._stage}/replace/{table.name}"
        self._write(table, df, path)
        for day in days:
            self._files.make_folder(
                f"{path}/{day_partition_name(table.day_column, day)}"
            )

    def rewrite_days(self, table: Table, files: DataFrame) -> None:
        """Like `replace_days`, but write one file per day from each Spark partition of `files`."""
        files.write.partitionBy(table.day_column).parquet(
            f"{self._stage}/replace/{table.name}"
        )

    def upsert(
        self, table: Table, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the days in `df` with `merge_fn` applied to their existing and new rows."""
        with cached(df):
            existing_df = self.store.read(
                table, collect_distinct_days(df, table.day_column)
            )
            self.replace_days(table, merge_fn(existing_df.unionByName(df)))

    @staticmethod
    def _write(table: Table, df: DataFrame, path: str) -> None:
        if table.day_column:
            day_partitioned_writer(df, table.day_column, table.slot_column).parquet(
                path
            )
        else:
            df.write.parquet(path)


class Store:
    """A directory of Parquet tables that are updated together through transactions."""

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int = KEEP_VERSIONS
    ):
        self._spark = spark
        self._root = root
        self._files = HadoopFileSystem(spark, root)
        self._pending = f"{root}/_changes/pending"
        self._applied = f"{root}/_changes/applied"
        self._keep_versions = keep_versions
        # Day partitions written entirely by this instance, and its superseded versions of each.
        self._own_days: set[str] = set()
        self._own_versions: dict[str, deque[str]] = defaultdict(deque)

    def is_unwritten(self, table: Table) -> bool:
        """Return whether nothing has been written to the table yet."""
        return not self._files.names(f"{self._root}/{table.name}")

    def read(self, table: Table, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the current table, optionally limited to `days`. An unwritten table is empty."""
        path = f"{self._root}/{table.name}"
        if days is not None:
            return read_day_partitions(
                self._spark, path, table.schema, table.day_column, days
            )
        reader = self._spark.read.schema(table.schema)
        return reader.parquet() if self.is_unwritten(table) else reader.parquet(path)

    def has_applied(self, transaction_id: str) -> bool:
        """Return whether the transaction has been fully applied."""
        return self._files.exists(f"{self._applied}/{transaction_id}")

    def apply(
        self, transaction_id: str, write_fn: Callable[[Transaction], None]
    ) -> None:
        """Commit the writes staged by `write_fn`, unless `transaction_id` was already applied."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", transaction_id):
            raise InputError(
                f"{transaction_id!r} must consist of letters, digits, '.', '_' and '-'"
            )
        self.recover()
        if self.has_applied(transaction_id):
            return
        staging_dir = f"{self._root}/_changes/staging/{uuid.uuid4().hex}"
        for directory in (staging_dir, self._pending, self._applied):
            self._files.make_folder(directory)
        write_fn(Transaction(self, self._files, staging_dir))
        replaced_partitions = {*self._days_below(f"{staging_dir}/replace")}
        self._files.move(staging_dir, f"{self._pending}/{transaction_id}")
        self._complete(transaction_id)
        for partition in replaced_partitions & self._own_days:
            self._retire(
                partition, f"{self._applied}/{transaction_id}/superseded{partition}"
            )
        self._own_days |= replaced_partitions

    def recover(self) -> None:
        """Roll forward any transaction left pending by an interrupted run."""
        for transaction_id in self._files.names(self._pending):
            self._own_days.clear()
            self._complete(transaction_id)

    def _complete(self, transaction_id: str) -> None:
        pending_dir = f"{self._pending}/{transaction_id}"
        self._swap_days(
            f"{pending_dir}/replace", self._root, f"{pending_dir}/superseded"
        )
        self._files.move_all(self._additions(f"{pending_dir}/append", self._root))
        self._files.move(pending_dir, f"{self._applied}/{transaction_id}")

    def _swap_days(self, source: str, target: str, backup_dir: str) -> None:
        """Move each day partition under `source` into `target`, backing up the one it replaces."""
        for name in self._files.names(source):
            source_path = f"{source}/{name}"
            target_path = f"{target}/{name}"
            backup_path = f"{backup_dir}/{name}"
            if not self._files.exists(target_path):
                self._files.move(source_path, target_path)
            elif "=" in name:
                self._files.make_folder(backup_dir)
                self._files.move(target_path, backup_path)
                self._files.move(source_path, target_path)
            else:
                self._swap_days(source_path, target_path, backup_path)

    def _additions(self, source: str, target: str) -> Iterator[tuple[str, str]]:
        """Yield the remaining moves from `source` to `target`. New directories are moved whole."""
        names = self._files.names(source)
        existing_names = {*self._files.names(target)} if names else set()
        for name in names:
            move = f"{source}/{name}", f"{target}/{name}"
            yield from self._additions(*move) if name in existing_names else [move]

    def _days_below(self, base_dir: str, relative_path: str = "") -> Iterator[str]:
        """Recursively yield the day partition paths under `base_dir`, relative to it."""
        for name in self._files.names(base_dir + relative_path):
            if "=" in name:
                yield f"{relative_path}/{name}"
            elif not name.endswith(".parquet"):
                yield from self._days_below(base_dir, f"{relative_path}/{name}")

    def _retire(self, partition: str, version_path: str) -> None:
        """Track a superseded version this instance wrote and delete any past the retention limit."""
        versions = self._own_versions[partition]
        versions.append(version_path)
        while len(versions) > self._keep_versions:
            self._files.remove(versions.popleft())
