"""Read raw lines from text files or from a Parquet archive of text files."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flagfall.errors import InputError
from flagfall.schema import LINE_SCHEMA, conform_to_schema
from flagfall.sources.parquet import contains_parquet
from flagfall.storage.scratch import materialize


class LineSource(ABC):
    """Base class for reading lines from files that share the same header."""

    @abstractmethod
    def file_names(self) -> DataFrame:
        """Return one `file_name` row per file."""

    @abstractmethod
    def header(self) -> str | None:
        """Return the first line in file name order, or None if there are no lines."""

    @abstractmethod
    def lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Return `file_name`, `line` and a sortable `position`, optionally filtered by file."""

    @abstractmethod
    def pick_numbered(self, lines: DataFrame, condition: Column) -> DataFrame:
        """Filter by `condition` and add `line_no`. `lines` must contain every line of its files."""

    def check_unique_names(self) -> None:
        """Raise if multiple files share a `file_name`. Names in an archive are always unique."""

    def data_lines(self) -> DataFrame:
        """Return all lines that differ from the header, which removes every file's header row."""
        return self.lines().filter(~F.col("line").eqNullSafe(self.header()))


class TextFiles(LineSource):
    """Line source backed by a text file, directory or glob. File names are URL-encoded.

    Large files are read as parallel splits, so tasks cannot determine absolute line numbers.
    `position` holds the split's byte offset and a counter; line numbers are derived on demand.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._listing = spark.read.format("binaryFile").load(path)
        self._splits = read_text(spark.read, path)

    def file_names(self) -> DataFrame:
        return self._listing.select("_metadata.file_name")

    def check_unique_names(self) -> None:
        duplicate = (
            self.file_names().groupBy("file_name").count().filter("count > 1").first()
        )
        if duplicate:
            raise InputError(f"several input files are named {duplicate.file_name}")

    def header(self) -> str | None:
        for batch in file_batches(self.file_names(), 1):
            first_row = (
                _filter_by_file_names(self._splits, batch)
                .filter(F.col("file_block_start") == 0)
                .first()
            )
            if first_row:
                return first_row.line
        return None

    def lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        position = F.struct(
            F.col("file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("counter"),
        )
        splits = _filter_by_file_names(self._splits, file_names)
        return splits.select("file_name", "line", position.alias("position"))

    def pick_numbered(self, lines: DataFrame, condition: Column) -> DataFrame:
        # Counters can vary between scans, so filter and count lines in one materialized pass.
        matched_row = F.when(condition, F.struct(*lines.columns)).alias("picked")
        line_counts = lines.groupBy("file_name", "position.split", matched_row).agg(
            F.count("*").alias("size"), F.max("position.counter").alias("counter")
        )
        line_counts = materialize(line_counts, "line-numbers")
        last_line_no = F.sum(F.sum("size")).over(
            Window.partitionBy("file_name").orderBy("split")
        )
        line_offsets = line_counts.groupBy("file_name", "split").agg(
            (last_line_no - F.max("counter")).alias("shift")
        )
        matched_lines = line_counts.filter(F.col("picked").isNotNull()).join(
            line_offsets, ["file_name", "split"]
        )
        return matched_lines.select(
            "picked.*", (F.col("counter") + F.col("shift")).alias("line_no")
        )


class LineArchive(LineSource):
    """A table of `file_name`, `line_no` and `line`. Single-file archives may omit `file_name`."""

    def __init__(self, rows: DataFrame):
        if "file_name" not in map(str.lower, rows.columns):
            rows = rows.withColumn("file_name", F.lit(""))
        self._rows = conform_to_schema(rows, LINE_SCHEMA, "line archive")

    def file_names(self) -> DataFrame:
        return self._rows.select("file_name").distinct()

    def header(self) -> str | None:
        # Look up the header's key first to avoid reading `line` from the other row groups.
        header_key = (
            self._rows.select("file_name", "line_no")
            .orderBy("file_name", "line_no")
            .first()
        )
        if header_key is None:
            return None
        is_header = (F.col("file_name") == header_key.file_name) & (
            F.col("line_no") == header_key.line_no
        )
        return self._rows.filter(is_header).first().line

    def lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        rows = _filter_by_file_names(self._rows, file_names)
        return rows.select("file_name", "line", F.col("line_no").alias("position"))

    def pick_numbered(self, lines: DataFrame, condition: Column) -> DataFrame:
        return lines.filter(condition).withColumn("line_no", F.col("position"))


def open_lines(spark: SparkSession, path: str) -> LineSource:
    """Return a line source for the text files or Parquet line archive at `path`."""
    if contains_parquet(spark, path):
        return LineArchive(spark.read.parquet(path))
    return TextFiles(spark, path)


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each `line` with its `file_name` and the `file_block_start` of its split.

    Lines end in LF or CRLF. An embedded carriage return is preserved and does not split the line.
    """
    text = F.col("value")
    line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    rows = reader.text(path, lineSep="\n")
    return rows.select(
        "_metadata.file_name", "_metadata.file_block_start", line.alias("line")
    )


def file_batches(file_names: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield batches of file names in ascending order, fetching `batch_size` at a time."""
    remaining = file_names
    while batch := [
        row.file_name for row in remaining.orderBy("file_name").take(batch_size)
    ]:
        yield batch
        if len(batch) < batch_size:
            return
        remaining = file_names.filter(F.col("file_name") > batch[-1])


def _filter_by_file_names(
    lines: DataFrame, file_names: Sequence[str] | None
) -> DataFrame:
    return (
        lines
        if file_names is None
        else lines.filter(F.col("file_name").isin(*file_names))
    )
