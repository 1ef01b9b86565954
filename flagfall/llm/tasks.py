"""Helpers for running Python functions on Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import flagfall
from flagfall.llm.arrays import balanced_slices
from flagfall.llm.task_files import create_file
from flagfall.storage.files import HadoopFileSystem
from flagfall.storage.scratch import create_scratch_path

BLOCK_BYTES = 4 << 20
_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already shipped as an archive."""
    package_dir = Path(flagfall.__file__).parent
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = create_scratch_path(spark, "library")
    filesystem = HadoopFileSystem(spark, folder)
    filesystem.make_folder(folder)
    uri = filesystem.absolute(f"{folder}/flagfall-{uuid.uuid4().hex}.zip")
    with create_file(uri) as file:
        file.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL string such as `"id long, text string"` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows with about `target_size` bytes or items in `column`."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for row_slice in balanced_slices(
            length_func(values).fill_null(0).to_numpy() + 1, target_size
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` once per partition. It must yield batches of columns matching `schema_ddl`."""
    ship_library(df.sparkSession)
    schema = ddl_to_arrow_schema(schema_ddl)

    def process_partition(batches):
        for values in func(batches):
            yield pa.record_batch(list(values), schema=schema)

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each group to produce the `schema_ddl` columns. Group size must be bounded."""
    ship_library(df.sparkSession)
    schema = ddl_to_arrow_schema(schema_ddl)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=schema), schema_ddl
    )


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add or replace the `schema_ddl` columns by applying `func` to blocks of `input_cols`."""
    ship_library(df.sparkSession)
    added_schema = StructType.fromDDL(schema_ddl)
    names_by_lowercase = {name.lower(): name for name in df.columns}
    input_cols = [
        names_by_lowercase[name.lower()] for name in df.select(*input_cols).columns
    ]
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in added_schema.names
    ]
    schema = StructType(passthrough_fields + added_schema.fields)
    added_arrow_schema = to_arrow_schema(added_schema)

    def process_partition(batches):
        for block in iter_blocks(batches, input_cols[0], BLOCK_BYTES):
            results = pa.record_batch(
                list(func(*block.select(input_cols).columns)), schema=added_arrow_schema
            )
            values = [
                block[field.name] for field in passthrough_fields
            ] + results.columns
            yield pa.record_batch(values, names=schema.names)

    return df.mapInArrow(process_partition, schema)
