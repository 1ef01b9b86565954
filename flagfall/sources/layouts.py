"""Read trip data with schema drift in column order, case, type or presence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField

from flagfall.errors import SchemaError
from flagfall.schema import TRIP_SCHEMA, conform_to_schema

# Columns the standard analyses do not require. Some are missing from older datasets.
_OPTIONAL_COLUMNS = (
    "ratecodeid",
    "store_and_fwd_flag",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def read_trips_any_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset with its own schema and normalize it to the 19 trip columns.

    Missing optional columns are filled with nulls, and unknown columns are dropped. Raises
    `SchemaError` if a required column is missing or a numeric cast would be lossy.
    """
    source_df = spark.read.parquet(path)
    source_name = f"trips at {path}"
    source_types = {field.name.lower(): field.dataType for field in source_df.schema}
    missing_fields = [
        field
        for field in TRIP_SCHEMA
        if field.name in _OPTIONAL_COLUMNS and field.name not in source_types
    ]
    fields_to_cast = [
        field
        for field in TRIP_SCHEMA
        if source_types.get(field.name) != field.dataType
        and all(
            isinstance(data_type, NumericType)
            for data_type in (source_types.get(field.name), field.dataType)
        )
    ]
    if fields_to_cast:
        lossy_examples = source_df.agg(
            *(
                _lossy_cast_example(field, source_types[field.name])
                for field in fields_to_cast
            )
        )
        errors = [
            f"column {field.name} holds {value}, which is no {field.dataType.simpleString()}"
            for field, value in zip(fields_to_cast, lossy_examples.first())
            if value is not None
        ]
        if errors:
            raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    column_exprs = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    column_exprs |= {
        field.name: F.col(field.name).cast(field.dataType) for field in fields_to_cast
    }
    return conform_to_schema(
        source_df.withColumns(column_exprs), TRIP_SCHEMA, source_name
    ).select(TRIP_SCHEMA.names)


def _lossy_cast_example(field: StructField, source_type: DataType) -> Column:
    """Return the smallest value altered by a round-trip cast to the target type, or null."""
    value = F.col(field.name)
    round_tripped = value.try_cast(field.dataType).try_cast(source_type)
    return F.min(F.when(~round_tripped.eqNullSafe(value), value))
