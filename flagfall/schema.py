"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from flagfall.errors import SchemaError


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIP_SCHEMA = _build_schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    ratecodeid=LongType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
)
ZONE_SCHEMA = _build_schema(
    locationid=LongType(),
    borough=StringType(),
    zone=StringType(),
    service_zone=StringType(),
)
LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
ZONE_TEXT_COLUMNS = ("borough", "zone", "service_zone")
ROUTE_KEYS = ("pulocationid", "dolocationid")
# Trips have no ID, so this composite key identifies a ride regardless of the amount charged.
RIDE_KEYS = ("vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEYS)
# Columns that should sum to `total_amount`.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Source types accepted for each target type.
_COMPATIBLE_TYPES = {
    LongType: IntegralType,
    DoubleType: NumericType,
    StringType: StringType,
    TimestampNTZType: (TimestampNTZType, TimestampType),
}


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Conform `df` to the column names, types and order of `schema`, or raise `SchemaError`.

    Names are matched case-insensitively, numeric types are widened, and timezone-aware timestamps
    are converted to local time in the session time zone. Extra columns are kept after the schema's
    columns. The error identifies the input by `source_name` and lists all mismatches.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in source_types:
            errors.append(f"column {field.name} is missing")
        elif not isinstance(
            source_types[field.name], _COMPATIBLE_TYPES[type(field.dataType)]
        ):
            actual = source_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    extra_fields = [
        field for field in df.schema if field.name.lower() not in schema.names
    ]
    return df.to(StructType(schema.fields + extra_fields))
