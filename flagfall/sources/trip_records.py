"""Parse eight-field trip records from raw lines by splitting on every comma.

A line is valid if its three integer fields are integers or empty (parsed as 0) and its four
numeric fields are finite numbers. Other fields are not validated.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.fields import parse_integer, parse_number
from flagfall.tuning import with_pushdown_barrier

# Zero-based index of each record field within a line.
_TIME_FIELD = 1
_INTEGER_FIELDS = {"passenger": 3, "zone": 7, "payment": 9}
_NUMBER_FIELDS = {"distance": 4, "fare": 10, "tip": 13, "total": 16}
_MIN_FIELD_COUNT = 17

HEADER = "header"
RECORD_COLUMNS = (
    "fare",
    "distance",
    "passenger",
    "zone",
    "payment",
    "tip",
    "total",
    "date",
)
RECORD_SCHEMA = (
    "fare double, distance double, passenger bigint, zone bigint, payment bigint, "
    "tip double, total double, date string"
)

_TRIP_COLUMN_NAMES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "passenger": "passenger_count",
    "zone": "pulocationid",
    "payment": "payment_type",
    "tip": "tip_amount",
    "total": "total_amount",
}


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into record columns and add a rejection `reason`, null for valid lines.

    The reason is the first failed check among `too_few_fields`, `bad_integer` and `bad_number`.
    `date` is the first ten characters of the pickup time and is not validated.
    """
    split_df = lines.withColumn("fields", F.split("line", ",", _MIN_FIELD_COUNT + 1))
    get_field = partial(F.get, "fields")
    parsed_df = split_df.select(
        *lines.columns,
        *(
            _integer_or_zero(get_field(index)).alias(name)
            for name, index in _INTEGER_FIELDS.items()
        ),
        *(
            parse_number(get_field(index)).alias(name)
            for name, index in _NUMBER_FIELDS.items()
        ),
        F.substring(get_field(_TIME_FIELD), 1, 10).alias("date"),
        F.size("fields").alias("field_count"),
    )
    reason = (
        F.when(F.col("field_count") < _MIN_FIELD_COUNT, "too_few_fields")
        .when(reduce(or_, map(F.isnull, _INTEGER_FIELDS)), "bad_integer")
        .when(reduce(or_, map(F.isnull, _NUMBER_FIELDS)), "bad_number")
    )
    return (
        with_pushdown_barrier(parsed_df)
        .withColumn("reason", reason)
        .drop("field_count")
    )


def classify_lines(lines: DataFrame, is_header: Column) -> DataFrame:
    """Apply `inspect_lines` for ingestion, marking header lines with the reason `header`.

    Only rejected lines retain their raw text, which makes the result small enough to cache.
    """
    reason = F.when(is_header, HEADER).otherwise(F.col("reason"))
    inspected_df = inspect_lines(lines).withColumn("reason", reason)
    return inspected_df.withColumn("line", F.when(is_rejected(), F.col("line")))


def is_rejected() -> Column:
    """Return a predicate for `classify_lines` rows that are neither valid records nor headers."""
    return F.col("reason") != HEADER


def select_valid_records(inspected_df: DataFrame) -> DataFrame:
    """Select the valid records from the output of `inspect_lines` or `classify_lines`."""
    return inspected_df.filter(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each `line` into a record, dropping invalid lines. The result contains no nulls."""
    return select_valid_records(inspect_lines(lines.select("line")))


def as_trips(records: DataFrame) -> DataFrame:
    """Rename record columns to match the trip table so that trip operators can be applied."""
    return records.withColumnsRenamed(_TRIP_COLUMN_NAMES)


def _integer_or_zero(field: Column) -> Column:
    return F.when(field == "", 0).otherwise(parse_integer(field))
