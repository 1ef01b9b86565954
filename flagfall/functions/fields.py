"""Strict parsing of string fields into typed values. Malformed fields become null.

Spark's casts accept values that should be invalid in a data file, such as `1d`, `NaN`, or a date
without a time. Each field is therefore validated against a regex first, which also avoids the
cost of the cast throwing and catching an exception for every invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

_INTEGER = r" *[+-]?[0-9]++ *"
_NUMBER = r" *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"
_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding spaces."""
    return _cast_if_matching(field, _INTEGER, "bigint")


def parse_number(field: Column) -> Column:
    """Parse a finite double with optional sign, exponent and surrounding spaces."""
    number = _cast_if_matching(field, _NUMBER, "double")
    # An overflow to infinity turns into NaN here. Unlike a `when`, this parses the field once.
    return F.nanvl(number - (number - number), F.lit(None))


def parse_time(field: Column) -> Column:
    """Parse a `timestamp_ntz` such as `2024-01-09T17:04:31`, with up to six fractional digits."""
    return _cast_if_matching(field, _TIME, "timestamp_ntz")


def parse_text(field: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return F.when(field != "", field)


_PARSERS = {
    LongType: parse_integer,
    DoubleType: parse_number,
    TimestampNTZType: parse_time,
    StringType: parse_text,
}


def parse_fields(fields: Column, schema: StructType) -> list[Column]:
    """Parse an array of string fields into the columns of `schema`, matched by position."""
    return [
        _PARSERS[type(column.dataType)](F.get(fields, position)).alias(column.name)
        for position, column in enumerate(schema)
    ]


def unquote(field: Column) -> Column:
    """Strip the enclosing pair of double quotes from a field, if present."""
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields. Quoted fields may contain commas, and `""` escapes a quote.

    Most lines contain no quotes and use the much cheaper plain split.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    unquoted = F.transform(
        raw_fields, lambda x: F.replace(unquote(x), F.lit('""'), F.lit('"'))
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _cast_if_matching(field: Column, pattern: str, data_type: str) -> Column:
    return F.when(field.rlike(rf"\A{pattern}\z"), field.try_cast(data_type))
