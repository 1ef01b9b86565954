import math
import re
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagfall.functions.fields import parse_integer, parse_number, parse_time, split_csv
from flagfall.functions.money import money_mean, money_sum
from flagfall.functions.times import month_bounds, slot_start, trip_seconds
from flagfall.schema import PICKUP_TIME
from tests.builders import DST_GAP_TIME, at, trip
from tests.comparing import assert_rows_equal

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def make_single_column_df(spark, values, data_type):
    return spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))


def apply_conversion(spark, convert, texts):
    df = (
        make_single_column_df(spark, list(texts), pa.string())
        .coalesce(1)
        .select(convert(F.col("value")))
    )
    return [value for (value,) in df.collect()]


@few_examples
@given(st.lists(st.integers(-(10**11), 10**11), min_size=50), st.integers(1, 9))
def test_money_sum_is_exact_for_any_partitioning(spark, cents, num_partitions):
    amounts_df = make_single_column_df(
        spark, [cent / 100 for cent in cents], pa.float64()
    ).repartition(num_partitions)
    assert amounts_df.agg(money_sum("value")).first()[0] == float(
        Decimal(sum(cents)) / 100
    )


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([0.1, 0.2, None], 0.3, 0.15),
        ([0.125, 0.001], 0.126, 0.063),
        ([1e300, 1.25, -1e300], 1.25, 1.25 / 3),
        ([9e12] * 11_000, 9.9e16, 9e12),
        ([None], None, None),
    ],
)
def test_money_aggregates_preserve_fractional_cents_and_large_amounts(
    spark, amounts, total, mean
):
    df = make_single_column_df(spark, amounts, pa.float64())
    assert_rows_equal(df.agg(money_sum("value"), money_mean("value")), [(total, mean)])


def test_parse_integer_accepts_only_int64_literals(spark):
    valid = {
        "7": 7,
        " -7 ": -7,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = ["", " ", "1.0", "1e3", "1 2", "\t1", "1\n", "٣", '"1"', str(2**63), None]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert apply_conversion(spark, parse_integer, expected) == list(expected.values())


@few_examples
@given(st.lists(st.text("0123456789+-.eE dfx_", max_size=6), min_size=200))
def test_parse_number_matches_python_float_on_decimal_strings(spark, texts):
    def reference_parse(text):
        try:
            value = float(text)
        except ValueError:
            return None
        return value if math.isfinite(value) and "_" not in text else None

    assert apply_conversion(spark, parse_number, texts) == [
        reference_parse(text) for text in texts
    ]


def test_parse_number_rejects_non_finite_values(spark):
    texts = ["NaN", "Infinity", "-inf", "1e999", "-1e999", "1e308"]
    assert apply_conversion(spark, parse_number, texts) == [None] * 5 + [1e308]


def test_parse_time_requires_full_valid_timestamp_without_timezone(spark):
    valid = [
        "2024-02-29T23:59:59",
        "2024-01-09T17:04:31.000001",
        DST_GAP_TIME.isoformat(),
    ]
    invalid = [
        "2023-02-29T00:00:00",
        "0000-01-01T00:00:00",
        "2024-01-09",
        "2024-01-09T17:04:31Z",
    ]
    assert apply_conversion(spark, parse_time, valid) == [at(text) for text in valid]
    assert apply_conversion(spark, parse_time, invalid) == [None] * len(invalid)


@few_examples
@given(st.lists(st.lists(st.text('ab," \\é', max_size=4), min_size=1), min_size=50))
def test_split_csv_round_trips_fields(spark, rows):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"' if re.search('[",]', field) else field
        )

    assert (
        apply_conversion(
            spark, split_csv, (",".join(map(quote_field, row)) for row in rows)
        )
        == rows
    )


def test_split_csv_preserves_very_long_quoted_field(spark):
    text = 'a,"' * 30_000
    line = '1,"' + text.replace('"', '""') + '",2'
    assert apply_conversion(spark, split_csv, [line]) == [["1", text, "2"]]


def test_durations_and_slots_ignore_dst_gap(make_trips):
    trips = make_trips(
        [trip(DST_GAP_TIME, 3600.9), trip("1969-12-31 23:59:59", -0.5), trip(None)]
    )
    assert_rows_equal(
        trips.select(slot_start(PICKUP_TIME, 3600), trip_seconds()),
        [(at("2024-03-10 02:00"), 3600), (at("1969-12-31 23:00"), 0)],
    )


def test_month_bounds_handles_year_rollover():
    assert month_bounds(date(2023, 12, 31)) == (date(2023, 12, 1), date(2024, 1, 1))
