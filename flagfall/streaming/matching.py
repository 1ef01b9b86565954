"""Streaming deduplication and refund matching against the full trip history.

Matching trips have the same pickup time and therefore the same `slot`, a 15-minute time bucket.
Stored files are sorted by slot, so a batch reads only the Parquet pages for its own slots,
regardless of how late it arrives or how long the history is. The slot is stored as an integer
because Spark does not skip Parquet pages for filters on `timestamp_ntz` columns.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.functions.times import pickup_date
from flagfall.operators.refunds import select_ledger_entries, find_new_refund_matches
from flagfall.operators.repeats import find_distinct_new_rows
from flagfall.schema import PICKUP_TIME, TRIP_SCHEMA
from flagfall.sources.parquet import with_pickup_date
from flagfall.storage.files import check_no_overlap
from flagfall.storage.store import Transaction, Store, Table
from flagfall.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    read_trip_stream,
)

_SLOT_MINUTES = 15
_RIDE_SCHEMA = (
    "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "pulocationid bigint, dolocationid bigint"
)

DISTINCT_TRIPS = Table(
    "trips",
    StructType([*TRIP_SCHEMA]).add("slot", "long").add("pickup_date", "date"),
    day_column="pickup_date",
    slot_column="slot",
)
LEDGER = Table(
    "ledger",
    f"{_RIDE_SCHEMA}, total_amount double, slot bigint, pickup_date date",
    day_column="pickup_date",
    slot_column="slot",
)
REFUNDED = Table("refunded", f"{_RIDE_SCHEMA}, amount double")


def stream_distinct_trips(
    spark: SparkSession,
    trips_path: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming trips to `<output>/trips`, deduplicating within and across batches."""
    check_no_overlap(spark, trips_path, output)
    trips = with_slot(read_trip_stream(spark, trips_path, pace))
    store = run_foreach_batch("distinct", trips, _append_new_trips, output, pace)
    return store.read(DISTINCT_TRIPS).drop("slot", "pickup_date")


def stream_refunded_charges(
    spark: SparkSession,
    trips_path: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append a ride to `<output>/refunded` once both its charge and its refund have arrived.

    They can arrive in either order with any delay, so `<output>/ledger` keeps every distinct entry.
    """
    check_no_overlap(spark, trips_path, output)
    entries = with_slot(
        select_ledger_entries(read_trip_stream(spark, trips_path, pace))
    )
    return run_foreach_batch("refunds", entries, _append_refunded, output, pace).read(
        REFUNDED
    )


def with_slot(trips: DataFrame) -> DataFrame:
    """Add `slot`, counted from the Unix epoch, and `pickup_date`; both null if pickup time is null."""
    epoch_hours = F.unix_date(pickup_date()).cast("long") * 24 + F.hour(PICKUP_TIME)
    slot = F.floor((epoch_hours * 60 + F.minute(PICKUP_TIME)) / _SLOT_MINUTES)
    return with_pickup_date(trips.withColumn("slot", slot))


def read_candidate_matches(batch: DataFrame, store: Store, table: Table) -> DataFrame:
    """Read the stored rows whose pickup time slots appear in the batch."""
    if store.is_unwritten(table):
        return store.read(table)
    # Safe to collect: the result scales with the date range, not row count.
    day_by_slot = dict(
        batch.select("slot", F.col("pickup_date").cast("string")).distinct().collect()
    )
    predicates = [
        F.col("slot").between(*bounds)
        for bounds in _merge_slot_ranges(day_by_slot.keys() - {None})
    ]
    # Legacy files without a slot column are read in full, and their slots are computed here.
    return with_slot(
        store.read(table, day_by_slot.values()).filter(
            _any_of([*predicates, F.isnull("slot")])
        )
    )


def _append_new_trips(batch: DataFrame, change: Transaction) -> None:
    existing_df = read_candidate_matches(batch, change.store, DISTINCT_TRIPS)
    change.append(DISTINCT_TRIPS, find_distinct_new_rows(batch, existing_df))


def _append_refunded(batch: DataFrame, change: Transaction) -> None:
    existing_df = read_candidate_matches(batch, change.store, LEDGER)
    change.append(REFUNDED, find_new_refund_matches(existing_df, batch))
    change.append(LEDGER, find_distinct_new_rows(batch, existing_df))


def _merge_slot_ranges(slots: Iterable[int]) -> list[list[int]]:
    """Merge consecutive slots into inclusive `[start, end]` ranges."""
    ranges = []
    for slot in sorted(slots):
        if not ranges or ranges[-1][1] != slot - 1:
            ranges.append([slot, slot])
        ranges[-1][1] = slot
    return ranges


def _any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR in a balanced tree, which stays shallow for thousands of them."""
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
