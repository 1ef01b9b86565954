"""Duplicate detection and deduplication.

Rows are duplicates if all their columns match under null-safe equality.

Most rows are unique, so map-side aggregation would hold a whole input split in memory without
reducing the shuffle. Rows are instead repartitioned into bounded partitions and then grouped. Only
hot keys are pre-aggregated before that shuffle, so a heavily duplicated record cannot cause skew.
Building a result eagerly runs one pass to count the rows and detect the hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.joins import join_null_safe
from flagfall.storage.scratch import materialize
from flagfall.tuning import collect_as_local_relation

ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 1_500_000

# Up to this many partitions Spark writes shuffle files directly; above it, it sorts each split first.
_BYPASS_MERGE_THRESHOLD = 200
_HOT_KEY_THRESHOLD = 1000
_MAX_HOT_KEYS = 5000
# Maximum number of slot sizes to broadcast. Any remaining slots are small and are hash partitioned.
_MOST_SIZED_SLOTS = 100_000


@dataclass(frozen=True)
class RangePartitionSpec:
    """A range key (`slot`), such as the hour, and a hash salt (`lot`) that splits skewed slots.

    Neither may be null. Each (slot, lot) pair must cover only a few distinct rows.
    """

    slot: Column
    lot: Column


def deduplicate_with_counts(
    rows: DataFrame, ranges_of: RangePartitionSpec | None = None
) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`.

    With `ranges_of`, each partition holds one range of slots, identified by `_range`. Rows with the
    same `slot` and `lot` share a range, and downstream steps keyed by `_range` need no extra shuffle.
    """
    partitioned = _repartition_for_dedup(rows, rows.columns, ranges_of)
    keys = partitioned.drop("_copies").columns
    return partitioned.groupBy(*keys).agg(F.sum("_copies").alias("copies"))


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its occurrence count in `copies`."""
    counts = deduplicate_with_counts(rows)
    return counts.filter(counts.copies > 1)


def find_distinct_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `incoming` that are not in `existing`."""
    columns = incoming.columns
    combined = incoming.withColumn("old", F.lit(False)).union(
        existing.select(*columns, F.lit(True))
    )
    records = (
        _repartition_for_dedup(combined, columns)
        .groupBy(*columns)
        .agg(F.bool_or("old").alias("is_stored"))
    )
    return records.filter(~records.is_stored).drop("is_stored")


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of `incoming` that are not in `existing`, preserving duplicates.

    The right side of the anti-join is deduplicated, so Spark is free to split a skewed key
    on the left side across many tasks.
    """
    columns = incoming.columns
    distinct_existing = (
        _repartition_for_dedup(existing.select(columns), columns)
        .select(columns)
        .distinct()
    )
    return join_null_safe(incoming, distinct_existing, columns, "left_anti")


def _repartition_for_dedup(
    rows: DataFrame, keys: Sequence[str], ranges_of: RangePartitionSpec | None = None
) -> DataFrame:
    """Add a `_copies` weight and repartition so that grouping by `keys` needs no further shuffle.

    Hashes only route rows, so neither a collision nor an undetected hot key affects the result.
    """
    hashable_keys = [
        name for name, dtype in rows.dtypes if name in keys and "map<" not in dtype
    ]
    fingerprint = F.xxhash64(*hashable_keys)
    skew_stats = _compute_skew_stats(rows, fingerprint, ranges_of)
    n_rows, hot_hashes = skew_stats.select("n_rows", "hot").first()

    weighted = rows.withColumn("_copies", F.lit(1))
    if hot_hashes:
        is_hot = fingerprint.isin(hot_hashes)
        hot_counts = (
            rows.filter(is_hot)
            .groupBy(*rows.columns)
            .agg(F.count("*").alias("_copies"))
        )
        if ranges_of:
            # Materialize this small result because the slot sizes below reuse it.
            hot_counts = materialize(hot_counts, "hot-records")
        weighted = weighted.filter(~is_hot).union(hot_counts)
    n_partitions = max(
        _choose_partition_count(n_rows),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    if not ranges_of:
        return weighted.repartition(n_partitions, *hashable_keys)

    slot_sizes = skew_stats.select(F.inline("slots").alias("slot", "size"))
    if hot_hashes:
        # Adjust the sizes, as pre-aggregation leaves only one row per hot key to shuffle.
        slot_sizes = slot_sizes.union(
            hot_counts.select(ranges_of.slot, 1 - F.col("_copies"))
        )
    return _repartition_by_slot_range(weighted, ranges_of, slot_sizes, n_partitions)


def _compute_skew_stats(
    rows: DataFrame, fingerprint: Column, spec: RangePartitionSpec | None
) -> DataFrame:
    """Compute one row in a single pass: `n_rows`, `hot` fingerprints and, with `spec`, slot sizes."""
    top_hashes = F.call_function("approx_top_k", F.col("hash"), F.lit(_MAX_HOT_KEYS))
    hot_hashes = F.filter(
        top_hashes, lambda entry: entry["count"] >= _HOT_KEY_THRESHOLD
    )
    columns = [fingerprint.alias("hash")]
    aggregates = [F.count("*").alias("n_rows"), hot_hashes["item"].alias("hot")]
    if spec:
        max_slots = F.lit(_MOST_SIZED_SLOTS)
        columns.append(spec.slot.alias("slot"))
        aggregates.append(
            F.call_function("approx_top_k", F.col("slot"), max_slots, max_slots).alias(
                "slots"
            )
        )
    return collect_as_local_relation(rows.select(columns).agg(*aggregates))


def _repartition_by_slot_range(
    rows: DataFrame, spec: RangePartitionSpec, slot_sizes: DataFrame, n_partitions: int
) -> DataFrame:
    """Range partition rows by slot into `n_partitions` equal ranges, using the known `slot_sizes`.

    `repartitionByRange` would scan the input again just to sample the range boundaries.
    """
    # Spark broadcasts a far smaller table for an integer join key than for any other type.
    by_slot = slot_sizes.coalesce(1).groupBy(F.xxhash64("slot").alias("_key"))
    slot_totals = by_slot.agg(
        F.min("slot").alias("_slot"), F.sum("size").alias("_size")
    )
    slot_offsets = slot_totals.filter("_size > 0").withColumns(
        {
            "_start": F.sum("_size").over(Window.orderBy("_slot")) - F.col("_size"),
            "_total": F.sum("_size").over(Window.partitionBy()),
        }
    )
    keyed = rows.withColumn("_key", F.xxhash64(spec.slot))
    with_offsets = keyed.join(F.broadcast(slot_offsets), "_key", "left")
    relative_position = (F.col("_start") + F.pmod(spec.lot, "_size")) / F.col("_total")
    partition_id = F.coalesce(
        F.floor(relative_position * n_partitions), F.pmod("_key", n_partitions)
    )
    with_partition_id = with_offsets.select(
        *rows.columns, partition_id.cast("int").alias("_range")
    )
    return with_partition_id.repartitionById(n_partitions, "_range")


def _choose_partition_count(n_rows: int) -> int:
    """Target `ROWS_PER_TASK` per partition, or up to `MAX_ROWS_PER_TASK` to avoid a shuffle sort."""
    bypass_partitions = min(ceil(n_rows / ROWS_PER_TASK), _BYPASS_MERGE_THRESHOLD)
    return max(bypass_partitions, ceil(n_rows / MAX_ROWS_PER_TASK))
