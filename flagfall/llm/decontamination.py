"""Benchmark decontamination with spaced seeds, using built-in Spark functions.

A seed is the hash of the tokens at the set bits of a mask such as `11110111`; tokens at its zero
bits are ignored. Documents and benchmark items are joined on their seeds, and each candidate match
is verified by comparing the surrounding tokens. The masks guarantee that any two windows within
the substitution limit share a seed, so there are no false negatives.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.errors import InputError
from flagfall.llm.frames import (
    bind_once,
    broadcast_if_within_limits,
    select_key_and_text,
    coalesce_to_empty,
    staged,
    unwrap_rows,
    join_findings,
)
from flagfall.storage.scratch import drop_materialized
from flagfall.tuning import with_pushdown_barrier

# Maximum size of the seed prefilter bitmap in 64-bit words, regardless of benchmark size.
_SEED_FILTER_WORDS = 1 << 21


def _set_bit_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as `window` aligned tokens with at most `substitutions` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _set_bit_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise InputError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def margin(self) -> int:
        """Maximum offset of a seed, in tokens, from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def mark_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a `contaminated` flag and an array of benchmark `overlaps` to each document.

    `benchmark_df` has `item_id` and `text` columns. Tokens are lowercased runs of letters and
    digits, so punctuation and formatting cannot hide leakage. Items too short for an overlap must
    match in full; items shorter than every mask are ignored as common phrases.

    For each `item_id`, `overlaps` holds the zero-based `first_token` and `last_token` that match
    and the number of `matched_tokens`. A passage shared by several items is attributed to the
    smallest id, so templates do not multiply the matches. Null and empty texts have no overlaps.
    Rows are evaluated by text, regardless of id; result columns overwrite columns of the same name.
    """
    return unwrap_rows(
        join_findings(docs_df, _find_overlaps(docs_df, benchmark_df, seeds)),
        contaminated=F.col("overlaps").isNotNull(),
        overlaps=F.coalesce("overlaps", F.array()),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag and return the rest unchanged."""
    contaminated_df = _find_overlaps(docs_df, benchmark_df, seeds).select("key")
    return unwrap_rows(join_findings(docs_df, contaminated_df, "left_anti"))


def _find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items_df = benchmark_df.select("item_id", coalesce_to_empty("text").alias("text"))
    min_matches = F.least("n_tokens", F.lit(seeds.window - seeds.substitutions))
    item_seeds_df = staged(
        _explode_seeds(items_df, seeds)
        .groupBy(
            "seed", F.col("context").alias("item_context"), min_matches.alias("needed")
        )
        .agg(F.min("item_id").alias("item_id")),
        "benchmark-seeds",
    )
    doc_seeds_df = _prefilter_seeds(
        _explode_seeds(select_key_and_text(docs_df), seeds), item_seeds_df
    )
    hits_df = doc_seeds_df.join(broadcast_if_within_limits(item_seeds_df), "seed")
    matches_df = hits_df.select(
        "key", "item_id", F.explode(_verified_token_positions(seeds)).alias("token")
    )
    per_item_df = (
        matches_df.distinct()
        .groupBy("key", "item_id")
        .agg(
            F.min("token").alias("first_token"),
            F.max("token").alias("last_token"),
            F.count("*").alias("matched_tokens"),
        )
    )
    overlap = F.struct("item_id", "first_token", "last_token", "matched_tokens")
    per_doc_df = per_item_df.groupBy("key").agg(
        F.sort_array(F.collect_list(overlap)).alias("overlaps")
    )
    overlaps_df = staged(per_doc_df, "overlaps")
    drop_materialized(item_seeds_df)
    return overlaps_df


def _explode_seeds(texts_df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per `position` and mask, with its `seed` and the `context` its windows span.

    With code generation, the context is only sliced for rows that pass a downstream join.
    """

    def make_padding(size: int) -> Column:
        return F.array_repeat(F.lit(None).cast("long"), size)

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    padded = F.concat(make_padding(seeds.margin), hashes, make_padding(seeds.window))
    tokens = F.col("tokens")
    position = F.col("position")
    n_tokens = F.size(tokens) - seeds.margin - seeds.window
    last_position = n_tokens - min(map(len, seeds.masks))

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected = (
            tokens[position + (seeds.margin + offset)]
            for offset in _set_bit_offsets(mask)
        )
        return F.when(
            position + len(mask) <= n_tokens, F.xxhash64(F.lit(mask_index), *selected)
        )

    return (
        with_pushdown_barrier(texts_df.withColumn("tokens", padded).drop("text"))
        .filter(last_position >= 0)
        .withColumn("position", F.explode(F.sequence(F.lit(0), last_position)))
        .withColumn(
            "seed",
            F.explode(F.array(*(hash_seed(*mask) for mask in enumerate(seeds.masks)))),
        )
        .filter(F.col("seed").isNotNull())
        .withColumn("n_tokens", n_tokens)
        .withColumn(
            "context", F.slice(tokens, position + 1, seeds.margin + seeds.window)
        )
        .drop("tokens")
    )


def _prefilter_seeds(doc_seeds_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Use a broadcast bitmap to drop nearly all non-benchmark seeds before any shuffle."""
    word_index = F.shiftrightunsigned("seed", 6).bitwiseAND(_SEED_FILTER_WORDS - 1)
    bit = F.expr("shiftleft(1L, int(seed & 63))")
    bitmap_df = item_seeds_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)
    return doc_seeds_df.join(F.broadcast(bitmap_df), is_set, "left_semi")


def _verified_token_positions(seeds: SpacedSeeds) -> Column:
    """Return matching token positions in the windows around a seed hit that qualify as overlaps."""

    def filter_to_overlaps(offsets: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.lit(seeds.margin)),
            lambda start: F.filter(
                offsets, lambda i: i.between(start, start + seeds.window - 1)
            ),
        )
        overlaps = F.filter(windows, lambda matches: F.size(matches) >= F.col("needed"))
        return F.array_distinct(F.flatten(overlaps))

    match_offsets = F.filter(
        F.sequence(F.lit(0), F.size("context") - 1),
        lambda i: F.col("context")[i] == F.col("item_context")[i],
    )
    return F.transform(
        bind_once(match_offsets, filter_to_overlaps),
        lambda i: F.col("position") - seeds.margin + i,
    )
