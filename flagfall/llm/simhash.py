"""Near-duplicate detection using 64-bit SimHash fingerprints and exact tiled comparison.

Fingerprints are deduplicated, then their bits are split into `radius + key_blocks` blocks.
Fingerprints within the Hamming radius match on at least `key_blocks` blocks, so they share a
cell: a bucket of fingerprints that match on one combination of blocks. Each cell is split into
tiles ordered by popcount. Tasks compare pairs of tiles using XOR and popcount, skipping pairs
whose popcounts differ by more than the radius. Neither bucketing nor pruning misses a match,
and a skewed cell is distributed across as many tasks as it has tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flagfall.llm.arrays import split_words
from flagfall.llm.components import find_connected_components, compute_local_components
from flagfall.llm.frames import select_key_and_text, staged, unwrap_rows, join_findings
from flagfall.llm.tasks import BLOCK_BYTES, iter_blocks, map_batches
from flagfall.storage.scratch import drop_materialized

_SHINGLE_BATCH_SIZE = 1 << 15
_EDGE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class SimHash:
    """Settings for matching texts whose word-shingle fingerprints differ in at most `radius` bits.

    `key_blocks` and `tile_size` affect only performance. More key blocks produce more, smaller
    cells; two are suitable for up to roughly ten billion distinct fingerprints.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    key_blocks: int = 2
    tile_size: int = 1024


def simhash_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (its component's min id).

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 of more than half the shingles. A text shorter than a shingle is treated as one
    shingle; null or blank text has fingerprint zero and is matched like any other.

    Rows are clustered by text, so rows that share an id can be in different components, and
    `component_id` is null if no member has an id. Other columns are ignored.
    """
    members = _assign_components(docs, settings)
    exploded = members.withColumn("copy", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return the row with the smallest id in each `simhash_groups` component, unchanged.

    Exactly one row is kept, even if that row is duplicated or no row in the component has an id.
    """
    members = _assign_components(docs, settings)
    is_first = F.col("key") == F.col("first")
    has_duplicates = F.col("rows") > 1
    unique_rows = join_findings(
        docs, members.filter(~is_first | has_duplicates).select("key"), "left_anti"
    )
    duplicate_rows = join_findings(
        docs, members.filter(is_first & has_duplicates).select("key"), "left_semi"
    )
    canonical_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    return unwrap_rows(
        unique_rows.unionByName(duplicate_rows.groupBy("key").agg(canonical_row))
    )


def compute_fingerprints(texts: pa.Array, settings: SimHash) -> np.ndarray:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = split_words(pc.ascii_lower(texts))
    data, seed = words.data.tobytes(), settings.seed
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, (word_start, word_end) in enumerate(pairwise(words.rows.tolist())):
        if width := min(settings.shingle_words, word_end - word_start):
            starts = words.bounds[word_start : word_end - width + 1]
            ends = words.bounds[word_start + width : word_end + 1] - 1
            bit_counts = np.zeros(64, np.int64)
            for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
                batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
                shingles = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
                hashes = np.array(
                    [xxh64_intdigest(data[a:b], seed) for a, b in shingles], "<u8"
                )
                bit_counts += (
                    np.unpackbits(hashes.view(np.uint8))
                    .reshape(-1, 64)
                    .sum(0, np.uint16)
                )
            majority_bits[row] = 2 * bit_counts > len(starts)
    return np.packbits(majority_bits).view("<i8")


def find_near_duplicate_edges(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return edges (`node`, `parent`) between distinct fingerprints.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    tiles = staged(_build_tiles(fingerprints, settings), "tiles")
    right_tiles = tiles.select(
        "cell", F.col("tile").alias("partner"), F.col("prints").alias("right")
    )
    right_tile_id = F.explode(F.sequence(F.col("tile") + 1, "last_partner")).alias(
        "partner"
    )
    cross_pairs = (
        tiles.filter(F.col("last_partner") > F.col("tile"))
        .select("cell", right_tile_id, F.col("prints").alias("left"))
        .join(right_tiles.hint("shuffle_hash"), ["cell", "partner"])
    )
    self_pairs = tiles.select(
        F.col("prints").alias("left"), F.col("prints").alias("right")
    )
    pairs = self_pairs.unionByName(cross_pairs.select("left", "right"))
    raw_edges = map_batches(
        pairs, partial(_compare_tiles, settings.radius), "node long, parent long"
    )
    edges = staged(raw_edges.distinct(), "links")
    drop_materialized(tiles)
    return edges


def _assign_components(docs: DataFrame, settings: SimHash) -> DataFrame:
    """Return each `key` with its `fingerprint`, row count (`rows`) and component's `first` key."""

    def fingerprint_batches(batches):
        for block in iter_blocks(batches, "text", BLOCK_BYTES):
            yield block["key"], compute_fingerprints(block["text"], settings)

    texts = select_key_and_text(docs)
    schema_ddl = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint long"
    fingerprints = staged(
        map_batches(texts, fingerprint_batches, schema_ddl), "fingerprints"
    )
    components = find_connected_components(
        find_near_duplicate_edges(
            fingerprints.select("fingerprint").distinct(), settings
        )
    )
    with_roots = (
        fingerprints.groupBy("key", "fingerprint")
        .agg(F.count("*").alias("rows"))
        .join(components, F.col("fingerprint") == F.col("node"), "left")
        .select(
            "key",
            "fingerprint",
            "rows",
            F.coalesce("parent", "fingerprint").alias("root"),
        )
    )
    # Materialize this side so adaptive query execution can split a join skewed by a huge component.
    min_keys = staged(
        with_roots.groupBy("root").agg(F.min("key").alias("first")), "first-members"
    )
    members = staged(with_roots.join(min_keys, "root").drop("root"), "members")
    drop_materialized(fingerprints, components, min_keys)
    return members


def _cell_masks(settings: SimHash) -> list[int]:
    """Return a signed 64-bit mask for each combination of key blocks."""
    n_blocks = settings.radius + settings.key_blocks
    block_masks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = [
        sum(selected) for selected in combinations(block_masks, settings.key_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Group fingerprints by `cell` and `tile`, recording the last tile within popcount range."""
    fingerprint = F.col("fingerprint")
    radius = settings.radius
    masks = map(F.lit, _cell_masks(settings))
    cell = F.explode(
        F.array(*(F.xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in masks))
    )
    bucketed = fingerprints.select(
        fingerprint, F.bit_count(fingerprint).alias("ones"), cell.alias("cell")
    )

    def count_between(lower: int, upper: int):
        popcount_window = Window.partitionBy("cell").orderBy("ones")
        return F.sum("count").over(popcount_window.rangeBetween(lower, upper))

    layout = (
        bucketed.groupBy("cell", "ones")
        .count()
        .withColumns(
            {
                "nearby": count_between(-radius, radius),
                "before": count_between(Window.unboundedPreceding, 0) - F.col("count"),
                "reach": count_between(Window.unboundedPreceding, radius) - 1,
            }
        )
        .filter(F.col("nearby") > 1)
    )
    # Use a hash instead of a rank among equal popcounts to avoid sorting a cell in one task.
    position = F.col("before") + F.pmod(F.xxhash64(fingerprint), F.col("count"))
    return (
        bucketed.join(layout, ["cell", "ones"])
        .groupBy("cell", F.floor(position / settings.tile_size).alias("tile"))
        .agg(
            F.collect_list(fingerprint).alias("prints"),
            F.floor(F.max("reach") / settings.tile_size).alias("last_partner"),
        )
    )


def _compare_tiles(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    left_matches = []
    right_matches = []
    n_buffered = 0
    for batch in batches:
        for left, right in zip(_rows(batch["left"]), _rows(batch["right"])):
            hamming_distances = np.bitwise_count(
                (left[:, None] ^ right).view(np.uint64)
            )
            i, j = np.nonzero(hamming_distances <= radius)
            left_matches.append(left[i])
            right_matches.append(right[j])
            n_buffered += len(i)
            if n_buffered >= _EDGE_BATCH_SIZE:
                yield compute_local_components(
                    np.concatenate(left_matches), np.concatenate(right_matches)
                )
                left_matches = []
                right_matches = []
                n_buffered = 0
    if n_buffered:
        yield compute_local_components(
            np.concatenate(left_matches), np.concatenate(right_matches)
        )


def _rows(tiles: pa.ListArray) -> Iterator[np.ndarray]:
    values = tiles.values.to_numpy()
    return (
        values[start:end] for start, end in pairwise(tiles.offsets.to_numpy().tolist())
    )
