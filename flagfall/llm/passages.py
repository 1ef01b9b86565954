"""Sharded passage deduplication: find every window that also occurs in an earlier document.

A corpus does not fit in one index, and searching every shard for every document is quadratic, so
shards are partitioned by content. A window's anchor is its minimizer, the smallest hash of its
n-grams, and consecutive windows with the same anchor form a passage. Identical windows have the
same anchor, so partitioning passages by anchor sends all copies of a window to the same index:

1. Pack documents into blocks and count each block's anchors. Passages whose anchor occurs in no
   other document cannot match, so their text is never sent to a shard.
2. Index each block's own passages first. This resolves later copies locally, so even a text that
   makes up a third of the corpus is emitted only once per block.
3. Shuffle the remaining windows to their shards and index one shard at a time. If an anchor is
   too frequent for one shard (a hot key), its windows are partitioned by their own hashes.
4. Join the duplicate windows back to their blocks and remove them.

Hashes are used only for routing. Duplicates are always confirmed by an index on the actual symbols.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.errors import InputError
from flagfall.llm.arrays import (
    SymbolSequences,
    sizes_to_offsets,
    balanced_slices,
    to_list_array,
    pack,
    concat_ranges,
    run_offsets,
    unpack,
)
from flagfall.llm.frames import wrap_rows, staged
from flagfall.llm.tasks import (
    BLOCK_BYTES,
    iter_blocks,
    map_batches,
    map_groups,
    ship_library,
)
from flagfall.storage.scratch import drop_materialized

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_BATCH_SIZE = 1 << 15
_EMIT_BATCH_SIZE = 1 << 20
_MAX_PASSAGE_WINDOWS = 64
# An anchor is identified by its bucket and a 32-bit tag, so even a full bucket has few collisions.
_BUCKET_ANCHORS = 1 << 20
# Passage record: position of its first window in the block, window count, document ID and anchor.
PASSAGE_DTYPE = np.dtype(
    [("start", "<i4"), ("windows", "<i2"), ("owner", "<i8"), ("anchor", "<u4")]
)
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "<u8"), ("crowded", "?")])
_RUN_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4")])
_RESULT_SCHEMA = (
    "n_symbols long, removed array<struct<start: long, end: long>>, kept binary"
)


@dataclass(frozen=True)
class WindowSearch(ABC):
    """A strategy for splitting text into symbols and finding duplicate windows of length `window`.

    The other settings affect only performance. A longer `anchor` reduces chance matches, which
    matters in a large corpus, but produces shorter passages with more overlap. Each index holds
    about `shard_windows` windows, and each block about `block_bytes` of text.
    """

    window: int
    anchor: int
    shard_windows: int
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window:
            raise InputError(
                "an anchor needs at least one symbol and has to fit in the window"
            )

    @property
    def passage_windows(self) -> float:
        """The expected number of windows per passage."""
        return (self.window - self.anchor + 2) / 2

    @abstractmethod
    def split(self, texts: pa.Array) -> SymbolSequences:
        """Split the texts into symbols."""

    @abstractmethod
    def numbers(self, symbols: SymbolSequences) -> np.ndarray:
        """Encode each symbol as an unsigned integer that is consistent across tasks."""

    @abstractmethod
    def repeated(self, data: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Return a mask of the passages' windows that also occur in a passage with a smaller owner.

        `data` holds the concatenated symbol bytes of the passages.
        """

    @abstractmethod
    def without(self, text: bytes, spans: list[tuple[int, int]]) -> bytes:
        """Return the text with the given symbol ranges removed."""


def remove_duplicate_passages(docs_df: DataFrame, search: WindowSearch) -> DataFrame:
    """Return wrapped documents with `n_symbols`, `removed` symbol ranges and `kept` bytes."""
    blocks_df = staged(
        map_batches(
            wrap_rows(docs_df),
            partial(_pack_blocks, search),
            "block long, symbols long, rows binary",
        ),
        "blocks",
    )
    estimated_passages = _sum_column(blocks_df, "symbols") / search.passage_windows
    buckets = max(1, math.ceil(estimated_passages / _BUCKET_ANCHORS))
    anchor_counts_df = map_batches(
        blocks_df,
        partial(_emit_anchor_counts, search, buckets),
        "bucket long, block long, tags binary, passages binary, owners binary",
    )
    shared_anchors_df = staged(
        map_groups(
            anchor_counts_df,
            "bucket",
            partial(_find_shared_anchors, search),
            "block long, found binary, passages long",
        ),
        "shared-anchors",
    )
    estimated_windows = (
        _sum_column(shared_anchors_df, "passages") * search.passage_windows
    )
    shards = max(1, math.ceil(estimated_windows / search.shard_windows))
    passages_df = map_batches(
        _join_block_findings(blocks_df, shared_anchors_df, "inner"),
        partial(_emit_shard_passages, search, buckets, shards),
        "shard long, block long, passages binary, data binary, settled binary",
    )
    duplicates_df = staged(
        map_groups(
            passages_df,
            "shard",
            partial(_search_shard, search),
            "block long, found binary",
        ),
        "repeated-windows",
    )
    drop_materialized(shared_anchors_df)
    ship_library(docs_df.sparkSession)
    schema = wrap_rows(docs_df).schema.toDDL()
    return _join_block_findings(blocks_df, duplicates_df, "left").mapInArrow(
        partial(_remove_spans_from_blocks, search), f"{schema}, {_RESULT_SCHEMA}"
    )


def _sum_column(rows: DataFrame, col_name: str) -> int:
    return rows.agg(F.sum(col_name)).first()[0] or 0


def _join_block_findings(
    blocks_df: DataFrame, findings_df: DataFrame, how: str
) -> DataFrame:
    """Join each block to the list of its `found` values, which is bounded by the block size."""
    grouped_df = findings_df.groupBy("block").agg(
        F.collect_list("found").alias("found")
    )
    return blocks_df.join(grouped_df, "block", how)


class _Block:
    """The documents in one block. A window is identified by the position of its first symbol."""

    def __init__(self, search: WindowSearch, rows: pa.StructArray):
        fields = {
            field.name.lower(): values
            for field, values in zip(rows.type, rows.flatten())
        }
        self.search = search
        self.rows = rows
        self.texts = fields["text"]
        self.symbols = search.split(self.texts)
        self.has_id = fields["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        self.ids = fields["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()

    @classmethod
    def load(cls, search: WindowSearch, payload: pa.BinaryScalar) -> "_Block":
        return cls(
            search, pa.ipc.open_stream(payload.as_buffer()).read_next_batch()["row"]
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.symbols.rows, positions, side="right") - 1

    def anchored_runs(
        self, symbol_codes: np.ndarray, buckets: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and anchor of each run of windows with the same anchor."""
        window_size = self.search.window
        ngram_size = self.search.anchor
        sizes = np.diff(self.symbols.rows)
        n_windows = np.maximum(sizes - window_size + 1, 0) * self.has_id
        is_window = np.repeat(
            np.tile([True, False], len(sizes)),
            np.stack([n_windows, sizes - n_windows], 1).ravel(),
        )
        runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for batch_start in range(
            0, len(symbol_codes) - window_size + 1, _HASH_BATCH_SIZE
        ):
            hashes = _ngram_hashes(
                symbol_codes[
                    batch_start : batch_start + _HASH_BATCH_SIZE + window_size - 1
                ],
                ngram_size,
            )
            minimizers = _sliding_minima(hashes, window_size - ngram_size + 1)
            offsets = run_offsets(
                minimizers, is_window[batch_start : batch_start + len(minimizers)]
            )
            is_valid = is_window[batch_start + offsets[:-1]]
            starts = offsets[:-1][is_valid]
            runs.append(
                (batch_start + starts, np.diff(offsets)[is_valid], minimizers[starts])
            )
        starts, sizes, minimizers = map(np.concatenate, zip(*runs))
        return starts, sizes, _mix_bits(minimizers) % np.uint64(buckets << 32)

    def passages(
        self, positions: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted windows into passages. Returns the passages and their full-width anchors."""
        indices = np.arange(len(positions))
        offsets = run_offsets(anchors, positions - indices, self.text_of(positions))
        index_in_run = indices - np.repeat(offsets[:-1], np.diff(offsets))
        first_indices = np.flatnonzero(index_in_run % _MAX_PASSAGE_WINDOWS == 0)
        passages = np.empty(len(first_indices), PASSAGE_DTYPE)
        passages["start"] = positions[first_indices]
        passages["windows"] = np.diff(first_indices, append=len(positions))
        passages["owner"] = self.ids[self.text_of(positions[first_indices])]
        passages["anchor"] = anchors[first_indices]
        return passages, anchors[first_indices]

    def spell(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the passages and their offsets."""
        starts = self.symbols.bounds[passages["start"]]
        ends = self.symbols.bounds[
            passages["start"] + passages["windows"] + self.search.window - 1
        ]
        return self.symbols.data[
            concat_ranges(starts, ends - starts)
        ], sizes_to_offsets(ends - starts)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 29)) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> 32)


def _ngram_hashes(symbol_codes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of length `size` by repeatedly doubling the hashed width."""
    hashes, width = symbol_codes.astype(np.uint64), 1
    while width < size:
        step = min(width, size - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + hashes[step:]
        )
        width += step
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _sliding_minima(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def owner_ranges(
    anchors: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each passage, return the min and max owner among passages with the same anchor."""
    _, first_indices, group_ids = np.unique(
        anchors, return_index=True, return_inverse=True
    )
    owners = np.ascontiguousarray(owners)
    min_owners = owners[first_indices]
    max_owners = owners[first_indices]
    np.minimum.at(min_owners, group_ids, owners)
    np.maximum.at(max_owners, group_ids, owners)
    return min_owners[group_ids], max_owners[group_ids]


def _pack_blocks(
    search: WindowSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    base_block_id = TaskContext.get().partitionId() << 32
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for index, block in enumerate(
        iter_blocks(map(_with_text, batches), "text", search.block_bytes)
    ):
        rows = block.select(["row"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
            stream.write_batch(rows)
        n_symbols = search.split(block["text"]).rows[-1]
        yield [base_block_id + index], [n_symbols], [sink.getvalue().to_pybytes()]


def _with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    names = [field.name.lower() for field in batch["row"].type]
    return batch.append_column("text", batch["row"].field(names.index("text")))


def _emit_anchor_counts(
    search: WindowSearch, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield anchor tags, passage counts and owner counts (capped at 2) per block and bucket."""
    for batch in batches:
        for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
            block = _Block.load(search, payload)
            starts, _, anchors = block.anchored_runs(
                search.numbers(block.symbols), buckets
            )
            order = np.argsort(anchors)
            doc_indices = block.text_of(starts)[order]
            group_offsets = run_offsets(anchors[order])
            group_starts = group_offsets[:-1]
            is_shared = np.minimum.reduceat(
                doc_indices, group_starts
            ) < np.maximum.reduceat(doc_indices, group_starts)
            anchors = anchors[order[group_starts]]
            bucket_ids = (anchors >> 32).astype(np.int64)
            bucket_offsets = run_offsets(bucket_ids)
            yield (
                bucket_ids[bucket_offsets[:-1]],
                np.full(len(bucket_offsets) - 1, block_id),
                pack(anchors.astype(np.uint32), bucket_offsets),
                pack(np.diff(group_offsets).astype(np.int32), bucket_offsets),
                pack(is_shared + np.uint8(1), bucket_offsets),
            )


def _find_shared_anchors(search: WindowSearch, bucket: pa.Table) -> tuple:
    """Return this bucket's anchors that occur in more than one document, grouped by block."""
    tags, block_offsets = unpack(bucket["tags"], np.uint32)
    passage_counts, _ = unpack(bucket["passages"], np.int32)
    owner_counts, _ = unpack(bucket["owners"])
    group_ids = np.unique(tags, return_inverse=True)[1]
    shared_indices = np.flatnonzero(np.bincount(group_ids, owner_counts)[group_ids] > 1)
    estimated_windows = (
        np.bincount(group_ids, passage_counts)[group_ids[shared_indices]]
        * search.passage_windows
    )
    shared_anchors = np.empty(len(shared_indices), _SHARED_ANCHOR_DTYPE)
    shared_anchors["anchor"] = (
        np.uint64(bucket["bucket"][0].as_py() << 32) | tags[shared_indices]
    )
    shared_anchors["crowded"] = estimated_windows > search.shard_windows / 2
    block_offsets = np.searchsorted(shared_indices, block_offsets)
    totals = np.diff(sizes_to_offsets(passage_counts[shared_indices])[block_offsets])
    has_shared = totals > 0
    return (
        bucket["block"].filter(has_shared),
        pack(shared_anchors, block_offsets).filter(has_shared),
        totals[has_shared],
    )


def _emit_shard_passages(
    search: WindowSearch, buckets: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the passages to search, per block and shard.

    Duplicate runs already resolved within a block are passed through one shard as `settled`.
    """
    compressor = zstandard.ZstdCompressor()
    for batch in batches:
        for block_id, payload, findings in zip(
            batch["block"].to_pylist(), batch["rows"], batch["found"]
        ):
            block = _Block.load(search, payload)
            positions, anchors = _find_candidate_windows(
                block, unpack(findings.values, _SHARED_ANCHOR_DTYPE)[0], buckets
            )
            is_duplicate = _find_duplicates_in_block(
                block, block.passages(positions, anchors)[0]
            )[positions]
            local_runs, _ = _group_into_runs(positions[is_duplicate])
            yield [block_id % shards], [block_id], [None], [None], [
                local_runs.tobytes()
            ]

            passages, anchors = block.passages(
                positions[~is_duplicate], anchors[~is_duplicate]
            )
            shard_ids = (_mix_bits(anchors) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard_ids, kind="stable")
            passages = passages[order]
            shard_ids = shard_ids[order]
            bytes_per_symbol = math.ceil(
                len(block.symbols.data) / block.symbols.rows[-1]
            )
            sizes = (
                passages["windows"].astype(np.int64) + search.window
            ) * bytes_per_symbol
            for chunk in balanced_slices(sizes, _EMIT_BATCH_SIZE):
                data, byte_offsets = block.spell(passages[chunk])
                shard_offsets = run_offsets(shard_ids[chunk])
                yield (
                    shard_ids[chunk][shard_offsets[:-1]],
                    np.full(len(shard_offsets) - 1, block_id),
                    pack(passages[chunk], shard_offsets),
                    [
                        *map(
                            compressor.compress,
                            np.split(data, byte_offsets[shard_offsets[1:-1]]),
                        )
                    ],
                    [None] * (len(shard_offsets) - 1),
                )


def _find_candidate_windows(
    block: _Block, shared_anchors: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of windows with a shared anchor and the hashes used as shard keys."""
    symbol_codes = block.search.numbers(block.symbols)
    starts, sizes, anchors = block.anchored_runs(symbol_codes, buckets)
    shared_anchors = shared_anchors[np.argsort(shared_anchors["anchor"])]
    sorted_anchors = np.ascontiguousarray(shared_anchors["anchor"])
    indices = np.searchsorted(sorted_anchors, anchors) % len(sorted_anchors)
    is_shared = sorted_anchors[indices] == anchors
    sizes = sizes[is_shared]
    positions = concat_ranges(starts[is_shared], sizes)
    shard_keys = np.repeat(anchors[is_shared], sizes)
    is_hot = np.repeat(shared_anchors["crowded"][indices[is_shared]], sizes)
    hot_positions = positions[is_hot]
    hashes = np.zeros(len(hot_positions), np.uint64)
    for offset in range(block.search.window):
        hashes = (
            hashes * np.uint64(_HASH_MULTIPLIER) + symbol_codes[offset:][hot_positions]
        )
    shard_keys[is_hot] = _mix_bits(hashes)
    return positions, shard_keys


def _find_duplicates_in_block(block: _Block, passages: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose window was found in an earlier document of the block."""
    min_owners, max_owners = owner_ranges(passages["anchor"], passages["owner"])
    passages = passages[min_owners < max_owners]
    passages = passages[np.argsort(passages["anchor"])]
    is_duplicate = np.zeros(block.symbols.rows[-1], bool)
    for chunk in balanced_slices(passages["windows"], block.search.shard_windows):
        chunk_passages = passages[chunk]
        chunk_mask = block.search.repeated(
            block.spell(chunk_passages)[0], chunk_passages
        )
        is_duplicate[
            concat_ranges(chunk_passages["start"], chunk_passages["windows"])
        ] = chunk_mask
    return is_duplicate


def _group_into_runs(
    positions: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of consecutive windows per group and their start indices in `positions`."""
    offsets = run_offsets(positions - np.arange(len(positions)), *group_keys)
    runs = np.empty(len(offsets) - 1, _RUN_DTYPE)
    runs["start"], runs["windows"] = positions[offsets[:-1]], np.diff(offsets)
    return runs, offsets[:-1]


def _search_shard(search: WindowSearch, shard: pa.Table) -> tuple:
    """Return this shard's runs of windows that occur in an earlier document, per block."""
    resolved = shard.filter(shard["settled"].is_valid())
    results = [
        (resolved["block"].combine_chunks(), resolved["settled"].combine_chunks())
    ]
    if len(resolved) < len(shard):
        results.append(
            _find_duplicate_runs(search, shard.filter(shard["settled"].is_null()))
        )
    return tuple(map(pa.concat_arrays, zip(*results)))


def _find_duplicate_runs(
    search: WindowSearch, shard: pa.Table
) -> tuple[pa.Array, pa.Array]:
    passages, row_offsets = unpack(shard["passages"], PASSAGE_DTYPE)
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, shard["data"].to_pylist())
    )
    is_duplicate = search.repeated(np.frombuffer(data, np.uint8), passages)
    block_ids = np.repeat(
        shard["block"].to_numpy(),
        np.diff(sizes_to_offsets(passages["windows"])[row_offsets]),
    )
    block_ids = block_ids[is_duplicate]
    runs, first_indices = _group_into_runs(
        concat_ranges(passages["start"], passages["windows"])[is_duplicate], block_ids
    )
    row_offsets = run_offsets(block_ids[first_indices])
    return pa.array(block_ids[first_indices[row_offsets[:-1]]]), pack(runs, row_offsets)


def _remove_spans_from_blocks(
    search: WindowSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload, findings in zip(batch["rows"], batch["found"]):
            block = _Block.load(search, payload)
            runs = (
                unpack(findings.values, _RUN_DTYPE)[0]
                if findings.is_valid
                else np.empty(0, _RUN_DTYPE)
            )
            starts, ends, offsets = _covered_spans(block, runs)
            texts = block.texts.cast(pa.binary()).fill_null(b"").to_pylist()
            spans = list(zip(starts.tolist(), ends.tolist()))
            for row in np.flatnonzero(np.diff(offsets)):
                texts[row] = search.without(
                    texts[row], spans[offsets[row] : offsets[row + 1]]
                )
            removed = to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
            )
            columns = [
                block.rows,
                np.diff(block.symbols.rows),
                removed,
                pa.array(texts, pa.binary()),
            ]
            yield pa.record_batch(
                columns, names=["row", "n_symbols", "removed", "kept"]
            )


def _covered_spans(
    block: _Block, runs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent runs into maximal symbol spans.

    Returns document-relative starts and ends, and the offsets that group the spans by document.
    """
    runs = runs[np.argsort(runs["start"])]
    starts = runs["start"].astype(np.int64)
    ends = starts + runs["windows"] + block.search.window - 1
    doc_indices = block.text_of(starts)
    span_offsets = run_offsets(doc_indices, np.cumsum(starts > np.roll(ends, 1)))
    doc_indices = doc_indices[span_offsets[:-1]]
    doc_starts = block.symbols.rows[doc_indices]
    row_offsets = np.searchsorted(doc_indices, np.arange(len(block.symbols.rows)))
    return (
        starts[span_offsets[:-1]] - doc_starts,
        ends[span_offsets[1:] - 1] - doc_starts,
        row_offsets,
    )


def remove_byte_ranges(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given byte ranges from `text`. The ranges must be in ascending order."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
