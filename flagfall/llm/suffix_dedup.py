"""Byte-exact substring deduplication using suffix arrays and longest previous factors (LPF).

The LPF of a position is its longest match in an earlier document. In suffix order, the best such
match on either side is the nearest suffix from an earlier document. The LPF array is therefore
computed from the previous and next smaller positions and a range minimum query over the longest
common prefix (LCP) array up to each. `flagfall.llm.passages` partitions the corpus into the
shards indexed here.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import SymbolSequences, sizes_to_offsets, concat_ranges, unpack
from flagfall.llm.frames import unwrap_rows
from flagfall.llm.passages import (
    WindowSearch,
    remove_byte_ranges,
    remove_duplicate_passages,
)
from flagfall.llm.smaller_values import next_smaller, previous_smaller, range_minima


@dataclass(frozen=True)
class ByteSearch(WindowSearch):
    """Finds duplicate substrings of `window` bytes using each shard's suffix array."""

    window: int = 50
    anchor: int = 24
    shard_windows: int = 1 << 18

    def split(self, texts: pa.Array) -> SymbolSequences:
        data, row_offsets = unpack(texts)
        return SymbolSequences(
            data, np.arange(len(data) + 1, dtype=np.int32), row_offsets
        )

    def numbers(self, symbols: SymbolSequences) -> np.ndarray:
        return symbols.data

    def repeated(self, data: np.ndarray, passages: np.ndarray) -> np.ndarray:
        window_counts = passages["windows"].astype(np.int64)
        starts = concat_ranges(
            sizes_to_offsets(window_counts + self.window - 1)[:-1], window_counts
        )
        doc_ranks = np.repeat(
            np.unique(passages["owner"], return_inverse=True)[1], window_counts
        )
        return (
            longest_previous_factors(data, starts, doc_ranks, self.window)
            == self.window
        )

    def without(self, text: bytes, spans: list[tuple[int, int]]) -> bytes:
        return remove_byte_ranges(text, spans)


def remove_repeated_bytes(
    docs: DataFrame, search: ByteSearch = ByteSearch()
) -> DataFrame:
    """Remove every substring of `search.window` UTF-8 bytes found in a document with a smaller id.

    Adds `n_bytes`, `removed` (the maximal byte ranges, as `start` and `end`) and `kept_bytes`,
    which is binary because a removal can split a multibyte character. The first document
    containing a substring keeps all of its occurrences. Matches are computed on the original input
    and never span documents.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other.
    Rows with a null id are excluded from matching. Output columns replace existing columns with
    the same name.
    """
    return unwrap_rows(
        remove_duplicate_passages(docs, search),
        n_bytes=F.col("n_symbols"),
        removed=F.col("removed"),
        kept_bytes=F.col("kept"),
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes.

    Returns the sort order and the LCP array, where entry `i` is the common prefix length of sorted
    suffixes `i - 1` and `i`. The LCP array is padded with a zero at both ends.
    """
    prefixes = sliding_window_view(data, depth)[starts].view(f"S{depth}").ravel()
    order = np.argsort(prefixes)
    sorted_prefixes = prefixes[order].view(np.uint8).reshape(-1, depth)
    mismatches = np.ones((len(order) - 1, depth + 1), bool)
    mismatches[:, :depth] = sorted_prefixes[1:] != sorted_prefixes[:-1]
    lcp = np.zeros(len(order) + 1, np.min_scalar_type(depth))
    lcp[1:-1] = mismatches.argmax(axis=1)
    return order, lcp


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, doc_ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest match length in a lower-ranked document, capped at `depth`."""
    order, lcp = build_suffix_array(data, starts, depth)
    doc_ranks = doc_ranks[order]
    next_positions = np.arange(1, len(order) + 1)
    lpf = np.empty(len(order), lcp.dtype)
    lpf[order] = np.maximum(
        range_minima(lcp, previous_smaller(doc_ranks) + 1, next_positions),
        range_minima(lcp, next_positions, next_smaller(doc_ranks) + 1),
    )
    return lpf
