"""Word-level substring deduplication using one compressed FM-index per shard.

Each shard indexes the passages that a later document might duplicate, then queries the index
with the passages that might duplicate an earlier document. Backward search computes their
matching statistics, and every position whose match reaches the window length is reported.
`flagfall.llm.passages` partitions the corpus into these shards.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from flagfall.llm.arrays import (
    SPACE,
    SymbolSequences,
    sizes_to_offsets,
    concat_ranges,
    split_at,
    split_words,
)
from flagfall.llm.fm_index import FMIndex
from flagfall.llm.frames import unwrap_rows
from flagfall.llm.passages import (
    WindowSearch,
    remove_byte_ranges,
    owner_ranges,
    remove_duplicate_passages,
)

_WORD_RE = re.compile(rb"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class WordSearch(WindowSearch):
    """Finds duplicate sequences of `window` words using each shard's FM-index."""

    window: int = 50
    anchor: int = 12
    shard_windows: int = 1 << 18

    def split(self, texts: pa.Array) -> SymbolSequences:
        return split_words(texts)

    def numbers(self, symbols: SymbolSequences) -> np.ndarray:
        words, codes = symbols.distinct()
        word_bytes = words.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))[
            codes
        ]

    def repeated(self, data: np.ndarray, passages: np.ndarray) -> np.ndarray:
        window_counts = passages["windows"].astype(np.int64)
        sizes = window_counts + self.window - 1
        owner_ids, owner_ranks = np.unique(passages["owner"], return_inverse=True)
        min_ranks, max_ranks = owner_ranges(passages["anchor"], owner_ranks)
        is_indexed = owner_ranks < max_ranks
        is_query = owner_ranks > min_ranks
        is_duplicate = np.repeat(is_query, window_counts)
        if not is_query.any():
            return is_duplicate
        words, codes = split_at(
            data, np.array([0, len(data)]), data == SPACE
        ).distinct()

        def select_passages(
            mask: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return codes[np.repeat(mask, sizes)], sizes[mask], owner_ranks[mask]

        index = FMIndex(
            *select_passages(is_indexed), alphabet=len(words), n_owners=len(owner_ids)
        )
        match_lengths = index.matching_statistics(*select_passages(is_query))
        starts = concat_ranges(
            sizes_to_offsets(sizes[is_query])[:-1], window_counts[is_query]
        )
        is_duplicate[is_duplicate] = match_lengths[starts] >= self.window
        return is_duplicate

    def without(self, text: bytes, spans: list[tuple[int, int]]) -> bytes:
        offsets = [*map(re.Match.start, _WORD_RE.finditer(text)), len(text)]
        return remove_byte_ranges(
            text, [(offsets[start], offsets[end]) for start, end in spans]
        )


def remove_repeated_passages(
    docs: DataFrame, search: WordSearch = WordSearch()
) -> DataFrame:
    """Remove every sequence of `search.window` words that occurs in a document with a smaller id.

    Words are split on ASCII whitespace and must match exactly; the whitespace itself is ignored.
    Adds `n_words`, `removed` (the maximal word ranges, as `start` and `end`) and `kept_text`,
    which preserves the formatting of the remaining text. The first document containing a sequence
    keeps it. Matches are computed on the original input and never span documents.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other.
    Rows with a null id are excluded from matching. Output columns replace existing columns with
    the same name.
    """
    return unwrap_rows(
        remove_duplicate_passages(docs, search),
        n_words=F.col("n_symbols"),
        removed=F.col("removed"),
        kept_text=F.col("kept").cast("string"),
    )
