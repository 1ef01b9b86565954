"""A compressed full-text index (FM-index) over integer symbols, with batched pattern search."""

from collections.abc import Iterable, Iterator

import numpy as np

from flagfall.llm.arrays import sizes_to_offsets
from flagfall.llm.smaller_values import next_smaller, previous_smaller

_LOW_BIT_MASKS = (1 << np.arange(32)) - 1


class BitVector:
    """A bit vector with O(1) rank. Each word packs 32 bits and the count of preceding set bits."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(32 - len(bits) % 32, bool))
        words = np.packbits(padded, bitorder="little").view("<u4")
        prefix_counts = sizes_to_offsets(np.bitwise_count(words))
        self._words = prefix_counts[:-1] << 32 | words
        self.zeros = len(bits) - int(prefix_counts[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position (a rank query)."""
        words = self._words.take(positions >> 5)
        return (words >> 32) + np.bitwise_count(
            words & _LOW_BIT_MASKS.take(positions & 31)
        )


class WaveletTree:
    """A sequence stored as one bit vector per tree level, in wavelet matrix layout.

    Each level stably partitions the values by one bit, zeros first. `bit_positions` lists the bit
    used at each level.
    """

    def __init__(self, values: np.ndarray, bit_positions: Iterable[int]):
        self._levels = []
        for bit in bit_positions:
            is_set = (values & (1 << bit)) != 0
            self._levels.append((bit, BitVector(is_set)))
            values = np.append(values.compress(~is_set), values.compress(is_set))

    def descend(
        self, spans: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Map each span (a column of `spans`) down the tree along the path of its value.

        For each level, yields whether the path takes the 1-branch, the span in the 0-branch, and
        the span in the branch taken.
        """
        for bit, level in self._levels:
            is_set = (values & (1 << bit)) != 0
            ranks = level.ones_before(spans)
            zero_spans = spans - ranks
            spans = np.where(is_set, level.zeros + ranks, zero_spans)
            yield is_set, zero_spans, spans


class FMIndex:
    """A full-text index that stores neither the original texts nor their suffix array.

    It holds wavelet trees of the Burrows-Wheeler transform and of each suffix's owner, plus the
    longest common prefix (LCP) intervals that let a failed search fall back to a shorter match.
    Symbols and owners are small zero-based integers; `alphabet` and `n_owners` must also cover
    the values used in queries.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        owners: np.ndarray,
        alphabet: int,
        n_owners: int,
    ):
        text = np.insert(symbols.astype(np.int32) + 1, np.cumsum(sizes), 0)
        suffix_array, lcp = _build_suffix_array(text)
        self._size = len(text)
        # Starting from the lowest bit sorts the leaves by symbol, so a descent is an LF mapping.
        self._transform = WaveletTree(
            text[suffix_array - 1], range(alphabet.bit_length())
        )
        suffix_owners = np.repeat(owners.astype(np.int32), sizes + 1)[suffix_array]
        self._owners = WaveletTree(
            suffix_owners, reversed(range(n_owners.bit_length()))
        )
        self._common = lcp.astype(np.min_scalar_type(-1 - int(sizes.max())))
        self._intervals = np.array([previous_smaller(lcp), next_smaller(lcp)], np.int32)

    def matching_statistics(
        self, symbols: np.ndarray, sizes: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length per pattern position, among texts with a smaller owner.

        Runs backward search on all patterns in lockstep. If a match cannot be extended by the
        preceding symbol, it falls back to the enclosing LCP interval and is retried.
        """
        statistics = np.zeros(len(symbols), np.int32)
        offsets = sizes_to_offsets(sizes)
        starts, positions = offsets[:-1], offsets[1:] - 1
        lengths = np.zeros(len(sizes), np.int32)
        spans = np.repeat([[0], [self._size]], len(sizes), axis=1)
        while (active := positions >= starts).any():
            starts, positions, lengths, owners, spans = (
                state.compress(active, axis=-1)
                for state in (starts, positions, lengths, owners, spans)
            )
            extended = self._extend(spans, symbols[positions] + 1)
            found = extended[0] < extended[1]
            found[found] = self._has_owner_below(
                extended.compress(found, axis=1), owners[found]
            )
            needs_retry = ~found & (lengths > 0)
            spans = np.where(found, extended, spans)
            lengths += found
            spans[:, needs_retry], lengths[needs_retry] = self._enclosing(
                spans[:, needs_retry]
            )
            statistics[positions] = lengths
            positions -= ~needs_retry
        return statistics

    def _extend(self, spans: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step: return the span of each match with its symbol prepended."""
        *_, (_, _, leaf_spans) = self._transform.descend(spans, symbols)
        return leaf_spans

    def _has_owner_below(self, spans: np.ndarray, owners: np.ndarray) -> np.ndarray:
        found = np.zeros(len(owners), bool)
        for is_set, zero_spans, _ in self._owners.descend(spans, owners):
            found |= is_set & (zero_spans[0] < zero_spans[1])
        return found

    def _enclosing(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the enclosing LCP interval of each span and its common prefix length."""
        boundaries = np.where(self._common[spans[0]] >= self._common[spans[1]], *spans)
        return self._intervals[:, boundaries], self._common[boundaries]


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling. Each text ends in a 0 sentinel that never matches.

    Also returns the LCP array, padded with -1 at both ends.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(-size, 0), text)
    rank_tables = []
    while True:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        ranks = np.empty(size, np.int32)
        ranks[order] = sizes_to_offsets(sorted_keys[1:] != sorted_keys[:-1])
        if ranks[order[-1]] == size - 1:
            break
        prefix_length = 1 << len(rank_tables)
        rank_tables.append((prefix_length, ranks))
        keys = ranks.astype(np.int64) << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
    left, right = order[:-1].copy(), order[1:].copy()
    for prefix_length, ranks in reversed(rank_tables):
        step = prefix_length * (ranks[left] == ranks[right])
        left += step
        right += step
    return order, np.concatenate([[-1], left - order[:-1], [-1]])
