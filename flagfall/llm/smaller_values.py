"""Vectorized all-nearest-smaller-values and range minimum queries."""

import numpy as np


def previous_smaller(keys: np.ndarray) -> np.ndarray:
    """Return the index of the previous strictly smaller key for each position, or -1 if none.

    Keys must be at least -1. Each position runs a backward exponential search until it reaches a
    range containing a smaller key, then a binary search within that range.
    """
    keys = keys.astype(np.int32)
    # `minima[i + 1]` is the minimum of the range ending at `i`. Index 0 is a stop sentinel.
    minima = np.append(np.int32(-2), keys)
    cursors = np.arange(len(keys))
    active, levels, length = cursors.copy(), [], 1
    while len(active):
        can_skip = minima[cursors[active]] >= keys[active]
        levels.append((minima, length, active.compress(~can_skip)))
        active = active.compress(can_skip)
        cursors[active] -= length
        minima = np.append(
            minima[:length], np.minimum(minima[length:], minima[:-length])
        )
        length *= 2
    bisecting = active
    for minima, length, stopped in reversed(levels):
        positions = cursors[bisecting]
        cursors[bisecting] = positions - length * (minima[positions] >= keys[bisecting])
        bisecting = np.append(bisecting, stopped)
    return cursors - 1


def next_smaller(keys: np.ndarray) -> np.ndarray:
    """Return the index of the next strictly smaller key for each position, or `len(keys)`."""
    return len(keys) - 1 - previous_smaller(keys[::-1])[::-1]


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:end]` for each range. Ranges must be non-empty."""
    minima = values[starts]
    pending = np.flatnonzero(ends - starts > 1)
    length = 1
    while len(pending):
        pending_starts = starts[pending]
        pending_ends = ends[pending]
        minima[pending] = np.minimum(
            values[pending_starts], values[pending_ends - length]
        )
        pending = pending.compress(pending_ends - pending_starts > 2 * length)
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return minima
