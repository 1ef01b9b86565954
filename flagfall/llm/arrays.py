"""Ragged arrays stored as flat NumPy arrays: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `columns` are constant."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    is_boundary[[0, size]] = True
    return np.flatnonzero(is_boundary)


def balanced_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices of similar weight. Only its last row can push a slice over `limit`."""
    prefix_sums = sizes_to_offsets(weights)
    total = max(int(prefix_sums[-1]), 1)
    boundaries = run_offsets(prefix_sums[:-1] * -(-total // limit) // total).tolist()
    return map(slice, boundaries, boundaries[1:])


def unpack(
    array: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array into `dtype` values and offsets. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into an Arrow binary array with one element per row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per row of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def append_terminator(array: pa.Array, terminator: bytes) -> pa.Array:
    """Cast each element to binary and append `terminator`, treating nulls as empty."""
    return pc.binary_join_element_wise(
        array.cast(pa.binary()).fill_null(b""), b"", terminator
    )


class SymbolSequences(NamedTuple):
    """Texts represented as sequences of symbols, such as words.

    Symbol `i` is `data[bounds[i]:bounds[i + 1]]`, and text `t` consists of the symbols from
    `rows[t]` (inclusive) to `rows[t + 1]` (exclusive).
    """

    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the symbols, returning the distinct values and each symbol's index."""
        encoded = pack(self.data, self.bounds).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_at(
    data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
) -> SymbolSequences:
    """Split texts into symbols after each byte `i` where `split_mask[i]` is true."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1 : len(split_mask) + 1] = split_mask
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    return SymbolSequences(data, offsets, np.searchsorted(offsets, text_offsets))


def split_words(texts: pa.Array) -> SymbolSequences:
    """Split texts on ASCII whitespace into words, each with exactly one trailing space."""
    data, text_offsets = unpack(append_terminator(texts, b" "))
    is_whitespace = (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
    ends_word = is_whitespace & ~np.roll(is_whitespace, 1)
    words = np.where(is_whitespace, np.uint8(SPACE), data)[ends_word | ~is_whitespace]
    offsets = np.append(0, np.flatnonzero(words == SPACE) + 1)
    return SymbolSequences(
        words, offsets, np.searchsorted(np.flatnonzero(ends_word), text_offsets)
    )


def expand_codes(ids: pa.Array, codes: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Look up the list `ids[code]` for each symbol and concatenate the lists per text."""
    ids_per_symbol = ids.take(codes)
    return to_list_array(
        ids_per_symbol.values, ids_per_symbol.offsets.to_numpy()[row_offsets]
    )
