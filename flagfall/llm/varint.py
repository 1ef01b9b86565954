"""Variable-length encoding of 32-bit integers with separate control bytes (Stream VByte).

Each integer takes one to four little-endian data bytes. A control byte stores length - 1 for four
integers, the first in its lowest two bits. Data bytes have no continuation bit, so a whole array
can be decoded with one table lookup per control byte.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Maps each control byte to a mask of which of its four integers' 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[..., None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers and return their control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    lengths = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        lengths[: len(values)] += values >= 1 << bits
    control = np.bitwise_or.reduce(
        [lengths[i::4] << shift for i, shift in enumerate(_SHIFTS)]
    )
    return control, values.view(np.uint8).compress(
        _stored_byte_mask(control, len(values))
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` integers from the control and data bytes produced by `encode`."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[np.flatnonzero(_stored_byte_mask(control, count))] = data
    return values


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` integers."""
    return -(-count // 4)


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
