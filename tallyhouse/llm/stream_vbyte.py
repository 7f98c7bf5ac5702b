"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per 32-bit integer.

Lengths are stored separately from the data, four per control byte. Decoding is branchless: a
lookup table maps each control byte to the output positions of its data bytes.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, a mask of which of the 16 bytes of its four little-endian values are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_length(count: int) -> int:
    return (count + 3) // 4


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned integers and return (control bytes, data bytes)."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = np.zeros(4 * control_length(len(values)), np.uint8)
    for threshold in (0xFF, 0xFFFF, 0xFFFFFF):
        extra_bytes[: len(values)] += values > threshold
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = values.view(np.uint8).compress(_stored_byte_mask(control, len(values)))
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` integers from the control and data bytes produced by `encode`."""
    output = np.zeros(4 * count, np.uint8)
    positions = np.flatnonzero(
        _stored_byte_mask(np.frombuffer(control, np.uint8), count)
    )
    output[positions] = np.frombuffer(data, np.uint8)
    return output.view("<u4")
