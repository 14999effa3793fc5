"""Stream VByte encoding of 32-bit integers, with separate control and data streams.

Each value takes one to four little-endian data bytes. Its length minus one is stored in two bits
of a control byte, lowest bits first (Lemire, Kurz and Rupp, 2018). One table lookup per control
byte gives four lengths, so decoding is branchless.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
# Lookup tables by control byte: the four values' start offsets, byte masks and total size.
_STARTS = (np.cumsum(_LENGTHS, axis=1) - _LENGTHS).astype(np.int64)
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype("<u4")
_SIZES = _LENGTHS.sum(axis=1, dtype=np.int64)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    codes = (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    byte_mask = _MASKS.take(control, axis=0).view(np.uint8).ravel() != 0
    return (
        control.tobytes(),
        groups.view(np.uint8).ravel().compress(byte_mask).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from the control and data bytes."""
    groups = np.frombuffer(control, np.uint8)
    sizes = _SIZES.take(groups)
    if len(groups) != control_size(count) or sizes.sum() != len(data):
        raise ValueError("the control bytes do not describe the data bytes")
    starts = (np.cumsum(sizes) - sizes)[:, None] + _STARTS.take(groups, axis=0)
    uint32_windows = np.ndarray(len(data), "<u4", data + bytes(4), strides=(1,))
    return (uint32_windows.take(starts) & _MASKS.take(groups, axis=0)).ravel()[:count]
