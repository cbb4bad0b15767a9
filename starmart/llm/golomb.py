"""Golomb-Rice coding of sorted 64-bit numbers, vectorised with numpy.

The gaps between neighbours are split at a power of two: the quotients are written in unary
and the remainders with a fixed number of bits, each in a stream of its own so that both can
be decoded without a loop over the values.
"""

from __future__ import annotations

import numpy as np

_STEP = 1 << 16  # values whose bits are spread out at a time


def _to_bits(values: np.ndarray, width: int) -> bytes:
    shifts = np.arange(width, dtype=np.uint64)
    parts = [((values[i : i + _STEP, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel() for i in range(0, len(values), _STEP)]
    return np.packbits(np.concatenate(parts)).tobytes() if parts and width else b""


def _from_bits(data: bytes, n: int, width: int) -> np.ndarray:
    out = np.zeros(n, np.uint64)
    if width:
        bits = np.unpackbits(np.frombuffer(data, np.uint8), count=n * width).reshape(n, width)
        for k in range(width):
            out |= bits[:, k].astype(np.uint64) << np.uint64(k)
    return out


def encode(values: np.ndarray, start: int) -> tuple[int, bytes, bytes]:
    """(remainder width, quotients, remainders) of ascending uint64 ``values`` >= ``start``."""
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=np.uint64(start))
    mean = max(1, (int(values[-1]) - start) // len(values))
    width = mean.bit_length() - 1
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    ends = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    return width, np.packbits(unary).tobytes(), _to_bits(gaps & np.uint64((1 << width) - 1), width)


def decode(n: int, start: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` values that :func:`encode` was given."""
    if not n:
        return np.empty(0, np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    return np.cumsum(gaps | _from_bits(remainders, n, width), dtype=np.uint64) + np.uint64(start)
