"""Vectorised work on the UTF-8 bytes of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Odd 64-bit multiplier of the polynomial byte hash.
_BASE = np.uint64(0x9E3779B97F4A7C15)


def flat_utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column as one byte array and its n + 1 offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[ends[0] : ends[-1]], ends - ends[0]


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width``-byte string of ``data``, by its start; equal strings have equal hashes."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    part, size, power = data.astype(np.uint64) + np.uint64(1), 1, np.array([_BASE])
    out, done = None, 0
    while True:
        if width & size:
            if out is None:
                out = part.copy()
            else:
                out = out[: len(data) - done - size + 1] * power + part[done : done + len(data) - done - size + 1]
            done += size
        if done == width:
            break
        part = part[: len(part) - size] * power + part[size:]
        power = power * power
        size *= 2
    out = out[:n]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (``np.minimum`` or ``np.maximum``) over every run of ``width`` values, by its start."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return choose(values[: len(values) - rest], values[rest:]) if rest else values
