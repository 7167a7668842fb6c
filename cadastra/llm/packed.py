"""Rows under 64-bit keys as compressed arrays, which tasks exchange by the million."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in ascending order and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], *(np.add.reduceat(v[order], first, axis=0) if len(keys) else v for v in values)


def pack(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Compress rows in ascending order of their keys.  Of each key only the difference to the
    one before is kept, with the bytes of equal rank side by side, as most high ones are zero."""
    order = np.argsort(keys)
    steps = np.diff(keys[order], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return zstandard.compress(
        len(keys).to_bytes(8, "little") + steps.T.tobytes() + b"".join(c[order].tobytes() for c in columns), 1)


def unpack(packed: bytes, *kinds) -> list[np.ndarray]:
    """The keys and columns of packed rows; ``kinds`` are the columns' types."""
    data = zstandard.decompress(packed)
    rows = int.from_bytes(data[:8], "little")
    steps = np.frombuffer(data, np.uint8, 8 * rows, 8).reshape(8, rows).T
    out, at = [np.cumsum(np.ascontiguousarray(steps).view(np.uint64)[:, 0], dtype=np.uint64)], 8 + 8 * rows
    for kind in map(np.dtype, kinds):
        out.append(np.frombuffer(data, kind, rows, at))
        at += rows * kind.itemsize
    return out


def by_shard(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The rows of each shard among ascending keys; their highest bits number it."""
    ends = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    for k, (a, b) in enumerate(zip([0, *ends], [*ends, len(keys)])):
        if b > a:
            yield k, slice(int(a), int(b))
