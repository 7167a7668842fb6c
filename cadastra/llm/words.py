"""Words of whole text columns as numpy arrays.

Texts arrive as Arrow string arrays.  Their bytes are looked at in place, so a
batch of thousands of texts costs a few array operations, not a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Words are what stands between these characters.
WHITE_SPACE = byte_set(b"\x20\x09\x0a\x0b\x0c\x0d")
#: All ASCII characters but letters; other scripts' characters count as letters.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False
#: As above, with digits as part of words.
NOT_ALPHANUMERIC = NOT_LETTERS.copy()
NOT_ALPHANUMERIC[list(b"0123456789")] = False
#: Lower-cases A-Z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive pieces of a column holding about ``limit`` bytes each, with the
    row each starts at.  Nulls become empty texts; a longer text stands alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        to = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield row, texts.slice(row, to - row)
        row = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large-string column without nulls and each text's bounds in them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not data.size:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The string column whose texts lie between the bounds of ``data``."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)))


@dataclass
class Words:
    """The words of a piece of a column, in order."""

    first: np.ndarray  #: number of the first word of each text, and the number of all words
    index: np.ndarray  #: each word's place in ``distinct``
    distinct: pa.Array  #: the different words

    @property
    def text(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word."""
        own = (xxhash.xxh3_64_intdigest(w, seed) for w in self.distinct.to_pylist())
        return np.fromiter(own, np.uint64, len(self.distinct))[self.index]


def split(texts: pa.Array, between: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """The words of each text: its longest runs without a byte of ``between``."""
    data, bounds = utf8(texts)
    inside = ~between[data]
    if lower:
        data = LOWER[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    lengths = np.diff(np.append(np.cumsum(inside)[starts] - 1 if len(starts) else starts,
                                np.count_nonzero(inside)))
    ends = np.concatenate([[0], np.cumsum(lengths)])
    encoded = strings(data[inside], ends).dictionary_encode()
    return Words(np.searchsorted(starts, bounds), encoded.indices.to_numpy(), encoded.dictionary)


#: Scripts written without blanks, with their punctuation, as first and last code points: Thai and Lao, Burmese,
#: Khmer, Chinese and Japanese, full-width signs, rare Chinese characters.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
            (0xF900, 0xFAFF), (0xFF00, 0xFF9F), (0x20000, 0x3FFFF)]


def set_apart(texts: pa.Array) -> pa.Array:
    """The texts with blanks around each character of a script written without them."""
    data, bounds = utf8(texts)
    starts = np.flatnonzero(data >= 0xE0)
    if not len(starts):
        return texts
    size = 3 + (data[starts] >= 0xF0)
    code = (data[starts] & np.where(size == 3, 15, 7)).astype(np.int64)
    for k in range(1, 4):
        code = np.where(k < size, code << 6 | data[np.minimum(starts + k, len(data) - 1)] & 63, code)
    own = np.zeros(len(starts), bool)
    for low, high in UNSPACED:
        own |= (code >= low) & (code <= high)
    if not own.any():
        return texts
    at = np.sort(np.concatenate([starts[own], (starts + size)[own]]))
    return strings(np.insert(data, at, 32), bounds + np.searchsorted(at, bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly over all 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring values, by its start."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k:k + count])
    return out


def whole_runs(first: np.ndarray, size: int) -> np.ndarray:
    """Starts of the runs of ``size`` words that lie within one text."""
    count = max(0, int(first[-1]) - size + 1)
    keep = np.ones(count, bool)
    for back in range(1, size):
        cut = first[1:-1] - back
        keep[cut[(cut >= 0) & (cut < count)]] = False
    return np.flatnonzero(keep)
