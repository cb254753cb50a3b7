"""Words, lines and shingles of many texts at once, as hashes in numpy arrays.

Arrow hands a task its texts as one run of UTF-8 bytes with offsets. The
functions here work on that run directly, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15 | 1
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= _MIX[0]
    x ^= x >> np.uint64(27)
    x *= _MIX[1]
    x ^= x >> np.uint64(31)
    return x


#: A random value per byte, and the same with A-Z taken as a-z.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: Space, tab, newline, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``SLICE_BYTES`` in each.

    One text longer than that forms a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).fill_null("" if pa.types.is_string(batch.column(column).type) else b"")
        ends = np.cumsum([0, *np.diff(offsets_of(sizes))])
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def offsets_of(array: pa.Array) -> np.ndarray:
    """Byte offsets of a string or binary array into its data buffer."""
    large = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    kind = np.int64 if large else np.int32
    if not len(array):
        return np.zeros(1, dtype=np.int64)
    whole = np.frombuffer(array.buffers()[1], dtype=kind)
    return whole[array.offset : array.offset + len(array) + 1].astype(np.int64)


def bytes_of(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array in one run, and each text's borders in it.

    A null text has no bytes.
    """
    if array.null_count:
        array = array.fill_null("" if pa.types.is_string(array.type) else b"")
    borders = offsets_of(array)
    data = array.buffers()[2] if len(array) else None
    if data is None or borders[-1] == borders[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(array) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[borders[0] : borders[-1]], borders - borders[0]


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def prefix_hash(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running hash of the bytes, from which ``span_hash`` takes any substring."""
    up, _ = _POWERS.get(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:-1], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """64-bit hash of every substring ``[start, end)``; equal bytes, equal hash.

    Slices take substrings at consecutive places, which is faster.
    """
    _, down = _POWERS.get(len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * down[starts])


@dataclass
class Words:
    """The words of a run of texts: borders, hashes and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray


def words_of(data: np.ndarray, borders: np.ndarray, fold_case: bool = True) -> Words:
    """Words are runs of bytes other than white space (space and tab to return)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(borders), dtype=np.int64))
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = borders[:-1][np.diff(borders) > 0]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    last = borders[1:][np.diff(borders) > 0] - 1
    finishes[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    prefix = prefix_hash(data, FOLDED_VALUES if fold_case else BYTE_VALUES)
    return Words(starts, ends, span_hash(prefix, starts, ends), np.searchsorted(starts, borders))


def shingles_of(words: Words, size: int) -> Iterator[np.ndarray]:
    """The set of ``size``-word shingles of each text, as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    h = words.hashes
    joined = np.zeros(max(0, len(h) - size + 1), dtype=np.uint64)
    for k in range(size):
        joined = joined * _NEXT + h[k : k + len(joined)]
    joined = mixed(joined)
    for a, b in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist()):
        if b - a >= size:
            yield np.unique(joined[a : b - size + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for x in h[a:b]:
                whole = np.uint64((int(whole) * int(_NEXT) + int(x)) & 0xFFFFFFFFFFFFFFFF)
            yield mixed(np.array([whole]))
        else:
            yield np.zeros(0, dtype=np.uint64)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's long."""
    return np.ascontiguousarray(x).view(np.int64)
