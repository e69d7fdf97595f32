"""NumPy views of Arrow text columns: bounded slices, words and their hashes.

Words are runs of characters other than space and the control characters tab
to carriage return. All work is on UTF-8 bytes, so a text of any length costs
a fixed number of bytes of memory per byte of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

# Odd multiplier of the rolling hash and its inverse modulo 2**64.
RADIX = 0x9E3779B97F4A7C15
RADIX_INVERSE = pow(RADIX, -1, 1 << 64)

WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each slice holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = byte_view(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its rows; a null has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(places, dtype=kind, count=len(texts) + 1 + texts.offset)[texts.offset:].astype(np.int64)
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return everything[offsets[0]:offsets[-1]], offsets - offsets[0]


# Bytes hashed at once. The tables of powers for such a block are kept; a longer span gets its own.
HASH_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _kept_powers(factor: int) -> np.ndarray:
    return _powers(factor, 2 * HASH_BYTES)


def _powers(factor: int, size: int) -> np.ndarray:
    steps = np.full(size, factor, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never run over the end of a row."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = WORD_BYTE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span (in order of start), equal for equal bytes wherever they stand."""
    found = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(starts, begin + HASH_BYTES))
        low, high = starts[first:last] - begin, ends[first:last] - begin
        size = int(high.max())
        up, down = (_kept_powers(f) if size < 2 * HASH_BYTES else _powers(f, size + 1) for f in (RADIX, RADIX_INVERSE))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((data[begin:begin + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        found[first:last] = mix((sums[high] - sums[low]) * down[low])
        first = last
    return found


def row_bounds(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For spans sorted by start, where the spans of each row begin and end."""
    return np.searchsorted(starts, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; by one sort, which suits short arrays."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def gather(source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``source`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return source[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]
