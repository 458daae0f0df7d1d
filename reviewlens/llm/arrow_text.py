"""Vectorised word handling over Arrow text columns.

Texts are read as the bytes of the Arrow buffers, a bounded run of rows at a
time, so that numpy handles all words of a run at once and memory stays small
however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier has an inverse modulo 2**64, which lets the hash of any
# span be cut out of one running sum over the buffer.
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def text_runs(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 512
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, row offsets) of consecutive runs of rows; null texts are empty.

    A run ends before ``max_bytes`` or ``max_rows``; one longer text is a run of
    its own.
    """
    filled = pc.fill_null(texts, "").cast(pa.large_binary())
    rows = len(filled)
    if not rows:
        return
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset : filled.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_rows, rows)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def byte_set(chars: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with the bytes of A-Z lower-cased and all others as they are."""
    return data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))


WHITE_SPACE = byte_set(b" \t\n\r\x0b\x0c")
# ASCII characters that are no letters; every byte of a non-ASCII character counts as a letter.
NOT_LETTERS = byte_set(bytes(b for b in range(128) if not chr(b).isalpha()))


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of bytes that are no separators."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = ~(inside[1:] & inside[:-1])
    breaks |= edge
    starts = np.flatnonzero(inside & breaks[:-1])
    ends = np.flatnonzero(inside & breaks[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def span_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as one value; spans are in order and do not overlap."""
    if not len(starts):
        return pa.array([], pa.large_binary())
    edges = np.column_stack([starts, ends]).ravel().astype(np.int64)
    spans = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return spans.take(pa.array(np.arange(0, len(edges) - 1, 2)))


class SpanHasher:
    """64-bit hashes of spans of one buffer; equal bytes have equal hashes."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        if len(SpanHasher._powers) < size:
            SpanHasher._powers = _powers_of(_MULTIPLIER, size)
            SpanHasher._inverses = _powers_of(_INVERSE, size)
        self._sums = np.zeros(size, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


def _powers_of(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)
