"""Text columns as numpy arrays: bytes, words, and hashes of any span of them.

The functions work on one Arrow batch at a time and never build a Python
string per word, so a task's memory follows ``SLICE_BYTES``, not its input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that one step of numpy work takes; a longer document is a step of its own.
SLICE_BYTES = 1 << 20

# Bytes that separate words: space and the ASCII controls tab to carriage return.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False

# Lower-cases ASCII letters; then letters, digits and everything beyond ASCII make up plain words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
PLAIN_BYTES = np.zeros(256, dtype=bool)
PLAIN_BYTES[0x30:0x3A] = PLAIN_BYTES[0x61:0x7B] = PLAIN_BYTES[0x80:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 - 0x15 + 0x1D)  # odd, and 5 modulo 8
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string column; row i is ``data[offsets[i]:offsets[i + 1]]``, null an empty row."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about ``limit`` bytes of text, each with its text as arrays."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        data, ends = column_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            to = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
            to = min(to, batch.num_rows)
            yield batch.slice(row, to - row), data[ends[row] : ends[to]], ends[row : to + 1] - ends[row]
            row = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``n`` of each at least."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``codes[start:end]`` for arrays of spans; equal spans have equal hashes."""
    up, down = _powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = WORD_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, first)``: byte span of every word, and the index of each row's first word (one more at the end)."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    word = inside[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads] = word[heads]
    closes[tails] = word[tails]
    start = np.flatnonzero(opens)
    return start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours; one entry per full window."""
    if len(values) < width:
        return values[:0]
    low, size = values, 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``start .. start + length``, one range after the other."""
    total = int(length.sum())
    before = np.cumsum(length) - length
    return np.arange(total) - np.repeat(before - start, length)
