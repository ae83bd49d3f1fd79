"""Vectorised text kernels for Arrow string columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit polynomials of the bytes, mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GAPS = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15 | 1
_SLICE_BYTES = 1 << 20

_IS_GAP = np.zeros(256, bool)
_IS_GAP[list(GAPS)] = True
_BYTES = np.arange(1, 257, dtype=np.uint64)
_WORD_BYTES = np.where(_IS_GAP, 0, _BYTES).astype(np.uint64)
_LOWER_BYTES = _WORD_BYTES.copy()
_LOWER_BYTES[65:91] = _WORD_BYTES[97:123]
_LINE_BYTES = _BYTES.copy()
_LINE_BYTES[10] = 0


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << max(20, (n - 1).bit_length())
            self.up, self.down = (np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about a megabyte: first row, end row, bytes and
    the offsets of each row in them. A null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which words begin; no word crosses rows."""
    inside = ~_IS_GAP[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    return np.flatnonzero(begins)


def span_hashes(values: np.ndarray, starts: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of the values from each start to the next one; zeros do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers.reach(len(values))
    return mix(np.add.reduceat(values * powers.up[: len(values)], starts) * powers.down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, powers: Powers, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of the first word of each row (and
    the end). ``lower`` reads A-Z as a-z."""
    starts = word_starts(data, offsets)
    hashes = span_hashes((_LOWER_BYTES if lower else _WORD_BYTES)[data], starts, powers)
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a row, and the rows' firsts.

    A row with fewer words, but at least one, has its whole sequence as one."""
    counts = np.diff(first)
    full = np.maximum(counts - width + 1, 0)
    n = np.where(full > 0, full, np.minimum(counts, 1))
    rows_first = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(first[:-1] - rows_first[:-1], n) + np.arange(rows_first[-1])
    end = np.repeat(first[1:], n)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = at + k < end
        word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(there, mix(out * np.uint64(_BASE) + word), out)
    return out, rows_first


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest value of each window, by windows of doubling length."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def word_counts(column: pa.Array) -> pa.Array:
    """Words of each text."""
    counts = [np.diff(np.searchsorted(word_starts(data, offsets), offsets)) for _, _, data, offsets in texts(column)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())
