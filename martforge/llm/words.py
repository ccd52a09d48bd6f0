"""Vectorised word and shingle hashing over whole Arrow string columns.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z. A document's shingles
are its runs of five words, each as a 64-bit hash; a text with fewer words has one shingle, the whole
sequence. All work is done with numpy on the column's own byte buffer, a bounded slice at a time, so no
Python object is made per word and memory does not grow with the length of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_FOLD = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLD[65:91] = _FOLD[97:123]
_powers: dict[str, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and those of its inverse."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into those bytes) for slices of about SLICE_BYTES; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, raw[at[first]: at[last]], at[first: last + 1] - at[first]
        first = last


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more at the end)."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = _SPACE[raw]
    opens, closes = ~space, ~space
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    opens[1:] &= space[:-1] | edge[1:-1]
    closes[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and for each row the index of its first word."""
    starts, ends, rows = word_bounds(raw, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    up, down = _weights(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_FOLD[raw] * up, out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts]), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, and for each row the index of its first shingle."""
    counts = np.diff(rows)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.zeros(len(made) + 1, np.int64)
    np.cumsum(made, out=out[1:])
    if not len(words):
        return np.zeros(0, np.uint64), out
    long = np.zeros(len(words), np.uint64)
    n = max(0, len(words) - width + 1)
    for k in range(width):
        long[:n] = long[:n] * _BASE + words[k: k + n]
    starts = np.repeat(rows[:-1] - out[:-1], made) + np.arange(out[-1])
    hashes = long[starts]
    for k in range(1, width):  # whole texts of fewer words; the count is part of the hash
        short = np.flatnonzero(counts == k)
        if len(short):
            h = np.full(len(short), k, np.uint64)
            for j in range(k):
                h = h * _STEP + words[rows[short] + j]
            hashes[out[short]] = h
    return mixed(hashes), out


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """(row, its distinct shingle hashes in ascending order) for every row of the column."""
    for first, raw, offsets in text_slices(column):
        hashes, at = shingle_hashes(*word_hashes(raw, offsets), width)
        for i in range(len(at) - 1):
            own = np.sort(hashes[at[i]: at[i + 1]])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            yield first + i, own
