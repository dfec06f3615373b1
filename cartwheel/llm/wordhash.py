"""Vectorised word hashes of whole Arrow string columns.

Words are maximal runs of characters other than space and the ASCII controls tab to carriage
return, with A-Z lower-cased. A word's hash is a polynomial over its UTF-8 bytes modulo 2**64,
taken from one running sum over the batch, then mixed. It depends on nothing but the word, so
hashes agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Longest stretch of bytes hashed at once; bounds the temporary arrays, not the texts.
_STRETCH = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _STRETCH), _powers(_INVERSE, _STRETCH)


def slices(batch: pa.RecordBatch, column: int | str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """`batch` in runs of rows whose texts in `column` hold at most `most` bytes together; a
    longer text comes alone."""
    texts = batch.column(column)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        to = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")), at + 1)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes (UTF-8) of a string column without gaps, and each row's bounds in them (one more
    than the rows). A null reads as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for every text the index of its first word (one
    more than the texts). `between` marks the bytes that part words. A word never runs from one text
    into the next."""
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[1:-1]
    cuts = cuts[cuts < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = inside[cuts]
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums over at most 2**20 bytes, from which span_sums takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP[: len(data)], out=sums[1:])
    return sums


def span_sums(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial over the bytes of each span, not yet mixed."""
    return (sums[ends] - sums[starts]) * _DOWN[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        lo = starts[at]
        to = int(np.searchsorted(ends, lo + _STRETCH - 1, side="right"))
        if to <= at:  # one span longer than a stretch: hash its pieces, then their hashes
            cuts = np.arange(lo, ends[at], _STRETCH - 1)
            pieces = span_hashes(data, cuts, np.append(cuts[1:], ends[at]))
            folded = np.uint64(len(pieces))
            for piece in pieces:
                folded = mix(np.array([folded ^ piece]))[0]
            out[at] = folded
            at += 1
            continue
        out[at:to] = span_sums(byte_sums(data[lo : ends[to - 1]]), starts[at:to] - lo, ends[at:to] - lo)
        at = to
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and for every row the index of its first word
    (one more than the rows)."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    starts, ends, rows = word_bounds(data, bounds)
    return span_hashes(data, starts, ends), rows


def run_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `n` words within each row, and the rows' bounds in them. A row of
    fewer than `n` words, but at least one, gives one run: all its words."""
    counts = np.diff(rows)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    total = int(bounds[-1])
    first = np.repeat(rows[:-1] - bounds[:-1], runs) + np.arange(total)
    length = np.repeat(np.minimum(counts, n), runs)
    out = length.astype(np.uint64)
    for k in range(n):
        word = words[np.minimum(first + k, max(len(words) - 1, 0))] if total else words[:0]
        out = np.where(k < length, mix(out * np.uint64(0x9E3779B97F4A7C15) + word), out)
    return out, bounds
