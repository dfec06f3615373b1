"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them.

A suffix is of type S if it is smaller than the next one, else of type L. The leftmost S suffixes of
each run of them are sorted by the substrings between them: induced sorting puts these in order, equal
ones get the same name, and the string of names is sorted the same way, recursively. From their
order that of all suffixes is induced in two scans.

A scan reads suffixes in order and puts the one before each into the next free place of its bucket.
Many are moved at once: up to the first place that is filled by the same move.
"""

from __future__ import annotations

import numpy as np


def _induce(order: np.ndarray, before: np.ndarray, free: np.ndarray) -> None:
    """Scan `order` (-1: open) and put the suffix before each one where `free` says for its first
    character. `before` has that character for every suffix, or -1 if it is not to be put."""
    at, step = 0, 256
    while at < len(order):
        chunk = order[at : at + step]
        end = at + len(chunk)
        first = before[chunk]
        source = np.flatnonzero(first >= 0)
        if len(source):
            first = first[source]
            by = np.argsort(first, kind="stable")
            first, source = first[by], source[by]
            starts = np.flatnonzero(first[1:] != first[:-1]) + 1
            rank = np.arange(len(first))
            rank[starts[0] if len(starts) else len(first) :] -= np.repeat(starts, np.diff(np.append(starts, len(first))))
            to = free[first] + rank
            reached = int(to.min())
            if reached < end:
                end = reached
                early = source < end - at
                first, source, to = first[early], source[early], to[early]
            order[to] = chunk[source] - 1
            free[first] = to + 1  # of one bucket's places the last one stays
        step = min(max(2 * (end - at), 64), 1 << 15)
        at = end


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of `text` (integers from 0) in order; a text's end comes before
    every character."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    # Short integers sort faster.
    text = text.astype(np.int16 if text.max() < 1 << 15 else np.int32)
    rises = np.zeros(n, np.int8)
    rises[:-1] = np.sign(text[1:] - text[:-1])
    rises[-1] = -1
    # Equal neighbours are of the type of what follows them.
    decided = np.where(rises != 0, np.arange(n), n)
    small = rises[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    ends = np.cumsum(np.bincount(text))
    heads = np.concatenate([[0], ends[:-1]])

    def character_before(wanted: np.ndarray) -> np.ndarray:
        # The last one stands for open places, -1.
        return np.concatenate([[text.dtype.type(-1)], np.where(wanted[:-1], text[:-1], text.dtype.type(-1)), [text.dtype.type(-1)]])

    before_large, before_small = character_before(~small), character_before(small)

    def induced(known: np.ndarray) -> np.ndarray:
        """All suffixes in order, given the leftmost small ones by their first character."""
        order = np.full(n, -1, np.int32)
        first = text[known]
        order[ends[first] - np.searchsorted(first, first, side="right") + np.arange(len(known))] = known
        free = heads.copy()
        order[free[text[-1]]] = n - 1
        free[text[-1]] += 1
        _induce(order, before_large, free)
        order[small[order] & (order >= 0)] = -1
        _induce(order[::-1], before_small, n - ends)
        return order

    if not len(leftmost):
        return induced(leftmost)
    order = induced(leftmost[np.argsort(text[leftmost], kind="stable")])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]
    # A substring goes up to the start of the next one; the last has no equal.
    length = np.zeros(n, np.int64)
    length[leftmost[:-1]] = np.diff(leftmost)
    a, b = ranked[:-1], ranked[1:]
    differs = (length[a] != length[b]) | (length[a] == 0)
    open_, k = np.flatnonzero(~differs), 0
    while len(open_):
        unlike = text[a[open_] + k] != text[b[open_] + k]
        differs[open_[unlike]] = True
        open_ = open_[~unlike & (length[a[open_]] > k)]
        k += 1
    names = np.zeros(n, np.int32)
    names[ranked[1:]] = np.cumsum(differs)
    if not differs.all():
        ranked = leftmost[suffix_array(names[leftmost])]
    return induced(ranked)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every start in `data` (bytes) how many bytes its suffix shares with the one before it in
    `order`; 0 for the first.

    Where the bytes before both starts agree, the value is one less than that of the start
    before, so only the others are compared."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    new = (previous <= 0) | (at == 0)
    new[~new] = data[at[~new] - 1] != data[previous[~new] - 1]
    # The first suffix shares nothing, nor does what follows from it.
    new |= np.concatenate([[True], previous[:-1] < 0])
    words = np.ndarray(n, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]).tobytes(), strides=(1,))
    shared = np.zeros(n, np.int64)
    open_ = np.flatnonzero(new & (previous >= 0))
    while len(open_):
        i, j = open_ + shared[open_], previous[open_] + shared[open_]
        inside = np.maximum(i, j) < n
        open_, i, j = open_[inside], i[inside], j[inside]
        unlike = words[i] ^ words[j]
        whole = unlike == 0
        shared[open_[whole]] += 8
        rest, unlike = open_[~whole], unlike[~whole]
        for _ in range(7):
            more = (unlike & np.uint64(255)) == 0
            rest, unlike = rest[more], unlike[more] >> np.uint64(8)
            shared[rest] += 1
        open_ = open_[whole]
    shared = np.minimum(shared, n - np.maximum(at, previous))
    source = np.maximum.accumulate(np.where(new, at, 0))
    return np.maximum(shared[source] - (at - source), 0)
