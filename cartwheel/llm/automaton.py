"""A minimal acyclic transducer from words to runs of token ids, kept in one file.

Words that end alike share their last states. Every arc carries how many words come before the
ones behind it, so the sum along a path is the word's number, and that number names its ids.
The compiled form is a handful of flat integer arrays; readers map the file into memory and look
up many words at once.
"""

from __future__ import annotations

import io
import mmap
import tempfile
from collections.abc import Iterable, Sequence

import numpy as np

_PARTS = ("arcs", "targets", "skips", "final", "bounds", "ids")
_ALIGN = 64


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile distinct, non-empty words with their ids."""
    entries = sorted(entries)
    known: dict[tuple, int] = {}  # finished states by what lies behind them
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    words_behind: list[int] = []

    def finish(final: bool, arcs: list[tuple[int, int]]) -> int:
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            words_behind.append(final + sum(words_behind[to] for _, to in arcs))
        return known[key]

    # The states along the latest word are still open: [is a word's end, arcs].
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], finish(final, arcs)))

    for word, _ in entries:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = finish(*path[0])

    arcs, targets, skips = [], [], []
    # State 0 is the root; the others keep their number, one up.
    number = lambda state: 0 if state == root else state + 1
    for state, (final, out) in enumerate(states):
        before = int(final)
        for byte, to in out:
            arcs.append(number(state) << 8 | byte)
            targets.append(number(to))
            skips.append(before)
            before += words_behind[to]
    order = np.argsort(np.array(arcs, np.int64))
    final = np.zeros(len(states) + 1, np.int64)
    for state, (is_final, _) in enumerate(states):
        final[number(state)] = is_final
    parts = [
        np.array(arcs, np.int64)[order], np.array(targets, np.int64)[order], np.array(skips, np.int64)[order], final,
        np.cumsum([0, *(len(ids) for _, ids in entries)]), np.array([i for _, ids in entries for i in ids], np.int64),
    ]
    out = io.BytesIO()
    out.write(np.array([len(p) for p in parts], np.int64).tobytes().ljust(_ALIGN, b"\0"))
    for part in parts:
        out.write(part.astype(np.int64).tobytes())
    return out.getvalue()


class Lexicon:
    """A compiled lexicon, mapped from a nameless temporary file that goes with the process."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        sizes, at = np.frombuffer(self._map, np.int64, len(_PARTS)), _ALIGN
        for name, size in zip(_PARTS, sizes):
            setattr(self, name, np.frombuffer(self._map, np.int64, int(size), at))
            at += int(size) * 8

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's number, or -1 where the lexicon lacks it."""
        lengths = np.array([len(w) for w in words], np.int64)
        found = np.full(len(words), -1, np.int64)
        if not len(words) or not len(self.arcs):
            return found
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        alive = np.flatnonzero(lengths > 0)
        state, number = np.zeros(len(alive), np.int64), np.zeros(len(alive), np.int64)
        step = 0
        while len(alive):
            arc = state << 8 | data[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known = self.arcs[at] == arc
            alive, at = alive[known], at[known]
            state, number = self.targets[at], number[known] + self.skips[at]
            step += 1
            ended = lengths[alive] == step
            whole = ended & (self.final[state] == 1)
            found[alive[whole]] = number[whole]
            alive, state, number = alive[~ended], state[~ended], number[~ended]
        return found

    def ids_of(self, number: int) -> bytes:
        """The ids of the word with this number, as 32-bit integers in a row."""
        return self.ids[self.bounds[number] : self.bounds[number + 1]].astype(np.int32).tobytes()
