"""Context-triggered piecewise fingerprints of documents, and their likeness.

A rolling hash of the last seven bytes decides where a text is cut, so an edit only moves the
cuts around it. Every piece gives one character of a signature. A cut has a level, the number of
low zero bits of its hash; a text is cut at the lowest level that leaves at most 63 cuts, and
once more at the next one, so texts whose levels differ by one can still be compared. Likeness is
one less the edit distance of two signatures of the same level over the longer one's length.

Null texts are read as empty; an empty text has an empty fingerprint, like only to itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import documents
from cartwheel.llm.wordhash import mix, slices, span_hashes, text_bytes
from cartwheel.session import ensure_checkpoint_dir

_WINDOW, _MOST_CUTS, _LEVELS = 7, 63, 48
_SIGNS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_SIGN_NUMBER = np.zeros(256, np.int64)
_SIGN_NUMBER[_SIGNS] = np.arange(64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _cut_levels(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes after which a text may be cut, and their levels (from 1)."""
    values = _BYTE_VALUES[data]
    rolling = values.copy()
    since = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, _WINDOW):
        seen = values[:-back] * np.uint64(0x9E3779B97F4A7C15 ** back % 2**64)
        rolling[back:] += np.where(since[back:] >= back, seen, np.uint64(0))
    rolling = mix(rolling)
    at = np.flatnonzero((rolling & np.uint64(1)) == 0)
    low = rolling[at]
    low &= ~low + np.uint64(1)  # the lowest set bit
    return at, np.minimum(np.log2(np.maximum(low, np.uint64(1)).astype(np.float64)).astype(np.int64), _LEVELS)


def fingerprints(texts: list[str]) -> list[str]:
    """Each text's fingerprint: level:signature:signature at the next level."""
    data, bounds = text_bytes(pa.array(texts, pa.large_string()))
    n = len(texts)
    at, levels = _cut_levels(data, bounds)
    owner = np.searchsorted(bounds, at, side="right") - 1
    per_level = np.bincount(owner * (_LEVELS + 2) + levels, minlength=n * (_LEVELS + 2)).reshape(n, -1)
    at_least = per_level[:, ::-1].cumsum(axis=1)[:, ::-1]
    level = np.maximum((at_least > _MOST_CUTS).sum(axis=1), 1)
    signatures = []
    for more in (0, 1):
        cuts = at[levels >= level[owner] + more] + 1
        ends = np.union1d(cuts, bounds[1:][np.diff(bounds) > 0])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        signs = _SIGNS[(span_hashes(data, starts, ends) & np.uint64(63)).astype(np.int64)].tobytes().decode()
        place = np.searchsorted(ends, bounds, side="right").tolist()
        signatures.append([signs[a:b] for a, b in zip(place, place[1:])])
    return [f"{k}:{a}:{b}" for k, a, b in zip(level.tolist(), *signatures)]


def edit_distances(one: list[str], other: list[str]) -> np.ndarray:
    """Edit distances between signatures of at most 64 characters, pair by pair. All columns of
    a pair's distance table lie in the bits of one word, and all pairs advance together."""
    n = len(one)
    sizes, steps = np.array([len(a) for a in one]), np.array([len(b) for b in other])
    match = np.zeros((n, 64), np.uint64)
    flat = np.frombuffer("".join(one).encode(), np.uint8)
    owner, place = np.repeat(np.arange(n), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    np.bitwise_or.at(match, (owner, _SIGN_NUMBER[flat]), np.uint64(1) << place.astype(np.uint64))
    text = np.zeros((n, max(steps.max(initial=0), 1)), np.int64)
    flat = np.frombuffer("".join(other).encode(), np.uint8)
    owner, place = np.repeat(np.arange(n), steps), np.arange(len(flat)) - np.repeat(np.cumsum(steps) - steps, steps)
    text[owner, place] = _SIGN_NUMBER[flat]

    last = np.uint64(1) << np.maximum(sizes - 1, 0).astype(np.uint64)
    up, down, distance = np.full(n, 2**64 - 1, np.uint64), np.zeros(n, np.uint64), sizes.copy()
    for k in range(steps.max(initial=0)):
        same = match[np.arange(n), text[:, k]]
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(horizontal | up), up & horizontal
        distance += np.where(k < steps, ((rise & last) != 0).astype(int) - ((fall & last) != 0), 0)
        rise, fall = (rise << np.uint64(1)) | np.uint64(1), fall << np.uint64(1)
        up, down = fall | ~(vertical | rise), rise & vertical
    return np.where(sizes == 0, steps, distance)


def likeness(one: list[str], other: list[str]) -> np.ndarray:
    """Likeness, 0 to 1, of fingerprints, pair by pair: 0 at levels too far apart."""
    pairs, owners = [], []
    for k, (a, b) in enumerate(zip(one, other)):
        (p, a0, a1), (q, b0, b1) = a.split(":"), b.split(":")
        step = int(p) - int(q)
        for x, y in {0: [(a0, b0), (a1, b1)], 1: [(a0, b1)], -1: [(a1, b0)]}.get(step, []):
            if x and y:
                pairs.append((x, y))
                owners.append(k)
    out = np.array([float(a == b) for a, b in zip(one, other)])
    if pairs:
        x, y = map(list, zip(*pairs))
        longest = np.maximum([len(a) for a in x], [len(b) for b in y])
        np.maximum.at(out, owners, 1 - edit_distances(x, y) / longest)
    return out


_FIELDS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(ids: list, texts: list[str], prints: list[str]) -> list[list]:
    """The columns of _FIELDS for every text but the last, each against the one after it."""
    halves = [len(t) // 2 for t in texts[:-1]]
    edited = [t[: len(t) - h] + after[:h] for t, h, after in zip(texts, halves, texts[1:])]
    edited_prints = fingerprints(edited)
    return [
        ids[:-1], [len(t) for t in texts[:-1]], [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        prints[:-1], edited_prints, likeness(prints[:-1], edited_prints).tolist(), likeness(prints[:-1], prints[1:]).tolist(),
    ]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of `docs` (doc_id, text), and the text in which its last half is
    replaced by the beginning of the next document, in descending order of doc_id (null last;
    rows that share it by their text's hash). The last document is followed by the first.

    Rows are sorted in ranges of doc_id, each read as a stream. A range's first and last texts
    are set aside, and those few neighbours are compared afterwards."""
    ensure_checkpoint_dir(docs.sparkSession)
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]
    names = [f.split()[0] for f in _FIELDS.split(", ")] + ["part", "end", "text"]
    record = lambda columns: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        edge = lambda i, text, end: record([[i], *[[None]] * 6, [part], [end], [text]])
        for batch in batches:
            for some in slices(batch, 1, 1 << 19):
                ids, texts = some.column(0).to_pylist(), [t or "" for t in some.column(1).to_pylist()]
                prints = fingerprints(texts)
                if last is None:
                    yield edge(ids[0], texts[0], "first")
                else:
                    ids, texts, prints = [last[0], *ids], [last[1], *texts], [last[2], *prints]
                if len(ids) > 1:
                    done = _compare(ids, texts, prints)
                    yield record([*done, *[[None] * len(done[0])] * 3])
                last = ids[-1], texts[-1], prints[-1]
        if last is not None:
            yield edge(*last[:2], "last")

    order = [F.desc("doc_id"), F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    done = ranged.mapInArrow(stream, f"{_FIELDS}, part int, end string, text string").checkpoint()

    # Ranges are numbered without their texts; each one's last text is followed by the next one's first.
    numbers = done.where("end = 'first'").select("part", (F.row_number().over(Window.orderBy("part")) - 1).alias("n"), F.count("*").over(Window.partitionBy()).alias("ranges"))
    before = numbers.select(F.col("part").alias("next_part"), F.pmod(F.col("n") - 1, "ranges").alias("n"))
    after = numbers.select("part", "n").join(before, "n").select("part", "next_part")
    firsts = done.where("end = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    edges = done.where("end = 'last'").select("part", "doc_id", "text").join(after, "part").join(firsts, "next_part").select("doc_id", "text", "next_text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts = [row["text"], row["next_text"]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(_compare([row["doc_id"], None], texts, fingerprints(texts)), types)], names=names[:7])

    return done.where("end is null").select(*names[:7]).union(edges.mapInArrow(compare, _FIELDS))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, held against an edited text and the next document."""
    return fingerprint_edits(documents(spark, sf_dir))
