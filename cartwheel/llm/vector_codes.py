"""Compressing vectors to a code of a few bytes by product quantisation, in exact integers.

Components become integers, and vectors are cut into equal parts. Each part position has a codebook
of entries, refined in rounds: every part goes to its nearest entry, then each entry moves to the
mean of its parts.

Vectors are stored once, some thousand to a block, each dimension as a dictionary of its distinct
integers and a code for each vector. A round tabulates the squared differences of every distinct
integer to all entries, so that a part's distances are gathered from the tables and added up. Only
the entries' sums leave a task; their number depends on the vectors' width alone.

Vectors that are null or hold null or non-finite components are left out, as are those of another
length than the first one by id. Where the parts can't be equal, the first ones are longer by one.
Integers beyond 2**28 count as 2**28. Rows that share an id are vectors of their own, in order of
their components. No vectors give no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import embeddings
from cartwheel.session import new_run_dir

_SCALE, _FAR = 4096, 1 << 28
# Components in a block, which bounds a task's arrays.
_IN_BLOCK = 1 << 21


def to_integers(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x.astype(np.float64) * _SCALE), -_FAR, _FAR).astype(np.int64)


@dataclass
class Block:
    """Vectors by dimension: `values` are its distinct integers, `codes` each vector's place in them."""

    values: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Block:
        found = [np.unique(column, return_inverse=True) for column in vectors.T]
        return cls([values for values, _ in found], np.stack([codes for _, codes in found]).astype(np.uint32))

    def nearest(self, entries: np.ndarray, dimensions: range) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, of equal ones the first, and its squared distance."""
        distance = np.zeros((self.codes.shape[1], len(entries)), np.int64)
        for k, d in enumerate(dimensions):
            distance += ((self.values[d][:, None] - entries[:, k]) ** 2)[self.codes[d]]
        entry = distance.argmin(axis=1)
        return entry, distance[np.arange(len(entry)), entry]

    def sums(self, entry: np.ndarray, entries: int, dimensions: range) -> np.ndarray:
        """For each entry how many parts it has, then the sum of each of their components."""
        out = [np.bincount(entry, minlength=entries)]
        for d in dimensions:
            size = len(self.values[d])
            out.append(np.bincount(entry * size + self.codes[d], minlength=entries * size).reshape(entries, size) @ self.values[d])
        return np.stack(out, axis=1)


def part_ranges(width: int, parts: int) -> list[range]:
    cuts = [width // parts * k + min(k, width % parts) for k in range(parts + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    step = max(_IN_BLOCK // max(width, 1), 1)
    for batch in batches:
        for part in (batch.slice(at, step) for at in range(0, len(batch), step)):
            flat = part.column(2).flatten().to_numpy(zero_copy_only=False)
            block = Block.of(to_integers(flat.reshape(len(part), width)))
            columns = [pa.array([part.column(k).to_pylist()], pa.list_(part.schema.field(k).type)) for k in range(2)]
            values = pa.array([[v.tobytes() for v in block.values]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([*columns, values, pa.array([block.codes.tobytes()])], names=["ids", "labels", "values", "codes"])


def _read(batch: pa.RecordBatch) -> Iterator[tuple[Block, pa.Array, pa.Array]]:
    for k in range(len(batch)):
        values = [np.frombuffer(v, np.int64) for v in batch.column("values")[k].as_py()]
        ids = batch.column("ids")[k].values
        codes = np.frombuffer(batch.column("codes")[k].as_py(), np.uint32).reshape(len(values), len(ids))
        yield Block(values, codes), ids, batch.column("labels")[k].values


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """The codes of `vectors` (vec_id, embedding, label) and each part's codebook. The codes have
    vec_id, label, code (the nearest entry of every part, two hexadecimal digits each) and error, the
    squared distance to them."""
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(finite)
    first = [r["embedding"] for r in usable.orderBy("vec_id", "embedding").limit(1).collect()]
    width = len(first[0]) if first else 0
    usable = usable.where(F.size("embedding") == width)
    starts = usable.orderBy("vec_id", "embedding").limit(entries).collect()
    start = to_integers(np.array([r["embedding"] for r in starts], np.float64).reshape(len(starts), width))
    ranges = part_ranges(width, parts)
    books = [start[:, r.start : r.stop] for r in ranges]
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}

    path = new_run_dir(spark, "vector_blocks")
    layout = f"ids array<{types['vec_id']}>, labels array<{types['label']}>, values array<binary>, codes binary"
    usable.mapInArrow(lambda batches: _blocks(batches, width), layout).write.parquet(path)
    blocks = spark.read.schema(layout).parquet(path)

    for _ in range(rounds if len(start) else 0):

        def assigned(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros(0, np.int64)
            for batch in batches:
                for block, _, _ in _read(batch):
                    found = [block.sums(block.nearest(book, r)[0], len(book), r).ravel() for book, r in zip(books, ranges)]
                    total = np.concatenate(found) + (total if len(total) else 0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

        sums = blocks.mapInArrow(assigned, "place int, value long").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place")
        flat, at, moved = np.array([r["value"] for r in sums.collect()], np.int64), 0, []
        for book in books:
            own = flat[at : at + len(book) * (book.shape[1] + 1)].reshape(len(book), -1)
            at += own.size
            moved.append(np.where(own[:, :1] > 0, own[:, 1:] // np.maximum(own[:, :1], 1), book))
        books = moved

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, labels in _read(batch):
                found = [block.nearest(book, r) for book, r in zip(books, ranges)]
                codes = ["".join(map("{:02x}".format, row)) for row in np.stack([entry for entry, _ in found], axis=1).tolist()]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(codes, pa.string()), pa.array(sum(d for _, d in found))], names=["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(coded, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compress all embeddings to 8 parts of 16 entries: vec_id, code, error, label_error (the error of
    all vectors with the same label) and codebooks_sha256."""
    codes, books = compress(embeddings(spark, sf_dir))
    path = new_run_dir(spark, "vector_codes")
    codes.write.parquet(path)
    codes = spark.read.schema(codes.schema).parquet(path)
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
