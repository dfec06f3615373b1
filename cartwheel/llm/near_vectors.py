"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random by three rounds of sign flips and fast Hadamard transforms; the
corner of the cross-polytope next to it (its largest coordinate and that one's sign) is its hash.
A bucket joins the corners of as many rotations as keep buckets at some hundred vectors whatever
the input's size. In every table a vector goes into the buckets of its two likeliest first
corners, and each bucket's pairs are verified by their exact cosine.

Large buckets are cut into tiles that are compared in tasks of their own, so a very common vector
never gathers in one task; only counts and a spanning set of links leave a tile. Equal vectors
are compared once.

Vectors that are null, empty, zero, or hold null or non-finite components are linked with
nothing, as are vectors of different lengths. Rows that share a vec_id are vectors of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.tables import embeddings
from cartwheel.llm.wordhash import mix
from cartwheel.session import ensure_checkpoint_dir

_PROBES, _BUCKET, _TILE = 2, 100, 1500


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Walsh-Hadamard transform of each row; their length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """A random rotation, the same for equal seeds; pads rows with zeros to a power of two."""
    width = 1 << max(x.shape[1] - 1, 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        x = hadamard(x * sign)
    return x


def likeliest_corners(x: np.ndarray, probes: int) -> np.ndarray:
    """The `probes` corners nearest to each row, as 2 * axis + (1 if negative)."""
    probes = min(probes, x.shape[1])
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :probes]
    return 2 * axes + (np.take_along_axis(x, axes, 1) < 0)


def bucket_plan(vectors: int, width: int) -> tuple[list[int], int]:
    """How many coordinates each of a bucket's corners is chosen from, and how many tables give
    two vectors at cosine 0.9 a common bucket all but once in two thousand."""
    widths, buckets, chance = [width], 2 * width, 0.8
    while buckets * _BUCKET < vectors and len(widths) < 8:
        more = min(width, 1 << max(math.ceil(math.log2(vectors / _BUCKET / buckets)) - 1, 0))
        widths.append(more)
        buckets *= 2 * more
        chance *= 0.75 if more <= 8 else 0.5
    return widths, math.ceil(math.log(0.0005) / math.log(1 - chance))


def bucket_codes(x: np.ndarray, vectors: int) -> np.ndarray:
    """The buckets of each row: _PROBES for every table, in order within the table."""
    widths, tables = bucket_plan(vectors, 1 << max(x.shape[1] - 1, 1).bit_length())
    out = []
    for table in range(tables):
        code = np.full((len(x), 1), table << 20 | x.shape[1], np.uint64)
        for level, width in enumerate(widths):
            turned = rotate(x, table * 16 + level)[:, :width]
            code = mix(code * np.uint64(0x9E3779B97F4A7C15) + likeliest_corners(turned, 1 if level else _PROBES).astype(np.uint64))
        out.append(np.sort(code, axis=1))
    return np.concatenate(out, axis=1).view(np.int64)


def _first_shared(codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first bucket that is in both rows' lists, for pairs of rows that share one."""
    shared = np.zeros(len(a), np.int64)
    open_ = np.ones(len(a), bool)
    for table in range(0, codes.shape[1], _PROBES):
        theirs = codes[b, table : table + _PROBES]
        for k in range(table, table + _PROBES):
            hit = open_ & (codes[a, k][:, None] == theirs).any(axis=1)
            shared[hit] = codes[a[hit], k]
            open_ &= ~hit
    return shared


def _tile_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of one tile: for each linked vector, how many others it is linked with here and in
    no earlier bucket, and the vector that stands for its linked group."""
    x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side, keys, copies = rows["side"].to_numpy(), rows["key"].to_numpy(), rows["copies"].to_numpy()
    codes, bucket = np.stack(rows["codes"].to_numpy()), rows["bucket"].iloc[0]
    one, other = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    i, j = np.nonzero(x[one] @ x[other].T >= least) if len(one) and len(other) else (one[:0], other[:0])
    a, b = one[i], other[j]
    if len(one) == len(rows):  # a block against itself
        a, b = a[a < b], b[a < b]
    count, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for at in range(0, len(a), 100_000):
        p, q = a[at : at + 100_000], b[at : at + 100_000]
        new = _first_shared(codes, p, q) == bucket
        np.add.at(count, p[new], copies[q[new]])
        np.add.at(count, q[new], copies[p[new]])
    before = None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        group = group[group]
    linked = np.zeros(len(rows), bool)
    linked[a] = linked[b] = True
    return pd.DataFrame({"key": keys[linked], "links": count[linked], "peer": keys[group[linked]]})


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """For every row of `vectors` (vec_id, embedding): vec_id, n_links, how many other vectors
    have at least this cosine with it, component_id, the smallest vec_id it is linked with,
    directly or through others, and kept, whether that is its own."""
    ensure_checkpoint_dir(vectors.sparkSession)
    kind = vectors.schema["embedding"].dataType.simpleString()
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    # 0.0 and -0.0 are equal but hash apart.
    plain = F.transform("embedding", lambda v: v + F.lit(0).cast("float"))
    keyed = vectors.select("vec_id", F.when(usable, F.xxhash64(plain)).alias("key"), F.col("embedding").alias("vector")).checkpoint()
    nodes = keyed.where("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    total = keyed.count()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").to_numpy(zero_copy_only=False)
            lengths = np.array([len(v) for v in rows])
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                codes = bucket_codes(np.stack([rows[k] for k in own]).astype(np.float64), total)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(own)).columns, pa.array(list(codes), pa.list_(pa.int64()))], names=[*batch.schema.names, "codes"])

    coded = nodes.mapInArrow(hashed, f"key long, vector {kind}, copies long, codes array<long>").checkpoint()
    spread = coded.select("key", F.explode(F.array_distinct("codes")).alias("bucket"))
    sizes = spread.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    # A bucket of b blocks has tiles (i, j), i <= j < b; a vector of block k is in those with k.
    blocks = F.ceil(F.col("members") / _TILE).cast("int")
    tile = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(
        F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j"),
        F.when(k == F.col("block"), 2).when(F.col("block") < k, 0).otherwise(1).alias("side"),
    ))
    tiled = (
        spread.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
        .select("key", "bucket", F.explode(tile).alias("tile")).join(coded, "key")
        .select("bucket", "tile.i", "tile.j", "tile.side", "key", "vector", "copies", "codes")
    )
    found = tiled.groupBy("bucket", "i", "j").applyInPandas(lambda rows: _tile_links(rows, cosine), "key long, links long, peer long")
    # Each vector's counts and the few groups it was seen in.
    found = found.groupBy("key", "peer").agg(F.sum("links").alias("links")).checkpoint()
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("key").alias("a"), F.col("peer").alias("b"))).toDF("key", "group")
    first = keyed.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    first = first.join(groups, "key", "left").join(counts, "key", "left").withColumn("group", F.coalesce("group", "key")).checkpoint()
    named = first.join(first.groupBy("group").agg(F.min("first_id").alias("component")), "group").select("key", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.9, linked: vec_id, n_links, component_id, kept."""
    return near_vectors(embeddings(spark, sf_dir), cosine=0.9)
