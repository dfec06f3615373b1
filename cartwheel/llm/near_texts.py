"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct runs of `n` words. Documents with equal sets are one node.
MinHash samples of each set serve twice: in bands they put similar sets into common buckets, and
folded into a bitmap of parities (an odd sketch) they tell, by the bits in which two sketches
differ, how similar two sets of one bucket are. Pairs that look similar enough are confirmed on
their full sets.

Within a bucket not all pairs are formed. First every member is held against one hub, another one
in each bucket and round; members of one linked group need no further link. Then the members
that are still outside their bucket's largest group are held against all others in it, in tiles: a
task compares some of them with some others, and only links leave it. There a set is sent as its
difference from one set of its place, which is small among near copies; two such differences
differ in just what the sets themselves differ in. So no link that a bucket shows, and that would
join two groups, is lost.

Null texts and texts without words have an empty set and are linked with nothing. Rows that share
a doc_id are documents of their own; a null doc_id never names a component that has another id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.tables import documents, packed
from cartwheel.llm.wordhash import mix, run_hashes, slices, word_hashes
from cartwheel.session import ensure_checkpoint_dir

# Bands of samples each: two sets at similarity 0.85 miss all buckets once in a million, at 0.8
# once in ten thousand.
BANDS, BAND_SAMPLES = 24, 5
SAMPLES, SKETCH_BITS = 720, 1024
_ROUNDS = 2
# About as many sets are compared in one place with as many others.
_TILE = 256
# Bytes of text hashed at once.
_TEXT_BYTES = 1 << 18
_seeds = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_FLIP, _TIMES = (_seeds[:SAMPLES] >> np.uint64(32)).astype(np.uint32), (_seeds[SAMPLES:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _distinct_runs(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct run hashes in order, and the texts' bounds in them."""
    words, rows = word_hashes(texts)
    runs, bounds = run_hashes(words, rows, n)
    sets = [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
    return np.concatenate([runs[:0], *sets]), np.cumsum([0, *map(len, sets)])


def _set_keys(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A key for each set; sets with equal keys are equal, but for 64-bit chance."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _samples(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash samples of non-empty sets, one row each."""
    short = (runs >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, SAMPLES), np.uint32)
    for k in range(SAMPLES):
        out[:, k] = np.minimum.reduceat((short ^ _FLIP[k]) * _TIMES[k], bounds[:-1])
    return out


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of samples into SKETCH_BITS parities, as 64-bit words."""
    place = np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(32)
    bit = (mix(samples + place) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flat = bit + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), -1), axis=1).view(np.int64)


def differing_bits(similarity: float) -> int:
    """The most bits in which the sketches of two sets of at least this similarity differ, save
    once in some hundred thousand pairs.

    Every sample in which the sets differ flips two bits at random. The number of such samples
    and the flips that meet each other both vary."""
    unlike = SAMPLES * (1 - similarity)
    alone = math.exp(-4 * unlike / SKETCH_BITS)
    expected = SKETCH_BITS / 2 * (1 - alone)
    spread = (2 * alone) ** 2 * unlike * similarity + SKETCH_BITS / 4 * (1 - alone**2) - 2 * unlike * alone**2
    return math.ceil(expected + 4.3 * math.sqrt(spread))


def sketch_documents(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, set_key, n_shingles, sketch and band keys of every document; a document without
    words has no set_key."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, _TEXT_BYTES):
                runs, bounds = _distinct_runs(part.column(1), n)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                keys = _set_keys(runs, bounds)
                sketches = np.zeros((len(part), SKETCH_BITS // 64), np.int64)
                bands = np.zeros((len(part), BANDS), np.int64)
                if len(full):
                    samples = _samples(runs, np.append(bounds[:-1][full], bounds[-1]))
                    sketches[full] = _odd_sketches(samples)
                    band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                    for k in range(BAND_SAMPLES):
                        band = mix(band * np.uint64(0x9E3779B97F4A7C15) + samples[:, k : BANDS * BAND_SAMPLES : BAND_SAMPLES])
                    bands[full] = band.view(np.int64)
                lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(keys, mask=sizes == 0), pa.array(sizes), lists(sketches), lists(bands)],
                    names=["doc_id", "set_key", "n_shingles", "sketch", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, set_key long, n_shingles long, sketch array<long>, bands array<long>")


def full_sets(docs: DataFrame, n: int) -> DataFrame:
    """set_key and the whole set, as sorted 64-bit hashes in a row."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, _TEXT_BYTES):
                runs, bounds = _distinct_runs(part.column(0), n)
                sets = [runs[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(_set_keys(runs, bounds)), pa.array(sets, pa.binary())], names=["set_key", "full_set"])

    return docs.select("text").mapInArrow(shingle, "set_key long, full_set binary")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of `pairs` (a, b, tile), those whose full sets share at least `percent` of their union.

    All pairs of a tile are compared in one place, to which each of their sets is sent once."""
    wanted = pairs.select("tile", F.explode(F.array("a", "b")).alias("set_key")).distinct()
    needed = wanted.join(sets, "set_key").select("tile", F.col("set_key").alias("a"), F.lit(None).cast("long").alias("b"), "full_set")
    rows = needed.union(pairs.select("tile", "a", "b", F.lit(None).cast("binary")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, {}
        for batch in batches:
            found = []
            for at, a, b, full in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                if at != tile:
                    tile, held = at, {}
                if b is None:
                    held[a] = np.frombuffer(full.as_py(), np.uint64)
                    continue
                merged = np.sort(np.concatenate([held[a], held[b]]), kind="stable")
                both = int(np.count_nonzero(merged[1:] == merged[:-1]))
                if 100 * both >= percent * (len(merged) - both):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in range(2)], names=["a", "b"])

    # A tile's sets come before its pairs.
    return rows.repartition("tile").sortWithinPartitions("tile", F.col("b").asc_nulls_first()).mapInArrow(compare, "a long, b long")


def _tile_candidates(rows: pa.Table, percent: int, most: int) -> pa.Table:
    """The members of one tile that look similar enough to one from the other side and group."""
    side, label, size = (rows[c].to_numpy() for c in ("side", "label", "size"))
    sketches = np.stack(rows["sketch"].to_numpy()).view(np.uint64)
    x, y = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    bits = np.zeros((len(x), len(y)), np.int64)
    for k in range(sketches.shape[1]):
        bits += np.bitwise_count(sketches[x, k][:, None] ^ sketches[y, k])
    a, b = size[x][:, None], size[y]
    alike = (bits <= most) & (label[x][:, None] != label[y]) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
    return rows.take(pa.array(np.concatenate([x[alike.any(axis=1)], y[alike.any(axis=0)]]))).drop_columns(["sketch"])


def _tile_links(rows: pa.Table, percent: int) -> pa.Table:
    """Links that join the groups of one tile, at most one for each of its members."""
    side, keys, size = (rows[c].to_numpy() for c in ("side", "key", "size"))
    parts = [np.frombuffer(d, np.uint64) for d in rows["difference"].to_pylist()]
    lengths = np.array([len(d) for d in parts])
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    distinct, codes = np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]), return_inverse=True)
    x = np.flatnonzero(side == 0)
    # An element of no set ends every row, so that none is empty.
    padded = np.insert(codes, bounds[1:], len(distinct))
    starts = bounds[:-1] + np.arange(len(parts))
    a, b = [], []
    for k in np.flatnonzero(side == 1):
        own = np.zeros(len(distinct) + 1, np.int64)
        own[codes[bounds[k] : bounds[k + 1]]] = 1
        common = np.add.reduceat(own[padded], starts)[x]
        unlike = lengths[x] + lengths[k] - 2 * common
        both, union = size[x] + size[k] - unlike, size[x] + size[k] + unlike  # twice each
        near = x[(100 * both >= percent * union) & (keys[x] != keys[k])]
        a.append(np.full(len(near), k)), b.append(near)
    a, b = (np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64) for c in (a, b))
    group, before = np.arange(len(rows)), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        group = group[group]
    joined = np.flatnonzero(group != np.arange(len(rows)))
    return pa.table({"a": keys[joined], "b": keys[group[joined]]})


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("full_set").to_pylist(), batch.column("hub_set").to_pylist())
        found = [np.setxor1d(np.frombuffer(own, np.uint64), np.frombuffer(hub, np.uint64), assume_unique=True).tobytes() for own, hub in pairs]
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("key"), pa.array(found, pa.binary())], names=["place", "key", "difference"])


def _outsider_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of the members (bucket, node, label) that are not of their bucket's largest group
    with all others in it. Buckets with the same largest group share most members, and so a place."""
    largest = members.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("place"))
    placed = members.join(largest, "bucket").groupBy("place", F.col("node.key").alias("key")).agg(
        F.first("label").alias("label"), F.first("node.size").alias("size"), F.first("node.sketch").alias("sketch")
    ).checkpoint()
    outside = F.col("label") != F.col("place")
    places = placed.groupBy("place").agg(
        F.ceil(F.count("*") / _TILE).cast("int").alias("rows"), F.ceil(F.count_if(outside) / _TILE).cast("int").alias("columns"), F.min_by("key", F.xxhash64("key")).alias("hub")
    ).where("columns > 0").checkpoint()
    placed = placed.join(places, "place")
    own = lambda blocks: F.pmod(F.xxhash64("key"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["place", "key", "label", "size", "sketch"]
    tiled = placed.select(*columns, F.lit(0).alias("side"), own("rows").alias("i"), every("columns").alias("j")).union(
        placed.where(outside).select(*columns, F.lit(1).alias("side"), every("rows").alias("i"), own("columns").alias("j"))
    )
    kept = "place long, key long, label long, size long, side int, i int, j int"
    most = differing_bits(percent / 100)
    candidates = tiled.groupBy("place", "i", "j").applyInArrow(lambda rows: _tile_candidates(rows, percent, most), kept).checkpoint()

    # A place's hub set goes to its members in as many copies as it has blocks.
    hubs = places.join(sets, places["hub"] == sets["set_key"]).select("place", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("block"), F.col("full_set").alias("hub_set"))
    needed = candidates.select("place", "key").distinct().join(places.select("place", "rows"), "place").withColumn("block", own("rows"))
    needed = needed.join(sets, F.col("key") == sets["set_key"]).join(hubs, ["place", "block"]).select("place", "key", "full_set", "hub_set")
    differences = needed.mapInArrow(_difference, "place long, key long, difference binary")
    return candidates.join(differences, ["place", "key"]).groupBy("place", "i", "j").applyInArrow(lambda rows: _tile_links(rows, percent), "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """For every row of `docs` (doc_id, text): doc_id, n_shingles, component_id, the smallest
    doc_id among the documents it is linked with, directly or through others, and kept, whether
    that is its own."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sketched = sketch_documents(docs, n).checkpoint()
    nodes = sketched.where("set_key is not null").groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    spread = nodes.select("set_key", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = spread.join(shared, "bucket").select("bucket", "set_key").checkpoint()
    about = nodes.join(members.select("set_key").distinct(), "set_key").select("set_key", "size", "sketch")
    members = members.join(about, "set_key").select("bucket", F.struct(F.col("set_key").alias("key"), "size", "sketch").alias("node")).checkpoint()

    involved = members.select(F.col("node.key").alias("set_key")).distinct()
    owners = sketched.join(involved, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    wanted = owners.select(F.col("doc_id").alias("_id")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
    sets = full_sets(texts, n).join(involved, "set_key").dropDuplicates(["set_key"]).checkpoint()

    most = differing_bits(percent / 100)

    def alike(x: Column, y: Column) -> Column:
        bits = F.aggregate(F.zip_with(x["sketch"], y["sketch"], lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, c: s + c)
        return (100 * F.least(x["size"], y["size"]) >= percent * F.greatest(x["size"], y["size"])) & (bits <= most)

    def confirmed(pairs: DataFrame) -> DataFrame:
        ends = F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")
        blocks = [F.pmod(F.xxhash64(key), "blocks") for key in ("x.key", "y.key")]
        tile = F.xxhash64("place", F.least(*blocks), F.greatest(*blocks))
        return _confirm(pairs.groupBy(*ends).agg(F.min(tile).alias("tile")).checkpoint(), sets, percent)

    links = None
    for k in range(_ROUNDS):
        now = members.withColumn("label", F.col("node.key")) if links is None else _with_labels(members, links).checkpoint()
        x = now.select("bucket", F.col("node").alias("x"), F.col("label").alias("x_label"))
        hub = now.groupBy("bucket").agg(F.min_by(F.struct("node", "label"), F.xxhash64("node.key", "bucket", F.lit(k))).alias("hub"), F.ceil(F.count("*") / _TILE).alias("blocks"))
        y = hub.select("bucket", F.col("hub.node").alias("y"), F.col("hub.label").alias("y_label"), "blocks")
        near = (x["bucket"] == y["bucket"]) & (F.col("x_label") != F.col("y_label")) & alike(F.col("x"), F.col("y"))
        found = confirmed(x.join(y, near).select("x", "y", x["bucket"].alias("place"), "blocks")).checkpoint()
        links = found if links is None else links.union(found)
    links = links.union(_outsider_links(_with_labels(members, links).checkpoint(), sets, percent).checkpoint())
    groups = connected_components(links).toDF("set_key", "group")

    # The smallest document of each set, then of each group of sets.
    first = sketched.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).join(groups, "set_key", "left")
    first = first.where("copies > 1 or group is not null").withColumn("group", F.coalesce("group", "set_key")).checkpoint()
    named = first.join(first.groupBy("group").agg(F.min("first_id").alias("component")), "group").select("set_key", "component")
    component = F.coalesce("component", "doc_id")
    return sketched.select("doc_id", "set_key", "n_shingles").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _with_labels(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add `label`, the group of linked sets that a member belongs to so far."""
    groups = connected_components(links)
    keyed = members.withColumn("_key", F.col("node.key")).join(groups.toDF("_key", "_group"), "_key", "left")
    return keyed.select("bucket", "node", F.coalesce("_group", "_key").alias("label"))


def without_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each linked group, with all its columns. Rows that repeat both id and text
    stay once."""
    kept = near_duplicates(docs, n, percent).where("kept").select(F.col("doc_id").alias("id")).distinct()
    rows = packed(docs).join(kept, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    return rows.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share at least 85% of their runs of three words, directly or in a chain:
    doc_id, n_shingles, component_id and kept."""
    return near_duplicates(documents(spark, sf_dir), n=3, percent=85)
