"""Removing long strings of bytes that occur more than once, by suffix arrays of shards.

Texts are bytes, and a string of `length` bytes is repeated if it also starts anywhere else, in the
same text or another one. Every byte that a repeated string covers goes, in all places.

Equal strings must meet in one shard. So every string goes by the least hash among the shorter grams
in it, which neighbouring strings mostly share: a stretch of strings with the same gram is one
piece of text. Pieces that are the same throughout are counted, not compared, and a gram that
occurs once needs nothing more. All other pieces are gathered in shards by their gram, and each
shard's suffix array (see suffix_array) shows which strings in it are equal.

A gram that very many different pieces share would fill a shard of its own. Its pieces are cut again
by longer grams, up to `length` itself, when equal pieces are equal strings.

Null and empty texts have no bytes. Rows that repeat both id and text repeat each other's strings.
What stays of a text may begin or end within a character, so it is returned as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.suffix_array import common_prefixes, suffix_array
from cartwheel.llm.tables import documents
from cartwheel.llm.wordhash import byte_sums, mix, slices, span_sums, text_bytes
from cartwheel.session import new_run_dir

# Bits of a gram's key that tell its place instead of its hash, and so the most bytes hashed at once.
_PLACE_BITS = 20
_AT_ONCE = 1 << _PLACE_BITS
_SHARD_BYTES = 1 << 20
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
# Pieces of about a shard's size together.
_MOST_PIECES = 2000


def _backwards(n: int) -> np.ndarray:
    """The numbers below 2**n by their bits in reverse."""
    out = np.zeros(1, np.uint64)
    for k in range(n):
        out = np.concatenate([out, out + np.uint64(1 << (n - 1 - k))])
    return out


# Of equal grams the one at the roundest place is chosen, so that neighbouring strings of a text that
# repeats itself choose the same one.
_ROUNDNESS = _backwards(_PLACE_BITS)


def _least_ahead(keys: np.ndarray, window: int) -> np.ndarray:
    """The least of the `window` keys from each one on."""
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach += step
    return keys


def _pieces(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut texts into stretches of strings that share their least gram: the text's number, start in
    it, size in bytes, gram, a hash of the whole piece, and whether the gram may occur in it again, as
    it does if one of its strings does."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none, none.astype(bool)
    sums = byte_sums(data)
    at = np.arange(len(data) - gram + 1)
    hashes = mix(span_sums(sums, at, at + gram))
    places = np.uint64(len(_ROUNDNESS) - 1)
    hashes &= ~places
    least = _least_ahead(hashes | _ROUNDNESS[at], length - gram + 1)
    # With several equal grams, the least and the most round of them are two.
    other = _least_ahead(hashes | places - _ROUNDNESS[at], length - gram + 1)
    again = np.concatenate([[0], np.cumsum((least & places) + (other & places) != places)])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    whole = np.arange(len(least)) + length <= bounds[text + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new & whole)
    cuts = np.append(np.flatnonzero(new | ~whole), len(least))
    ends = cuts[np.searchsorted(cuts, starts, side="right")] - 1 + length
    content = mix(span_sums(sums, starts, ends) + (ends - starts).astype(np.uint64))
    key = (least[starts] >> np.uint64(_PLACE_BITS)).astype(np.int64)
    again = again[ends - length + 1] > again[starts]
    return text[starts], starts - bounds[text[starts]], ends - starts, key, content.view(np.int64), again


def _all_pieces(texts: pa.Array, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The pieces of some texts; longer texts than can be hashed at once are read in stretches that
    overlap by less than a string."""
    data, bounds = text_bytes(texts)
    if len(data) <= _AT_ONCE:
        yield _pieces(data, bounds, length, gram)
        return
    for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
        for at in range(start, max(end - length, start) + 1, _AT_ONCE - length + 1):
            part = data[at : min(at + _AT_ONCE, end)]
            text, place, *rest = _pieces(part, np.array([0, len(part)]), length, gram)
            yield text + k, place + (at - start), *rest


def _cut(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Pieces of `texts` (doc, start, times, text): doc, start, size, times, gram, content, again."""
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _AT_ONCE):
                for text, place, size, key, content, again in _all_pieces(part.column("text"), length, gram):
                    own = part.select(["doc", "start", "times"]).take(pa.array(text))
                    start = pa.array(own.column("start").to_numpy() + place)
                    yield pa.RecordBatch.from_arrays(
                        [own.column("doc"), start, pa.array(size), own.column("times"), pa.array(key), pa.array(content), pa.array(again)],
                        names=["doc", "start", "size", "times", "gram", "content", "again"],
                    )

    return texts.mapInArrow(cut, f"doc {kinds['doc']}, start long, size long, times long, gram long, content long, again boolean")


def equal_strings(pieces: list[bytes], times: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For each piece the runs of bytes, from and to, that its repeated strings cover. A piece stands
    for as many copies as `times` says."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    order = suffix_array(data)
    shared = common_prefixes(data, order)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    # Only strings that end within their piece count.
    copies = np.where(np.arange(len(data)) + length <= ends[piece], np.array(times)[piece], 0)
    group = np.cumsum(shared[order] < length)
    repeated = np.zeros(len(data), bool)
    repeated[order] = np.bincount(group, copies[order])[group] > 1
    repeated &= copies > 0
    edge = np.diff(np.concatenate([[0], repeated, [0]]).astype(np.int8))
    runs: list[list[tuple[int, int]]] = [[] for _ in pieces]
    # A piece's last bytes start no string, so no run goes on into the next piece.
    for start, end in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
        k = int(piece[start])
        offset = int(ends[k] - sizes[k])
        runs[k].append((start - offset, end - 1 + length - offset))
    return runs


def _shard_runs(pieces: pa.Table, length: int) -> pa.Table:
    """Runs of repeated strings in a shard's pieces that occur once; the others' are known."""
    times = pieces["times"].to_pylist()
    runs = equal_strings(pieces["text"].to_pylist(), times, length)
    rows = [(k, *run) for k, own in enumerate(runs) if times[k] == 1 for run in own]
    own = pieces.take(pa.array([r[0] for r in rows], pa.int64()))
    start = own["start"].to_numpy()
    return pa.table({"doc": own["doc"], "start": start + np.array([r[1] for r in rows], np.int64), "end": start + np.array([r[2] for r in rows], np.int64)})


def repeated_runs(docs: DataFrame, length: int = 400) -> DataFrame:
    """Where repeated strings lie: doc (doc_id, text_hash) and runs (start, end), not yet merged."""
    spark = docs.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = new_run_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    texts = docs.select(_document(), F.col("text").cast("binary").alias("text"))
    found, left = [], texts.select("doc", F.lit(0).cast("long").alias("start"), F.lit(1).cast("long").alias("times"), "text")
    for gram in (length // 2, length * 3 // 4, length):
        pieces = written(_cut(left, length, gram), "text_pieces")
        kinds = pieces.groupBy("gram", "content").agg(F.sum("times").alias("times"), F.min(F.struct("doc", "start", "size")).alias("first"), F.max("again").alias("again"))
        kinds = written(kinds, "text_piece_kinds")
        copied = kinds.where("times > 1").select("gram", "content")
        found.append(pieces.join(copied, ["gram", "content"]).select("doc", "start", (F.col("start") + F.col("size")).alias("end")))
        # Only where a piece occurs once, and others share its gram, or it does so itself, are there
        # strings to compare.
        groups = kinds.groupBy("gram").agg(F.count("*").alias("n"), F.min("times").alias("least"), F.max("again").alias("again"), F.sum("first.size").alias("bytes"))
        groups = groups.where("least = 1 and (n > 1 or again)").select("gram", "bytes", (F.col("n") > _MOST_PIECES).alias("crowded"))
        groups = written(groups, "text_piece_groups")
        total = groups.agg(F.sum("bytes")).first()[0]
        if total is None or gram == length:
            break
        shard = F.pmod(F.xxhash64("gram"), F.lit(total // _SHARD_BYTES + 1))
        asked = kinds.join(groups, "gram").select("first.*", "times", F.when(~F.col("crowded"), shard).alias("shard"))
        asked = asked.groupBy("doc").agg(F.collect_list(F.struct("start", "size", "times", "shard")).alias("pieces"))
        gathered = texts.join(asked, "doc").select("doc", "text", F.explode("pieces").alias("piece")).select(
            "doc", "piece.*", F.substring("text", F.col("piece.start").cast("int") + 1, F.col("piece.size").cast("int")).alias("text")
        )
        gathered = written(gathered, "text_piece_bytes")
        runs = gathered.where("shard is not null").groupBy("shard").applyInArrow(
            lambda pieces: _shard_runs(pieces, length), f"doc {texts.schema['doc'].dataType.simpleString()}, start long, end long"
        )
        found.append(runs)
        left = gathered.where("shard is null").select("doc", "start", "times", "text")
        if left.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("runs"))


def _document() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def merged(runs: list[dict[str, int]]) -> list[dict[str, int]]:
    """Runs in order, those that overlap or touch as one."""
    out: list[dict[str, int]] = []
    for run in sorted(runs, key=lambda r: r["start"]):
        if out and run["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], run["end"])
        else:
            out.append(dict(run))
    return out


def without_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """For every row of `docs` (doc_id, text): doc_id, n_bytes, removed, the runs of bytes (start, end)
    that repeated strings cover, in order, and kept, the remaining bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                removed, kept = [], []
                for runs, text in zip(part.column("runs").to_pylist(), part.column("text").to_pylist()):
                    removed.append(merged(runs or []))
                    ends = [0, *(r["end"] for r in removed[-1])]
                    starts = [*(r["start"] for r in removed[-1]), None]
                    kept.append(b"".join((text or b"")[a:b] for a, b in zip(ends, starts)))
                sizes = [len(t or b"") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, _RUNS), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"]
                )

    texts = docs.select(_document(), F.col("text").cast("binary").alias("text"))
    joined = texts.join(repeated_runs(docs, length), "doc", "left").select("doc.doc_id", "text", "runs")
    return joined.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its strings of 400 bytes that occur more than once: doc_id, n_bytes,
    n_removed, n_spans and the SHA-256 of what is left."""
    left = without_repeated_strings(documents(spark, sf_dir))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
