"""Removing passages that occurred before, wherever in a line they begin or end.

Words are hashed. A gram is `gram_words` words in a row. In every stretch of `window_words` grams
the one whose first word has the smallest hash is chosen (of equal ones the first), so two copies
of a passage of at least the sum of both always choose a gram in common. Each chosen gram is
matched with its earliest occurrence, the match is extended word by word both ways, and the later
words are deleted.

Chosen grams of a passage leave no gap, so it goes from the first to the last of them whatever
their earliest occurrences are. The words around those, fewer than `window_words` on either side,
go as far as they agree with the earliest occurrence of the gram next to them. Every deleted word
has an earlier occurrence that stays.

A text that equals an earlier one, and is long enough to have a gram, goes whole.

Every occurrence of a gram is held against the earliest one only, so the work grows with the
words, however often one of them occurs.

Null and empty texts have no words and stay as they are. Documents are in order of doc_id (null
first), then of their text's hash; rows that repeat both id and text are one document and are
treated alike. Texts that lose nothing keep their exact white space; where words were cut out, a
line break stands if there was one among them, else a space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import documents, packed, unpacked
from cartwheel.llm.wordhash import mix
from cartwheel.session import new_run_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANKS = " \t\n\x0b\f\r"
_BLANK = r"[\x20\x09-\x0D]"
# A word with the white space after it, and before it at the start of a text.
_PIECE = rf"(?:\A{_BLANK}++)?[^\x20\x09-\x0D]++{_BLANK}*+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _word_hashes(text: Column) -> Column:
    return F.transform(F.split(F.btrim(text, F.lit(_BLANKS)), f"{_BLANK}+"), lambda x: F.hash(x))


def _least_ahead(keys: np.ndarray, window: int) -> np.ndarray:
    """For each key the least of the `window` keys from it on; the last `window` - 1 keys have none."""
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        keys, reach = np.minimum(keys[:-step], keys[step:]), reach + step
    return keys


def chosen_grams(words: pa.ListArray, gram_words: int, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen grams of texts given as word hashes: each one's text, the place of its first word
    there, and its hash."""
    sizes = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = words.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    grams = np.maximum(sizes - (gram_words - 1), 0)
    # Every text's grams stand in a row, with a gap behind them that no window crosses.
    room = grams + np.where(grams > 0, window_words - 1, 0)
    starts, bounds = np.cumsum(sizes) - sizes, np.cumsum(grams) - grams
    text = np.repeat(np.arange(len(sizes)), grams)
    place = np.arange(len(text)) - bounds[text]
    keys = np.full(int(room.sum()), np.iinfo(np.int64).max)
    first = starts[text] + place
    at = (np.cumsum(room) - room)[text] + place
    # A gram's number stands in the lower half of its key.
    keys[at] = (hashes[first] << 32) | np.arange(len(text))
    least = _least_ahead(keys, window_words)[at] & 0xFFFFFFFF
    chosen = least[np.diff(least, prepend=-1) != 0]
    gram = np.zeros(len(chosen), np.uint64)
    for k in range(gram_words):
        gram = mix(gram * _STEP + hashes[first[chosen] + k].view(np.uint64))
    return text[chosen], place[chosen].astype(np.int32), gram.view(np.int64)


def _passage_grams(texts: DataFrame, gram_words: int, window_words: int) -> DataFrame:
    """The chosen grams of all texts: doc, n, the place of their first word, and gram, their hash."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                text, place, gram = chosen_grams(some.column(2), gram_words, window_words)
                columns = [some.column(0).take(pa.array(text)), some.column(1).take(pa.array(text)), pa.array(place), pa.array(gram)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "n", "gram"])

    doc_id = texts.schema["doc"].dataType["doc_id"].dataType.simpleString()
    found = texts.select("doc.*", _word_hashes(F.col("text")).alias("words")).mapInArrow(choose, f"doc_id {doc_id}, text_hash long, n int, gram long")
    return found.select(F.struct("doc_id", "text_hash").alias("doc"), "n", "gram")


def _equal_run(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), F.lit(False))
    return F.when(differs == 0, F.least(F.size(a), F.size(b))).otherwise(differs - 1).cast("int")


def words_to_keep(docs: DataFrame, gram_words: int = 25, window_words: int = 25) -> DataFrame:
    """What stays of the texts that lose words: doc_id, text_hash, `kept`, runs of places in the
    text (from 0) in order, each from `from` to before `to`, and `rest`, the place from which on
    all words stay."""
    if not 1 <= window_words <= gram_words:
        raise ValueError("window_words must be from 1 to gram_words, or chosen grams leave gaps")
    spark = docs.sparkSession
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = new_run_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    grams = written(_passage_grams(texts, gram_words, window_words), "passage_grams")
    # A whole text that occurred before goes as one passage; its grams need no matching.
    long_enough = grams.select("doc").distinct()
    same = long_enough.groupBy(F.col("doc.text_hash").alias("text_hash")).agg(F.min("doc").alias("first"), F.count("*").alias("times")).where("times > 1")
    copies = written(long_enough.join(same, F.col("doc.text_hash") == F.col("text_hash")).where("doc <> first").select("doc"), "passage_copies")
    grams = grams.join(copies, "doc", "left_anti")
    # Occurrences pass by in order, each next to the earliest one, so none waits in memory.
    in_gram = Window.partitionBy("gram").orderBy("doc", "n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = F.struct("doc", "n") != F.struct("first.doc", "first.n")
    repeated = grams.withColumn("first", F.first(F.struct("doc", "n")).over(in_gram)).where(later)
    # Between neighbours that continue the same match there is nothing to extend.
    in_text = Window.partitionBy("doc").orderBy("n")
    match = F.struct(F.col("first.doc").alias("doc"), (F.col("first.n") - F.col("n")).alias("shift"))
    goes_on = lambda other: F.coalesce(other(match).over(in_text) == match, F.lit(False)) & (F.abs(other("n").over(in_text) - F.col("n")) <= gram_words)
    matches = written(
        repeated.select("gram", "doc", "n", "first", (goes_on(F.lag) & goes_on(F.lead)).alias("inner")), "passage_matches"
    )
    edges = matches.where(~F.col("inner"))
    # The words around the grams at the edges, and around their earliest occurrences.
    places = edges.select("gram", "doc", "n").union(edges.select("gram", "first.doc", "first.n")).distinct()
    asked = places.groupBy("doc").agg(F.collect_list(F.struct("gram", "n")).alias("places"))
    most = window_words - 1
    around = lambda words: lambda at: F.struct(
        at["gram"].alias("gram"),
        at["n"].alias("n"),
        F.reverse(F.slice(words, F.greatest(at["n"] + 1 - most, F.lit(1)), F.least(at["n"], F.lit(most)))).alias("before"),
        F.slice(words, at["n"] + 1 + gram_words, most).alias("after"),
    )
    contexts = texts.join(asked, "doc").select("doc", F.inline(_bound(_word_hashes(F.col("text")), lambda words: F.transform("places", around(words)))))
    extended = contexts.withColumn("first", F.first(F.struct("doc", "n", "before", "after")).over(in_gram)).where(later).select(
        "doc",
        (F.col("n") - _equal_run(F.col("before"), F.col("first.before"))).alias("from"),
        (F.col("n") + gram_words + _equal_run(F.col("after"), F.col("first.after"))).alias("to"),
    )
    whole = copies.select("doc", F.lit(0), F.lit(2**31 - 1))
    spans = extended.union(matches.where("inner").select("doc", "n", F.col("n") + gram_words)).union(whole)
    earlier = Window.partitionBy("doc").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.when(F.col("from") > F.col("reached"), F.struct(F.col("reached").alias("from"), F.col("from").alias("to")))
    return (
        spans.withColumn("reached", F.coalesce(F.max("to").over(earlier), F.lit(0)))
        .groupBy("doc").agg(F.array_sort(F.collect_list(kept)).alias("kept"), F.max("to").alias("rest"))
        .select("doc.doc_id", "doc.text_hash", "kept", "rest")
    )


def _cut(pieces: Column) -> Column:
    """The text that is left of `pieces`, and how many of them are gone."""
    join = lambda start, end: F.array_join(F.slice(pieces, start + 1, end - start), "")

    def joined(runs: Column) -> Column:
        def run(r: Column, k: Column) -> Column:
            last = F.get(runs, k - 1)["to"] - 1
            between = F.when(k == 0, "").when(F.contains(join(last, r["from"]), F.lit("\n")), "\n").otherwise(" ")
            return F.concat(between, F.rtrim(join(r["from"], r["to"]), F.lit(_BLANKS)))

        left = F.aggregate(runs, F.lit(0), lambda n, r: n + r["to"] - r["from"])
        return F.struct(F.array_join(F.transform(runs, run), "").alias("text"), (F.size(pieces) - left).cast("int").alias("gone"))

    end = F.array(F.struct(F.col("rest").alias("from"), F.size(pieces).alias("to")))
    return _bound(F.filter(F.concat("kept", end), lambda r: r["to"] > r["from"]), joined)


def without_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """`docs` without the passages that occurred before, and `words_deleted`, how many words each
    text lost. A text that loses all its words becomes empty."""
    found = words_to_keep(docs, **options).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "kept", "rest")
    joined = packed(docs).join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    cut = joined.withColumn("left", F.when(F.col("rest").isNotNull(), _bound(F.regexp_extract_all("row.text", F.lit(_PIECE), F.lit(0)), _cut)))
    text = F.when(F.col("left").isNull(), F.col("row.text")).otherwise(F.col("left.text"))
    return cut.select(*unpacked(docs, text), F.coalesce("left.gone", F.lit(0)).alias("words_deleted"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that occurred before it: doc_id, text, words_deleted."""
    return without_repeated_lines(documents(spark, sf_dir).select("doc_id", "text"))
