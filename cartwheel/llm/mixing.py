"""Mixing sources to target weights.

The mix is as large as the corpus. Every source gets words in proportion to its weight, but no
more than `most` times what it has. Targets are met in equal blocks of words: highest quotients
(target / 1, / 3, / 5, ...) hand the blocks out to sources, and then to the shards of each
source, so every shard knows its whole number of blocks and is filled on its own. Within a shard,
documents stand in a seeded order; as many full passes as fit are taken, and the rest is one
seeded run of neighbouring blocks, which cuts at most two documents.

Everything is a DataFrame expression; a source with any share of all rows spreads over its shards.

Null texts have no words and are taken zero times, as are documents of a source without words.
A null source is a source of its own. Rows that repeat an id are documents of their own. Empty
input gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import documents, packed, unpacked
from cartwheel.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
_SALTS = 64


def count_words(text: Column) -> Column:
    """Runs of characters other than space and the ASCII controls tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], key: list[str], weight: str, seats: str) -> DataFrame:
    """Hand out each group's `seats` (a column, equal within a group) among its rows by the
    highest quotients weight / 1, / 3, / 5, ...; adds column `quota`.

    A party's quota differs from its exact share by less than 2 plus its share of the number of
    parties, so only quotients that near are ranked, a few for each party."""
    whole = Window.partitionBy(*group)
    share = F.when(F.sum(weight).over(whole) > 0, F.col(weight) / F.sum(weight).over(whole)).otherwise(0.0)
    near = parties.withColumn("_share", share).withColumn("_reach", F.col("_share") * F.count("*").over(whole) + 2)
    exact = F.col("_share") * F.col(seats)
    sure = near.withColumn("_sure", F.greatest(F.floor(exact - F.col("_reach")), F.lit(0)).cast("long"))
    open_ = (
        sure.withColumn("_left", F.col(seats) - F.sum("_sure").over(whole))
        .withColumn("_k", F.explode(F.sequence("_sure", F.ceil(exact + F.col("_reach")).cast("long"))))
        .withColumn("_place", F.row_number().over(whole.orderBy(F.desc(F.col(weight) / (2 * F.col("_k") + 1)), *key)))
    )
    won = F.sum(((F.col("_place") <= F.col("_left")) & (F.col(weight) > 0)).cast("long"))
    kept = [F.first(c, ignorenulls=False).alias(c) for c in parties.columns if c not in group + key]
    return open_.groupBy(*group, *key).agg(*kept, (F.first("_sure") + won).alias("quota"))


def source_targets(sources: DataFrame, most: int) -> DataFrame:
    """Add `target` to (source_key, weight, source_size): sizes shared out anew by weight, with
    no source above `most` times its own.

    Sources are capped in order of cap per weight. What the others get per weight grows with each
    source that must be capped and falls with each that need not be, so it is the largest of the
    levels along that order."""
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    behind = order.rowsBetween(0, Window.unboundedFollowing)
    before = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - most * before) / F.sum("weight").over(behind)
    return (
        sources.withColumn("_level", level)
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("weight") * F.max("_level").over(everything)))
        .drop("_level")
    )


def plan_mix(docs: DataFrame, seed: int = 42, most: int = 3, block_words: int = 16, shard_words: int = 50_000) -> DataFrame:
    """What the mix takes of each row of `docs` (doc_id, text, source).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... Returns doc_id, text_hash,
    size, source_size, target, taken, and how: `copies` of the whole text plus the words from
    `first_word` on, `extra_words` of them."""
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        count_words(F.col("text")).alias("size"),
    ).checkpoint()
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1), most)
    blocks = F.round(F.sum("target").over(Window.partitionBy("_all")) / block_words).cast("long")
    sources = sources.withColumn("_all", F.lit(0)).withColumn("_blocks", blocks)
    # A dozen columns for each source; written, as both joins below read them.
    sources = apportion(sources, ["_all"], ["source_key"], "target", "_blocks").select(
        "source_key", "source_size", "target", F.col("quota").alias("source_blocks")
    ).checkpoint()

    # Every source is there once for each salt, so that a common one's documents meet it in many tasks.
    salted = sources.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salt = F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(_SALTS)).cast("int")
    # Quotas go to regions of a thousand shards first, so no task ranks all shards of a source.
    regions = F.greatest(F.ceil(F.col("source_size") / (1000 * shard_words)), F.lit(1))
    shards = F.greatest(F.ceil(F.col("source_size") / regions / shard_words), F.lit(1))
    dealt = sized.withColumn("salt", salt).join(salted, ["source_key", "salt"]).withColumns({
        "region": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), regions),
        "shard": F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text_hash"), shards),
    })
    place = ["source_key", "region", "shard"]
    sizes = dealt.groupBy(*place).agg(F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    by_region = sizes.groupBy("source_key", "region").agg(F.sum("shard_size").alias("region_size"), F.first("source_blocks").alias("source_blocks"))
    by_region = apportion(by_region, ["source_key"], ["region"], "region_size", "source_blocks").select("source_key", "region", F.col("quota").alias("region_blocks"))
    quotas = apportion(sizes.join(by_region, ["source_key", "region"]), ["source_key", "region"], ["shard"], "shard_size", "region_blocks").select(*place, "shard_size", "quota")

    line = Window.partitionBy(*place).orderBy(F.xxhash64("doc_id", "text_hash", F.lit(seed)), "doc_id", "text_hash")
    placed = dealt.withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))).join(quotas, place)
    there = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1))
    quota = F.least("quota", most * there)
    placed = placed.withColumns({"copies": F.floor(quota / there), "_run": quota % there, "_start": F.col("_end") - F.col("size")})
    run_start = F.pmod(F.xxhash64(F.lit(seed), "source_key", "shard"), there - F.col("_run") + 1) * block_words
    placed = placed.withColumn("_from", F.greatest("_start", run_start)).withColumn("_to", F.least("_end", run_start + F.col("_run") * block_words))
    extra = F.greatest(F.col("_to") - F.col("_from"), F.lit(0))
    return placed.select(
        "doc_id", "text_hash", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + extra).cast("long").alias("taken"),
        F.col("copies").cast("int").alias("copies"),
        F.when(extra > 0, F.col("_from") - F.col("_start")).otherwise(0).cast("int").alias("first_word"),
        extra.cast("int").alias("extra_words"),
    )


def mixed_documents(docs: DataFrame, **options: int) -> DataFrame:
    """The mix itself: rows of `docs`, repeated as often as they are taken. A text taken in part
    holds its taken words. Rows that share id and text share the other columns of one of them."""
    plan = plan_mix(docs, **options).where("taken > 0").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "size", "copies", "first_word", "extra_words")
    known = packed(docs).dropDuplicates(["doc_id", "text_hash"])
    joined = known.join(plan, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    words = F.regexp_extract_all("row.text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), 0)
    part = F.array_join(F.slice(words, F.col("first_word") + 1, F.col("extra_words")), "")
    full = F.col("copies") + (F.col("extra_words") == F.col("size")).cast("int")
    cut = F.when((F.col("extra_words") > 0) & (F.col("extra_words") < F.col("size")), F.array(part)).otherwise(F.array().cast("array<string>"))
    taken = joined.withColumn("taken_text", F.explode(F.concat(F.array_repeat("row.text", full), cut)))
    return taken.select(*unpacked(docs, F.col("taken_text")))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document: doc_id, size, its source's size and
    target, and taken."""
    return plan_mix(documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken")
