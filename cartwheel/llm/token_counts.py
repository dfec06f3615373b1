"""Exact token counts for every context limit, from one histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.bpe import encode_documents, frequent_word_lexicon, tokenizer_path, word_tokenizer
from cartwheel.llm.tables import documents


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per encoded length that occurs in `lengths` (n_tokens; nulls count as 0):

    n_tokens, docs of that length, docs_at_least that long, tokens_at_least: their tokens,
    truncated_total: tokens left when every document is cut to n_tokens, and quantile: the share
    of documents no longer than n_tokens. Between two lengths the truncated total is linear, so
    these rows answer every context limit. Empty input gives no rows.
    """
    counts = lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).agg(F.count("*").alias("docs"))
    # The windows run over distinct lengths, not documents.
    longer = Window.orderBy(F.desc("n_tokens"))
    summed = counts.withColumns({
        "docs_at_least": F.sum("docs").over(longer),
        "tokens_at_least": F.sum(F.col("n_tokens") * F.col("docs")).over(longer),
    })
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return summed.withColumns({"all_docs": F.sum("docs").over(everything), "all_tokens": F.sum(F.col("n_tokens") * F.col("docs")).over(everything)}).select(
        "n_tokens",
        "docs",
        "docs_at_least",
        "tokens_at_least",
        (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_total"),
        ((F.col("all_docs") - F.col("docs_at_least") + F.col("docs")) / F.col("all_docs")).alias("quantile"),
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Tokens kept when documents are cut to each of `limits`: context_limit, truncated_total."""
    wanted = histogram.sparkSession.createDataFrame([(int(x),) for x in limits], "context_limit long")
    kept = F.least("n_tokens", "context_limit") * F.col("docs")
    return wanted.join(F.broadcast(histogram.select("n_tokens", "docs")), how="cross").groupBy("context_limit").agg(F.sum(kept).alias("truncated_total"))


def document_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The length histogram of all documents, encoded whole."""
    definition, docs = word_tokenizer(tokenizer_path()), documents(spark, sf_dir)
    encoded = encode_documents(docs, definition, frequent_word_lexicon(docs, definition))
    return length_histogram(encoded.select(F.size("ids").alias("n_tokens")))
