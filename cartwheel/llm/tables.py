"""The text corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, text, lang, source, n_chars."""
    return _table(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity marks (0 or 1) of some documents, by doc_id."""
    return _table(spark, folder, "labels")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One vector per row: vec_id, embedding."""
    return _table(spark, folder, "embeddings")


def packed(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as one column `row`, next to doc_id and text_hash, by which decisions
    about a document are joined. No column of `docs` can then clash with those joined."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))


def unpacked(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of `docs` out of packed rows, with a new text and, where they have n_chars and
    the text changed, its new length."""
    old = F.col("row.text")
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(text.eqNullSafe(old), F.col("row.n_chars")).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType)
    return [new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
