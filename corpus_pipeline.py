"""From raw documents to token ids for training: a run of five stages.

Each stage works on all rows that the one before it kept. Its result is written and read again,
so a lost executor never costs more than one stage. Null and empty texts pass every stage as texts
without words, until mixing takes none of them; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import bpe, mixing, near_texts, quality, repeated_lines
from cartwheel.llm.tables import documents, labels
from cartwheel.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.keep_good(docs, labels(spark, sf_dir), quality.fold("doc_id", 5) != 0)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before; a document with nothing left goes."""
    left = repeated_lines.without_repeated_lines(docs)
    return left.where((F.col("words_deleted") == 0) | (F.col("text") != "")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_texts.without_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources in their target shares; what is taken more than once repeats."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text: doc_id, ids and n_tokens."""
    definition = bpe.word_tokenizer(bpe.tokenizer_path())
    encoded = bpe.encode_documents(docs, definition, bpe.frequent_word_lexicon(docs, definition))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", mixed_documents),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = documents(spark, sf_dir), new_run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
