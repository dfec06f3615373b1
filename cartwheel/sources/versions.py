"""Tables that are replaced in whole, so that readers only ever see finished ones.

A table is a folder. Each write puts its files into a new folder below it, and then a small commit
file names the folders that make up the table from now on. The commit appears by a rename, under
the next number, so a write that stops half-way leaves the table as it was, for every later
session too. A table may consist of parts, such as a load of each month, that are replaced one by
one.

Folders of former versions stay; a reader may still be using them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwheel.sources.layers import _hadoop_fs, write_partitioned

WHOLE = "all"


def _commits(spark: SparkSession, table: str) -> list[str]:
    fs, path = _hadoop_fs(spark, f"{table}/commits")
    if not fs.exists(path):
        return []
    return sorted(name for s in fs.listStatus(path) if (name := s.getPath().getName()).endswith(".json"))


def table_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """The folders that make up a table, by part; none before its first write has finished."""
    commits = _commits(spark, table)
    if not commits:
        return {}
    return json.loads(spark.read.text(f"{table}/commits/{commits[-1]}", wholetext=True).first()[0])


def replace_part(df: DataFrame, table: str, part: str = WHOLE, key: str | None = None) -> None:
    """Replace one part of a table, by default all of it, with `df`, in folders by `key` if given."""
    spark = df.sparkSession
    folder = f"part={part}-{uuid.uuid4().hex}"
    if key is None:
        df.write.parquet(f"{table}/data/{folder}")
    else:
        write_partitioned(df, f"{table}/data/{folder}", key, mode="errorifexists")
    parts = table_parts(spark, table) | {part: folder}
    number = len(_commits(spark, table)) + 1
    fs, draft = _hadoop_fs(spark, f"{table}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(parts, sort_keys=True).encode()))
    finally:
        out.close()
    _, commit = _hadoop_fs(spark, f"{table}/commits/{number:08d}.json")
    fs.mkdirs(commit.getParent())
    if fs.exists(commit) or not fs.rename(draft, commit):
        raise RuntimeError(f"another run replaced {table} at the same time")


def read_parts(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table's rows; empty before its first write has finished."""
    folders = table_parts(spark, table).values()
    if not folders:
        return spark.createDataFrame([], schema)
    # The base path lets one scan cover all parts, with days pruned across them.
    reader = spark.read.schema(schema).option("basePath", f"{table}/data")
    return reader.parquet(*(f"{table}/data/{folder}" for folder in folders)).select(*schema.fieldNames())
