"""Writing and reading the detail layer, the marts and their serving exports.

Layout choices, made for large tables:

* The detail table is Parquet partitioned by `dt`, so day filters prune whole folders. Before a
  write the rows are rebalanced on `dt`: adaptive execution then splits a very large day over
  several tasks and merges small days, so each day gets a few well-sized files instead of one
  file per task per day, and a hot day never lands in one task. Rows that lie in order of time
  already, as removing copies leaves them, are written without that shuffle.
* A partial reload replaces exactly the days it holds and leaves all others: path writes pass
  dynamic partition overwrite as a writer option (it then holds in any session, including a
  streaming micro-batch's copy of it); catalog inserts, which ignore that option, set it on the
  session for the write only and restore it.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schemas import DETAIL_SCHEMA, MART_SCHEMAS
from cartwheel.session import dynamic_overwrite, session_conf

# Bytes that one task of a partitioned write reads, from input files and after a shuffle. Removing
# copies keeps a task's rows in memory, where they take ten times their compressed size and more.
SCAN_BYTES, SHUFFLED_BYTES = 32 << 20, 24 << 20

# Serving CSV: a header, NULL as an empty field, an empty string quoted, quotes doubled, ISO dates, UTC
# times, and values kept exactly (no trimming of leading or trailing spaces).
# Stands for NULL where a CSV reader must tell an empty field from a quoted empty string.
CSV_NULL = "\u0001NULL\u0001"
SERVING_CSV_OPTIONS = {
    "header": True,
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Reading such files: with an empty NULL marker the reader would take a quoted empty string for NULL
# too.
EXACT_CSV_OPTIONS = SERVING_CSV_OPTIONS | {"emptyValue": "", "nullValue": CSV_NULL, "mode": "PERMISSIVE"}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system the cluster can reach."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_partitioned(
    df: DataFrame, path: str, key: str | list[str] = "dt", mode: str = "overwrite", only_present: bool = False, gathered: bool = False
) -> None:
    """Write Parquet partitioned by `key`, rebalanced on it first (see module notes) unless `gathered`
    says that each task holds few of its values already. With
    only_present, an overwrite replaces only the partitions present in `df`.

    The partial overwrite is a writer option, so it holds whichever session runs the write
    (a streaming micro-batch runs in its own copy of the session)."""
    keys = [key] if isinstance(key, str) else list(key)
    writer = (df if gathered else df.hint("rebalance", *keys)).write.mode(mode).partitionBy(*keys)
    if only_present:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    sizes = {
        "spark.sql.files.maxPartitionBytes": str(SCAN_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLED_BYTES),
    }
    with session_conf(df.sparkSession, sizes):
        writer.parquet(path)


def write_detail(detail: DataFrame, path: str, gathered: bool = False) -> None:
    """Replace the whole detail table at `path`, one folder per day."""
    write_partitioned(detail, path, "dt", "overwrite", gathered=gathered)


def overwrite_days(detail: DataFrame, path: str, key: str = "dt", gathered: bool = False) -> None:
    """Replace only the `key` partitions present in `detail`; all other partitions stay."""
    write_partitioned(detail, path, key, "overwrite", only_present=True, gathered=gathered)


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """The detail table with its fixed schema; `dt` filters prune partitions."""
    return spark.read.schema(DETAIL_SCHEMA).parquet(path)


def overwrite_table_partitions(df: DataFrame, table: str) -> None:
    """Insert into a partitioned catalog table by column position, replacing only the partitions
    present in `df`. Columns are put in the table's order first."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    with dynamic_overwrite(spark):
        df.select(*cols).write.insertInto(table, overwrite=True)


def write_mart(df: DataFrame, target: str, as_table: bool = False) -> None:
    """Replace a mart, either Parquet at a path or a catalog table."""
    writer = df.write.mode("overwrite")
    if as_table:
        writer.format("parquet").saveAsTable(target)
    else:
        writer.parquet(target)


def export_csv(
    df: DataFrame | None,
    path: str,
    single_file: bool = False,
    force: bool = False,
) -> str:
    """Export a mart as a headered CSV folder (NULL as an empty field).

    Returns 'skipped_missing' when there is no mart, 'skipped_exists' when the folder exists and
    force is off, else 'written'. One file is written only on request, since it funnels the
    whole mart through one task."""
    if df is None:
        return "skipped_missing"
    spark = df.sparkSession
    if path_exists(spark, path) and not force:
        return "skipped_exists"
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**SERVING_CSV_OPTIONS).csv(path)
    return "written"


def read_serving(spark: SparkSession, path: str, mart: str | T.StructType) -> DataFrame:
    """Read an exported mart with its schema. An empty field is NULL, a value that does not
    parse (such as a bad date) is NULL instead of an error, and a missing folder gives an empty
    table with the same columns. An exported empty string is a pair of quotes and stays one."""
    schema = MART_SCHEMAS[mart] if isinstance(mart, str) else mart
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**EXACT_CSV_OPTIONS).csv(path)


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a small report: CSV with a header, or JSON lines with a `generated_at` time."""
    if fmt == "json":
        df.withColumn("generated_at", F.current_timestamp()).coalesce(1).write.mode(
            "overwrite"
        ).option("ignoreNullFields", False).json(path)
    else:
        df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON marker file (a manifest entry or run record) through the cluster's
    file system."""
    fs, jpath = _hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        body = dict(payload, written_at=now)
        out.write(bytearray(json.dumps(body).encode("utf-8")))
    finally:
        out.close()
