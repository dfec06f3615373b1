"""Landing monthly raw files from an incoming folder into month partitions of the raw layer.

A file is landed when its name is a known monthly name and the raw layer does not already hold
that month with (nearly) the same size. The decision is a join of two listings, so it works
for any number of files; each copy is then a Spark job, one file at a time, and each landing is
recorded in the manifest only after its data is in place. A retry
after a stop therefore never lands a file twice: the manifest shows what already landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.layers import CSV_NULL, path_exists, write_marker

# Size difference (bytes) under which an already landed month counts as the same file.
SAME_SIZE_BYTES = 1024

# Monthly file names of the shop's exports and the month partition each lands in.
KNOWN_MONTH_FILES = {
    "2023-Sep.csv": "2023-09",
    "2023-Oct.csv": "2023-10",
    "2023-Nov.csv": "2023-11",
    "2023-Dec.csv": "2023-12",
}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of a folder: file_name, file_size, modified_at. File contents are not read."""
    listing = spark.read.format("binaryFile").load(folder)
    return listing.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("modified_at"),
    )


def landing_plan(
    inbox: DataFrame,
    landed: DataFrame,
    known: dict[str, str] = KNOWN_MONTH_FILES,
    same_size_bytes: int = SAME_SIZE_BYTES,
) -> DataFrame:
    """One row per inbox file ending in '.csv': file_name, dt_month (NULL for unknown names),
    action ('skip_unknown', 'skip_landed' or 'land') and file_size. A month already landed with
    a size within same_size_bytes is skipped; a larger difference overwrites it."""
    spark = inbox.sparkSession
    names = spark.createDataFrame(list(known.items()), "file_name string, dt_month string")
    files = inbox.where(F.col("file_name").endswith(".csv")).join(F.broadcast(names), "file_name", "left")
    prior = landed.select("dt_month", F.col("file_size").alias("_landed_size"))
    joined = files.join(prior, "dt_month", "left")
    same = F.abs(F.col("file_size") - F.col("_landed_size")) < same_size_bytes
    action = (
        F.when(F.col("dt_month").isNull(), "skip_unknown")
        .when(F.col("_landed_size").isNotNull() & same, "skip_landed")
        .otherwise("land")
    )
    return joined.select("file_name", "dt_month", action.alias("action"), "file_size")


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """What the raw layer holds: dt_month, file_name, file_size, landed_at (one row per month,
    its latest landing)."""
    schema = "dt_month string, file_name string, file_size bigint, written_at string"
    if not path_exists(spark, manifest_dir):
        return spark.createDataFrame([], "dt_month string, file_name string, file_size bigint, landed_at timestamp")
    rows = spark.read.schema(schema).json(manifest_dir)
    latest = rows.groupBy("dt_month").agg(
        F.max_by(F.struct("file_name", "file_size", "written_at"), "written_at").alias("r")
    )
    return latest.select(
        "dt_month", "r.file_name", "r.file_size", F.col("r.written_at").cast("timestamp").alias("landed_at")
    )


def land_files(
    spark: SparkSession, plan: DataFrame, inbox_dir: str, raw_dir: str, manifest_dir: str
) -> int:
    """Copy every 'land' file of the plan into <raw_dir>/dt_month=<month>, replacing what that
    month held, then add a manifest record. Returns the number of files landed.

    The copy is a Spark job over the file's splits: rows are read as text fields under the
    file's header and written back as headered CSV, one file per task, so a large monthly file
    is copied in parallel and no value is reinterpreted. The data never passes through Spark's
    driver; only the plan's 'land' rows, at most one per known month, are collected to drive
    the loop. The manifest record is written after the data, so a stop between the two leaves
    the month to be landed again, never recorded but missing."""
    count = 0
    for row in plan.where(F.col("action") == "land").select("file_name", "dt_month", "file_size").collect():
        src = f"{inbox_dir.rstrip('/')}/{row.file_name}"
        month_dir = f"{raw_dir.rstrip('/')}/dt_month={row.dt_month}"
        text_csv = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        rows = spark.read.options(**text_csv, nullValue=CSV_NULL).csv(src)
        rows.write.mode("overwrite").options(**text_csv).csv(month_dir)
        write_marker(
            spark,
            f"{manifest_dir.rstrip('/')}/{row.dt_month}-{row.file_size}.json",
            {"dt_month": row.dt_month, "file_name": row.file_name, "file_size": int(row.file_size)},
        )
        count += 1
    return count
