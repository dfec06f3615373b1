"""Reading the raw layer.

Raw events arrive as one headered CSV file per month and are kept in month partitions
(`dt_month=YYYY-MM`). They are always read with the fixed raw schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA, RAW_LAYER_SCHEMA
from cartwheel.sources.layers import EXACT_CSV_OPTIONS


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered raw event CSV (a file, a folder, a glob, or a `dt_month=` partitioned folder)
    with the nine-column schema. An empty field is NULL, a pair of quotes an empty text, and spaces
    stay."""
    return spark.read.schema(RAW_EVENT_SCHEMA).options(**EXACT_CSV_OPTIONS).csv(path)


def read_raw_layer(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The raw layer stored as Parquet with its month column, optionally only some months.
    The month filter reaches the scan, which skips other month partitions or row groups."""
    df = spark.read.schema(RAW_LAYER_SCHEMA).parquet(path)
    if months is not None:
        df = df.where(F.col("dt_month").isin(list(months)))
    return df


def extract_month(raw: DataFrame, month: str) -> DataFrame:
    """Rows whose unparsed event_time starts with `month` ('YYYY-MM'), whatever file they came
    in, with the nine raw columns unchanged. Late rows filed under the next month are included."""
    return raw.where(F.col("event_time").startswith(month)).select(*EVENT_COLUMNS)


def month_row_counts(raw: DataFrame, key: str = "dt_month") -> DataFrame:
    """Rows per partition value (duplicates included): `key`, rows."""
    return raw.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def file_line_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lines of each file under `path` (header included), plus a total row with file NULL:
    file (its path below `path`), lines. Files are read in parallel splits; only per-file counts are combined."""
    # What lies between the folder's own name and the file's tells files of one name apart.
    folder = path.rstrip("/").rsplit("/", 1)[-1]
    below = F.regexp_extract(F.substring_index(F.col("_metadata.file_path"), f"/{folder}/", -1), "^(?![a-z]+:)(.*/)?[^/]*$", 1)
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(F.concat(below, "_metadata.file_name").alias("file"))
    return lines.rollup("file").agg(F.count(F.lit(1)).alias("lines"))
