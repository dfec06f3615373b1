"""The warehouse a set of jobs works in: input tables in a source folder, and the layers the
jobs write under the cluster's shared folder.

Every layer has one fixed place for each source folder. A run writes the layers it needs there,
replacing what an earlier run left, whole or half-written. Within a run, jobs that need the same
layer share the one that the run itself has finished, as long as no input file has changed; a mart
then reads the detail table, not the raw cleaning plan.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import RAW_LAYER_SCHEMA
from cartwheel.session import work_dir
from cartwheel.sources.layers import _hadoop_fs, read_detail

INPUT_SCHEMAS = {"shop_events": RAW_LAYER_SCHEMA}


def table_path(source_dir: str, name: str) -> str:
    """Path of an input table in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """An input table, with its fixed schema where one is declared."""
    path = table_path(source_dir, name)
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def shop_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw event layer of a source folder."""
    return read_input(spark, source_dir, "shop_events")


def fingerprint(spark: SparkSession, path: str, *params: object) -> str:
    """A short key for the files below `path` (each one's name, size and modification time) and
    parameters."""
    fs, jpath = _hadoop_fs(spark, path)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    raw = "|".join(sorted(found) + [repr(p) for p in params])
    return hashlib.sha1(raw.encode("utf-8")).hexdigest()[:16]


def source_name(source_dir: str) -> str:
    """A name for a source folder that holds whatever its files contain."""
    source_dir = source_dir.rstrip("/")
    readable = re.sub(r"\W+", "_", source_dir.rsplit("/", 1)[-1])
    return f"{readable}_{hashlib.sha1(source_dir.encode('utf-8')).hexdigest()[:8]}"


def layer_path(spark: SparkSession, source_dir: str, layer: str) -> str:
    """Where a source folder's layer lies, for example `marts/funnel_stats`."""
    return work_dir(spark, source_name(source_dir), layer)


# Layers this process has finished: (application, path) -> what they were built from.
_finished: dict[tuple[str, str], str] = {}


def materialize(
    spark: SparkSession,
    source_dir: str,
    layer: str,
    build: Callable[[], DataFrame],
    write: Callable[[DataFrame, str], None],
    read: Callable[[SparkSession, str], DataFrame],
    *params: object,
) -> DataFrame:
    """Replace a layer at its fixed place and read it back. A layer that this run has already
    built from the same files and parameters is read without building it again."""
    path = layer_path(spark, source_dir, layer)
    place = (spark.sparkContext.applicationId, path)
    made_from = fingerprint(spark, table_path(source_dir, "shop_events"), *params)
    if _finished.get(place) != made_from:
        _finished.pop(place, None)
        write(build(), path)
        _finished[place] = made_from
    return read(spark, path)


def parquet_reader(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def parquet_writer(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def detail(spark: SparkSession, source_dir: str, max_events: int = 500) -> DataFrame:
    """The default detail table of a source folder (`build_detail` over its raw events),
    written partitioned by day on first use."""
    from cartwheel.operators.cleaning import build_detail
    from cartwheel.sources.layers import write_detail

    return materialize(
        spark,
        source_dir,
        f"detail/up_to_{max_events}_events",
        lambda: build_detail(shop_events(spark, source_dir), max_events=max_events),
        lambda df, path: write_detail(df, path, gathered=True),
        read_detail,
        max_events,
    )


def mart(
    spark: SparkSession,
    source_dir: str,
    name: str,
    build: Callable[[], DataFrame],
    *params: object,
) -> DataFrame:
    """Replace a mart of a source folder, `marts/<name>`, and read it back."""
    return materialize(spark, source_dir, f"marts/{name}", build, parquet_writer, parquet_reader, *params)
