"""Session settings the jobs read or change.

Jobs write their tables under the shared folder that the cluster names in
`spark.checkpoint.dir`, so that every executor can read them and a lost executor never loses a
table. The folder is read from the session; this module never invents one.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the shared folder, and return that folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for a job's tables: <shared>/cartwheel/<parts>."""
    return "/".join([shared_dir(spark), "cartwheel", *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job."""
    return work_dir(spark, job, uuid.uuid4().hex)


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for the duration of a block, then restore the previous values.

    Dynamic partition overwrite must be set on the session: as a writer option `insertInto`
    ignores it and replaces every partition of the table."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def dynamic_overwrite(spark: SparkSession):
    """Context in which an overwrite replaces only the partitions present in the written data."""
    return session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"})
