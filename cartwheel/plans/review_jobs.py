"""Reviewing the finished marts: a preview in one table, and as a text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import verification
from cartwheel.plans import customer_jobs as cj
from cartwheel.plans import funnel_jobs as fj
from cartwheel.plans import warehouse as wh
from cartwheel.session import new_run_dir
from cartwheel.sources.layers import path_exists

MARTS = ["funnel_stats", "user_retention_all", "user_rfm4"]
_COLUMNS = "section string, position int, name string, period int, sessions long, users long, rate double"


def preview_stored_marts(spark: SparkSession, marts_dir: str, report: str) -> DataFrame:
    """Preview the marts stored below `marts_dir` (see operators.verification.mart_preview) and write
    the lines as text to `report`, with the names of missing marts."""
    stored = {name: spark.read.parquet(f"{marts_dir}/{name}") for name in MARTS if path_exists(spark, f"{marts_dir}/{name}/_SUCCESS")}
    preview = verification.mart_preview(*(stored.get(name) for name in MARTS))
    rows = sorted(map(tuple, preview.collect())) if preview is not None else []  # some 20 lines
    lines = [f"missing mart: {name}" for name in MARTS if name not in stored]
    lines += [f"{row[0]} {row[1]}: " + ", ".join(str(v) for v in row[2:] if v is not None) for row in rows]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("overwrite").text(report)
    return spark.createDataFrame(rows, _COLUMNS)


def mart_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts of a source folder, then preview them as they are stored."""
    for build in (fj.funnel_mart, cj.cohort_retention, cj.rfm_segments):
        build(spark, source_dir)
    return preview_stored_marts(spark, wh.layer_path(spark, source_dir, "marts"), new_run_dir(spark, "mart_preview"))
