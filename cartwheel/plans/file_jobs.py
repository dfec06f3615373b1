"""The file-based run: from raw monthly CSV files to the files that the serving layer reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_sum
from cartwheel.operators import clustering
from cartwheel.operators.cleaning import file_detail
from cartwheel.operators.funnel import funnel_stats
from cartwheel.operators.retention import cohort_retention
from cartwheel.operators.rfm import rfm_metrics, rfm_scores, rfm_segments4
from cartwheel.plans.customer_jobs import RFM_AS_OF
from cartwheel.schemas import FILE_DETAIL_SCHEMA
from cartwheel.sources.layers import export_csv, write_detail
from cartwheel.sources.raw import read_raw_csv

# What a run adds up in each output, as a check on its rows.
TOTALS = {"detail": "price", "funnel_stats": "session_count", "user_retention": "retention_count", "user_rfm": "monetary", "user_clusters": "monetary"}


def csv_to_serving(spark: SparkSession, csv_dir: str, target: str) -> DataFrame:
    """Clean the raw CSV files below `csv_dir` into <target>/detail, build the marts from it as Parquet
    in <target>/marts, and export each as headered CSV in <target>/serving. A second run replaces all.

    Returns step_order, output, rows, total (see TOTALS) and exported_rows, counted in the export."""
    write_detail(file_detail(read_raw_csv(spark, csv_dir)), f"{target}/detail", gathered=True)
    detail = spark.read.schema(FILE_DETAIL_SCHEMA).parquet(f"{target}/detail")
    events = detail.drop("event_time").withColumnRenamed("event_timestamp", "event_time")

    def mart(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        build().write.mode("overwrite").parquet(f"{target}/marts/{name}")
        return spark.read.parquet(f"{target}/marts/{name}")

    metrics = mart("user_rfm_metrics", lambda: rfm_metrics(events, RFM_AS_OF))
    outputs = {
        "detail": detail,
        "funnel_stats": mart("funnel_stats", lambda: funnel_stats(events)),
        "user_retention": mart("user_retention", lambda: cohort_retention(events)),
        "user_rfm": mart("user_rfm", lambda: rfm_segments4(rfm_scores(metrics))),
        "user_clusters": mart("user_clusters", lambda: clustering.cluster_users(metrics)),
    }
    report = []
    for order, (name, df) in enumerate(outputs.items(), 1):
        rows, total = df.agg(F.count(F.lit(1)), F.coalesce(money_sum(TOTALS[name]), F.lit(0.0))).first()
        exported = None
        if name != "detail":
            export_csv(df, f"{target}/serving/{name}", force=True)
            exported = spark.read.schema(df.schema).option("header", True).csv(f"{target}/serving/{name}").count()
        report.append((order, name, rows, total, exported))
    return spark.createDataFrame(report, "step_order int, output string, rows long, total double, exported_rows long")
