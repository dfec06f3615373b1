"""Incremental jobs: merging newly landed months into the stored RFM table by user id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import rfm
from cartwheel.plans import warehouse as wh
from cartwheel.plans.customer_jobs import RFM_AS_OF
from cartwheel.schemas import RFM_METRICS_SCHEMA
from cartwheel.session import new_run_dir
from cartwheel.sources.layers import path_exists
from cartwheel.streaming.detail_state import IncrementalDetail


class RfmTable:
    """The RFM table, kept as numbered versions: version v holds the table after batch v.
    A merge writes the next version from the previous one and the recomputed buyers, so a
    reader always sees a whole version, and a failed merge leaves the last one intact."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int) -> DataFrame:
        if version < 0 or not path_exists(self.spark, self.path(version) + "/_SUCCESS"):
            return self.spark.createDataFrame([], RFM_METRICS_SCHEMA)
        return self.spark.read.schema(RFM_METRICS_SCHEMA).parquet(self.path(version))

    def merge(self, version: int, changed_users: DataFrame, recomputed: DataFrame) -> DataFrame:
        """Version `version` = the previous version without the changed users, plus their
        recomputed rows. Buyers not changed are copied unchanged."""
        keep = self.read(version - 1).join(changed_users, "user_id", "left_anti")
        merged = keep.unionByName(recomputed.select(*RFM_METRICS_SCHEMA.fieldNames()))
        merged.write.mode("overwrite").parquet(self.path(version))
        return self.read(version)


def merge_months(
    spark: SparkSession,
    raw: DataFrame,
    months: list[str],
    root: str,
    as_of: str = RFM_AS_OF,
    max_events: int = 500,
) -> DataFrame:
    """Apply the raw months in order to the incremental detail, and after each merge the RFM
    figures of every buyer whose detail rows changed into the RFM table. A month already merged
    (recorded when its merge finished) is skipped, so a stopped run resumes where it stopped.
    Returns the RFM table after the last month."""
    state = IncrementalDetail(spark, f"{root}/state", max_events)
    table = RfmTable(spark, f"{root}/rfm")
    for i, month in enumerate(months):
        if state.is_done(i):
            continue
        changes = state.apply(raw.where(F.col("dt_month") == month), i)
        users = changes.users
        buys = state.detail().join(users, "user_id", "left_semi")
        table.merge(i, users, rfm.rfm_metrics(buys, as_of))
        state.mark_done(i)
    return table.read(len(months) - 1)


def upsert_rfm_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the raw months of a source folder one by one into a fresh RFM table; the final
    table equals the RFM metrics over all months."""
    raw = wh.shop_events(spark, source_dir)
    months = sorted(r[0] for r in raw.select("dt_month").distinct().collect())
    return merge_months(spark, raw, months, new_run_dir(spark, "rfm_upsert"))
