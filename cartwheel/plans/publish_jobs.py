"""Jobs that stand between the detail table and those who read it: rows held back by entry checks,
a comparison of the two cleaning jobs, and what a new month changes for the serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import changes
from cartwheel.operators.cleaning import DETAIL_SQL, build_detail
from cartwheel.operators.funnel import funnel_stats
from cartwheel.operators.metrics import serving_key, with_reasons
from cartwheel.operators.retention import cohort_retention
from cartwheel.operators.rfm import rfm_metrics, rfm_scores, rfm_segments8
from cartwheel.plans import storage_jobs
from cartwheel.plans import warehouse as wh
from cartwheel.plans.customer_jobs import MART_MAX_PERIOD, RFM_AS_OF
from cartwheel.plans.metric_jobs import RANGE_END, RANGE_START
from cartwheel.session import new_run_dir
from cartwheel.sources.layers import read_detail, write_detail


def gated_detail_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish the detail rows that pass the entry checks as `target`/detail, in folders by day, and
    put all others with their reasons into `target`/quarantine, which is returned. `target` is a
    new folder by default."""
    target = target or new_run_dir(spark, "gated_detail")
    checked = with_reasons(wh.detail(spark, source_dir), RANGE_START, RANGE_END)
    # Held-back rows are safe before the others are published.
    held = checked.where(F.col("reasons") != "")
    held.write.mode("overwrite").parquet(f"{target}/quarantine")
    write_detail(checked.where(F.col("reasons") == "").drop("reasons"), f"{target}/detail")
    return spark.read.schema(held.schema).parquet(f"{target}/quarantine")


def compare_detail_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the file-based and the warehouse cleaning jobs disagree, day by day."""
    by_file = storage_jobs.file_detail_job(spark, source_dir).drop("event_time").withColumnRenamed("event_timestamp", "event_time")
    return changes.compare_details(by_file, storage_jobs.warehouse_detail_job(spark, source_dir))


def served_marts(detail: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The marts that the serving store holds, built from a detail table and written below `folder`."""
    spark = detail.sparkSession
    marts = {
        "rfm": rfm_segments8(rfm_scores(rfm_metrics(detail, RFM_AS_OF))),
        "funnel": funnel_stats(detail),
        "retention": cohort_retention(detail, MART_MAX_PERIOD),
    }
    for name, rows in marts.items():
        rows.write.parquet(f"{folder}/{name}")
    return {name: spark.read.schema(rows.schema).parquet(f"{folder}/{name}") for name, rows in marts.items()}


def serving_changes(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """What the latest month changes in the serving store: mart, rowkey, change ('new', 'changed' or
    'gone'). New and changed rows are written to `target`/upload/<mart>, keys to delete to
    `target`/delete; `target` is a new folder by default."""
    target, work = target or new_run_dir(spark, "serving_changes"), new_run_dir(spark, "serving_states")
    raw = wh.shop_events(spark, source_dir)
    latest = raw.agg(F.max("dt_month")).first()[0]
    write_detail(build_detail(raw.where(F.col("dt_month") < F.lit(latest))), f"{work}/detail", gathered=True)
    before = served_marts(read_detail(spark, f"{work}/detail"), f"{work}/before")
    after = served_marts(wh.detail(spark, source_dir), f"{work}/after")
    found = []
    for mart in after:
        path = f"{work}/changes/{mart}"
        changes.changed_rows(before[mart], after[mart], serving_key(mart)).write.parquet(path)
        rows = spark.read.parquet(path)
        rows.where(F.col("change") != "gone").select("rowkey", "row.*").write.mode("overwrite").parquet(f"{target}/upload/{mart}")
        found.append(rows.select(F.lit(mart).alias("mart"), "rowkey", "change"))
    every = found[0].unionByName(found[1]).unionByName(found[2])
    every.where(F.col("change") == "gone").select("mart", "rowkey").write.mode("overwrite").parquet(f"{target}/delete")
    return every


# Reference SQL (DuckDB).
GATED_DETAIL_LOAD_SQL = f"""
SELECT * FROM (
    SELECT *, concat_ws(',', CASE WHEN user_id IS NULL THEN 'null_user_id' END, CASE WHEN event_time IS NULL THEN 'null_event_time' END,
        CASE WHEN event_type IS NULL THEN 'null_event_type' END,
        CASE WHEN event_type NOT IN ('view', 'cart', 'purchase', 'remove_from_cart') THEN 'unknown_event_type' END,
        CASE WHEN dt NOT BETWEEN DATE '2023-09-01' AND DATE '2023-12-31' THEN 'dt_out_of_range' END) AS reasons
    FROM ({DETAIL_SQL}))
WHERE reasons <> ''
"""

COMPARE_DETAIL_JOBS_SQL = f"""
WITH f AS (SELECT event_timestamp AS event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
                  dt, count(*) AS f, any_value(price_is_illegal) AS flag FROM ({storage_jobs.FILE_DETAIL_JOB_SQL}) GROUP BY ALL),
w AS (SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
             dt, count(*) AS w FROM ({storage_jobs.WAREHOUSE_DETAIL_JOB_SQL}) GROUP BY ALL),
u AS (SELECT *, 0 AS w FROM (SELECT * EXCLUDE (flag) FROM f) UNION ALL SELECT * EXCLUDE (w), 0, w FROM w),
e AS (SELECT * EXCLUDE (f, w), sum(f) AS f, sum(w) AS w FROM u GROUP BY ALL)
SELECT dt, sum(f)::BIGINT AS file_rows, sum(w)::BIGINT AS warehouse_rows, sum(least(f, w))::BIGINT AS matched_rows,
       sum(f - least(f, w))::BIGINT AS file_only, sum(w - least(f, w))::BIGINT AS warehouse_only,
       coalesce(sum(least(f, w)) FILTER (price IS NULL), 0)::BIGINT AS flag_conflicts
FROM e GROUP BY dt
"""
