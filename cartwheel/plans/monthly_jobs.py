"""A lasting warehouse that takes in one raw month after the other.

Each run loads a month into the detail table, then refreshes the marts from all months. Tables keep
their names and are found again by any later session; each is switched to its new content in whole
(see sources.versions), so a run that fails leaves finished tables only and can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import EVENT_TIME_SQL, warehouse_detail
from cartwheel.operators.funnel import funnel_stats
from cartwheel.operators.retention import cohort_retention
from cartwheel.operators.rfm import rfm_metrics
from cartwheel.plans import warehouse as wh
from cartwheel.plans.customer_jobs import MART_MAX_PERIOD, RFM_AS_OF
from cartwheel.schemas import DETAIL_SCHEMA, FUNNEL_MART_SCHEMA, RETENTION_MART_SCHEMA, RFM_METRICS_SCHEMA
from cartwheel.session import new_run_dir
from cartwheel.sources.versions import read_parts, replace_part

TABLES = {
    "detail_events": DETAIL_SCHEMA,
    "mart_user_rfm": RFM_METRICS_SCHEMA,
    "mart_funnel_stats": FUNNEL_MART_SCHEMA,
    "mart_user_retention": RETENTION_MART_SCHEMA,
}


def monthly_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A table of the warehouse in folder `warehouse`, as the last finished run left it."""
    return read_parts(spark, f"{warehouse}/{name}", TABLES[name])


def load_month(spark: SparkSession, warehouse: str, raw: DataFrame, month: str) -> None:
    """Load the raw rows of one month, in place of what an earlier run of the same month loaded, then
    replace the marts. Bots are those of the month alone. A step that fails stops the run."""
    detail = f"{warehouse}/detail_events"
    replace_part(warehouse_detail(raw.where(F.col("dt_month") == month)), detail, month, key="dt")
    events = monthly_table(spark, warehouse, "detail_events")
    replace_part(rfm_metrics(events, RFM_AS_OF), f"{warehouse}/mart_user_rfm")
    replace_part(funnel_stats(events), f"{warehouse}/mart_funnel_stats")
    replace_part(cohort_retention(events, MART_MAX_PERIOD), f"{warehouse}/mart_user_retention")


def monthly_warehouse_run(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load all months of the raw layer in order, each by a run of its own, into `warehouse` (by
    default a new one): dt_month, target_table, rows_before, rows_after."""
    warehouse = warehouse or new_run_dir(spark, "monthly_warehouse")
    raw = wh.shop_events(spark, source_dir)
    count = lambda: {name: monthly_table(spark, warehouse, name).count() for name in TABLES}
    report, before = [], count()
    for (month,) in raw.select("dt_month").distinct().orderBy("dt_month").collect():
        load_month(spark, warehouse, raw, month)
        after = count()
        report += [(month, name, before[name], after[name]) for name in TABLES]
        before = after
    return spark.createDataFrame(report, "dt_month string, target_table string, rows_before long, rows_after long")


# Reference SQL (DuckDB) for the detail that monthly loads give, with dt_month.
MONTHLY_DETAIL_SQL = f"""
SELECT {EVENT_TIME_SQL} AS event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, CAST(CASE WHEN price IS NULL THEN NULL WHEN price <= 0 THEN 1 ELSE 0 END AS INTEGER) AS price_is_illegal,
       CAST({EVENT_TIME_SQL} AS DATE) AS dt, dt_month
FROM (SELECT *, count(*) OVER (PARTITION BY dt_month, user_session) AS size FROM shop_events)
WHERE user_session IS NULL OR size <= 500
"""
