"""Storage jobs: the raw layer's partitions, the two cleaning jobs, partial reloads, serving
exports, the storage benchmark and the daily warehouse batch.

Each job works in folders under the shared folder and, where it uses the catalog, in a
database of its own, so runs over different sources never touch each other's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_sum
from cartwheel.operators import cleaning as cl
from cartwheel.operators import funnel as fn
from cartwheel.operators import retention as rt
from cartwheel.operators import rfm
from cartwheel.plans import cluster_jobs as kj
from cartwheel.plans import customer_jobs as cj
from cartwheel.plans import funnel_jobs as fj
from cartwheel.plans import warehouse as wh
from cartwheel.schemas import EVENT_COLUMNS, FILE_DETAIL_SCHEMA, RAW_LAYER_SCHEMA
from cartwheel.session import new_run_dir, work_dir
from cartwheel.sources import catalog as cat
from cartwheel.sources.layers import (
    export_csv,
    overwrite_days,
    overwrite_table_partitions,
    path_exists,
    read_detail,
    read_serving,
    write_detail,
)
from cartwheel.sources.raw import extract_month as extract_month_rows
from cartwheel.sources.raw import month_row_counts

EXTRACT_MONTH = "2023-10"
BENCH_DAY = "2023-11-24"


def _key(spark: SparkSession, source_dir: str, *params: object) -> str:
    return wh.fingerprint(spark, wh.table_path(source_dir, "shop_events"), *params)


def raw_layer_path(spark: SparkSession, source_dir: str) -> str:
    """The raw events of a source folder laid out as the raw layer: Parquet in dt_month
    partition folders (written once)."""

    def write(df: DataFrame, path: str) -> None:
        df.hint("rebalance", "dt_month").write.mode("overwrite").partitionBy("dt_month").parquet(path)

    wh.materialize(
        spark, source_dir, "raw_layer", lambda: wh.shop_events(spark, source_dir), write,
        lambda s, p: s.read.schema(RAW_LAYER_SCHEMA).parquet(p),
    )
    return wh.layer_path(spark, source_dir, "raw_layer")


def warehouse_db(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Database name and location of a source folder's warehouse tables, created if absent."""
    db = f"cartwheel_{wh.source_name(source_dir)}"
    location = wh.layer_path(spark, source_dir, "warehouse")
    cat.create_layer_tables(spark, db, location, raw_format="parquet")
    if path_exists(spark, f"{location}/detail_events"):
        # A new session's catalog doesn't know the days that earlier ones loaded.
        cat.recover_partitions(spark, f"{db}.detail_events")
    raw_table = f"{db}.raw_events"
    return db, raw_table


def register_raw_layer(spark: SparkSession, source_dir: str) -> str:
    """Point the raw table at the raw layer's folder and register its month partitions."""
    db, raw_table = warehouse_db(spark, source_dir)
    path = raw_layer_path(spark, source_dir)
    spark.sql(f"ALTER TABLE {cat.quoted(raw_table)} SET LOCATION '{path}'")
    cat.recover_partitions(spark, raw_table)
    return raw_table


def raw_month_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the raw layer's month partitions in the catalog and count rows in each."""
    raw_table = register_raw_layer(spark, source_dir)
    return month_row_counts(spark.table(raw_table), "dt_month")


def extract_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of October 2023 by the text of event_time, from all raw files, stored as Parquet."""
    out = new_run_dir(spark, "extract_month")
    extract_month_rows(wh.shop_events(spark, source_dir), EXTRACT_MONTH).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*EVENT_COLUMNS)


def file_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The file cleaning job: copies removed, bots kept, raw time text kept; replaces the whole
    day-partitioned detail folder and reports rows kept and rows flagged."""
    out = work_dir(spark, "file_detail", _key(spark, source_dir, "file_detail"))
    write_detail(cl.file_detail(wh.shop_events(spark, source_dir)), out, gathered=True)
    d = spark.read.schema(FILE_DETAIL_SCHEMA).parquet(out).select(*FILE_DETAIL_SCHEMA.fieldNames())
    report = d.agg(F.count(F.lit(1)).alias("rows_kept"), F.count_if(F.col("price_is_illegal") == 1).alias("rows_flagged"))
    report.show(truncate=False)
    return d


def warehouse_detail_job(spark: SparkSession, source_dir: str, months: list[str] | None = None) -> DataFrame:
    """The warehouse cleaning job: reads only the selected month partitions (all when None),
    removes bot sessions counted within them, flags prices (NULL stays NULL), parses times, and
    overwrites only the detail days it produces, binding columns by position."""
    raw_table = register_raw_layer(spark, source_dir)
    db = raw_table.rsplit(".", 1)[0]
    raw = spark.table(raw_table)
    if months is not None:
        raw = raw.where(F.col("dt_month").isin(list(months)))
    detail_table = f"{db}.detail_events"
    overwrite_table_partitions(cl.warehouse_detail(raw), detail_table)
    return spark.table(detail_table)


def reload_detail_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental reload: the September-November batch is written, then the December batch
    replaces exactly the days it holds (its late November rows included)."""
    raw = wh.shop_events(spark, source_dir)
    path = new_run_dir(spark, "reload_detail_days")
    first = cl.build_detail(raw.where(F.col("dt_month").isin("2023-09", "2023-10", "2023-11")))
    second = cl.build_detail(raw.where(F.col("dt_month") == "2023-12"))
    write_detail(first, path, gathered=True)
    overwrite_days(second, path, gathered=True)
    return read_detail(spark, path)


def export_serving_csv(
    spark: SparkSession, source_dir: str, force: bool = False, target: str | None = None
) -> DataFrame:
    """Export the funnel, retention, RFM and cluster marts as headered CSV folders into `target`
    (a new folder by default): mart, status, rows. Marts that `target` already holds are skipped
    unless `force` is on."""
    target = target or new_run_dir(spark, "serving_export")
    marts = {
        "funnel_stats": fj.funnel_mart(spark, source_dir),
        "user_retention": cj.cohort_retention(spark, source_dir),
        "user_rfm": cj.rfm_segments8_table(spark, source_dir),
        "user_clusters": kj.cluster_users(spark, source_dir),
    }
    rows = []
    for name, df in marts.items():
        status = export_csv(df, f"{target}/{name}", force=force)
        rows.append((name, status, df.count() if status == "written" else 0))
    return spark.createDataFrame(rows, "mart string, status string, rows long")


def read_serving_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the funnel mart back from its serving CSV export with the mart's types."""
    fj.funnel_stats_mart(spark, source_dir)
    key = wh.fingerprint(spark, wh.table_path(source_dir, "shop_events"), "funnel_stats")
    return read_serving(spark, work_dir(spark, "serving", key, "funnel_stats"), "funnel_stats")


def storage_scan_totals(spark: SparkSession, source_dir: str, day: str = BENCH_DAY) -> DataFrame:
    """The storage benchmark: the detail written once as headered CSV and once as Parquet
    partitioned by day, each scanned for its row count, price sum and one day's rows (a
    partition filter on Parquet, a text prefix on CSV)."""
    key = _key(spark, source_dir, "storage")
    csv_path = work_dir(spark, "storage", key, "csv")
    pq_path = work_dir(spark, "storage", key, "parquet")
    d = wh.detail(spark, source_dir)
    csv_opts = {
        "header": True, "timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    }
    d.write.mode("overwrite").options(**csv_opts).csv(csv_path)
    write_detail(d, pq_path)
    csv_schema = "event_time string, event_type string, product_id bigint, category_id bigint, " \
                 "category_code string, brand string, price double, user_id bigint, user_session string, " \
                 "price_is_illegal int, dt date"
    csv = spark.read.options(**csv_opts).schema(csv_schema).csv(csv_path)
    pq = read_detail(spark, pq_path)
    return scan_totals(csv, F.col("event_time").startswith(day), "csv").unionByName(
        scan_totals(pq, F.col("dt") == F.lit(day).cast("date"), "parquet")
    )


def scan_totals(df: DataFrame, day_test: F.Column, fmt: str) -> DataFrame:
    """Row count, exact price sum and one day's rows of a stored detail table. The day count is
    its own filtered scan, so on Parquet it reads only that day's folder."""
    totals = df.agg(F.count(F.lit(1)).alias("rows"), money_sum("price").alias("price_sum"))
    day = df.where(day_test).agg(F.count(F.lit(1)).alias("day_rows"))
    return totals.crossJoin(day).select(
        F.lit(fmt).alias("format"), "rows", F.col("price_sum").cast("double"), "day_rows"
    )


def daily_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily warehouse run, each step only after the previous one succeeded: register the
    raw partitions, clean all months into the detail table (dynamic partition overwrite), then
    replace the RFM, funnel and retention marts built from that detail table."""
    steps = []
    raw_table = register_raw_layer(spark, source_dir)
    db = raw_table.rsplit(".", 1)[0]
    steps.append((1, "repair_partitions", "raw_events", spark.table(raw_table).count()))

    detail_table = f"{db}.detail_events"
    overwrite_table_partitions(cl.warehouse_detail(spark.table(raw_table)), detail_table)
    steps.append((2, "clean", "detail_events", spark.table(detail_table).count()))

    marts = [
        (3, "rfm", "mart_user_rfm", lambda d: rfm.rfm_metrics(d, cj.RFM_AS_OF)),
        (4, "funnel", "mart_funnel_stats", lambda d: fn.funnel_stats(d)),
        (5, "retention", "mart_user_retention", lambda d: rt.cohort_retention(d, cj.MART_MAX_PERIOD)),
    ]
    for order, step, table, build in marts:
        full = f"{db}.{table}"
        cat.replace_table(build(spark.table(detail_table)), full)
        steps.append((order, step, table, spark.table(full).count()))
    return spark.createDataFrame(steps, "step_order int, step string, target_table string, rows_written long")



# Reference SQL (DuckDB) for the storage jobs; the detail variants reuse the cleaning rules.
RAW_MONTH_PARTITIONS_SQL = """
SELECT dt_month, count(*)::BIGINT AS rows FROM shop_events GROUP BY dt_month
"""

EXTRACT_MONTH_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM shop_events WHERE starts_with(event_time, '2023-10')
"""

FILE_DETAIL_JOB_SQL = f"""
WITH c AS (
    SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price,
           user_id, user_session
    FROM shop_events
),
p AS (SELECT {cl.EVENT_TIME_SQL} AS ts, * FROM c)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       ts AS event_timestamp, CAST(ts AS DATE) AS dt,
       CAST(CASE WHEN price <= 0 THEN 1 ELSE 0 END AS INTEGER) AS price_is_illegal
FROM p
"""

WAREHOUSE_DETAIL_JOB_SQL = f"""
WITH bots AS (
    SELECT user_session FROM shop_events WHERE user_session IS NOT NULL
    GROUP BY user_session HAVING count(*) > 500
),
p AS (
    SELECT {cl.EVENT_TIME_SQL} AS ts, * FROM shop_events
    WHERE user_session IS NULL OR user_session NOT IN (SELECT user_session FROM bots)
)
SELECT ts AS event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session,
       CAST(CASE WHEN price IS NULL THEN NULL WHEN price <= 0 THEN 1 ELSE 0 END AS INTEGER) AS price_is_illegal,
       CAST(ts AS DATE) AS dt
FROM p
"""

_BATCH_A = cl.DETAIL_SQL.replace(
    "FROM shop_events", "FROM (SELECT * FROM shop_events WHERE dt_month IN ('2023-09', '2023-10', '2023-11'))"
)
_BATCH_B = cl.DETAIL_SQL.replace("FROM shop_events", "FROM (SELECT * FROM shop_events WHERE dt_month = '2023-12')")

RELOAD_DETAIL_DAYS_SQL = f"""
WITH a AS ({_BATCH_A}), b AS ({_BATCH_B})
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.dt IS NOT DISTINCT FROM a.dt)
UNION ALL
SELECT * FROM b
"""

STORAGE_SCAN_TOTALS_SQL = f"""
WITH d AS ({cl.DETAIL_SQL}),
t AS (
    SELECT count(*)::BIGINT AS rows,
           CAST(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(20, 2)) END) AS DOUBLE) AS price_sum,
           count(*) FILTER (WHERE dt = DATE '2023-11-24')::BIGINT AS day_rows
    FROM d
)
SELECT 'csv' AS format, * FROM t UNION ALL SELECT 'parquet', * FROM t
"""

_WAREHOUSE_D = f"WITH d AS ({WAREHOUSE_DETAIL_JOB_SQL})"

DAILY_BATCH_SQL = f"""
SELECT 1 AS step_order, 'repair_partitions' AS step, 'raw_events' AS target_table,
       (SELECT count(*) FROM shop_events)::BIGINT AS rows_written
UNION ALL SELECT 2, 'clean', 'detail_events', (SELECT count(*) FROM ({WAREHOUSE_DETAIL_JOB_SQL}))::BIGINT
UNION ALL SELECT 3, 'rfm', 'mart_user_rfm',
    ({_WAREHOUSE_D} SELECT count(DISTINCT user_id) FROM d WHERE event_type = 'purchase' AND user_id IS NOT NULL)::BIGINT
UNION ALL SELECT 4, 'funnel', 'mart_funnel_stats',
    (SELECT count(*) FROM ({fn.FUNNEL_STATS_MART_SQL.replace(cl.DETAIL_SQL, WAREHOUSE_DETAIL_JOB_SQL)}))::BIGINT
UNION ALL SELECT 5, 'retention', 'mart_user_retention',
    (SELECT count(*) FROM ({rt.RETENTION_MART_SQL.replace(cl.DETAIL_SQL, WAREHOUSE_DETAIL_JOB_SQL)}))::BIGINT
"""

EXPORT_SERVING_CSV_SQL = f"""
SELECT 'funnel_stats' AS mart, 'written' AS status, (SELECT count(*) FROM ({fn.FUNNEL_STATS_MART_SQL}))::BIGINT AS rows
UNION ALL SELECT 'user_retention', 'written', (SELECT count(*) FROM ({rt.COHORT_RETENTION_SQL}))::BIGINT
UNION ALL SELECT 'user_rfm', 'written', (SELECT count(*) FROM ({rfm.RFM_SEGMENTS8_SQL}))::BIGINT
UNION ALL SELECT 'user_clusters', 'written', (SELECT count(*) FROM ({kj.cl.RFM_SCALED_FEATURES_SQL}))::BIGINT
"""

READ_SERVING_FUNNEL_SQL = fn.FUNNEL_STATS_MART_SQL
