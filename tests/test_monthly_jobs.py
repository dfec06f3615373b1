"""The lasting monthly warehouse and the file-based run."""

import math
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import funnel, retention, rfm
from cartwheel.operators.cleaning import DETAIL_SQL
from cartwheel.plans import file_jobs, monthly_jobs, storage_jobs
from cartwheel.plans import warehouse as wh
from cartwheel.schemas import DETAIL_SCHEMA, EVENT_COLUMNS, RAW_EVENT_SCHEMA
from cartwheel.session import new_run_dir
from cartwheel.sources.layers import SERVING_CSV_OPTIONS
from cartwheel.sources.raw import read_raw_csv
from cartwheel.sources.versions import read_parts, replace_part
from tests.conftest import assert_same_rows, duck, oracle_rows

MART_SQL = {"mart_user_rfm": rfm.RFM_METRICS_SQL, "mart_funnel_stats": funnel.FUNNEL_STATS_MART_SQL, "mart_user_retention": retention.RETENTION_MART_SQL}


def detail_sql(month):
    return f"SELECT * EXCLUDE (dt_month) FROM ({monthly_jobs.MONTHLY_DETAIL_SQL}) WHERE dt_month <= '{month}'"


def table_sql(name, month):
    return detail_sql(month) if name == "detail_events" else MART_SQL[name].replace(DETAIL_SQL, detail_sql(month))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_months_add_up(spark, data_root, folder):
    source, warehouse = f"{data_root}/{folder}", new_run_dir(spark, "warehouse")
    got = {(r.dt_month, r.target_table): (r.rows_before, r.rows_after) for r in monthly_jobs.monthly_warehouse_run(spark, source, warehouse).collect()}
    con, before = duck(source), dict.fromkeys(monthly_jobs.TABLES, 0)
    months = [m for (m,) in con.sql("SELECT DISTINCT dt_month FROM shop_events ORDER BY 1").fetchall()]
    assert len(got) == 4 * len(months)
    for month in months:
        for name in monthly_jobs.TABLES:
            rows = con.sql(f"SELECT count(*) FROM ({table_sql(name, month)})").fetchall()[0][0]
            assert got[month, name] == (before[name], rows)
            before[name] = rows
    for name in monthly_jobs.TABLES:
        assert_same_rows(monthly_jobs.monthly_table(spark, warehouse, name), con.sql(table_sql(name, months[-1])).fetchall())
    # The same months again change nothing.
    again = monthly_jobs.monthly_warehouse_run(spark, source, warehouse).collect()
    assert all(r.rows_before == r.rows_after == before[r.target_table] for r in again)


OTHER_SESSION = """
import sys
from pyspark.sql import SparkSession
from cartwheel.plans import monthly_jobs, warehouse
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "4").getOrCreate()
source, target, month = sys.argv[1:]
monthly_jobs.load_month(spark, target, warehouse.shop_events(spark, source), month)
"""


def test_another_process_goes_on_with_the_tables(spark, data_root, sf0001):
    target = new_run_dir(spark, "warehouse")
    subprocess.run([sys.executable, "-c", OTHER_SESSION, sf0001, target, "2023-09"], check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    first = monthly_jobs.monthly_table(spark, target, "detail_events").count()
    assert first > 0
    # What a stopped write leaves is never read.
    os.makedirs(f"{target}/detail_events/data/part=2023-10-stopped/dt=2023-10-01")
    spark.range(5).write.parquet(f"{target}/mart_user_rfm/data/part=all-stopped")
    assert monthly_jobs.monthly_table(spark, target, "detail_events").count() == first
    monthly_jobs.load_month(spark, target, wh.shop_events(spark, sf0001), "2023-10")
    for name in monthly_jobs.TABLES:
        assert_same_rows(monthly_jobs.monthly_table(spark, target, name), oracle_rows(sf0001, table_sql(name, "2023-10")))


def test_failed_write_keeps_the_table(spark):
    table = new_run_dir(spark, "versions")
    one = spark.range(3).withColumn("dt", F.lit("2023-09-01").cast("date"))
    assert read_parts(spark, table, one.schema).count() == 0
    replace_part(one, table, "a", key="dt")
    with pytest.raises(Exception, match="made up"):
        replace_part(one.withColumn("id", F.when(F.col("id") > 1, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long")), table, "a", key="dt")
    replace_part(one.where("id = 1"), table, "b", key="dt")
    assert sorted(r.id for r in read_parts(spark, table, one.schema).collect()) == [0, 1, 1, 2]
    assert DETAIL_SCHEMA.fieldNames()[-1] == "dt"


def raw_files(spark, source):
    folder = new_run_dir(spark, "raw_csv")
    raw = wh.shop_events(spark, source).select(*EVENT_COLUMNS, "dt_month")
    raw.write.partitionBy("dt_month").options(**SERVING_CSV_OPTIONS).csv(folder)
    return folder


def test_raw_csv_gives_values_back(spark, odd):
    # Made-up values with quotes, commas and blanks.
    texts = [None, "", " a ", 'say "hi"', "a,b", "back\\slash\\", '"', "'"]
    made_up = spark.createDataFrame([(t, "x", 1, None, t, t, p, None, t) for t in texts for p in (None, math.nan, -0.5)], RAW_EVENT_SCHEMA)
    folder = new_run_dir(spark, "raw_csv")
    made_up.write.options(**SERVING_CSV_OPTIONS).csv(folder)
    assert_same_rows(read_raw_csv(spark, folder), [tuple(r) for r in made_up.collect()])
    assert_same_rows(read_raw_csv(spark, raw_files(spark, odd)).select(*EVENT_COLUMNS), oracle_rows(odd, f"SELECT {', '.join(EVENT_COLUMNS)} FROM shop_events"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_to_serving(spark, data_root, folder):
    source, target = f"{data_root}/{folder}", new_run_dir(spark, "files")
    raw = raw_files(spark, source)
    first = file_jobs.csv_to_serving(spark, raw, target).collect()
    detail = storage_jobs.FILE_DETAIL_JOB_SQL
    events = f"SELECT * EXCLUDE (event_time, event_timestamp), event_timestamp AS event_time FROM ({detail})"
    sql = {
        "detail": detail,
        "funnel_stats": funnel.FUNNEL_STATS_MART_SQL.replace(DETAIL_SQL, events),
        "user_retention": retention.COHORT_RETENTION_SQL.replace(DETAIL_SQL, events),
        "user_rfm": rfm.RFM_SEGMENTS_SQL.replace(DETAIL_SQL, events),
    }
    assert [(r.step_order, r.output) for r in first] == list(enumerate(file_jobs.TOTALS, 1))
    for row in first:
        if row.output in sql:
            value = file_jobs.TOTALS[row.output]
            rows, total = duck(source).sql(f"SELECT count(*), coalesce(sum({value}) FILTER (NOT isnan({value}::DOUBLE)), 0) FROM ({sql[row.output]})").fetchall()[0]
            assert row.rows == rows and row.total == pytest.approx(float(total))
        assert row.exported_rows == (None if row.output == "detail" else row.rows)
    assert file_jobs.csv_to_serving(spark, raw, target).collect() == first
