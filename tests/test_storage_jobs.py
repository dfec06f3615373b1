"""Storage jobs: reference SQL checks, round trips, partial overwrites and re-runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import build_detail, dedup_events
from cartwheel.plans import storage_jobs as sj
from cartwheel.schemas import RAW_EVENT_SCHEMA, RAW_LAYER_SCHEMA
from cartwheel.session import new_run_dir, session_conf
from cartwheel.sources.layers import export_csv, overwrite_days, read_detail, read_serving, write_detail
from tests.conftest import assert_same_rows, oracle_rows

CASES = [
    (sj.raw_month_partitions, sj.RAW_MONTH_PARTITIONS_SQL),
    (sj.extract_month, sj.EXTRACT_MONTH_SQL),
    (sj.file_detail_job, sj.FILE_DETAIL_JOB_SQL),
    (sj.warehouse_detail_job, sj.WAREHOUSE_DETAIL_JOB_SQL),
    (sj.reload_detail_days, sj.RELOAD_DETAIL_DAYS_SQL),
    (sj.storage_scan_totals, sj.STORAGE_SCAN_TOTALS_SQL),
    (sj.read_serving_funnel, sj.READ_SERVING_FUNNEL_SQL),
    (sj.daily_batch, sj.DAILY_BATCH_SQL),
    (sj.export_serving_csv, sj.EXPORT_SERVING_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), oracle_rows(source, sql))


def test_daily_batch_rerun_does_not_duplicate(spark, data_root):
    source = f"{data_root}/sf0.001"
    first = sorted(map(tuple, sj.daily_batch(spark, source).collect()))
    again = sorted(map(tuple, sj.daily_batch(spark, source).collect()))
    assert first == again


def test_partial_overwrite_keeps_other_days(spark):
    path = new_run_dir(spark, "overwrite_test")
    schema = "x long, dt date"
    day1, day2 = dt.date(2019, 10, 1), dt.date(2019, 10, 2)
    write_detail(spark.createDataFrame([(1, day1), (2, day2), (3, day2)], schema), path)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    overwrite_days(spark.createDataFrame([(9, day2)], schema), path)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    got = sorted((r.x, r.dt) for r in spark.read.parquet(path).collect())
    assert got == [(1, day1), (9, day2)]


def test_serving_csv_round_trip_and_bad_dates(spark):
    path = new_run_dir(spark, "serving_test")
    rows = [("view", 3, 2, "brand", None, " spaced "), ("cart", 1, 1, "daily", dt.date(2023, 9, 1), None),
            ("view", 1, 1, "brand", None, "")]
    df = spark.createDataFrame(rows, read_serving(spark, path, "funnel_stats").schema)
    assert export_csv(df, path) == "written"
    assert export_csv(df, path) == "skipped_exists"
    assert export_csv(None, path) == "skipped_missing"
    back = sorted(map(tuple, read_serving(spark, path, "funnel_stats").collect()), key=repr)
    # Spaces survive, and an empty string stays apart from NULL.
    assert back == sorted(rows, key=repr)
    bad = new_run_dir(spark, "serving_bad")
    # A made-up export with an unparsable date.
    spark.createDataFrame([("view,1,1,daily,2023-13-45,",)], "value string").coalesce(1).write.text(bad)
    got = read_serving(spark, bad, "funnel_stats").collect()
    assert len(got) == 0 or got[0]["dt"] is None
    missing = read_serving(spark, bad + "-absent", "funnel_stats")
    assert missing.count() == 0 and missing.columns == df.columns


def test_cleaning_hand_case(spark):
    # Made-up events: session A with a copy and a zero price, B with three views, three rows
    # without a session and NULL price, and C with an unparsable time.
    t = "2019-10-01 10:00:0{} UTC"
    rows = [
        (t.format(1), "view", 1, 1, None, "x", 5.0, 1, "A"),
        (t.format(1), "view", 1, 1, None, "x", 5.0, 1, "A"),
        (t.format(2), "purchase", 1, 1, None, "x", 0.0, 1, "A"),
        (t.format(3), "view", 2, 1, None, "x", 5.0, 2, "B"),
        (t.format(4), "view", 3, 1, None, "x", 5.0, 2, "B"),
        (t.format(5), "view", 4, 1, None, "x", 5.0, 2, "B"),
        (t.format(6), "view", 5, 1, None, "x", None, 3, None),
        (t.format(7), "view", 6, 1, None, "x", None, 3, None),
        (t.format(8), "view", 7, 1, None, "x", None, 3, None),
        ("bad", "view", 8, 1, None, "x", 5.0, 4, "C"),
    ]
    raw = spark.createDataFrame([r + ("2019-10",) for r in rows], RAW_LAYER_SCHEMA)
    d = build_detail(raw, max_events=2).collect()
    assert len(d) == 6
    assert sum(r.price_is_illegal for r in d) == 1
    assert [r.dt for r in d if r.user_session == "C"] == [None]
    assert len(build_detail(raw, dedup=False, max_events=2).collect()) == 4


def test_utc_day_in_other_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        raw = spark.createDataFrame(
            [("2019-10-01 23:59:59 UTC", "view", 1, 1, None, None, 1.0, 1, "s", "2019-10")], RAW_LAYER_SCHEMA)
        assert build_detail(raw).first().dt == dt.date(2019, 10, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_count_prunes_partitions(spark, data_root):
    sj.storage_scan_totals(spark, f"{data_root}/sf0.001")
    from cartwheel.session import work_dir
    key = sj._key(spark, f"{data_root}/sf0.001", "storage")
    pq = read_detail(spark, work_dir(spark, "storage", key, "parquet"))
    plan = pq.where(F.col("dt") == F.lit("2023-11-24").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2023-11-24" in plan


def test_distinct_rows_lie_in_order_of_time(spark):
    """So that the detail table is written by day without another shuffle; the events are made up."""
    days = [f"2019-10-{1 + k % 28:02d} 10:00:00 UTC" for k in range(280)]
    raw = spark.createDataFrame([(day, "view", k // 2, 1, None, None, 1.0, k // 2, "s") for k, day in enumerate(sorted(days))], RAW_EVENT_SCHEMA)
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = dedup_events(raw).groupBy(F.spark_partition_id().alias("task")).agg(F.min("event_time").alias("a"), F.max("event_time").alias("b"), F.count("*").alias("n")).collect()
    assert len(rows) > 1 and sum(r.n for r in rows) == 140
    ranges = sorted((r.a, r.b) for r in rows)
    assert all(earlier[1] <= later[0] for earlier, later in zip(ranges, ranges[1:]))
