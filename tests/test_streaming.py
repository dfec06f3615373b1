"""Streaming jobs over small made-up files that arrive in two rounds with a stop in between:
the results equal the batch jobs over all rows, with no row lost or counted twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators.cleaning import build_detail, dedup_events, session_event_counts
from cartwheel.operators.funnel import funnel_daily
from cartwheel.schemas import DETAIL_COLUMNS, RAW_LAYER_SCHEMA
from cartwheel.session import new_run_dir
from cartwheel.sources.layers import path_exists
from cartwheel.streaming import ingest
from tests.conftest import assert_same_rows

MAX_EVENTS = 2


def _rows():
    # Made-up events. Session B passes the threshold only with its second file; the first
    # A row is copied into the second file; a late October row arrives with November.
    t = "2019-{}-{} 10:00:0{} UTC"
    first = [
        (t.format("10", "01", 1), "view", 1, 1, None, "x", 5.0, 1, "A", "2019-10"),
        (t.format("10", "01", 2), "purchase", 1, 1, None, "x", 7.5, 1, "A", "2019-10"),
        (t.format("10", "02", 1), "view", 2, 1, None, "y", 5.0, 2, "B", "2019-10"),
        (t.format("10", "02", 2), "cart", 2, 1, None, "y", 5.0, 2, "B", "2019-10"),
    ]
    second = [
        (t.format("10", "01", 1), "view", 1, 1, None, "x", 5.0, 1, "A", "2019-11"),
        (t.format("11", "03", 1), "view", 2, 1, None, "y", 5.0, 2, "B", "2019-11"),
        (t.format("10", "05", 3), "purchase", 3, 1, None, None, 3.0, 3, "C", "2019-11"),
        (t.format("11", "04", 4), "view", 4, 1, None, None, None, 4, None, "2019-11"),
    ]
    return first, second


def _arrive(spark, rows, inbox):
    spark.createDataFrame(rows, RAW_LAYER_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def test_detail_and_daily_funnel_streams_resume(spark):
    first, second = _rows()
    root = new_run_dir(spark, "stream_test")
    inbox = f"{root}/inbox"
    _arrive(spark, first, inbox)
    ingest.ingest_daily_funnel(spark, inbox, f"{root}/state", f"{root}/ck", MAX_EVENTS)
    _arrive(spark, second, inbox)
    daily = ingest.ingest_daily_funnel(spark, inbox, f"{root}/state", f"{root}/ck", MAX_EVENTS)
    detail = ingest.ingest_detail(spark, inbox, f"{root}/state2", f"{root}/ck2", MAX_EVENTS)

    everything = spark.createDataFrame(first + second, RAW_LAYER_SCHEMA)
    expected = build_detail(everything, max_events=MAX_EVENTS)
    assert_same_rows(detail.select(*DETAIL_COLUMNS), [tuple(r) for r in expected.collect()])
    assert "B" not in {r.user_session for r in detail.collect()}
    exp_daily = funnel_daily(expected).select("event_type", "session_count", "user_count", "dt")
    assert_same_rows(daily, [tuple(r) for r in exp_daily.collect()])


def test_bot_session_stream_counts_distinct_rows_once(spark):
    first, second = _rows()
    root = new_run_dir(spark, "stream_bots_test")
    inbox = f"{root}/inbox"
    _arrive(spark, first, inbox)
    ingest.stream_bot_sessions(spark, inbox, f"{root}/sink", f"{root}/ck", 1)
    _arrive(spark, second, inbox)
    got = ingest.stream_bot_sessions(spark, inbox, f"{root}/sink", f"{root}/ck", 1)
    everything = spark.createDataFrame(first + second, RAW_LAYER_SCHEMA)
    counts = session_event_counts(dedup_events(everything)).where(
        F.col("user_session").isNotNull() & (F.col("event_cnt") > 1)
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, counts.collect()))
    assert dict(map(tuple, got.collect())) == {"A": 2, "B": 3}
    # Rows are kept once, in tables by day, not in the stream's checkpoint too.
    assert not path_exists(spark, f"{root}/ck/state")
