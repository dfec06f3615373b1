"""Incremental detail and RFM merges equal the batch results, including copies and bot
sessions that span batches, re-applied batches and resumed runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import build_detail
from cartwheel.operators.rfm import rfm_metrics
from cartwheel.plans import incremental_jobs as ij
from cartwheel.schemas import DETAIL_COLUMNS, RAW_LAYER_SCHEMA
from cartwheel.session import new_run_dir
from cartwheel.streaming.detail_state import IncrementalDetail
from tests.conftest import assert_same_rows


def _raw(spark):
    # Made-up events: session B grows past the threshold only in the second batch, a copy of
    # an A row arrives again in the second batch, and a C row has no parsable time.
    t = "2019-10-0{} 10:00:0{} UTC"
    rows = [
        (t.format(1, 1), "view", 1, 1, None, "x", 5.0, 1, "A", "2019-10"),
        (t.format(1, 2), "purchase", 1, 1, None, "x", 7.5, 1, "A", "2019-10"),
        (t.format(2, 1), "view", 2, 1, None, "y", 5.0, 2, "B", "2019-10"),
        (t.format(2, 2), "purchase", 2, 1, None, "y", 9.0, 2, "B", "2019-10"),
        ("bad", "purchase", 3, 1, None, None, 1.0, 3, "C", "2019-10"),
        (t.format(1, 2), "purchase", 1, 1, None, "x", 7.5, 1, "A", "2019-11"),
        (t.format(3, 1), "view", 2, 1, None, "y", 5.0, 2, "B", "2019-11"),
        (t.format(3, 2), "purchase", 4, 1, None, None, None, 4, None, "2019-11"),
    ]
    return spark.createDataFrame(rows, RAW_LAYER_SCHEMA)


def test_incremental_detail_equals_batch(spark):
    raw = _raw(spark)
    state = IncrementalDetail(spark, new_run_dir(spark, "inc_test"), max_events=2)
    state.apply(raw.where(F.col("dt_month") == "2019-10"), 0)
    after_first = {r.user_session for r in state.detail().collect()}
    assert "B" in after_first
    state.apply(raw.where(F.col("dt_month") == "2019-11"), 1)
    state.apply(raw.where(F.col("dt_month") == "2019-11"), 1)
    expected = build_detail(raw, max_events=2).collect()
    assert_same_rows(state.detail().select(*DETAIL_COLUMNS), [tuple(r) for r in expected])
    assert "B" not in {r.user_session for r in state.detail().collect()}


def test_rows_of_a_batch_are_shuffled_once(spark):
    raw = _raw(spark)
    state = IncrementalDetail(spark, new_run_dir(spark, "inc_test"), max_events=2)
    state.add(raw.where(F.col("dt_month") == "2019-10"), 0)
    new = state.new_rows(raw, 1)
    assert sorted(r.event_time[:10] for r in new.collect()) == ["2019-10-03"] * 2
    assert new._jdf.queryExecution().sparkPlan().toString().count("Exchange") == 1
    assert new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_a_day_without_time_is_rebuilt_alone(spark):
    # Made-up events without a readable time; the second batch repeats the first.
    raw = _raw(spark).where(F.col("event_time") == "bad")
    state = IncrementalDetail(spark, new_run_dir(spark, "inc_test"), max_events=2)
    for batch in range(2):
        state.apply(raw, batch)
    assert [(r.user_session, r.dt) for r in state.detail().collect()] == [("C", None)]


def test_rfm_merge_equals_batch_and_resumes(spark):
    raw = _raw(spark)
    root = new_run_dir(spark, "rfm_merge_test")
    months = ["2019-10", "2019-11"]
    ij.merge_months(spark, raw, months[:1], root, as_of="2019-11-01", max_events=2)
    final = ij.merge_months(spark, raw, months, root, as_of="2019-11-01", max_events=2)
    expected = rfm_metrics(build_detail(raw, max_events=2), "2019-11-01").collect()
    assert_same_rows(final, [tuple(r) for r in expected])
    assert 2 not in {r.user_id for r in final.collect()}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_upsert_rfm_matches_batch(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = ij.upsert_rfm_by_month(spark, source)
    from cartwheel.plans import customer_jobs as cj
    assert_same_rows(got, [tuple(r) for r in cj.rfm_metrics(spark, source).collect()])
