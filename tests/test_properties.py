"""Laws the jobs must keep on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators import cleaning as cl
from cartwheel.operators import funnel as fn
from cartwheel.operators import metrics as mt
from cartwheel.operators import retention as rt
from cartwheel.operators import rfm
from cartwheel.plans import cleaning_jobs, customer_jobs
from cartwheel.plans import warehouse as wh


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_copy_removal_is_idempotent(spark, odd):
    raw = wh.shop_events(spark, odd)
    once = cl.dedup_events(raw)
    assert once.count() == cl.dedup_events(once).count()
    assert cl.build_detail(raw, drop_bots=False).count() == once.count()


def test_cleaning_summary_adds_up(spark, odd):
    s = cleaning_jobs.cleaning_summary(spark, odd).first()
    assert s.rows_read == s.duplicates_removed + s.bot_rows_removed + s.rows_kept
    assert s.rows_kept == wh.detail(spark, odd).count()


def test_raising_threshold_never_adds_bots(spark, odd):
    raw = wh.shop_events(spark, odd).select("user_session")
    counts = [cl.bot_sessions(raw, m).count() for m in (5, 50, 500, 5000)]
    assert counts == sorted(counts, reverse=True)


def test_cohort_sizes_sum_to_active_users(spark, odd):
    d = wh.detail(spark, odd)
    r = rt.cohort_retention(d)
    sizes = r.where("period = 0").agg(F.sum("cohort_size")).first()[0]
    active = d.where("user_id IS NOT NULL AND dt IS NOT NULL").select("user_id").distinct().count()
    assert sizes == active
    assert r.where("retention_rate <= 0 OR retention_rate > 1").count() == 0
    assert r.where("period = 0 AND retention_rate != 1").count() == 0


def test_every_buyer_has_one_segment(spark, odd):
    seg = customer_jobs.rfm_segments8(spark, odd)
    complete = rfm.complete_rows(customer_jobs.rfm_metrics(spark, odd)).count()
    assert seg.count() == complete == seg.select("user_id").distinct().count()
    assert {r[0] for r in seg.select("rfm_segment").distinct().collect()} <= set(rfm.SEGMENTS8)
    scores = seg.agg(F.min("r_score"), F.max("r_score"), F.min("m_score"), F.max("m_score")).first()
    assert 1 <= scores[0] <= scores[1] <= 5 and 1 <= scores[2] <= scores[3] <= 5


def test_scores_are_monotone(spark, odd):
    s = customer_jobs.rfm_scores(spark, odd)
    a, b = s.alias("a"), s.alias("b")
    worse = a.join(b, F.col("a.monetary") > F.col("b.monetary")).where(F.col("a.m_score") < F.col("b.m_score"))
    assert worse.count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    d = wh.detail(spark, odd)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(fn.funnel_stats(d)), _rows(rt.cohort_retention(d)), _rows(mt.daily_kpis(d))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(fn.funnel_stats(d.repartition(5))), _rows(rt.cohort_retention(d)), _rows(mt.daily_kpis(d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_sequential_funnel_never_grows(spark, odd):
    f = mt.ordered_funnel(wh.detail(spark, odd)).collect()
    for basis in ("user", "session"):
        units = [r.units for r in sorted((r for r in f if r.basis == basis), key=lambda r: r.stage_order)]
        assert units == sorted(units, reverse=True)
