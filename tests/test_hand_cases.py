"""Small hand-worked cases, properties against brute force, empty inputs and plan checks.

All rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions.quantiles import approx_quantiles, exact_quantiles
from cartwheel.operators import metrics as mt
from cartwheel.operators import profiling as pr
from cartwheel.operators import retention as rt
from cartwheel.operators import rfm
from cartwheel.operators.funnel import funnel_stats
from cartwheel.plans import funnel_jobs, warehouse as wh
from cartwheel.schemas import DETAIL_SCHEMA
from cartwheel.session import session_conf

D = dt.date


def _detail(spark, rows):
    """Detail rows from (event_type, user_id, user_session, dt, price, event_time) tuples."""
    full = [
        (ts, et, 1, 1, None, None, price, uid, sess, 0, day)
        for et, uid, sess, day, price, ts in rows
    ]
    return spark.createDataFrame(full, DETAIL_SCHEMA)


def test_retention_small_case(spark):
    acts = [(1, 1), (1, 2), (1, 4), (2, 1), (3, 2), (3, 3)]
    d = _detail(spark, [("view", u, "s", D(2019, 10, day), 1.0, None) for u, day in acts])
    got = {(r.cohort_date.day, r.period): (r.retention_count, r.cohort_size) for r in rt.cohort_retention(d).collect()}
    assert got == {(1, 0): (2, 2), (1, 1): (1, 2), (1, 3): (1, 2), (2, 0): (1, 1), (2, 1): (1, 1)}
    nd = {r.dt.day: (r.active_users, r.retained_users) for r in rt.next_day_retention(d).collect()}
    assert nd == {1: (2, 1), 2: (2, 1), 3: (1, 0), 4: (1, 0)}


def test_frequency_cuts_collapse(spark):
    freqs = [1] * 65 + [2] * 20 + [3] * 10 + [9] * 5
    m = spark.createDataFrame(
        [(i, 1, f, 10.0 + i) for i, f in enumerate(freqs)], "user_id long, recency int, frequency long, monetary double"
    )
    scored = {r.frequency: r.f_score for r in rfm.rfm_scores(m).collect()}
    assert scored == {1: 2, 2: 3, 3: 3, 9: 3}


def test_eight_segments_one_each(spark):
    rows = [(5, 3, 5, 4), (4, 3, 3, 2), (4, 2, 2, 1), (3, 2, 1, 1), (3, 3, 3, 2), (3, 3, 1, 2), (2, 3, 4, 3), (1, 2, 1, 1)]
    scored = spark.createDataFrame(
        [(i, 1, freq, 1.0, r, f, m) for i, (r, f, m, freq) in enumerate(rows)],
        "user_id long, recency int, frequency long, monetary double, r_score int, f_score int, m_score int",
    )
    got = [r.rfm_segment for r in rfm.rfm_segments8(scored).orderBy("user_id").collect()]
    assert got == rfm.SEGMENTS8


def test_p999_threshold(spark):
    df = spark.createDataFrame([(float(p),) for p in range(1, 2001)], "price double")
    rows = {r.rule: r for r in pr.price_outlier_audit(df).collect()}
    assert rows["price > P99.9"].threshold == 1998.0 and rows["price > P99.9"]["count"] == 2
    assert rows["price < 0"].threshold is None


def test_salted_count_keeps_keys_whole(spark):
    df = spark.createDataFrame([(None,)] * 6 + [("a_b",)] * 3 + [("a",)], "brand string")
    got = {r.brand: r.cnt for r in pr.salted_count(df, "brand", 10).collect()}
    assert got == {None: 6, "a_b": 3, "a": 1}


def test_week_and_serving_key(spark):
    df = spark.createDataFrame([(D(2019, 12, 30), D(2023, 1, 1))], "a date, b date")
    from cartwheel.functions.columns import iso_week_label, md5_prefix_key
    r = df.select(iso_week_label("a").alias("a"), iso_week_label("b").alias("b"),
                  md5_prefix_key(F.lit(1)).alias("k")).first()
    assert (r.a, r.b, r.k) == ("2020-W01", "2022-W52", "c4ca_1")


def test_ordered_funnel_small_case(spark):
    t = [dt.datetime(2019, 10, 1, 10, 0, s) for s in range(6)]
    rows = [
        ("view", 1, "s1", D(2019, 10, 1), 1.0, t[0]), ("view", 1, "s1", D(2019, 10, 1), 1.0, t[1]),
        ("cart", 1, "s1", D(2019, 10, 1), 1.0, t[2]), ("purchase", 1, "s1", D(2019, 10, 1), 1.0, t[3]),
        ("view", 1, "s2", D(2019, 10, 1), 1.0, t[4]), ("purchase", 1, "s2", D(2019, 10, 1), 1.0, t[5]),
        ("purchase", 2, "s3", D(2019, 10, 1), 1.0, t[0]),
    ]
    got = {(r.basis, r.stage): r.units for r in mt.ordered_funnel(_detail(spark, rows)).collect()}
    assert (got["session", "view"], got["session", "cart"], got["session", "purchase"]) == (2, 1, 1)
    assert (got["user", "view"], got["user", "cart"], got["user", "purchase"]) == (1, 1, 1)


def test_empty_inputs(spark):
    d = spark.createDataFrame([], DETAIL_SCHEMA)
    assert funnel_stats(d).count() == 0
    assert rt.cohort_retention(d).count() == 0
    assert rfm.rfm_metrics(d, "2024-01-01").count() == 0
    k = rfm.buyer_kpis(rfm.rfm_metrics(d, "2024-01-01")).first()
    assert k.buyers == 0 and k.avg_frequency is None and k.repeat_pct is None
    q = pr.price_quantiles(d).first()
    assert (q.p01, q.p50, q.p99, q.p999) == (None, None, None, None)
    assert pr.price_histogram(d).count() == 0
    rates = pr.missing_rates(d.select("price", "brand"), ["price", "brand"]).collect()
    assert all(r.missing_rate == 0.0 for r in rates)
    audit = {r.rule: r.rate for r in pr.price_outlier_audit(d).collect()}
    assert set(audit.values()) == {0.0}
    assert mt.conversion_rates(d).where("cart_per_view IS NOT NULL").count() == 0


def _brute(values, p):
    """Smallest value with at least a fraction p of the values at or below it."""
    xs = sorted(values)
    need = Fraction(repr(p)) * len(xs)
    return next((x for i, x in enumerate(xs) if i + 1 >= need), None)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-5, 40)), min_size=1, max_size=60))
def test_exact_quantiles_match_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "g string, x long")
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p999": 0.999}
    got = {r.g: r for r in exact_quantiles(df, "x", probs, by=["g"], ranges=4).collect()}
    for g in {k for k, _ in pairs}:
        vals = [x for k, x in pairs if k == g]
        for name, p in probs.items():
            assert got[g][name] == _brute(vals, p), (g, name, vals)
    whole = exact_quantiles(df, "x", probs, ranges=4).first()
    assert whole["p50"] == _brute([x for _, x in pairs], 0.5)
    approx = approx_quantiles(df, "x", probs).first()
    assert approx["n"] == len(pairs)


def test_plans_prune_and_stay_in_jvm(spark, data_root):
    source = f"{data_root}/sf0.001"
    d = wh.detail(spark, source)
    day = d.where(F.col("dt") == F.lit("2023-10-02").cast("date")).select("brand")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ReadSchema: struct<brand:string>" in plan
    mart_plan = funnel_stats(d.select(*funnel_jobs.FUNNEL_COLUMNS))._jdf.queryExecution().executedPlan().toString()
    for marker in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]:
        assert marker not in mart_plan
    assert "category_code" not in mart_plan.split("ReadSchema")[1].split("\n")[0]


def test_cleaning_shuffles_raw_rows_once(spark, data_root):
    from cartwheel.operators.cleaning import build_detail, cleaning_summary

    raw = wh.shop_events(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (build_detail(raw), cleaning_summary(raw)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "ReusedExchange" in plan
            shuffles = [ln for ln in plan.split("\n") if ("Exchange hashpartitioning(" in ln or "Exchange rangepartitioning(" in ln) and "Reused" not in ln]
            assert len(shuffles) == 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_bot_lists_are_sent_to_the_rows(spark, data_root):
    """Distinct rows are not shuffled and sorted again to find bots, however large the tables look."""
    from cartwheel.operators.cleaning import build_detail, cleaning_summary

    with session_conf(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        raw = wh.shop_events(spark, f"{data_root}/sf0.001")
        for df in (build_detail(raw), cleaning_summary(raw)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_mart_previews_and_failed_reconciliation(spark):
    from cartwheel.operators.verification import mart_previews, reconcile_marts

    # Made-up marts: the global purchase row says 3 buyers, the RFM mart holds 2, and one
    # period-0 retention row has a rate below 1.
    m = spark.createDataFrame(
        [("purchase", 4, 3, "global", None, None), ("view", 9, 5, "global", None, None),
         ("view", 9, 5, "daily", D(2019, 10, 1), None)],
        "event_type string, session_count long, user_count long, dimension string, dt date, brand string",
    )
    r = spark.createDataFrame(
        [(D(2019, 10, 1), p, 2, 2, 1.0 if p else 0.5) for p in range(12)],
        "cohort_date date, period int, retention_count long, cohort_size long, retention_rate double",
    )
    f = spark.createDataFrame([(1, 1, 1, 1.0), (2, 1, 1, 2.0)], "user_id long, recency int, frequency long, monetary double")
    checks = {row.check: (row.expected, row.actual, row.passed) for row in reconcile_marts(m, r, f).collect()}
    assert checks == {
        "funnel_buyers_vs_rfm": (3, 2, False),
        "day0_rate_not_one": (0, 1, False),
        "funnel_dimensions": (3, 2, False),
        "empty_marts": (0, 0, True),
    }
    seg = f.withColumn("rfm_segment", F.lit("Loyal"))
    previews = mart_previews(m, r, seg)
    assert previews["funnel_global"].count() == 2
    assert previews["retention_head"].count() == 8
    assert previews["segments"].first()["users"] == 2


def test_single_file_export(spark):
    from cartwheel.session import new_run_dir
    from cartwheel.sources.layers import export_csv

    path = new_run_dir(spark, "single_export")
    df = spark.range(50).repartition(5).selectExpr("id AS user_id", "id * 2 AS v")
    assert export_csv(df, path, single_file=True) == "written"
    files = [r[0] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    assert len([p for p in files if p.endswith(".csv")]) == 1
    assert spark.read.option("header", True).csv(path).count() == 50
