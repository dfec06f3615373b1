"""Shopper jobs against reference SQL, and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import baskets, cleaning, migration, propensity, rfm, verification
from cartwheel.plans import cleaning_jobs, review_jobs, shopper_jobs
from cartwheel.plans import warehouse as wh
from cartwheel.session import new_run_dir
from tests.conftest import assert_same_rows, duck, oracle_rows

CASES = [
    (cleaning_jobs.monthly_cleaning_summary, cleaning.MONTHLY_CLEANING_SUMMARY_SQL),
    (review_jobs.mart_preview, verification.MART_PREVIEW_SQL),
    (shopper_jobs.purchase_orders, baskets.PURCHASE_ORDERS_SQL),
    (shopper_jobs.also_bought, baskets.ALSO_BOUGHT_SQL),
    (shopper_jobs.abandoned_carts, baskets.ABANDONED_CARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), oracle_rows(source, sql))


def test_monthly_summary_adds_up(spark, sf001):
    months = cleaning_jobs.monthly_cleaning_summary(spark, sf001).agg(*(F.sum(c) for c in ["rows_read", "copies_removed", "bot_rows_removed", "rows_kept"])).first()
    assert tuple(months) == tuple(cleaning_jobs.cleaning_summary(spark, sf001).first())[:4]


def test_busy_buyer_is_paired_in_tiles(spark):
    bought = spark.createDataFrame([(1, p) for p in range(60)] + [(2, 5), (2, 50), (3, 9)], "user_id long, product_id long")
    got = {(r[0], r[1]): r[2] for r in baskets.product_pairs(bought, tile=7).collect()}
    assert got == {(a, b): 2 if (a, b) == (5, 50) else 1 for a in range(60) for b in range(a + 1, 60)}


def test_cart_at_the_time_of_a_purchase_is_settled(spark):
    at = lambda hour: dt.datetime(2023, 10, 1, hour)
    rows = [("cart", 1, 1, at(1), 5.0), ("purchase", 1, 1, at(1), 5.0), ("cart", 1, 2, at(1), 5.0), ("purchase", 1, 3, at(9), 1.0),
            ("cart", 2, 1, at(2), 7.0), ("cart", 2, 1, at(3), None), ("cart", 2, 1, at(3), float("nan")), ("remove_from_cart", 2, 1, at(2), None)]
    d = spark.createDataFrame(rows, "event_type string, user_id long, product_id long, event_time timestamp, price double")
    got = {(r.user_id, r.product_id): (r.carted_at, r.carts, r.price) for r in baskets.abandoned_carts(d).collect()}
    assert got == {(1, 2): (at(1), 1, 5.0), (2, 1): (at(3), 3, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moves_match_single_snapshots(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = {tuple(r)[:3]: (r.users, r.share) for r in shopper_jobs.segment_migration(spark, source).collect()}
    d, segments = wh.detail(spark, source), []
    for day in shopper_jobs.SNAPSHOTS:
        scored = rfm.rfm_segments8(rfm.rfm_scores(rfm.rfm_metrics(d.where(F.col("dt") < day), day)))
        segments.append({r.user_id: r.rfm_segment for r in scored.collect()})
    exp = {}
    for day, before, after in zip(shopper_jobs.SNAPSHOTS[1:], segments, segments[1:]):
        for user, segment in after.items():
            key = (dt.date.fromisoformat(day), before.get(user), segment)
            exp[key] = exp.get(key, 0) + 1
    assert {k: v[0] for k, v in got.items()} == exp
    for day, start, _ in exp:
        assert sum(v[1] for k, v in got.items() if k[:2] == (day, start)) == pytest.approx(1)


def test_snapshots_read_the_events_once(spark, sf001):
    d = spark.read.parquet(f"{sf001}/shop_events.parquet").withColumn("dt", F.to_date(F.substring("event_time", 1, 10)))
    plan = migration.rfm_snapshots(d, shopper_jobs.SNAPSHOTS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_propensity_ranks_buyers_first(spark, data_root):
    source = f"{data_root}/sf0.1"
    rows = shopper_jobs.purchase_propensity(spark, source).toPandas()
    users = duck(source).sql(f"SELECT count(DISTINCT user_id) FROM ({cleaning.DETAIL_SQL}) WHERE dt BETWEEN '2023-09-01' AND '2023-11-30'").fetchall()[0][0]
    assert len(rows) == users == rows["user_id"].nunique() and rows["score"].between(0, 1).all()
    ranks, bought = rows["score"].rank(), rows["bought"] == 1
    n, m = bought.sum(), (~bought).sum()
    assert n >= 50 and (ranks[bought].sum() - n * (n + 1) / 2) / (n * m) >= 0.8


def test_later_events_change_no_features(spark, sf001):
    d = wh.detail(spark, sf001)
    day = shopper_jobs.SCORE_AT
    earlier = propensity.behaviour(d.where(F.col("dt") < day), day)
    assert earlier.exceptAll(propensity.behaviour(d, day)).isEmpty()


def test_no_purchases_give_scores(spark):
    d = spark.createDataFrame([("view", 1, dt.date(2023, 10, 1), 1.0)], "event_type string, user_id long, dt date, price double")
    features = propensity.behaviour(d, "2023-11-01")
    model = propensity.fit_propensity(features, propensity.buyers(d, "2023-11-01", "2023-12-01"))
    assert [tuple(r) for r in propensity.propensity_scores(features, model).collect()] == [(1, 0.0)]


def test_preview_names_missing_marts(spark, sf001):
    folder, report = new_run_dir(spark, "marts"), new_run_dir(spark, "report")
    whole = review_jobs.mart_preview(spark, sf001)
    for name in ("funnel_stats", "user_rfm4"):
        spark.read.parquet(f"{wh.layer_path(spark, sf001, 'marts')}/{name}").write.parquet(f"{folder}/{name}")
    got = review_jobs.preview_stored_marts(spark, folder, report)
    assert sorted(map(tuple, got.collect())) == sorted(tuple(r) for r in whole.collect() if r.section != "retention")
    assert "missing mart: user_retention_all" in [r[0] for r in spark.read.text(report).collect()]
    assert review_jobs.preview_stored_marts(spark, new_run_dir(spark, "none"), report).count() == 0
