"""Dashboard reports over the funnel mart against the DuckDB reference SQL, and hand cases
built from rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import funnel as fn
from cartwheel.operators import funnel_reports as rep
from cartwheel.plans import funnel_jobs as fj
from tests.conftest import assert_same_rows, oracle_rows

CASES = [
    (fj.daily_stage_totals, rep.DAILY_STAGE_TOTALS_SQL),
    (fj.overview_kpis, rep.OVERVIEW_KPIS_SQL),
    (fj.global_kpis, rep.GLOBAL_KPIS_SQL),
    (fj.daily_trend, rep.DAILY_TREND_SQL),
    (fj.funnel_steps, rep.FUNNEL_STEPS_SQL),
    (fj.brand_ranking, rep.BRAND_RANKING_SQL),
    (fj.brand_kpis, rep.BRAND_KPIS_SQL),
    (fj.brand_peers, rep.BRAND_PEERS_SQL),
    (fj.brand_stage_compare, rep.BRAND_STAGE_COMPARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), oracle_rows(source, sql))


MART_SCHEMA = "event_type string, session_count long, user_count long, dimension string, dt date, brand string"


def test_independent_stage_counts(spark):
    rows = [
        ("view", 1, "s1"), ("view", 1, "s1"), ("cart", 1, "s1"), ("purchase", 1, "s1"),
        ("view", 1, "s2"), ("purchase", 1, "s2"), ("purchase", 2, "s3"),
    ]
    d = spark.createDataFrame(rows, "event_type string, user_id long, user_session string")
    got = {r["event_type"]: (r["session_count"], r["user_count"]) for r in fn.funnel_global(d).collect()}
    assert got == {"view": (2, 1), "cart": (1, 1), "purchase": (3, 2)}
    m = spark.createDataFrame(
        [(k, v[0], v[1], "global", None, None) for k, v in got.items()], MART_SCHEMA)
    step = rep.funnel_steps(m).first()
    assert step["view_to_cart_loss"] == 0.5 and step["cart_to_purchase"] == 3.0


def test_missing_stage_gives_zero_and_null(spark):
    m = spark.createDataFrame(
        [("view", 10, 9, "brand", None, "b"), ("purchase", 2, 2, "brand", None, "b")], MART_SCHEMA)
    r = rep.funnel_steps(m).first()
    assert r["cart_sessions"] == 0 and r["view_to_cart_loss"] == 1.0 and r["cart_to_purchase"] is None


def test_brand_peers_cases(spark):
    brands = "abcdefgh"
    m = spark.createDataFrame(
        [("purchase", 80 - 10 * i, 1, "brand", None, b) for i, b in enumerate(brands)], MART_SCHEMA)
    ranking = rep.brand_ranking(m)
    assert [r["brand"] for r in rep.brand_peers(ranking, "b").collect()] == list("abcdef")
    picked = rep.brand_peers(ranking, "h").collect()
    assert [r["brand"] for r in picked] == list("abcdeh")
    assert [r["is_selected"] for r in picked] == [False] * 5 + [True]


def test_overview_uses_daily_rows_in_range(spark):
    m = spark.createDataFrame(
        [("view", 5, 4, "daily", dt.date(2023, 9, 1), None),
         ("view", 7, 4, "daily", dt.date(2023, 9, 2), None),
         ("purchase", 3, 3, "daily", dt.date(2023, 9, 2), None),
         ("view", 100, 100, "daily", dt.date(2024, 1, 2), None),
         ("view", 1, 1, "daily", None, None)], MART_SCHEMA)
    r = rep.overview_kpis(m, "2023-09-01", "2023-12-31").first()
    assert (r["pv"], r["uv"], r["orders"]) == (12, 8, 3) and r["cvr"] == 25.0
    empty = rep.overview_kpis(m.limit(0), "2023-09-01", "2023-12-31").first()
    assert (empty["pv"], empty["uv"], empty["orders"], empty["cvr"]) == (0, 0, 0, 0.0)
