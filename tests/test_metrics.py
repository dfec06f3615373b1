"""Site metrics against the DuckDB reference SQL."""

from __future__ import annotations

import math

import pytest

from cartwheel.operators import metrics as mt
from cartwheel.plans import metric_jobs as mj
from tests.conftest import assert_same_rows, oracle_rows

CASES = [
    (mj.conversion_rates, mt.CONVERSION_RATES_SQL),
    (mj.ordered_funnel, mt.ORDERED_FUNNEL_SQL),
    (mj.daily_kpis, mt.DAILY_KPIS_SQL),
    (mj.brand_sales_share, mt.BRAND_SALES_SHARE_SQL),
    (mj.user_daily_stats, mt.USER_DAILY_STATS_SQL),
    (mj.product_daily_stats, mt.PRODUCT_DAILY_STATS_SQL),
    (mj.time_dimensions, mt.TIME_DIMENSIONS_SQL),
    (mj.fill_with_flag, mt.FILL_WITH_FLAG_SQL),
    (mj.flag_price_outliers, mt.FLAG_PRICE_OUTLIERS_SQL),
    (mj.enrich_brand_directory, mt.ENRICH_BRAND_DIRECTORY_SQL),
    (mj.detail_quality_gates, mt.DETAIL_QUALITY_GATES_SQL),
    (mj.metric_quality_gates, mt.METRIC_QUALITY_GATES_SQL),
    (mj.category_sales_share, mt.CATEGORY_SALES_SHARE_SQL),
    (mj.monthly_file_quality, mt.MONTHLY_FILE_QUALITY_SQL),
    (mj.brand_tier_kpis, mt.BRAND_TIER_KPIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), oracle_rows(source, sql))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_daily_kpis_bounds(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    exact = {r["dt"]: r for r in mj.daily_kpis(spark, source).collect()}
    approx = {r["dt"]: r for r in mj.approx_daily_kpis(spark, source).collect()}
    assert exact.keys() == approx.keys()
    for dt, e in exact.items():
        a = approx[dt]
        assert (a["pv"], a["buyers"], a["gmv"]) == (e["pv"], e["buyers"], e["gmv"])
        for ex, ap in [(e["users"], a["uv_approx"]), (e["sessions"], a["sessions_approx"])]:
            if ex < 100:
                assert ap == ex
            assert math.isclose(ap, ex, rel_tol=0.15)


def test_enrichment_does_not_shuffle_events(spark, data_root):
    plan = mj.enrich_brand_directory(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
