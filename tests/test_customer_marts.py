"""Retention and RFM marts against the DuckDB reference SQL."""

from __future__ import annotations

import pytest

from cartwheel.operators import retention as rt
from cartwheel.operators import rfm
from cartwheel.plans import customer_jobs as cj
from tests.conftest import assert_same_rows, oracle_rows

CASES = [
    (cj.retention_mart, rt.RETENTION_MART_SQL),
    (cj.cohort_retention, rt.COHORT_RETENTION_SQL),
    (cj.user_cohorts, rt.USER_COHORTS_SQL),
    (cj.retention_matrix, rt.RETENTION_MATRIX_SQL),
    (cj.next_day_retention, rt.NEXT_DAY_RETENTION_SQL),
    (cj.weekly_view_cohorts, rt.WEEKLY_VIEW_COHORTS_SQL),
    (cj.monthly_buyer_cohorts, rt.MONTHLY_BUYER_COHORTS_SQL),
    (cj.pooled_retention, rt.POOLED_RETENTION_SQL),
    (cj.cohort_retention_by_brand_tier, rt.RETENTION_BY_BRAND_TIER_SQL),
    (cj.rfm_metrics, rfm.RFM_METRICS_SQL),
    (cj.rfm_scores, rfm.RFM_SCORES_SQL),
    (cj.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    (cj.rfm_segments8, rfm.RFM_SEGMENTS8_SQL),
    (cj.segment_distribution, rfm.SEGMENT_DISTRIBUTION_SQL),
    (cj.buyer_kpis, rfm.BUYER_KPIS_SQL),
    (cj.search_users, rfm.SEARCH_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), oracle_rows(source, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconcile_marts(spark, data_root, folder):
    from cartwheel.operators.verification import RECONCILE_MARTS_SQL

    source = f"{data_root}/{folder}"
    assert_same_rows(cj.reconcile_marts(spark, source), oracle_rows(source, RECONCILE_MARTS_SQL))
