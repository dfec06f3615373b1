"""Profiling and quality reports against the DuckDB reference SQL, and sketch bounds."""

from __future__ import annotations

import math

import pytest

from cartwheel.operators import profiling as pr
from cartwheel.plans import profile_jobs as pj
from tests.conftest import assert_same_rows, duck, oracle_rows

CASES = [
    (pj.distinct_counts, pr.DISTINCT_COUNTS_SQL),
    (pj.event_type_counts, pr.EVENT_TYPE_COUNTS_SQL),
    (pj.missing_rates, pr.MISSING_RATES_SQL),
    (pj.missing_rate_tiers, pr.MISSING_RATE_TIERS_SQL),
    (pj.price_quantiles, pr.PRICE_QUANTILES_SQL),
    (pj.price_histogram, pr.PRICE_HISTOGRAM_SQL),
    (pj.session_size_stats, pr.SESSION_SIZE_STATS_SQL),
    (pj.price_outlier_audit, pr.PRICE_OUTLIER_AUDIT_SQL),
    (pj.top_key_share, pr.TOP_KEY_SHARE_SQL),
    (pj.salted_brand_count, pr.SALTED_BRAND_COUNT_SQL),
    (pj.quality_audit, pr.QUALITY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), oracle_rows(source, sql))


def _rank_ok(values: list[float], v: float, p: float, tol: float) -> bool:
    """v is one of the values and its rank is within tol * n of the exact quantile's rank."""
    xs = sorted(values)
    n = len(xs)
    if v not in set(xs):
        return False
    exact_rank = next(i + 1 for i, x in enumerate(xs) if (i + 1) >= p * n - 1e-9)
    lo = sum(1 for x in xs if x < v) + 1
    hi = sum(1 for x in xs if x <= v)
    return lo - tol * n <= exact_rank <= hi + tol * n


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    prices = [r[0] for r in duck(source).sql(
        "SELECT price FROM shop_events WHERE price IS NOT NULL AND NOT isnan(price)").fetchall()]
    row = pj.approx_price_quantiles(spark, source).first()
    for name, p in pr.PRICE_PROBS.items():
        assert _rank_ok(prices, row[name], p, 1e-4), (name, row[name])
    sizes = [r[0] for r in duck(source).sql(
        "SELECT count(*) FROM shop_events GROUP BY user_session").fetchall()]
    s = pj.approx_session_size_stats(spark, source).first()
    for name, p in pr.SESSION_PROBS.items():
        assert _rank_ok(sizes, s[name], p, 1e-4), (name, s[name])
    assert s["min"] == min(sizes) and s["max"] == max(sizes)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_cardinality_within_bounds(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    exact = pj.distinct_counts(spark, source).first()
    approx = pj.approx_cardinality(spark, source).first()
    assert approx["rows"] == exact["rows"]
    assert math.isclose(approx["users_approx"], exact["users"], rel_tol=0.15)
    assert math.isclose(approx["sessions_approx"], exact["sessions"], rel_tol=0.15)
    eda = pj.eda_profile(spark, source).first()
    assert eda["total_rows"] == exact["rows"]
    assert math.isclose(eda["users_approx"], exact["users"], rel_tol=0.15)


def test_sample_rows_repeatable_and_whole(spark, data_root):
    source = f"{data_root}/odd"
    a = pj.sample_rows(spark, source)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows_b = sorted(map(tuple, pj.sample_rows(spark, source).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows_a) == 1000
    assert list(map(repr, rows_a)) == list(map(repr, rows_b))  # NaN prices differ from themselves
    all_rows = {repr(tuple(r)) for r in duck(source).sql("SELECT * FROM shop_events").fetchall()}
    assert all(repr(r) in all_rows or "nan" in repr(r) for r in rows_a)
