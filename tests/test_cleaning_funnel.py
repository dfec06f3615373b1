"""The detail table and the funnel mart against the DuckDB reference SQL."""

from __future__ import annotations

import pytest

from cartwheel.operators.cleaning import (
    BOT_SESSIONS_SQL,
    CLEANING_SUMMARY_SQL,
    DETAIL_DAY_COUNTS_SQL,
    DETAIL_SQL,
)
from cartwheel.operators.funnel import FUNNEL_BY_CATEGORY_SQL, FUNNEL_STATS_MART_SQL
from cartwheel.plans import cleaning_jobs, funnel_jobs
from tests.conftest import assert_same_rows, oracle_rows

CASES = [
    (cleaning_jobs.build_detail, DETAIL_SQL),
    (cleaning_jobs.bot_sessions, BOT_SESSIONS_SQL),
    (cleaning_jobs.cleaning_summary, CLEANING_SUMMARY_SQL),
    (cleaning_jobs.detail_day_counts, DETAIL_DAY_COUNTS_SQL),
    (funnel_jobs.funnel_stats_mart, FUNNEL_STATS_MART_SQL),
    (funnel_jobs.funnel_by_category, FUNNEL_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), oracle_rows(source, sql))
