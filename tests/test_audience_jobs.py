"""Audience jobs against reference SQL, and their laws."""

import datetime as dt

import pytest

from cartwheel.operators import audience
from cartwheel.plans import audience_jobs, customer_jobs
from tests.conftest import assert_same_rows, oracle_rows

CASES = [
    (audience_jobs.active_user_windows, audience.ACTIVE_USER_WINDOWS_SQL),
    (audience_jobs.repeat_purchase_curve, audience.REPEAT_PURCHASE_CURVE_SQL),
    (audience_jobs.conversion_drilldown, audience.CONVERSION_DRILLDOWN_SQL),
    (audience_jobs.purchase_journeys, audience.PURCHASE_JOURNEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), oracle_rows(source, sql))


def test_daily_users_agree_with_next_day_retention(spark, sf001):
    active = {r.dt: r.active_users for r in customer_jobs.next_day_retention(spark, sf001).collect()}
    for r in audience_jobs.active_user_windows(spark, sf001).collect():
        assert r.daily_users == active.get(r.dt, 0) <= r.weekly_users <= r.monthly_users


def test_no_events_give_empty_windows(spark):
    d = spark.createDataFrame([], "event_type string, user_id long, dt date, event_time timestamp, category_code string, brand string, product_id long, user_session string")
    got = audience.active_user_windows(d, "2023-09-01", "2023-09-03").collect()
    assert [tuple(r) for r in sorted(got)] == [(dt.date(2023, 9, k), 0, 0, 0, None) for k in (1, 2, 3)]
    for made in (audience.repeat_purchase_curve(d, "2023-09-01", "2023-09-03"), audience.conversion_drilldown(d), audience.purchase_journeys(d)):
        assert made.count() == 0


def test_views_belong_to_the_next_purchase(spark):
    at = lambda hour: dt.datetime(2023, 10, 1, hour)
    rows = [("view", at(1), "a"), ("purchase", at(2), "a"), ("view", at(2), "b"), ("view", at(3), "b"), ("cart", at(4), None), ("purchase", at(5), "c"), ("view", at(6), "c")]
    d = spark.createDataFrame([(1, 7, *r) for r in rows], "user_id long, product_id long, event_type string, event_time timestamp, user_session string")
    got = sorted(tuple(r)[2:] for r in audience.purchase_journeys(d).collect())
    assert got == [(at(2), at(1), 3600, 2, 2, False), (at(5), at(3), 7200, 1, 2, True)]
