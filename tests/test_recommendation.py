"""Product recommendations, on made-up tastes and on the test tables."""

import random

import numpy as np

from cartwheel.operators import recommendation
from cartwheel.plans import shopper_jobs
from cartwheel.plans import warehouse as wh


def test_tastes_are_found(spark):
    """Two groups of users buy from two ranges; each is offered what is missing from its own."""
    r = random.Random(1)
    rows = []
    for user in range(60):
        own = [10**12 * (user % 2) + k for k in range(12)]
        rows += [(10**11 + user, p, r.choice(["view", "cart", "purchase"])) for p in r.sample(own, 8)]
    rows += [(None, 1, "view"), (1, None, "view"), (2, 1, "click"), (2, 1, None)]
    got = recommendation.recommend_products(spark.createDataFrame(rows, "user_id long, product_id long, event_type string"), most=12, factors=2).collect()  # as few as there are tastes
    assert len(got) == 60 * 12
    assert all((x.product_id >= 10**12) == bool(x.user_id % 2) for x in got)


def test_best_products_are_those_of_all_pairs(spark):
    """Against every product's score, where lengths differ enough for most pairs to be left out."""
    r = np.random.default_rng(3)
    users, items = r.normal(size=(300, 4)).astype("f4"), (r.normal(size=(25_000, 4)) * r.exponential(size=(25_000, 1)) ** 3).astype("f4")
    tables = [spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)], "id int, features array<float>") for x in (users, items)]
    got = recommendation.best_products(*tables, 5).toPandas().sort_values(["user", "rank"])
    assert (got["item"].to_numpy().reshape(300, 5) == np.argsort(-(users @ items.T), axis=1)[:, :5]).all()
    assert "CartesianProduct" not in (plan := recommendation.best_products(*tables, 5)._jdf.queryExecution().executedPlan().toString()) and "NestedLoop" not in plan


def test_every_shopper_gets_ten(spark, sf0001):
    rows = shopper_jobs.recommend_products(spark, sf0001).toPandas().sort_values(["user_id", "rank"])
    shoppers = recommendation.product_interest(wh.detail(spark, sf0001)).select("user_id").distinct().count()
    assert len(rows) == 10 * shoppers and not rows.duplicated(["user_id", "product_id"]).any()
    assert (rows.groupby("user_id")["score"].diff().dropna() <= 0).all()


def test_no_events_give_none(spark):
    assert recommendation.recommend_products(spark.createDataFrame([], "user_id long, product_id long, event_type string")).isEmpty()
