"""Jobs about single shoppers and products: orders, carts, recommendations, moves and propensity."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import baskets, migration, propensity, recommendation
from cartwheel.plans import warehouse as wh
from cartwheel.session import new_run_dir

SNAPSHOTS = ["2023-10-01", "2023-11-01", "2023-12-01", "2024-01-01"]
# Behaviour up to the first date and purchases up to the second teach the model; behaviour up to the
# second is scored for purchases up to the third.
LEARN_FROM, SCORE_AT, SCORE_UNTIL = "2023-11-01", "2023-12-01", "2024-01-01"
ACTIVE_SINCE = "2023-09-01"


def purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order, that is, per session with a purchase."""
    return baskets.purchase_orders(wh.detail(spark, source_dir).select("event_type", "user_session", "product_id", "dt", "user_id", "price"))


def also_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every product the ten others that its buyers bought most often."""
    return baskets.also_bought(wh.detail(spark, source_dir).select("event_type", "user_id", "product_id"))


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in carts that were neither bought nor removed since."""
    return baskets.abandoned_carts(wh.detail(spark, source_dir).select("event_type", "user_id", "product_id", "event_time", "price"))


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers who moved between RFM segments from one month's end to the next."""
    path = new_run_dir(spark, "rfm_snapshots")
    migration.rfm_snapshots(wh.detail(spark, source_dir).select("event_type", "user_id", "dt", "price"), SNAPSHOTS).write.parquet(path)
    return migration.segment_moves(spark.read.parquet(path), SNAPSHOTS)


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every shopper of the last months is to buy in the coming one: user_id, score, and
    bought, whether they did. The model is stored, and scores come from the stored one."""
    d = wh.detail(spark, source_dir).select("event_type", "user_id", "dt", "price")
    learned = propensity.behaviour(d, LEARN_FROM)
    model = propensity.fit_propensity(learned, propensity.buyers(d, LEARN_FROM, SCORE_AT))
    if model is not None:
        path = new_run_dir(spark, "propensity_model")
        model.save(path)
        model = PipelineModel.load(path)
    scores = propensity.propensity_scores(propensity.behaviour(d, SCORE_AT, ACTIVE_SINCE), model)
    bought = propensity.buyers(d, SCORE_AT, SCORE_UNTIL).withColumn("bought", F.lit(1))
    return scores.join(bought, "user_id", "left").fillna(0, ["bought"])


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for every shopper, learned from what all shoppers viewed, carted and bought."""
    return recommendation.recommend_products(wh.detail(spark, source_dir).select("event_type", "user_id", "product_id"))
