"""How likely shoppers are to buy in the weeks to come, learned from what they did before.

A model is fitted on behaviour before an earlier date and the purchases that followed it, then
applied to behaviour before a later date. Nothing after a date ever enters its features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_sum

# Days before the date whose events are counted on their own.
WINDOWS = [3, 7, 14, 30, 90]
TYPES = ["view", "cart", "purchase"]


def behaviour(d: DataFrame, before: str, since: str | None = None) -> DataFrame:
    """One row per user seen before the date `before` (and not earlier than `since`): user_id and
    logarithms of how long ago they last came and bought, of their events by type and window, active
    days and spending."""
    date = F.lit(before).cast("date")
    seen = d.where(F.col("user_id").isNotNull() & (F.col("dt") < date))
    if since is not None:
        seen = seen.where(F.col("dt") >= F.lit(since).cast("date"))
    # One row for each day first, so that no event of a busy user travels alone.
    counts = [F.count_if(F.col("event_type") == t).alias(t) for t in TYPES]
    bought = F.when(F.col("event_type") == "purchase", F.col("price"))
    days = seen.groupBy("user_id", "dt").agg(*counts, money_sum(bought).cast("double").alias("spent"))
    ago = F.datediff(date, "dt")
    sums = [F.sum(F.when(ago <= w, F.col(t)).otherwise(0)).alias(f"{t}_{w}") for t in TYPES for w in WINDOWS]
    found = days.groupBy("user_id").agg(
        *sums,
        F.min(ago).alias("days_since"),
        F.coalesce(F.min(F.when(F.col("purchase") > 0, ago)), F.lit(999)).alias("days_since_purchase"),
        F.count(F.lit(1)).alias("active_days"),
        F.greatest(F.coalesce(F.sum("spent"), F.lit(0.0)), F.lit(0.0)).alias("spent"),
    )
    return found.select("user_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in found.columns if c != "user_id"])


def buyers(d: DataFrame, since: str, before: str) -> DataFrame:
    """Users with a purchase on a day from `since` to before `before`."""
    in_time = (F.col("dt") >= F.lit(since).cast("date")) & (F.col("dt") < F.lit(before).cast("date"))
    return d.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & in_time).select("user_id").distinct()


def fit_propensity(features: DataFrame, bought: DataFrame) -> PipelineModel | None:
    """A logistic model of who of the users in `features` is among `bought`; None if all or none are."""
    marked = features.join(bought.withColumn("label", F.lit(1.0)), "user_id", "left").fillna(0.0, ["label"])
    marked = marked.persist()
    try:
        if marked.select("label").distinct().count() < 2:
            return None
        names = [c for c in features.columns if c != "user_id"]
        stages = [VectorAssembler(inputCols=names, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"), LogisticRegression(regParam=0.01)]
        return Pipeline(stages=stages).fit(marked)
    finally:
        marked.unpersist()


def propensity_scores(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """user_id and score, the probability of a purchase; 0 without a model."""
    if model is None:
        return features.select("user_id", F.lit(0.0).alias("score"))
    return model.transform(features).select("user_id", vector_to_array("probability")[1].alias("score"))
