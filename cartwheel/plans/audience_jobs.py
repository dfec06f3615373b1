"""Audience jobs over the detail table of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import audience
from cartwheel.plans import warehouse as wh
from cartwheel.plans.metric_jobs import RANGE_END, RANGE_START


def active_user_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct shoppers of the last 1, 7 and 30 days, for every day."""
    return audience.active_user_windows(wh.detail(spark, source_dir).select("user_id", "dt"), RANGE_START, RANGE_END)


def repeat_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of first-time buyers who buy again within n days."""
    return audience.repeat_purchase_curve(wh.detail(spark, source_dir).select("event_type", "user_id", "dt"), RANGE_START, RANGE_END)


def conversion_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion by month, department and brand in all combinations."""
    return audience.conversion_drilldown(wh.detail(spark, source_dir).select("event_type", "user_id", "dt", "category_code", "brand"))


def purchase_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The views, visits and cart use that led to each purchase."""
    return audience.purchase_journeys(wh.detail(spark, source_dir).select("event_type", "user_id", "product_id", "event_time", "user_session"))
