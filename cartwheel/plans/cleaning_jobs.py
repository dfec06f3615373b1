"""Cleaning jobs over a source folder: the detail table and what cleaning did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import cleaning as cl
from cartwheel.plans import warehouse as wh


def build_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw events of a source folder into the detail table (copies removed, bot
    sessions removed, times parsed, prices flagged), written partitioned by day, and read it
    back."""
    return wh.detail(spark, source_dir)


def bot_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of the raw layer with more than 500 rows (repeats counted)."""
    return cl.bot_sessions(wh.shop_events(spark, source_dir).select("user_session"), 500)


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, copies removed, bot rows removed, rows kept, prices flagged and times that
    failed to parse."""
    return cl.cleaning_summary(wh.shop_events(spark, source_dir), 500)


def monthly_cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """What cleaning all months together removed from each month's file."""
    return cl.monthly_cleaning_summary(wh.shop_events(spark, source_dir), 500)


def detail_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per day of the detail table (NULL day as one row)."""
    return wh.detail(spark, source_dir).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
