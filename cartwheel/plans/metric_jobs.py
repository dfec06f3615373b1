"""Site metric jobs over the detail table of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import metrics as mt
from cartwheel.plans import warehouse as wh

# Date range the detail layer and the daily metrics are expected to cover.
RANGE_START = "2023-09-01"
RANGE_END = "2023-12-31"


def conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart-per-view, purchase-per-cart and purchase-per-view by user and by session."""
    d = wh.detail(spark, source_dir).select("event_type", "user_id", "user_session")
    return mt.conversion_rates(d)


def ordered_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequential view-cart-purchase funnel by session and by user."""
    d = wh.detail(spark, source_dir).select("event_type", "event_time", "user_id", "user_session")
    return mt.ordered_funnel(d)


def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day view events, users, sessions, buyers and purchase value."""
    return mt.daily_kpis(wh.detail(spark, source_dir))


def approx_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day figures with sketched distinct users and sessions."""
    return mt.daily_kpis(wh.detail(spark, source_dir), approx=True)


def brand_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brand's purchase value and share of the total."""
    return mt.brand_sales_share(wh.detail(spark, source_dir).select("event_type", "brand", "price"))


def user_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-day summary."""
    return mt.user_daily_stats(wh.detail(spark, source_dir))


def product_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-day summary."""
    return mt.product_daily_stats(wh.detail(spark, source_dir))


def time_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows with day, ISO week, month and hour labels."""
    return mt.time_dimensions(wh.detail(spark, source_dir))


def fill_with_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows with filled brand and category display columns and NULL flags."""
    d = mt.fill_with_flag(wh.detail(spark, source_dir), "brand", "Unknown brand")
    return mt.fill_with_flag(d, "category_code", "Unknown category", "category")


def flag_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows with the 99.9th percentile price flag and a capped price."""
    return mt.flag_price_outliers(wh.detail(spark, source_dir))


def enrich_brand_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows with the brand directory's name, group and tier."""
    directory = wh.read_input(spark, source_dir, "brand_directory").select(
        "brand", "brand_name", "brand_group", "tier"
    )
    return mt.enrich_with_dimension(wh.detail(spark, source_dir), directory, "brand")


def detail_quality_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry checks of the detail layer."""
    return mt.detail_quality_gates(
        wh.shop_events(spark, source_dir), wh.detail(spark, source_dir), RANGE_START, RANGE_END
    )


def metric_quality_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks on the daily metrics before publishing."""
    return mt.metric_quality_gates(daily_kpis(spark, source_dir), RANGE_START, RANGE_END)


def category_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category path's purchase value and share of the total."""
    d = wh.detail(spark, source_dir).select("event_type", "category_code", "price")
    return mt.brand_sales_share(d, "category_code")


def monthly_file_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures of each raw month file: copies, unparsable, late and ahead times, and
    rows without a session."""
    return mt.monthly_file_quality(wh.shop_events(spark, source_dir))


def brand_tier_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase figures per brand tier of the brand directory."""
    directory = wh.read_input(spark, source_dir, "brand_directory")
    return mt.brand_tier_kpis(wh.detail(spark, source_dir), directory)
