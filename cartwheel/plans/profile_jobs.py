"""Profiling and data quality jobs over the raw events of a source folder.

The two report jobs (`eda_profile`, `quality_audit`) also write their report files under the
shared folder, as CSV, or JSON with a `generated_at` time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import profiling as pr
from cartwheel.plans import warehouse as wh
from cartwheel.session import work_dir
from cartwheel.sources.layers import write_report

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42
TOP_KEYS = 30
SALTS = 10


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.shop_events(spark, source_dir)


def approx_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and sketched distinct users and sessions of the raw events."""
    return pr.cardinality(_raw(spark, source_dir).select("user_id", "user_session"))


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and exact distinct users and sessions of the raw events."""
    return pr.cardinality(_raw(spark, source_dir).select("user_id", "user_session"), exact=True)


def event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw event type, largest first."""
    return pr.event_type_counts(_raw(spark, source_dir).select("event_type"))


def missing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and rate of each raw event column."""
    return pr.missing_rates(_raw(spark, source_dir))


def missing_rate_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw columns graded by missing rate."""
    return pr.missing_rate_tiers(missing_rates(spark, source_dir))


def price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact raw price quantiles at 0.01, 0.5, 0.99 and 0.999."""
    return pr.price_quantiles(_raw(spark, source_dir).select("price"), exact=True)


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched raw price quantiles (rank error at most 1e-5 of the prices)."""
    return pr.price_quantiles(_raw(spark, source_dir).select("price"), exact=False)


def price_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """120-bin equal-width histogram of every positive raw price."""
    return pr.price_histogram(_raw(spark, source_dir).select("price"), 120)


def sample_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable uniform sample of 1,000 raw rows, the same however the rows are stored."""
    return pr.sample_rows(_raw(spark, source_dir), SAMPLE_SIZE, SAMPLE_SEED)


def session_size_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events-per-session distribution with exact quantiles."""
    return pr.session_size_stats(_raw(spark, source_dir).select("user_session"), exact=True)


def approx_session_size_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events-per-session distribution with sketched quantiles."""
    return pr.session_size_stats(_raw(spark, source_dir).select("user_session"), exact=False)


def price_outlier_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking each price rule, with the 99.9th percentile threshold."""
    return pr.price_outlier_audit(_raw(spark, source_dir).select("price"))


def top_key_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 30 most frequent brands and categories with their shares of all raw rows."""
    raw = _raw(spark, source_dir).select("brand", "category_code")
    return pr.top_key_share(raw, "brand", TOP_KEYS).unionByName(
        pr.top_key_share(raw, "category_code", TOP_KEYS)
    )


def salted_brand_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows per brand, counted over 10 salts per brand."""
    # The salt is a hash of these few columns.
    narrow = wh.detail(spark, source_dir).select("brand", "event_time", "user_id")
    return pr.salted_count(narrow, "brand", SALTS).select("brand", "cnt")


def eda_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profiling job over raw events: writes event type counts, missing rates and the price
    histogram as CSV, and session size stats and the summary as JSON with generated_at; returns
    the summary."""
    raw = _raw(spark, source_dir)
    key = wh.fingerprint(spark, wh.table_path(source_dir, "shop_events"), "eda")
    out = work_dir(spark, "reports", key, "eda")
    summary = pr.eda_summary(raw)
    write_report(pr.event_type_counts(raw), f"{out}/event_type_counts", "csv")
    write_report(pr.missing_rates(raw), f"{out}/missing_rates", "csv")
    write_report(pr.price_histogram(raw), f"{out}/price_histogram", "csv")
    write_report(pr.session_size_stats(raw, exact=False), f"{out}/session_size_stats", "json")
    write_report(summary, f"{out}/summary", "json")
    return spark.read.schema(summary.schema).json(f"{out}/summary")


def quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data quality job over raw events: writes the outlier summary and the top-30 brand
    and category tables as CSV and a JSON report with generated_at; returns the one-row
    summary."""
    raw = _raw(spark, source_dir)
    key = wh.fingerprint(spark, wh.table_path(source_dir, "shop_events"), "quality")
    out = work_dir(spark, "reports", key, "quality")
    summary = pr.quality_summary(raw)
    write_report(pr.price_outlier_audit(raw), f"{out}/price_outliers", "csv")
    write_report(pr.top_key_share(raw, "brand", TOP_KEYS), f"{out}/skew_top_brands", "csv")
    write_report(pr.top_key_share(raw, "category_code", TOP_KEYS), f"{out}/skew_top_categories", "csv")
    write_report(summary, f"{out}/report", "json")
    return spark.read.schema(summary.schema).json(f"{out}/report")
