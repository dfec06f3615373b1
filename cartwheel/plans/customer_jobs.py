"""Customer jobs over a source folder: cohort retention, RFM metrics, scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import retention as rt
from cartwheel.operators import rfm
from cartwheel.plans import warehouse as wh
from cartwheel.session import work_dir
from cartwheel.sources.layers import export_csv

# RFM recency is measured to the day after the last day the shop's event files cover.
RFM_AS_OF = "2024-01-01"

# Periods the warehouse retention mart keeps.
MART_MAX_PERIOD = 14

RETENTION_COLUMNS = ["user_id", "dt", "event_type"]
RFM_COLUMNS = ["event_type", "user_id", "dt", "price"]


def _detail(spark: SparkSession, source_dir: str, cols: list[str]) -> DataFrame:
    return wh.detail(spark, source_dir).select(*cols)


def retention_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse retention mart (exact-day cohorts, periods 0 to 14), replaced and read
    back."""
    return wh.mart(
        spark, source_dir, "user_retention",
        lambda: rt.cohort_retention(_detail(spark, source_dir, RETENTION_COLUMNS), MART_MAX_PERIOD),
        MART_MAX_PERIOD,
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The file job's retention mart over every period, written as Parquet, with the first ten
    rows up to period 7 printed for review."""
    r = wh.mart(
        spark, source_dir, "user_retention_all",
        lambda: rt.cohort_retention(_detail(spark, source_dir, RETENTION_COLUMNS)),
    )
    r.where("period <= 7").orderBy("cohort_date", "period").show(10, truncate=False)
    return r


def user_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's first active day."""
    return rt.user_cohorts(_detail(spark, source_dir, RETENTION_COLUMNS))


def retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort-by-day grid of retention rates for days 1 to 14."""
    return rt.retention_matrix(retention_mart(spark, source_dir))


def next_day_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users active on a day who come back the next day."""
    return rt.next_day_retention(_detail(spark, source_dir, RETENTION_COLUMNS))


def weekly_view_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts starting at a user's first view."""
    return rt.cohort_retention_by(
        _detail(spark, source_dir, RETENTION_COLUMNS), "week", "view", None, "cohort_week"
    )


def monthly_buyer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts starting at a user's first purchase."""
    return rt.cohort_retention_by(
        _detail(spark, source_dir, RETENTION_COLUMNS), "month", "purchase", None, "cohort_month"
    )


def pooled_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention per day offset pooled over the cohorts of the retention mart."""
    return rt.pooled_retention(retention_mart(spark, source_dir))


def cohort_retention_by_brand_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which brand tier brings lasting customers: day retention of buyers by the tier of their
    first purchase."""
    events = _detail(spark, source_dir, ["user_id", "event_time", "event_type", "brand", "dt"])
    return rt.retention_by_brand_tier(events, wh.read_input(spark, source_dir, "brand_directory"))


def rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The RFM mart (recency, frequency, monetary per buyer), replaced and read back."""
    return wh.mart(
        spark, source_dir, "user_rfm_metrics",
        lambda: rfm.rfm_metrics(_detail(spark, source_dir, RFM_COLUMNS), RFM_AS_OF),
        RFM_AS_OF,
    )


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quintile scores from exact cut points."""
    return rfm.rfm_scores(rfm_metrics(spark, source_dir), exact=True)


def approx_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quintile scores from sketched cut points (rank error at most 1e-4 of the buyers)."""
    return rfm.rfm_scores(rfm_metrics(spark, source_dir), exact=False, accuracy=10000)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four-segment RFM mart, written as Parquet, with its segment distribution printed."""
    seg = wh.mart(
        spark, source_dir, "user_rfm4",
        lambda: rfm.rfm_segments4(rfm_scores(spark, source_dir)),
        RFM_AS_OF,
    )
    rfm.segment_distribution(seg).show(truncate=False)
    return seg


def rfm_segments8_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight-segment serving RFM table, written once and read back."""
    return wh.mart(
        spark, source_dir, "user_rfm8",
        lambda: rfm.rfm_segments8(rfm_scores(spark, source_dir)),
        RFM_AS_OF,
    )


def rfm_segments8(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight-segment serving RFM table, exported as headered CSV for serving."""
    seg = rfm_segments8_table(spark, source_dir)
    key = wh.fingerprint(spark, wh.table_path(source_dir, "shop_events"), "user_rfm8")
    export_csv(seg, work_dir(spark, "serving", key, "user_rfm"), force=True)
    return seg


def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers and share per eight-way segment."""
    return rfm.segment_distribution(rfm_segments8_table(spark, source_dir))


def buyer_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of buyers, mean purchase count and percent of repeat buyers."""
    return rfm.buyer_kpis(rfm_metrics(spark, source_dir))


def search_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Champions and Loyal buyers whose id ends in 7, top 1000 by purchase value."""
    return rfm.search_users(rfm_segments8_table(spark, source_dir), "7$", ["Champions", "Loyal"], 1000)


def reconcile_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-check the funnel, retention and RFM marts of a source folder."""
    from cartwheel.operators.verification import reconcile_marts as reconcile
    from cartwheel.plans.funnel_jobs import funnel_mart

    return reconcile(funnel_mart(spark, source_dir), retention_mart(spark, source_dir), rfm_metrics(spark, source_dir))
