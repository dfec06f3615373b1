"""Funnel jobs over a source folder: the funnel mart and the dashboard figures read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import funnel as fn
from cartwheel.operators import funnel_reports as rep
from cartwheel.plans import warehouse as wh
from cartwheel.session import work_dir
from cartwheel.sources.layers import export_csv

# Reporting window of the dashboard: the months the shop's event files cover.
REPORT_START = "2023-09-01"
REPORT_END = "2023-12-31"

# Columns of the detail the funnel needs; the scan reads only these.
FUNNEL_COLUMNS = ["event_type", "user_session", "user_id", "dt", "brand"]


def funnel_mart(spark: SparkSession, source_dir: str, n: int = fn.DEFAULT_TOP_BRANDS) -> DataFrame:
    """The funnel mart of a source folder, written once and read back."""

    def build() -> DataFrame:
        d = wh.detail(spark, source_dir).select(*FUNNEL_COLUMNS)
        return fn.funnel_stats(d, n=n)

    return wh.mart(spark, source_dir, "funnel_stats", build, n)


def funnel_stats_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the funnel mart (global, daily and top-20 brand grains), replace the stored mart,
    and export it as headered CSV for the serving layer."""
    m = funnel_mart(spark, source_dir)
    key = wh.fingerprint(spark, wh.table_path(source_dir, "shop_events"), "funnel_stats")
    export_csv(m, work_dir(spark, "serving", key, "funnel_stats"), force=True)
    return m


def funnel_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sessions and users per stage for every category path."""
    d = wh.detail(spark, source_dir).select("event_type", "user_session", "user_id", "category_code")
    return fn.funnel_by_category(d)


def daily_stage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of daily distinct session counts per stage."""
    return rep.daily_stage_totals(funnel_mart(spark, source_dir))


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline figures over the reporting window."""
    return rep.overview_kpis(funnel_mart(spark, source_dir), REPORT_START, REPORT_END)


def global_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures from the mart's overall rows."""
    return rep.global_kpis(funnel_mart(spark, source_dir))


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily session and user series per stage over the reporting window."""
    return rep.daily_trend(funnel_mart(spark, source_dir), REPORT_START, REPORT_END)


def funnel_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step figures for the site and each top brand."""
    return rep.funnel_steps(funnel_mart(spark, source_dir))


def brand_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top brands ranked by purchase sessions."""
    return rep.brand_ranking(funnel_mart(spark, source_dir))


def brand_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-brand conversion against the pooled rate of the top brands."""
    return rep.brand_kpis(funnel_mart(spark, source_dir))


def brand_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peer set of the lowest-ranked top brand: it plus the top five."""
    return rep.brand_peers(rep.brand_ranking(funnel_mart(spark, source_dir)), None, 6)


def brand_stage_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage counts of the three highest-ranked brands side by side."""
    m = funnel_mart(spark, source_dir)
    return rep.brand_stage_compare(m, rep.top_ranked(rep.brand_ranking(m), 3))

