"""Conversion funnel: distinct sessions and users per stage, and the funnel mart.

Stages are counted independently (a purchase is counted even without a cart in the same
session), so a later stage may exceed an earlier one; `ordered_funnel` in
`cartwheel.operators.metrics` gives the sequential funnel.

Scale notes: each grain is a grouped pair of exact distinct counts. Spark rewrites them into one
aggregation on (keys, value), which spreads even a hot key over all tasks, followed by a tiny
count per key. The top brands are a top-k (at most n rows, so their broadcast is bounded),
joined to the events with a broadcast semi join, so events are never shuffled for the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import DETAIL_SQL
from cartwheel.schemas import STAGES

DEFAULT_TOP_BRANDS = 20


def stage_rows(d: DataFrame, stages: list[str] | None = STAGES) -> DataFrame:
    """Rows whose event_type is exactly one of `stages` (all rows when stages is None)."""
    return d if stages is None else d.where(F.col("event_type").isin(list(stages)))


def distinct_units(d: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: session_count = distinct non-NULL sessions, user_count = distinct non-NULL
    users."""
    return d.groupBy(*keys).agg(
        F.countDistinct("user_session").alias("session_count"),
        F.countDistinct("user_id").alias("user_count"),
    )


def funnel_global(d: DataFrame, stages: list[str] | None = STAGES) -> DataFrame:
    """Distinct sessions and users per event type over all rows."""
    return distinct_units(stage_rows(d, stages), ["event_type"])


def funnel_daily(d: DataFrame, stages: list[str] | None = STAGES) -> DataFrame:
    """Distinct sessions and users per day and event type; a NULL day is its own group."""
    return distinct_units(stage_rows(d, stages), ["dt", "event_type"])


def top_brands(d: DataFrame, n: int = DEFAULT_TOP_BRANDS, stages: list[str] | None = STAGES) -> DataFrame:
    """The n non-NULL brands with the most rows, ties by brand: brand, cnt."""
    return (
        stage_rows(d, stages)
        .where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("brand").asc())
        .limit(n)
    )


def funnel_by_brand(d: DataFrame, n: int = DEFAULT_TOP_BRANDS, stages: list[str] | None = STAGES) -> DataFrame:
    """Distinct sessions and users per top brand and event type."""
    rows = stage_rows(d, stages)
    top = F.broadcast(top_brands(d, n, stages).select("brand"))
    return distinct_units(rows.join(top, "brand", "left_semi"), ["brand", "event_type"])


def funnel_by_category(d: DataFrame, stages: list[str] | None = STAGES) -> DataFrame:
    """Distinct sessions and users per category path and event type, for every non-NULL
    category."""
    rows = stage_rows(d, stages).where(F.col("category_code").isNotNull())
    return distinct_units(rows, ["category_code", "event_type"]).select(
        "category_code", "event_type", "session_count", "user_count"
    )


def funnel_stats(d: DataFrame, stages: list[str] | None = STAGES, n: int = DEFAULT_TOP_BRANDS) -> DataFrame:
    """The funnel mart: the global, daily and top-brand grains stacked, with `dimension` naming
    the grain and the keys a grain does not use set to NULL.

    Columns: event_type, session_count, user_count, dimension, dt, brand."""
    cols = ["event_type", "session_count", "user_count", "dimension", "dt", "brand"]
    glob = funnel_global(d, stages).select(
        "event_type", "session_count", "user_count",
        F.lit("global").alias("dimension"), F.lit(None).cast("date").alias("dt"),
        F.lit(None).cast("string").alias("brand"),
    )
    daily = funnel_daily(d, stages).select(
        "event_type", "session_count", "user_count",
        F.lit("daily").alias("dimension"), F.col("dt").cast("date"),
        F.lit(None).cast("string").alias("brand"),
    )
    brand = funnel_by_brand(d, n, stages).select(
        "event_type", "session_count", "user_count",
        F.lit("brand").alias("dimension"), F.lit(None).cast("date").alias("dt"), "brand",
    )
    return glob.unionByName(daily).unionByName(brand).select(*cols)


# Reference SQL (DuckDB) for the funnel mart over the default detail.
FUNNEL_STATS_MART_SQL = f"""
WITH d AS ({DETAIL_SQL}),
s AS (SELECT * FROM d WHERE event_type IN ('view', 'cart', 'purchase')),
top AS (
    SELECT brand FROM s WHERE brand IS NOT NULL GROUP BY brand
    ORDER BY count(*) DESC, brand ASC LIMIT 20
)
SELECT event_type, count(DISTINCT user_session)::BIGINT AS session_count,
       count(DISTINCT user_id)::BIGINT AS user_count, 'global' AS dimension,
       NULL::DATE AS dt, NULL::VARCHAR AS brand
FROM s GROUP BY event_type
UNION ALL
SELECT event_type, count(DISTINCT user_session)::BIGINT, count(DISTINCT user_id)::BIGINT,
       'daily', dt, NULL::VARCHAR
FROM s GROUP BY dt, event_type
UNION ALL
SELECT event_type, count(DISTINCT user_session)::BIGINT, count(DISTINCT user_id)::BIGINT,
       'brand', NULL::DATE, brand
FROM s WHERE brand IN (SELECT brand FROM top) GROUP BY brand, event_type
"""


# Reference SQL (DuckDB) for the per-category funnel.
FUNNEL_BY_CATEGORY_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT category_code, event_type, count(DISTINCT user_session)::BIGINT AS session_count,
       count(DISTINCT user_id)::BIGINT AS user_count
FROM d WHERE event_type IN ('view', 'cart', 'purchase') AND category_code IS NOT NULL
GROUP BY category_code, event_type
"""
