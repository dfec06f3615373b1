"""Dashboard figures read from the funnel mart.

The mart is small (a few rows per day and per top brand), so these are cheap; windows without a
partition key are used only over the bounded brand rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import safe_ratio
from cartwheel.operators.funnel import FUNNEL_STATS_MART_SQL


def _dimension(m: DataFrame, name: str) -> DataFrame:
    return m.where(F.col("dimension") == name)


def _stage_sum(stage: str, value: str = "session_count") -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("event_type") == stage, F.col(value))), F.lit(0)).cast("long")


def _headline(df: DataFrame) -> DataFrame:
    """pv, uv, orders and cvr from view and purchase rows."""
    agg = df.agg(
        _stage_sum("view").alias("pv"),
        _stage_sum("view", "user_count").alias("uv"),
        _stage_sum("purchase").alias("orders"),
    )
    cvr = F.coalesce(F.try_divide(F.col("orders") * 100.0, F.col("pv")), F.lit(0.0))
    return agg.withColumn("cvr", cvr.cast("double"))


def daily_stage_totals(m: DataFrame) -> DataFrame:
    """Sum of daily distinct session counts per stage (NULL days included): event_type,
    sessions."""
    return (
        _dimension(m, "daily")
        .groupBy("event_type")
        .agg(F.sum("session_count").cast("long").alias("sessions"))
    )


def overview_kpis(m: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Headline figures over daily rows with dt in [start, end], as the dashboard shows them:
    pv = view sessions, uv = sum of daily distinct viewers (so a user active on two days counts
    twice), orders = purchase sessions, cvr = 100 * orders / pv or 0."""
    rows = _dimension(m, "daily").where(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return _headline(rows)


def global_kpis(m: DataFrame) -> DataFrame:
    """The same headline figures from the global rows, where uv is a true distinct count."""
    return _headline(_dimension(m, "global"))


def daily_trend(m: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Daily session and user series per stage over [start, end], ordered by day and stage.
    Days without rows are absent."""
    return (
        _dimension(m, "daily")
        .where(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select("dt", "event_type", "session_count", "user_count")
        .orderBy("dt", "event_type")
    )


def stage_sessions(m: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group of `keys` with view, cart and purchase sessions, 0 where a stage is
    missing."""
    return m.groupBy(*keys).agg(
        _stage_sum("view").alias("views"),
        _stage_sum("cart").alias("carts"),
        _stage_sum("purchase").alias("purchases"),
    )


def funnel_steps(m: DataFrame) -> DataFrame:
    """Step figures for the whole site (brand NULL) and each brand of the mart: stage sessions,
    each stage's share of the view stage, view-to-cart loss and cart-to-purchase rate. A ratio
    with a zero denominator is NULL; ratios can exceed 1, since stages are independent."""
    rows = m.where(F.col("dimension").isin("global", "brand"))
    s = stage_sessions(rows, ["dimension", "brand"])
    v, c, p = F.col("views"), F.col("carts"), F.col("purchases")
    return s.select(
        "brand",
        v.alias("view_sessions"),
        c.alias("cart_sessions"),
        p.alias("purchase_sessions"),
        safe_ratio(c, v).alias("cart_share"),
        safe_ratio(p, v).alias("purchase_share"),
        safe_ratio(v - c, v).alias("view_to_cart_loss"),
        safe_ratio(p, c).alias("cart_to_purchase"),
    )


def brand_ranking(m: DataFrame) -> DataFrame:
    """Brands of the mart ranked by purchase sessions (ties by brand): brand,
    purchase_sessions, rank."""
    s = _dimension(m, "brand").groupBy("brand").agg(_stage_sum("purchase").alias("purchase_sessions"))
    order = Window.orderBy(F.col("purchase_sessions").desc(), F.col("brand").asc())
    return s.withColumn("rank", F.row_number().over(order).cast("int"))


def brand_kpis(m: DataFrame) -> DataFrame:
    """Per brand: views, carts, purchases, rate = 100 * purchases / views (0 without views),
    the pooled rate over the mart's brands, and the gap between the two."""
    s = stage_sessions(_dimension(m, "brand"), ["brand"])
    pooled = s.agg(
        F.coalesce(
            F.try_divide(F.sum("purchases") * 100.0, F.sum("views")), F.lit(0.0)
        ).cast("double").alias("pooled_rate")
    )
    rate = F.coalesce(F.try_divide(F.col("purchases") * 100.0, F.col("views")), F.lit(0.0)).cast("double")
    return (
        s.withColumn("rate", rate)
        .crossJoin(F.broadcast(pooled))
        .withColumn("gap", F.col("rate") - F.col("pooled_rate"))
        .select("brand", "views", "carts", "purchases", "rate", "pooled_rate", "gap")
    )


def brand_peers(ranking: DataFrame, chosen: str | None = None, n: int = 6) -> DataFrame:
    """Peer set of a chosen brand from `brand_ranking` rows: ranks 1..n when the brand is among
    them, else ranks 1..n-1 plus the brand. Without a choice the lowest-ranked brand is chosen.
    Sorted by purchase sessions descending, then brand."""
    if chosen is None:
        pick = ranking.agg(F.max_by("brand", "rank").alias("_chosen"))
    else:
        pick = ranking.sparkSession.range(1).select(F.lit(chosen).alias("_chosen"))
    chosen_rank = ranking.join(pick, ranking.brand == pick._chosen).select(F.col("rank").alias("_crank"))
    flagged = ranking.crossJoin(F.broadcast(pick)).join(F.broadcast(chosen_rank), how="left")
    is_sel = F.col("brand") == F.col("_chosen")
    inside = F.col("_crank").isNotNull() & (F.col("_crank") <= n)
    keep = F.when(inside, F.col("rank") <= n).otherwise((F.col("rank") <= n - 1) | is_sel)
    return (
        flagged.where(keep)
        .select("brand", "purchase_sessions", "rank", is_sel.alias("is_selected"))
        .orderBy(F.col("purchase_sessions").desc(), F.col("brand").asc())
    )


def brand_stage_compare(m: DataFrame, brands: list[str] | DataFrame) -> DataFrame:
    """The brand rows of the mart for a chosen list of brands (a list or a one-column
    DataFrame): brand, event_type, session_count, user_count."""
    rows = _dimension(m, "brand")
    if isinstance(brands, DataFrame):
        rows = rows.join(F.broadcast(brands.select("brand")), "brand", "left_semi")
    else:
        rows = rows.where(F.col("brand").isin(list(brands)))
    return rows.select("brand", "event_type", "session_count", "user_count")


def top_ranked(ranking: DataFrame, k: int) -> DataFrame:
    """Brands ranked 1..k."""
    return ranking.where(F.col("rank") <= k).select("brand")



# Reference SQL (DuckDB) for the reports below, over the funnel mart as a CTE named m.
_MART = f"WITH m AS ({FUNNEL_STATS_MART_SQL})"

# Reference SQL (DuckDB): sum of daily session counts per stage.
DAILY_STAGE_TOTALS_SQL = _MART + """
SELECT event_type, sum(session_count)::BIGINT AS sessions FROM m WHERE dimension = 'daily' GROUP BY event_type
"""

_HEADLINE = """
SELECT coalesce(sum(session_count) FILTER (WHERE event_type = 'view'), 0)::BIGINT AS pv,
       coalesce(sum(user_count) FILTER (WHERE event_type = 'view'), 0)::BIGINT AS uv,
       coalesce(sum(session_count) FILTER (WHERE event_type = 'purchase'), 0)::BIGINT AS orders
"""

# Reference SQL (DuckDB): dashboard headline figures over 2023-09-01 .. 2023-12-31.
OVERVIEW_KPIS_SQL = _MART + f"""
, h AS ({_HEADLINE} FROM m WHERE dimension = 'daily' AND dt BETWEEN DATE '2023-09-01' AND DATE '2023-12-31')
SELECT pv, uv, orders, CASE WHEN pv = 0 THEN 0.0 ELSE 100.0 * orders / pv END AS cvr FROM h
"""

# Reference SQL (DuckDB): headline figures from the global rows.
GLOBAL_KPIS_SQL = _MART + f"""
, h AS ({_HEADLINE} FROM m WHERE dimension = 'global')
SELECT pv, uv, orders, CASE WHEN pv = 0 THEN 0.0 ELSE 100.0 * orders / pv END AS cvr FROM h
"""

# Reference SQL (DuckDB): daily series per stage.
DAILY_TREND_SQL = _MART + """
SELECT dt, event_type, session_count, user_count FROM m
WHERE dimension = 'daily' AND dt BETWEEN DATE '2023-09-01' AND DATE '2023-12-31'
"""

_STAGES = """
SELECT dimension, brand,
       coalesce(sum(session_count) FILTER (WHERE event_type = 'view'), 0)::BIGINT AS v,
       coalesce(sum(session_count) FILTER (WHERE event_type = 'cart'), 0)::BIGINT AS c,
       coalesce(sum(session_count) FILTER (WHERE event_type = 'purchase'), 0)::BIGINT AS p
FROM m
"""

# Reference SQL (DuckDB): step figures for the site and each top brand.
FUNNEL_STEPS_SQL = _MART + f"""
, s AS ({_STAGES} WHERE dimension IN ('global', 'brand') GROUP BY dimension, brand)
SELECT brand, v AS view_sessions, c AS cart_sessions, p AS purchase_sessions,
       c / nullif(v, 0) AS cart_share, p / nullif(v, 0) AS purchase_share,
       (v - c) / nullif(v, 0) AS view_to_cart_loss, p / nullif(c, 0) AS cart_to_purchase
FROM s
"""

# Reference SQL (DuckDB): brands ranked by purchase sessions.
BRAND_RANKING_SQL = _MART + f"""
, s AS ({_STAGES} WHERE dimension = 'brand' GROUP BY dimension, brand)
SELECT brand, p AS purchase_sessions, CAST(row_number() OVER (ORDER BY p DESC, brand) AS INTEGER) AS rank FROM s
"""

# Reference SQL (DuckDB): per-brand conversion against the pooled rate.
BRAND_KPIS_SQL = _MART + f"""
, s AS ({_STAGES} WHERE dimension = 'brand' GROUP BY dimension, brand),
pool AS (SELECT CASE WHEN sum(v) = 0 THEN 0.0 ELSE 100.0 * sum(p) / sum(v) END AS pooled_rate FROM s)
SELECT brand, v AS views, c AS carts, p AS purchases,
       CASE WHEN v = 0 THEN 0.0 ELSE 100.0 * p / v END AS rate, pooled_rate,
       CASE WHEN v = 0 THEN 0.0 ELSE 100.0 * p / v END - pooled_rate AS gap
FROM s, pool
"""

# Reference SQL (DuckDB): peer set of the lowest-ranked top brand.
BRAND_PEERS_SQL = f"""
WITH r AS ({BRAND_RANKING_SQL}),
ch AS (SELECT brand AS chosen, rank AS crank FROM r ORDER BY rank DESC LIMIT 1)
SELECT brand, purchase_sessions, rank, brand = chosen AS is_selected
FROM r, ch
WHERE CASE WHEN crank <= 6 THEN rank <= 6 ELSE rank <= 5 OR brand = chosen END
"""

# Reference SQL (DuckDB): stage rows of the three top-ranked brands.
BRAND_STAGE_COMPARE_SQL = f"""
WITH r AS ({BRAND_RANKING_SQL}),
m AS ({FUNNEL_STATS_MART_SQL})
SELECT brand, event_type, session_count, user_count FROM m
WHERE dimension = 'brand' AND brand IN (SELECT brand FROM r WHERE rank <= 3)
"""
