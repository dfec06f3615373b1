"""Cohort retention.

A user's cohort starts on their first active day (any event type by default) and they count as
retained in every later period in which they are active again.

Plan shape: the events are reduced per user to the set of their active days (or weeks, or
months) in one aggregation, which partial aggregation combines before the shuffle. That set is
bounded by the number of days the data spans, however many events a user has, so even a user
holding a third of all rows costs one small row. Exploding the set gives the (cohort, period)
pairs, counted by a second, small aggregation. No join back to the events is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import months_between_starts, week_start
from cartwheel.operators.cleaning import DETAIL_SQL

GRAINS = ("day", "week", "month")


def _bucket(c: F.Column, grain: str) -> F.Column:
    if grain == "day":
        return c
    if grain == "week":
        return week_start(c)
    if grain == "month":
        return F.trunc(c, "month")
    raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")


def _periods(later: F.Column, earlier: F.Column, grain: str) -> F.Column:
    if grain == "day":
        return F.datediff(later, earlier).cast("int")
    if grain == "week":
        return (F.datediff(later, earlier) / 7).cast("int")
    return months_between_starts(later, earlier)


def active_rows(d: DataFrame) -> DataFrame:
    """Rows with both a user and a day."""
    return d.where(F.col("user_id").isNotNull() & F.col("dt").isNotNull())


def user_cohorts(d: DataFrame) -> DataFrame:
    """Each user's first active day: user_id, cohort_date."""
    return active_rows(d).groupBy("user_id").agg(F.min("dt").alias("cohort_date"))


def cohort_retention_by(
    d: DataFrame,
    grain: str = "day",
    start_event: str | None = None,
    max_period: int | None = None,
    cohort_col: str = "cohort_date",
) -> DataFrame:
    """Cohort retention at a day, week (Monday start) or month grain.

    A user's start is their earliest day with an event of type `start_event` (any type when
    None); users without one are left out. The cohort is the start's day, week or month; the
    user is active in the period of every day they have any row on. One row per (cohort,
    period >= 0) with users: retention_count, cohort_size (the cohort's users) and
    retention_rate. Periods above max_period are dropped."""
    rows = active_rows(d)
    start_day = F.col("dt") if start_event is None else F.when(F.col("event_type") == start_event, F.col("dt"))
    per_user = rows.groupBy("user_id").agg(
        F.min(start_day).alias("_start"),
        F.collect_set(_bucket(F.col("dt"), grain)).alias("_active"),
    )
    pairs = per_user.where(F.col("_start").isNotNull()).select(
        _bucket(F.col("_start"), grain).alias(cohort_col),
        F.explode("_active").alias("_period_start"),
    )
    pairs = pairs.withColumn("period", _periods(F.col("_period_start"), F.col(cohort_col), grain))
    pairs = pairs.where(F.col("period") >= 0)
    counts = pairs.groupBy(cohort_col, "period").agg(F.count(F.lit(1)).alias("retention_count"))
    # The start period is always active, so the period-0 count is the cohort's size.
    size = F.max(F.when(F.col("period") == 0, F.col("retention_count"))).over(
        Window.partitionBy(cohort_col)
    )
    out = counts.withColumn("cohort_size", size)
    if max_period is not None:
        out = out.where(F.col("period") <= max_period)
    return out.select(
        cohort_col,
        "period",
        "retention_count",
        "cohort_size",
        (F.col("retention_count") / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


def cohort_retention(d: DataFrame, max_period: int | None = None) -> DataFrame:
    """Exact-day retention from each user's first active day (any event type)."""
    return cohort_retention_by(d, "day", None, max_period, "cohort_date")


def retention_matrix(r: DataFrame, periods: list[int] | None = None) -> DataFrame:
    """Cohort-by-period grid of retention rates: cohort_date, d1..d14 (or the given periods),
    NULL where a cohort has no row at that period."""
    periods = list(range(1, 15)) if periods is None else list(periods)
    grid = r.groupBy("cohort_date").pivot("period", periods).agg(F.first("retention_rate"))
    return grid.select("cohort_date", *[F.col(str(p)).cast("double").alias(f"d{p}") for p in periods])


def next_day_retention(d: DataFrame) -> DataFrame:
    """For each active day: active_users, retained_users (also active the next day) and rate."""
    per_user = active_rows(d).groupBy("user_id").agg(F.collect_set("dt").alias("_days"))
    days = per_user.select(F.explode("_days").alias("dt"), "_days").select(
        "dt", F.array_contains("_days", F.date_add("dt", 1)).alias("_back")
    )
    return days.groupBy("dt").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("_back").alias("retained_users"),
    ).withColumn("rate", (F.col("retained_users") / F.col("active_users")).cast("double"))


def pooled_retention(r: DataFrame) -> DataFrame:
    """Retention per period pooled over cohorts: retained, cohort_users (sizes of the cohorts
    that have a row at that period) and pooled_rate."""
    return (
        r.groupBy("period")
        .agg(
            F.sum("retention_count").cast("long").alias("retained"),
            F.sum("cohort_size").cast("long").alias("cohort_users"),
        )
        .withColumn("pooled_rate", (F.col("retained") / F.col("cohort_users")).cast("double"))
    )


def retention_by_brand_tier(d: DataFrame, directory: DataFrame) -> DataFrame:
    """Day retention of buyers from their first purchase on, by the tier of its brand in
    `directory` (brand, tier); NULL for brands without one.

    Of equally early purchases the lowest brand counts, NULL last. A brand listed more than once
    takes its lowest tier, so every buyer is in one cohort."""
    bought = F.struct("event_time", F.col("brand").isNull().alias("_unbranded"), "brand", "dt")
    buyers = (
        d.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.when(F.col("event_type") == "purchase", bought)).alias("_first"), F.collect_set("dt").alias("_days"))
        .where(F.col("_first").isNotNull())
        .select(F.col("_first.brand").alias("brand"), F.col("_first.dt").alias("cohort_date"), "_days")
    )
    tiers = directory.groupBy("brand").agg(F.min("tier").alias("tier"))
    counts = (
        buyers.join(tiers, "brand", "left")
        .select("tier", "cohort_date", F.explode("_days").alias("_day"))
        .where(F.col("_day") >= F.col("cohort_date"))
        .groupBy("tier", "cohort_date", F.date_diff("_day", "cohort_date").alias("period"))
        .agg(F.count(F.lit(1)).alias("retention_count"))
    )
    # Every buyer is active on the day of the first purchase.
    size = F.max(F.when(F.col("period") == 0, F.col("retention_count"))).over(Window.partitionBy("tier", "cohort_date"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_rate", (F.col("retention_count") / F.col("cohort_size")).cast("double")
    )


# Reference SQL (DuckDB): day retention of buyers by the tier of their first purchase's brand.
RETENTION_BY_BRAND_TIER_SQL = f"""
WITH d AS ({DETAIL_SQL}),
active AS (SELECT * FROM d WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
firsts AS (
    SELECT user_id, brand, dt AS cohort_date FROM active WHERE event_type = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, brand NULLS LAST) = 1
),
buyers AS (
    SELECT user_id, tier, cohort_date FROM firsts
    LEFT JOIN (SELECT brand, min(tier) AS tier FROM brand_directory GROUP BY brand) USING (brand)
),
sizes AS (SELECT tier, cohort_date, count(*)::BIGINT AS cohort_size FROM buyers GROUP BY ALL),
counts AS (
    SELECT tier, cohort_date, CAST(date_diff('day', cohort_date, dt) AS INTEGER) AS period,
           count(DISTINCT user_id)::BIGINT AS retention_count
    FROM buyers JOIN active USING (user_id) WHERE dt >= cohort_date GROUP BY ALL
)
SELECT c.tier, c.cohort_date, period, retention_count, cohort_size, retention_count / cohort_size AS retention_rate
FROM counts c JOIN sizes s ON c.cohort_date = s.cohort_date AND c.tier IS NOT DISTINCT FROM s.tier
"""

# Reference SQL (DuckDB) over the default detail: user-days, cohorts and day-retention cells.
RETENTION_CELLS_SQL = f"""
WITH d AS ({DETAIL_SQL}),
activity AS (SELECT DISTINCT user_id, dt FROM d WHERE user_id IS NOT NULL AND dt IS NOT NULL),
cohorts AS (SELECT user_id, min(dt) AS cohort_date FROM activity GROUP BY user_id),
counts AS (
    SELECT c.cohort_date, CAST(date_diff('day', c.cohort_date, a.dt) AS INTEGER) AS period,
           count(*)::BIGINT AS retention_count
    FROM activity a JOIN cohorts c USING (user_id) GROUP BY ALL
),
sizes AS (SELECT cohort_date, retention_count AS cohort_size FROM counts WHERE period = 0),
cells AS (
    SELECT counts.cohort_date, period, retention_count, cohort_size,
           retention_count / cohort_size AS retention_rate
    FROM counts JOIN sizes USING (cohort_date)
)
"""

# Reference SQL (DuckDB): exact-day retention over every period.
COHORT_RETENTION_SQL = RETENTION_CELLS_SQL + "SELECT * FROM cells"

# Reference SQL (DuckDB): exact-day retention for periods 0 to 14.
RETENTION_MART_SQL = RETENTION_CELLS_SQL + "SELECT * FROM cells WHERE period <= 14"

# Reference SQL (DuckDB): each user's first active day.
USER_COHORTS_SQL = RETENTION_CELLS_SQL + "SELECT user_id, cohort_date FROM cohorts"

# Reference SQL (DuckDB): cohort-by-day grid of rates for days 1 to 14.
RETENTION_MATRIX_SQL = RETENTION_CELLS_SQL + "SELECT cohort_date, " + ", ".join(
    f"max(CASE WHEN period = {p} THEN retention_rate END) AS d{p}" for p in range(1, 15)
) + " FROM cells WHERE period <= 14 GROUP BY cohort_date"

# Reference SQL (DuckDB): users active on a day who come back the next day.
NEXT_DAY_RETENTION_SQL = RETENTION_CELLS_SQL + """
SELECT a.dt, count(*)::BIGINT AS active_users, count(b.user_id)::BIGINT AS retained_users,
       count(b.user_id) / count(*) AS rate
FROM activity a LEFT JOIN activity b ON a.user_id = b.user_id AND b.dt = a.dt + INTERVAL 1 DAY
GROUP BY a.dt
"""

# Reference SQL (DuckDB): retention per period pooled over the cohorts of periods 0 to 14.
POOLED_RETENTION_SQL = RETENTION_CELLS_SQL + """
SELECT period, sum(retention_count)::BIGINT AS retained, sum(cohort_size)::BIGINT AS cohort_users,
       sum(retention_count) / sum(cohort_size) AS pooled_rate
FROM cells WHERE period <= 14 GROUP BY period
"""

# Reference SQL (DuckDB): weekly cohorts from the first view, active in any week with a row.
WEEKLY_VIEW_COHORTS_SQL = f"""
WITH d AS ({DETAIL_SQL}),
rows_ AS (SELECT * FROM d WHERE user_id IS NOT NULL AND dt IS NOT NULL),
starts AS (
    SELECT user_id, CAST(date_trunc('week', min(dt)) AS DATE) AS cohort_week
    FROM rows_ WHERE event_type = 'view' GROUP BY user_id
),
act AS (SELECT DISTINCT user_id, CAST(date_trunc('week', dt) AS DATE) AS wk FROM rows_),
counts AS (
    SELECT cohort_week, CAST(date_diff('day', cohort_week, wk) / 7 AS INTEGER) AS period,
           count(*)::BIGINT AS retention_count
    FROM act JOIN starts USING (user_id) WHERE wk >= cohort_week GROUP BY ALL
),
sizes AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM starts GROUP BY ALL)
SELECT cohort_week, period, retention_count, cohort_size,
       retention_count / cohort_size AS retention_rate
FROM counts JOIN sizes USING (cohort_week)
"""

# Reference SQL (DuckDB): monthly cohorts from the first purchase, active in any month with a row.
MONTHLY_BUYER_COHORTS_SQL = f"""
WITH d AS ({DETAIL_SQL}),
rows_ AS (SELECT * FROM d WHERE user_id IS NOT NULL AND dt IS NOT NULL),
starts AS (
    SELECT user_id, CAST(date_trunc('month', min(dt)) AS DATE) AS cohort_month
    FROM rows_ WHERE event_type = 'purchase' GROUP BY user_id
),
act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', dt) AS DATE) AS mo FROM rows_),
counts AS (
    SELECT cohort_month,
           CAST((year(mo) - year(cohort_month)) * 12 + month(mo) - month(cohort_month) AS INTEGER) AS period,
           count(*)::BIGINT AS retention_count
    FROM act JOIN starts USING (user_id) WHERE mo >= cohort_month GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM starts GROUP BY ALL)
SELECT cohort_month, period, retention_count, cohort_size,
       retention_count / cohort_size AS retention_rate
FROM counts JOIN sizes USING (cohort_month)
"""
