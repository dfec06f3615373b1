"""How large and how loyal the audience is, and what leads it to buy.

A user's days are reduced to a set first. It is bounded by the days that the data spans, so users
with very many events cost one small row each.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import safe_ratio
from cartwheel.operators.cleaning import DETAIL_SQL
from cartwheel.operators.retention import active_rows

WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
DIMENSIONS = ["month", "department", "brand"]


def active_user_windows(d: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """For every day of [start, end]: dt, the distinct users active in the 1, 7 and 30 days that end
    with it (daily_users, weekly_users, monthly_users), and stickiness, daily over monthly users.

    An active day counts its user from that day on, until the window has passed or the user's next
    active day takes over. So every active day gives a few steps up or down, whatever the window's
    length, and running sums of them over the calendar are the distinct users."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    earliest = F.date_sub(first, max(WINDOWS.values()) - 1)
    days = active_rows(d).where(F.col("dt").between(earliest, last)).groupBy("user_id").agg(F.array_sort(F.collect_set("dt")).alias("days"))
    each = days.select(F.explode(F.arrays_zip(F.col("days").alias("day"), F.slice("days", F.lit(2), F.size("days")).alias("next"))).alias("d")).select("d.*")
    step = lambda day, up, names: F.struct(day.alias("dt"), *(F.lit(up if n in names else 0).alias(n) for n in WINDOWS))
    leaves = [step(F.least(F.date_add("day", length), "next"), -1, [name]) for name, length in WINDOWS.items()]
    steps = each.select(F.explode(F.array(step(F.col("day"), 1, WINDOWS), *leaves)).alias("s")).select("s.*").groupBy("dt").agg(*(F.sum(n).alias(n) for n in WINDOWS))
    calendar = d.sparkSession.range(1).select(F.explode(F.sequence(earliest, last)).alias("dt"))
    so_far = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)  # over the calendar's days only
    users = calendar.join(steps, "dt", "left").select("dt", *(F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in WINDOWS))
    return users.where(F.col("dt") >= first).withColumn("stickiness", safe_ratio(F.col("daily_users"), F.col("monthly_users")))


def repeat_purchase_curve(d: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """The share of buyers who buy on a second day within n days of their first (Kaplan-Meier): days,
    at_risk (buyers observed that long without a second purchase day), repeats (those who then have
    one) and repeat_share. Buyers count for as long as they were observed, up to `end`."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    bought = active_rows(d).where((F.col("event_type") == "purchase") & F.col("dt").between(first, last))
    days = bought.groupBy("user_id").agg(F.array_sort(F.collect_set("dt")).alias("days"))
    second = F.get("days", F.lit(1))
    waits = days.groupBy(F.datediff(F.coalesce(second, last), F.get("days", F.lit(0))).alias("days")).agg(F.count(F.lit(1)).alias("buyers"), F.count(second).alias("repeats"))
    # One row for each number of days from here on.
    every = waits.agg(F.max("days").alias("most")).where("most > 0").select(F.explode(F.sequence(F.lit(1), F.col("most"))).alias("days"))
    later, earlier = Window.orderBy(F.desc("days")), Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = every.join(waits, "days", "left").select("days", F.sum("buyers").over(later).alias("at_risk"), F.coalesce("repeats", F.lit(0)).alias("repeats"))
    return curve.withColumn("repeat_share", 1 - F.product(1 - F.col("repeats") / F.col("at_risk")).over(earlier))


def conversion_drilldown(d: DataFrame) -> DataFrame:
    """User conversion for every combination of month, department (the category path's first part)
    and brand, of every two and every one of them, and of the whole site: level (the names of
    those that are split by), the three, viewers, buyers, conversion and lift over the whole site.

    Rows are first reduced to one for each user and combination; a hot brand's users are then
    counted where they are before they meet."""
    department = F.substring_index("category_code", ".", 1)
    viewed, bought = F.col("event_type") == "view", F.col("event_type") == "purchase"
    users = (
        d.where(F.col("user_id").isNotNull() & (viewed | bought))
        .groupBy("user_id", F.date_format("dt", "yyyy-MM").alias("month"), department.alias("department"), "brand")
        .agg(F.max(viewed).alias("viewed"), F.max(bought).alias("bought"))
    )
    flags = [F.max("viewed").alias("viewed"), F.max("bought").alias("bought")]
    counts = [F.count_if("viewed").alias("viewers"), F.count_if("bought").alias("buyers")]
    subsets = [[F.col(x) for k, x in enumerate(DIMENSIONS) if bits >> k & 1] for bits in range(8)]
    level = F.concat_ws(",", *(F.when(F.grouping(x) == 0, F.lit(x)) for x in DIMENSIONS)).alias("level")
    split = users.groupingSets([[F.col("user_id"), *s] for s in subsets], F.col("user_id"), *map(F.col, DIMENSIONS)).agg(level, *flags)
    site = users.groupBy("user_id").agg(*flags).agg(*counts).select(safe_ratio(F.col("buyers"), F.col("viewers")).alias("site"))
    conversion = safe_ratio(F.col("buyers"), F.col("viewers"))
    return split.groupBy("level", *DIMENSIONS).agg(*counts).crossJoin(F.broadcast(site)).select(  # one row
        "level", *DIMENSIONS, "viewers", "buyers", conversion.alias("conversion"), safe_ratio(conversion, F.col("site")).alias("lift")
    )


def purchase_journeys(d: DataFrame) -> DataFrame:
    """What led to each purchase: user_id, product_id, purchased_at, first_view_at,
    seconds_to_purchase, views, sessions and via_cart, over the user's rows of that product since
    their purchase of it before.

    Only products that a user bought are looked at, and their rows are summed up by time and session
    before they are put in order."""
    keys = ["user_id", "product_id"]
    is_ = lambda stage: F.col("event_type") == stage
    rows = d.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
    moments = rows.join(rows.where(is_("purchase")).select(*keys).distinct(), keys, "left_semi").groupBy(*keys, "event_time", "user_session").agg(
        F.count_if(is_("view")).alias("views"), F.coalesce(F.max(is_("cart")), F.lit(False)).alias("carted"), F.coalesce(F.max(is_("purchase")), F.lit(False)).alias("bought")
    )
    # From the latest back, the least purchase time so far is the next purchase; equal times are peers.
    back = Window.partitionBy(*keys).orderBy(F.desc("event_time"))
    journeys = moments.withColumn("purchased_at", F.min(F.when(F.col("bought"), F.col("event_time"))).over(back)).where("purchased_at IS NOT NULL")
    return journeys.groupBy(*keys, "purchased_at").agg(
        F.min(F.when(F.col("views") > 0, F.col("event_time"))).alias("first_view_at"),
        F.sum("views").alias("views"), F.countDistinct("user_session").alias("sessions"), F.max("carted").alias("via_cart"),
    ).select(
        *keys, "purchased_at", "first_view_at", (F.unix_seconds("purchased_at") - F.unix_seconds("first_view_at")).alias("seconds_to_purchase"),
        "views", "sessions", "via_cart",
    )


# Reference SQL (DuckDB).
ACTIVE_USER_WINDOWS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, dt FROM ({DETAIL_SQL}) WHERE user_id IS NOT NULL AND dt IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series(DATE '2023-09-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS dt),
n AS (SELECT c.dt, count(DISTINCT user_id) FILTER (a.dt = c.dt) AS daily_users, count(DISTINCT user_id) FILTER (a.dt > c.dt - 7) AS weekly_users,
             count(DISTINCT user_id) AS monthly_users
      FROM c LEFT JOIN a ON a.dt <= c.dt AND a.dt > c.dt - 30 GROUP BY c.dt)
SELECT *, daily_users / nullif(monthly_users, 0) AS stickiness FROM n
"""

REPEAT_PURCHASE_CURVE_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, dt FROM ({DETAIL_SQL})
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND dt BETWEEN DATE '2023-09-01' AND DATE '2023-12-31'),
f AS (SELECT user_id, min(dt) AS first FROM p GROUP BY user_id),
w AS (SELECT f.user_id, coalesce(min(p.dt), DATE '2023-12-31') - any_value(first) AS wait, count(p.dt) > 0 AS again
      FROM f LEFT JOIN p ON p.user_id = f.user_id AND p.dt > first GROUP BY f.user_id),
c AS (SELECT n::INTEGER AS days, (SELECT count(*) FROM w WHERE wait >= n) AS at_risk, (SELECT count(*) FROM w WHERE again AND wait = n) AS repeats
      FROM range(1, 123) t(n))
SELECT *, 1 - product(1 - repeats / at_risk) OVER (ORDER BY days) AS repeat_share FROM c WHERE at_risk > 0
"""

CONVERSION_DRILLDOWN_SQL = f"""
WITH r AS (SELECT user_id, event_type, strftime(dt, '%Y-%m') AS month, split_part(category_code, '.', 1) AS department, brand
           FROM ({DETAIL_SQL}) WHERE user_id IS NOT NULL AND event_type IN ('view', 'purchase')),
c AS (SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(department) = 0 THEN 'department' END,
                       CASE WHEN grouping(brand) = 0 THEN 'brand' END) AS level, month, department, brand,
             count(DISTINCT user_id) FILTER (event_type = 'view') AS viewers, count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers
      FROM r GROUP BY CUBE (month, department, brand) HAVING count(*) > 0)
SELECT *, buyers / nullif(viewers, 0) AS conversion,
       buyers / nullif(viewers, 0) / nullif((SELECT buyers / nullif(viewers, 0) FROM c WHERE level = ''), 0) AS lift
FROM c
"""

PURCHASE_JOURNEYS_SQL = f"""
WITH d AS (SELECT * FROM ({DETAIL_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
t AS (SELECT DISTINCT user_id, product_id, event_time AS purchased_at FROM d WHERE event_type = 'purchase'),
p AS (SELECT *, lag(purchased_at) OVER (PARTITION BY user_id, product_id ORDER BY purchased_at) AS before FROM t),
j AS (SELECT p.user_id, p.product_id, purchased_at, min(event_time) FILTER (event_type = 'view') AS first_view_at,
             count(*) FILTER (event_type = 'view') AS views, count(DISTINCT user_session) AS sessions, coalesce(bool_or(event_type = 'cart'), false) AS via_cart
      FROM p JOIN d ON d.user_id = p.user_id AND d.product_id = p.product_id AND event_time <= purchased_at AND (before IS NULL OR event_time > before)
      GROUP BY ALL)
SELECT user_id, product_id, purchased_at, first_view_at, date_diff('second', first_view_at, purchased_at) AS seconds_to_purchase, views, sessions, via_cart
FROM j
"""
