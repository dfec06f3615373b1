"""Site metrics over the detail table: conversion rates, the sequential funnel, daily KPIs,
user-day and product-day rollups, brand sales, and display columns.

Scale notes:

* Unit-level questions ("did this session view?") are answered by one aggregation per unit
  into 0/1 flags, then a sum of flags, instead of several distinct counts.
* The sequential funnel reads the events once for each basis. A unit's days are summed up apart
  from each other before they meet, so a unit holding a third of all rows is spread over its days.
* Dimension lookups are broadcast only after checking that the dimension is small; a larger
  one falls back to a shuffled join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import (
    iso_week_label,
    md5_prefix_key,
    money_sum,
    parse_event_time,
    safe_ratio,
    utc_day,
    utc_hour,
    valid_number,
)
from cartwheel.functions.quantiles import exact_quantiles
from cartwheel.operators.cleaning import DETAIL_SQL, EVENT_TIME_SQL
from cartwheel.operators.funnel import FUNNEL_STATS_MART_SQL
from cartwheel.operators.profiling import approx_distinct
from cartwheel.operators.retention import RETENTION_MART_SQL
from cartwheel.operators.rfm import RFM_SEGMENTS8_SQL
from cartwheel.schemas import KNOWN_EVENT_TYPES, STAGES

BASES = {"user": "user_id", "session": "user_session"}


def _is(stage: str) -> Column:
    return F.col("event_type") == stage


def conversion_rates(d: DataFrame) -> DataFrame:
    """Per basis ('user', 'session'): all_units, viewers, carters, buyers (units with at least
    one row of that exact type), cart_per_view, purchase_per_cart, purchase_per_view and
    buyer_share; NULL for a zero denominator."""
    frames = []
    for basis, unit in BASES.items():
        flags = (
            d.where(F.col(unit).isNotNull())
            .groupBy(unit)
            .agg(*[F.max(_is(s).cast("int")).alias(s) for s in STAGES])
        )
        agg = flags.agg(
            F.count(F.lit(1)).alias("all_units"),
            F.coalesce(F.sum("view"), F.lit(0)).cast("long").alias("viewers"),
            F.coalesce(F.sum("cart"), F.lit(0)).cast("long").alias("carters"),
            F.coalesce(F.sum("purchase"), F.lit(0)).cast("long").alias("buyers"),
        )
        frames.append(agg.select(F.lit(basis).alias("basis"), "*"))
    out = frames[0].unionByName(frames[1])
    v, c, b, a = (F.col(x) for x in ["viewers", "carters", "buyers", "all_units"])
    return out.select(
        "basis", "all_units", "viewers", "carters", "buyers",
        safe_ratio(c, v).alias("cart_per_view"),
        safe_ratio(b, c).alias("purchase_per_cart"),
        safe_ratio(b, v).alias("purchase_per_view"),
        safe_ratio(b, a).alias("buyer_share"),
    )


def ordered_funnel(d: DataFrame) -> DataFrame:
    """Sequential funnel per basis: a unit reaches 'view' at its first view, 'cart' at its first
    cart at or after that, 'purchase' at its first purchase at or after that (equal times
    allowed). Columns: basis, stage, stage_order, units. Units never increase with the stage.

    Each day of a unit is summed up as the stage it leads to from every stage it may start at; the
    unit's days are then followed one after the other."""
    stage = F.array_position(F.array(*map(F.lit, STAGES)), F.col("event_type")).cast("int") - 1
    timed = d.where(F.col("event_time").isNotNull() & F.col("event_type").isin(STAGES))

    def reached_from(start: int) -> Column:
        return F.aggregate("moments", F.lit(start), lambda at, m: F.when(m["stage"] == at, at + 1).otherwise(at))

    frames = []
    for basis, unit in BASES.items():
        # Times are whole seconds, so a day has a bounded number of moments, however many its rows.
        moments = F.array_sort(F.collect_set(F.struct("event_time", stage.alias("stage")))).alias("moments")
        days = timed.where(F.col(unit).isNotNull()).groupBy(unit, utc_day("event_time").alias("day")).agg(moments)
        leads_to = F.array(*(reached_from(k) for k in range(len(STAGES))), F.lit(len(STAGES))).alias("leads_to")
        units = days.select(unit, "day", leads_to).groupBy(unit).agg(F.array_sort(F.collect_list(F.struct("day", "leads_to"))).alias("days"))
        reached = units.select(F.aggregate("days", F.lit(0), lambda at, day: F.get(day["leads_to"], at)).alias("reached"))
        counts = reached.agg(*(F.count_if(F.col("reached") >= k).alias(s) for k, s in enumerate(STAGES, 1)))
        rows = [F.struct(F.lit(basis).alias("basis"), F.lit(s).alias("stage"), F.lit(k).alias("stage_order"), F.col(s).alias("units")) for k, s in enumerate(STAGES, 1)]
        frames.append(counts.select(F.inline(F.array(*rows))))
    return frames[0].unionByName(frames[1])


def _purchase_value() -> Column:
    return F.coalesce(F.round(money_sum(F.when(_is("purchase"), F.col("price"))), 2), F.lit(0.0))


def daily_kpis(d: DataFrame, approx: bool = False) -> DataFrame:
    """Per day (NULL days left out): pv = view rows, users and sessions (distinct, or sketched
    as uv_approx and sessions_approx), buyers = distinct purchasing users, gmv = purchase value
    rounded to cents (0 without purchases)."""
    rows = d.where(F.col("dt").isNotNull())
    if approx:
        uniques = [
            F.coalesce(approx_distinct("user_id"), F.lit(0)).alias("uv_approx"),
            F.coalesce(approx_distinct("user_session"), F.lit(0)).alias("sessions_approx"),
        ]
    else:
        uniques = [
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("user_session").alias("sessions"),
        ]
    return rows.groupBy("dt").agg(
        F.count_if(_is("view")).alias("pv"),
        *uniques,
        F.countDistinct(F.when(_is("purchase"), F.col("user_id"))).alias("buyers"),
        _purchase_value().cast("double").alias("gmv"),
    )


def brand_sales_share(d: DataFrame, key: str = "brand") -> DataFrame:
    """Per value of `key` (brand by default; NULL one group), over purchase rows: gmv = valid
    prices summed and rounded to cents, share = the value's unrounded sum over the total (NULL
    when it is 0)."""
    buys = d.where(_is("purchase"))
    per_brand = buys.groupBy(key).agg(money_sum("price").alias("_sum"))
    total = buys.agg(money_sum("price").alias("_total"))
    return per_brand.crossJoin(F.broadcast(total)).select(
        key,
        F.round("_sum", 2).cast("double").alias("gmv"),
        F.try_divide(F.col("_sum"), F.when(F.col("_total") != 0, F.col("_total"))).cast("double").alias("share"),
    )


def monthly_file_quality(raw: DataFrame) -> DataFrame:
    """Per raw month file (dt_month): rows, distinct_rows (equal in all nine event columns),
    duplicate_rows, unparsed_times, late_rows (parsed times from an earlier month than the
    file), ahead_rows (from a later month) and null_sessions. One pass to count rows per
    distinct row within each file, then one small aggregate."""
    from cartwheel.schemas import EVENT_COLUMNS

    copies = raw.groupBy("dt_month", *EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    ts = parse_event_time("event_time")
    month = F.date_format(utc_day(ts), "yyyy-MM")
    return copies.groupBy("dt_month").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.sum(F.when(ts.isNull(), F.col("_n")).otherwise(0)).cast("long").alias("unparsed_times"),
        F.sum(F.when(month < F.col("dt_month"), F.col("_n")).otherwise(0)).cast("long").alias("late_rows"),
        F.sum(F.when(month > F.col("dt_month"), F.col("_n")).otherwise(0)).cast("long").alias("ahead_rows"),
        F.sum(F.when(F.col("user_session").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_sessions"),
    )


def brand_tier_kpis(d: DataFrame, directory: DataFrame) -> DataFrame:
    """Per brand tier of the brand directory (NULL for brands it does not list or rates):
    brands seen, event rows, purchase rows, distinct buyers and purchase value in cents. The
    directory is attached by `enrich_with_dimension`, so events are not shuffled for it."""
    enriched = enrich_with_dimension(
        d.select("brand", "event_type", "user_id", "price"), directory.select("brand", "tier"), "brand"
    )
    return enriched.groupBy("tier").agg(
        F.countDistinct("brand").alias("brands"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.countDistinct(F.when(_is("purchase"), F.col("user_id"))).alias("buyers"),
        _purchase_value().cast("double").alias("gmv"),
    )


def user_daily_stats(d: DataFrame) -> DataFrame:
    """Per (dt, user_id), both present: views, carts, purchases, events, sessions (distinct),
    gmv (purchase value in cents, 0 without purchases)."""
    rows = d.where(F.col("dt").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("dt", "user_id").agg(
        *[F.count_if(_is(s)).alias(f"{s}s") for s in STAGES],
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_session").alias("sessions"),
        _purchase_value().cast("double").alias("gmv"),
    )


def product_daily_stats(d: DataFrame) -> DataFrame:
    """Per (dt, product_id), both present: views, carts, purchases, users (distinct), gmv."""
    rows = d.where(F.col("dt").isNotNull() & F.col("product_id").isNotNull())
    return rows.groupBy("dt", "product_id").agg(
        *[F.count_if(_is(s)).alias(f"{s}s") for s in STAGES],
        F.countDistinct("user_id").alias("users"),
        _purchase_value().cast("double").alias("gmv"),
    )


def time_dimensions(d: DataFrame) -> DataFrame:
    """Adds day ('YYYY-MM-DD'), iso_week ('YYYY-Www' from the ISO week-year), month ('YYYY-MM')
    and the UTC hour; all NULL without an event time."""
    has_time = F.col("event_time").isNotNull()
    return d.select(
        "*",
        F.when(has_time, F.date_format("dt", "yyyy-MM-dd")).alias("day"),
        F.when(has_time, iso_week_label("dt")).alias("iso_week"),
        F.when(has_time, F.date_format("dt", "yyyy-MM")).alias("month"),
        F.when(has_time, utc_hour("event_time")).alias("hour"),
    )


def fill_with_flag(df: DataFrame, column: str, label: str, prefix: str | None = None) -> DataFrame:
    """Adds <prefix>_display = column, or `label` when NULL, and <prefix>_is_null = 1 when NULL.
    Empty strings are values, not NULL. The original column is unchanged."""
    p = prefix or column
    return df.withColumn(f"{p}_display", F.coalesce(F.col(column), F.lit(label))).withColumn(
        f"{p}_is_null", F.col(column).isNull().cast("int")
    )


def flag_price_outliers(d: DataFrame, cap: bool = True) -> DataFrame:
    """Adds price_p999 (exact 0.999 quantile of valid prices), price_is_outlier = 1 when
    price <= 0 or above it, and price_capped = the price limited to price_p999 (NULL and NaN
    stay)."""
    t = exact_quantiles(d, "price", {"price_p999": 0.999}).select(F.col("price_p999").cast("double"))
    p, hi = F.col("price"), F.col("price_p999")
    out = d.crossJoin(F.broadcast(t)).withColumn(
        "price_is_outlier",
        F.when(valid_number(p) & ((p <= 0) | (p > hi)), 1).otherwise(0).cast("int"),
    )
    if cap:
        out = out.withColumn("price_capped", F.when(valid_number(p) & (p > hi), hi).otherwise(p))
    return out


def enrich_with_dimension(d: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Left join a lookup table onto every row. Spark broadcasts the lookup, so that the rows are
    not shuffled, when its size in bytes allows."""
    extra = [c for c in dim.columns if c != on]
    return d.join(dim, on, "left").select(*d.columns, *extra)


def metric_quality_gates(kpis: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Checks on daily KPIs before publishing, one row each with violations (offending days)
    and passed: buyer_rate_range, users_within_pv, buyers_within_users, missing_days (days of
    [start, end] without a row)."""
    rate = F.try_divide(F.col("buyers") * 100.0, F.col("users"))
    checks = kpis.agg(
        F.count_if((F.col("users") != 0) & ((rate < 0) | (rate > 100))).alias("buyer_rate_range"),
        F.count_if(F.col("users") > F.col("pv")).alias("users_within_pv"),
        F.count_if(F.col("buyers") > F.col("users")).alias("buyers_within_users"),
    )
    days = kpis.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("dt")
    )
    missing = days.join(kpis.select("dt"), "dt", "left_anti").agg(
        F.count(F.lit(1)).alias("missing_days")
    )
    names = ["buyer_rate_range", "users_within_pv", "buyers_within_users", "missing_days"]
    long = checks.crossJoin(missing).unpivot([], names, "check", "violations")
    return long.select(
        "check", F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed")
    )


# Entry checks that single rows can break and that keep them out of the published detail.
ROW_CHECKS = ["null_user_id", "null_event_time", "null_event_type", "unknown_event_type", "dt_out_of_range"]


def entry_checks(start: _dt.date | str, end: _dt.date | str, known_types: list[str] | None = None) -> dict[str, Column]:
    """Each entry check of the detail layer that looks at single rows, and whether a row breaks it."""
    known = known_types or KNOWN_EVENT_TYPES
    broken = {
        "null_user_id": F.col("user_id").isNull(),
        "null_event_time": F.col("event_time").isNull(),
        "null_event_type": F.col("event_type").isNull(),
        "unknown_event_type": ~F.col("event_type").isin(known),
        "unflagged_negative_price": (F.col("price") < 0) & (F.col("price_is_illegal") == 0),
        "dt_out_of_range": ~F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")),
    }
    return {name: F.coalesce(rule, F.lit(False)) for name, rule in broken.items()}


def detail_quality_gates(
    raw: DataFrame, d: DataFrame, start: _dt.date | str, end: _dt.date | str,
    known_types: list[str] | None = None,
) -> DataFrame:
    """Entry checks of the detail layer, one row each with value and passed: row_drift (share
    of raw rows not in the detail, passes below 0.1%), null_user_id, null_event_time,
    null_event_type, unknown_event_type, unflagged_negative_price, dt_out_of_range."""
    checks = entry_checks(start, end, known_types)
    raw_n = raw.agg(F.count(F.lit(1)).alias("_raw"))
    det = d.agg(F.count(F.lit(1)).alias("_rows"), *(F.count_if(rule).alias(name) for name, rule in checks.items()))
    drift = F.coalesce(F.try_divide((F.col("_raw") - F.col("_rows")).cast("double"), F.col("_raw")), F.lit(0.0))
    both = raw_n.crossJoin(det).withColumn("row_drift", drift)
    rows = [F.struct(F.lit("row_drift").alias("check"), F.col("row_drift").alias("value"),
                     (F.col("row_drift") < 0.001).alias("passed"))]
    rows += [
        F.struct(F.lit(c).alias("check"), F.col(c).cast("double").alias("value"), (F.col(c) == 0).alias("passed"))
        for c in checks
    ]
    return both.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def with_reasons(d: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """`d` with `reasons`, the names of the row checks that a row breaks, joined by commas; empty for
    rows that may be published."""
    checks = entry_checks(start, end)
    return d.withColumn("reasons", F.concat_ws(",", *(F.when(checks[name], F.lit(name)) for name in ROW_CHECKS)))


def serving_key(mart: str) -> Column:
    """A mart row's lookup key in the serving store: '<first 4 hex of md5(id)>_<id>' for 'rfm',
    'dimension#dt#event_type#brand' (NULL parts empty) for 'funnel', and 'cohort_date#period' with
    the period padded to three digits for 'retention'."""
    if mart == "rfm":
        return md5_prefix_key("user_id")
    if mart == "funnel":
        parts = [F.col("dimension"), F.date_format("dt", "yyyy-MM-dd"), F.col("event_type"), F.col("brand")]
        return F.concat_ws("#", *[F.coalesce(p, F.lit("")) for p in parts])
    if mart == "retention":
        return F.concat(F.date_format("cohort_date", "yyyy-MM-dd"), F.lit("#"), F.format_string("%03d", F.col("period")))
    raise ValueError(f"unknown mart {mart!r}")


def serving_keys(rfm8: DataFrame, funnel: DataFrame, retention: DataFrame) -> DataFrame:
    """The lookup keys of all rows of the three marts: mart, rowkey."""
    keys = lambda rows, mart: rows.select(F.lit(mart).alias("mart"), serving_key(mart).alias("rowkey"))
    return keys(rfm8, "rfm").unionByName(keys(funnel, "funnel")).unionByName(keys(retention, "retention"))


def user_profiles(seg8: DataFrame, clusters: DataFrame) -> DataFrame:
    """Every row of the eight-segment RFM table plus cluster_id from the cluster mart, -1 when
    the buyer has no cluster. Both sides are one row per buyer, so this is a one-to-one left
    join on user_id."""
    c = clusters.select("user_id", F.col("prediction").cast("int").alias("_pred"))
    return seg8.join(c, "user_id", "left").withColumn(
        "cluster_id", F.coalesce(F.col("_pred"), F.lit(-1)).cast("int")
    ).drop("_pred")


# Reference SQL (DuckDB): conversion rates by user and by session.
CONVERSION_RATES_SQL = f"""
WITH d AS ({DETAIL_SQL}),
u AS (
    SELECT 'user' AS basis, count(DISTINCT user_id) AS a,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS v,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS c,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS b
    FROM d
    UNION ALL
    SELECT 'session', count(DISTINCT user_session),
           count(DISTINCT user_session) FILTER (WHERE event_type = 'view'),
           count(DISTINCT user_session) FILTER (WHERE event_type = 'cart'),
           count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase')
    FROM d
)
SELECT basis, a::BIGINT AS all_units, v::BIGINT AS viewers, c::BIGINT AS carters, b::BIGINT AS buyers,
       c / nullif(v, 0) AS cart_per_view, b / nullif(c, 0) AS purchase_per_cart,
       b / nullif(v, 0) AS purchase_per_view, b / nullif(a, 0) AS buyer_share
FROM u
"""

# Reference SQL (DuckDB): the sequential funnel by session and by user.
ORDERED_FUNNEL_SQL = f"""
WITH d AS ({DETAIL_SQL}),
e AS (
    SELECT 'session' AS basis, user_session AS unit, event_type, event_time FROM d
    WHERE event_time IS NOT NULL AND user_session IS NOT NULL
    UNION ALL
    SELECT 'user', CAST(user_id AS VARCHAR), event_type, event_time FROM d
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
),
t1 AS (SELECT basis, unit, min(event_time) AS t FROM e WHERE event_type = 'view' GROUP BY ALL),
t2 AS (
    SELECT e.basis, e.unit, min(e.event_time) AS t FROM e JOIN t1 USING (basis, unit)
    WHERE e.event_type = 'cart' AND e.event_time >= t1.t GROUP BY ALL
),
t3 AS (
    SELECT e.basis, e.unit, min(e.event_time) AS t FROM e JOIN t2 USING (basis, unit)
    WHERE e.event_type = 'purchase' AND e.event_time >= t2.t GROUP BY ALL
),
b AS (SELECT 'session' AS basis UNION ALL SELECT 'user')
SELECT basis, 'view' AS stage, 1 AS stage_order, (SELECT count(*) FROM t1 WHERE t1.basis = b.basis)::BIGINT AS units FROM b
UNION ALL
SELECT basis, 'cart', 2, (SELECT count(*) FROM t2 WHERE t2.basis = b.basis)::BIGINT FROM b
UNION ALL
SELECT basis, 'purchase', 3, (SELECT count(*) FROM t3 WHERE t3.basis = b.basis)::BIGINT FROM b
"""

_GMV_SQL = (
    "coalesce(CAST(round(sum(CASE WHEN event_type = 'purchase' AND NOT isnan(price) "
    "THEN CAST(price AS DECIMAL(20, 2)) END), 2) AS DOUBLE), 0.0)"
)

# Reference SQL (DuckDB): per-day site figures.
DAILY_KPIS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT dt, count(*) FILTER (WHERE event_type = 'view')::BIGINT AS pv,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT user_session)::BIGINT AS sessions,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers,
       {_GMV_SQL} AS gmv
FROM d WHERE dt IS NOT NULL GROUP BY dt
"""

# Reference SQL (DuckDB): each brand's purchase value and share.
BRAND_SALES_SHARE_SQL = f"""
WITH d AS ({DETAIL_SQL}),
p AS (SELECT brand, CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(20, 2)) END AS v
      FROM d WHERE event_type = 'purchase'),
t AS (SELECT sum(v) AS total FROM p)
SELECT brand, CAST(round(sum(v), 2) AS DOUBLE) AS gmv,
       CAST(sum(v) AS DOUBLE) / nullif(CAST(any_value(total) AS DOUBLE), 0) AS share
FROM p, t GROUP BY brand
"""

# Reference SQL (DuckDB): user-day summary.
USER_DAILY_STATS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT dt, user_id, count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       count(*)::BIGINT AS events, count(DISTINCT user_session)::BIGINT AS sessions, {_GMV_SQL} AS gmv
FROM d WHERE dt IS NOT NULL AND user_id IS NOT NULL GROUP BY dt, user_id
"""

# Reference SQL (DuckDB): product-day summary.
PRODUCT_DAILY_STATS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT dt, product_id, count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       count(DISTINCT user_id)::BIGINT AS users, {_GMV_SQL} AS gmv
FROM d WHERE dt IS NOT NULL AND product_id IS NOT NULL GROUP BY dt, product_id
"""

# Reference SQL (DuckDB): detail rows with day, ISO week, month and hour labels.
TIME_DIMENSIONS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT *, CASE WHEN event_time IS NOT NULL THEN strftime(dt, '%Y-%m-%d') END AS day,
       CASE WHEN event_time IS NOT NULL THEN printf('%04d-W%02d', isoyear(dt), week(dt)) END AS iso_week,
       CASE WHEN event_time IS NOT NULL THEN strftime(dt, '%Y-%m') END AS month,
       CAST(hour(event_time) AS INTEGER) AS hour
FROM d
"""

# Reference SQL (DuckDB): detail rows with filled brand and category display columns.
FILL_WITH_FLAG_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT *, coalesce(brand, 'Unknown brand') AS brand_display, CAST(brand IS NULL AS INTEGER) AS brand_is_null,
       coalesce(category_code, 'Unknown category') AS category_display,
       CAST(category_code IS NULL AS INTEGER) AS category_is_null
FROM d
"""

# Reference SQL (DuckDB): detail rows with the 99.9th percentile outlier flag and capped price.
FLAG_PRICE_OUTLIERS_SQL = f"""
WITH d AS ({DETAIL_SQL}),
v AS (SELECT price AS x FROM d WHERE price IS NOT NULL AND NOT isnan(price)),
cum AS (SELECT x, count(*) OVER (ORDER BY x) AS c, count(*) OVER () AS n FROM v),
t AS (SELECT min(x) AS p999 FROM cum WHERE c >= 0.999 * n)
SELECT d.*, t.p999 AS price_p999,
       CAST(CASE WHEN NOT isnan(price) AND (price <= 0 OR price > t.p999) THEN 1 ELSE 0 END AS INTEGER) AS price_is_outlier,
       CASE WHEN NOT isnan(price) AND price > t.p999 THEN t.p999 ELSE price END AS price_capped
FROM d, t
"""

# Reference SQL (DuckDB): detail rows with brand directory attributes.
ENRICH_BRAND_DIRECTORY_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT d.*, b.brand_name, b.brand_group, b.tier
FROM d LEFT JOIN brand_directory b ON d.brand = b.brand
"""

# Reference SQL (DuckDB): entry checks of the detail layer.
DETAIL_QUALITY_GATES_SQL = f"""
WITH d AS ({DETAIL_SQL}),
r AS (SELECT count(*) AS n FROM shop_events),
x AS (
    SELECT count(*) AS rows_,
           count(*) FILTER (WHERE user_id IS NULL) AS a,
           count(*) FILTER (WHERE event_time IS NULL) AS b,
           count(*) FILTER (WHERE event_type IS NULL) AS c,
           count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('view', 'cart', 'purchase', 'remove_from_cart')) AS e,
           count(*) FILTER (WHERE price < 0 AND price_is_illegal = 0) AS f,
           count(*) FILTER (WHERE dt IS NOT NULL AND (dt < DATE '2023-09-01' OR dt > DATE '2023-12-31')) AS g
    FROM d
)
SELECT 'row_drift' AS "check", CASE WHEN n = 0 THEN 0.0 ELSE (n - rows_) / n END AS value,
       CASE WHEN n = 0 THEN 0.0 ELSE (n - rows_) / n END < 0.001 AS passed FROM r, x
UNION ALL SELECT 'null_user_id', a, a = 0 FROM x
UNION ALL SELECT 'null_event_time', b, b = 0 FROM x
UNION ALL SELECT 'null_event_type', c, c = 0 FROM x
UNION ALL SELECT 'unknown_event_type', e, e = 0 FROM x
UNION ALL SELECT 'unflagged_negative_price', f, f = 0 FROM x
UNION ALL SELECT 'dt_out_of_range', g, g = 0 FROM x
"""

# Reference SQL (DuckDB): checks on daily KPIs over 2023-09-01 .. 2023-12-31.
METRIC_QUALITY_GATES_SQL = f"""
WITH k AS ({DAILY_KPIS_SQL}),
days AS (SELECT CAST(range AS DATE) AS dt FROM range(DATE '2023-09-01', DATE '2024-01-01', INTERVAL 1 DAY)),
c AS (
SELECT 'buyer_rate_range' AS "check",
       (SELECT count(*) FROM k WHERE users <> 0 AND (100.0 * buyers / users < 0 OR 100.0 * buyers / users > 100))::BIGINT AS violations
UNION ALL SELECT 'users_within_pv', (SELECT count(*) FROM k WHERE users > pv)::BIGINT
UNION ALL SELECT 'buyers_within_users', (SELECT count(*) FROM k WHERE buyers > users)::BIGINT
UNION ALL SELECT 'missing_days', (SELECT count(*) FROM days WHERE dt NOT IN (SELECT dt FROM k))::BIGINT
)
SELECT "check", violations, violations = 0 AS passed FROM c
"""

# Reference SQL (DuckDB): serving row keys of the RFM, funnel and retention marts.
SERVING_KEYS_SQL = f"""
SELECT 'rfm' AS mart, substr(md5(CAST(user_id AS VARCHAR)), 1, 4) || '_' || CAST(user_id AS VARCHAR) AS rowkey
FROM ({RFM_SEGMENTS8_SQL})
UNION ALL
SELECT 'funnel', concat_ws('#', coalesce(dimension, ''), coalesce(strftime(dt, '%Y-%m-%d'), ''),
                           coalesce(event_type, ''), coalesce(brand, ''))
FROM ({FUNNEL_STATS_MART_SQL})
UNION ALL
SELECT 'retention', strftime(cohort_date, '%Y-%m-%d') || '#' || printf('%03d', period)
FROM ({RETENTION_MART_SQL})
"""

# Reference SQL (DuckDB): each category path's purchase value and share.
CATEGORY_SALES_SHARE_SQL = f"""
WITH d AS ({DETAIL_SQL}),
p AS (SELECT category_code, CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(20, 2)) END AS v
      FROM d WHERE event_type = 'purchase'),
t AS (SELECT sum(v) AS total FROM p)
SELECT category_code, CAST(round(sum(v), 2) AS DOUBLE) AS gmv,
       CAST(sum(v) AS DOUBLE) / nullif(CAST(any_value(total) AS DOUBLE), 0) AS share
FROM p, t GROUP BY category_code
"""

# Reference SQL (DuckDB): quality figures of each raw month file.
MONTHLY_FILE_QUALITY_SQL = f"""
WITH c AS (
    SELECT dt_month, event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
           user_session, count(*) AS n
    FROM shop_events GROUP BY ALL
),
p AS (SELECT *, strftime(CAST(({EVENT_TIME_SQL}) AS DATE), '%Y-%m') AS m, ({EVENT_TIME_SQL}) IS NULL AS bad FROM c)
SELECT dt_month, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS duplicate_rows,
       coalesce(sum(n) FILTER (WHERE bad), 0)::BIGINT AS unparsed_times,
       coalesce(sum(n) FILTER (WHERE m < dt_month), 0)::BIGINT AS late_rows,
       coalesce(sum(n) FILTER (WHERE m > dt_month), 0)::BIGINT AS ahead_rows,
       coalesce(sum(n) FILTER (WHERE user_session IS NULL), 0)::BIGINT AS null_sessions
FROM p GROUP BY dt_month
"""

# Reference SQL (DuckDB): purchase figures per brand tier of the directory.
BRAND_TIER_KPIS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT b.tier, count(DISTINCT d.brand)::BIGINT AS brands, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers,
       {_GMV_SQL} AS gmv
FROM d LEFT JOIN brand_directory b ON d.brand = b.brand
GROUP BY b.tier
"""
