"""Profiling, data quality audits and skew reports over raw events.

Scale notes:

* Approximate distinct counts use theta sketches: exact while a group has fewer distinct values
  than the sketch's nominal size (4,096 by default), a relative error near 1.6% beyond it, a
  fixed memory per group, and mergeable across tasks.
* Exact quantiles use the distributed `exact_quantiles`; approximate ones a mergeable quantile
  sketch whose rank error is bounded by 1 / accuracy.
* Thresholds such as the 99.9th percentile are one-row results, attached with a broadcast of
  that row.
* Top-k reports sort and limit first (each task keeps only its top k), so their running-share
  window covers at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import valid_number
from cartwheel.functions.quantiles import approx_quantiles, exact_quantiles
from cartwheel.operators.cleaning import DETAIL_SQL
from cartwheel.schemas import EVENT_COLUMNS

PRICE_PROBS = {"p01": 0.01, "p50": 0.5, "p99": 0.99, "p999": 0.999}
SESSION_PROBS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 100000
THETA_LG_ENTRIES = 12


def approx_distinct(c: Column | str, lg_entries: int = THETA_LG_ENTRIES) -> Column:
    """Approximate number of distinct non-NULL values (exact below 2**lg_entries values)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_entries)).cast("long")


def cardinality(df: DataFrame, exact: bool = False) -> DataFrame:
    """Row count and distinct users and sessions: rows, users(_approx), sessions(_approx)."""
    if exact:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("user_session").alias("sessions"),
        )
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(approx_distinct("user_id"), F.lit(0)).alias("users_approx"),
        F.coalesce(approx_distinct("user_session"), F.lit(0)).alias("sessions_approx"),
    )


def event_type_counts(df: DataFrame) -> DataFrame:
    """Rows per event type as stored (NULL one group), largest first, then by type, NULL last."""
    return (
        df.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("event_type").asc_nulls_last())
    )


def missing_rates(df: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Per column: missing_count (NULL, and NaN for price) and missing_rate of all rows (0 on
    empty input), highest rate first, then by column name. One pass over the data."""

    def missing(c: str) -> Column:
        test = F.col(c).isNull()
        if c == "price":
            test = test | F.isnan(F.col(c))
        return F.count_if(test).alias(c)

    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[missing(c) for c in columns])
    long = counts.unpivot("_total", columns, "column", "missing_count")
    rate = F.coalesce(F.try_divide(F.col("missing_count").cast("double"), F.col("_total")), F.lit(0.0))
    return long.select(
        "column", F.col("missing_count").cast("long"), rate.cast("double").alias("missing_rate")
    ).orderBy(F.col("missing_rate").desc(), F.col("column").asc())


def missing_rate_tiers(rates: DataFrame) -> DataFrame:
    """Missing rates graded: usable below 5%, caution up to 30%, restricted up to 50% (not for
    key metrics), exclude above."""
    r = F.col("missing_rate")
    tier = (
        F.when(r < 0.05, "usable")
        .when(r <= 0.30, "caution")
        .when(r <= 0.50, "restricted")
        .otherwise("exclude")
    )
    return rates.withColumn("tier", tier)


def price_quantiles(df: DataFrame, exact: bool = True, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Price at 0.01, 0.5, 0.99 and 0.999 over valid prices: p01, p50, p99, p999."""
    if exact:
        q = exact_quantiles(df, "price", PRICE_PROBS)
    else:
        q = approx_quantiles(df, "price", PRICE_PROBS, accuracy=accuracy)
    return q.select(*[F.col(k).cast("double").alias(k) for k in PRICE_PROBS])


def price_histogram(df: DataFrame, bins: int = 120) -> DataFrame:
    """Equal-width histogram of positive prices: bin (1..bins), bin_lo, bin_hi, cnt, with empty
    bins present. A price goes to bin floor((price - lo) / width) + 1, capped at bins; if all
    prices are equal they are all in bin 1. No rows without a positive price."""
    pos = df.select("price").where(valid_number("price") & (F.col("price") > 0))
    stats = pos.agg(F.min("price").alias("_lo"), F.max("price").alias("_hi")).where(
        F.col("_lo").isNotNull()
    )
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("price") - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins))
    ).cast("int")
    counts = pos.crossJoin(F.broadcast(stats)).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.crossJoin(F.broadcast(stats))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
            F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt"),
        )
    )


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A repeatable uniform sample of min(n, rows) rows without replacement.

    Equal rows are counted and their copies numbered. Each copy gets a pseudo-random key from a
    hash of the seed, its values and its number, and the n smallest keys win (each task keeps
    only its n best). So every row, copies included, is equally likely, and the sample depends
    on nothing but the rows. Only 128-bit hashes of the rows are shuffled; a second scan fetches
    the rows that were chosen."""
    # Hashes pass over NULLs, so which columns are NULL is hashed too.
    missing = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in df.columns))
    hashes = [F.xxhash64(F.lit(k), *df.columns, missing).alias(f"_h{k}") for k in (0, 1)]
    copies = df.groupBy(*hashes).agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.select("_h0", "_h1", F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))
    chosen = numbered.orderBy(F.xxhash64(F.lit(seed), "_h0", "_h1", "_copy"), "_h0", "_h1", "_copy").limit(n)
    times = chosen.groupBy("_h0", "_h1").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    found = df.select(F.struct(*df.columns).alias("_row"), *hashes).join(F.broadcast(times), ["_h0", "_h1"])  # n rows at most
    rows = found.groupBy("_h0", "_h1").agg(F.any_value("_row").alias("_row"), F.any_value("_times").alias("_times"))
    return rows.select(F.explode(F.array_repeat("_row", F.col("_times"))).alias("_row")).select("_row.*")


def session_size_stats(df: DataFrame, exact: bool = True, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Events per session as stored (NULL sessions one group): min, p50, p90, p99, max, avg."""
    sizes = df.groupBy("user_session").agg(F.count(F.lit(1)).alias("n_events"))
    if exact:
        q = exact_quantiles(sizes, "n_events", SESSION_PROBS)
    else:
        q = approx_quantiles(sizes, "n_events", SESSION_PROBS, accuracy=accuracy)
    basic = sizes.agg(
        F.min("n_events").alias("min"), F.max("n_events").alias("max"),
        F.avg("n_events").cast("double").alias("avg"),
    )
    return basic.crossJoin(q).select(
        F.col("min").cast("long"), F.col("p50").cast("long"), F.col("p90").cast("long"),
        F.col("p99").cast("long"), F.col("max").cast("long"), "avg",
    )


def price_p999(df: DataFrame, exact: bool = True, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row with the 0.999 quantile of valid prices as price_p999."""
    probs = {"price_p999": 0.999}
    if exact:
        q = exact_quantiles(df, "price", probs)
    else:
        q = approx_quantiles(df, "price", probs, accuracy=accuracy)
    return q.select(F.col("price_p999").cast("double"))


PRICE_RULES = ["price < 0", "price = 0", "price <= 0", "price > P99.9"]


def price_outlier_audit(df: DataFrame, exact: bool = True) -> DataFrame:
    """Rows breaking each price rule: rule, count, rate (of all rows, 0 on empty input), and
    threshold (the 0.999 quantile, on the last rule's row only). NULL and NaN prices break no
    rule."""
    t = F.broadcast(price_p999(df, exact))
    p = F.col("price")
    counts = df.select("price").crossJoin(t).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(p < 0).alias("r0"),
        F.count_if(p == 0).alias("r1"),
        F.count_if(p <= 0).alias("r2"),
        F.count_if(~F.isnan(p) & (p > F.col("price_p999"))).alias("r3"),
        F.first("price_p999").alias("_t"),
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule"),
                    F.col(f"r{i}").alias("count"),
                    (F.col("_t") if i == 3 else F.lit(None).cast("double")).alias("threshold"),
                )
                for i, name in enumerate(PRICE_RULES)
            ]
        )
    )
    out = counts.select("_total", rows.alias("r")).select("_total", "r.*")
    rate = F.coalesce(F.try_divide(F.col("count").cast("double"), F.col("_total")), F.lit(0.0))
    return out.select("rule", F.col("count").cast("long"), rate.alias("rate"), "threshold")


def top_key_share(df: DataFrame, key: str, n: int = 30) -> DataFrame:
    """The n most frequent values of `key` (NULL is a value; ties by value, NULL last):
    key_column, rank, key_value (as text), cnt, share of all rows, running cum_share."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    top = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col(key).asc_nulls_last())
        .limit(n)
    )
    order = Window.orderBy(F.col("cnt").desc(), F.col(key).asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.col("cnt") / F.col("_total")
    return (
        top.crossJoin(F.broadcast(total))
        .select(
            F.lit(key).alias("key_column"),
            F.row_number().over(order).cast("int").alias("rank"),
            F.col(key).cast("string").alias("key_value"),
            "cnt",
            share.cast("double").alias("share"),
            F.sum(share).over(running).cast("double").alias("cum_share"),
        )
    )


def salted_count(df: DataFrame, key: str, salts: int = 10) -> DataFrame:
    """Rows per value of `key` (NULL one group), counted in two stages: first per (key, salt),
    which spreads each value over `salts` tasks, then summed per key. The salt comes from a hash
    of the whole row, so a retried task salts exactly as before. Values are never split or
    rewritten, so keys with dots or underscores stay whole. Equals a plain grouped count."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    partial = df.groupBy(key, salt.alias("_salt")).agg(F.count(F.lit(1)).alias("_c"))
    return partial.groupBy(key).agg(F.sum("_c").cast("long").alias("cnt"))


def scan_totals(df: DataFrame, day_rows: Column) -> DataFrame:
    """Benchmark totals: rows, price_sum over valid prices, and day_rows = rows meeting the
    given day test."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(valid_number("price"), F.col("price"))).cast("double").alias("price_sum"),
        F.count_if(day_rows).alias("day_rows"),
    )


def quality_summary(df: DataFrame, exact: bool = True) -> DataFrame:
    """One-row data quality summary: total_rows, price rule counts and the 0.999 threshold,
    NULL shares of brand and category, and the most frequent non-NULL brand and category with
    their row shares (0 shares and NULL tops on empty input)."""
    t = F.broadcast(price_p999(df, exact))
    p = F.col("price")
    base = df.select("price", "brand", "category_code").crossJoin(t).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(p < 0).alias("negative_prices"),
        F.count_if(p == 0).alias("zero_prices"),
        F.count_if(p <= 0).alias("nonpositive_prices"),
        F.count_if(~F.isnan(p) & (p > F.col("price_p999"))).alias("above_p999"),
        F.first("price_p999").alias("price_p999"),
        F.count_if(F.col("brand").isNull()).alias("_null_brand"),
        F.count_if(F.col("category_code").isNull()).alias("_null_cat"),
    )

    def top_value(c: str, name: str) -> DataFrame:
        top = (
            df.where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(c).asc())
            .limit(1)
        )
        one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
        return one.join(top.withColumn("_one", F.lit(1)), "_one", "left").select(
            F.col(c).alias(name), F.coalesce(F.col("_n"), F.lit(0)).alias(f"_{name}_n")
        )

    total = F.col("total_rows")

    def share(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c).cast("double"), total), F.lit(0.0))

    return (
        base.crossJoin(top_value("brand", "top_brand"))
        .crossJoin(top_value("category_code", "top_category"))
        .select(
            F.col("total_rows").cast("long"),
            F.col("negative_prices").cast("long"),
            F.col("zero_prices").cast("long"),
            F.col("nonpositive_prices").cast("long"),
            F.col("above_p999").cast("long"),
            F.col("price_p999").cast("double"),
            share("_null_brand").alias("null_brand_share"),
            "top_brand",
            share("_top_brand_n").alias("top_brand_share"),
            share("_null_cat").alias("null_category_share"),
            "top_category",
            share("_top_category_n").alias("top_category_share"),
        )
    )


def eda_summary(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One-row profile of raw events: total_rows, users_approx, sessions_approx and
    approximate price quantiles price_p01..price_p999. Empty input gives 0 counts and NULL
    quantiles."""
    card = cardinality(df).withColumnRenamed("rows", "total_rows")
    q = approx_quantiles(df, "price", PRICE_PROBS, accuracy=accuracy)
    return card.crossJoin(q).select(
        "total_rows", "users_approx", "sessions_approx",
        *[F.col(k).cast("double").alias(f"price_{k}") for k in PRICE_PROBS],
    )


# Reference SQL (DuckDB): exact row count and distinct users and sessions of the raw events.
DISTINCT_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT user_session)::BIGINT AS sessions
FROM shop_events
"""

# Reference SQL (DuckDB): rows per raw event type.
EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*)::BIGINT AS cnt FROM shop_events GROUP BY event_type
"""

# Reference SQL (DuckDB): missing count and rate of each raw column.
MISSING_RATES_SQL = """
WITH t AS (SELECT count(*) AS n FROM shop_events),
c AS (
    SELECT 'event_time' AS "column", count(*) FILTER (WHERE event_time IS NULL) AS m FROM shop_events
    UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM shop_events
    UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM shop_events
    UNION ALL SELECT 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM shop_events
    UNION ALL SELECT 'category_code', count(*) FILTER (WHERE category_code IS NULL) FROM shop_events
    UNION ALL SELECT 'brand', count(*) FILTER (WHERE brand IS NULL) FROM shop_events
    UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM shop_events
    UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM shop_events
    UNION ALL SELECT 'user_session', count(*) FILTER (WHERE user_session IS NULL) FROM shop_events
)
SELECT "column", m::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE m / n END AS missing_rate
FROM c, t
"""

# Reference SQL (DuckDB): missing rates graded into tiers.
MISSING_RATE_TIERS_SQL = f"""
SELECT *, CASE WHEN missing_rate < 0.05 THEN 'usable' WHEN missing_rate <= 0.30 THEN 'caution'
               WHEN missing_rate <= 0.50 THEN 'restricted' ELSE 'exclude' END AS tier
FROM ({MISSING_RATES_SQL})
"""

# Reference SQL (DuckDB): cumulative counts of the valid raw prices.
PRICE_CUM_SQL = """
WITH v AS (SELECT price AS x FROM shop_events WHERE price IS NOT NULL AND NOT isnan(price)),
cum AS (SELECT x, count(*) OVER (ORDER BY x) AS c, count(*) OVER () AS n FROM v)
"""

# Reference SQL (DuckDB): exact nearest-rank price quantiles.
PRICE_QUANTILES_SQL = PRICE_CUM_SQL + """
SELECT (SELECT min(x) FROM cum WHERE c >= 0.01 * n) AS p01,
       (SELECT min(x) FROM cum WHERE c >= 0.5 * n) AS p50,
       (SELECT min(x) FROM cum WHERE c >= 0.99 * n) AS p99,
       (SELECT min(x) FROM cum WHERE c >= 0.999 * n) AS p999
"""

# Reference SQL (DuckDB): 120-bin histogram of positive prices.
PRICE_HISTOGRAM_SQL = """
WITH p AS (SELECT price FROM shop_events WHERE price > 0 AND NOT isnan(price)),
s AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 120 AS w FROM p),
b AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((price - lo) / w) AS BIGINT) + 1, 120) END AS bin
    FROM p, s
),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 121))
SELECT g.bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi,
       (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS cnt
FROM g, s WHERE lo IS NOT NULL
"""

# Reference SQL (DuckDB): exact events-per-session distribution.
SESSION_SIZE_STATS_SQL = """
WITH g AS (SELECT count(*) AS x FROM shop_events GROUP BY user_session),
cum AS (SELECT x, count(*) OVER (ORDER BY x) AS c, count(*) OVER () AS n FROM g)
SELECT (SELECT min(x) FROM g)::BIGINT AS min,
       (SELECT min(x) FROM cum WHERE c >= 0.5 * n)::BIGINT AS p50,
       (SELECT min(x) FROM cum WHERE c >= 0.9 * n)::BIGINT AS p90,
       (SELECT min(x) FROM cum WHERE c >= 0.99 * n)::BIGINT AS p99,
       (SELECT max(x) FROM g)::BIGINT AS max,
       (SELECT avg(x) FROM g) AS avg
"""

# Reference SQL (DuckDB): raw rows breaking each price rule.
PRICE_OUTLIER_AUDIT_SQL = PRICE_CUM_SQL + """,
t AS (SELECT min(x) AS p999 FROM cum WHERE c >= 0.999 * n),
r AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE price < 0) AS r0, count(*) FILTER (WHERE price = 0) AS r1,
           count(*) FILTER (WHERE price <= 0) AS r2,
           count(*) FILTER (WHERE NOT isnan(price) AND price > (SELECT p999 FROM t)) AS r3
    FROM shop_events
)
SELECT rule, cnt::BIGINT AS count, CASE WHEN total = 0 THEN 0.0 ELSE cnt / total END AS rate, threshold
FROM (
    SELECT 'price < 0' AS rule, r0 AS cnt, total, NULL::DOUBLE AS threshold FROM r
    UNION ALL SELECT 'price = 0', r1, total, NULL FROM r
    UNION ALL SELECT 'price <= 0', r2, total, NULL FROM r
    UNION ALL SELECT 'price > P99.9', r3, total, (SELECT p999 FROM t) FROM r
)
"""

# Reference SQL (DuckDB): top-30 brand and category values with shares of all raw rows.
TOP_KEY_SHARE_SQL = """
WITH t AS (SELECT count(*) AS n FROM shop_events),
b AS (
    SELECT 'brand' AS key_column, brand AS key_value, count(*) AS cnt FROM shop_events GROUP BY brand
    UNION ALL
    SELECT 'category_code', category_code, count(*) FROM shop_events GROUP BY category_code
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY key_column ORDER BY cnt DESC, key_value ASC NULLS LAST) AS rank
    FROM b
)
SELECT key_column, CAST(rank AS INTEGER) AS rank, key_value, cnt::BIGINT AS cnt, cnt / n AS share,
       sum(cnt / n) OVER (PARTITION BY key_column ORDER BY rank) AS cum_share
FROM r, t WHERE rank <= 30
"""

# Reference SQL (DuckDB): detail rows per brand.
SALTED_BRAND_COUNT_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT brand, count(*)::BIGINT AS cnt FROM d GROUP BY brand
"""

# Reference SQL (DuckDB): the one-row data quality summary.
QUALITY_AUDIT_SQL = PRICE_CUM_SQL + """,
t AS (SELECT min(x) AS p999 FROM cum WHERE c >= 0.999 * n),
tb AS (SELECT brand, count(*) AS k FROM shop_events WHERE brand IS NOT NULL GROUP BY brand ORDER BY k DESC, brand LIMIT 1),
tc AS (SELECT category_code, count(*) AS k FROM shop_events WHERE category_code IS NOT NULL
       GROUP BY category_code ORDER BY k DESC, category_code LIMIT 1),
r AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE price < 0) AS neg, count(*) FILTER (WHERE price = 0) AS zero,
           count(*) FILTER (WHERE price <= 0) AS nonpos,
           count(*) FILTER (WHERE NOT isnan(price) AND price > (SELECT p999 FROM t)) AS above,
           count(*) FILTER (WHERE brand IS NULL) AS nb, count(*) FILTER (WHERE category_code IS NULL) AS nc
    FROM shop_events
)
SELECT total::BIGINT AS total_rows, neg::BIGINT AS negative_prices, zero::BIGINT AS zero_prices,
       nonpos::BIGINT AS nonpositive_prices, above::BIGINT AS above_p999, (SELECT p999 FROM t) AS price_p999,
       CASE WHEN total = 0 THEN 0.0 ELSE nb / total END AS null_brand_share,
       (SELECT brand FROM tb) AS top_brand,
       CASE WHEN total = 0 THEN 0.0 ELSE coalesce((SELECT k FROM tb), 0) / total END AS top_brand_share,
       CASE WHEN total = 0 THEN 0.0 ELSE nc / total END AS null_category_share,
       (SELECT category_code FROM tc) AS top_category,
       CASE WHEN total = 0 THEN 0.0 ELSE coalesce((SELECT k FROM tc), 0) / total END AS top_category_share
FROM r
"""
