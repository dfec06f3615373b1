"""RFM (recency, frequency, monetary) metrics, quintile scores and segments.

Scores follow a fitted quantile bucketing: for each metric, the cut points are its values at
0.2, 0.4, 0.6 and 0.8; equal cuts count once, and a value's bucket is the number of distinct
cuts at or below it. When most buyers buy once the frequency cuts collapse to [1, 2] and the
frequency score only takes a few values; that is kept on purpose, since it is what the fitted
bucketing gives.

Scale notes: the metrics are one aggregation per buyer, partial-aggregated before the shuffle.
The cuts are a one-row result (exact cuts from the distributed `exact_quantiles`, or a sketch);
they are attached to every buyer with a broadcast of that single row, so buyers are never
shuffled for scoring. The eight-segment median is over f_score + m_score, which has at most
nine distinct values, so an exact median is cheap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_sum
from cartwheel.functions.quantiles import approx_quantiles, exact_quantiles
from cartwheel.operators.cleaning import DETAIL_SQL

QUINTILES = {"q20": 0.2, "q40": 0.4, "q60": 0.6, "q80": 0.8}
METRICS = ["recency", "frequency", "monetary"]

# Four rule-based segments, first match wins (r, f, m are the 1-5 scores).
SEGMENTS4 = ["Core Users", "At-Risk Users", "New Users", "General Users"]

# Eight segments around the median of f_score + m_score, first match wins.
SEGMENTS8 = [
    "Champions",
    "Potential Loyalist",
    "Promising",
    "New Customers",
    "Loyal",
    "Need Attention",
    "At Risk",
    "Hibernating",
]


def rfm_metrics(d: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Per buyer (non-NULL user with a 'purchase' row): recency = days from the latest purchase
    day to `as_of` (NULL when no purchase has a day), frequency = purchase rows, monetary = sum
    of valid prices rounded to cents (NULL when none). Without `as_of`, the day after the last
    day of all events is used."""
    buys = d.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
    per_user = buys.groupBy("user_id").agg(
        F.max("dt").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("price").alias("monetary"),
    )
    if as_of is None:
        ref = d.agg(F.date_add(F.max("dt"), 1).alias("_as_of"))
        per_user = per_user.crossJoin(F.broadcast(ref))
        as_of_col = F.col("_as_of")
    else:
        as_of_col = F.lit(as_of).cast("date")
    return per_user.select(
        "user_id",
        F.datediff(as_of_col, F.col("_last")).cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        F.round("monetary", 2).cast("double").alias("monetary"),
    )


def complete_rows(rfm: DataFrame) -> DataFrame:
    """Buyers with all three metrics present."""
    return rfm.dropna(subset=METRICS)


def _cuts(rfm: DataFrame, exact: bool, accuracy: int) -> DataFrame:
    """One row with the distinct cut points of each metric: cuts_recency, cuts_frequency,
    cuts_monetary. The three metrics are stacked and cut in one pass, grouped by metric."""
    long = rfm.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in METRICS])
        ).alias("r")
    ).select("r.*")
    if exact:
        q = exact_quantiles(long, "x", QUINTILES, by=["metric"], few_groups=True)
    else:
        q = approx_quantiles(long, "x", QUINTILES, by=["metric"], accuracy=accuracy)
    arr = F.array_distinct(F.filter(F.array(*[F.col(k) for k in QUINTILES]), lambda c: c.isNotNull()))
    per_metric = q.select("metric", arr.alias("cuts"))
    wide = per_metric.groupBy().pivot("metric", METRICS).agg(F.first("cuts"))
    empty = F.array().cast("array<double>")
    return wide.select(*[F.coalesce(F.col(m), empty).alias(f"cuts_{m}") for m in METRICS])


def _bucket(x: Column, cuts: Column) -> Column:
    return F.size(F.filter(cuts, lambda c: c <= x))


def rfm_scores(rfm: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Complete buyers with r_score = 5 - b(recency), f_score = b(frequency) + 1 and
    m_score = b(monetary) + 1, where b counts the distinct quintile cuts at or below the value.
    With exact=False the cuts come from a sketch of rank error 1 / accuracy."""
    kept = complete_rows(rfm)
    cuts = F.broadcast(_cuts(kept, exact, accuracy))
    scored = kept.crossJoin(cuts)
    return scored.select(
        "user_id",
        "recency",
        "frequency",
        "monetary",
        (5 - _bucket(F.col("recency"), F.col("cuts_recency"))).cast("int").alias("r_score"),
        (_bucket(F.col("frequency"), F.col("cuts_frequency")) + 1).cast("int").alias("f_score"),
        (_bucket(F.col("monetary"), F.col("cuts_monetary")) + 1).cast("int").alias("m_score"),
    )


def rfm_segments4(scored: DataFrame) -> DataFrame:
    """Scored buyers plus rfm_segment from four rules: Core (all scores above 3), At-Risk
    (recency 3 or less, the others above 3), New (recency above 3, monetary 2 or less),
    General otherwise."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    seg = (
        F.when((r > 3) & (f > 3) & (m > 3), SEGMENTS4[0])
        .when((r <= 3) & (f > 3) & (m > 3), SEGMENTS4[1])
        .when((r > 3) & (m <= 2), SEGMENTS4[2])
        .otherwise(SEGMENTS4[3])
    )
    return scored.withColumn("rfm_segment", seg)


def rfm_segments8(scored: DataFrame) -> DataFrame:
    """Scored buyers plus fm_score = f_score + m_score and one of eight segments, with
    hi = floor(median fm_score) + 1 (interpolated median)."""
    with_fm = scored.withColumn("fm_score", (F.col("f_score") + F.col("m_score")).cast("int"))
    hi = with_fm.agg((F.floor(F.median("fm_score")) + 1).cast("int").alias("_hi"))
    r, fm, h = F.col("r_score"), F.col("fm_score"), F.col("_hi")
    freq = F.coalesce(F.col("frequency"), F.lit(0))
    seg = (
        F.when((r >= 4) & (fm >= h + 1), SEGMENTS8[0])
        .when((r >= 4) & (fm == h), SEGMENTS8[1])
        .when((r >= 4) & (fm < h), SEGMENTS8[2])
        .when((r == 3) & (fm < h) & (freq <= 1), SEGMENTS8[3])
        .when((r == 3) & (fm >= h), SEGMENTS8[4])
        .when((r == 3) & (fm < h), SEGMENTS8[5])
        .when((r <= 2) & (fm >= h), SEGMENTS8[6])
        .otherwise(SEGMENTS8[7])
    )
    return (
        with_fm.crossJoin(F.broadcast(hi))
        .withColumn("rfm_segment", seg)
        .drop("_hi")
    )


def segment_distribution(seg: DataFrame) -> DataFrame:
    """Buyers and share per segment, largest first then by name."""
    total = seg.agg(F.count(F.lit(1)).alias("_total"))
    return (
        seg.groupBy("rfm_segment")
        .agg(F.count(F.lit(1)).alias("users"))
        .crossJoin(F.broadcast(total))
        .select("rfm_segment", "users", (F.col("users") / F.col("_total")).cast("double").alias("share"))
        .orderBy(F.col("users").desc(), F.col("rfm_segment").asc())
    )


def buyer_kpis(rfm: DataFrame) -> DataFrame:
    """buyers (distinct users), avg_frequency, and repeat_pct = percent of buyers with more
    than one purchase. On empty input buyers is 0 and the others NULL."""
    return rfm.agg(
        F.countDistinct("user_id").alias("buyers"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
        F.try_divide(F.count_if(F.col("frequency") > 1) * 100.0, F.countDistinct("user_id"))
        .cast("double")
        .alias("repeat_pct"),
    )


def search_users(seg: DataFrame, id_pattern: str, segments: list[str], n: int = 1000) -> DataFrame:
    """Buyers whose id text matches a regular expression and whose segment is listed: the top n
    by monetary, ties by user id."""
    return (
        seg.where(F.col("user_id").cast("string").rlike(id_pattern))
        .where(F.col("rfm_segment").isin(list(segments)))
        .orderBy(F.col("monetary").desc_nulls_last(), F.col("user_id").asc())
        .limit(n)
    )


# Reference SQL (DuckDB) for the RFM metrics as of 2024-01-01.
RFM_METRICS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT user_id,
       CAST(date_diff('day', max(dt), DATE '2024-01-01') AS INTEGER) AS recency,
       count(*)::BIGINT AS frequency,
       CAST(round(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(20, 2)) END), 2) AS DOUBLE) AS monetary
FROM d WHERE event_type = 'purchase' AND user_id IS NOT NULL
GROUP BY user_id
"""

# Reference SQL (DuckDB) for exact quintile scores over complete RFM rows: each cut is the
# smallest value whose cumulative count reaches p times the number of rows.
RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
k AS (SELECT * FROM m WHERE recency IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL),
r AS (SELECT recency AS v, count(*) OVER (ORDER BY recency) AS cum, count(*) OVER () AS n FROM k),
f AS (SELECT frequency AS v, count(*) OVER (ORDER BY frequency) AS cum, count(*) OVER () AS n FROM k),
mo AS (SELECT monetary AS v, count(*) OVER (ORDER BY monetary) AS cum, count(*) OVER () AS n FROM k),
c AS (
    SELECT list_distinct([(SELECT min(v) FROM r WHERE cum >= 0.2 * n), (SELECT min(v) FROM r WHERE cum >= 0.4 * n),
                          (SELECT min(v) FROM r WHERE cum >= 0.6 * n), (SELECT min(v) FROM r WHERE cum >= 0.8 * n)]) AS cr,
           list_distinct([(SELECT min(v) FROM f WHERE cum >= 0.2 * n), (SELECT min(v) FROM f WHERE cum >= 0.4 * n),
                          (SELECT min(v) FROM f WHERE cum >= 0.6 * n), (SELECT min(v) FROM f WHERE cum >= 0.8 * n)]) AS cf,
           list_distinct([(SELECT min(v) FROM mo WHERE cum >= 0.2 * n), (SELECT min(v) FROM mo WHERE cum >= 0.4 * n),
                          (SELECT min(v) FROM mo WHERE cum >= 0.6 * n), (SELECT min(v) FROM mo WHERE cum >= 0.8 * n)]) AS cm
)
SELECT user_id, recency, frequency, monetary,
       CAST(5 - len(list_filter(cr, lambda x: x <= recency)) AS INTEGER) AS r_score,
       CAST(len(list_filter(cf, lambda x: x <= frequency)) + 1 AS INTEGER) AS f_score,
       CAST(len(list_filter(cm, lambda x: x <= monetary)) + 1 AS INTEGER) AS m_score
FROM k, c
"""

# Reference SQL (DuckDB) for the four-segment RFM mart.
RFM_SEGMENTS_SQL = f"""
WITH s AS ({RFM_SCORES_SQL})
SELECT *, CASE
    WHEN r_score > 3 AND f_score > 3 AND m_score > 3 THEN 'Core Users'
    WHEN r_score <= 3 AND f_score > 3 AND m_score > 3 THEN 'At-Risk Users'
    WHEN r_score > 3 AND m_score <= 2 THEN 'New Users'
    ELSE 'General Users' END AS rfm_segment
FROM s
"""

# Reference SQL (DuckDB) for the eight-segment serving RFM table.
RFM_SEGMENTS8_SQL = f"""
WITH s AS (SELECT *, CAST(f_score + m_score AS INTEGER) AS fm_score FROM ({RFM_SCORES_SQL})),
h AS (SELECT CAST(floor(median(fm_score)) + 1 AS INTEGER) AS hi FROM s)
SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score, fm_score, CASE
    WHEN r_score >= 4 AND fm_score >= hi + 1 THEN 'Champions'
    WHEN r_score >= 4 AND fm_score = hi THEN 'Potential Loyalist'
    WHEN r_score >= 4 AND fm_score < hi THEN 'Promising'
    WHEN r_score = 3 AND fm_score < hi AND coalesce(frequency, 0) <= 1 THEN 'New Customers'
    WHEN r_score = 3 AND fm_score >= hi THEN 'Loyal'
    WHEN r_score = 3 AND fm_score < hi THEN 'Need Attention'
    WHEN r_score <= 2 AND fm_score >= hi THEN 'At Risk'
    ELSE 'Hibernating' END AS rfm_segment
FROM s, h
"""

# Reference SQL (DuckDB): buyers and share per eight-way segment.
SEGMENT_DISTRIBUTION_SQL = f"""
WITH s AS ({RFM_SEGMENTS8_SQL})
SELECT rfm_segment, count(*)::BIGINT AS users, count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY rfm_segment
"""

# Reference SQL (DuckDB): buyer headline figures.
BUYER_KPIS_SQL = f"""
WITH m AS ({RFM_METRICS_SQL})
SELECT count(DISTINCT user_id)::BIGINT AS buyers, avg(frequency) AS avg_frequency,
       100.0 * count(*) FILTER (WHERE frequency > 1) / nullif(count(DISTINCT user_id), 0) AS repeat_pct
FROM m
"""

# Reference SQL (DuckDB): Champions and Loyal buyers whose id ends in 7, top 1000 by value.
SEARCH_USERS_SQL = f"""
WITH s AS ({RFM_SEGMENTS8_SQL})
SELECT * FROM s
WHERE regexp_matches(CAST(user_id AS VARCHAR), '7$') AND rfm_segment IN ('Champions', 'Loyal')
ORDER BY monetary DESC NULLS LAST, user_id ASC LIMIT 1000
"""
