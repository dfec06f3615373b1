"""Cross-checks of the marts after a run: previews for the analysts and reconciliation checks.

Each check is a one-row aggregate of a mart; the checks are stacked into one small table, so a
run can fail fast on `passed = false` without collecting any mart.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.funnel import FUNNEL_STATS_MART_SQL
from cartwheel.operators.retention import COHORT_RETENTION_SQL, RETENTION_MART_SQL
from cartwheel.operators.rfm import RFM_METRICS_SQL, RFM_SEGMENTS_SQL
from cartwheel.schemas import STAGES


def mart_previews(m: DataFrame, r: DataFrame, seg: DataFrame, max_period: int = 7) -> dict[str, DataFrame]:
    """What an analyst checks after a run: the global funnel rows, the first 10 retention rows
    up to `max_period`, and users per segment."""
    return {
        "funnel_global": m.where(F.col("dimension") == "global").orderBy("event_type"),
        "retention_head": r.where(F.col("period") <= max_period).orderBy("cohort_date", "period").limit(10),
        "segments": seg.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("users")).orderBy(F.desc("users")),
    }


def mart_preview(m: DataFrame | None, r: DataFrame | None, seg: DataFrame | None) -> DataFrame | None:
    """The marts at a glance, one row for each line of a report: section, position, name, period,
    sessions, users, rate. Shows the overall funnel by stage, the first 10 retention rows of periods 0
    and 1, and buyers by segment. A mart that is None has no lines; without any there is no preview."""
    columns = {"name": "string", "period": "int", "sessions": "long", "users": "long", "rate": "double"}

    def section(title: str, rows: DataFrame, order: list[Column], most: int | None = None, **values: Column) -> DataFrame:
        cells = [values.get(c, F.lit(None)).cast(t).alias(c) for c, t in columns.items()]
        rows = rows.orderBy(*order).limit(most) if most else rows
        return rows.select(F.lit(title).alias("section"), F.row_number().over(Window.orderBy(*order)).alias("position"), *cells)

    sections = []
    if m is not None:
        stage = F.array_position(F.array(*map(F.lit, STAGES)), F.col("event_type"))
        rows = m.where(F.col("dimension") == "global")
        sections.append(section("funnel", rows, [stage], name=F.col("event_type"), sessions=F.col("session_count"), users=F.col("user_count")))
    if r is not None:
        values = {"name": F.date_format("cohort_date", "yyyy-MM-dd"), "period": F.col("period"), "users": F.col("retention_count"), "rate": F.col("retention_rate")}
        sections.append(section("retention", r.where("period in (0, 1)"), [F.col("cohort_date"), F.col("period")], 10, **values))
    if seg is not None:
        rows = seg.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("n"))
        sections.append(section("rfm", rows, [F.desc("n"), F.col("rfm_segment")], name=F.col("rfm_segment"), users=F.col("n")))
    return functools.reduce(DataFrame.union, sections) if sections else None


def reconcile_marts(m: DataFrame, r: DataFrame, rfm: DataFrame) -> DataFrame:
    """check, expected, actual, passed for: funnel_buyers_vs_rfm (purchasing users of the
    global funnel row against RFM rows), day0_rate_not_one (period-0 retention rows whose rate
    is not 1), funnel_dimensions (3 grains present) and empty_marts (none of the three marts is
    empty)."""
    funnel = m.agg(
        F.coalesce(
            F.max(F.when((F.col("dimension") == "global") & (F.col("event_type") == "purchase"), F.col("user_count"))),
            F.lit(0),
        ).alias("buyers"),
        F.countDistinct("dimension").alias("dims"),
        F.count(F.lit(1)).alias("m_rows"),
    )
    ret = r.agg(
        F.count_if((F.col("period") == 0) & (F.col("retention_rate") != 1.0)).alias("bad_day0"),
        F.count(F.lit(1)).alias("r_rows"),
    )
    rf = rfm.agg(F.count(F.lit(1)).alias("rfm_rows"))
    empty = sum((F.col(c) == 0).cast("long") for c in ["m_rows", "r_rows", "rfm_rows"])
    checks = [
        ("funnel_buyers_vs_rfm", F.col("buyers"), F.col("rfm_rows")),
        ("day0_rate_not_one", F.lit(0), F.col("bad_day0")),
        ("funnel_dimensions", F.lit(3), F.col("dims")),
        ("empty_marts", F.lit(0), empty),
    ]
    rows = F.array(*[
        F.struct(F.lit(name).alias("check"), e.cast("long").alias("expected"), a.cast("long").alias("actual"))
        for name, e, a in checks
    ])
    out = funnel.crossJoin(ret).crossJoin(rf).select(F.explode(rows).alias("c")).select("c.*")
    return out.withColumn("passed", F.col("expected") == F.col("actual"))


# Reference SQL (DuckDB) for the reconciliation of the funnel, retention and RFM marts.
RECONCILE_MARTS_SQL = f"""
WITH m AS ({FUNNEL_STATS_MART_SQL}), r AS ({RETENTION_MART_SQL}), f AS ({RFM_METRICS_SQL}),
x AS (
    SELECT coalesce((SELECT max(user_count) FROM m WHERE dimension = 'global' AND event_type = 'purchase'), 0) AS buyers,
           (SELECT count(*) FROM f) AS rfm_rows,
           (SELECT count(*) FROM r WHERE period = 0 AND retention_rate <> 1.0) AS bad_day0,
           (SELECT count(DISTINCT dimension) FROM m) AS dims,
           CAST((SELECT count(*) FROM m) = 0 AS BIGINT) + CAST((SELECT count(*) FROM r) = 0 AS BIGINT)
             + CAST((SELECT count(*) FROM f) = 0 AS BIGINT) AS empties
)
SELECT "check", expected::BIGINT AS expected, actual::BIGINT AS actual, expected = actual AS passed FROM (
    SELECT 'funnel_buyers_vs_rfm' AS "check", buyers AS expected, rfm_rows AS actual FROM x
    UNION ALL SELECT 'day0_rate_not_one', 0, bad_day0 FROM x
    UNION ALL SELECT 'funnel_dimensions', 3, dims FROM x
    UNION ALL SELECT 'empty_marts', 0, empties FROM x
)
"""

# Reference SQL (DuckDB) for the preview of the marts.
MART_PREVIEW_SQL = f"""
WITH m AS ({FUNNEL_STATS_MART_SQL}), r AS ({COHORT_RETENTION_SQL}), s AS ({RFM_SEGMENTS_SQL}),
head AS (SELECT * FROM r WHERE period IN (0, 1) ORDER BY cohort_date, period LIMIT 10),
n AS (SELECT rfm_segment, count(*)::BIGINT AS users FROM s GROUP BY rfm_segment)
SELECT 'funnel' AS section,
       row_number() OVER (ORDER BY list_position(['view', 'cart', 'purchase'], event_type))::INTEGER AS position,
       event_type AS name, NULL::INTEGER AS period, session_count AS sessions, user_count AS users, NULL::DOUBLE AS rate
FROM m WHERE dimension = 'global'
UNION ALL SELECT 'retention', row_number() OVER (ORDER BY cohort_date, period)::INTEGER,
       strftime(cohort_date, '%Y-%m-%d'), period, NULL, retention_count, retention_rate FROM head
UNION ALL SELECT 'rfm', row_number() OVER (ORDER BY users DESC, rfm_segment)::INTEGER, rfm_segment, NULL, NULL, users, NULL FROM n
"""
