"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import DETAIL_SQL
from cartwheel.operators.funnel import FUNNEL_STATS_MART_SQL
from cartwheel.operators.retention import RETENTION_MART_SQL
from cartwheel.operators.rfm import RFM_SEGMENTS8_SQL
from cartwheel.schemas import EVENT_COLUMNS


def compare_details(file_rows: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """Where two detail tables agree, day by day: dt, file_rows, warehouse_rows, matched_rows (rows of
    both that are equal in all event columns, each matched once), file_only, warehouse_only, and
    flag_conflicts, matched rows whose price flags differ.

    Equal rows of both tables are counted in one aggregation, so no row is joined. They meet in ranges
    of event time, where neighbouring rows are alike and take half the space in the shuffle."""
    side = lambda rows, n: rows.select(*EVENT_COLUMNS, "dt", "price_is_illegal", F.lit(n).alias("side"))
    count = lambda n: F.count_if(F.col("side") == n)
    flag = lambda n: F.max(F.when(F.col("side") == n, F.col("price_is_illegal")))
    rows = side(file_rows, 0).unionByName(side(warehouse_rows, 1))
    equal = rows.repartitionByRange("event_time", "product_id", "user_id").groupBy(*EVENT_COLUMNS, "dt").agg(count(0).alias("f"), count(1).alias("w"), flag(0).eqNullSafe(flag(1)).alias("agree"))
    matched = F.least("f", "w")
    days = equal.groupBy("dt").agg(
        F.sum("f").alias("file_rows"), F.sum("w").alias("warehouse_rows"), F.sum(matched).alias("matched_rows"),
        F.sum(F.when(F.col("agree"), 0).otherwise(matched)).alias("flag_conflicts"),
    )
    only = lambda side: (F.col(f"{side}_rows") - F.col("matched_rows")).alias(f"{side}_only")
    return days.select("dt", "file_rows", "warehouse_rows", "matched_rows", only("file"), only("warehouse"), "flag_conflicts")


def changed_rows(before: DataFrame, after: DataFrame, key: Column) -> DataFrame:
    """Rows that are new, changed or gone, by their unique `key`: rowkey, change, and the later row's
    columns as `row`, NULL for gone ones."""
    keyed = lambda rows, name: rows.select(key.alias("rowkey"), F.struct(*after.columns).alias(name))
    both = keyed(before, "before").join(keyed(after, "row"), "rowkey", "full")
    change = F.when(F.col("before").isNull(), "new").when(F.col("row").isNull(), "gone").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("row"))).select("rowkey", change.alias("change"), "row")


# Reference SQL (DuckDB).
_EARLIER_EVENTS = "(SELECT * FROM shop_events WHERE dt_month < (SELECT max(dt_month) FROM shop_events)) AS earlier"
_SERVED = {
    "rfm": (RFM_SEGMENTS8_SQL, "substr(md5(CAST(user_id AS VARCHAR)), 1, 4) || '_' || CAST(user_id AS VARCHAR)"),
    "funnel": (FUNNEL_STATS_MART_SQL, "concat_ws('#', dimension, coalesce(strftime(dt, '%Y-%m-%d'), ''), coalesce(event_type, ''), coalesce(brand, ''))"),
    "retention": (RETENTION_MART_SQL, "strftime(cohort_date, '%Y-%m-%d') || '#' || printf('%03d', period)"),
}
SERVING_CHANGES_SQL = " UNION ALL ".join(
    f"""
SELECT '{mart}' AS mart, rowkey, CASE WHEN b IS NULL THEN 'new' WHEN a IS NULL THEN 'gone' ELSE 'changed' END AS change
FROM (SELECT {key} AS rowkey, CAST(t AS VARCHAR) AS a FROM ({sql}) t)
FULL JOIN (SELECT {key} AS rowkey, CAST(t AS VARCHAR) AS b FROM ({sql.replace(DETAIL_SQL, DETAIL_SQL.replace("shop_events", _EARLIER_EVENTS))}) t) USING (rowkey)
WHERE a IS DISTINCT FROM b
"""
    for mart, (sql, key) in _SERVED.items()
)
