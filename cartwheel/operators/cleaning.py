"""Cleaning: raw events to the detail layer.

The detail layer keeps every event it can, flags bad values instead of deleting them, and
removes only exact copies and the rows of bot sessions. Two variants exist, because the two
loading paths of the warehouse clean differently:

* the default detail (`build_detail`): copies removed first, then bot sessions, a NULL price
  flagged 0;
* the file job (`file_detail`): copies removed, bots kept, raw time text kept next to the
  parsed time;
* the warehouse job (`warehouse_detail`): bots removed, copies kept, a NULL price flagged NULL.

Plan shape of `build_detail` at scale: one shuffle by event time removes copies, since equal rows
have equal times, and leaves neighbouring days together, so that the rows need no second shuffle to
be written by day. A busy day is split by time. The
per-session counts are a partial aggregate over those distinct rows, so even a session holding
a third of all rows is counted across every task, and only one row per session moves. The bot
list is joined back to the same distinct rows with a left join and a NULL test, and Spark
reuses the copy-removal shuffle for both sides, so raw rows are shuffled once. The list is
broadcast: by the threshold it holds at most one session for so many rows. Left to choose,
Spark shuffles and sorts the distinct rows by session before it has measured the list. A single
shuffle on the session alone would send a hot session to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import illegal_price_flag, parse_event_time, utc_day
from cartwheel.schemas import DETAIL_COLUMNS, EVENT_COLUMNS

DEFAULT_MAX_EVENTS = 500
# From this threshold on, bot sessions are few enough to be sent to every task.
FEW_BOTS = 100


def dedup_events(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in all nine event columns, NULL matching NULL.
    Other columns (such as the month partition) are dropped. The rows come in ranges of event time."""
    return df.select(*EVENT_COLUMNS).repartitionByRange("event_time", "product_id", "user_id").distinct()


def session_event_counts(df: DataFrame) -> DataFrame:
    """Rows per session as stored, NULL sessions forming one group: user_session, event_cnt."""
    return df.groupBy("user_session").agg(F.count(F.lit(1)).alias("event_cnt"))


def bot_sessions(df: DataFrame, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """Sessions (NULL included, as one group) with more than `max_events` rows."""
    return session_event_counts(df).where(F.col("event_cnt") > max_events)


def _bot_marks(df: DataFrame, max_events: int) -> DataFrame:
    """The bot sessions of `df` to join its rows with: _bot_session, _bot.

    The join key is derived from the count, so the NULL test on it stays above the count: the rows
    feeding the count and the kept rows are then the same plan, and one shuffle serves both. A NULL
    session never matches, so it is never a bot."""
    key = F.when(F.col("event_cnt") > max_events, F.col("user_session"))
    bots = session_event_counts(df).select(key.alias("_bot_session"), F.lit(True).alias("_bot")).where(F.col("_bot_session").isNotNull())
    return F.broadcast(bots) if max_events >= FEW_BOTS else bots


def drop_bot_sessions(df: DataFrame, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """Remove every row of a non-NULL session with more than `max_events` rows.
    Rows without a session are never treated as bots.

    The bot list is matched with a left join and a NULL test rather than an anti join: Spark
    moves an anti join below a copy-removal aggregation of `df`, where it then probes every raw
    row and the aggregation is planned twice; as a left join on a key derived from the count,
    the counts and the kept rows share one plan of `df`."""
    bots = _bot_marks(df, max_events)
    kept = df.join(bots, df["user_session"] == bots["_bot_session"], "left").where(F.col("_bot").isNull())
    return kept.select(*df.columns)


def parse_times(df: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse event_time into a UTC timestamp and add its UTC day `dt`.

    With keep_text the raw text stays in event_time and the timestamp goes to event_timestamp."""
    ts = parse_event_time("event_time")
    if keep_text:
        return df.withColumn("event_timestamp", ts).withColumn("dt", utc_day("event_timestamp"))
    return df.withColumn("event_time", ts).withColumn("dt", utc_day("event_time"))


def flag_illegal_price(df: DataFrame, null_as_zero: bool = True) -> DataFrame:
    """Add price_is_illegal: 1 when price <= 0, else 0; the row is kept either way."""
    return df.withColumn("price_is_illegal", illegal_price_flag("price", null_as_zero))


def build_detail(
    raw: DataFrame,
    dedup: bool = True,
    drop_bots: bool = True,
    max_events: int = DEFAULT_MAX_EVENTS,
    null_price_flag: int | None = 0,
) -> DataFrame:
    """Raw events to the detail layout: copies removed, then bot sessions, then times parsed and
    prices flagged. Each step can be switched off; the defaults give the detail that the marts
    read."""
    df = dedup_events(raw) if dedup else raw.select(*EVENT_COLUMNS)
    if drop_bots:
        df = drop_bot_sessions(df, max_events)
    df = parse_times(df)
    df = flag_illegal_price(df, null_as_zero=null_price_flag == 0)
    return df.select(*DETAIL_COLUMNS)


def file_detail(raw: DataFrame) -> DataFrame:
    """The file job's detail: copies removed, bots kept, raw time text kept, parsed time in
    event_timestamp, UTC day in dt and the price flag (NULL price gives 0)."""
    df = parse_times(dedup_events(raw), keep_text=True)
    df = flag_illegal_price(df)
    return df.select(*EVENT_COLUMNS, "event_timestamp", "dt", "price_is_illegal")


def warehouse_detail(raw: DataFrame, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """The warehouse job's detail: no copy removal, bots (counted within the given rows)
    removed, a NULL price flagged NULL."""
    return build_detail(raw, dedup=False, drop_bots=True, max_events=max_events, null_price_flag=None)


def cleaning_summary(raw: DataFrame, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """One row of what `build_detail` does to `raw`: rows_read, duplicates_removed,
    bot_rows_removed, rows_kept, rows_flagged, unparsed_times.

    The row count is a scan without a shuffle; the distinct rows are computed once (the same
    shared shuffle as in `build_detail`), marked as bot or kept, and counted in one pass.
    rows_read = duplicates_removed + bot_rows_removed + rows_kept always holds."""
    distinct = dedup_events(raw)
    bots = _bot_marks(distinct, max_events)
    marked = distinct.join(bots, distinct["user_session"] == bots["_bot_session"], "left")
    kept = F.col("_bot").isNull()
    totals = marked.agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(~kept).alias("bot_rows_removed"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(kept & (illegal_price_flag("price") == 1)).alias("rows_flagged"),
        F.count_if(kept & parse_event_time("event_time").isNull()).alias("unparsed_times"),
    )
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    return read.crossJoin(totals).select(
        "rows_read",
        (F.col("rows_read") - F.col("_distinct")).alias("duplicates_removed"),
        "bot_rows_removed",
        "rows_kept",
        "rows_flagged",
        "unparsed_times",
    )


def monthly_cleaning_summary(raw: DataFrame, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """What cleaning all months together removes from each month's file: dt_month, rows_read,
    copies_removed, bot_rows_removed, rows_kept. Of equal rows the one from the earliest month stays.

    Sessions are counted by month, so no row is joined to find bots."""
    kept = raw.groupBy(*EVENT_COLUMNS).agg(F.min("dt_month").alias("dt_month"))
    sessions = kept.groupBy("user_session", "dt_month").agg(F.count(F.lit(1)).alias("n"))
    sizes = sessions.groupBy("user_session").agg(F.sum("n").alias("size"), F.collect_list(F.struct("dt_month", "n")).alias("months"))
    bot = F.col("user_session").isNotNull() & (F.col("size") > max_events)
    months = sizes.select(bot.alias("bot"), F.inline("months")).groupBy("dt_month").agg(
        F.sum(F.when(F.col("bot"), F.col("n")).otherwise(0)).alias("bots"), F.sum(F.when(~F.col("bot"), F.col("n")).otherwise(0)).alias("good")
    )
    read = raw.groupBy("dt_month").agg(F.count(F.lit(1)).alias("rows_read"))
    bots, good = F.coalesce("bots", F.lit(0)), F.coalesce("good", F.lit(0))
    return read.join(months, "dt_month", "left").select(
        "dt_month", "rows_read", (F.col("rows_read") - bots - good).alias("copies_removed"), bots.alias("bot_rows_removed"), good.alias("rows_kept")
    )


# DuckDB expression of the strict event time parse, over a column named event_time.
EVENT_TIME_SQL = (
    r"CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') "
    r"THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') END"
)

# Reference SQL (DuckDB) for the default detail over a raw table named shop_events; used by the
# tests to check `build_detail` independently of Spark.
DETAIL_SQL = r"""
WITH copies AS (
    SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand,
           price, user_id, user_session
    FROM shop_events
),
bots AS (
    SELECT user_session FROM copies WHERE user_session IS NOT NULL
    GROUP BY user_session HAVING count(*) > 500
),
parsed AS (
    SELECT CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
                THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
           *
    FROM copies
    WHERE user_session IS NULL OR user_session NOT IN (SELECT user_session FROM bots)
)
SELECT ts AS event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session,
       CAST(CASE WHEN price <= 0 THEN 1 ELSE 0 END AS INTEGER) AS price_is_illegal,
       CAST(ts AS DATE) AS dt
FROM parsed
"""

# Reference SQL (DuckDB) for the cleaning report.
CLEANING_SUMMARY_SQL = rf"""
WITH d AS ({DETAIL_SQL}),
copies AS (
    SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand,
           price, user_id, user_session
    FROM shop_events
),
bots AS (
    SELECT count(*) AS n FROM copies WHERE user_session IS NOT NULL
    GROUP BY user_session HAVING count(*) > 500
)
SELECT (SELECT count(*) FROM shop_events)::BIGINT AS rows_read,
       ((SELECT count(*) FROM shop_events) - (SELECT count(*) FROM copies))::BIGINT AS duplicates_removed,
       (SELECT coalesce(sum(n), 0) FROM bots)::BIGINT AS bot_rows_removed,
       (SELECT count(*) FROM d)::BIGINT AS rows_kept,
       (SELECT count(*) FROM d WHERE price_is_illegal = 1)::BIGINT AS rows_flagged,
       (SELECT count(*) FROM d WHERE event_time IS NULL)::BIGINT AS unparsed_times
"""

# Reference SQL (DuckDB) for the bot list over raw rows.
BOT_SESSIONS_SQL = """
SELECT user_session, count(*)::BIGINT AS event_cnt FROM shop_events
GROUP BY user_session HAVING count(*) > 500
"""

# Reference SQL (DuckDB) for rows per detail day.
DETAIL_DAY_COUNTS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT dt, count(*)::BIGINT AS rows FROM d GROUP BY dt
"""

# Reference SQL (DuckDB) for what cleaning removed from each month.
MONTHLY_CLEANING_SUMMARY_SQL = """
WITH k AS (
    SELECT min(dt_month) AS dt_month, user_session FROM shop_events
    GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
),
m AS (
    SELECT dt_month, count(*) FILTER (user_session IS NOT NULL AND size > 500) AS bots, count(*) AS n
    FROM (SELECT *, count(*) OVER (PARTITION BY user_session) AS size FROM k) GROUP BY dt_month
),
r AS (SELECT dt_month, count(*) AS n FROM shop_events GROUP BY dt_month)
SELECT dt_month, r.n::BIGINT AS rows_read, (r.n - coalesce(m.n, 0))::BIGINT AS copies_removed,
       coalesce(bots, 0)::BIGINT AS bot_rows_removed, (coalesce(m.n, 0) - coalesce(bots, 0))::BIGINT AS rows_kept
FROM r LEFT JOIN m USING (dt_month)
"""
