"""Incremental maintenance of the detail table as raw batches (monthly files, stream
micro-batches) arrive in order.

The result after any sequence of batches equals `build_detail` over all of them: a copy of a
row seen in an earlier batch is dropped, and a session's rows are removed as soon as its count
of distinct rows, over every batch so far, passes the bot threshold, even when that happens in
a later batch than the rows.

State, all under one root folder:

* ``rows``: the distinct raw rows, partitioned by UTC day and by the batch that first brought
  them. A copy always has the same day as its original, so the check for earlier copies reads
  only the days of the new batch.
* ``sessions``: per batch, the number of new distinct rows of each session on each day. Summing
  these small rows gives every session's total without rereading events, and tells which days
  a session touched.
* ``bots``: per batch, the sessions that passed the threshold with it.
* ``detail``: the detail table, partitioned by day. Each batch rewrites only the days it
  changes: the days of its new rows and the days of sessions that became bots with it.

Every write of a batch replaces exactly that batch's partitions, so applying a batch again,
for example when a stream replays a micro-batch after a failure, changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.columns import parse_event_time, utc_day
from cartwheel.operators.cleaning import DEFAULT_MAX_EVENTS, FEW_BOTS, flag_illegal_price
from cartwheel.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA, EVENT_COLUMNS, RAW_EVENT_FIELDS
from cartwheel.sources.layers import path_exists, write_marker, write_partitioned

ROWS_SCHEMA = T.StructType(
    RAW_EVENT_FIELDS + [T.StructField("dt", T.DateType()), T.StructField("batch", T.LongType())]
)
SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_session", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
BOTS_SCHEMA = T.StructType([T.StructField("user_session", T.StringType()), T.StructField("batch", T.LongType())])


@dataclass
class BatchChanges:
    """What one batch changed: the days rewritten and the users whose detail rows changed."""

    days: DataFrame
    users: DataFrame


def _on_days(rows: DataFrame, days: list) -> DataFrame:
    """Rows on one of `days`, None included; only their folders are read."""
    return rows.where(F.col("dt").isin([d for d in days if d is not None]) | (F.col("dt").isNull() & F.lit(None in days)))


class IncrementalDetail:
    def __init__(self, spark: SparkSession, root: str, max_events: int = DEFAULT_MAX_EVENTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_events = max_events
        self.rows_path = f"{self.root}/rows"
        self.sessions_path = f"{self.root}/sessions"
        self.bots_path = f"{self.root}/bots"
        self.detail_path = f"{self.root}/detail"
        self.done_path = f"{self.root}/_done"

    # -- state readers ---------------------------------------------------------------------
    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def rows(self) -> DataFrame:
        return self._read(self.rows_path, ROWS_SCHEMA)

    def sessions(self) -> DataFrame:
        return self._read(self.sessions_path, SESSIONS_SCHEMA)

    def bots(self) -> DataFrame:
        return self._read(self.bots_path, BOTS_SCHEMA)

    def detail(self) -> DataFrame:
        """The maintained detail table."""
        return self._read(self.detail_path, DETAIL_SCHEMA)

    def is_done(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.done_path}/batch={batch_id}.json")

    def mark_done(self, batch_id: int) -> None:
        write_marker(self.spark, f"{self.done_path}/batch={batch_id}.json", {"batch": batch_id})

    # -- one batch -------------------------------------------------------------------------
    def totals(self, upto: int | None = None) -> DataFrame:
        """Distinct rows of each session so far, or up to a batch: user_session, total, and latest, those
        that this last batch brought."""
        counts = self.sessions().where(F.col("user_session").isNotNull())
        if upto is not None:
            counts = counts.where(F.col("batch") <= upto)
        latest = F.sum(F.when(F.col("batch") == upto, F.col("n")).otherwise(0)) if upto is not None else F.lit(0)
        return counts.groupBy("user_session").agg(F.sum("n").alias("total"), latest.alias("latest"))

    def _few(self, bots: DataFrame) -> DataFrame:
        """By the threshold, bots are at most one session for so many rows, so they are sent to all tasks."""
        return F.broadcast(bots) if self.max_events >= FEW_BOTS else bots

    def new_rows(self, raw_batch: DataFrame, batch_id: int) -> DataFrame:
        """The distinct rows of a batch that no earlier one brought, with dt and batch.

        Earlier rows of the same days go through copy removal together with the batch, so its rows are
        shuffled once. They come in order of time, so they can be written by day as they are."""
        day = utc_day(parse_event_time("event_time"))
        days = [r[0] for r in raw_batch.select(day.alias("dt")).distinct().collect()]
        earlier = _on_days(self.rows().where(F.col("batch") < batch_id), days)
        both = raw_batch.select(*EVENT_COLUMNS, F.lit(False).alias("known")).unionByName(earlier.select(*EVENT_COLUMNS, F.lit(True).alias("known")))
        rows = both.repartitionByRange("event_time", "product_id", "user_id").groupBy(*EVENT_COLUMNS).agg(F.max("known").alias("known"))
        return rows.where(~F.col("known")).select(*EVENT_COLUMNS, day.alias("dt"), F.lit(batch_id).cast("long").alias("batch"))

    def add(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of raw rows (at least the nine event columns) into rows, sessions and bots.
        Only partitions of earlier batches are read, and only those of this one replaced."""
        write_partitioned(self.new_rows(raw_batch, batch_id), self.rows_path, ["dt", "batch"], only_present=True, gathered=True)
        new = self.rows().where(F.col("batch") == batch_id)
        batch = F.lit(batch_id).cast("long").alias("batch")
        deltas = new.groupBy("user_session", "dt").agg(F.count(F.lit(1)).alias("n")).select("user_session", "dt", "n", batch)
        write_partitioned(deltas, self.sessions_path, "batch", only_present=True, gathered=True)
        passed = (F.col("total") > self.max_events) & (F.col("total") - F.col("latest") <= self.max_events)
        write_partitioned(self.totals(batch_id).where(passed).select("user_session", batch), self.bots_path, "batch", only_present=True, gathered=True)

    def apply(self, raw_batch: DataFrame, batch_id: int) -> BatchChanges:
        """`add` a batch and rewrite the detail days it changes. Batches must be applied in increasing id
        order."""
        spark = self.spark
        self.add(raw_batch, batch_id)
        new = self.rows().where(F.col("batch") == batch_id)
        bots = self._few(self.bots().where(F.col("batch") <= batch_id).select("user_session"))
        new_bots = self._few(self.bots().where(F.col("batch") == batch_id).select("user_session"))
        bot_days = self.sessions().where(F.col("batch") <= batch_id).join(new_bots, "user_session", "left_semi").select("dt")
        changed = [r[0] for r in new.select("dt").unionByName(bot_days).distinct().collect()]
        changed_days = spark.createDataFrame([(d,) for d in changed], "dt date")

        rows = _on_days(self.rows().where(F.col("batch") <= batch_id), changed)
        kept = rows.join(bots, "user_session", "left_anti")
        detail = flag_illegal_price(kept.withColumn("event_time", parse_event_time("event_time")))
        replace_days(detail.select(*DETAIL_COLUMNS), changed_days, self.detail_path, gathered=True)

        bot_users = rows.join(new_bots, "user_session", "left_semi").select("user_id")
        users = new.select("user_id").unionByName(bot_users).where(F.col("user_id").isNotNull()).distinct()
        return BatchChanges(days=changed_days, users=users)


def replace_days(df: DataFrame, days: DataFrame, path: str, gathered: bool = False) -> None:
    """Replace the `days` partitions of the dt-partitioned table at `path` with `df`'s rows. A
    day of `days` without rows in `df` is replaced by an empty partition, so rows removed from
    a day do not linger; all other days stay as they are. `gathered` rows need no shuffle: each task
    holds few of the days."""
    spark = df.sparkSession
    write_partitioned(df, path, "dt", only_present=True, gathered=gathered)
    emptied = days.join(df.select("dt").distinct(), days["dt"].eqNullSafe(df["dt"]), "left_anti")
    empty = spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name != "dt"]))
    for row in emptied.collect():
        part = "__HIVE_DEFAULT_PARTITION__" if row.dt is None else row.dt.isoformat()
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/dt={part}")
