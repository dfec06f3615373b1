"""Structured Streaming jobs over raw event files arriving in a folder.

Raw files are read as a file stream with the fixed raw schema, a bounded number of files per
micro-batch, in arrival order. Progress lives in a checkpoint folder, so a stopped job started
again with the same checkpoint resumes after the last finished micro-batch.

* `ingest_detail`: each micro-batch is folded into the incremental detail table
  (`IncrementalDetail`); its writes are keyed by the micro-batch id, so a micro-batch replayed
  after a failure rewrites the same partitions with the same rows instead of adding rows.
* `ingest_daily_funnel`: the same, and after each micro-batch the daily funnel rows of the days
  it changed are recomputed from the detail table (reading only those days) and replace the
  stored rows of those days, so late rows update days already written.
* `stream_bot_sessions`: each micro-batch's new distinct rows are kept and counted per session in the
  same tables, without the detail.

No watermark is used: late rows must still be counted, however late they are. All distinct rows are
kept for that, in tables by day, of which a micro-batch reads only its own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import funnel as fn
from cartwheel.operators.cleaning import DEFAULT_MAX_EVENTS
from cartwheel.schemas import RAW_LAYER_SCHEMA
from cartwheel.sources.layers import path_exists
from cartwheel.streaming.detail_state import IncrementalDetail, replace_days


def raw_event_stream(spark: SparkSession, folder: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Raw event files (Parquet with the raw layer's columns, or headered CSV) as a stream."""
    reader = spark.readStream.schema(RAW_LAYER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        return reader.option("header", True).csv(folder)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_detail(
    spark: SparkSession, folder: str, state_root: str, checkpoint: str,
    max_events: int = DEFAULT_MAX_EVENTS, files_per_batch: int = 1,
) -> DataFrame:
    """Process every file that has arrived and return the detail table kept in state_root."""
    state = IncrementalDetail(spark, state_root, max_events)

    def each(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)

    _run(raw_event_stream(spark, folder, files_per_batch).writeStream.foreachBatch(each), checkpoint)
    return state.detail()


def ingest_daily_funnel(
    spark: SparkSession, folder: str, state_root: str, checkpoint: str,
    max_events: int = DEFAULT_MAX_EVENTS, files_per_batch: int = 1,
) -> DataFrame:
    """Keep the daily funnel rows current as files arrive; return them (event_type,
    session_count, user_count, dt)."""
    state = IncrementalDetail(spark, state_root, max_events)
    funnel_path = f"{state_root.rstrip('/')}/funnel_daily"

    def each(batch: DataFrame, batch_id: int) -> None:
        changes = state.apply(batch, batch_id)
        d = state.detail()
        d = d.join(F.broadcast(changes.days), d["dt"].eqNullSafe(changes.days["dt"]), "left_semi")
        daily = fn.funnel_daily(d).select("event_type", "session_count", "user_count", "dt").persist()
        replace_days(daily, changes.days, funnel_path)
        daily.unpersist()

    _run(raw_event_stream(spark, folder, files_per_batch).writeStream.foreachBatch(each), checkpoint)
    schema = "event_type string, session_count bigint, user_count bigint, dt date"
    if not path_exists(spark, funnel_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(funnel_path)


def stream_bot_sessions(
    spark: SparkSession, folder: str, sink: str, checkpoint: str,
    max_events: int = DEFAULT_MAX_EVENTS, files_per_batch: int = 1,
) -> DataFrame:
    """Count distinct rows per non-NULL session over the stream, in tables below `sink`; return the
    sessions above max_events with their count (user_session, event_cnt)."""
    state = IncrementalDetail(spark, sink, max_events)
    _run(raw_event_stream(spark, folder, files_per_batch).writeStream.foreachBatch(state.add), checkpoint)
    return state.totals().where(F.col("total") > max_events).select("user_session", F.col("total").alias("event_cnt"))
