"""How buyers move between RFM segments from one date to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_sum
from cartwheel.operators.rfm import rfm_scores, rfm_segments8


def rfm_snapshots(d: DataFrame, as_of: list[str]) -> DataFrame:
    """RFM metrics as they stood at each date, from one scan: as_of, user_id, recency, frequency,
    monetary. A snapshot holds the buyers who bought on a day before it."""
    bought = d.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("dt").isNotNull())
    dates = [F.lit(day).cast("date") for day in as_of]
    # How many of the dates a purchase came after: a buyer has at most one row for each.
    after = sum((F.col("dt") >= day).cast("int") for day in dates)
    spans = bought.groupBy("user_id", after.alias("span")).agg(F.max("dt").alias("last"), F.count(F.lit(1)).alias("n"), money_sum("price").alias("value"))
    own = spans.groupBy("user_id").agg(F.collect_list(F.struct("span", "last", "n", "value")).alias("spans"))
    up_to = lambda k: F.filter("spans", lambda s: s["span"] <= k)
    snapshots = [F.struct(day.alias("as_of"), up_to(k).alias("seen")) for k, day in enumerate(dates)]
    rows = own.select("user_id", F.inline(F.array(*snapshots))).where(F.size("seen") > 0)
    return rows.select("as_of", "user_id", F.inline("seen")).groupBy("as_of", "user_id").agg(
        F.datediff("as_of", F.max("last")).cast("int").alias("recency"), F.sum("n").alias("frequency"), F.round(F.sum("value"), 2).cast("double").alias("monetary")
    )


def segment_moves(snapshots: DataFrame, as_of: list[str]) -> DataFrame:
    """Buyers who moved from one segment to another between neighbouring dates: as_of (the later
    one), from_segment (NULL for new buyers), to_segment, users, share (of all from that segment).

    Scores and segments are each snapshot's own. `snapshots` is read once for each date, so it
    should be a stored table."""
    segments = {}
    for day in as_of:
        own = snapshots.where(F.col("as_of") == F.lit(day).cast("date")).drop("as_of")
        segments[day] = rfm_segments8(rfm_scores(own)).select("user_id", F.col("rfm_segment").alias("segment"))
    moves = None
    for before, day in zip(as_of, as_of[1:]):
        earlier = segments[before].withColumnRenamed("segment", "from_segment")
        later = segments[day].withColumnRenamed("segment", "to_segment")
        own = later.join(earlier, "user_id", "left").groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("users"))
        own = own.withColumn("as_of", F.lit(day).cast("date"))
        moves = own if moves is None else moves.union(own)
    totals = moves.groupBy(F.col("as_of").alias("_as_of"), F.col("from_segment").alias("_from")).agg(F.sum("users").alias("total"))
    same = (F.col("as_of") == F.col("_as_of")) & F.col("from_segment").eqNullSafe(F.col("_from"))
    return moves.join(totals, same).select("as_of", "from_segment", "to_segment", "users", (F.col("users") / F.col("total")).alias("share"))
