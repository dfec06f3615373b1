"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b: long); a component is named by its
    smallest node.

    Two steps alternate until nothing changes: every node ties its larger neighbours to its
    smallest one, then ties its smaller neighbours and itself to the smallest. Each step only
    moves edges, so the graph never grows, and long chains halve. Loops and repeated edges do no
    harm; no edges give no rows."""
    ensure_checkpoint_dir(edges.sparkSession)
    lower = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    tied = edges.where("a <> b").select(*lower("a", "b")).distinct().checkpoint()
    before = None
    while True:
        both = tied.union(tied.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).withColumn("least", F.least("node", "least"))
        # a > b: node b ties its larger neighbour a to its own smallest one.
        large = tied.join(least, tied.b == least.node).select("a", F.col("least").alias("b"))
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        small = large.join(least, large.a == least.node)
        tied = (
            small.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        )
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tied.select("b", "b").distinct())
