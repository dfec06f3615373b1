"""Products that shoppers are likely to buy next, by factors of tastes and products.

Every user's interest in a product is one number, the more certain the more they did with it.
Alternating least squares finds a few factors for each user and product that explain all of them;
products whose factors fit a user's best are recommended.

Every product counts for every user. Users are dealt into parts, and each part meets all products in
turn, those with the longest factors first. A product of two factors is at most that of their
lengths, so a user is done once no further product can reach the best ones found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir, new_run_dir

# What an event says about a user's interest in its product.
INTEREST = {"view": 1, "cart": 3, "purchase": 5}
ID_GROUPS = 1024
# Users whose scores a task computes at once.
USERS_AT_ONCE = 1024


def product_interest(d: DataFrame) -> DataFrame:
    """How interested each user is in each product they viewed, carted or bought: user_id,
    product_id, interest. It grows with the logarithm of what they did, so that no habit of
    reloading a page drowns everything else."""
    weight = F.coalesce(*(F.when(F.col("event_type") == kind, F.lit(w)) for kind, w in INTEREST.items()))
    known = d.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & weight.isNotNull())
    return known.groupBy("user_id", "product_id").agg(F.log1p(F.sum(weight)).alias("interest"))


def dense_ids(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Small whole numbers for the distinct values of `key`, given out in many groups at once."""
    group = F.pmod(F.xxhash64(key), F.lit(ID_GROUPS))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(key)) - 1
    return rows.select(key).distinct().withColumn("_group", group).select(key, (place * ID_GROUPS + F.col("_group")).cast("int").alias(name))


class Best:
    """The `most` best products of each of some users, kept while products pass by."""

    def __init__(self, users: np.ndarray, factors: np.ndarray, most: int):
        self.users, self.factors, self.most = users, factors, most
        self.lengths = np.linalg.norm(factors, axis=1) * 1.00001  # never too short by rounding
        self.scores = np.full((len(users), most), -np.inf, np.float32)
        self.items = np.full((len(users), most), -1, np.int32)
        self.met = 0

    def meet(self, items: np.ndarray, factors: np.ndarray) -> None:
        """Compare products, none of them longer than those that came before. The first come in small
        numbers, since all of them are among the best so far."""
        while len(items):
            n = max(self.met, 128)
            self._compare(items[:n], factors[:n])
            self.met += n
            items, factors = items[n:], factors[n:]

    def _compare(self, items: np.ndarray, factors: np.ndarray) -> None:
        longest = np.linalg.norm(factors, axis=1).max()
        open_ = np.flatnonzero(self.lengths * longest > self.scores[:, -1])
        for some in (open_[k : k + USERS_AT_ONCE] for k in range(0, len(open_), USERS_AT_ONCE)):
            scores = self.factors[some] @ factors.T
            row, column = np.divmod(np.flatnonzero(scores > self.scores[some, -1:]), len(items))
            if not len(row):
                continue
            changed, row_of = np.unique(row, return_inverse=True)
            at = some[changed]
            rows = np.concatenate([np.repeat(np.arange(len(at)), self.most), row_of])
            values = np.concatenate([self.scores[at].ravel(), scores[row, column]])
            names = np.concatenate([self.items[at].ravel(), items[column]])
            order = np.lexsort((names, -values, rows))
            first = np.searchsorted(rows[order], np.arange(len(at)))
            kept = order[first[:, None] + np.arange(self.most)]
            self.scores[at], self.items[at] = values[kept], names[kept]


def best_products(users: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """The `most` products with the highest scores for each user: user, item, rank, score. Both tables
    hold id and features."""
    parts = 2 * users.sparkSession.sparkContext.defaultParallelism
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    each = users.select(F.pmod("id", F.lit(parts)).cast("int").alias("part"), F.lit(None).cast("double").alias("length"), "id", "features")
    every = items.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), length.alias("length"), "id", "features")
    met = each.unionByName(every).repartitionById(parts, F.col("part")).sortWithinPartitions(F.col("length").desc_nulls_first(), "id")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors, best = [], [], None
        for batch in batches:
            users = batch.column(0).null_count  # they come first
            found = batch.column(1).to_numpy()
            features = batch.column(2).flatten().to_numpy().reshape(len(found), -1)
            if users:
                ids.append(found[:users])
                factors.append(features[:users])
            if users < len(found) and ids:
                best = best or Best(np.concatenate(ids), np.concatenate(factors), most)
                best.meet(found[users:], features[users:])
        for k in range(0, len(best.users) if best else 0, 10_000):
            user, place = np.nonzero(best.items[k : k + 10_000] >= 0)
            user += k
            columns = [best.users[user], best.items[user, place], (place + 1).astype(np.int32), best.scores[user, place].astype(np.float64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["user", "item", "rank", "score"])

    return met.select("length", "id", "features").mapInArrow(choose, "user int, item int, rank int, score double")


def recommend_products(d: DataFrame, most: int = 10, factors: int = 16, rounds: int = 8, seed: int = 42) -> DataFrame:
    """The `most` products that suit each user best: user_id, rank, product_id, score. Users who did
    nothing with any product get none. Products bought before may be among them, since people buy
    again."""
    spark = d.sparkSession
    ensure_checkpoint_dir(spark)
    path = new_run_dir(spark, "recommendations")
    product_interest(d).write.parquet(f"{path}/interest")
    interest = spark.read.parquet(f"{path}/interest")
    if interest.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, product_id long, score double")
    for key, name in (("user_id", "user"), ("product_id", "item")):
        dense_ids(interest, key, name).write.parquet(f"{path}/{name}")
    users, items = spark.read.parquet(f"{path}/user"), spark.read.parquet(f"{path}/item")
    als = ALS(
        userCol="user", itemCol="item", ratingCol="interest", implicitPrefs=True, rank=factors, maxIter=rounds, seed=seed,
        numUserBlocks=spark.sparkContext.defaultParallelism, numItemBlocks=spark.sparkContext.defaultParallelism,
    )
    model = als.fit(interest.join(users, "user_id").join(items, "product_id").select("user", "item", "interest"))
    best = best_products(model.userFactors, model.itemFactors, most)
    return best.join(users, "user").join(items, "item").select("user_id", "rank", "product_id", "score")
