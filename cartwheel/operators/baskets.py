"""What shoppers buy together, buy, and leave behind: orders, related products, abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_sum, valid_number
from cartwheel.operators.cleaning import DETAIL_SQL

# Products of one buyer that are paired in one place.
TILE = 200


def purchase_orders(d: DataFrame) -> DataFrame:
    """One row per session with a purchase: user_session, order_dt, user_id, items (purchase rows),
    products (distinct ones) and order_value."""
    bought = d.where((F.col("event_type") == "purchase") & F.col("user_session").isNotNull())
    # Products are collapsed first, so that one busy session is spread over many tasks.
    lines = bought.groupBy("user_session", "product_id").agg(
        F.min("dt").alias("dt"), F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("items"), money_sum("price").alias("value")
    )
    return lines.groupBy("user_session").agg(
        F.min("dt").alias("order_dt"), F.min("user_id").alias("user_id"), F.sum("items").alias("items"),
        F.count("product_id").alias("products"), F.round(F.sum("value"), 2).cast("double").alias("order_value"),
    )


def product_pairs(bought: DataFrame, tile: int = TILE) -> DataFrame:
    """How many users bought both of two products, for every pair that some user did: product_id,
    other_product_id (the larger id), common_buyers. `bought` has one row for each user and product.

    A user's products are cut into blocks of about `tile`, and every two blocks are paired in a row
    of their own, so that a buyer of very many products is spread over many tasks."""
    blocks = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("blocks"))
    placed = bought.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    # Block k meets all blocks: as the first of a pair those from k on, else those before.
    spread = placed.select("user_id", "product_id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = spread.groupBy("user_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).agg(
        F.collect_list(F.when(F.col("block") <= F.col("other"), F.col("product_id"))).alias("first"),
        F.collect_list(F.when(F.col("block") >= F.col("other"), F.col("product_id"))).alias("second"),
    )
    pairs = tiles.select("i", "j", "second", F.explode("first").alias("a")).select("i", "j", "a", F.explode("second").alias("b"))
    # Within one block every pair shows twice.
    pairs = pairs.where((F.col("a") < F.col("b")) | ((F.col("i") < F.col("j")) & (F.col("a") > F.col("b"))))
    return pairs.groupBy(F.least("a", "b").alias("product_id"), F.greatest("a", "b").alias("other_product_id")).agg(F.count(F.lit(1)).alias("common_buyers"))


def also_bought(d: DataFrame, most: int = 10, tile: int = TILE) -> DataFrame:
    """For every product the `most` others that most of its buyers bought too, whenever they did:
    product_id, rank, other_product_id, common_buyers, share (of the product's buyers)."""
    keyed = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    bought = d.where((F.col("event_type") == "purchase") & keyed).select("user_id", "product_id").distinct()
    pairs = product_pairs(bought, tile)
    both = pairs.select(F.explode(F.array(
        F.struct("product_id", "other_product_id", "common_buyers"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "common_buyers"),
    )).alias("p")).select("p.*")
    # Each task keeps only its own best of a product before they are gathered.
    best = Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "other_product_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return ranked.join(buyers, "product_id").select(
        "product_id", "rank", "other_product_id", "common_buyers", (F.col("common_buyers") / F.col("buyers")).alias("share")
    )


def abandoned_carts(d: DataFrame) -> DataFrame:
    """Products that a user put in the cart and has neither bought nor removed since: user_id,
    product_id, carted_at (the last time), carts (how often) and price, the highest at that time.

    A purchase or removal at the very time of the last cart event counts as later."""
    keyed = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_time").isNotNull()
    carted = F.col("event_type") == "cart"
    seen = d.where(keyed & F.col("event_type").isin("cart", "purchase", "remove_from_cart")).groupBy("user_id", "product_id").agg(
        F.max(F.when(carted, F.struct("event_time", F.when(valid_number("price"), F.col("price")).alias("price")))).alias("last"),
        F.count_if(carted).alias("carts"),
        F.max(F.when(~carted, F.col("event_time"))).alias("settled_at"),
    )
    left = seen.where(F.col("last").isNotNull() & (F.col("settled_at").isNull() | (F.col("settled_at") < F.col("last.event_time"))))
    return left.select("user_id", "product_id", F.col("last.event_time").alias("carted_at"), "carts", F.col("last.price").alias("price"))


# Reference SQL (DuckDB).
PURCHASE_ORDERS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT user_session, min(dt) AS order_dt, min(user_id) AS user_id, count(*)::BIGINT AS items,
       count(DISTINCT product_id)::BIGINT AS products,
       CAST(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(20, 2)) END) AS DOUBLE) AS order_value
FROM d WHERE event_type = 'purchase' AND user_session IS NOT NULL GROUP BY user_session
"""

ALSO_BOUGHT_SQL = f"""
WITH d AS ({DETAIL_SQL}),
b AS (SELECT DISTINCT user_id, product_id FROM d
      WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*)::BIGINT AS common_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY common_buyers DESC, other_product_id)::INTEGER AS rank FROM p)
SELECT product_id, rank, other_product_id, common_buyers, common_buyers / buyers AS share
FROM r JOIN n USING (product_id) WHERE rank <= 10
"""

ABANDONED_CARTS_SQL = f"""
WITH d AS (SELECT * FROM ({DETAIL_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT user_id, product_id, max(event_time) AS carted_at, count(*)::BIGINT AS carts
      FROM d WHERE event_type = 'cart' GROUP BY ALL)
SELECT *, (SELECT max(price) FROM d WHERE d.user_id = c.user_id AND d.product_id = c.product_id
           AND event_type = 'cart' AND event_time = carted_at AND NOT isnan(price)) AS price
FROM c WHERE NOT EXISTS (
    SELECT 1 FROM d WHERE d.user_id = c.user_id AND d.product_id = c.product_id
    AND event_type IN ('purchase', 'remove_from_cart') AND event_time >= carted_at)
"""
