"""Products that customers order together."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.workspace import RunFolder


def bought_together(
    products: DataFrame,
    items: DataFrame,
    run: RunFolder,
    top: int = 10,
    block: int = 1000,
    pairs_per_task: int = 250_000,
) -> DataFrame:
    """``product_id, position, other_id, orders``: the products sharing most orders with each.

    An order counts once per pair of stored products; ties go to the smaller
    ``other_id``. The distinct products of every order are stored first, dealt into
    blocks of about ``block``. Blocks are paired, not whole orders, so an order of very many
    products is spread over many tasks. The number of tasks follows from the number of
    pairs, about ``pairs_per_task`` each, so the counts that a task holds do not grow with
    the tables. Each pair is then formed once, counted, and only the counts are turned
    round for the other product. The ranking keeps ``top`` rows per product in each task
    before it shuffles them.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    held = run.store(
        items.select("order_id", "product_id")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .distinct()
        .withColumn("size", size)
        .withColumn("blocks", F.ceil(F.col("size") / block))
        .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks"))),
        "order_products",
    )
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    one = held.select("order_id", "product_id", F.col("own").alias("left"), every.alias("right"))
    other = held.select(
        "order_id", F.col("product_id").alias("other_id"), F.col("own").alias("right"), every.alias("left")
    )
    formed = held.agg(F.sum((F.col("size") - 1) / 2)).first()[0] or 0
    tasks, cell = max(1, ceil(formed / pairs_per_task)), ["order_id", "left", "right"]
    pairs = run.store(
        one.repartition(tasks, *cell)
        .join(other.repartition(tasks, *cell), cell)
        .filter(F.col("product_id") < F.col("other_id"))
        .groupBy("product_id", "other_id")
        .agg(F.count(F.lit(1)).alias("orders")),
        "pairs",
    )
    both = pairs.unionByName(
        pairs.select(
            F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "orders"
        )
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_id")
    return (
        both.withColumn("position", F.row_number().over(best))
        .filter(F.col("position") <= top)
        .select("product_id", "position", "other_id", "orders")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE product_id IN (SELECT id FROM shop_products)),
p AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS orders
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id
      GROUP BY ALL)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_id) AS INTEGER)
         AS position,
       other_id, orders
FROM p QUALIFY position <= 10
"""
