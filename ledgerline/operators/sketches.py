"""Summaries of sales: distinct buyers, order-value quantiles, heavy hitters.

* Distinct buyers per product are counted over distinct (product, user) pairs.
  The pairs are spread by both columns, so the buyers of a hot product are too;
  that is exact and takes one pass.
* Order-value quantiles use ``percentile_approx``, whose answer is always the
  value of an actual order and whose rank error is 1/accuracy of the count.
* Heavy hitters sum units per product with map-side partial aggregation,
  which is exact and needs only one small record per product and task, then
  keep the products at or above the share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R

def buyer_pairs(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``product_id, user_id`` for every line whose order exists (user may be NULL)."""
    o = orders.select(F.col("id").alias("order_id"), "user_id")
    return items.filter(F.col("product_id").isNotNull()).select("product_id", "order_id").join(
        o, "order_id", "inner"
    ).select("product_id", "user_id")


def distinct_buyers(pairs: DataFrame) -> DataFrame:
    """``product_id, buyers``: the number of distinct non-NULL users of each product."""
    return (
        pairs.distinct()
        .groupBy("product_id")
        .agg(F.count("user_id").cast("bigint").alias("buyers"))
    )


def order_values(items: DataFrame) -> DataFrame:
    """Per order id, the exact quantity-weighted value; orders with no priced line drop out."""
    return (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(R.line_amount("quantity", "unit_price")).alias("value"))
        .filter(F.col("value").isNotNull())
    )


QUANTILES = (0.5, 0.9, 0.99)


def value_quantiles(values: DataFrame, qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``q, value``: approximate quantiles of ``value``, each the value of some order."""
    probs = F.array(*[F.lit(q) for q in qs])
    row = values.agg(
        F.percentile_approx(R.to_double(F.col("value")), probs, accuracy).alias("_v")
    )
    return row.select(
        F.inline(F.arrays_zip(probs.alias("q"), F.col("_v").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("double"))


def heavy_hitters(items: DataFrame, share: float = 0.01) -> DataFrame:
    """``product_id, units`` of products holding at least ``share`` of all units sold.

    Units are positive quantities, each stored copy counted.
    """
    sold = items.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
    per_product = sold.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = sold.agg(F.sum("quantity")).first()[0] or 0
    return per_product.filter(F.col("units") >= F.lit(share * total)).select(
        "product_id", F.col("units").cast("bigint")
    )
