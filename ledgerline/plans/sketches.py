"""Approximate sales summaries over a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import sketches as K
from ledgerline.sources.tables import read_shop


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per product."""
    shop = read_shop(spark, folder)
    return K.distinct_buyers(K.buyer_pairs(shop.items, shop.orders))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value."""
    return K.value_quantiles(K.order_values(read_shop(spark, folder).items))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least one percent of all units sold."""
    return K.heavy_hitters(read_shop(spark, folder).items)
