"""Learned scores over a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import models as ML
from ledgerline.sources.tables import read_shop


def order_cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's estimated risk of being cancelled, from its own lines."""
    shop = read_shop(spark, folder)
    return ML.cancellation_scores(shop.orders, shop.items)


def product_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested category for products whose category is missing or unknown."""
    return ML.category_suggestions(read_shop(spark, folder).products)
