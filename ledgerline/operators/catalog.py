"""The catalog's past: every state that each product went through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.operators.replay import BEFORE_ALL
from ledgerline.sources.workspace import RunFolder


def product_lifetimes(
    products: DataFrame, created: DataFrame, changes: DataFrame, run: RunFolder
) -> DataFrame:
    """``id, birth, death, price, stock``: the seqs between which each product exists.

    Stored products exist before every request; ``created`` (seq, product_id) names the
    products that create requests added. A product dies with the first deletion after its birth.
    """
    births = products.select(
        "id", F.lit(BEFORE_ALL).cast("bigint").alias("birth"), "price", "stock"
    ).unionByName(
        created.join(changes.select("seq", "price", "stock"), "seq").select(
            F.col("product_id").alias("id"), F.col("seq").alias("birth"), "price", "stock"
        )
    )
    # Stored first, so Spark can split a product that very many requests delete.
    births = run.store(births, "births")
    deletions = changes.filter("action = 'delete'").select(R.parse_id("raw_id").alias("id"), "seq")
    deaths = (
        deletions.join(births.select("id", "birth"), "id")
        .filter("seq > birth")
        .groupBy("id", "birth")
        .agg(F.min("seq").alias("death"))
    )
    return run.store(
        births.join(deaths, ["id", "birth"], "left").select("id", "birth", "death", "price", "stock"),
        "lifetimes",
    )


def product_states(lifetimes: DataFrame, changes: DataFrame) -> DataFrame:
    """``product_id, seq, exists, price, stock``: each product's state from that seq on.

    A state begins with the product, with every replacement while it exists, and
    with its deletion, after which it does not exist.
    """
    born = lifetimes.select(
        F.col("id").alias("product_id"), F.col("birth").alias("seq"), F.lit(True).alias("exists"), "price", "stock"
    )
    replaced = (
        changes.filter("action = 'replace'")
        .select(R.parse_id("raw_id").alias("id"), "seq", "price", "stock")
        .join(lifetimes.select("id", "birth", "death"), "id")
        .filter("seq > birth AND (death IS NULL OR seq < death)")
        .select(F.col("id").alias("product_id"), "seq", F.lit(True).alias("exists"), "price", "stock")
    )
    gone = lifetimes.filter("death IS NOT NULL").select(
        F.col("id").alias("product_id"),
        F.col("death").alias("seq"),
        F.lit(False).alias("exists"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("bigint").alias("stock"),
    )
    return born.unionByName(replaced).unionByName(gone)
