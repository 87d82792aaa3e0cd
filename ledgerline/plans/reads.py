"""Read-side jobs over a folder of shop tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.operators import reads as Q
from ledgerline.operators.anonymise import PERSONAL, anonymised
from ledgerline.operators.recommendations import bought_together
from ledgerline.sources import export
from ledgerline.sources.tables import read_shop, read_table
from ledgerline.sources.workspace import RunFolder, materialize, publish, run_dir


def users_list(spark: SparkSession, folder: str) -> DataFrame:
    """All stored users without their passwords."""
    return Q.users_list(read_shop(spark, folder).users)


def products_list(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalog as stored."""
    return Q.products_list(read_shop(spark, folder).products)


def users_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """User lookups answered with the account (no password) or not_found."""
    return Q.users_lookup(read_shop(spark, folder).users, read_table(spark, folder, "lookup_keys"))


def products_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Product lookups answered with the product or not_found."""
    return Q.products_lookup(
        read_shop(spark, folder).products, read_table(spark, folder, "lookup_keys")
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often ordered together with each product."""
    shop = read_shop(spark, folder)
    return bought_together(shop.products, shop.items, RunFolder(spark, "products_bought_together"))


def lookup_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup key resolved to a parsed id and ok / not_found."""
    shop = read_shop(spark, folder)
    return Q.lookup_resolve(
        read_table(spark, folder, "lookup_keys"), shop.users, shop.products, shop.orders
    )


def orders_list(spark: SparkSession, folder: str) -> DataFrame:
    """All orders with the ordering user's name."""
    shop = read_shop(spark, folder)
    return Q.orders_list(shop.orders, shop.users)


def orders_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every order as a nested document, written as JSON with explicit nulls.

    The documents are computed once into Parquet; the JSON export is written
    from that copy, which is also what the job returns.
    """
    shop = read_shop(spark, folder)
    base = run_dir(spark, "orders_detail")
    docs = materialize(Q.orders_detail(shop.orders, shop.items, shop.products), f"{base}/documents")
    export.write_json(docs, f"{base}/documents_json")
    return docs


def orders_lookup_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Order lookups answered with the nested order document or not_found."""
    shop = read_shop(spark, folder)
    return Q.orders_lookup_detail(
        read_table(spark, folder, "lookup_keys"), shop.orders, shop.items, shop.products
    )


def users_match_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Every login attempt classified against the stored accounts."""
    return Q.users_match_credentials(
        read_shop(spark, folder).users, read_table(spark, folder, "login_attempts")
    )


def user_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user order history summary."""
    shop = read_shop(spark, folder)
    return Q.user_order_history(shop.users, shop.orders, shop.items)


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product sales with the current price."""
    shop = read_shop(spark, folder)
    return Q.product_sales_summary(shop.products, shop.items)


def order_items_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines without stored copies, written to a new location."""
    items = read_shop(spark, folder).items
    path = f"{run_dir(spark, 'order_items_dedupe')}/order_items"
    export.write_parquet(Q.dedupe_items(items), path)
    return spark.read.schema(S.ORDER_ITEMS).parquet(path)


def tables_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the shop tables and counters as JSON to a new folder; rows written per table."""
    shop = read_shop(spark, folder)
    return export.export_shop(spark, shop, f"{run_dir(spark, 'tables_export')}/export")


def accounts_anonymised(
    spark: SparkSession, folder: str, secret: str | None = None, target: str | None = None
) -> DataFrame:
    """Copy accounts, registrations and logins with invented names, emails and passwords.

    The copy is written to ``target`` (a new run folder by default), one table per name as
    in ``folder``. Without a ``secret`` a random one is used and forgotten, so nobody can tie new values to old ones.
    """
    tables = {name: read_table(spark, folder, name) for name in PERSONAL}
    copies = anonymised(tables, secret or secrets.token_hex(32))
    written = publish(
        spark, "accounts_anonymised", {f"{name}.parquet": copy for name, copy in copies.items()}, target=target
    )
    return reduce(
        DataFrame.unionByName,
        [
            written[f"{name}.parquet"].select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("id"),
                F.col("name") if "name" in tables[name].columns else F.lit(None).cast("string").alias("name"),
                "email",
                "password",
            )
            for name, key in PERSONAL.items()
        ],
    )


TABLES_EXPORT_SQL = """
SELECT 'users' AS table_name, count(*) AS rows_written FROM shop_users
UNION ALL SELECT 'products', count(*) FROM shop_products
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'counters', count(*) FROM id_counters
"""
