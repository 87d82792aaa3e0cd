"""Reading the shop's tables and request logs from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table (see ``ledgerline.schema``).
Tables are read with their declared schema, so column pruning and filter
pushdown reach the Parquet scan and a drifting file schema fails loudly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schema as S
from ledgerline.sources.workspace import hadoop_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` by its file name, with its declared schema."""
    return spark.read.schema(S.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Shop:
    """The shop's state: four tables and the id counters."""

    users: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    counters: DataFrame


# Field of ``Shop`` -> table of a change job's output folder and its schema.
CHANGED = {
    "users": ("users", S.USERS),
    "products": ("products", S.PRODUCTS),
    "orders": ("orders", S.ORDERS),
    "items": ("order_items", S.ORDER_ITEMS),
    "counters": ("counters", S.COUNTERS),
}


def _changed(spark: SparkSession, shop: Shop, folder: str) -> Shop:
    """``shop`` with what one change job wrote to ``folder``."""
    folder = folder.rstrip("/")
    files, path = hadoop_path(spark, folder)
    written = {entry.getPath().getName() for entry in files.listStatus(path)}
    if "_SUCCESS" not in written:
        raise ValueError(f"the job writing {folder} did not finish")
    tables = {}
    for field, (name, schema) in CHANGED.items():
        reader = spark.read.schema(schema)
        if name in written:
            tables[field] = reader.parquet(f"{folder}/{name}")
        elif f"new_{name}" in written:
            tables[field] = getattr(shop, field)
        if f"new_{name}" in written:
            tables[field] = tables[field].unionByName(reader.parquet(f"{folder}/new_{name}"))
    return replace(shop, **tables)


def read_shop(spark: SparkSession, folder: str, changes: Sequence[str] = ()) -> Shop:
    """The stored shop state of ``folder``, after the change jobs that wrote to ``changes``.

    ``changes`` lists output folders of change jobs, oldest first. A table there
    replaces the shop's; a table named ``new_...`` adds its rows.
    """
    shop = Shop(
        users=read_table(spark, folder, "shop_users"),
        products=read_table(spark, folder, "shop_products"),
        orders=read_table(spark, folder, "shop_orders"),
        items=read_table(spark, folder, "order_items"),
        counters=read_table(spark, folder, "id_counters"),
    )
    for changed in changes:
        shop = _changed(spark, shop, changed)
    return shop
