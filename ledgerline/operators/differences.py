"""What differs between two states of the shop, row by row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import Shop


def table_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """(id, change, changed_columns) of every id whose row was added, removed or changed.

    Rows with the same id in one state are copies and count as one. NULL equals only NULL.
    """
    columns = sorted(c for c in before.columns if c != "id")
    old, new = (
        state.dropDuplicates(["id"]).select("id", F.struct(*columns).alias(name))
        for state, name in ((before, "old"), (after, "new"))
    )
    changed = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    both = old.join(new, "id", "full_outer")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.concat_ws(",", *changed) != "", F.lit("changed"))
    )
    return (
        both.select("id", change.alias("change"), F.concat_ws(",", *changed).alias("changed_columns"))
        .where("change IS NOT NULL")
        .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))
    )


def shop_differences(before: Shop, after: Shop) -> DataFrame:
    """The differences of all four tables of two shop states, as (table_name, id, change, changed_columns)."""
    tables = {
        "users": (before.users, after.users),
        "products": (before.products, after.products),
        "orders": (before.orders, after.orders),
        "order_items": (before.items, after.items),
    }
    found = [table_differences(*pair).select(F.lit(n).alias("table_name"), "*") for n, pair in tables.items()]
    return reduce(DataFrame.unionByName, found)
