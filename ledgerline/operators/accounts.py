"""Merging accounts that belong to one person."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.sources.workspace import RunFolder


@dataclass(frozen=True)
class Merged:
    """What was merged (``id, kept_id, orders_moved``) and the two changed tables."""

    merges: DataFrame
    users: DataFrame
    orders: DataFrame


def merge_duplicates(users: DataFrame, orders: DataFrame, run: RunFolder) -> Merged:
    """Merge accounts with exactly the same email into the one with the smallest id.

    NULL and '' are no email, so such accounts stay. Orders of a merged account
    move to the kept one. Shared emails and merges are stored before other tables
    join them, so Spark can split an email or a user that holds many rows.
    """
    shared = run.store(
        users.filter(~R.is_blank("email"))
        .groupBy("email")
        .agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_accounts"))
        .filter(F.col("_accounts") > 1)
        .drop("_accounts"),
        "shared_emails",
    )
    moves = run.store(
        users.select("id", "email")
        .join(shared, "email")
        .filter(F.col("id") != F.col("kept_id"))
        .select("id", "kept_id"),
        "moves",
    )
    per_user = orders.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("_orders"))
    target = moves.withColumnRenamed("id", "user_id")
    return Merged(
        merges=moves.join(per_user, "id", "left").select(
            "id", "kept_id", F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders_moved")
        ),
        users=users.join(moves, "id", "left_anti").select(*users.columns),
        orders=orders.join(target, "user_id", "left")
        .withColumn("user_id", F.coalesce("kept_id", "user_id"))
        .select(*orders.columns),
    )


USERS_MERGE_DUPLICATES_SQL = """
WITH k AS (SELECT id, min(id) OVER (PARTITION BY email) AS kept_id
           FROM shop_users WHERE email IS NOT NULL AND email <> '')
SELECT k.id, k.kept_id, (SELECT count(*) FROM shop_orders o WHERE o.user_id = k.id) AS orders_moved
FROM k WHERE k.id <> k.kept_id
"""
