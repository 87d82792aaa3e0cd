"""Splitting the shop tables into clean rows and quarantined rows.

Each row is checked against the rules of its table in one pass; a row gets
the array of the rules it breaks, which is exploded into
``(table_name, id, rule)`` findings and, when empty, marks the row clean. The
orphan rules need the parent ids, brought in by a left join on the key. Those
ids are stored before the join, so Spark can split the rows of a hot parent;
the judged rows are stored once, and findings and clean rows both read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.sources.workspace import RunFolder


def _broken(*named: tuple[str, Column]) -> Column:
    """Array of the names of the rules that hold (are broken) for a row."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in named]), lambda x: x.isNotNull()
    )


def _with_parent(df: DataFrame, fk: str, parent: DataFrame, run: RunFolder) -> DataFrame:
    ids = run.store(parent.select(F.col("id").alias("_parent")).distinct(), f"{fk}-parents")
    keys = ids.withColumn("_has_parent", F.lit(True))
    return df.join(keys, df[fk] == keys["_parent"], "left").drop("_parent")


@dataclass(frozen=True)
class Split:
    findings: DataFrame
    clean: dict


def split_invalid(
    users: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> Split:
    """Findings ``(table_name, id, rule)``, distinct, and each table's clean rows."""
    run = RunFolder(users.sparkSession, "judged_records")
    checked = {
        "users": users.withColumn(
            "_rules",
            _broken(
                ("invalid_email", R.email_malformed("email")),
                ("plaintext_password", R.password_unhashed("password")),
                ("short_password", R.password_short("password")),
            ),
        ),
        "products": products.withColumn(
            "_rules",
            _broken(
                ("nonpositive_price", R.price_nonpositive("price")),
                ("invalid_stock", R.stock_invalid("stock")),
            ),
        ),
        "orders": _with_parent(orders, "user_id", users, run).withColumn(
            "_rules",
            _broken(
                ("invalid_status", R.status_invalid("status")),
                ("orphan_user", F.col("_has_parent").isNull()),
            ),
        ).drop("_has_parent"),
        "order_items": _with_parent(items, "product_id", products, run).withColumn(
            "_rules", _broken(("orphan_product", F.col("_has_parent").isNull()))
        ).drop("_has_parent"),
    }
    findings = None
    clean = {}
    for name, judged in checked.items():
        df = run.store(judged, name)
        f = df.select(F.lit(name).alias("table_name"), "id", F.explode("_rules").alias("rule"))
        findings = f if findings is None else findings.unionByName(f)
        clean[name] = df.filter(F.size("_rules") == 0).drop("_rules")
    return Split(findings=findings.distinct(), clean=clean)


QUARANTINE_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id, 'invalid_email' AS rule FROM shop_users
    WHERE email NOT LIKE '%@%.%'
  UNION ALL SELECT 'users', id, 'plaintext_password' FROM shop_users
    WHERE NOT starts_with(password, '$2')
  UNION ALL SELECT 'users', id, 'short_password' FROM shop_users WHERE length(password) < 8
  UNION ALL SELECT 'products', id, 'nonpositive_price' FROM shop_products WHERE price <= 0
  UNION ALL SELECT 'products', id, 'invalid_stock' FROM shop_products
    WHERE stock < 0 OR stock IS NULL
  UNION ALL SELECT 'orders', id, 'invalid_status' FROM shop_orders
    WHERE status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
  UNION ALL SELECT 'orders', id, 'orphan_user' FROM shop_orders o
    WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = o.user_id)
  UNION ALL SELECT 'order_items', id, 'orphan_product' FROM order_items i
    WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = i.product_id))
"""
