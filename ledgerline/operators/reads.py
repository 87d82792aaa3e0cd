"""Read-side views of the shop: listings, keyed lookups and nested orders.

A lookup takes a DataFrame of requests, one row each, and answers every row:
``ok`` with the record's columns, or ``not_found`` with NULLs. Ids are unique
in the stored tables, so a left join keeps one row per request. The dimension
side of each join is left to the planner: Spark broadcasts it when its
measured size is under the broadcast threshold (adaptive execution re-checks
at run time) and otherwise sort-merge joins it, splitting a hot key's
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import rules as R
from ledgerline.sources.workspace import RunFolder

ITEM_DOC = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("subtotal", T.DoubleType()),
    ]
)

ORDER_DOC = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(ITEM_DOC)),
    ]
)


def _hit(df: DataFrame) -> DataFrame:
    return df.withColumn("_hit", F.lit(True))


def _outcome() -> F.Column:
    return F.when(F.col("_hit"), F.lit("ok")).otherwise(F.lit("not_found"))


def users_list(users: DataFrame) -> DataFrame:
    """All users as stored, without passwords."""
    return users.select("id", "name", "email", "role", "created_at")


def products_list(products: DataFrame) -> DataFrame:
    """The whole catalog as stored, invalid rows included."""
    return products.select("id", "name", "description", "price", "stock", "category", "created_at")


def parsed_keys(keys: DataFrame, entity: str | None = None) -> DataFrame:
    """Lookup keys (optionally of one entity) with their leniently parsed ``id``."""
    if entity is not None:
        keys = keys.filter(F.col("entity") == entity)
    return keys.withColumn("id", R.parse_id("raw_id"))


def users_lookup(users: DataFrame, keys: DataFrame) -> DataFrame:
    """The user, without password, for each user key; ``not_found`` on a miss."""
    k = parsed_keys(keys, "user").select("seq", "id")
    u = _hit(users.select("id", "name", "email", "role", "created_at"))
    return k.join(u, "id", "left").select(
        "seq", "id", _outcome().alias("outcome"), "name", "email", "role", "created_at"
    )


def products_lookup(products: DataFrame, keys: DataFrame) -> DataFrame:
    """The product for each product key; ``not_found`` on a miss."""
    k = parsed_keys(keys, "product").select("seq", "id")
    p = _hit(products.select("id", "name", "description", "price", "stock", "category"))
    return k.join(p, "id", "left").select(
        "seq", "id", _outcome().alias("outcome"), "name", "description", "price", "stock", "category"
    )


def lookup_resolve(
    keys: DataFrame, users: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Every key, of any entity, resolved to its parsed id and ok / not_found."""
    known = (
        users.select(F.lit("user").alias("entity"), "id")
        .unionByName(products.select(F.lit("product").alias("entity"), "id"))
        .unionByName(orders.select(F.lit("order").alias("entity"), "id"))
        .filter(F.col("id").isNotNull())
    )
    k = parsed_keys(keys).select("seq", "entity", "id")
    return k.join(_hit(known), ["entity", "id"], "left").select(
        "seq", "entity", "id", _outcome().alias("outcome")
    )


def orders_list(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every order with its user's name; 'unknown' when no user has that id.

    A matched user whose name is NULL keeps NULL: the fallback applies only to
    a miss, so this is not a ``coalesce``.
    """
    u = _hit(users.select(F.col("id").alias("_uid"), F.col("name").alias("_uname")))
    return orders.join(u, orders["user_id"] == u["_uid"], "left").select(
        "id",
        "user_id",
        "total",
        "status",
        "created_at",
        F.when(F.col("_hit"), F.col("_uname")).otherwise(F.lit("unknown")).alias("user_name"),
    )


def item_documents(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order id, its lines as an array sorted by line id, each copy kept.

    Each line carries the current product name ('unknown' when the product is
    gone) and its subtotal.
    """
    p = _hit(products.select(F.col("id").alias("_pid"), F.col("name").alias("_pname")))
    lines = items.join(p, items["product_id"] == p["_pid"], "left").select(
        "order_id",
        F.struct(
            F.col("id"),
            F.col("product_id"),
            F.col("quantity"),
            F.col("unit_price"),
            F.when(F.col("_hit"), F.col("_pname")).otherwise(F.lit("unknown")).alias("product_name"),
            R.line_subtotal("quantity", "unit_price").alias("subtotal"),
        ).alias("line"),
    )
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_list("line")).alias("items"))


def _items_or_empty() -> F.Column:
    return F.coalesce(F.col("items"), F.array().cast(T.ArrayType(ITEM_DOC)))


def orders_detail(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order as a document: its stored columns plus its sorted lines."""
    docs = item_documents(items, products)
    return orders.join(docs, orders["id"] == docs["order_id"], "left").select(
        "id", "user_id", "total", "status", "created_at", _items_or_empty().alias("items")
    )


def orders_lookup_detail(
    keys: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Order keys answered with the nested order document, or ``not_found``.

    Only the lines of looked-up orders are nested: the lines are semi-joined
    with the distinct requested ids before they are grouped.
    """
    k = parsed_keys(keys, "order").select("seq", "id")
    wanted = k.select(F.col("id").alias("order_id")).filter(F.col("order_id").isNotNull()).distinct()
    docs = item_documents(items.join(wanted, "order_id", "left_semi"), products)
    o = _hit(orders.select("id", "user_id", "total", "status"))
    found = F.col("_hit")
    return (
        k.join(o, "id", "left")
        .join(docs, F.col("id") == docs["order_id"], "left")
        .select(
            "seq",
            "id",
            _outcome().alias("outcome"),
            "user_id",
            "total",
            "status",
            F.when(found, _items_or_empty()).alias("items"),
        )
    )


def users_match_credentials(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Classify login attempts: missing_field, invalid_credentials or ok.

    Email and password must both equal a stored user's exactly. The matched
    account is the one with the smallest id; stored users are first reduced
    to one row per (email, password), so the join has no duplicate keys. That
    table is stored, so Spark can split the attempts on a hot account.
    """
    accounts = RunFolder(users.sparkSession, "users_match_credentials").store(
        users.filter(F.col("email").isNotNull() & F.col("password").isNotNull())
        .groupBy("email", "password")
        .agg(F.min(F.struct("id", "name", "role")).alias("_acct"))
        .withColumn("_hit", F.lit(True)),
        "accounts",
    )
    missing = R.is_blank("email") | R.is_blank("password")
    joined = attempts.join(accounts, ["email", "password"], "left")
    ok = ~missing & F.col("_hit").isNotNull()
    return joined.select(
        "seq",
        F.when(missing, F.lit("missing_field"))
        .when(ok, F.lit("ok"))
        .otherwise(F.lit("invalid_credentials"))
        .alias("outcome"),
        F.when(ok, F.col("_acct.id")).alias("user_id"),
        F.when(ok, F.col("_acct.name")).alias("name"),
        F.when(ok, F.col("email")).alias("email"),
        F.when(ok, F.col("_acct.role")).alias("role"),
    )


def user_order_history(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per user: orders, lines, quantity-weighted spend, first and last order time.

    Lines are reduced to one row per order before they meet the orders, and
    orders to one row per user before they meet the users, so every join is
    one-to-one and a user with many orders costs no skew.
    """
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        R.total_amount("quantity", "unit_price").alias("_spend"),
    )
    per_user = (
        orders.select("id", "user_id", "created_at")
        .join(per_order, F.col("id") == per_order["order_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce("_lines", F.lit(0))).alias("lines"),
            F.sum("_spend").alias("spend"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    return users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        R.to_double(F.coalesce("spend", F.lit(0))).alias("spend"),
        "first_order_at",
        "last_order_at",
    )


def product_sales_summary(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: lines, distinct orders, units and revenue, with the current price."""
    sales = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        R.total_amount("quantity", "unit_price").alias("revenue"),
    )
    return products.select(F.col("id").alias("product_id"), "price").join(
        sales, "product_id", "left"
    ).select(
        "product_id",
        "price",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        R.to_double(F.coalesce("revenue", F.lit(0))).alias("revenue"),
    )


def dedupe_items(items: DataFrame) -> DataFrame:
    """One row per line id; stored copies of a line are identical, so any copy will do.

    Duplicates are dropped map-side before the shuffle.
    """
    return items.dropDuplicates(["id"])


# ------------------------------------------------ SQL statements of the same results

PARSED_ID_SQL = r"TRY_CAST(regexp_extract(raw_id, '^\s*([+-]?[0-9]+)', 1) AS BIGINT)"

USERS_LIST_SQL = "SELECT id, name, email, role, created_at FROM shop_users"

PRODUCTS_LIST_SQL = (
    "SELECT id, name, description, price, stock, category, created_at FROM shop_products"
)

USERS_LOOKUP_SQL = f"""
WITH k AS (SELECT seq, {PARSED_ID_SQL} AS id FROM lookup_keys WHERE entity = 'user')
SELECT k.seq, k.id, CASE WHEN u.id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       u.name, u.email, u.role, u.created_at
FROM k LEFT JOIN shop_users u ON u.id = k.id
"""

PRODUCTS_LOOKUP_SQL = f"""
WITH k AS (SELECT seq, {PARSED_ID_SQL} AS id FROM lookup_keys WHERE entity = 'product')
SELECT k.seq, k.id, CASE WHEN p.id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       p.name, p.description, p.price, p.stock, p.category
FROM k LEFT JOIN shop_products p ON p.id = k.id
"""

LOOKUP_RESOLVE_SQL = f"""
WITH k AS (SELECT seq, entity, {PARSED_ID_SQL} AS id FROM lookup_keys),
known AS (SELECT 'user' AS entity, id FROM shop_users
          UNION ALL SELECT 'product', id FROM shop_products
          UNION ALL SELECT 'order', id FROM shop_orders)
SELECT k.seq, k.entity, k.id,
       CASE WHEN EXISTS (SELECT 1 FROM known WHERE known.entity = k.entity AND known.id = k.id)
            THEN 'ok' ELSE 'not_found' END AS outcome
FROM k
"""

ORDERS_LIST_SQL = """
SELECT o.id, o.user_id, o.total, o.status, o.created_at,
       CASE WHEN u.id IS NULL THEN 'unknown' ELSE u.name END AS user_name
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id
"""

USERS_MATCH_CREDENTIALS_SQL = """
WITH m AS (
  SELECT a.seq, min(u.id) AS user_id
  FROM login_attempts a JOIN shop_users u ON u.email = a.email AND u.password = a.password
  GROUP BY a.seq)
SELECT a.seq,
       CASE WHEN a.email IS NULL OR a.email = '' OR a.password IS NULL OR a.password = ''
              THEN 'missing_field'
            WHEN m.user_id IS NOT NULL THEN 'ok' ELSE 'invalid_credentials' END AS outcome,
       CASE WHEN a.email <> '' AND a.password <> '' THEN m.user_id END AS user_id,
       CASE WHEN a.email <> '' AND a.password <> '' THEN u.name END AS name,
       CASE WHEN a.email <> '' AND a.password <> '' THEN u.email END AS email,
       CASE WHEN a.email <> '' AND a.password <> '' THEN u.role END AS role
FROM login_attempts a LEFT JOIN m ON m.seq = a.seq LEFT JOIN shop_users u ON u.id = m.user_id
"""

USER_ORDER_HISTORY_SQL = """
WITH per_order AS (
  SELECT order_id, count(*) AS lines,
         sum(quantity * CAST(unit_price AS DECIMAL(18,4))) AS spend
  FROM order_items GROUP BY order_id),
per_user AS (
  SELECT o.user_id, count(*) AS orders, sum(coalesce(p.lines, 0)) AS lines,
         sum(p.spend) AS spend, min(o.created_at) AS first_order_at,
         max(o.created_at) AS last_order_at
  FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.id GROUP BY o.user_id)
SELECT u.id AS user_id, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(p.spend, 0) AS DOUBLE) AS spend, p.first_order_at, p.last_order_at
FROM shop_users u LEFT JOIN per_user p ON p.user_id = u.id
"""

PRODUCT_SALES_SUMMARY_SQL = """
WITH s AS (
  SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
         sum(quantity) AS units,
         sum(quantity * CAST(unit_price AS DECIMAL(18,4))) AS revenue
  FROM order_items GROUP BY product_id)
SELECT p.id AS product_id, p.price, CAST(coalesce(s.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(s.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(coalesce(s.revenue, 0) AS DOUBLE) AS revenue
FROM shop_products p LEFT JOIN s ON s.product_id = p.id
"""

ORDER_ITEMS_DEDUPE_SQL = "SELECT DISTINCT id, order_id, product_id, quantity, unit_price FROM order_items"
