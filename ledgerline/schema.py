"""Fixed schemas of the shop tables, request logs and snapshot documents.

Every column is nullable so that defective rows load; the audits exist to find
them. Schemas are declared, never inferred.
"""

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

COUNTERS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_id", T.LongType()),
    ]
)

_SENT = [
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
]

REGISTRATIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("password", T.StringType()),
        *_SENT,
    ]
)

LOGIN_ATTEMPTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("password", T.StringType()),
        *_SENT,
    ]
)

PRODUCT_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("raw_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("has_price", T.BooleanType()),
        T.StructField("stock", T.LongType()),
        T.StructField("category", T.StringType()),
        *_SENT,
    ]
)

ORDER_LINE = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
    ]
)

ORDER_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("items", T.ArrayType(ORDER_LINE)),
        *_SENT,
    ]
)

STATUS_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("raw_id", T.StringType()),
        T.StructField("status", T.StringType()),
        *_SENT,
    ]
)

LOOKUP_KEYS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("raw_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DB_SNAPSHOTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("taken_at", T.TimestampType()),
    ]
)

# Table name on disk -> schema.
TABLES = {
    "shop_users": USERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "id_counters": COUNTERS,
    "registrations": REGISTRATIONS,
    "login_attempts": LOGIN_ATTEMPTS,
    "product_changes": PRODUCT_CHANGES,
    "order_requests": ORDER_REQUESTS,
    "status_changes": STATUS_CHANGES,
    "lookup_keys": LOOKUP_KEYS,
    "db_snapshots": DB_SNAPSHOTS,
}

# Names the shop itself uses for its four tables, in the counters table.
SHOP_TABLE_NAMES = ("users", "products", "orders", "order_items")
