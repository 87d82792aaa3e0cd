"""Whole-database JSON snapshot documents: parsing, typed tables, audits, merging.

A snapshot is one JSON document per row (``file_name``, ``body``) holding the
arrays ``users``, ``products``, ``orders``, ``order_items`` and an object
``_counters``. Bodies are parsed with ``from_json`` against a fixed schema;
every scalar field is first read as text, so one odd value (a price written as
``"25.99"``, a counter that is not a number) cannot void the whole document,
and is then cast leniently (``try_cast``: what does not parse is NULL). A
body that is not valid JSON lands in the corrupt-record column and is
quarantined by file name.

Each document is parsed inside one task; the work spreads over documents, so
it scales with their number. Per-document counts use higher-order functions
on the parsed arrays, with no explode and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import rules as R
from ledgerline.sources.workspace import materialize, run_dir

_TEXT = T.StringType()


def _text_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _TEXT) for n in names])


USER_FIELDS = ("id", "name", "email", "password", "role", "created_at")
PRODUCT_FIELDS = ("id", "name", "description", "price", "stock", "category", "created_at")
ORDER_FIELDS = ("id", "user_id", "total", "status", "created_at")
ITEM_FIELDS = ("id", "order_id", "product_id", "quantity", "unit_price")

# Array elements stay text at first, so an odd one costs only itself.
DOCUMENT = T.StructType(
    [
        T.StructField("users", T.ArrayType(_TEXT)),
        T.StructField("products", T.ArrayType(_TEXT)),
        T.StructField("orders", T.ArrayType(_TEXT)),
        T.StructField("order_items", T.ArrayType(_TEXT)),
        T.StructField("_counters", T.MapType(_TEXT, _TEXT)),
    ]
)

# Target type of each typed column; text columns are kept exactly.
_TYPES = {
    "id": "bigint",
    "user_id": "bigint",
    "order_id": "bigint",
    "product_id": "bigint",
    "quantity": "bigint",
    "stock": "bigint",
    "price": "double",
    "total": "double",
    "unit_price": "double",
    "created_at": "timestamp",
}

# A decimal number as JSON or a text field spells it.
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

TABLE_FIELDS = {
    "users": USER_FIELDS,
    "products": PRODUCT_FIELDS,
    "orders": ORDER_FIELDS,
    "order_items": ITEM_FIELDS,
}


def parse_documents(snapshots: DataFrame) -> DataFrame:
    """``file_name, doc, valid``: each body parsed against the fixed schema.

    A valid body is one JSON object and nothing after it. It is read as the only
    element of an array, where text that follows the object is an error. An array
    element that is no object is NULL.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(DOCUMENT), strict)
    parsed = snapshots.select("file_name", "body", read.alias("_read")).select(
        "file_name",
        F.get("_read", F.lit(0)).alias("_doc"),
        F.coalesce(
            (F.size("_read") == 1)
            & F.get("_read", F.lit(0)).isNotNull()
            & F.col("body").rlike(r"^\s*\{"),
            F.lit(False),
        ).alias("valid"),
    )

    def rows(table: str) -> Column:
        element = _text_struct(*TABLE_FIELDS[table])
        read = lambda e: F.when(e.rlike(r"^\s*\{"), F.from_json(e, element))
        return F.transform(F.col(f"_doc.{table}"), read).alias(table)

    doc = F.struct(*[rows(t) for t in TABLE_FIELDS], F.col("_doc._counters").alias("_counters"))
    return parsed.select("file_name", doc.alias("doc"), "valid")


def invalid_documents(parsed: DataFrame) -> DataFrame:
    """File names of the bodies that are not valid JSON."""
    return parsed.filter(~F.col("valid")).select("file_name")


def _typed(field: str, c: Column) -> Column:
    """A field as its column's type; text that does not spell such a value is NULL."""
    t = _TYPES.get(field)
    if t in ("double", "bigint"):
        number = F.when(c.rlike(_NUMBER), c)
        if t == "double":
            return number.try_cast("double")
        exact = number.try_cast("decimal(38,10)")
        return F.when(exact == F.floor(exact), exact).try_cast("bigint")
    return c.try_cast(t) if t else c


def table_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The typed rows of one array of every valid document, tagged with ``file_name``.

    An element that is no object gives a row of NULLs.
    """
    fields = TABLE_FIELDS[table]
    rows = parsed.filter("valid").select("file_name", F.explode(f"doc.{table}").alias("r"))
    return rows.select("file_name", *[_typed(f, F.col(f"r.{f}")).alias(f) for f in fields])


def counters(parsed: DataFrame) -> DataFrame:
    """``file_name, table_name, last_id`` from each valid document's ``_counters``."""
    return parsed.filter("valid").select(
        "file_name", F.explode("doc._counters").alias("table_name", "_v")
    ).select("file_name", "table_name", _typed("id", F.col("_v")).alias("last_id"))


def import_summary(parsed: DataFrame) -> DataFrame:
    """Per valid document and shop table: rows in its array and its counter value."""
    per_table = F.array(
        *[
            F.struct(
                F.lit(t).alias("table_name"),
                R.size_or_zero(F.col(f"doc.{t}")).cast("bigint").alias("n_rows"),
                _typed("id", F.col("doc._counters")[t]).alias("last_id"),
            )
            for t in TABLE_FIELDS
        ]
    )
    return parsed.filter("valid").select("file_name", F.inline(per_table))


def _count(arr: str, pred) -> Column:
    return R.size_or_zero(F.filter(F.col(arr), pred)).cast("bigint")


def _total(arr: str) -> Column:
    return R.size_or_zero(F.col(arr)).cast("bigint")


def document_health(parsed: DataFrame) -> DataFrame:
    """Per valid document, the health summary counts over its own arrays."""
    def bad_email(u):
        return u["email"].isNotNull() & ~u["email"].like("%@%.%")

    def negative_price(p):
        return _typed("price", p["price"]) < 0

    def bad_stock(p):
        s = _typed("stock", p["stock"])
        return s.isNull() | (s < 0)

    def bad_status(o):
        return R.status_invalid(o["status"])

    return parsed.filter("valid").select(
        "file_name",
        _total("doc.users").alias("total_users"),
        _count("doc.users", bad_email).alias("invalid_emails"),
        _total("doc.products").alias("total_products"),
        _count("doc.products", negative_price).alias("negative_price_products"),
        _count("doc.products", bad_stock).alias("invalid_stock_products"),
        _total("doc.orders").alias("total_orders"),
        _count("doc.orders", bad_status).alias("invalid_status_orders"),
    )


@dataclass(frozen=True)
class Consolidated:
    id_map: DataFrame
    tables: dict
    counters: DataFrame


def consolidate(parsed: DataFrame) -> Consolidated:
    """Merge all valid documents into one set of tables with fresh, dense ids.

    For each table the distinct (file_name, old id) pairs are numbered 1, 2,
    ... in order of file name, then old id: a small per-file count table gives
    each file its offset, and a window per file numbers its ids (a file is one
    document, so that window holds one document's ids). References inside a
    file (orders to users, lines to orders and products) are rewritten through
    the same mapping; a reference that matches nothing in its file becomes
    NULL.
    """
    work = run_dir(parsed.sparkSession, "snapshot_consolidation")
    parsed = materialize(parsed.filter("valid").select("file_name", "doc"), f"{work}/documents").withColumn(
        "valid", F.lit(True)
    )
    rows = {t: table_rows(parsed, t).dropna("all", subset=list(TABLE_FIELDS[t])) for t in TABLE_FIELDS}
    # Every table's (file, old id) pairs in one pipeline: one dedupe, one small
    # per-(table, file) count table for the offsets, one numbering window.
    pairs = None
    for t in TABLE_FIELDS:
        ids = rows[t].select(F.lit(t).alias("table_name"), "file_name", F.col("id").alias("old_id"))
        pairs = ids if pairs is None else pairs.unionByName(ids)
    pairs = pairs.filter(F.col("old_id").isNotNull()).distinct()
    per_file = pairs.groupBy("table_name", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("table_name").orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_file.select(
        "table_name", "file_name", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("table_name", "file_name").orderBy("old_id")
    id_map = materialize(
        pairs.join(offsets, ["table_name", "file_name"]).select(
            "table_name",
            "file_name",
            "old_id",
            (F.col("_offset") + F.row_number().over(within)).cast("bigint").alias("new_id"),
        ),
        f"{work}/id_map",
    )

    def remap(df: DataFrame, col: str, table: str) -> DataFrame:
        m = id_map.filter(F.col("table_name") == table).select(
            "file_name", F.col("old_id").alias(col), F.col("new_id").alias("_new")
        )
        return df.join(m, ["file_name", col], "left").select(
            *[F.col("_new").alias(c) if c == col else F.col(c) for c in df.columns]
        )

    tables = {
        "users": remap(rows["users"], "id", "users"),
        "products": remap(rows["products"], "id", "products"),
        "orders": remap(remap(rows["orders"], "id", "orders"), "user_id", "users"),
        "order_items": remap(
            remap(remap(rows["order_items"], "id", "order_items"), "order_id", "orders"),
            "product_id",
            "products",
        ),
    }
    counters_df = id_map.groupBy("table_name").agg(F.max("new_id").alias("last_id"))
    return Consolidated(id_map=id_map, tables=tables, counters=counters_df)


# ------------------------------------------------ SQL statements of the same results

_VALID_DOCUMENTS = """
v AS (SELECT file_name, body FROM db_snapshots
      WHERE json_valid(body) AND json_type(body) = 'OBJECT')"""


def _elements(table: str) -> str:
    return (
        f"{table}_e AS (SELECT file_name, unnest(CAST(json_extract(body, '$.{table}') AS JSON[])) AS e "
        f"FROM v WHERE json_type(json_extract(body, '$.{table}')) = 'ARRAY')"
    )


SNAPSHOT_IMPORT_SQL = f"""
WITH {_VALID_DOCUMENTS},
t AS (SELECT * FROM (VALUES ('users'), ('products'), ('orders'), ('order_items')) AS x(table_name))
SELECT v.file_name, t.table_name,
       CAST(coalesce(json_array_length(json_extract(v.body, '$.' || t.table_name)), 0) AS BIGINT)
         AS n_rows,
       TRY_CAST(json_extract_string(v.body, '$._counters.' || t.table_name) AS BIGINT) AS last_id
FROM v, t
"""

SNAPSHOT_PRODUCTS_SQL = f"""
WITH {_VALID_DOCUMENTS}, {_elements('products')}
SELECT file_name,
       TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
       json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.description') AS description,
       TRY_CAST(json_extract_string(e, '$.price') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(e, '$.stock') AS BIGINT) AS stock,
       json_extract_string(e, '$.category') AS category,
       TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) AS created_at
FROM products_e
"""

AUDIT_SNAPSHOTS_SQL = f"""
WITH {_VALID_DOCUMENTS}, {_elements('users')}, {_elements('products')}, {_elements('orders')},
u AS (SELECT file_name, count(*) AS total_users,
             count(*) FILTER (WHERE json_extract_string(e, '$.email') IS NOT NULL
                              AND json_extract_string(e, '$.email') NOT LIKE '%@%.%') AS invalid_emails
      FROM users_e GROUP BY 1),
p AS (SELECT file_name, count(*) AS total_products,
             count(*) FILTER (WHERE TRY_CAST(json_extract_string(e, '$.price') AS DOUBLE) < 0)
               AS negative_price_products,
             count(*) FILTER (WHERE TRY_CAST(json_extract_string(e, '$.stock') AS BIGINT) IS NULL
                              OR TRY_CAST(json_extract_string(e, '$.stock') AS BIGINT) < 0)
               AS invalid_stock_products
      FROM products_e GROUP BY 1),
o AS (SELECT file_name, count(*) AS total_orders,
             count(*) FILTER (WHERE json_extract_string(e, '$.status') IS NOT NULL
                              AND json_extract_string(e, '$.status') NOT IN
                                  ('pending', 'processing', 'shipped', 'delivered', 'cancelled'))
               AS invalid_status_orders
      FROM orders_e GROUP BY 1)
SELECT v.file_name,
       CAST(coalesce(u.total_users, 0) AS BIGINT) AS total_users,
       CAST(coalesce(u.invalid_emails, 0) AS BIGINT) AS invalid_emails,
       CAST(coalesce(p.total_products, 0) AS BIGINT) AS total_products,
       CAST(coalesce(p.negative_price_products, 0) AS BIGINT) AS negative_price_products,
       CAST(coalesce(p.invalid_stock_products, 0) AS BIGINT) AS invalid_stock_products,
       CAST(coalesce(o.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(o.invalid_status_orders, 0) AS BIGINT) AS invalid_status_orders
FROM v LEFT JOIN u USING (file_name) LEFT JOIN p USING (file_name) LEFT JOIN o USING (file_name)
"""

SNAPSHOT_CONSOLIDATE_SQL = f"""
WITH {_VALID_DOCUMENTS}, {_elements('users')}, {_elements('products')}, {_elements('orders')},
     {_elements('order_items')},
pairs AS (
  SELECT DISTINCT * FROM (
    SELECT 'users' AS table_name, file_name, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS old_id FROM users_e
    UNION ALL SELECT 'products', file_name, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) FROM products_e
    UNION ALL SELECT 'orders', file_name, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) FROM orders_e
    UNION ALL SELECT 'order_items', file_name, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) FROM order_items_e)
  WHERE old_id IS NOT NULL)
SELECT table_name, file_name, old_id,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY file_name, old_id) AS BIGINT) AS new_id
FROM pairs
"""
