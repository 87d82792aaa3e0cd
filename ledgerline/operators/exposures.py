"""Finding the logged requests that ran into a known bug of the shop.

The shop answers some requests otherwise than its specification demands. Each
such fault has a code in its bug catalogue, and the request logs show how often
customers met it. Requests are judged against the stored tables; an empty text
counts as missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.operators.orders import request_lines

#: The codes of the bug catalogue that requests can expose, with what goes wrong.
BUGS = {
    "BUG-001": "an account is opened with a malformed email",
    "BUG-002": "an account is opened with a short password",
    "BUG-005": "a login with wrong credentials",
    "BUG-006": "a lookup of an unknown user",
    "BUG-007": "a lookup of an unknown product",
    "BUG-008": "a product is created without a positive price",
    "BUG-009": "a product is created without valid stock",
    "BUG-011": "a replacement of an unknown product",
    "BUG-012": "an order total ignores quantities",
    "BUG-014": "an order exceeds the stock",
    "BUG-016": "an order gets a status that does not exist",
}


def _tagged(requests: DataFrame, **found) -> DataFrame:
    """``seq, bug`` of each condition that holds; ``found`` maps codes, written BUG_001, to conditions."""
    codes = [F.when(holds, F.lit(code.replace("_", "-"))) for code, holds in found.items()]
    return requests.select("seq", F.explode(F.array_compact(F.array(*codes))).alias("bug"))


def _unknown(requests: DataFrame, table: DataFrame) -> DataFrame:
    """The requests whose typed id no row of ``table`` has."""
    return requests.withColumn("id", R.parse_id("raw_id")).join(table.select("id"), "id", "left_anti")


def registration_exposures(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """Accounts opened in spite of a malformed email or a short password.

    Only the first complete request of an email that no user has opens one.
    """
    complete = registrations.filter(
        ~(R.is_blank("name") | R.is_blank("email") | R.is_blank("password"))
    )
    opened = (
        complete.groupBy("email")
        .agg(F.min(F.struct("seq", "password")).alias("first"))
        .join(users.select("email"), "email", "left_anti")
        .select("email", "first.*")
    )
    return _tagged(
        opened, BUG_001=R.email_malformed("email"), BUG_002=R.password_short("password")
    )


def order_exposures(users: DataFrame, products: DataFrame, requests: DataFrame) -> DataFrame:
    """Acceptable orders whose total ignores quantities or whose lines exceed the stock."""
    p = products.select(
        F.col("id").alias("product_id"),
        F.coalesce(F.col("price").try_cast(R.AMOUNT_TYPE), F.lit(0)).alias("price"),
        F.coalesce("stock", F.lit(0)).alias("stock"),
        F.lit(True).alias("known"),
    )
    quantity = F.coalesce("quantity", F.lit(0))
    judged = (
        request_lines(requests)
        .join(p, "product_id", "left")
        .groupBy("seq")
        .agg(
            F.count_if(F.col("known").isNull()).alias("unknown"),
            (F.sum("price") != F.sum(quantity * F.col("price"))).alias("differs"),
            F.max(quantity > F.col("stock")).alias("exceeds"),
        )
        .filter(F.col("unknown") == 0)
    )
    known_user = (
        requests.filter(F.col("user_id") != 0)
        .select("seq", "user_id")
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    )
    return _tagged(
        judged.join(known_user, "seq"), BUG_012=F.col("differs"), BUG_014=F.col("exceeds")
    )


def bug_exposures(
    users: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    registrations: DataFrame,
    logins: DataFrame,
    lookups: DataFrame,
    product_changes: DataFrame,
    order_requests: DataFrame,
    status_changes: DataFrame,
) -> DataFrame:
    """``seq, bug``: one row per request and bug that it exposes."""
    always = F.lit(True)
    refused = logins.filter(~(R.is_blank("email") | R.is_blank("password"))).join(
        users.select("email", "password"), ["email", "password"], "left_anti"
    )
    creates = product_changes.filter(
        (F.col("action") == "create") & ~R.is_blank("name") & F.col("has_price")
    )
    replaces = product_changes.filter(F.col("action") == "replace")
    invented = (
        status_changes.filter(~R.is_blank("status") & R.status_invalid("status"))
        .withColumn("id", R.parse_id("raw_id"))
        .join(orders.select("id"), "id", "left_semi")
    )
    return reduce(
        DataFrame.unionByName,
        [
            registration_exposures(users, registrations),
            _tagged(refused, BUG_005=always),
            _tagged(_unknown(lookups.filter(F.col("entity") == "user"), users), BUG_006=always),
            _tagged(_unknown(lookups.filter(F.col("entity") == "product"), products), BUG_007=always),
            _tagged(
                creates,
                BUG_008=~F.coalesce(F.col("price") > 0, F.lit(False)),
                BUG_009=R.stock_invalid("stock"),
            ),
            _tagged(_unknown(replaces, products), BUG_011=always),
            order_exposures(users, products, order_requests),
            _tagged(invented, BUG_016=always),
        ],
    )


def exposure_summary(exposures: DataFrame) -> DataFrame:
    """``bug, meaning, requests, first_seq`` of every catalogued bug, met or not."""
    met = exposures.groupBy("bug").agg(
        F.count(F.lit(1)).alias("requests"), F.min("seq").alias("first_seq")
    )
    bugs = exposures.sparkSession.createDataFrame(list(BUGS.items()), "bug string, meaning string")
    return bugs.join(met, "bug", "left").select(
        "bug", "meaning", F.coalesce("requests", F.lit(0)).alias("requests"), "first_seq"
    )


BUG_EXPOSURES_SQL = r"""
WITH ids AS (
  SELECT seq, entity, TRY_CAST(regexp_extract(raw_id, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS id
  FROM (SELECT seq, entity, raw_id FROM lookup_keys
        UNION ALL SELECT seq, action, raw_id FROM product_changes
        UNION ALL SELECT seq, 'status', raw_id FROM status_changes)),
opened AS (
  SELECT * FROM registrations WHERE name <> '' AND email <> '' AND password <> ''
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1),
fresh AS (SELECT * FROM opened o
          WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.email = o.email)),
line AS (SELECT seq, user_id, unnest(items) AS item FROM order_requests),
placed AS (
  SELECT l.seq, sum(coalesce(CAST(p.price AS DECIMAL(18,4)), 0)) AS flat,
         sum(coalesce(l.item.quantity * CAST(p.price AS DECIMAL(18,4)), 0)) AS weighted,
         bool_or(coalesce(l.item.quantity, 0) > coalesce(p.stock, 0)) AS exceeds
  FROM line l LEFT JOIN shop_products p ON p.id = l.item.product_id
  WHERE l.user_id <> 0 AND l.user_id IN (SELECT id FROM shop_users)
  GROUP BY l.seq HAVING count(*) = count(p.id))
SELECT seq, 'BUG-001' AS bug FROM fresh WHERE email NOT LIKE '%@%.%'
UNION ALL SELECT seq, 'BUG-002' FROM fresh WHERE length(password) < 8
UNION ALL SELECT seq, 'BUG-005' FROM login_attempts a WHERE email <> '' AND password <> ''
  AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.email = a.email AND u.password = a.password)
UNION ALL SELECT seq, 'BUG-006' FROM ids WHERE entity = 'user'
  AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = ids.id)
UNION ALL SELECT seq, 'BUG-007' FROM ids WHERE entity = 'product'
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = ids.id)
UNION ALL SELECT seq, 'BUG-008' FROM product_changes
  WHERE action = 'create' AND name <> '' AND has_price AND NOT coalesce(price > 0, false)
UNION ALL SELECT seq, 'BUG-009' FROM product_changes
  WHERE action = 'create' AND name <> '' AND has_price AND NOT coalesce(stock >= 0, false)
UNION ALL SELECT seq, 'BUG-011' FROM ids WHERE entity = 'replace'
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = ids.id)
UNION ALL SELECT seq, 'BUG-012' FROM placed WHERE flat <> weighted
UNION ALL SELECT seq, 'BUG-014' FROM placed WHERE exceeds
UNION ALL SELECT s.seq, 'BUG-016' FROM status_changes s JOIN ids ON ids.seq = s.seq AND entity = 'status'
  WHERE s.status <> ''
  AND s.status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
  AND ids.id IN (SELECT id FROM shop_orders)
"""
