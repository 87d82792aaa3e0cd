"""Reviewing what happened while the logs came in: suspicious orders and times without stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import ids as I
from ledgerline.functions import rules as R
from ledgerline.functions.prefix import exclusive_prefix_sums
from ledgerline.operators.orders import ORDERS_PLACE_SQL
from ledgerline.operators.replay import latest_event_before

#: The seq of what held before any log.
BEFORE_ALL = -(1 << 62)


def orders_after_failed_logins(
    orders: DataFrame, attempts: DataFrame, users: DataFrame, minutes: int = 60
) -> DataFrame:
    """Orders placed at most ``minutes`` after failed logins to the same account.

    ``orders`` has (seq, order_id, user_id, received_at). A failed attempt has an
    email and a password that no stored user has together; it concerns every user
    with that email. Attempts and orders meet in time bins as wide as the interval, so an
    order looks into two of them, and the attempts on a hot account are spread over its bins.
    """
    known = users.select("email", "password").distinct()
    failed = (
        attempts.where(~R.is_blank("email") & ~R.is_blank("password"))
        .join(known, ["email", "password"], "left_anti")
        .groupBy("email", "received_at")
        .agg(F.count("*").alias("failures"))
        .join(users.select("email", F.col("id").alias("user_id")), "email")
    )
    width = minutes * 60_000_000
    micros = F.unix_micros("received_at")
    tried = failed.select(
        "user_id", F.col("received_at").alias("failed_at"), "failures", F.floor(micros / width).alias("bin")
    )
    looking = orders.select(
        "seq", "order_id", "user_id", "received_at", F.explode(F.array(*[F.floor(micros / width) - k for k in (0, 1)])).alias("bin")
    )
    since = F.unix_micros("received_at") - F.unix_micros("failed_at")
    return (
        looking.join(tried, ["user_id", "bin"])
        .where(since.between(0, width))
        .groupBy("seq", "order_id", "user_id")
        .agg(F.sum("failures").alias("failures"), F.max("failed_at").alias("last_failure_at"))
    )


ORDERS_AFTER_FAILED_LOGINS_SQL = f"""
WITH placed AS ({ORDERS_PLACE_SQL}),
failed AS (
  SELECT u.id AS user_id, a.received_at FROM login_attempts a JOIN shop_users u ON u.email = a.email
  WHERE a.email <> '' AND a.password <> ''
    AND NOT EXISTS (SELECT 1 FROM shop_users k WHERE k.email = a.email AND k.password = a.password))
SELECT r.seq, p.order_id, r.user_id, count(*) AS failures, max(f.received_at) AS last_failure_at
FROM placed p JOIN order_requests r ON r.seq = p.seq JOIN failed f ON f.user_id = r.user_id
WHERE p.outcome = 'ok' AND f.received_at BETWEEN r.received_at - INTERVAL 60 MINUTE AND r.received_at
GROUP BY r.seq, p.order_id, r.user_id
"""


def product_stockouts(
    products: DataFrame, changes: DataFrame, requests: DataFrame, answers: DataFrame,
    rows_per_bucket: int = I.ROWS_PER_BUCKET,
) -> DataFrame:
    """The periods in which each product existed without stock, and the orders taken meanwhile.

    ``answers`` (log, seq, outcome, new_id) tells which requests of the two logs were
    applied. A period begins and ends where a product's state differs from the one
    before; every such look back is an as-of join in buckets of seq, so a product with very
    many changes or orders is dealt over many tasks.
    """
    applied = answers.where("outcome = 'ok'").select("log", "seq", "new_id")
    empty = F.coalesce(F.col("stock") <= 0, F.lit(True))
    stored = products.select(
        F.col("id").alias("product_id"), F.lit(BEFORE_ALL).alias("seq"), F.lit(None).cast("timestamp").alias("at"), empty.alias("out")
    )
    changed = changes.join(applied.where("log = 'product_changes'"), "seq").select(
        F.coalesce("new_id", R.parse_id("raw_id")).alias("product_id"),
        "seq",
        F.col("received_at").alias("at"),
        ((F.col("action") != "delete") & empty).alias("out"),
    )
    states = stored.unionByName(changed)
    lines = (
        requests.join(applied.where("log = 'order_requests'").select("seq"), "seq", "left_semi")
        .select("seq", F.explode(F.array_distinct(F.transform("items", lambda i: i["product_id"]))).alias("product_id"))
    )
    edges = I.bucket_edges(lines.select("seq").unionByName(changed.select("seq")), "seq", rows_per_bucket)

    def events(rows: DataFrame) -> DataFrame:
        return rows.select("product_id", "seq", F.struct("seq", "at", "out").alias("ev"))

    turns = latest_event_before(states, events(states), "product_id", edges).where(
        F.col("out") != F.coalesce("_event.out", F.lit(False))
    ).select("product_id", "seq", "at", "out")
    begun = turns.where("out")
    ended = latest_event_before(turns.where("NOT out"), events(begun), "product_id", edges).select(
        "product_id",
        F.col("_event.seq").alias("from_seq"),
        F.col("seq").alias("to_seq"),
        F.col("at").alias("to_at"),
    )
    orders = (
        latest_event_before(lines, events(turns), "product_id", edges)
        .where("_event.out")
        .groupBy("product_id", F.col("_event.seq").alias("from_seq"))
        .agg(F.count("*").alias("orders"))
    )
    numbered = exclusive_prefix_sums(
        I.bucketize(begun, "seq", edges).withColumn("one", F.lit(1)),
        "product_id", "seq", {"earlier": "one"}, single_bucket=not edges,
    ).select("product_id", F.col("seq").alias("from_seq"), F.col("at").alias("from_at"), "earlier")
    return (
        numbered.join(ended, ["product_id", "from_seq"], "left")
        .join(orders, ["product_id", "from_seq"], "left")
        .select(
            "product_id",
            (F.col("earlier") + 1).cast("bigint").alias("period"),
            F.when(F.col("from_seq") > BEFORE_ALL, F.col("from_seq")).alias("from_seq"),
            "to_seq",
            "from_at",
            "to_at",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        )
    )
