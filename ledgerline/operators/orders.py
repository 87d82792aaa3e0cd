"""Order placement and the order-related repairs.

Placement follows the shop: a request needs a user id (not NULL or 0) and a
non-empty list of lines; the user must exist; every line's product must
exist, and one bad line rejects the whole order. Accepted orders are priced
at the products' current prices and, as the shop does, their total ignores
quantity. Stock is neither read nor changed. The corrected forms
(quantity-weighted totals, stock decrement, stock admission) are separate
functions, as the shop's specification asks for them.

The lines of all requests are exploded once (``posexplode`` keeps list
position) and priced by a join with the catalog; both the per-request
verdict and the new order lines come from that one priced table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions import ids as I
from ledgerline.functions import rules as R
from ledgerline.functions.prefix import exclusive_prefix_sums
from ledgerline.operators.audits import order_line_sums
from ledgerline.sources.workspace import materialize, run_dir


def request_lines(requests: DataFrame) -> DataFrame:
    """One row per line of each request: ``seq, pos, product_id, quantity``."""
    return requests.select("seq", F.posexplode("items").alias("pos", "line")).select(
        "seq", "pos", F.col("line.product_id").alias("product_id"), F.col("line.quantity").alias("quantity")
    )


def priced_lines(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Request lines with the current price and whether the product exists."""
    p = products.select(
        F.col("id").alias("product_id"), F.col("price").alias("unit_price"), F.lit(True).alias("_known")
    )
    return request_lines(requests).join(p, "product_id", "left").withColumn(
        "known", F.coalesce("_known", F.lit(False))
    ).drop("_known")


def placement_verdicts(
    requests: DataFrame, users: DataFrame, lines: DataFrame
) -> DataFrame:
    """``seq, outcome, bad_product_id`` and the line aggregates of each request.

    outcome is missing_field, unknown_user, unknown_product or ok, in that
    order of precedence.
    """
    per_request = lines.groupBy("seq").agg(
        F.min(F.when(~F.col("known"), F.struct("pos", "product_id"))).alias("_first_bad"),
        F.sum(F.coalesce(R.money("unit_price"), F.lit(0))).alias("_flat_total"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("_units"),
        F.min("quantity").alias("_min_qty"),
        F.count_if(F.col("quantity").isNull()).alias("_null_qty"),
        F.count(F.lit(1)).alias("_n_lines"),
    )
    u = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user"))
    missing = (
        F.col("user_id").isNull()
        | (F.col("user_id") == 0)
        | F.col("items").isNull()
        | (F.size("items") == 0)
    )
    outcome = (
        F.when(missing, F.lit("missing_field"))
        .when(F.col("_user").isNull(), F.lit("unknown_user"))
        .when(F.col("_first_bad").isNotNull(), F.lit("unknown_product"))
        .otherwise(F.lit("ok"))
    )
    return (
        requests.select("seq", "user_id", "items", "received_at")
        .join(u, "user_id", "left")
        .join(per_request, "seq", "left")
        .select(
            "seq",
            "user_id",
            "received_at",
            outcome.alias("outcome"),
            F.when(outcome == "unknown_product", F.col("_first_bad.product_id")).alias("bad_product_id"),
            "_flat_total",
            "_min_qty",
            "_null_qty",
            "_n_lines",
        )
    )


@dataclass(frozen=True)
class Placement:
    """Outcomes per request and the order and line rows to append."""

    outcomes: DataFrame
    new_orders: DataFrame
    new_items: DataFrame
    orders_last_id: int
    items_last_id: int


def place_orders(
    users: DataFrame,
    products: DataFrame,
    requests: DataFrame,
    counters: DataFrame,
) -> Placement:
    """Apply order requests as the shop does.

    The k-th ok request gets order id ``last + k`` (orders counter) and its
    lines get line ids by (seq, list position) after the order_items counter.
    The priced lines and the verdicts are stored once in the shared folder,
    because the verdicts, the id assignment and the new lines all read them.
    """
    work = run_dir(requests.sparkSession, "order_placement")
    lines = materialize(priced_lines(requests, products), f"{work}/lines")
    ok = F.col("outcome") == "ok"
    counts = Observation("accepted-orders")
    verdicts = materialize(
        placement_verdicts(requests, users, lines).observe(
            counts,
            F.count_if(ok).alias("orders"),
            F.coalesce(F.sum(F.when(ok, F.col("_n_lines"))), F.lit(0)).alias("lines"),
        ),
        f"{work}/verdicts",
    )
    n_ok, n_lines = counts.get["orders"], counts.get["lines"]
    accepted = verdicts.filter(ok)
    orders_last = I.counter_value(counters, "orders")
    numbered = materialize(
        I.assign_dense_ids(accepted.select("seq"), ["seq"], orders_last, "order_id", n_rows=n_ok),
        f"{work}/order_ids",
    )
    outcomes = verdicts.join(numbered, "seq", "left").select(
        "seq",
        "outcome",
        "bad_product_id",
        "order_id",
        R.to_double(F.when(F.col("outcome") == "ok", F.col("_flat_total"))).alias("total"),
        "user_id",
        "received_at",
    )
    new_orders = outcomes.filter(F.col("outcome") == "ok").select(
        F.col("order_id").alias("id"),
        "user_id",
        "total",
        F.lit("pending").alias("status"),
        F.col("received_at").alias("created_at"),
    )
    accepted_lines = lines.join(numbered, "seq", "inner")
    items_last = I.counter_value(counters, "order_items")
    new_items = I.assign_dense_ids(
        accepted_lines, ["seq", "pos"], items_last, "id", n_rows=n_lines
    ).select("id", "order_id", "product_id", "quantity", "unit_price")
    return Placement(
        outcomes=outcomes.select("seq", "outcome", "bad_product_id", "order_id", "total"),
        new_orders=new_orders,
        new_items=new_items,
        orders_last_id=orders_last + n_ok,
        items_last_id=items_last + n_lines,
    )


def accepted_lines(users: DataFrame, products: DataFrame, requests: DataFrame) -> DataFrame:
    """The lines of the requests the shop would accept (no ids needed)."""
    lines = priced_lines(requests, products)
    ok = placement_verdicts(requests, users, lines).filter(F.col("outcome") == "ok").select("seq")
    return lines.join(ok, "seq", "left_semi")


def weighted_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with total = exact sum of quantity * unit_price over their lines.

    An order with no lines, or whose lines all have a NULL factor, keeps its
    stored total.
    """
    sums = order_line_sums(items)
    return orders.join(sums, orders["id"] == sums["order_id"], "left").select(
        "id",
        "user_id",
        F.coalesce(R.to_double(F.col("computed")), F.col("total")).alias("total"),
        "status",
        "created_at",
    )


def decrement_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products with stock lowered by the ordered units; NULL stock stays NULL."""
    sold = lines.groupBy("product_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("_sold"))
    return products.join(sold, products["id"] == sold["product_id"], "left").select(
        "id",
        "name",
        "description",
        "price",
        (F.col("stock") - F.coalesce("_sold", F.lit(0))).alias("stock"),
        "category",
        "created_at",
    )


ORDERS_TOTAL_WEIGHTED_SQL = """
WITH s AS (SELECT order_id, sum(quantity * CAST(unit_price AS DECIMAL(18,4))) AS computed
           FROM order_items GROUP BY order_id)
SELECT o.id, o.user_id, coalesce(CAST(s.computed AS DOUBLE), o.total) AS total, o.status,
       o.created_at
FROM shop_orders o LEFT JOIN s ON s.order_id = o.id
"""

_PLACEMENT_SQL = """
WITH l AS (
  SELECT seq, pos, items[pos].product_id AS product_id, items[pos].quantity AS quantity
  FROM (SELECT seq, items, unnest(range(1, len(items) + 1)) AS pos
        FROM order_requests WHERE items IS NOT NULL)),
p AS (SELECT l.*, pr.price, pr.id IS NOT NULL AS known
      FROM l LEFT JOIN shop_products pr ON pr.id = l.product_id),
agg AS (SELECT seq, min(CASE WHEN NOT known THEN pos END) AS bad_pos,
               sum(coalesce(CAST(price AS DECIMAL(18,4)), 0)) AS flat
        FROM p GROUP BY seq),
v AS (
  SELECT r.seq, r.items, a.bad_pos, a.flat,
         CASE WHEN r.user_id IS NULL OR r.user_id = 0 OR r.items IS NULL OR len(r.items) = 0
                THEN 'missing_field'
              WHEN NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = r.user_id)
                THEN 'unknown_user'
              WHEN a.bad_pos IS NOT NULL THEN 'unknown_product'
              ELSE 'ok' END AS outcome
  FROM order_requests r LEFT JOIN agg a ON a.seq = r.seq),
n AS (SELECT seq, (SELECT coalesce(max(last_id), 0) FROM id_counters WHERE table_name = 'orders')
                  + row_number() OVER (ORDER BY seq) AS order_id
      FROM v WHERE outcome = 'ok')
"""

ORDERS_PLACE_SQL = _PLACEMENT_SQL + """
SELECT v.seq, v.outcome,
       CASE WHEN v.outcome = 'unknown_product' THEN v.items[v.bad_pos].product_id END
         AS bad_product_id,
       CAST(n.order_id AS BIGINT) AS order_id,
       CASE WHEN v.outcome = 'ok' THEN CAST(v.flat AS DOUBLE) END AS total
FROM v LEFT JOIN n ON n.seq = v.seq
"""

ORDERS_PLACE_ITEMS_SQL = _PLACEMENT_SQL + """
SELECT CAST((SELECT coalesce(max(last_id), 0) FROM id_counters WHERE table_name = 'order_items')
            + row_number() OVER (ORDER BY p.seq, p.pos) AS BIGINT) AS id,
       CAST(n.order_id AS BIGINT) AS order_id, p.product_id, p.quantity, p.price AS unit_price
FROM p JOIN n ON n.seq = p.seq
"""

STOCK_DECREMENT_SQL = _PLACEMENT_SQL.rstrip() + """,
sold AS (SELECT p.product_id, sum(coalesce(p.quantity, 0)) AS sold
           FROM p JOIN n ON n.seq = p.seq GROUP BY p.product_id)
SELECT pr.id, CAST(pr.stock - coalesce(s.sold, 0) AS BIGINT) AS stock
FROM shop_products pr LEFT JOIN sold s ON s.product_id = pr.id
"""


def request_retries(
    requests: DataFrame, window_hours: int = 72, rows_per_bucket: int = I.ROWS_PER_BUCKET
) -> DataFrame:
    """Order requests that re-send the body of a recent request from the same user.

    A request is a retry when a request with the same user_id and the same items
    list arrived before it, at most ``window_hours`` earlier (clients retry after
    timeouts, sometimes days later). Arrival time decides what came before, seq
    only between equal times. The latest earlier arrival per (user, body) is a
    keyed running maximum over buckets of time, so a user or body with very many
    requests never sits in one window partition, and no pairs are formed.
    """
    keyed = requests.filter(
        F.col("user_id").isNotNull() & F.col("items").isNotNull() & (F.size("items") > 0)
    ).select(
        "seq",
        "user_id",
        F.to_json("items").alias("_body"),
        "received_at",
        F.unix_micros("received_at").alias("_time"),
        F.struct("received_at", "seq").alias("_arrival"),
    )
    edges = I.bucket_edges(keyed, "_time", rows_per_bucket=rows_per_bucket)
    previous = exclusive_prefix_sums(
        I.bucketize(keyed, "_time", edges),
        ["user_id", "_body"],
        "_arrival",
        {"previous_received_at": "received_at"},
        single_bucket=not edges,
        how="max",
    )
    gap = F.unix_micros("received_at") - F.unix_micros("previous_received_at")
    return previous.filter(
        F.col("previous_received_at").isNotNull() & (gap <= F.lit(window_hours * 3600 * 1_000_000))
    ).select(
        "seq",
        "user_id",
        "received_at",
        "previous_received_at",
        (gap / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


ORDER_REQUEST_RETRIES_SQL = """
WITH r AS (
  SELECT seq, user_id, received_at,
         max(received_at) OVER (PARTITION BY user_id, to_json(items) ORDER BY received_at, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_received_at
  FROM order_requests
  WHERE user_id IS NOT NULL AND items IS NOT NULL AND len(items) > 0)
SELECT seq, user_id, received_at, previous_received_at,
       (epoch_us(received_at) - epoch_us(previous_received_at)) / 1000000.0 AS gap_seconds
FROM r
WHERE previous_received_at IS NOT NULL
  AND epoch_us(received_at) - epoch_us(previous_received_at) <= 259200000000
"""
