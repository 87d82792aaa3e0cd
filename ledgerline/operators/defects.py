"""When bad data came in: the shop's defect counts day by day while its logs are applied."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import ids as I
from ledgerline.functions import rules as R
from ledgerline.operators.audits import HEALTH_COLUMNS, health_indicators
from ledgerline.operators.catalog import product_lifetimes, product_states
from ledgerline.operators.replay import BEFORE_ALL, latest_event_before
from ledgerline.operators.sales import utc_day
from ledgerline.sources.tables import Shop
from ledgerline.sources.workspace import RunFolder


def _turns(states: DataFrame, key: str, days: DataFrame, rows_per_bucket: int) -> DataFrame:
    """``states`` as rows that a day gains (``weight`` 1) and loses (-1).

    Every state after the stored one replaces the one before it, on the day its request came in.
    """
    values = [c for c in states.columns if c not in (key, "seq")]
    events = states.select(key, "seq", F.struct("seq", *values).alias("ev"))
    later = states.filter(F.col("seq") > BEFORE_ALL)
    edges = I.bucket_edges(states, "seq", rows_per_bucket)
    before = latest_event_before(later.select(key, "seq"), events, key, edges).filter("_event IS NOT NULL")
    gained = later.select("seq", *values, F.lit(1).alias("weight"))
    lost = before.select("seq", *[F.col(f"_event.{v}").alias(v) for v in values], F.lit(-1).alias("weight"))
    return gained.unionByName(lost).join(days, "seq")


def defects_daily(
    shop: Shop,
    registrations: DataFrame,
    product_changes: DataFrame,
    order_requests: DataFrame,
    status_changes: DataFrame,
    answers: DataFrame,
    rows_per_bucket: int = I.ROWS_PER_BUCKET,
) -> DataFrame:
    """``day`` and the health summary's counts at the end of each day; no rows without requests.

    ``answers`` (log, seq, outcome, new_id) tells what the shop did with each request.
    Seq decides what a request changes; the day it was received, when that counts.
    """
    run = RunFolder(answers.sparkSession, "defects_daily")
    logs = [registrations, product_changes, order_requests, status_changes]
    received = reduce(DataFrame.unionByName, [log.select(utc_day("received_at").alias("day")) for log in logs])
    first, last = received.agg(F.min("day"), F.max("day")).first()
    stored = [F.lit(1).alias("weight"), F.lit(first).cast("date").alias("day")]

    def applied(log: str) -> DataFrame:
        return answers.filter((F.col("log") == log) & (F.col("outcome") == "ok")).select("seq", "new_id")

    def days(*logs: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, [log.select("seq", utc_day("received_at").alias("day")) for log in logs])

    users = shop.users.select("email", "password", *stored).unionByName(
        registrations.join(applied("registrations"), "seq", "left_semi").select(
            "email", "password", F.lit(1).alias("weight"), utc_day("received_at").alias("day")
        )
    )

    created = applied("product_changes").filter("new_id IS NOT NULL").withColumnRenamed("new_id", "product_id")
    lifetimes = product_lifetimes(shop.products, created, product_changes, run)
    catalog = run.store(product_states(lifetimes, product_changes), "product_states")
    products = shop.products.select("price", "stock", *stored).unionByName(
        _turns(catalog, "product_id", days(product_changes), rows_per_bucket)
        .filter("exists")
        .select("price", "stock", "weight", "day")
    )

    statuses = run.store(
        shop.orders.select(F.col("id").alias("order_id"), F.lit(BEFORE_ALL).cast("bigint").alias("seq"), "status")
        .unionByName(
            applied("order_requests").select(F.col("new_id").alias("order_id"), "seq", F.lit("pending").alias("status"))
        )
        .unionByName(
            status_changes.join(applied("status_changes"), "seq", "left_semi").select(
                R.parse_id("raw_id").alias("order_id"), "seq", "status"
            )
        ),
        "order_states",
    )
    orders = shop.orders.select("status", *stored).unionByName(
        _turns(statuses, "order_id", days(order_requests, status_changes), rows_per_bucket).select(
            "status", "weight", "day"
        )
    )

    changed = (
        health_indicators(users, products, orders, "day", "weight")
        .groupBy("day")
        .agg(*[F.sum(F.col(c) * F.col("weight")).alias(c) for c in HEALTH_COLUMNS])
    )
    calendar = answers.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    )
    # One row per day: few enough for one task however large the shop is.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changed, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in HEALTH_COLUMNS]
    )
