"""Streaming jobs over the request logs.

Each job reads its log as a stream, applies the matching batch operator to
every micro-batch with the state earlier micro-batches left behind, and
writes per-micro-batch outputs through ``BatchLog`` (exactly once across
restarts). When the stream has been drained the job returns its final result,
which equals the batch job over the whole log.

``source`` lets a caller stream from another folder of Parquet files (for
example one file per arrival period); by default the log table of ``folder``
is streamed. ``root`` is where outputs and the stream checkpoint live; by
default a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.functions import ids as I
from ledgerline.functions import rules as R
from ledgerline.functions.prefix import exclusive_prefix_max
from ledgerline.operators import changes as C
from ledgerline.operators import orders as O
from ledgerline.operators.stock import check_stock
from ledgerline.sources.tables import read_shop
from ledgerline.sources.workspace import run_dir
from ledgerline.streaming.runner import (
    BatchLog,
    folder_stream,
    guard_seq_order,
    run_batches,
    table_stream,
)

COUNTERS = "table_name string, last_id bigint"


def _source(spark, folder, name, source, max_files):
    if source is None:
        return table_stream(spark, folder, name, max_files)
    return folder_stream(spark, source, S.TABLES[name], max_files)


def _root(spark, job, root):
    return root or run_dir(spark, job)


# ------------------------------------------------------------ registrations

ACCOUNTS = "id bigint, name string, email string, password string, role string, created_at timestamp"


def registrations_stream(
    spark: SparkSession, folder: str, source: str | None = None, root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Register users continuously; ``seq, outcome, user_id`` per request.

    State: the counter after the previous micro-batch, and the accounts appended
    so far, whose emails are taken.
    """
    shop = read_shop(spark, folder)
    root = _root(spark, "registrations_stream", root)
    log = BatchLog(spark, root)
    stored = shop.users.select("email")

    def handle(batch: DataFrame, batch_id: int) -> None:
        guard_seq_order(log, batch, batch_id)
        prior = log.read("accounts", ACCOUNTS, before=batch_id)
        counters = log.state("counters", COUNTERS, batch_id)
        counters = shop.counters if counters is None else counters
        last_id = I.counter_value(counters, "users")
        emails = stored.unionByName(prior.select("email"))
        log.write("outcomes", C.registration_outcomes(emails, batch, last_id), batch_id)
        outcomes = log.written("outcomes", "seq bigint, outcome string, user_id bigint", batch_id)
        accepted = outcomes.filter(F.col("outcome") == "ok").join(batch, "seq")
        accounts = accepted.select(
            F.col("user_id").alias("id"), "name", "email", "password",
            F.lit("customer").alias("role"), F.col("received_at").alias("created_at"),
        )
        log.write("accounts", accounts, batch_id)
        n_ok = accepted.count()
        log.write_state("counters", I.advance_counter(counters, "users", last_id + n_ok), batch_id)

    run_batches(_source(spark, folder, "registrations", source, max_files_per_trigger),
                f"{root}/_checkpoint", handle)
    return log.read("outcomes", "seq bigint, outcome string, user_id bigint").drop("batch")


# ------------------------------------------------------------ order placement

def orders_place_stream(
    spark: SparkSession, folder: str, source: str | None = None, root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Place orders continuously; ``seq, outcome, order_id, total`` per request.

    State: the counters after the previous micro-batch, so ids continue and
    are never handed out twice.
    """
    shop = read_shop(spark, folder)
    root = _root(spark, "orders_place_stream", root)
    log = BatchLog(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        guard_seq_order(log, batch, batch_id)
        counters = log.state("counters", COUNTERS, batch_id)
        counters = shop.counters if counters is None else counters
        placed = O.place_orders(shop.users, shop.products, batch, counters)
        log.write("outcomes", placed.outcomes.select("seq", "outcome", "order_id", "total"), batch_id)
        log.write("orders", placed.new_orders, batch_id)
        log.write("order_items", placed.new_items, batch_id)
        advanced = I.advance_counter(
            I.advance_counter(counters, "orders", placed.orders_last_id),
            "order_items", placed.items_last_id,
        )
        log.write_state("counters", advanced, batch_id)

    run_batches(_source(spark, folder, "order_requests", source, max_files_per_trigger),
                f"{root}/_checkpoint", handle)
    return log.read("outcomes", "seq bigint, outcome string, order_id bigint, total double").drop("batch")


# ------------------------------------------------------------ stock admission

STOCK = "product_id bigint, available bigint"


def orders_check_stock_stream(
    spark: SparkSession, folder: str, source: str | None = None, root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stock admission decided per micro-batch; ``seq, outcome`` per request.

    State: the remaining stock per product after the previous micro-batch.
    """
    shop = read_shop(spark, folder)
    root = _root(spark, "orders_check_stock_stream", root)
    log = BatchLog(spark, root)
    opening = shop.products.select(
        F.col("id").alias("product_id"), F.coalesce("stock", F.lit(0)).alias("available")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        guard_seq_order(log, batch, batch_id)
        remaining = log.state("stock", STOCK, batch_id)
        remaining = opening if remaining is None else remaining
        products = shop.products.select("id", "price").join(
            remaining.withColumnRenamed("product_id", "id"), "id", "left"
        ).withColumnRenamed("available", "stock")
        log.write("outcomes", check_stock(batch, shop.users, products), batch_id)
        outcomes = log.written("outcomes", "seq bigint, outcome string", batch_id)
        ok = outcomes.filter(F.col("outcome") == "ok").select("seq")
        taken = (
            O.request_lines(batch.join(ok, "seq", "left_semi"))
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("_taken"))
        )
        log.write_state(
            "stock",
            remaining.join(taken, "product_id", "left").select(
                "product_id", (F.col("available") - F.coalesce("_taken", F.lit(0))).alias("available")
            ),
            batch_id,
        )

    run_batches(_source(spark, folder, "order_requests", source, max_files_per_trigger),
                f"{root}/_checkpoint", handle)
    return log.read("outcomes", "seq bigint, outcome string").drop("batch")


# ------------------------------------------------------------ order status

def status_changes_stream(
    spark: SparkSession, folder: str, source: str | None = None, root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each order's status current from the status log; ``id, status``.

    Valid changes (non-empty status, an existing order: a stream-static semi
    join) feed a streaming aggregation per order that keeps, in Spark's state
    store, the change with the highest seq. In update mode each micro-batch
    emits only the orders whose winner changed, and those rows are upserted
    into the change log; changes that arrive late still lose to a higher seq.
    The merged orders table is written when the stream is drained.
    """
    shop = read_shop(spark, folder)
    root = _root(spark, "status_changes_stream", root)
    log = BatchLog(spark, root)
    ids = shop.orders.select(F.col("id").alias("order_id"))
    current = (
        _source(spark, folder, "status_changes", source, max_files_per_trigger)
        .withColumn("order_id", R.parse_id("raw_id"))
        .filter(~R.is_blank("status"))
        .join(ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.max_by("status", "seq").alias("status"), F.max("seq").alias("seq"))
    )
    query = (
        current.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: log.write("changes", batch, batch_id))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    changes = log.read("changes", "order_id bigint, status string, seq bigint")
    latest = changes.groupBy("order_id").agg(F.max_by("status", "seq").alias("_new_status"))
    merged = C.merge_statuses(shop.orders, latest)
    merged.write.mode("overwrite").parquet(f"{root}/orders")
    return spark.read.schema(S.ORDERS).parquet(f"{root}/orders").select("id", "status")


def invalid_status_alerts(
    spark: SparkSession, folder: str, source: str | None = None, root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Changes the shop would store with a status outside the allowed five; ``seq, order_id, status``.

    A stateless stream: each change is filtered and semi-joined with the
    stored order ids (a stream-static join), and written through Spark's
    Parquet file sink, whose commit log makes every alert appear exactly once
    across restarts.
    """
    shop = read_shop(spark, folder)
    root = _root(spark, "invalid_status_alerts", root)
    ids = shop.orders.select(F.col("id").alias("order_id"))
    alerts = (
        _source(spark, folder, "status_changes", source, max_files_per_trigger)
        .withColumn("order_id", R.parse_id("raw_id"))
        .filter(~R.is_blank("status") & ~R.status_allowed("status"))
        .join(ids, "order_id", "left_semi")
        .select("seq", "order_id", "status")
    )
    query = (
        alerts.writeStream.format("parquet")
        .option("path", f"{root}/alerts")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("seq bigint, order_id bigint, status string").parquet(f"{root}/alerts")


# ------------------------------------------------------------ hourly request counts

HOURLY = "window_start timestamp, requests bigint, lines bigint"
HOUR_USERS = "window_start timestamp, user_id bigint"
HOUR_TOTALS = f"{HOURLY}, users bigint"


def _floor_to(ts: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def order_requests_hourly(
    spark: SparkSession, folder: str, source: str | None = None, root: str | None = None,
    max_files_per_trigger: int | None = None, lateness_hours: int = 24,
    rows_per_bucket: int = I.ROWS_PER_BUCKET,
) -> DataFrame:
    """Requests, lines and distinct users per UTC hour of send time; late requests dropped.

    A request is late when its ``sent_at`` is more than ``lateness_hours``
    before the largest ``sent_at`` of any earlier request (by seq). That
    running maximum is carried between micro-batches as one value and
    computed inside a micro-batch with a bucketed prefix maximum. An hour is
    final once the running maximum has passed its end by the lateness limit;
    final hours are written as they close. The state holds only open hours, so
    a micro-batch's work does not grow with the length of the stream.
    """
    root = _root(spark, "order_requests_hourly", root)
    log = BatchLog(spark, root)
    limit = F.expr(f"INTERVAL {int(lateness_hours)} HOURS")

    def closed(reached: dt.datetime | None) -> Column:
        """Whether an hour can no longer change once ``reached`` is the largest send time."""
        if reached is None:
            return F.lit(False)
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        return F.coalesce(end + limit <= F.lit(reached), F.lit(False))

    def still_open(name: str, schema: str, batch_id: int, reached: dt.datetime | None) -> DataFrame:
        return log.written(name, schema, batch_id).filter(~closed(reached))

    def totals(hours: DataFrame, users: DataFrame) -> DataFrame:
        counted = users.groupBy("window_start").agg(F.count(F.lit(1)).alias("users"))
        return hours.join(counted, "window_start", "left").select(
            "window_start", "requests", "lines", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        guard_seq_order(log, batch, batch_id)
        progress = log.state("progress", "max_sent timestamp", batch_id)
        carried = None if progress is None else progress.first()[0]
        rows = batch.select("seq", "user_id", "items", "sent_at")
        edges = I.bucket_edges(rows, "seq", rows_per_bucket=rows_per_bucket)
        marked = exclusive_prefix_max(rows, "seq", "sent_at", "_prior", edges)
        prior = F.greatest(F.col("_prior"), F.lit(carried).cast("timestamp")) if carried else F.col("_prior")
        late = prior.isNotNull() & (F.col("sent_at") < prior - limit)
        counted = marked.filter(~late).withColumn("window_start", _floor_to(F.col("sent_at"), 3600))
        hours = counted.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(R.size_or_zero("items")).cast("bigint").alias("lines"),
        )
        users = counted.filter(F.col("user_id").isNotNull()).select("window_start", "user_id")
        if batch_id > 0:
            hours = hours.unionByName(still_open("hours", HOURLY, batch_id - 1, carried))
            users = users.unionByName(still_open("users", HOUR_USERS, batch_id - 1, carried))
        log.write_state(
            "hours",
            hours.groupBy("window_start").agg(
                F.sum("requests").alias("requests"), F.sum("lines").alias("lines")
            ),
            batch_id,
        )
        log.write_state("users", users.distinct(), batch_id)
        batch_max = rows.agg(F.max("sent_at")).first()[0]
        new_max = max((v for v in (carried, batch_max) if v is not None), default=None)
        log.write_state("progress", spark.createDataFrame([(new_max,)], "max_sent timestamp"), batch_id)
        hours, users = log.written("hours", HOURLY, batch_id), log.written("users", HOUR_USERS, batch_id)
        log.write("final", totals(hours, users).filter(closed(new_max)), batch_id)

    run_batches(_source(spark, folder, "order_requests", source, max_files_per_trigger),
                f"{root}/_checkpoint", handle)
    latest = log.final_state("progress", "max_sent timestamp").first()
    remaining = totals(log.final_state("hours", HOURLY), log.final_state("users", HOUR_USERS))
    if latest is not None:
        remaining = remaining.filter(~closed(latest.max_sent))
    return log.read("final", HOUR_TOTALS).drop("batch").unionByName(remaining)


# ------------------------------------------------------------ failed-login bursts

BURST = "email string, window_start timestamp, failures bigint"


def login_failure_bursts(
    spark: SparkSession, folder: str, source: str | None = None, root: str | None = None,
    max_files_per_trigger: int | None = None, threshold: int = 5, window_minutes: int = 15,
    settle_minutes: int = 60,
) -> DataFrame:
    """Emails with at least ``threshold`` failed logins in a 15-minute window of arrival time.

    A failure has a non-empty email and password matching no stored account
    exactly. Each micro-batch logs partial counts per (email, window) and keeps
    the counts of open windows as its state. A window's burst is emitted once
    arrivals have moved ``settle_minutes`` past its end. Failures that arrive
    later add or correct a burst: the last row emitted for a window holds. The
    result is the total over all micro-batches.
    """
    shop = read_shop(spark, folder)
    root = _root(spark, "login_failure_bursts", root)
    log = BatchLog(spark, root)
    accounts = shop.users.select("email", "password").filter(
        F.col("email").isNotNull() & F.col("password").isNotNull()
    ).distinct()
    width = window_minutes * 60

    settled_after = F.expr(f"INTERVAL {width + settle_minutes * 60} SECONDS")

    def summed(parts: DataFrame) -> DataFrame:
        return parts.groupBy("email", "window_start").agg(
            F.sum("failures").cast("bigint").alias("failures")
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        failed = batch.filter(~R.is_blank("email") & ~R.is_blank("password")).join(
            accounts, ["email", "password"], "left_anti"
        )
        log.write(
            "partials",
            failed.groupBy("email", _floor_to(F.col("received_at"), width).alias("window_start")).agg(
                F.count(F.lit(1)).alias("failures")
            ),
            batch_id,
        )
        progress = log.state("progress", "arrived timestamp", batch_id)
        before = None if progress is None else progress.first()[0]
        arrived = batch.agg(F.max("received_at")).first()[0]
        arrived = max((v for v in (before, arrived) if v is not None), default=None)
        log.write_state("progress", spark.createDataFrame([(arrived,)], "arrived timestamp"), batch_id)

        def settled(reached: dt.datetime | None) -> Column:
            if reached is None:
                return F.lit(False)
            return F.col("window_start") + settled_after <= F.lit(reached)

        counts = log.written("partials", BURST, batch_id).filter(~settled(before))
        if batch_id > 0:
            counts = counts.unionByName(
                log.written("open", BURST, batch_id - 1).filter(~settled(before))
            )
        log.write_state("open", summed(counts), batch_id)
        closing = log.written("open", BURST, batch_id).filter(settled(arrived))
        late = log.written("partials", BURST, batch_id).filter(settled(before))
        first, last = late.agg(F.min("window_start"), F.max("window_start")).first()
        if first is not None:
            # Only these windows are read again; the bounds are pushed into the scan.
            again = log.read("partials", BURST).filter(
                (F.col("batch") <= batch_id) & F.col("window_start").between(first, last)
            )
            keys = ["email", "window_start"]
            closing = closing.unionByName(summed(again.join(late.select(keys), keys, "left_semi")))
        log.write("bursts", closing.filter(F.col("failures") >= threshold), batch_id)

    run_batches(_source(spark, folder, "login_attempts", source, max_files_per_trigger),
                f"{root}/_checkpoint", handle)
    totals = summed(log.read("partials", BURST))
    return totals.filter(F.col("failures") >= threshold)


# ------------------------------------------------ SQL statements of the final results

def _parsed_sql(column: str = "raw_id") -> str:
    return f"TRY_CAST(regexp_extract({column}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT)"


REGISTRATIONS_STREAM_SQL = C.USERS_REGISTER_SQL

ORDERS_PLACE_STREAM_SQL = f"""
SELECT seq, outcome, order_id, total FROM ({O.ORDERS_PLACE_SQL.strip()})
"""

STATUS_CHANGES_STREAM_SQL = f"""
SELECT id, status FROM ({C.ORDERS_SET_STATUS_SQL.strip()})
"""

INVALID_STATUS_ALERTS_SQL = f"""
WITH s AS (SELECT seq, status, {_parsed_sql()} AS order_id FROM status_changes)
SELECT seq, order_id, status FROM s
WHERE status IS NOT NULL AND status <> ''
  AND status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
  AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = s.order_id)
"""

ORDER_REQUESTS_HOURLY_SQL = """
WITH r AS (
  SELECT seq, user_id, items, sent_at,
         max(sent_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM order_requests),
counted AS (
  SELECT *, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start
  FROM r WHERE prior IS NULL OR sent_at >= prior - INTERVAL 24 HOURS)
SELECT window_start, count(*) AS requests, CAST(sum(coalesce(len(items), 0)) AS BIGINT) AS lines,
       count(DISTINCT user_id) AS users
FROM counted GROUP BY window_start
"""

LOGIN_FAILURE_BURSTS_SQL = """
WITH f AS (
  SELECT a.email, to_timestamp(floor(epoch(a.received_at) / 900) * 900) AS window_start
  FROM login_attempts a
  WHERE a.email IS NOT NULL AND a.email <> '' AND a.password IS NOT NULL AND a.password <> ''
    AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.email = a.email AND u.password = a.password))
SELECT email, window_start, count(*) AS failures FROM f GROUP BY 1, 2 HAVING count(*) >= 5
"""
