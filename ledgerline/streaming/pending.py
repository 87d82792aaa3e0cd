"""Alerts on orders that nobody moves on: pending for days without any status change.

Two streams in turn. The first places the logged order requests, which gives them
their order ids. The second brings placed orders and status changes together
in one keyed state per order, a streaming aggregate: the order's steps so far. A row that arrives late finds
its place among them by seq, so any interleaving of the logs gives the same steps. Changes of a
stored order bring its row along, so stored orders that never change need no state.

The clock is the latest arrival in the two logs. A pending step that is still an order's last
waits in a table of its own, and its alert is raised once the clock has passed its
limit, with or without another request for that order. When a late row shows that a step was
shorter or never began, its alert is withdrawn. Every micro-batch rewrites
its own folder of alerts when it is replayed, so each is raised once, restarts included.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.functions import ids as I
from ledgerline.functions import rules as R
from ledgerline.operators.orders import ORDERS_PLACE_SQL, place_orders
from ledgerline.operators.replay import BEFORE_ALL
from ledgerline.sources.tables import read_shop
from ledgerline.sources.workspace import run_dir
from ledgerline.streaming.runner import BatchLog, folder_stream, guard_seq_order, run_batches, table_stream

COUNTERS = "table_name string, last_id bigint"
PLACED = "seq bigint, order_id bigint, received_at timestamp"
ALERTS = "order_id bigint, step bigint, pending_since timestamp, raised boolean"
WAITING = "order_id bigint, step bigint, since bigint"

#: What a micro-batch changes: pending steps of each order it touches, as known before it and now. Times are microseconds.
TURNS = "order_id bigint, now boolean, step bigint, since bigint, until bigint, latest bigint"

DAY = 86_400_000_000


def pending_steps(history: dict[int, tuple[int, bool]], first: int | None) -> list[tuple]:
    """``(step, since, until)`` of an order's pending steps; ``until`` is None for its last step.

    ``history`` maps seqs to (time, whether the status is pending); ``first`` is the seq that
    the order began with, None while it is unknown. Earlier changes do not count.
    """
    if first is None:
        return []
    steps = [history[seq] for seq in sorted(history) if seq >= first]
    ends = [time for time, _ in steps[1:]] + [None]
    return [(n, time, end) for n, ((time, pending), end) in enumerate(zip(steps, ends)) if pending]


def follow_order(order_id: int, stored: dict | None, steps: list[dict], batch_time: int) -> list[tuple]:
    """An order's pending steps before the micro-batch of ``batch_time`` and with it, as ``TURNS``."""
    turns = []
    for now in (False, True):
        history, first = {}, None
        if stored:
            first = BEFORE_ALL
            history[first] = (stored["time"], stored["pending"])
        # Of a request and a change with the same seq, the request counts.
        for step in sorted(steps, key=lambda s: (s["seq"], s["begins"])):
            if now or step["batch_time"] != batch_time:
                history[step["seq"]] = (step["time"], step["pending"])
                first = step["seq"] if step["begins"] else first
        turns += [(order_id, now, *s, None) for s in pending_steps(history, first)]
    return turns


def follow_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``follow_order`` for many orders at a time: a call of Python for each would cost more than its steps."""
    kinds = pa.schema(
        [("order_id", pa.int64()), ("now", pa.bool_()), *((c, pa.int64()) for c in ("step", "since", "until", "latest"))]
    )
    for batch in batches:
        turns = []
        for row in batch.to_pylist():
            if row["order_id"] is not None:
                turns += follow_order(row["order_id"], row["stored"], row["steps"], row["batch_time"])
            # This row carries the clock, and tells that the order was touched.
            turns.append((row["order_id"], None, None, None, None, row["latest"]))
        columns = zip(*turns) if turns else [[]] * len(kinds)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)


def _is_pending(status: str) -> Column:
    return F.coalesce(F.col(status) == "pending", F.lit(False))


def _place(spark: SparkSession, folder: str, requests: DataFrame, log: BatchLog) -> None:
    """Write ``PLACED`` for every order request of the stream; order_id is NULL for refused ones."""
    shop = read_shop(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        guard_seq_order(log, batch, batch_id)
        counters = log.state("counters", COUNTERS, batch_id)
        counters = shop.counters if counters is None else counters
        placed = place_orders(shop.users, shop.products, batch, counters)
        log.write(
            "placed", placed.outcomes.select("seq", "order_id").join(batch.select("seq", "received_at"), "seq"), batch_id
        )
        log.write_state("counters", I.advance_counter(counters, "orders", placed.orders_last_id), batch_id)

    run_batches(requests, f"{log.root}/_placing", handle)


def orders_left_pending(
    spark: SparkSession,
    folder: str,
    requests: str | None = None,
    changes: str | None = None,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    days: float = 7,
) -> DataFrame:
    """``order_id, step, pending_since``: steps in which an order stayed pending for over ``days`` days.

    ``requests`` and ``changes`` are folders of Parquet files to stream the two logs
    from; by default those of ``folder`` are. Order requests must arrive in seq order, since their
    ids depend on it; status changes may arrive in any order. ``root`` keeps alerts and
    progress: calling again with it handles what came since. Alerts raised and withdrawn lie in its ``alerts`` folder.
    """
    root = (root or run_dir(spark, "orders_left_pending")).rstrip("/")
    log = BatchLog(spark, root)

    def stream(source: str | None, name: str) -> DataFrame:
        if source is None:
            return table_stream(spark, folder, name, max_files_per_trigger)
        return folder_stream(spark, source, S.TABLES[name], max_files_per_trigger)

    _place(spark, folder, stream(requests, "order_requests"), log)

    orders = read_shop(spark, folder).orders.select(
        F.col("id").alias("order_id"),
        F.lit(True).alias("stored"),
        F.unix_micros("created_at").alias("stored_time"),
        _is_pending("status").alias("stored_pending"),
    )
    placed = folder_stream(
        spark, f"{root}/placed/batch=*", spark.createDataFrame([], PLACED).schema, max_files_per_trigger
    )
    changed = stream(changes, "status_changes").withColumn(
        "order_id", F.when(~R.is_blank("status"), R.parse_id("raw_id"))
    )
    time = F.unix_micros("received_at").alias("time")
    # One value for a whole micro-batch, also when that is replayed.
    batch_time = F.unix_micros(F.current_timestamp()).alias("batch_time")
    turns = (
        placed.select(
            "order_id", "seq", time, F.lit(True).alias("pending"), F.lit(True).alias("begins"),
            F.lit(None).cast("struct<time: bigint, pending: boolean>").alias("stored"),
        )
        .unionByName(
            changed.join(orders, "order_id", "left").select(
                "order_id", "seq", time, _is_pending("status").alias("pending"), F.lit(False).alias("begins"),
                F.when(F.col("stored"), F.struct(
                    F.coalesce("stored_time", F.lit(0)).alias("time"), F.col("stored_pending").alias("pending")
                )).alias("stored"),
            )
        )
        # Rows without an order only move the clock; they are dealt over many groups and not kept.
        .withColumn("part", F.when(F.col("order_id").isNull(), F.pmod("seq", F.lit(1024))))
        .withColumn("batch_time", batch_time)
        .groupBy("order_id", "part")
        .agg(
            F.max("stored").alias("stored"),
            F.collect_list(
                F.when(F.col("order_id").isNotNull(), F.struct("seq", "time", "pending", "begins", "batch_time"))
            ).alias("steps"),
            F.max("time").alias("latest"),
        )
        .select("order_id", "stored", "steps", "latest", batch_time)
    )
    limit = int(days * DAY)

    def overdue(clock: int | None) -> Column:
        return F.coalesce(F.coalesce("until", F.lit(clock).cast("bigint")) - F.col("since") > limit, F.lit(False))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write("turns", batch.mapInArrow(follow_orders, TURNS), batch_id)
        seen = log.written("turns", TURNS, batch_id)
        progress = log.state("clock", "latest bigint", batch_id)
        before = None if progress is None else progress.first()[0]
        times = [t for t in (before, seen.agg(F.max("latest")).first()[0]) if t is not None]
        clock = max(times, default=None)
        log.write_state("clock", spark.createDataFrame([(clock,)], "latest bigint"), batch_id)

        key = ["order_id", "step", "since"]
        was, now = seen.filter(~F.col("now") & overdue(before)), seen.filter(F.col("now") & overdue(clock))
        raised, withdrawn = now.join(was, key, "left_anti").select(key), was.join(now, key, "left_anti").select(key)
        waiting = seen.filter(F.col("now") & F.col("until").isNull() & ~overdue(clock)).select(key)
        earlier = log.state("waiting", WAITING, batch_id)
        if earlier is None:
            earlier = orders.filter("stored_pending").select(
                "order_id", F.lit(0).cast("bigint").alias("step"), F.col("stored_time").alias("since")
            )
        touched = seen.filter("now IS NULL AND order_id IS NOT NULL").select("order_id")
        untouched = earlier.join(touched, "order_id", "left_anti").withColumn("until", F.lit(None).cast("bigint"))
        raised = raised.unionByName(untouched.filter(overdue(clock)).select(key))
        waiting = waiting.unionByName(untouched.filter(~overdue(clock)).select(key))
        log.write_state("waiting", waiting, batch_id)
        alerts = raised.withColumn("raised", F.lit(True)).unionByName(withdrawn.withColumn("raised", F.lit(False)))
        log.write(
            "alerts",
            alerts.select("order_id", "step", F.timestamp_micros("since").alias("pending_since"), "raised"),
            batch_id,
        )

    run_batches(turns, f"{root}/_following", handle, mode="update")
    return (
        log.read("alerts", ALERTS)
        .groupBy("order_id", "step", "pending_since")
        .agg(F.max_by("raised", "batch").alias("raised"))
        .filter("raised")
        .drop("raised")
    )


ORDERS_LEFT_PENDING_SQL = f"""
WITH placed AS ({ORDERS_PLACE_SQL}),
begun AS (
  SELECT id AS order_id, -9000000000000000000 AS seq, status, created_at AS since FROM shop_orders
  UNION ALL
  SELECT p.order_id, p.seq, 'pending', r.received_at
  FROM placed p JOIN order_requests r ON r.seq = p.seq WHERE p.outcome = 'ok'),
changed AS (
  SELECT TRY_CAST(regexp_extract(raw_id, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) AS order_id, seq, status, received_at
  FROM status_changes WHERE status <> ''),
steps AS (
  SELECT order_id, status, since, row_number() OVER w - 1 AS step, lead(since) OVER w AS until
  FROM (SELECT * FROM begun
        UNION ALL
        SELECT c.* FROM changed c JOIN begun b ON b.order_id = c.order_id AND c.seq > b.seq)
  WINDOW w AS (PARTITION BY order_id ORDER BY seq)),
latest AS (SELECT max(received_at) AS clock
           FROM (SELECT received_at FROM order_requests UNION ALL SELECT received_at FROM status_changes))
SELECT order_id, step, since AS pending_since FROM steps, latest
WHERE status = 'pending' AND coalesce(until, clock) > since + INTERVAL 7 DAY
"""
