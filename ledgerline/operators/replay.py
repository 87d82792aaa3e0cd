"""Replaying every request log merged in seq order against the stored tables.

Registrations, product changes, order requests and status changes interleave:
an order request sees the users registered before it and the catalog as it
stood at its seq (products created and not yet deleted, at the price of their
latest replacement); a status change sees the orders placed before it. Logins
and lookups change nothing.

Each entity gets a timeline instead of a loop: users and orders a birth seq
(stored rows are born before every request), products a birth, a death (the
first delete after birth) and price events (birth and later replacements).
"As of seq t" is then an as-of lookup: the latest event before t for the same
product, found per (product, bucket of seq) with a small table of per-bucket
latest events carried forward, so a hot product never sits in one window
partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import ids as I
from ledgerline.functions import rules as R
from ledgerline.operators import changes as C
from ledgerline.operators import orders as O
from ledgerline.sources.workspace import materialize, run_dir

BEFORE_ALL = -(2**63)


def latest_event_before(
    rows: DataFrame, events: DataFrame, key: str, edges: list[float]
) -> DataFrame:
    """For each row (``key``, ``seq``), add ``_event``: the event struct with the
    largest ``seq`` below the row's (events are ``key``, ``seq``, ``ev`` struct whose
    first field is its seq)."""
    no_event = F.lit(None).cast(events.schema["ev"].dataType)
    both = (
        rows.withColumn("_is_row", F.lit(True))
        .withColumn("ev", no_event)
        .unionByName(events.withColumn("_is_row", F.lit(False)), allowMissingColumns=True)
    )
    bucketed = I.bucketize(both, "seq", edges, "_b")
    # Every (key, bucket) holding rows or events, with its latest event (NULL if none).
    per_bucket = bucketed.groupBy(key, "_b").agg(F.max("ev").alias("_last"))
    carried = per_bucket.select(
        key,
        "_b",
        F.max("_last").over(
            Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carried"),
    )
    within = Window.partitionBy(key, "_b").orderBy("seq", F.desc("_is_row")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = bucketed.withColumn("_within", F.max("ev").over(within)).filter(F.col("_is_row"))
    return (
        marked.join(carried, [key, "_b"], "left")
        .withColumn("_event", F.coalesce("_within", "_carried"))
        .drop("_b", "_within", "_carried", "_is_row", "ev")
    )


@dataclass(frozen=True)
class Replayed:
    users: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    counters: DataFrame
    order_outcomes: DataFrame
    #: One answer per request of any log: log, seq, outcome, new_id, total.
    answers: DataFrame


def _answers(
    log: str, outcomes: DataFrame, new_id: str | None = None, total: str | None = None
) -> DataFrame:
    return outcomes.select(
        F.lit(log).alias("log"),
        "seq",
        "outcome",
        (F.col(new_id) if new_id else F.lit(None)).cast("bigint").alias("new_id"),
        (F.col(total) if total else F.lit(None)).cast("double").alias("total"),
    )


def replay_logs(
    users: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    counters: DataFrame,
    registrations: DataFrame,
    product_changes: DataFrame,
    order_requests: DataFrame,
    status_changes: DataFrame,
    rows_per_bucket: int = I.ROWS_PER_BUCKET,
) -> Replayed:
    """The final shop state after all logs, merged by seq."""
    spark = users.sparkSession
    work = run_dir(spark, "log_replay")

    # Users: registrations depend on nothing else.
    reg = C.register_users(users, registrations, counters)
    user_births = users.select("id", F.lit(BEFORE_ALL).cast("bigint").alias("birth")).unionByName(
        reg.outcomes.filter(F.col("outcome") == "ok").select(F.col("user_id").alias("id"), F.col("seq").alias("birth"))
    )

    # Products: the whole change log, and the catalog's timeline.
    catalog = C.apply_product_log(products, product_changes, counters)
    creations = catalog.outcomes.filter(F.col("outcome") == "ok").join(
        product_changes.select("seq", "price"), "seq"
    )
    births = products.select("id", F.lit(BEFORE_ALL).cast("bigint").alias("birth"), "price").unionByName(
        creations.select(F.col("product_id").alias("id"), F.col("seq").alias("birth"), "price")
    )
    replaces = product_changes.filter(F.col("action") == "replace").select(
        R.parse_id("raw_id").alias("id"), "seq", "price"
    )
    deletes = product_changes.filter(F.col("action") == "delete").select(
        R.parse_id("raw_id").alias("id"), F.col("seq").alias("_del")
    )
    timeline = materialize(
        births.join(deletes, "id", "left")
        .groupBy("id", "birth")
        .agg(F.min(F.when(F.col("_del") > F.col("birth"), F.col("_del"))).alias("death")),
        f"{work}/product_timeline",
    )
    price_events = births.select(
        F.col("id").alias("product_id"), F.col("birth").alias("seq"), F.struct(F.col("birth").alias("at"), "price").alias("ev")
    ).unionByName(
        replaces.join(timeline.select("id", "birth"), "id")
        .filter(F.col("seq") > F.col("birth"))
        .select(F.col("id").alias("product_id"), "seq", F.struct(F.col("seq").alias("at"), "price").alias("ev"))
    )

    # Order requests: lines priced and checked as of their seq.
    lines = O.request_lines(order_requests)
    # Edges follow lines and price events, so a product repriced very often is dealt out too.
    edges = I.bucket_edges(
        lines.select("seq").unionByName(price_events.select("seq")), "seq", rows_per_bucket=rows_per_bucket
    )
    as_of = latest_event_before(lines, price_events, "product_id", edges)
    t = timeline.select(F.col("id").alias("product_id"), "birth", "death")
    priced = as_of.join(t, "product_id", "left").select(
        "seq",
        "pos",
        "product_id",
        "quantity",
        F.col("_event.price").alias("unit_price"),
        (
            F.col("_event").isNotNull()
            & (F.col("death").isNull() | (F.col("death") > F.col("seq")))
        ).alias("known"),
    )
    priced = materialize(priced, f"{work}/priced_lines")
    known_users = user_births.filter(F.col("id").isNotNull()).select(F.col("id").alias("user_id"), "birth")
    users_at = order_requests.select("seq", "user_id").join(known_users, "user_id", "inner").filter(
        F.col("birth") < F.col("seq")
    ).select("user_id", "seq").withColumn("_ok_user", F.lit(True))
    verdicts = O.placement_verdicts(order_requests, known_users.select(F.col("user_id").alias("id")), priced)
    # A user registered after the request does not count for it.
    late_user = F.col("outcome").isin("ok", "unknown_product") & F.col("_ok_user").isNull()
    verdicts = (
        verdicts.join(users_at.select("seq", "_ok_user"), "seq", "left")
        .withColumn("outcome", F.when(late_user, F.lit("unknown_user")).otherwise(F.col("outcome")))
        .withColumn(
            "bad_product_id",
            F.when(F.col("outcome") == "unknown_product", F.col("bad_product_id")),
        )
        .drop("_ok_user")
    )
    verdicts = materialize(verdicts, f"{work}/verdicts")
    accepted = verdicts.filter(F.col("outcome") == "ok")
    orders_last = I.counter_value(counters, "orders")
    numbered = materialize(
        I.assign_dense_ids(accepted.select("seq"), ["seq"], orders_last, "order_id"), f"{work}/order_ids"
    )
    n_orders = numbered.count()
    outcomes = verdicts.join(numbered, "seq", "left").select(
        "seq", "outcome", "bad_product_id", "order_id",
        R.to_double(F.when(F.col("outcome") == "ok", F.col("_flat_total"))).alias("total"),
        "user_id", "received_at",
    )
    new_orders = outcomes.filter(F.col("outcome") == "ok").select(
        F.col("order_id").alias("id"), "user_id", "total", F.lit("pending").alias("status"),
        F.col("received_at").alias("created_at"), F.col("seq").alias("_birth"),
    )
    new_lines = priced.join(numbered, "seq")
    n_lines = new_lines.count()
    items_last = I.counter_value(counters, "order_items")
    new_items = I.assign_dense_ids(new_lines, ["seq", "pos"], items_last, "id", n_rows=n_lines).select(
        "id", "order_id", "product_id", "quantity", "unit_price"
    )

    # Status changes: valid against the orders that exist at their seq.
    all_orders = materialize(
        orders.withColumn("_birth", F.lit(BEFORE_ALL).cast("bigint")).unionByName(new_orders),
        f"{work}/orders",
    )
    changes = status_changes.withColumn("order_id", R.parse_id("raw_id"))
    valid = changes.filter(~R.is_blank("status")).join(
        all_orders.select(F.col("id").alias("order_id"), "_birth"), "order_id"
    ).filter(F.col("_birth") < F.col("seq"))
    latest = valid.groupBy("order_id").agg(F.max_by("status", "seq").alias("_new_status"))
    final_orders = C.merge_statuses(all_orders.drop("_birth"), latest)

    # Answers: replacements need a product, status changes an order, at their seq.
    alive = (F.col("birth") < F.col("seq")) & (F.col("death").isNull() | (F.col("death") > F.col("seq")))
    replaced = replaces.join(timeline, "id", "left").select(
        "seq", F.when(alive, F.lit("ok")).otherwise(F.lit("not_found")).alias("outcome")
    )
    exists = F.col("_birth") < F.col("seq")
    restated = changes.join(
        all_orders.select(F.col("id").alias("order_id"), "_birth"), "order_id", "left"
    ).select(
        "seq",
        F.when(R.is_blank("status"), F.lit("missing_field"))
        .when(exists, F.lit("ok"))
        .otherwise(F.lit("not_found"))
        .alias("outcome"),
    )
    deleted = product_changes.filter(F.col("action") == "delete").select("seq", F.lit("ok").alias("outcome"))
    answers = reduce(
        DataFrame.unionByName,
        [
            _answers("registrations", reg.outcomes, "user_id"),
            _answers("product_changes", catalog.outcomes, "product_id"),
            _answers("product_changes", replaced),
            _answers("product_changes", deleted),
            _answers("order_requests", outcomes, "order_id", "total"),
            _answers("status_changes", restated),
        ],
    )

    new_counters = I.advance_counter(
        I.advance_counter(catalog.counters, "users", I.counter_value(reg.counters, "users")),
        "orders",
        orders_last + n_orders,
    )
    new_counters = I.advance_counter(new_counters, "order_items", items_last + n_lines)
    return Replayed(
        users=reg.table,
        products=catalog.table,
        orders=final_orders,
        items=items.unionByName(new_items),
        counters=new_counters,
        order_outcomes=outcomes.select("seq", "outcome", "bad_product_id", "order_id", "total"),
        answers=answers,
    )
