"""Stock admission: accept order requests in arrival order while stock lasts.

Handled one at a time, a request is admitted if, for every product, the
quantity it asks for (summed over its lines) fits the stock that earlier
*admitted* requests left; a refused request takes nothing, so a later, smaller
request may still pass. The refusal of one request changes what every later
request sees, across products, so one running sum per product is not enough.

The batch form settles requests in rounds. With each request marked
admitted, refused or open:

* admit it if it fits even when every earlier open request is admitted
  (a pessimistic running sum over admitted + open demand);
* refuse it if it does not fit even when every earlier open request is
  refused (an optimistic running sum over admitted demand only).

The earliest open request sees no open request before it, so both bounds are
exact for it and each round settles at least one request; in practice a
round settles most of them. The running sums are skew-safe prefix sums per
product, and each round's states are checkpointed to the shared checkpoint
folder, so lineage stays one round deep and a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerline.functions import ids as I
from ledgerline.functions import rules as R
from ledgerline.functions.prefix import exclusive_prefix_sums
from ledgerline.operators import orders as O
from ledgerline.sources.workspace import materialize, run_dir

OPEN, ADMITTED, REFUSED = 0, 1, 2


def admission_verdicts(requests: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """``seq, outcome`` before stock is looked at; outcome NULL means 'to be decided'.

    missing_field, unknown_user and unknown_product as in placement, then
    invalid_quantity for a NULL or non-positive quantity on any line.
    """
    lines = O.priced_lines(requests, products)
    verdicts = O.placement_verdicts(requests, users, lines)
    bad_qty = (F.col("_null_qty") > 0) | (F.col("_min_qty") <= 0)
    return verdicts.select(
        "seq",
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(bad_qty, F.lit("invalid_quantity"))
        .alias("outcome"),
    )


def settle_admissions(
    demand: DataFrame,
    stock: DataFrame,
    rows_per_bucket: int = I.ROWS_PER_BUCKET,
) -> DataFrame:
    """``seq, admitted`` for every request of ``demand`` (seq, product_id, qty).

    ``stock`` is (product_id, available). Every product of ``demand`` must be
    in ``stock``.

    Each round settles at least the earliest open request, so any log ends. Every
    line carries its request's state, so a round is two windows, over the lines
    of a product and over those of a request, and one stored table. After rounds
    2, 6, 18 and so on, settled lines are retired: a product's lines before its earliest open
    request can no longer change, so their admitted units are folded into a
    per-product base, and later rounds work only on the lines that can still matter.
    """
    spark = demand.sparkSession
    work = run_dir(spark, "stock_admission")
    lines = materialize(demand.join(stock, "product_id", "inner"), f"{work}/lines")
    open_left = lines.count()
    edges = I.bucket_edges(lines, "seq", rows_per_bucket=rows_per_bucket, n_rows=open_left)
    active = I.bucketize(lines, "seq", edges).withColumn("state", F.lit(OPEN))
    columns = active.columns
    base, retired, rounds, next_retirement = None, [], 0, 2
    request = Window.partitionBy("seq")
    while open_left > 0:
        rounds += 1
        sums = exclusive_prefix_sums(
            active.select(
                *columns,
                F.when(F.col("state") != REFUSED, F.col("qty")).otherwise(F.lit(0)).alias("_upper"),
                F.when(F.col("state") == ADMITTED, F.col("qty")).otherwise(F.lit(0)).alias("_lower"),
            ),
            "product_id",
            "seq",
            {"before_upper": "_upper", "before_lower": "_lower"},
            single_bucket=not edges,
        )
        left = F.col("available")
        if base is not None:
            sums = sums.join(base, "product_id", "left")
            left = left - F.coalesce(F.col("_base"), F.lit(0))
        fits = F.bool_and(F.col("qty") + F.col("before_upper") <= left).over(request)
        misses = F.bool_or(F.col("qty") + F.col("before_lower") > left).over(request)
        decided = sums.select(
            *[c for c in columns if c != "state"],
            F.when(F.col("state") != OPEN, F.col("state"))
            .when(fits, F.lit(ADMITTED))
            .when(misses, F.lit(REFUSED))
            .otherwise(F.lit(OPEN))
            .alias("state"),
        )
        # The open count is observed while the lines are written: no extra job.
        watch = Observation(f"admission-round-{rounds}")
        active = materialize(
            decided.observe(watch, F.count_if(F.col("state") == OPEN).alias("open")), f"{work}/round-{rounds}"
        )
        open_before, open_left = open_left, watch.get["open"]
        if open_left >= open_before:
            raise AssertionError("a round of stock admission settled no request")
        if open_left > 0 and rounds == next_retirement:
            next_retirement *= 3
            # Stored before it is joined, so Spark can split a hot product's lines.
            front = materialize(
                active.filter(F.col("state") == OPEN).groupBy("product_id").agg(F.min("seq").alias("_front")),
                f"{work}/front-{rounds}",
            )
            located = active.join(front, "product_id", "left")
            settled = located.filter(F.col("_front").isNull() | (F.col("seq") < F.col("_front")))
            retired.append(materialize(settled.select("seq", "product_id", "qty", "state"), f"{work}/retired-{rounds}"))
            active = materialize(
                located.filter(F.col("seq") >= F.col("_front")).select(*columns), f"{work}/active-{rounds}"
            )
            units = reduce(DataFrame.unionByName, retired).filter(F.col("state") == ADMITTED)
            base = materialize(units.groupBy("product_id").agg(F.sum("qty").alias("_base")), f"{work}/base-{rounds}")
    states = reduce(DataFrame.unionByName, [r.select("seq", "state") for r in [*retired, active]])
    return states.groupBy("seq").agg((F.max("state") == ADMITTED).alias("admitted"))


def check_stock(
    requests: DataFrame,
    users: DataFrame,
    products: DataFrame,
    rows_per_bucket: int = I.ROWS_PER_BUCKET,
) -> DataFrame:
    """``seq, outcome`` for every order request under stock admission.

    Outcomes: missing_field, unknown_user, unknown_product, invalid_quantity,
    insufficient_stock or ok. Stock starts at stored stock, NULL counting 0.
    """
    spark = requests.sparkSession
    verdicts = materialize(
        admission_verdicts(requests, users, products), f"{run_dir(spark, 'stock_admission')}/verdicts"
    )
    candidates = verdicts.filter(F.col("outcome").isNull()).select("seq")
    demand = (
        O.request_lines(requests.join(candidates, "seq", "left_semi"))
        .groupBy("seq", "product_id")
        .agg(F.sum("quantity").alias("qty"))
    )
    stock = products.select(
        F.col("id").alias("product_id"), F.coalesce("stock", F.lit(0)).alias("available")
    )
    settled = settle_admissions(demand, stock, rows_per_bucket=rows_per_bucket)
    return verdicts.join(settled, "seq", "left").select(
        "seq",
        F.coalesce(
            F.col("outcome"),
            F.when(F.col("admitted"), F.lit("ok")).otherwise(F.lit("insufficient_stock")),
        ).alias("outcome"),
    )


def place_checked(
    requests: DataFrame, users: DataFrame, products: DataFrame, counters: DataFrame
) -> O.Placement:
    """Corrected placement: only stock-admitted requests, quantity-weighted totals.

    Returns outcomes (``seq, outcome, order_id, total``), the new orders and
    lines; the caller lowers stock with ``orders.decrement_stock`` over the
    new lines.
    """
    work = run_dir(requests.sparkSession, "checked_placement")
    outcomes = materialize(check_stock(requests, users, products), f"{work}/outcomes")
    admitted = outcomes.filter(F.col("outcome") == "ok").select("seq")
    n_ok = admitted.count()
    orders_last = I.counter_value(counters, "orders")
    numbered = I.assign_dense_ids(admitted, ["seq"], orders_last, "order_id", n_rows=n_ok)
    lines = O.priced_lines(requests.join(admitted, "seq", "left_semi"), products).join(numbered, "seq")
    lines = materialize(lines, f"{work}/lines")
    totals = lines.groupBy("seq").agg(
        F.sum(F.coalesce(R.line_amount("quantity", "unit_price"), F.lit(0))).alias("_total")
    )
    result = (
        outcomes.join(numbered, "seq", "left")
        .join(totals, "seq", "left")
        .join(requests.select("seq", "user_id", "received_at"), "seq")
    )
    new_orders = result.filter(F.col("outcome") == "ok").select(
        F.col("order_id").alias("id"),
        "user_id",
        R.to_double(F.col("_total")).alias("total"),
        F.lit("pending").alias("status"),
        F.col("received_at").alias("created_at"),
    )
    n_lines = lines.count()
    items_last = I.counter_value(counters, "order_items")
    new_items = I.assign_dense_ids(lines, ["seq", "pos"], items_last, "id", n_rows=n_lines).select(
        "id", "order_id", "product_id", "quantity", "unit_price"
    )
    return O.Placement(
        outcomes=result.select(
            "seq", "outcome", "order_id", R.to_double(F.col("_total")).alias("total")
        ),
        new_orders=new_orders,
        new_items=new_items,
        orders_last_id=orders_last + n_ok,
        items_last_id=items_last + n_lines,
    )
