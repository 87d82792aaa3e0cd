"""The answers that a shop meeting its specification would give to the logged requests.

All logs are applied as one, in seq order, with the specified checks: emails and
passwords, prices and stock, allowed statuses, and orders only while stock lasts.
The answers are the status codes to expect when the log is replayed against a repaired shop.

Nothing is looped over. Accounts depend on registrations alone and products on catalog
changes alone, so their lifetimes come first. A replacement sets a product's stock anew,
whatever was sold before; each state of a product is therefore a stock of its own, and
orders are admitted against those stocks. Orders in turn decide which status changes and lookups succeed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import ids as I
from ledgerline.functions import rules as R
from ledgerline.operators import changes as C
from ledgerline.operators.catalog import product_lifetimes, product_states
from ledgerline.operators.orders import request_lines
from ledgerline.operators.replay import BEFORE_ALL, latest_event_before
from ledgerline.operators.stock import settle_admissions
from ledgerline.sources.tables import Shop
from ledgerline.sources.workspace import RunFolder

OK, CREATED, INVALID, UNAUTHORISED, UNKNOWN = 200, 201, 400, 401, 404


def _coded(log: str, requests: DataFrame, code: Column, total: Column | None = None) -> DataFrame:
    return requests.select(
        F.lit(log).alias("log"),
        "seq",
        code.cast("int").alias("status_code"),
        (F.lit(None) if total is None else total).cast("double").alias("total"),
    )


def _since_start(ids: DataFrame) -> DataFrame:
    return ids.withColumn("birth", F.lit(BEFORE_ALL).cast("bigint"))


def _known(requests: DataFrame, lifetimes: DataFrame, keys: list[str]) -> DataFrame:
    """``requests`` with ``known``: whether what they name by ``keys`` exists at their seq."""
    found = (
        requests.select("seq", *keys)
        .join(lifetimes, keys)
        .filter("birth < seq AND (death IS NULL OR death > seq)")
        .select("seq", F.lit(True).alias("known"))
        .distinct()
    )
    return requests.join(found, "seq", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def login_responses(accounts: DataFrame, logins: DataFrame, run: RunFolder) -> DataFrame:
    """Answers to logins; ``accounts`` has ``email, password, birth``."""
    never = F.lit(None).cast("bigint")
    first = run.store(
        accounts.groupBy("email", "password").agg(F.min("birth").alias("birth")).withColumn("death", never),
        "credentials",
    )
    missing = R.is_blank("email") | R.is_blank("password")
    code = F.when(missing, INVALID).when(F.col("known"), OK).otherwise(UNAUTHORISED)
    return _coded("login_attempts", _known(logins, first, ["email", "password"]), code)


def order_responses(
    users: DataFrame, states: DataFrame, requests: DataFrame, run: RunFolder, rows_per_bucket: int
) -> DataFrame:
    """Answers to order requests; ``users`` has ``id, birth, death``, ``states`` those of the products."""
    events = run.store(
        states.select("product_id", "seq", F.struct(F.col("seq").alias("at"), "exists", "price", "stock").alias("ev")),
        "product_events",
    )
    lines = request_lines(requests)
    edges = I.bucket_edges(lines.select("seq").unionByName(events.select("seq")), "seq", rows_per_bucket)
    lines = run.store(
        latest_event_before(lines, events, "product_id", edges).select(
            "seq",
            "quantity",
            # One stock: a product from one change to the next.
            F.struct("product_id", "_event.at").alias("product_id"),
            F.coalesce("_event.exists", F.lit(False)).alias("exists"),
            F.col("_event.price").alias("price"),
        ),
        "order_lines",
    )
    judged = lines.groupBy("seq").agg(
        F.bool_and("exists").alias("products_known"),
        F.bool_and(F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("quantities_valid"),
        F.coalesce(R.total_amount("quantity", "price"), F.lit(0)).alias("total"),
    )
    missing = F.coalesce(F.col("user_id") == 0, F.lit(True)) | (R.size_or_zero("items") == 0)
    asked = _known(requests.select("seq", F.col("user_id").alias("id"), missing.alias("missing")), users, ["id"])
    verdicts = run.store(
        asked.join(judged, "seq", "left").select(
            "seq",
            F.when(F.col("missing"), INVALID)
            .when(~F.col("known") | ~F.col("products_known"), UNKNOWN)
            .when(~F.col("quantities_valid"), INVALID)
            .alias("refused"),
            "total",
        ),
        "order_verdicts",
    )
    demand = (
        lines.join(verdicts.filter("refused IS NULL").select("seq"), "seq", "left_semi")
        .groupBy("seq", "product_id")
        .agg(F.sum("quantity").alias("qty"))
    )
    stocks = events.filter("ev.exists").select(
        F.struct("product_id", "ev.at").alias("product_id"), F.coalesce("ev.stock", F.lit(0)).alias("available")
    )
    admitted = settle_admissions(demand, stocks, rows_per_bucket)
    code = F.coalesce("refused", F.when(F.col("admitted"), CREATED).otherwise(INVALID))
    return _coded(
        "order_requests", verdicts.join(admitted, "seq", "left"), code, F.when(code == CREATED, F.col("total"))
    )


def expected_responses(
    shop: Shop,
    registrations: DataFrame,
    logins: DataFrame,
    product_changes: DataFrame,
    order_requests: DataFrame,
    status_changes: DataFrame,
    lookups: DataFrame,
    rows_per_bucket: int = I.ROWS_PER_BUCKET,
) -> DataFrame:
    """``log, seq, status_code, total``: one row per request; ``total`` only for accepted orders."""
    run = RunFolder(shop.users.sparkSession, "expected_responses")
    never = F.lit(None).cast("bigint").alias("death")

    joined = C.register_users(shop.users, registrations, shop.counters, strict=True).outcomes
    opened = joined.filter("outcome = 'ok'")
    accounts = _since_start(shop.users.select("id", "email", "password")).unionByName(
        opened.join(registrations, "seq").select(
            F.col("user_id").alias("id"), "email", "password", F.col("seq").alias("birth")
        )
    )
    users = run.store(accounts.select("id", "birth", never), "users")

    creates = run.store(
        C.product_creation_outcomes(
            product_changes.filter("action = 'create'"), I.counter_value(shop.counters, "products"), strict=True
        ),
        "creates",
    )
    created = creates.filter("outcome = 'ok'").select("seq", "product_id")
    products = product_lifetimes(shop.products, created, product_changes, run)

    ordered = run.store(
        order_responses(users, product_states(products, product_changes), order_requests, run, rows_per_bucket),
        "orders",
    )
    placed = I.assign_dense_ids(
        ordered.filter(F.col("status_code") == CREATED).select("seq"),
        ["seq"],
        I.counter_value(shop.counters, "orders"),
        "id",
    )
    orders = _since_start(shop.orders.select("id")).unionByName(placed.select("id", F.col("seq").alias("birth")))

    # Whatever names a record by a typed id meets the lifetimes of all records once.
    columns = ["id", "birth", "death"]
    records = run.store(
        users.select(F.lit("user").alias("entity"), *columns)
        .unionByName(products.select(F.lit("product").alias("entity"), *columns))
        .unionByName(orders.select(F.lit("order").alias("entity"), "id", "birth", never)),
        "records",
    )
    typed = R.parse_id("raw_id").alias("id")
    fine = F.lit(True).alias("valid")
    naming = [
        lookups.select(F.lit("lookup_keys").alias("log"), "seq", "entity", typed, fine),
        product_changes.filter("action = 'replace'").select(
            F.lit("product_changes").alias("log"), "seq", F.lit("product").alias("entity"), typed, fine
        ),
        status_changes.select(
            F.lit("status_changes").alias("log"),
            "seq",
            F.lit("order").alias("entity"),
            typed,
            F.coalesce(R.status_allowed("status"), F.lit(False)).alias("valid"),
        ),
    ]
    named = _known(reduce(DataFrame.unionByName, naming), records, ["entity", "id"]).select(
        "log",
        "seq",
        F.when(~F.col("valid"), INVALID).when(F.col("known"), OK).otherwise(UNKNOWN).alias("status_code"),
        F.lit(None).cast("double").alias("total"),
    )
    accepted = F.when(F.col("outcome") == "ok", CREATED).otherwise(INVALID)
    return reduce(
        DataFrame.unionByName,
        [
            _coded("registrations", joined, accepted),
            login_responses(accounts, logins, run),
            _coded("product_changes", creates, accepted),
            _coded("product_changes", product_changes.filter("action = 'delete'"), F.lit(OK)),
            ordered,
            named,
        ],
    )
