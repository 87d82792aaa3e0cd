"""Change jobs over a folder: apply a request log, write the new tables.

Each job writes its outputs (outcomes, changed table or new rows, advanced
counters) to ``target`` and returns the main result read back from there. By
default the target is a fresh run folder under the shared checkpoint folder.

Changes carry over: a later job that names earlier targets in ``changes``,
oldest first, starts from the state they left, and ``read_shop`` reads that state.
Intermediate tables are removed when a job ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.functions import ids as I
from ledgerline.operators import changes as C
from ledgerline.operators import orders as O
from ledgerline.operators.accounts import merge_duplicates
from ledgerline.operators.replay import replay_logs
from ledgerline.operators.stock import check_stock, place_checked
from ledgerline.sources.tables import read_shop, read_table
from ledgerline.sources.workspace import RunFolder, intermediates, publish


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every registration request numbered after the users counter, by seq."""
    shop = read_shop(spark, folder)
    regs = read_table(spark, folder, "registrations").select("seq")
    last_id = I.counter_value(shop.counters, "users")
    return I.assign_dense_ids(regs, ["seq"], last_id, "id").select("seq", "id")


def _register(
    spark: SparkSession, folder: str, strict: bool, job: str, changes: Sequence[str], target: str | None
) -> DataFrame:
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        applied = C.register_users(
            shop.users, read_table(spark, folder, "registrations"), shop.counters, strict
        )
        written = publish(
            spark,
            job,
            {"outcomes": applied.outcomes, "new_users": applied.added, "counters": applied.counters},
            {"new_users": S.USERS, "counters": S.COUNTERS},
            target,
        )
    return written["outcomes"]


def users_register(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Apply the registration log as the shop does; one outcome per request."""
    return _register(spark, folder, False, "users_register", changes, target)


def users_register_strict(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Registration with email-format and password-length checks before duplicates."""
    return _register(spark, folder, True, "users_register_strict", changes, target)


def users_merge_duplicates(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Merge accounts that share an email into the oldest; the accounts merged away."""
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        merged = merge_duplicates(shop.users, shop.orders, RunFolder(spark, "duplicate_accounts"))
        written = publish(
            spark,
            "users_merge_duplicates",
            {"merges": merged.merges, "users": merged.users, "orders": merged.orders},
            {"users": S.USERS, "orders": S.ORDERS},
            target,
        )
    return written["merges"]


def registration_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Registration outcomes counted per UTC day of arrival."""
    shop = read_shop(spark, folder)
    regs = read_table(spark, folder, "registrations")
    outcomes = C.registration_outcomes(shop.users, regs, I.counter_value(shop.counters, "users"))
    return C.daily_outcome_counts(outcomes, regs)


def _create(
    spark: SparkSession, folder: str, strict: bool, job: str, changes: Sequence[str], target: str | None
) -> DataFrame:
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        applied = C.create_products(
            shop.products, read_table(spark, folder, "product_changes"), shop.counters, strict
        )
        written = publish(
            spark,
            job,
            {"outcomes": applied.outcomes, "new_products": applied.added, "counters": applied.counters},
            {"new_products": S.PRODUCTS, "counters": S.COUNTERS},
            target,
        )
    return written["outcomes"]


def products_create(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Apply product creation requests as the shop does."""
    return _create(spark, folder, False, "products_create", changes, target)


def products_create_strict(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Product creation requiring a positive price and non-negative stock."""
    return _create(spark, folder, True, "products_create_strict", changes, target)


def products_replace(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Merge whole-record replacements into the catalog; the merged catalog."""
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        applied = C.replace_products(shop.products, read_table(spark, folder, "product_changes"))
        written = publish(
            spark, "products_replace", {"outcomes": applied.outcomes, "products": applied.table},
            {"products": S.PRODUCTS},
            target,
        )
    return written["products"]


def products_delete(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Remove the listed products; the reduced catalog (order lines untouched)."""
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        applied = C.delete_products(shop.products, read_table(spark, folder, "product_changes"))
        written = publish(
            spark, "products_delete", {"outcomes": applied.outcomes, "products": applied.table},
            {"products": S.PRODUCTS},
            target,
        )
    return written["products"]


def product_change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each replacement and deletion request against the catalog."""
    shop = read_shop(spark, folder)
    return C.product_change_outcomes(shop.products, read_table(spark, folder, "product_changes"))


def status_change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each status change request, as the shop answers it."""
    shop = read_shop(spark, folder)
    out = C.status_outcomes(shop.orders, read_table(spark, folder, "status_changes"))
    return out.select("seq", "order_id", "outcome")


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted status change in its order's history, to audit transitions."""
    shop = read_shop(spark, folder)
    return C.status_history(shop.orders, read_table(spark, folder, "status_changes"))


def _set_status(
    spark: SparkSession, folder: str, strict: bool, job: str, changes: Sequence[str], target: str | None
) -> DataFrame:
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        applied = C.set_statuses(shop.orders, read_table(spark, folder, "status_changes"), strict)
        written = publish(
            spark, job, {"outcomes": applied.outcomes, "orders": applied.table}, {"orders": S.ORDERS},
            target,
        )
    return written["orders"]


def orders_set_status(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Orders after the status log: last valid change wins, any non-empty text."""
    return _set_status(spark, folder, False, "orders_set_status", changes, target)


def orders_set_status_strict(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Orders after the status log, accepting only the five allowed statuses."""
    return _set_status(spark, folder, True, "orders_set_status_strict", changes, target)


def _place(
    spark: SparkSession, folder: str, job: str, changes: Sequence[str], target: str | None
) -> dict:
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        placed = O.place_orders(
            shop.users, shop.products, read_table(spark, folder, "order_requests"), shop.counters
        )
        counters = I.advance_counter(
            I.advance_counter(shop.counters, "orders", placed.orders_last_id),
            "order_items",
            placed.items_last_id,
        )
        return publish(
            spark,
            job,
            {
                "outcomes": placed.outcomes,
                "new_orders": placed.new_orders,
                "new_order_items": placed.new_items,
                "counters": counters,
            },
            {"new_orders": S.ORDERS, "new_order_items": S.ORDER_ITEMS},
            target,
        )


def orders_place(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Apply order requests as the shop does; one outcome per request."""
    return _place(spark, folder, "orders_place", changes, target)["outcomes"]


def orders_place_items(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """The order lines written for the accepted order requests."""
    return _place(spark, folder, "orders_place_items", changes, target)["new_order_items"]


def orders_total_weighted(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Orders with totals repaired to the quantity-weighted sum of their lines."""
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        written = publish(
            spark, "orders_total_weighted", {"orders": O.weighted_totals(shop.orders, shop.items)},
            {"orders": S.ORDERS},
            target,
        )
    return written["orders"]


def stock_decrement(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Product stock lowered by the units of the accepted order requests."""
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        lines = O.accepted_lines(shop.users, shop.products, read_table(spark, folder, "order_requests"))
        written = publish(
            spark, "stock_decrement", {"products": O.decrement_stock(shop.products, lines)},
            {"products": S.PRODUCTS},
            target,
        )
    return written["products"].select("id", "stock")


def orders_check_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Order requests admitted in arrival order while remaining stock covers them."""
    shop = read_shop(spark, folder)
    with intermediates(spark):
        outcomes = check_stock(
            read_table(spark, folder, "order_requests"), shop.users, shop.products
        )
        return publish(spark, "orders_check_stock", {"outcomes": outcomes})["outcomes"]


def orders_place_checked(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Corrected placement: admitted requests only, weighted totals, stock lowered."""
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        placed = place_checked(
            read_table(spark, folder, "order_requests"), shop.users, shop.products, shop.counters
        )
        counters = I.advance_counter(
            I.advance_counter(shop.counters, "orders", placed.orders_last_id),
            "order_items",
            placed.items_last_id,
        )
        written = publish(
            spark,
            "orders_place_checked",
            {
                "outcomes": placed.outcomes,
                "new_orders": placed.new_orders,
                "new_order_items": placed.new_items,
                "products": O.decrement_stock(shop.products, placed.new_items),
                "counters": counters,
            },
            {"new_orders": S.ORDERS, "new_order_items": S.ORDER_ITEMS, "products": S.PRODUCTS},
            target,
        )
    return written["outcomes"]


def product_changes_apply(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """The final catalog after replaying the whole product change log in seq order."""
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        applied = C.apply_product_log(
            shop.products, read_table(spark, folder, "product_changes"), shop.counters
        )
        written = publish(
            spark,
            "product_changes_apply",
            {"products": applied.table, "counters": applied.counters},
            {"products": S.PRODUCTS, "counters": S.COUNTERS},
            target,
        )
    return written["products"]


def request_log_replay(
    spark: SparkSession, folder: str, changes: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Final shop state after replaying every request log merged in seq order.

    Writes the final users, products, orders, order lines and counters, and
    returns one row per table with its row count and counter.
    """
    shop = read_shop(spark, folder, changes)
    with intermediates(spark):
        final = replay_logs(
            shop.users, shop.products, shop.orders, shop.items, shop.counters,
            read_table(spark, folder, "registrations"),
            read_table(spark, folder, "product_changes"),
            read_table(spark, folder, "order_requests"),
            read_table(spark, folder, "status_changes"),
        )
        written = publish(
            spark,
            "request_log_replay",
            {
                "order_outcomes": final.order_outcomes,
                "users": final.users,
                "products": final.products,
                "orders": final.orders,
                "order_items": final.items,
                "counters": final.counters,
            },
            target=target,
        )
    summary = None
    for name in ("users", "products", "orders", "order_items"):
        part = written[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary.join(written["counters"], "table_name", "left").select("table_name", "rows", "last_id")


def order_request_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Order requests that re-send a recent body from the same user (client retries)."""
    return O.request_retries(read_table(spark, folder, "order_requests"))
