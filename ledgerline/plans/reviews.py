"""Reports that look back over sales, stock, logins and earlier states of the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import defects, differences, incidents, responses, sales
from ledgerline.plans.changes import orders_place
from ledgerline.plans.runs import LOGS, apply_requests, saved_runs, shop_apply_runs
from ledgerline.sources.tables import read_shop, read_table
from ledgerline.sources.workspace import run_dir


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by product category, order status and month, with every subtotal and the grand total."""
    shop = read_shop(spark, folder)
    return sales.sales_subtotals(shop.products, shop.orders, shop.items)


def active_buyers(spark: SparkSession, folder: str, summaries: str | None = None, days: int = 30) -> DataFrame:
    """How many different customers ordered in the ``days`` up to each day.

    ``summaries`` is the folder of the daily summaries. It is created on first use;
    later calls summarise only days that came since.
    """
    stored = sales.add_daily_buyers(
        read_shop(spark, folder).orders, summaries or f"{run_dir(spark, 'active_buyers')}/summaries"
    )
    return sales.active_buyers(stored, days)


def orders_after_failed_logins(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """Orders placed within an hour after failed logins to the same account."""
    placed = orders_place(spark, folder).where("outcome = 'ok'").select("seq", "order_id")
    requests = read_table(spark, folder, "order_requests").select("seq", "user_id", "received_at")
    return incidents.orders_after_failed_logins(
        placed.join(requests, "seq"), read_table(spark, folder, "login_attempts"), read_shop(spark, folder).users, minutes
    )


def product_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """When each product was out of stock, and how many orders were still taken for it."""
    run = apply_requests(spark, folder, folder, run_dir(spark, "product_stockouts"))
    return incidents.product_stockouts(
        read_shop(spark, folder).products,
        read_table(spark, folder, "product_changes"),
        read_table(spark, folder, "order_requests"),
        spark.read.parquet(f"{run.state}/answers.parquet"),
    )


def shop_diff(spark: SparkSession, folder: str, later: str | None = None) -> DataFrame:
    """Every row that differs between the shop in ``folder`` and a ``later`` saved state.

    By default the later state is the one after all requests of the folder's logs.
    """
    if later is None:
        shop_folder = run_dir(spark, "shop_diff")
        shop_apply_runs(spark, folder, shop_folder)
        later = saved_runs(spark, shop_folder)[-1].state
    return differences.shop_differences(read_shop(spark, folder), read_shop(spark, later))


def defects_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's defect counts at the end of each day while its request logs are applied."""
    run = apply_requests(spark, folder, folder, run_dir(spark, "defects_daily"))
    return defects.defects_daily(
        read_shop(spark, folder),
        *[read_table(spark, folder, log) for log in LOGS],
        spark.read.parquet(f"{run.state}/answers.parquet"),
    )


def expected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The status code that each logged request would get from a shop that meets its specification."""
    logs = ("registrations", "login_attempts", "product_changes", "order_requests", "status_changes", "lookup_keys")
    return responses.expected_responses(
        read_shop(spark, folder), *[read_table(spark, folder, log) for log in logs]
    )
