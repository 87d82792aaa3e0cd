"""Audit jobs over a folder of shop tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import audits as A
from ledgerline.sources.tables import read_shop


def audit_invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose email lacks an '@' followed later by a '.'."""
    return A.invalid_emails(read_shop(spark, folder).users)


def audit_plaintext_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose password is not a bcrypt-style hash."""
    return A.plaintext_passwords(read_shop(spark, folder).users)


def audit_short_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose password has fewer than eight characters."""
    return A.short_passwords(read_shop(spark, folder).users)


def audit_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Emails held by more than one user."""
    return A.duplicate_emails(read_shop(spark, folder).users)


def audit_nonpositive_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Products priced at zero or less."""
    return A.nonpositive_prices(read_shop(spark, folder).products)


def audit_invalid_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Products with negative or missing stock."""
    return A.invalid_stock(read_shop(spark, folder).products)


def audit_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of catalog defect counts."""
    return A.catalog_summary(read_shop(spark, folder).products)


def audit_invalid_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status is not one of the five allowed."""
    return A.invalid_status(read_shop(spark, folder).orders)


def audit_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total is off by more than a cent from their lines."""
    shop = read_shop(spark, folder)
    return A.order_totals(shop.orders, shop.items)


def audit_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line-level report with order total, product name and subtotal."""
    shop = read_shop(spark, folder)
    return A.order_lines(shop.orders, shop.items, shop.products)


def audit_stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and implied opening stock for every product."""
    shop = read_shop(spark, folder)
    return A.stock_reconciliation(shop.products, shop.items)


def audit_oversold_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose quantity exceeds the product's current stock."""
    shop = read_shop(spark, folder)
    return A.oversold_lines(shop.items, shop.products)


def audit_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose user does not exist."""
    shop = read_shop(spark, folder)
    return A.orphan_orders(shop.orders, shop.users)


def audit_orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose product does not exist."""
    shop = read_shop(spark, folder)
    return A.orphan_items(shop.items, shop.products)


def audit_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of users, products and orders with defect counts."""
    shop = read_shop(spark, folder)
    return A.health_summary(shop.users, shop.products, shop.orders)


def audit_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each id counter is at least the largest stored id."""
    shop = read_shop(spark, folder)
    return A.counters(shop.counters, shop.users, shop.products, shop.orders, shop.items)


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the declared keys and required columns."""
    shop = read_shop(spark, folder)
    return A.constraints(shop.users, shop.products, shop.orders, shop.items)


def audit_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose frozen price differs from the product's current price."""
    shop = read_shop(spark, folder)
    return A.price_drift(shop.items, shop.products)
