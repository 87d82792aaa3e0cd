"""Reads and audits over a small garden shop, with the expected rows worked out by hand.

All people, prices and passwords are made up for the test.
"""

import datetime as dt

import pytest

from ledgerline import schema as S
from ledgerline.operators import reads as R

MAY = dt.datetime(2025, 5, 1, 9, 0)
JUNE = dt.datetime(2025, 6, 1, 9, 0)


@pytest.fixture(scope="module")
def garden(spark):
    rows = {
        "shop_users": [
            (5, "Wren", "wren@garden.example", "moss-and-fern", "customer", MAY),
            (6, "Sage", "wren@garden.example", "moss-and-fern", "admin", MAY),
            (7, None, "Wren@garden.example", "Moss-and-fern", "customer", None),
        ],
        "shop_products": [
            (70, "Rake", "steel", 18.25, 4, "tools", MAY),
            (71, "Bulbs", "", 3.0, 90, "plants", MAY),
            (72, "Pot", None, None, 0, None, None),
        ],
        "shop_orders": [
            (300, 5, 42.5, "pending", MAY),
            (301, 5, 0.0, "shipped", JUNE),
            (302, 7, 6.0, "pending", JUNE),
            (303, 88, 1.0, "pending", JUNE),
        ],
        "order_items": [
            (900, 300, 70, 2, 17.75),
            (901, 300, 71, 3, 2.5),
            (902, 302, 71, 2, 3.0),
            (903, 302, 79, 1, 8.0),
            (904, 399, 70, 1, None),
        ],
        "id_counters": [("users", 7), ("products", 71), ("orders", 500)],
        "lookup_keys": [
            (1, "user", " 7 trowels", None),
            (2, "user", "8", None),
            (3, "product", "72", None),
            (4, "product", "rake", None),
            (5, "order", "+303", None),
            (6, "order", "5", None),
        ],
        "login_attempts": [
            (1, "wren@garden.example", "moss-and-fern", None, None),
            (2, "wren@garden.example", "Moss-and-fern", None, None),
            (3, "Wren@garden.example", "Moss-and-fern", None, None),
            (4, "", "moss-and-fern", None, None),
            (5, "wren@garden.example", None, None, None),
        ],
    }
    return {name: spark.createDataFrame(data, S.TABLES[name]) for name, data in rows.items()}


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_lookups(garden):
    users, products, keys = garden["shop_users"], garden["shop_products"], garden["lookup_keys"]
    assert _rows(R.users_lookup(users, keys)) == [
        (1, 7, "ok", None, "Wren@garden.example", "customer", None),
        (2, 8, "not_found", None, None, None, None),
    ]
    assert _rows(R.products_lookup(products, keys)) == [
        (3, 72, "ok", "Pot", None, None, 0, None),
        (4, None, "not_found", None, None, None, None, None),
    ]
    assert _rows(R.lookup_resolve(keys, users, products, garden["shop_orders"])) == [
        (1, "user", 7, "ok"),
        (2, "user", 8, "not_found"),
        (3, "product", 72, "ok"),
        (4, "product", None, "not_found"),
        (5, "order", 303, "ok"),
        (6, "order", 5, "not_found"),
    ]


def test_orders_name_their_user(garden):
    """A user without a name stays nameless; only a missing user is unknown."""
    got = R.orders_list(garden["shop_orders"], garden["shop_users"])
    assert _rows(got.select("id", "user_name")) == [
        (300, "Wren"), (301, "Wren"), (302, None), (303, "unknown"),
    ]


def test_credentials_match_exactly(garden):
    got = R.users_match_credentials(garden["shop_users"], garden["login_attempts"])
    assert _rows(got) == [
        (1, "ok", 5, "Wren", "wren@garden.example", "customer"),
        (2, "invalid_credentials", None, None, None, None),
        (3, "ok", 7, None, "Wren@garden.example", "customer"),
        (4, "missing_field", None, None, None, None),
        (5, "missing_field", None, None, None, None),
    ]


def test_summaries(garden):
    users, products, items = garden["shop_users"], garden["shop_products"], garden["order_items"]
    assert _rows(R.user_order_history(users, garden["shop_orders"], items)) == [
        (5, 2, 2, 43.0, MAY, JUNE),
        (6, 0, 0, 0.0, None, None),
        (7, 1, 2, 14.0, JUNE, JUNE),
    ]
    assert _rows(R.product_sales_summary(products, items)) == [
        (70, 18.25, 2, 2, 3, 35.5),
        (71, 3.0, 2, 2, 5, 13.5),
        (72, None, 0, 0, 0, 0.0),
    ]
