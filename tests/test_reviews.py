"""Reports over sales, stock, logins and states: against SQL, step-by-step versions and laws."""

import datetime as dt
import random

import pytest
from ledgerline.operators import incidents, sales
from ledgerline.plans import reviews as P
from ledgerline.plans.runs import apply_requests
from ledgerline.sources.tables import read_shop, read_table

import serial_model as M
from helpers import assert_same, duck, scale_dir

CASES = [
    (P.sales_subtotals, sales.SALES_SUBTOTALS_SQL),
    (P.orders_after_failed_logins, incidents.ORDERS_AFTER_FAILED_LOGINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, scale, job, sql):
    folder = scale_dir(data_root, scale)
    assert_same(job(spark, folder), duck(folder, sql))


def test_login_interval_includes_both_ends(spark):
    noon = dt.datetime(2025, 7, 1, 12)
    at = lambda minutes, micros=0: noon + dt.timedelta(minutes=minutes, microseconds=micros)
    # Made-up accounts; two share an email.
    users = spark.createDataFrame([(1, "a@x.example", "right"), (2, "a@x.example", "other")], "id bigint, email string, password string")
    attempts = [("a@x.example", p, t) for p, t in [("bad", at(0)), ("bad", at(0)), ("right", at(1)), ("bad", at(0, -1)), ("", at(2)), ("bad", at(61))]]
    attempts = spark.createDataFrame([*attempts, ("A@x.example", "bad", at(5))], "email string, password string, received_at timestamp")
    orders = spark.createDataFrame([(9, 90, 1, at(60)), (8, 80, 2, at(0)), (7, 70, 2, at(200)), (6, 60, None, at(1))], "seq bigint, order_id bigint, user_id bigint, received_at timestamp")
    found = incidents.orders_after_failed_logins(orders, attempts, users).select("seq", "user_id", "failures")
    assert sorted(map(tuple, found.collect())) == [(8, 2, 3), (9, 1, 2)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_buyers_of_any_days(spark, data_root, tmp_path, scale):
    orders = read_shop(spark, scale_dir(data_root, scale)).orders
    rows = [(r.created_at.date(), r.user_id) for r in orders.collect()]
    first, last = min(d for d, _ in rows), max(d for d, _ in rows)
    exact = lambda a, b: len({u for d, u in rows if a <= d <= b and u is not None})
    near = lambda n, true: n == true if true <= 100 else abs(n - true) <= 0.05 * true + 1
    middle = first + (last - first) / 2
    # Days are added in two parts; the second leaves the first as it is.
    sales.add_daily_buyers(orders.where(sales.utc_day("created_at") <= middle), str(tmp_path / "days"))
    stored = sales.add_daily_buyers(orders, str(tmp_path / "days"))
    assert stored.count() == len({d for d, _ in rows})
    found = dict(sales.active_buyers(stored).collect())
    assert sorted(found) == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    assert all(near(n, exact(day - dt.timedelta(29), day)) for day, n in found.items())
    assert near(sales.buyers_between(stored, first, last), exact(first, last))
    assert sales.buyers_between(stored, last + dt.timedelta(1), last + dt.timedelta(9)) == 0


def stockouts(products, changes, requests, answers):
    """Follow every applied request in log order."""
    done = {(a["log"], a["seq"]): a for a in answers if a["outcome"] == "ok"}
    open_, periods, count = {}, [], {}

    def turn(product, out, seq, at):
        if out and product not in open_:
            count[product] = count.get(product, 0) + 1
            open_[product] = [product, count[product], seq, None, at, None, 0]
            periods.append(open_[product])
        elif not out and product in open_:
            open_[product][3], open_[product][5] = seq, at
            del open_[product]

    empty = lambda stock: stock is None or stock <= 0
    for p in products:
        turn(p["id"], empty(p["stock"]), None, None)
    for log, r in sorted([("product_changes", r) for r in changes] + [("order_requests", r) for r in requests], key=lambda x: x[1]["seq"]):
        answer = done.get((log, r["seq"]))
        if answer and log == "product_changes":
            product = answer["new_id"] if r["action"] == "create" else M.parse_id(r["raw_id"])
            turn(product, r["action"] != "delete" and empty(r["stock"]), r["seq"], r["received_at"])
        elif answer:
            for product in {i["product_id"] for i in r["items"]} & set(open_):
                open_[product][6] += 1
    return periods


def assert_same_periods(found, expected):
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: r[:2])
    assert order(found.collect()) == order(expected)


def test_stockouts_follow_the_logs(spark, data_root, tmp_path):
    folder = scale_dir(data_root, "odd")
    run = apply_requests(spark, folder, folder, str(tmp_path))
    tables = [
        read_shop(spark, folder).products,
        read_table(spark, folder, "product_changes"),
        read_table(spark, folder, "order_requests"),
        spark.read.parquet(f"{run.state}/answers.parquet"),
    ]
    expected = stockouts(*[[r.asDict() for r in t.collect()] for t in tables])
    assert len(expected) > 10
    assert_same_periods(incidents.product_stockouts(*tables), expected)


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 60])
def test_stockouts_of_busy_products(spark, rows_per_bucket):
    """Made-up logs in which few products run out, return, and are deleted again and again."""
    chance, exists, changes, requests, answers = random.Random(3), {1, 2, 3}, [], [], []
    products = [{"id": 1, "stock": 0}, {"id": 2, "stock": 5}, {"id": 3, "stock": None}]
    for seq in range(600):
        at = dt.datetime(2025, 7, 1) + dt.timedelta(minutes=chance.randrange(600))
        if chance.random() < 0.5:
            items = [{"product_id": chance.randrange(1, 9), "quantity": 1} for _ in range(3)]
            ok = {i["product_id"] for i in items} <= exists
            requests.append({"seq": seq, "items": items})
            answers.append({"log": "order_requests", "seq": seq, "outcome": "ok" if ok else "unknown_product", "new_id": seq})
            continue
        action, product = chance.choice(["create", "replace", "replace", "replace", "delete"]), chance.choice([1, 1, 1, 2, 3])
        new_id = max(exists | {3}) + 1 if action == "create" and len(exists) < 6 else None
        ok = new_id is not None if action == "create" else product in exists and (action != "delete" or product != 1)
        if ok:
            (exists.discard if action == "delete" else exists.add)(new_id or product)
        changes.append(
            {"seq": seq, "action": action, "raw_id": None if action == "create" else f" {product}x", "received_at": at, "stock": chance.choice([None, 0, -1, 4, 9])}
        )
        answers.append({"log": "product_changes", "seq": seq, "outcome": "ok" if ok else "unknown", "new_id": new_id})
    schemas = [
        "id bigint, stock bigint",
        "seq bigint, action string, raw_id string, received_at timestamp, stock bigint",
        "seq bigint, items array<struct<product_id bigint, quantity bigint>>",
        "log string, seq bigint, outcome string, new_id bigint",
    ]
    rows = [products, changes, requests, answers]
    expected = stockouts(*rows)
    assert len(expected) > 20 and any(p[1] > 9 for p in expected) and sum(p[6] > 1 for p in expected) > 5
    tables = [spark.createDataFrame(r, s) for r, s in zip(rows, schemas)]
    assert_same_periods(incidents.product_stockouts(*tables, rows_per_bucket=rows_per_bucket), expected)


def test_differences_of_states(spark, data_root, small):
    # Every kind of change, by hand.
    table = lambda rows: spark.createDataFrame(rows, "id bigint, name string, stock bigint")
    from ledgerline.operators.differences import table_differences

    before = table([(1, "a", 1), (2, None, 2), (3, "", 3), (3, "", 3), (4, "d", None), (5, "e", 5)])
    after = table([(1, "a", 1), (2, "", 3), (3, "", 3), (4, "d", None), (6, "f", 6)])
    rows = lambda a, b: sorted(map(tuple, table_differences(a, b).collect()))
    assert rows(before, after) == [(2, "changed", "name,stock"), (5, "removed", None), (6, "added", None)]
    assert rows(after, before) == [(2, "changed", "name,stock"), (5, "added", None), (6, "removed", None)]
    assert P.shop_diff(spark, small, small).count() == 0
    changes = P.shop_diff(spark, small).groupBy("table_name").count().collect()
    assert {r.table_name for r in changes} == {"users", "products", "orders", "order_items"}
