"""Expected answers and daily defect counts against one request at a time."""

import datetime as dt
from decimal import Decimal

import pytest
from ledgerline.operators.defects import defects_daily
from ledgerline.operators.responses import expected_responses
from ledgerline.plans.runs import LOGS, apply_requests
from ledgerline.sources.tables import read_shop, read_table

import serial_model as M
from helpers import scale_dir

ALL_LOGS = ("registrations", "login_attempts", "product_changes", "order_requests", "status_changes", "lookup_keys")


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def specified_answers(users, products, orders, last, logs):
    """Handle every request in turn as the specification demands."""
    accounts = {(u["email"], u["password"]) for u in users}
    emails, user_ids = {u["email"] for u in users}, {u["id"] for u in users}
    catalog = {p["id"]: [p["price"], p["stock"] or 0] for p in products}
    order_ids, last, out = {o["id"] for o in orders}, dict(last), {}

    def new_id(table):
        last[table] = last.get(table, 0) + 1
        return last[table]

    def register(r):
        email, password = r["email"], r["password"]
        if M.blank(r["name"]) or M.blank(email) or M.blank(password):
            return 400
        if "." not in email.partition("@")[2] or len(password) < 8 or email in emails:
            return 400
        emails.add(email), accounts.add((email, password)), user_ids.add(new_id("users"))
        return 201

    def login(r):
        if M.blank(r["email"]) or M.blank(r["password"]):
            return 400
        return 200 if (r["email"], r["password"]) in accounts else 401

    def change(r):
        product = M.parse_id(r["raw_id"])
        if r["action"] == "create":
            if M.blank(r["name"]) or not r["has_price"] or not (r["price"] or 0) > 0 or r["stock"] is None or r["stock"] < 0:
                return 400
            catalog[new_id("products")] = [r["price"], r["stock"]]
            return 201
        if r["action"] == "delete":
            catalog.pop(product, None)
        elif product not in catalog:
            return 404
        else:
            catalog[product] = [r["price"], r["stock"] or 0]
        return 200

    def order(r):
        if not r["user_id"] or not r["items"]:
            return 400
        if r["user_id"] not in user_ids or any(i["product_id"] not in catalog for i in r["items"]):
            return 404
        need = {}
        for i in r["items"]:
            if not (i["quantity"] or 0) > 0:
                return 400
            need[i["product_id"]] = need.get(i["product_id"], 0) + i["quantity"]
        if any(n > catalog[p][1] for p, n in need.items()):
            return 400
        for p, n in need.items():
            catalog[p][1] -= n
        order_ids.add(new_id("orders"))
        return 201, float(sum(i["quantity"] * Decimal(repr(catalog[i["product_id"]][0] or 0)) for i in r["items"]))

    def restate(r):
        if r["status"] not in M.ALLOWED:
            return 400
        return 200 if M.parse_id(r["raw_id"]) in order_ids else 404

    def look_up(r):
        return 200 if M.parse_id(r["raw_id"]) in {"user": user_ids, "product": catalog, "order": order_ids}[r["entity"]] else 404

    handlers = dict(zip(ALL_LOGS, (register, login, change, order, restate, look_up)))
    for log, r in sorted(((log, r) for log in logs for r in logs[log]), key=lambda x: x[1]["seq"]):
        answer = handlers[log](r)
        out[log, r["seq"]] = answer if isinstance(answer, tuple) else (answer, None)
    return out


@pytest.mark.parametrize("scale,rows_per_bucket", [("sf0.001", 2_000_000), ("odd", 300)])
def test_expected_responses(spark, data_root, scale, rows_per_bucket):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    logs = {log: read_table(spark, folder, log) for log in ALL_LOGS}
    found = expected_responses(shop, *logs.values(), rows_per_bucket=rows_per_bucket)
    assert found.columns == ["log", "seq", "status_code", "total"]
    found = found.collect()
    last = {r.table_name: r.last_id for r in shop.counters.collect()}
    wanted = specified_answers(
        *map(rows, (shop.users, shop.products, shop.orders)), last, {log: rows(t) for log, t in logs.items()}
    )
    assert len(found) == len(wanted)
    assert {(r.log, r.seq): (r.status_code, r.total) for r in found} == wanted


def test_requests_see_only_what_came_before(spark, tmp_path):
    """A made-up log: stock is sold out, replaced, sold again; records appear and vanish."""
    import ledgerline.schema as S
    from ledgerline.sources.tables import Shop

    at = dt.datetime(2025, 7, 1)
    table = lambda name, *values: spark.createDataFrame(
        [tuple(v.get(f.name) for f in S.TABLES[name].fields) for v in values], S.TABLES[name]
    )
    shop = Shop(
        table("shop_users", {"id": 1, "email": "a@x.example", "password": "made-up-1"}),
        table("shop_products", {"id": 1, "price": 2.5, "stock": 3}),
        table("shop_orders"), table("order_items"), table("id_counters", {"table_name": "users", "last_id": 1}, {"table_name": "products", "last_id": 1}),
    )
    order = lambda seq, user, *items: {"seq": seq, "user_id": user, "received_at": at, "items": [{"product_id": p, "quantity": q} for p, q in items]}
    found = expected_responses(
        shop,
        table("registrations", {"seq": 10, "name": "B", "email": "b@x.example", "password": "made-up-2"}),
        table("login_attempts", *[{"seq": s, "email": "b@x.example", "password": "made-up-2"} for s in (9, 11)]),
        table(
            "product_changes",
            {"seq": 20, "action": "replace", "raw_id": "1", "price": None, "stock": 4},
            {"seq": 30, "action": "delete", "raw_id": " 1x"},
            {"seq": 32, "action": "replace", "raw_id": "1", "price": 1.0, "stock": 4},
            {"seq": 33, "action": "create", "name": "new", "has_price": True, "price": 0.1, "stock": 3},
        ),
        table(
            "order_requests",
            order(8, 2, (1, 1)), order(12, 2, (1, 1), (1, 1)), order(13, 1, (1, 2)), order(14, 1, (1, 1)),
            order(21, 1, (1, 4)), order(31, 1, (1, 1)), order(34, 1, (2, 3)), order(35, 1, (2, 1)), order(36, 1), order(37, 0, (2, 1)),
        ),
        table("status_changes", *[{"seq": s, "raw_id": "1", "status": v} for s, v in ((7, "shipped"), (15, "shipped"), (16, "Shipped"))]),
        table("lookup_keys", *[{"seq": s, "entity": e, "raw_id": i} for s, e, i in ((5, "user", "2"), (17, "user", "2"), (18, "product", "1"), (40, "product", "1"), (41, "order", "4"), (42, "order", None))]),
    )
    assert {r.seq: (r.status_code, r.total) for r in found.collect()} == {
        5: (404, None), 7: (404, None), 8: (404, None), 9: (401, None), 10: (201, None), 11: (200, None),
        12: (201, 5.0), 13: (400, None), 14: (201, 2.5), 15: (200, None), 16: (400, None), 17: (200, None),
        18: (200, None), 20: (200, None), 21: (201, 0.0), 30: (200, None), 31: (404, None), 32: (404, None),
        33: (201, None), 34: (201, 0.3), 35: (400, None), 36: (400, None), 37: (400, None), 40: (404, None),
        41: (200, None), 42: (404, None),
    }


def counts(users, products, orders):
    """The defects of one moment."""
    malformed = lambda e: e is not None and "." not in e.partition("@")[2]
    return (
        len(users), sum(malformed(u["email"]) for u in users),
        sum(u["password"] is not None and not u["password"].startswith("$2") for u in users),
        len(products), sum((p["price"] or 0) < 0 for p in products),
        sum(p["stock"] is None or p["stock"] < 0 for p in products),
        len(orders), sum(o["status"] is not None and o["status"] not in M.ALLOWED for o in orders),
    )


def test_daily_defects_without_requests(spark, small):
    shop, logs = read_shop(spark, small), [read_table(spark, small, log).limit(0) for log in LOGS]
    none = spark.createDataFrame([], "log string, seq bigint, outcome string, new_id bigint, total double")
    assert defects_daily(shop, *logs, none).count() == 0
