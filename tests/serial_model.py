"""One-request-at-a-time models of the shop's handlers, for checking the batch jobs.

These loop over requests in seq order in plain Python, the way the shop
itself handles them, and are only used on the small test tables.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

ALLOWED = {"pending", "processing", "shipped", "delivered", "cancelled"}
_ID = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)")


def none(v):
    if v is None:
        return None
    try:
        if v != v:
            return None
    except Exception:
        pass
    return v


def parse_id(raw):
    raw = none(raw)
    if raw is None:
        return None
    m = _ID.match(raw)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def money(x):
    x = none(x)
    if x is None:
        return None
    return Decimal(repr(float(x))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def blank(v):
    v = none(v)
    return v is None or v == ""


def records(pdf):
    out = []
    for r in pdf.to_dict("records"):
        out.append({k: none(v) for k, v in r.items()})
    return out


def register(user_emails, regs, last_id, strict=False):
    emails = set(e for e in user_emails if e is not None)
    out = {}
    for r in sorted(regs, key=lambda r: r["seq"]):
        if blank(r["name"]) or blank(r["email"]) or blank(r["password"]):
            out[r["seq"]] = ("missing_field", None)
        elif strict and not re.search(r"@.*\.", r["email"], re.S):
            out[r["seq"]] = ("invalid_email", None)
        elif strict and len(r["password"]) < 8:
            out[r["seq"]] = ("short_password", None)
        elif r["email"] in emails:
            out[r["seq"]] = ("duplicate_email", None)
        else:
            last_id += 1
            emails.add(r["email"])
            out[r["seq"]] = ("ok", last_id)
    return out


def create_products(creates, last_id, strict=False):
    out = {}
    for r in sorted(creates, key=lambda r: r["seq"]):
        if blank(r["name"]) or not r["has_price"]:
            out[r["seq"]] = ("missing_field", None)
        elif strict and not (r["price"] is not None and r["price"] > 0):
            out[r["seq"]] = ("invalid_price", None)
        elif strict and not (r["stock"] is not None and r["stock"] >= 0):
            out[r["seq"]] = ("invalid_stock", None)
        else:
            last_id += 1
            out[r["seq"]] = ("ok", last_id)
    return out


def set_status(orders, changes, strict=False):
    status = {o["id"]: o["status"] for o in orders}
    outcomes = {}
    for r in sorted(changes, key=lambda r: r["seq"]):
        oid = parse_id(r["raw_id"])
        if blank(r["status"]):
            outcomes[r["seq"]] = "missing_field"
        elif strict and r["status"] not in ALLOWED:
            outcomes[r["seq"]] = "invalid_status"
        elif oid not in status:
            outcomes[r["seq"]] = "not_found"
        else:
            outcomes[r["seq"]] = "ok"
            status[oid] = r["status"]
    return outcomes, status


def place(user_ids, prices, requests, orders_last, items_last):
    """Returns {seq: (outcome, bad, order_id, total)} and the new lines."""
    out, lines = {}, []
    for r in sorted(requests, key=lambda r: r["seq"]):
        items = r["items"]
        items = None if items is None else list(items)
        if r["user_id"] in (None, 0) or not items:
            out[r["seq"]] = ("missing_field", None, None, None)
            continue
        if r["user_id"] not in user_ids:
            out[r["seq"]] = ("unknown_user", None, None, None)
            continue
        bad = [i for i in items if i["product_id"] not in prices]
        if bad:
            out[r["seq"]] = ("unknown_product", bad[0]["product_id"], None, None)
            continue
        orders_last += 1
        total = sum((money(prices[i["product_id"]]) or Decimal(0)) for i in items)
        out[r["seq"]] = ("ok", None, orders_last, float(total))
        for i in items:
            items_last += 1
            lines.append((items_last, orders_last, i["product_id"], none(i["quantity"]), prices[i["product_id"]]))
    return out, lines


def check_stock(user_ids, stock, requests):
    """Serial stock admission; ``stock`` maps product id to stored stock."""
    remaining = {k: (v if v is not None else 0) for k, v in stock.items()}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        items = r["items"]
        items = None if items is None else list(items)
        if r["user_id"] in (None, 0) or not items:
            out[r["seq"]] = "missing_field"
        elif r["user_id"] not in user_ids:
            out[r["seq"]] = "unknown_user"
        elif any(i["product_id"] not in stock for i in items):
            out[r["seq"]] = "unknown_product"
        elif any(none(i["quantity"]) is None or i["quantity"] <= 0 for i in items):
            out[r["seq"]] = "invalid_quantity"
        else:
            need = {}
            for i in items:
                need[i["product_id"]] = need.get(i["product_id"], 0) + i["quantity"]
            if all(q <= remaining[p] for p, q in need.items()):
                for p, q in need.items():
                    remaining[p] -= q
                out[r["seq"]] = "ok"
            else:
                out[r["seq"]] = "insufficient_stock"
    return out, remaining


def replay_products(catalog, changes, last_id):
    """Serial replay of a product change log; returns {id: row} of survivors."""
    current = {p["id"]: dict(p) for p in catalog}
    for r in sorted(changes, key=lambda r: r["seq"]):
        if r["action"] == "create":
            if blank(r["name"]) or not r["has_price"]:
                continue
            last_id += 1
            current[last_id] = {
                "id": last_id, "name": r["name"], "description": r["description"] or "",
                "price": r["price"], "stock": r["stock"], "category": r["category"] or "",
                "created_at": r["received_at"],
            }
        elif r["action"] == "replace":
            pid = parse_id(r["raw_id"])
            if pid in current:
                current[pid].update(name=r["name"], description=r["description"] or "", price=r["price"],
                                    stock=r["stock"], category=r["category"] or "")
        elif r["action"] == "delete":
            current.pop(parse_id(r["raw_id"]), None)
    return current, last_id


def replay_all(users, products, orders, items, counters, regs, changes, requests, statuses, answers=None):
    """Serial replay of every log merged by seq; returns the final tables as dicts.

    ``answers``, a dict, receives (outcome, new_id, total) of each request by seq.
    """
    answers = {} if answers is None else answers
    users = {u["id"]: dict(u) for u in users}
    emails = {u["email"] for u in users.values() if u["email"] is not None}
    catalog = {p["id"]: dict(p) for p in products}
    orders = {o["id"]: dict(o) for o in orders}
    new_items = []
    last = dict(counters)

    def next_id(table):
        last[table] = last.get(table, 0) + 1
        return last[table]

    def register(r):
        if blank(r["name"]) or blank(r["email"]) or blank(r["password"]):
            return "missing_field", None, None
        if r["email"] in emails:
            return "duplicate_email", None, None
        new = next_id("users")
        emails.add(r["email"])
        users[new] = {"id": new, "email": r["email"]}
        return "ok", new, None

    def change(r):
        if r["action"] == "create":
            if blank(r["name"]) or not r["has_price"]:
                return "missing_field", None, None
            new = next_id("products")
            catalog[new] = {"id": new, "name": r["name"], "price": r["price"], "stock": r["stock"]}
            return "ok", new, None
        pid = parse_id(r["raw_id"])
        if r["action"] == "delete":
            catalog.pop(pid, None)
        elif pid in catalog:
            catalog[pid].update(name=r["name"], price=r["price"], stock=r["stock"])
        else:
            return "not_found", None, None
        return "ok", None, None

    def order(r):
        its = None if r["items"] is None else list(r["items"])
        if r["user_id"] in (None, 0) or not its:
            return "missing_field", None, None
        if r["user_id"] not in users:
            return "unknown_user", None, None
        if any(i["product_id"] not in catalog for i in its):
            return "unknown_product", None, None
        new = next_id("orders")
        total = float(sum((money(catalog[i["product_id"]]["price"]) or Decimal(0)) for i in its))
        orders[new] = {"id": new, "user_id": r["user_id"], "total": total, "status": "pending"}
        for i in its:
            price = catalog[i["product_id"]]["price"]
            new_items.append((next_id("order_items"), new, i["product_id"], none(i["quantity"]), price))
        return "ok", new, total

    def restate(r):
        oid = parse_id(r["raw_id"])
        if blank(r["status"]):
            return "missing_field", None, None
        if oid not in orders:
            return "not_found", None, None
        orders[oid]["status"] = r["status"]
        return "ok", None, None

    handlers = ((register, regs), (change, changes), (order, requests), (restate, statuses))
    events = [(r["seq"], handle, r) for handle, log in handlers for r in log]
    for seq, handle, r in sorted(events, key=lambda e: e[0]):
        answers[seq] = handle(r)
    return users, catalog, orders, new_items, last
