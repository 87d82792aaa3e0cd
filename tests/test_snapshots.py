import json

import pytest

from ledgerline.plans import snapshots as P
from ledgerline.sources import snapshots as SN

import serial_model as M
from helpers import scale_dir

ALLOWED = M.ALLOWED


def _docs(spark, folder):
    pdf = spark.read.parquet(f"{folder}/db_snapshots.parquet").toPandas()
    out = {}
    for f, body in zip(pdf.file_name, pdf.body):
        try:
            out[f] = json.loads(body)
        except ValueError:
            out[f] = None
    return out


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


SCALES = ["sf0.001", "sf0.1", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_import_summary(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    docs = _docs(spark, folder)
    want = {}
    for f, d in docs.items():
        if d is None:
            continue
        for t in ("users", "products", "orders", "order_items"):
            c = (d.get("_counters") or {}).get(t)
            want[(f, t)] = (len(d.get(t) or []), c)
    got = {(r.file_name, r.table_name): (r.n_rows, r.last_id) for r in P.snapshot_import(spark, folder).collect()}
    assert got == want


def test_truncated_body_is_quarantined(spark):
    # Made-up documents for the test: one whole, one cut off halfway.
    whole = json.dumps({"users": [{"id": 1, "email": "a@b.c"}], "products": [{"id": 1, "price": "2.50"}],
                        "orders": [], "_counters": {"users": 1}})
    rows = [("a.json", whole, None), ("b.json", whole[: len(whole) // 2], None)]
    snaps = spark.createDataFrame(rows, "file_name string, body string, taken_at timestamp")
    parsed = SN.parse_documents(snaps)
    assert [r.file_name for r in SN.invalid_documents(parsed).collect()] == ["b.json"]
    summary = {(r.file_name, r.table_name): (r.n_rows, r.last_id) for r in SN.import_summary(parsed).collect()}
    assert summary == {("a.json", "users"): (1, 1), ("a.json", "products"): (1, None),
                       ("a.json", "orders"): (0, None), ("a.json", "order_items"): (0, None)}
    assert [r.price for r in SN.table_rows(parsed, "products").collect()] == [2.5]


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_products(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    want = []
    for f, d in _docs(spark, folder).items():
        if d is None:
            continue
        for p in d.get("products") or []:
            want.append((f, p.get("id"), p.get("name"), p.get("description"), _num(p.get("price")), p.get("stock")))
    got = [(r.file_name, r.id, r.name, r.description, r.price, r.stock) for r in P.snapshot_products(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_audit_snapshots(spark, data_root, scale):
    import re

    folder = scale_dir(data_root, scale)
    want = {}
    for f, d in _docs(spark, folder).items():
        if d is None:
            continue
        users, products, orders = d.get("users") or [], d.get("products") or [], d.get("orders") or []
        want[f] = (
            len(users),
            sum(1 for u in users if u.get("email") is not None and not re.search(r"@.*\.", u["email"], re.S)),
            len(products),
            sum(1 for p in products if (_num(p.get("price")) or 0) < 0),
            sum(1 for p in products if p.get("stock") is None or p["stock"] < 0),
            len(orders),
            sum(1 for o in orders if o.get("status") is not None and o["status"] not in ALLOWED),
        )
    got = {r.file_name: tuple(r)[1:] for r in P.audit_snapshots(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_consolidate(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    docs = {f: d for f, d in _docs(spark, folder).items() if d is not None}
    got = {(r.table_name, r.file_name, r.old_id): r.new_id for r in P.snapshot_consolidate(spark, folder).collect()}
    for t in ("users", "products", "orders", "order_items"):
        pairs = sorted({(f, r["id"]) for f, d in docs.items() for r in (d.get(t) or []) if r.get("id") is not None})
        assert [got[(t, f, i)] for f, i in pairs] == list(range(1, len(pairs) + 1))
    merged = SN.consolidate(SN.parse_documents(spark.read.parquet(f"{folder}/db_snapshots.parquet")))
    items = merged.tables["order_items"].collect()
    for r in items:
        src = docs[r.file_name]
        assert (r.order_id is None) or any(got[("orders", r.file_name, o["id"])] == r.order_id for o in src["orders"])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.snapshot_import, SN.SNAPSHOT_IMPORT_SQL),
        (P.snapshot_products, SN.SNAPSHOT_PRODUCTS_SQL),
        (P.audit_snapshots, SN.AUDIT_SNAPSHOTS_SQL),
        (P.snapshot_consolidate, SN.SNAPSHOT_CONSOLIDATE_SQL),
    ],
    ids=["import", "products", "audit", "consolidate"],
)
def test_snapshot_matches_sql(spark, data_root, scale, job, sql):
    from helpers import assert_same, duck

    folder = scale_dir(data_root, scale)
    assert_same(job(spark, folder), duck(folder, sql))


def test_absent_arrays_count_zero_without_ansi(spark, data_root):
    """With ANSI mode off, size(NULL) is -1 in Spark; absent arrays must still count 0."""
    folder = scale_dir(data_root, "sf0.1")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        from helpers import assert_same, duck

        assert_same(P.snapshot_import(spark, folder), duck(folder, SN.SNAPSHOT_IMPORT_SQL))
        assert_same(P.audit_snapshots(spark, folder), duck(folder, SN.AUDIT_SNAPSHOTS_SQL))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_odd_elements_and_values(spark):
    """Elements that are no objects count as rows without values; whole numbers may be written 12.0."""
    body = {
        "users": [1, {"id": 2, "email": "nobody"}, None],
        "products": [{"id": 5, "price": "-25d", "stock": 12.0}, 7, {"id": "6", "price": "-2.5", "stock": "3.5"}],
        "_counters": {"users": 12.0, "products": "many"},
    }
    parsed = SN.parse_documents(spark.createDataFrame([("f", json.dumps(body))], "file_name string, body string"))
    assert sorted((r.table_name, r.n_rows, r.last_id) for r in SN.import_summary(parsed).collect()) == [
        ("order_items", 0, None), ("orders", 0, None), ("products", 3, None), ("users", 3, 12),
    ]
    products = SN.table_rows(parsed, "products").select("id", "price", "stock").collect()
    assert list(map(tuple, products)) == [(5, None, 12), (None, None, None), (6, -2.5, None)]
    assert SN.document_health(parsed).drop("file_name").first() == (3, 1, 3, 1, 2, 0, 0)
    merged = SN.consolidate(parsed)
    assert merged.tables["users"].count() == 1 and merged.tables["products"].count() == 2
