import gzip

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reads as Q
from ledgerline.plans import reads as P
from ledgerline.sources.tables import read_shop

from helpers import assert_same, duck, scale_dir

CASES = [
    (P.users_list, Q.USERS_LIST_SQL),
    (P.products_list, Q.PRODUCTS_LIST_SQL),
    (P.users_lookup, Q.USERS_LOOKUP_SQL),
    (P.products_lookup, Q.PRODUCTS_LOOKUP_SQL),
    (P.lookup_resolve, Q.LOOKUP_RESOLVE_SQL),
    (P.orders_list, Q.ORDERS_LIST_SQL),
    (P.users_match_credentials, Q.USERS_MATCH_CREDENTIALS_SQL),
    (P.user_order_history, Q.USER_ORDER_HISTORY_SQL),
    (P.product_sales_summary, Q.PRODUCT_SALES_SUMMARY_SQL),
    (P.order_items_dedupe, Q.ORDER_ITEMS_DEDUPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_read_matches_sql(spark, data_root, scale, job, sql):
    folder = scale_dir(data_root, scale)
    assert_same(job(spark, folder), duck(folder, sql))


def test_parse_id_forms(spark):
    from ledgerline.functions.rules import parse_id

    raw = ["12abc", " 12", "+12", "12.9", "abc", "", None, "-3", "\t7x", "99999999999999999999"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(parse_id("raw")).collect()]
    assert got == [12, 12, 12, 12, None, None, None, -3, 7, None]


def _brute_documents(shop):
    items = shop.items.toPandas()
    names = dict(shop.products.select("id", "name").toPandas().itertuples(index=False, name=None))
    docs = {}
    for r in items.sort_values("id", kind="stable").itertuples(index=False):
        q, u = r.quantity, r.unit_price
        sub = None if (q is None or u is None or q != q or u != u) else round(float(q) * float(u), 6)
        docs.setdefault(r.order_id, []).append((r.id, r.product_id, names.get(r.product_id, "unknown"), sub))
    return docs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_orders_detail_against_brute_force(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    expected = _brute_documents(shop)
    got = P.orders_detail(spark, folder).collect()
    assert len(got) == shop.orders.count()
    for row in got:
        lines = [
            (i.id, i.product_id, i.product_name, None if i.subtotal is None else round(i.subtotal, 6))
            for i in row["items"]
        ]
        assert lines == expected.get(row["id"], []), row["id"]


def test_orders_lookup_detail(spark, small):
    got = P.orders_lookup_detail(spark, small)
    shop = read_shop(spark, small)
    detail = {r["id"]: r for r in Q.orders_detail(shop.orders, shop.items, shop.products).collect()}
    keys = Q.parsed_keys(shop.orders.sparkSession.read.parquet(f"{small}/lookup_keys.parquet"), "order")
    assert got.count() == keys.count()
    for r in got.collect():
        if r.outcome == "ok":
            assert r["items"] == detail[r.id]["items"]
        else:
            assert r.id not in detail and r["items"] is None and r.status is None


def test_tables_export_round_trip(spark, data_root):
    from ledgerline.sources.export import read_export

    folder = scale_dir(data_root, "odd")
    report = {r.table_name: r.rows_written for r in P.tables_export(spark, folder).collect()}
    shop = read_shop(spark, folder)
    assert report == {
        "users": shop.users.count(),
        "products": shop.products.count(),
        "orders": shop.orders.count(),
        "order_items": shop.items.count(),
        "counters": shop.counters.count(),
    }


def test_export_is_exact(spark, data_root, tmp_path):
    from ledgerline.sources.export import export_shop, read_export

    folder = scale_dir(data_root, "odd")
    shop = read_shop(spark, folder)
    target = str(tmp_path / "export")
    export_shop(spark, shop, target)
    back = read_export(spark, target)
    for name, df in [("users", shop.users), ("products", shop.products), ("orders", shop.orders),
                     ("order_items", shop.items), ("counters", shop.counters)]:
        assert back[name].exceptAll(df).count() == 0
        assert df.exceptAll(back[name]).count() == 0
    # Rerunning a complete export changes nothing.
    assert export_shop(spark, shop, target).count() == 5


def test_json_keeps_explicit_nulls_and_microseconds(spark, tmp_path):
    import datetime as dt

    from ledgerline.sources.export import read_json, write_json

    ts = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)
    df = spark.createDataFrame([(1, None, ts, "Sartén ñ “x”")], "id bigint, name string, at timestamp, t string")
    path = str(tmp_path / "out")
    write_json(df, path)
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert '"name":null' in text
    back = read_json(spark, path, df.schema).collect()
    assert back == df.collect()


def test_export_finishes_after_a_stop(spark, data_root, tmp_path):
    """A stopped export (tables written, no manifest) is not readable; a rerun completes it."""
    from ledgerline.sources.export import export_shop, read_export, write_parquet

    folder = scale_dir(data_root, "sf0.001")
    shop = read_shop(spark, folder)
    target = str(tmp_path / "export")
    write_parquet(shop.users, f"{target}/users")  # what a stopped run leaves behind
    with pytest.raises(Exception):
        read_export(spark, target, fmt="parquet")
    report = {r.table_name: r.rows_written for r in export_shop(spark, shop, target, fmt="parquet").collect()}
    assert report["order_items"] == shop.items.count() and report["counters"] == shop.counters.count()
    back = read_export(spark, target, fmt="parquet")
    assert back["orders"].exceptAll(shop.orders).count() == 0 and shop.orders.exceptAll(back["orders"]).count() == 0


def test_json_documents_are_stored_compressed(spark, tmp_path):
    from ledgerline.sources.export import read_json, write_json

    df = spark.range(5000).selectExpr("id AS customer_number", "CAST(NULL AS STRING) AS delivery_note").coalesce(1)
    write_json(df, str(tmp_path / "docs"))
    [file] = (tmp_path / "docs").glob("part-*")
    plain = gzip.decompress(file.read_bytes())
    assert plain.startswith(b'{"customer_number":0,"delivery_note":null}\n')
    assert file.stat().st_size < len(plain) / 4
    assert read_json(spark, str(tmp_path / "docs"), df.schema).exceptAll(df).isEmpty()
