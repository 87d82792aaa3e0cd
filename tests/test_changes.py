import pytest
from pyspark.sql import functions as F

from ledgerline.functions import ids as I
from ledgerline.operators import changes as C
from ledgerline.plans import changes as P
from ledgerline.sources.tables import read_shop, read_table

import serial_model as M
from helpers import scale_dir

SCALES = ["sf0.001", "odd"]


def _last(shop, name):
    return I.counter_value(shop.counters, name)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("strict", [False, True])
def test_register_equals_serial(spark, data_root, scale, strict):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    regs = read_table(spark, folder, "registrations")
    job = P.users_register_strict if strict else P.users_register
    got = {r.seq: (r.outcome, r.user_id) for r in job(spark, folder).collect()}
    emails = [r.email for r in shop.users.select("email").collect()]
    want = M.register(emails, M.records(regs.toPandas()), _last(shop, "users"), strict)
    assert got == want


def test_register_batches_equal_whole(spark, medium):
    """Applying the log in two consecutive batches gives the same outcomes."""
    shop = read_shop(spark, medium)
    regs = read_table(spark, medium, "registrations")
    whole = C.register_users(shop.users, regs, shop.counters)
    cut = regs.approxQuantile("seq", [0.5], 0.0)[0]
    first = C.register_users(shop.users, regs.filter(F.col("seq") <= cut), shop.counters)
    second = C.register_users(first.table, regs.filter(F.col("seq") > cut), first.counters)
    split = first.outcomes.unionByName(second.outcomes)
    assert whole.outcomes.exceptAll(split).count() == 0 and split.exceptAll(whole.outcomes).count() == 0


def test_register_edge_cases(spark):
    # Made-up accounts for the test.
    users = spark.createDataFrame(
        [(1, "A", "taken@x.io", "p", "customer", None)],
        "id bigint, name string, email string, password string, role string, created_at timestamp",
    )
    regs = spark.createDataFrame(
        [
            (1, "", "a@x.io", "longpassword", None, None),
            (2, "B", "a@x.io", "longpassword", None, None),
            (3, "C", "a@x.io", "longpassword", None, None),
            (4, "D", "A@x.io", "longpassword", None, None),
            (5, "E", "taken@x.io", "longpassword", None, None),
            (6, " ", "b@x.io", "short", None, None),
        ],
        "seq bigint, name string, email string, password string, sent_at timestamp, received_at timestamp",
    )
    got = {r.seq: (r.outcome, r.user_id) for r in C.registration_outcomes(users, regs, 10).collect()}
    assert got == {1: ("missing_field", None), 2: ("ok", 11), 3: ("duplicate_email", None),
                   4: ("ok", 12), 5: ("duplicate_email", None), 6: ("ok", 13)}
    strict = {r.seq: r.outcome for r in C.registration_outcomes(users, regs, 10, strict=True).collect()}
    assert strict[6] == "short_password"


@pytest.mark.parametrize("scale", SCALES)
def test_assign_ids_dense(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    got = P.assign_ids(spark, folder).orderBy("seq").collect()
    base = _last(shop, "users")
    assert [r.id for r in got] == list(range(base + 1, base + 1 + len(got)))


def test_dense_ids_with_many_buckets(spark, medium):
    regs = read_table(spark, medium, "registrations").select("seq").repartition(7)
    got = I.assign_dense_ids(regs, ["seq"], 100, "id", rows_per_bucket=37).orderBy("seq").collect()
    assert [r.id for r in got] == list(range(101, 101 + len(got)))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("strict", [False, True])
def test_products_create_equals_serial(spark, data_root, scale, strict):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    changes = read_table(spark, folder, "product_changes")
    job = P.products_create_strict if strict else P.products_create
    got = {r.seq: (r.outcome, r.product_id) for r in job(spark, folder).collect()}
    creates = M.records(changes.filter("action = 'create'").toPandas())
    assert got == M.create_products(creates, _last(shop, "products"), strict)


@pytest.mark.parametrize("scale", SCALES)
def test_replace_and_delete_equal_serial(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    changes = M.records(read_table(spark, folder, "product_changes").toPandas())
    catalog = {p["id"]: p for p in M.records(shop.products.toPandas())}
    replaced = dict(catalog)
    for r in sorted(changes, key=lambda r: r["seq"]):
        pid = M.parse_id(r["raw_id"])
        if r["action"] == "replace" and pid in replaced:
            replaced[pid] = dict(replaced[pid], name=r["name"], price=r["price"], stock=r["stock"],
                                 description=r["description"] or "", category=r["category"] or "")
    got = {r.id: r.asDict() for r in P.products_replace(spark, folder).collect()}
    assert set(got) == set(replaced)
    for k, want in replaced.items():
        for c in ("name", "description", "price", "stock", "category"):
            assert got[k][c] == want[c], (k, c)
    deleted = {M.parse_id(r["raw_id"]) for r in changes if r["action"] == "delete"}
    kept = {r.id for r in P.products_delete(spark, folder).collect()}
    assert kept == set(catalog) - deleted
    outcomes = {r.seq: (r.action, r.product_id, r.outcome) for r in P.product_change_outcomes(spark, folder).collect()}
    for r in changes:
        if r["action"] in ("replace", "delete"):
            pid = M.parse_id(r["raw_id"])
            want = "ok" if r["action"] == "delete" or pid in catalog else "not_found"
            assert outcomes[r["seq"]] == (r["action"], pid, want)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("strict", [False, True])
def test_status_equals_serial(spark, data_root, scale, strict):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    changes = read_table(spark, folder, "status_changes")
    want_out, want_status = M.set_status(M.records(shop.orders.toPandas()), M.records(changes.toPandas()), strict)
    job = P.orders_set_status_strict if strict else P.orders_set_status
    got = {r.id: r.status for r in job(spark, folder).collect()}
    assert got == want_status
    applied = C.set_statuses(shop.orders, changes, strict)
    assert {r.seq: r.outcome for r in applied.outcomes.collect()} == want_out
    if not strict:
        assert {r.seq: r.outcome for r in P.status_change_outcomes(spark, folder).collect()} == want_out


@pytest.mark.parametrize("scale", SCALES)
def test_place_equals_serial(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    reqs = read_table(spark, folder, "order_requests")
    users = {r.id for r in shop.users.select("id").collect()}
    prices = {r.id: r.price for r in shop.products.select("id", "price").collect()}
    want, lines = M.place(users, prices, M.records(reqs.toPandas()), _last(shop, "orders"), _last(shop, "order_items"))
    got = {r.seq: (r.outcome, r.bad_product_id, r.order_id, r.total) for r in P.orders_place(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[:3] == w[:3], k
        assert (g[3] is None) == (w[3] is None) and (g[3] is None or abs(g[3] - w[3]) < 1e-9), k
    got_lines = sorted(tuple(r) for r in P.orders_place_items(spark, folder).collect())
    assert got_lines == sorted(lines, key=lambda t: t[0])


def test_registration_outcomes_daily(spark, small):
    shop = read_shop(spark, small)
    regs = read_table(spark, small, "registrations")
    emails = [r.email for r in shop.users.select("email").collect()]
    recs = M.records(regs.toPandas())
    want_out = M.register(emails, recs, 0)
    want = {}
    for r in recs:
        key = (r["received_at"].date(), want_out[r["seq"]][0])
        want[key] = want.get(key, 0) + 1
    got = {(r.day, r.outcome): r.n for r in P.registration_outcomes_daily(spark, small).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_check_stock_equals_serial(spark, data_root, scale):
    from ledgerline.operators.stock import check_stock

    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    reqs = read_table(spark, folder, "order_requests")
    users = {r.id for r in shop.users.select("id").collect()}
    stock = {r.id: r.stock for r in shop.products.select("id", "stock").collect()}
    want, _ = M.check_stock(users, stock, M.records(reqs.toPandas()))
    got = {r.seq: r.outcome for r in check_stock(reqs, shop.users, shop.products).collect()}
    assert got == want


def test_check_stock_small_case(spark):
    from ledgerline.operators.stock import check_stock

    users = spark.createDataFrame([(1,)], "id bigint")
    products = spark.createDataFrame([(5, 10, 1.0), (6, None, 2.0)], "id bigint, stock bigint, price double")
    reqs = spark.createDataFrame(
        [(1, 1, [(5, 8)]), (2, 1, [(5, 5)]), (3, 1, [(5, 2)]), (4, 1, [(6, 1)]), (5, 1, [(5, 0)])],
        "seq bigint, user_id bigint, items array<struct<product_id:bigint,quantity:bigint>>",
    ).withColumn("received_at", F.current_timestamp())
    got = {r.seq: r.outcome for r in check_stock(reqs, users, products).collect()}
    assert got == {1: "ok", 2: "insufficient_stock", 3: "ok", 4: "insufficient_stock", 5: "invalid_quantity"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_product_log_replay_equals_serial(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    changes = M.records(read_table(spark, folder, "product_changes").toPandas())
    want, _ = M.replay_products(M.records(shop.products.toPandas()), changes, _last(shop, "products"))
    got = {r.id: r.asDict() for r in P.product_changes_apply(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in ("name", "description", "price", "stock", "category"):
            assert got[k][c] == w[c], (k, c)


def test_product_log_edge_cases(spark):
    # A replace and delete that target a product created later in the same log.
    products = spark.createDataFrame(
        [(1, "A", "", 1.0, 1, "c", None)],
        "id bigint, name string, description string, price double, stock bigint, category string, created_at timestamp",
    )
    counters = spark.createDataFrame([("products", 10)], "table_name string, last_id bigint")
    log = spark.createDataFrame(
        [
            (1, "replace", "11", "early", None, 9.0, None, 9, None),
            (2, "delete", "11", None, None, None, None, None, None),
            (3, "create", None, "N", None, 2.0, True, 5, None),
            (4, "replace", "11", "late", None, 3.0, None, 6, "x"),
            (5, "delete", "1", None, None, None, None, None, None),
            (6, "replace", "1", "gone", None, 1.0, None, 1, None),
        ],
        "seq bigint, action string, raw_id string, name string, description string, price double, "
        "has_price boolean, stock bigint, category string",
    ).withColumn("received_at", F.current_timestamp())
    out = {r.id: r for r in C.apply_product_log(products, log, counters).table.collect()}
    assert set(out) == {11}
    assert (out[11].name, out[11].price, out[11].stock, out[11].category) == ("late", 3.0, 6, "x")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_request_log_replay_equals_serial(spark, data_root, scale):
    from ledgerline.operators.replay import replay_logs

    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    logs = {n: read_table(spark, folder, n) for n in ("registrations", "product_changes", "order_requests", "status_changes")}
    counters = {r.table_name: r.last_id for r in shop.counters.collect()}
    want_users, want_catalog, want_orders, want_items, want_last = M.replay_all(
        M.records(shop.users.toPandas()), M.records(shop.products.toPandas()), M.records(shop.orders.toPandas()),
        None, counters, *[M.records(logs[n].toPandas()) for n in logs],
    )
    got = replay_logs(shop.users, shop.products, shop.orders, shop.items, shop.counters, *logs.values())
    assert {r.id for r in got.users.collect()} == set(want_users)
    prods = {r.id: r for r in got.products.collect()}
    assert set(prods) == set(want_catalog)
    assert all(prods[k].price == v["price"] and prods[k].stock == v["stock"] for k, v in want_catalog.items())
    orders = {r.id: r for r in got.orders.collect()}
    assert set(orders) == set(want_orders)
    for k, v in want_orders.items():
        assert orders[k].status == v["status"], k
        assert orders[k].total == pytest.approx(v["total"], abs=1e-9) if v["total"] is not None else orders[k].total is None
    new = sorted(tuple(r) for r in got.items.filter(F.col("id") > counters.get("order_items", 0)).collect())
    assert new == sorted(want_items)
    assert {r.table_name: r.last_id for r in got.counters.collect()} == want_last


def test_request_log_replay_interleaving(spark):
    """Made-up logs whose requests depend on earlier requests of other logs."""
    from ledgerline.operators.replay import replay_logs

    ts = "timestamp"
    users = spark.createDataFrame([(1, "A", "a@x.io", "pw", "customer", None)],
                                  f"id bigint, name string, email string, password string, role string, created_at {ts}")
    products = spark.createDataFrame([(1, "P", "", 10.0, 5, "c", None), (2, "Q", "", 20.0, 5, "c", None)],
                                     f"id bigint, name string, description string, price double, stock bigint, category string, created_at {ts}")
    orders = spark.createDataFrame([], f"id bigint, user_id bigint, total double, status string, created_at {ts}")
    items = spark.createDataFrame([], "id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double")
    counters = spark.createDataFrame([("users", 1), ("products", 2), ("orders", 0), ("order_items", 0)],
                                     "table_name string, last_id bigint")
    now = F.current_timestamp()
    regs = spark.createDataFrame([(5, "B", "b@x.io", "pw")], "seq bigint, name string, email string, password string") \
        .withColumn("sent_at", now).withColumn("received_at", now)
    changes = spark.createDataFrame(
        [(2, "create", None, "N", None, 7.0, True, 1, None),      # product 3 exists from seq 2
         (3, "replace", "1", "P2", None, 11.0, None, 5, None),    # product 1 costs 11 from seq 3
         (8, "replace", "1", "P3", None, 12.0, None, 5, None),    # ... and 12 from seq 8
         (9, "delete", "2", None, None, None, None, None, None)],  # product 2 gone from seq 9
        "seq bigint, action string, raw_id string, name string, description string, price double, "
        "has_price boolean, stock bigint, category string",
    ).withColumn("sent_at", now).withColumn("received_at", now)
    reqs = spark.createDataFrame(
        [(4, 2, [(1, 1)]),            # user 2 registers only at seq 5: unknown_user
         (6, 2, [(1, 1), (3, 2)]),    # ok at price 11 + 7
         (7, 1, [(4, 1)]),            # product 4 never exists
         (10, 1, [(2, 1)]),           # product 2 deleted at seq 9
         (11, 1, [(1, 3)])],          # ok at price 12
        "seq bigint, user_id bigint, items array<struct<product_id:bigint,quantity:bigint>>",
    ).withColumn("sent_at", now).withColumn("received_at", now)
    statuses = spark.createDataFrame([(1, "1", "shipped"), (12, "1", "delivered"), (13, "2", "")],
                                     "seq bigint, raw_id string, status string") \
        .withColumn("sent_at", now).withColumn("received_at", now)
    got = replay_logs(users, products, orders, items, counters, regs, changes, reqs, statuses)
    out = {r.seq: (r.outcome, r.bad_product_id, r.order_id, r.total) for r in got.order_outcomes.collect()}
    assert out == {4: ("unknown_user", None, None, None), 6: ("ok", None, 1, 18.0),
                   7: ("unknown_product", 4, None, None), 10: ("unknown_product", 2, None, None),
                   11: ("ok", None, 2, 12.0)}
    assert {r.id: r.status for r in got.orders.collect()} == {1: "delivered", 2: "pending"}
    assert sorted(tuple(r) for r in got.items.collect()) == [(1, 1, 1, 1, 11.0), (2, 1, 3, 2, 7.0), (3, 2, 1, 3, 12.0)]


def test_check_stock_with_many_buckets(spark, data_root):
    """The bucketed prefix sums give the same admissions as one bucket."""
    from ledgerline.operators.stock import check_stock

    folder = scale_dir(data_root, "sf0.001")
    shop = read_shop(spark, folder)
    reqs = read_table(spark, folder, "order_requests")
    one = {r.seq: r.outcome for r in check_stock(reqs, shop.users, shop.products).collect()}
    many = {r.seq: r.outcome for r in check_stock(reqs, shop.users, shop.products, rows_per_bucket=13).collect()}
    assert many == one


def test_prefix_sums_bucketed_equal_plain(spark):
    from pyspark.sql import Window

    from ledgerline.functions.ids import bucket_edges, bucketize
    from ledgerline.functions.prefix import exclusive_prefix_max, exclusive_prefix_sums

    df = spark.range(0, 3000).select(
        (F.col("id") * 7919 % 100_003).alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 11).alias("key"),
        (F.col("id") % 17).alias("v"),
    )
    edges = bucket_edges(df, "seq", rows_per_bucket=97)
    assert len(edges) > 10
    got = exclusive_prefix_sums(bucketize(df, "seq", edges), "key", "seq", {"s": "v"})
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("s", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert got.select("seq", "key", "v", "s").exceptAll(want.select("seq", "key", "v", "s")).count() == 0
    gm = exclusive_prefix_max(df, "seq", "v", "m", edges)
    wm = df.withColumn("m", F.max("v").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    assert gm.select("seq", "m").exceptAll(wm.select("seq", "m")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_request_log_replay_many_buckets(spark, data_root, scale):
    from ledgerline.operators.replay import replay_logs

    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    logs = [read_table(spark, folder, n) for n in ("registrations", "product_changes", "order_requests", "status_changes")]
    a = replay_logs(shop.users, shop.products, shop.orders, shop.items, shop.counters, *logs)
    b = replay_logs(shop.users, shop.products, shop.orders, shop.items, shop.counters, *logs, rows_per_bucket=11)
    assert a.order_outcomes.exceptAll(b.order_outcomes).count() == 0
    assert a.items.exceptAll(b.items).count() == 0


@pytest.mark.parametrize("scale,bucket_rows", [("sf0.01", 997), ("odd", 101)])
def test_check_stock_pruned_rounds_equal_serial(spark, data_root, scale, bucket_rows):
    """With several buckets the rounds also retire settled lines; the outcomes stay serial."""
    from ledgerline.operators.stock import check_stock

    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    reqs = read_table(spark, folder, "order_requests")
    users = {r.id for r in shop.users.select("id").collect()}
    stock = {r.id: r.stock for r in shop.products.select("id", "stock").collect()}
    want, _ = M.check_stock(users, stock, M.records(reqs.toPandas()))
    got = {r.seq: r.outcome for r in check_stock(reqs, shop.users, shop.products, rows_per_bucket=bucket_rows).collect()}
    assert got == want
