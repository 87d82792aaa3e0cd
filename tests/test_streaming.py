import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import changes as C
from ledgerline.operators import orders as O
from ledgerline.operators.stock import check_stock
from ledgerline.sources.tables import read_shop, read_table
from ledgerline.streaming import jobs as J

import serial_model as M
from helpers import scale_dir


def split_log(folder, name, target, parts):
    """Write the log as ``parts`` files of consecutive seq, oldest first."""
    table = pq.read_table(f"{folder}/{name}.parquet").sort_by("seq")
    os.makedirs(target, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for k in range(parts):
        path = f"{target}/part-{k:03d}.parquet"
        pq.write_table(table.slice(bounds[k], bounds[k + 1] - bounds[k]), path)
        os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))
    return target


def as_dict(df, key="seq"):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in df.collect()}


@pytest.fixture
def folder(data_root):
    return scale_dir(data_root, "sf0.001")


def test_registrations_stream_equals_batch(spark, folder, tmp_path):
    shop = read_shop(spark, folder)
    regs = read_table(spark, folder, "registrations")
    want = as_dict(C.register_users(shop.users, regs, shop.counters).outcomes)
    src = split_log(folder, "registrations", str(tmp_path / "src"), 4)
    got = J.registrations_stream(spark, folder, source=src, root=str(tmp_path / "out"), max_files_per_trigger=1)
    assert as_dict(got) == want
    assert as_dict(J.registrations_stream(spark, folder)) == want


def test_registrations_stream_restart(spark, folder, tmp_path):
    shop = read_shop(spark, folder)
    regs = read_table(spark, folder, "registrations")
    want = as_dict(C.register_users(shop.users, regs, shop.counters).outcomes)
    staged = split_log(folder, "registrations", str(tmp_path / "staged"), 4)
    src = tmp_path / "src"
    src.mkdir()
    files = sorted(os.listdir(staged))
    for f in files[:2]:
        os.link(f"{staged}/{f}", src / f)
    root = str(tmp_path / "out")
    first = J.registrations_stream(spark, folder, source=str(src), root=root, max_files_per_trigger=1)
    assert first.count() < len(want)
    for f in files[2:]:
        os.link(f"{staged}/{f}", src / f)
    again = J.registrations_stream(spark, folder, source=str(src), root=root, max_files_per_trigger=1)
    assert again.count() == len(want)
    assert as_dict(again) == want


def test_orders_place_stream_equals_batch(spark, folder, tmp_path):
    shop = read_shop(spark, folder)
    reqs = read_table(spark, folder, "order_requests")
    placed = O.place_orders(shop.users, shop.products, reqs, shop.counters)
    want = as_dict(placed.outcomes.select("seq", "outcome", "order_id", "total"))
    src = split_log(folder, "order_requests", str(tmp_path / "src"), 3)
    root = str(tmp_path / "out")
    got = J.orders_place_stream(spark, folder, source=src, root=root, max_files_per_trigger=1)
    assert as_dict(got) == want
    items = spark.read.parquet(f"{root}/order_items").drop("batch")
    assert items.exceptAll(placed.new_items).count() == 0 and placed.new_items.exceptAll(items).count() == 0


def test_check_stock_stream_equals_batch(spark, folder, tmp_path):
    shop = read_shop(spark, folder)
    reqs = read_table(spark, folder, "order_requests")
    want = as_dict(check_stock(reqs, shop.users, shop.products))
    src = split_log(folder, "order_requests", str(tmp_path / "src"), 3)
    got = J.orders_check_stock_stream(spark, folder, source=src, root=str(tmp_path / "out"), max_files_per_trigger=1)
    assert as_dict(got) == want


def test_status_stream_equals_batch(spark, folder, tmp_path):
    shop = read_shop(spark, folder)
    changes = read_table(spark, folder, "status_changes")
    want = {r.id: r.status for r in C.set_statuses(shop.orders, changes).table.collect()}
    src = split_log(folder, "status_changes", str(tmp_path / "src"), 4)
    got = J.status_changes_stream(spark, folder, source=src, root=str(tmp_path / "out"), max_files_per_trigger=1)
    assert {r.id: r.status for r in got.collect()} == want


def test_invalid_status_alerts(spark, folder, tmp_path):
    shop = read_shop(spark, folder)
    ids = {r.id for r in shop.orders.select("id").collect()}
    rows = M.records(read_table(spark, folder, "status_changes").toPandas())
    want = {r["seq"]: (M.parse_id(r["raw_id"]), r["status"]) for r in rows
            if not M.blank(r["status"]) and r["status"] not in M.ALLOWED and M.parse_id(r["raw_id"]) in ids}
    src = split_log(folder, "status_changes", str(tmp_path / "src"), 2)
    got = J.invalid_status_alerts(spark, folder, source=src, root=str(tmp_path / "out"), max_files_per_trigger=1)
    assert as_dict(got) == want


@pytest.mark.parametrize("parts", [1, 4])
def test_order_requests_hourly(spark, folder, tmp_path, parts):
    rows = sorted(M.records(read_table(spark, folder, "order_requests").toPandas()), key=lambda r: r["seq"])
    best = None
    hours = {}
    for r in rows:
        sent = r["sent_at"].to_pydatetime().replace(tzinfo=None)
        late = best is not None and sent < best - dt.timedelta(hours=24)
        best = sent if best is None else max(best, sent)
        if late:
            continue
        h = sent.replace(minute=0, second=0, microsecond=0)
        req, lines, users = hours.get(h, (0, 0, set()))
        items = r["items"]
        n = 0 if items is None else len(items)
        if r["user_id"] is not None:
            users.add(r["user_id"])
        hours[h] = (req + 1, lines + n, users)
    want = {h: (a, b, len(u)) for h, (a, b, u) in hours.items()}
    src = split_log(folder, "order_requests", str(tmp_path / "src"), parts)
    got = J.order_requests_hourly(spark, folder, source=src, root=str(tmp_path / "out"), max_files_per_trigger=1)
    assert as_dict(got, "window_start") == want


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_login_failure_bursts(spark, data_root, tmp_path, scale):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    accounts = {(r.email, r.password) for r in shop.users.collect()}
    counts = {}
    for r in M.records(read_table(spark, folder, "login_attempts").toPandas()):
        if M.blank(r["email"]) or M.blank(r["password"]) or (r["email"], r["password"]) in accounts:
            continue
        t = r["received_at"].to_pydatetime().replace(tzinfo=None)
        w = t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)
        counts[(r["email"], w)] = counts.get((r["email"], w), 0) + 1
    want = {k: v for k, v in counts.items() if v >= 5}
    src = split_log(folder, "login_attempts", str(tmp_path / "src"), 3)
    got = J.login_failure_bursts(spark, folder, source=src, root=str(tmp_path / "out"), max_files_per_trigger=1)
    assert {(r.email, r.window_start): r.failures for r in got.collect()} == want


def test_hourly_with_many_buckets(spark, folder, tmp_path):
    a = J.order_requests_hourly(spark, folder, root=str(tmp_path / "a"))
    b = J.order_requests_hourly(spark, folder, root=str(tmp_path / "b"), rows_per_bucket=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_login_bursts_positive_case(spark, tmp_path):
    """Made-up accounts and attempts: one burst of 6 failures, one window with only 4."""
    import pyarrow as pa

    shop = tmp_path / "shop"
    spark.createDataFrame(
        [(1, "A", "a@x.io", "right-password", "customer", dt.datetime(2024, 1, 1))],
        "id bigint, name string, email string, password string, role string, created_at timestamp",
    ).write.parquet(str(shop / "shop_users.parquet"))
    for name, cols in [
        ("shop_products", "id bigint, name string, description string, price double, stock bigint, category string, created_at timestamp"),
        ("shop_orders", "id bigint, user_id bigint, total double, status string, created_at timestamp"),
        ("order_items", "id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double"),
        ("id_counters", "table_name string, last_id bigint"),
    ]:
        spark.createDataFrame([], cols).write.parquet(str(shop / f"{name}.parquet"))
    base = dt.datetime(2025, 7, 1, 10, 0)
    rows = []
    for k in range(6):  # 6 failures between 10:01 and 10:06
        rows.append((k + 1, "a@x.io", "wrong", base + dt.timedelta(minutes=1 + k)))
    rows.append((7, "a@x.io", "right-password", base + dt.timedelta(minutes=7)))  # a success
    for k in range(4):  # only 4 failures in the 10:15 window
        rows.append((8 + k, "a@x.io", "wrong", base + dt.timedelta(minutes=16 + k)))
    rows.append((12, "b@x.io", "", base + dt.timedelta(minutes=20)))  # missing field, not a failure
    rows.append((13, "a@x.io", "wrong", base + dt.timedelta(hours=3)))
    schema = pa.schema([("seq", pa.int64()), ("email", pa.string()), ("password", pa.string()),
                        ("sent_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC"))])
    src = tmp_path / "src"
    src.mkdir()
    for name, part, stamp in [("a", rows[:5], 1_700_000_000), ("b", rows[5:], 1_700_000_100)]:
        cols = list(zip(*part))
        table = pa.table([list(cols[0]), list(cols[1]), list(cols[2]), list(cols[3]), list(cols[3])], schema=schema)
        pq.write_table(table, src / f"{name}.parquet")
        os.utime(src / f"{name}.parquet", (stamp, stamp))
    root = str(tmp_path / "out")
    got = J.login_failure_bursts(spark, str(shop), source=str(src), root=root, max_files_per_trigger=1)
    assert [(r.email, r.window_start, r.failures) for r in got.collect()] == [
        ("a@x.io", dt.datetime(2025, 7, 1, 10, 0), 6)
    ]
    emitted = spark.read.parquet(f"{root}/bursts").collect()
    assert [(r.email, r.failures) for r in emitted] == [("a@x.io", 6)]

    # After a restart, late failures correct the first window's burst and add one for the second.
    late = [base + dt.timedelta(minutes=8), base + dt.timedelta(minutes=20)]
    columns = [[14, 15], ["a@x.io"] * 2, ["wrong"] * 2, late, late]
    pq.write_table(pa.table(columns, schema=schema), src / "c.parquet")
    got = J.login_failure_bursts(spark, str(shop), source=str(src), root=root)
    want = {(base, 7), (base + dt.timedelta(minutes=15), 5)}
    assert {(r.window_start, r.failures) for r in got.collect()} == want
    emitted = spark.read.parquet(f"{root}/bursts").where("batch = 2").collect()
    assert {(r.window_start, r.failures) for r in emitted} == want


@pytest.mark.parametrize(
    "job, state",
    [
        (J.orders_place_stream, "counters"),
        (J.orders_check_stock_stream, "stock"),
        (J.order_requests_hourly, "hours"),
    ],
)
def test_restart_continues_from_the_last_state(spark, folder, tmp_path, job, state):
    """A stopped stream goes on where it was, and leaves only the latest states of each run."""
    want = job(spark, folder, root=str(tmp_path / "whole")).collect()
    staged = split_log(folder, "order_requests", str(tmp_path / "staged"), 5)
    src = tmp_path / "src"
    src.mkdir()
    files = sorted(os.listdir(staged))
    root = str(tmp_path / "out")
    for some in (files[:3], files[3:]):
        for f in some:
            os.link(f"{staged}/{f}", src / f)
        got = job(spark, folder, source=str(src), root=root, max_files_per_trigger=1).collect()
    assert sorted(got) == sorted(want)
    assert sorted(os.listdir(f"{root}/{state}")) == [f"batch={n}" for n in (1, 2, 3, 4)]


def test_hourly_state_holds_only_open_hours(spark, folder, tmp_path):
    src = split_log(folder, "order_requests", str(tmp_path / "src"), 6)
    root = str(tmp_path / "out")
    J.order_requests_hourly(spark, folder, source=src, root=root, max_files_per_trigger=1, lateness_hours=1)
    reached = spark.read.parquet(f"{root}/progress/batch=4").first().max_sent
    kept = spark.read.parquet(f"{root}/hours/batch=5").agg(F.min("window_start")).first()[0]
    assert kept + dt.timedelta(hours=2) > reached


def test_invalid_status_alerts_restart(spark, folder, tmp_path):
    full = {r.seq for r in J.invalid_status_alerts(spark, folder, root=str(tmp_path / "whole")).collect()}
    staged = split_log(folder, "status_changes", str(tmp_path / "staged"), 4)
    src = tmp_path / "src"
    src.mkdir()
    files = sorted(os.listdir(staged))
    for f in files[:2]:
        os.link(f"{staged}/{f}", src / f)
    root = str(tmp_path / "out")
    J.invalid_status_alerts(spark, folder, source=str(src), root=root, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f"{staged}/{f}", src / f)
    again = [r.seq for r in J.invalid_status_alerts(spark, folder, source=str(src), root=root).collect()]
    assert len(again) == len(set(again)) and set(again) == full


def test_out_of_order_source_fails_loudly(spark, folder, tmp_path):
    """Files delivered newest first break seq order; the stream stops instead of answering wrongly."""
    from pyspark.errors import StreamingQueryException

    src = split_log(folder, "registrations", str(tmp_path / "src"), 3)
    files = sorted(os.listdir(src))
    for k, f in enumerate(reversed(files)):
        os.utime(f"{src}/{f}", (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))
    with pytest.raises(StreamingQueryException, match="already applied"):
        J.registrations_stream(spark, folder, source=src, root=str(tmp_path / "out"), max_files_per_trigger=1)


def test_hourly_without_ansi(spark, folder, tmp_path):
    """NULL item lists count 0 lines whatever the ANSI setting."""
    from helpers import assert_same, duck

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = J.order_requests_hourly(spark, folder, root=str(tmp_path / "out"))
        assert_same(got, duck(folder, J.ORDER_REQUESTS_HOURLY_SQL))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_status_stream_restart_keeps_state(spark, folder, tmp_path):
    shop = read_shop(spark, folder)
    changes = read_table(spark, folder, "status_changes")
    want = {r.id: r.status for r in C.set_statuses(shop.orders, changes).table.collect()}
    staged = split_log(folder, "status_changes", str(tmp_path / "staged"), 4)
    src = tmp_path / "src"
    src.mkdir()
    files = sorted(os.listdir(staged))
    for f in files[:2]:
        os.link(f"{staged}/{f}", src / f)
    root = str(tmp_path / "out")
    J.status_changes_stream(spark, folder, source=str(src), root=root, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f"{staged}/{f}", src / f)
    got = J.status_changes_stream(spark, folder, source=str(src), root=root, max_files_per_trigger=1)
    assert {r.id: r.status for r in got.collect()} == want
