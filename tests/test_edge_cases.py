"""Hand-built cases for the shop's specified behaviour, one small table each."""

import datetime as dt

from pyspark.sql import functions as F
from ledgerline.operators import changes as C
from ledgerline.operators import orders as O

PRODUCTS = "id bigint, name string, description string, price double, stock bigint, category string, created_at timestamp"
CHANGES = ("seq bigint, action string, raw_id string, name string, description string, price double, "
           "has_price boolean, stock bigint, category string, sent_at timestamp, received_at timestamp")
T0 = dt.datetime(2025, 7, 1)


def _catalog(spark):
    return spark.createDataFrame(
        [(1, "Lamp", "", 40.5, 8, "c", T0), (2, "Shade", "", 12.25, 9, "c", T0), (6, "Cord", "", -7.25, -2, "c", T0)],
        PRODUCTS,
    )


def test_create_price_absent_null_zero_negative(spark):
    reqs = spark.createDataFrame(
        [(1, "create", None, "a", None, None, False, 1, None, T0, T0),
         (2, "create", None, "b", None, None, True, 1, None, T0, T0),
         (3, "create", None, "c", None, 0.0, True, 1, None, T0, T0),
         (4, "create", None, "d", None, -1.0, True, 1, None, T0, T0)],
        CHANGES,
    )
    loose = {r.seq: r.outcome for r in C.product_creation_outcomes(reqs, 0).collect()}
    strict = {r.seq: r.outcome for r in C.product_creation_outcomes(reqs, 0, strict=True).collect()}
    assert loose == {1: "missing_field", 2: "ok", 3: "ok", 4: "ok"}
    assert strict == {1: "missing_field", 2: "invalid_price", 3: "invalid_price", 4: "invalid_price"}


def test_replace_with_only_a_name(spark):
    reqs = spark.createDataFrame([(1, "replace", "2", "New", None, None, None, None, None, T0, T0)], CHANGES)
    row = {r.id: r for r in C.replace_products(_catalog(spark), reqs).table.collect()}[2]
    assert (row.name, row.price, row.stock, row.description, row.category) == ("New", None, None, "", "")


def test_status_blank_does_not_override(spark):
    orders = spark.createDataFrame([(1, 1, 1.0, "pending", T0)],
                                   "id bigint, user_id bigint, total double, status string, created_at timestamp")
    changes = spark.createDataFrame(
        [(1, "1", "shipped", T0, T0), (2, "1", "", T0, T0), (3, "1abc", None, T0, T0), (4, "9", "lost", T0, T0)],
        "seq bigint, raw_id string, status string, sent_at timestamp, received_at timestamp",
    )
    applied = C.set_statuses(orders, changes)
    assert applied.table.first().status == "shipped"
    assert {r.seq: r.outcome for r in applied.outcomes.collect()} == {
        1: "ok", 2: "missing_field", 3: "missing_field", 4: "not_found"}


def test_retries_need_an_earlier_arrival(spark):
    """A request 100 hours late is no retry, whatever its seq; the latest match in time counts."""
    hours = lambda h: T0 + dt.timedelta(hours=h)
    reqs = spark.createDataFrame(
        [(s, 1, [(1, 2)], hours(h), hours(h)) for s, h in ((1, 100), (2, 0), (3, 110), (4, 105))],
        "seq bigint, user_id bigint, items array<struct<product_id:bigint,quantity:bigint>>, "
        "sent_at timestamp, received_at timestamp",
    )
    found = {r.seq: r.gap_seconds for r in O.request_retries(reqs).collect()}
    assert found == {4: 5 * 3600.0, 3: 5 * 3600.0}


def test_snapshot_documents_are_judged_strictly(spark):
    """Only whole JSON objects are valid; odd elements and values cost only themselves."""
    from ledgerline.sources import snapshots as S

    bodies = {
        "good": '{"users":[1,{"id":2}],"products":[{"id":1,"price":"25d","stock":12.0},{"id":2,"price":"NaN","stock":1.5},{"id":3,"price":"25.5"}]}',
        "after": '{"users":[{"id":1}]} garbage',
        "quotes": "{'users':[{'id':1}]}",
        "cut": '{"users":[{"id":1}',
        "two": '{"users":[]},{"users":[]}',
    }
    parsed = S.parse_documents(spark.createDataFrame(list(bodies.items()), "file_name string, body string"))
    assert sorted(r.file_name for r in S.invalid_documents(parsed).collect()) == ["after", "cut", "quotes", "two"]
    # An element that is no object is still a row, one without values.
    assert [r.id for r in S.table_rows(parsed, "users").collect()] == [None, 2]
    rows = [(r.id, r.price, r.stock) for r in S.table_rows(parsed, "products").collect()]
    assert rows == [(1, None, 12), (2, None, None), (3, 25.5, None)]


def test_ids_after_unicode_blanks(spark):
    from ledgerline.functions import rules as R

    keys = spark.createDataFrame([("\u300012",), ("\u00a0+7x",), ("x1",)], "k string")
    assert [r[0] for r in keys.select(R.parse_id("k")).collect()] == [12, 7, None]


def test_status_history_steps(spark):
    """Rejected changes leave no step; repeated ones do; buckets do not break the chain."""
    orders = spark.createDataFrame(
        [(5, 1, 1.0, None, T0), (6, 1, 1.0, "pending", T0)],
        "id bigint, user_id bigint, total double, status string, created_at timestamp",
    )
    sent = [(1, "5", "shipped"), (2, "5", ""), (3, " 5x", "shipped"), (4, "6", "lost"), (5, "9", "shipped"), (6, "5", "pending")]
    changes = spark.createDataFrame(
        [(s, r, t, T0, T0) for s, r, t in sent],
        "seq bigint, raw_id string, status string, sent_at timestamp, received_at timestamp",
    )
    for rows_per_bucket in (2, 100):
        found = C.status_history(orders, changes, rows_per_bucket).orderBy("seq").collect()
        assert [(r.seq, r.order_id, r.step, r.previous_status, r.status) for r in found] == [
            (1, 5, 1, None, "shipped"),
            (3, 5, 2, "shipped", "shipped"),
            (4, 6, 1, "pending", "lost"),
            (6, 5, 3, "shipped", "pending"),
        ]
