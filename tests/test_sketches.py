import math
from decimal import Decimal

import pytest

from ledgerline.plans import sketches as P

import serial_model as M
from helpers import scale_dir


def _items(spark, folder):
    return M.records(spark.read.parquet(f"{folder}/order_items.parquet").toPandas())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_bounds(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    items = _items(spark, folder)
    orders = {o["id"]: o["user_id"] for o in M.records(spark.read.parquet(f"{folder}/shop_orders.parquet").toPandas())}
    exact = {}
    for r in items:
        if r["product_id"] is None or r["order_id"] not in orders:
            continue
        s = exact.setdefault(r["product_id"], set())
        if orders[r["order_id"]] is not None:
            s.add(orders[r["order_id"]])
    got = {r.product_id: r.buyers for r in P.approx_distinct_buyers_per_product(spark, folder).collect()}
    assert set(got) == set(exact)
    for p, users in exact.items():
        n = len(users)
        if n <= 100:
            assert got[p] == n, p
        else:
            assert abs(got[p] - n) <= math.ceil(0.05 * n), p


def test_sketch_path_for_large_counts(spark):
    from pyspark.sql import functions as F
    from ledgerline.operators.sketches import distinct_buyers

    pairs = spark.range(50_000).select(
        (F.col("id") % 3).alias("product_id"), (F.col("id") % 20_000).alias("user_id")
    )
    got = {r.product_id: r.buyers for r in distinct_buyers(pairs).collect()}
    for p in range(3):
        exact = len({u % 20_000 for u in range(p, 50_000, 3)})
        assert abs(got[p] - exact) <= math.ceil(0.05 * exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_rank_bounds(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    values = {}
    for r in _items(spark, folder):
        if r["order_id"] is None:
            continue
        term = None if r["quantity"] is None or r["unit_price"] is None else int(r["quantity"]) * M.money(r["unit_price"])
        cur = values.get(r["order_id"])
        values[r["order_id"]] = cur if term is None else (term if cur is None else cur + term)
    vals = sorted(float(v) for v in values.values() if v is not None)
    n = len(vals)
    got = {r.q: r.value for r in P.approx_order_value_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
        assert ranks and any((q - 0.01) * n <= k <= (q + 0.01) * n for k in ranks), q


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_products(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    units = {}
    for r in _items(spark, folder):
        if r["quantity"] is not None and r["quantity"] > 0 and r["product_id"] is not None:
            units[r["product_id"]] = units.get(r["product_id"], 0) + r["quantity"]
    total = sum(units.values())
    got = {r.product_id: r.units for r in P.approx_top_products(spark, folder).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in got
        if u < 0.005 * total:
            assert p not in got
    for p, u in got.items():
        assert abs(u - units[p]) <= 0.001 * total
