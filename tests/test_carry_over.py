"""Changes written by one job are the state that the next one starts from."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.plans import changes as P
from ledgerline.sources.tables import read_shop
from ledgerline.sources.workspace import shared_dir

STEPS = [
    (P.users_register, "registrations"),
    (P.products_create, "product_changes"),
    (P.orders_place, "order_requests"),
]


def _halves(folder, target):
    """Two folders with the same shop; each log's first half is in one, its second in the other."""
    logs = {log for _, log in STEPS}
    parts = [f"{target}/first", f"{target}/second"]
    for part in parts:
        os.makedirs(part)
    for name in S.TABLES:
        table = pq.read_table(f"{folder}/{name}.parquet")
        if name in logs:
            table = table.sort_by("seq")
        middle = table.num_rows // 2
        for part, half in zip(parts, (table.slice(0, middle), table.slice(middle))):
            pq.write_table(half if name in logs else table, f"{part}/{name}.parquet")
    return parts


def _apply(spark, folders, target):
    """Every step over every folder, each starting from all earlier ones; answers and final shop."""
    done, answers = [], []
    for job, _ in STEPS:
        for folder in folders:
            to = f"{target}/{len(done)}"
            answers += [(job.__name__, *row) for row in job(spark, folder, done, to).collect()]
            done.append(to)
    return sorted(answers, key=lambda a: a[:2]), read_shop(spark, folders[0], done)


def test_two_runs_equal_one(spark, small, tmp_path):
    runs = f"{shared_dir(spark)}/ledgerline"
    before = {path for path, _, files in os.walk(runs) if files}
    want, whole = _apply(spark, [small], f"{tmp_path}/whole")
    got, shop = _apply(spark, _halves(small, tmp_path), f"{tmp_path}/halves")
    assert got == want
    stored = read_shop(spark, small)
    for name in ("users", "products", "orders", "items"):
        table = getattr(shop, name)
        assert sorted(map(str, table.collect())) == sorted(map(str, getattr(whole, name).collect()))
        new = table.join(getattr(stored, name).select("id"), "id", "left_anti")
        assert new.count() == new.select("id").distinct().count() > 0
    assert sorted(shop.counters.collect()) == sorted(whole.counters.collect())
    # Nothing but the targets is left of these jobs.
    assert {path for path, _, files in os.walk(runs) if files} == before


def test_unfinished_changes_are_refused(spark, small, tmp_path):
    spark.range(1).select(F.col("id")).write.parquet(f"{tmp_path}/new_users")
    with pytest.raises(ValueError, match="did not finish"):
        read_shop(spark, small, [str(tmp_path)])
