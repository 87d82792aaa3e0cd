"""Alerts on pending orders: equal to SQL over the whole logs, however these arrive."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.streaming.pending import ALERTS, ORDERS_LEFT_PENDING_SQL, follow_orders, orders_left_pending, pending_steps

from helpers import assert_same, duck, scale_dir
from test_streaming import split_log


def test_steps_of_one_order():
    changes = {5: (50, True), 9: (90, False), 12: (80, True), 20: (200, True)}
    assert pending_steps(changes, None) == []
    assert pending_steps(changes, 5) == [(0, 50, 90), (2, 80, 200), (3, 200, None)]
    # The order began at 12: what came before did not concern it.
    assert pending_steps(changes, 12) == [(0, 80, 200), (1, 200, None)]


def test_many_orders_are_followed_in_one_batch():
    """Each order was pending since 10; a change at 60, new in this micro-batch, ends that step."""
    step = lambda seq, time, pending, batch: {"seq": seq, "time": time, "pending": pending, "begins": seq == 1, "batch_time": batch}
    orders = [
        {"order_id": n, "stored": None, "steps": [step(7, 60, False, 200), step(1, 10, True, 100)], "latest": 60, "batch_time": 200}
        for n in range(2000)
    ]
    [turns] = follow_orders(iter([pa.RecordBatch.from_pylist(orders)]))
    assert [tuple(t.values()) for t in turns.slice(3 * 1234, 3).to_pylist()] == [
        (1234, False, 0, 10, None, None), (1234, True, 0, 10, 60, None), (1234, None, None, None, None, 60),
    ]
    assert turns.num_rows == 3 * len(orders)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_match_sql(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    wanted = duck(folder, ORDERS_LEFT_PENDING_SQL)
    assert len(wanted) > 5
    assert_same(orders_left_pending(spark, folder), wanted)


def test_arrival_and_restarts_do_not_matter(spark, data_root, tmp_path):
    """Status changes arrive newest first, in two calls; alerts are raised once and withdrawn when disproved."""
    folder = scale_dir(data_root, "sf0.001")
    requests = split_log(folder, "order_requests", str(tmp_path / "requests"), 3)
    staged = split_log(folder, "status_changes", str(tmp_path / "staged"), 3)
    changes, root = tmp_path / "changes", str(tmp_path / "out")
    changes.mkdir()
    newest, *older = sorted(os.listdir(staged), reverse=True)
    os.link(f"{staged}/{newest}", changes / newest)
    follow = lambda: orders_left_pending(spark, folder, requests, str(changes), root, max_files_per_trigger=1)
    follow()
    for name in older:
        os.link(f"{staged}/{name}", changes / name)
    assert_same(follow(), duck(folder, ORDERS_LEFT_PENDING_SQL))

    alerts = spark.read.schema(f"{ALERTS}, batch bigint").parquet(f"{root}/alerts")
    step = ["order_id", "step", "pending_since"]
    # Of each step, raising and withdrawing take turns, and raising comes first.
    for r in alerts.groupBy(step).agg(F.sort_array(F.collect_list(F.struct("batch", "raised"))).alias("turns")).collect():
        assert [t.raised for t in r.turns] == [n % 2 == 0 for n in range(len(r.turns))]
    assert not alerts.filter("NOT raised").isEmpty()
