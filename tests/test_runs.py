"""Successive runs give what one request at a time would, wherever they are cut."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.replay import replay_logs
from ledgerline.plans import runs as P
from ledgerline.sources.tables import read_shop, read_table

import serial_model as M
from helpers import scale_dir


def _serial(spark, folder):
    shop = read_shop(spark, folder)
    tables = [M.records(t.toPandas()) for t in (shop.users, shop.products, shop.orders)]
    logs = [M.records(read_table(spark, folder, n).toPandas()) for n in P.LOGS]
    counters = {r.table_name: r.last_id for r in shop.counters.collect()}
    answers = {}
    return M.replay_all(*tables, None, counters, *logs, answers=answers), answers


@pytest.mark.parametrize("scale,runs", [("sf0.001", 3), ("odd", 2)])
def test_runs_equal_serial(spark, data_root, tmp_path, scale, runs):
    folder = scale_dir(data_root, scale)
    (users, catalog, orders, lines, last), answers = _serial(spark, folder)
    got = P.shop_apply_runs(spark, folder, str(tmp_path), runs)
    assert got.columns == ["log", "seq", "outcome", "new_id", "total"]
    rows = got.collect()
    assert {r.seq: (r.outcome, r.new_id, r.total) for r in rows} == answers
    assert len(rows) == len(answers)

    saved = P.saved_runs(spark, str(tmp_path))
    assert len(saved) == runs
    final = read_shop(spark, saved[-1].state)
    assert {r.id for r in final.users.collect()} == set(users)
    assert {r.id: r.price for r in final.products.collect()} == {k: v["price"] for k, v in catalog.items()}
    assert {r.id: r.status for r in final.orders.collect()} == {k: v["status"] for k, v in orders.items()}
    assert {r.table_name: r.last_id for r in final.counters.collect()} == last
    before = read_shop(spark, folder).items.agg(F.max("id")).first()[0]
    new = final.items.filter(F.col("id") > before).collect()
    assert sorted(map(tuple, new)) == sorted(lines)


def test_interrupted_run_leaves_the_saved_state(spark, small, tmp_path, monkeypatch):
    """A run whose last table fails changes nothing; the next one applies its requests."""
    target = str(tmp_path)
    middle = read_table(spark, small, "registrations").agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = P.apply_requests(spark, small, small, target, middle)

    def broken(*args):
        final = replay_logs(*args)
        failing = F.raise_error(F.lit("stopped")).cast("bigint")
        return replace(final, counters=final.counters.withColumn("last_id", failing))

    with monkeypatch.context() as m:
        m.setattr(P, "replay_logs", broken)
        with pytest.raises(Exception, match="stopped"):
            P.apply_requests(spark, small, small, target)
    assert P.saved_runs(spark, target) == [first]
    P.apply_requests(spark, small, small, target)
    _, answers = _serial(spark, small)
    states = [r.state for r in P.saved_runs(spark, target)]
    rows = spark.read.parquet(*[f"{s}/answers.parquet" for s in states]).collect()
    assert {r.seq: (r.outcome, r.new_id, r.total) for r in rows} == answers
