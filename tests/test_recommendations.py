"""Products ordered together, counted by hand and by brute force."""

import random
from collections import Counter
from itertools import permutations

import pytest

from ledgerline.operators.recommendations import bought_together
from ledgerline.sources.workspace import RunFolder


def found(spark, products, lines, **options):
    tables = spark.createDataFrame([(p,) for p in products], "id bigint"), spark.createDataFrame(lines, "order_id bigint, product_id bigint")
    return sorted(map(tuple, bought_together(*tables, RunFolder(spark, "test"), **options).collect()))


def test_copies_and_unknown_products_do_not_count(spark):
    lines = [(1, 1), (1, 2), (1, 2), (1, 9), (2, 1), (2, 2), (2, 3), (3, 3)]
    assert found(spark, [1, 2, 3], lines) == [(1, 1, 2, 2), (1, 2, 3, 1), (2, 1, 1, 2), (2, 2, 3, 1), (3, 1, 1, 1), (3, 2, 2, 1)]


@pytest.mark.parametrize("block", [1000, 7])
def test_large_orders_are_paired_in_blocks(spark, block):
    chance = random.Random(5)
    orders = {n: set(chance.sample(range(80), size)) for n, size in enumerate([80, 60, 33, 8, 7, 2, 1])}
    shared = Counter(pair for held in orders.values() for pair in permutations(held, 2))
    wanted = []
    for p in range(80):
        best = sorted((-n, b) for (a, b), n in shared.items() if a == p)[:10]
        wanted += [(p, i, b, -n) for i, (n, b) in enumerate(best, 1)]
    assert found(spark, range(80), [(n, p) for n, held in orders.items() for p in held], block=block) == wanted


def test_tasks_follow_from_the_number_of_pairs(spark, monkeypatch):
    """Ten orders of five products form 100 pairs: ten in each of ten tasks."""
    stored = {}
    store = RunFolder.store
    monkeypatch.setattr(RunFolder, "store", lambda run, df, name: stored.setdefault(name, df) and store(run, df, name))
    lines = [(order, order + k) for order in range(10) for k in range(5)]
    assert found(spark, range(20), lines, pairs_per_task=10) == found(spark, range(20), lines)
    assert "order_id" in stored["order_products"].columns
    plan = stored["pairs"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2 and ", 10" in plan
