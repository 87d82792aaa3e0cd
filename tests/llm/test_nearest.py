"""Exact vector search against scores of all pairs."""

import random

import numpy as np
from ledgerline.llm import nearest
from ledgerline.sources.workspace import RunFolder
from pyspark.sql import functions as F


def brute(rows, every, k=5):
    rows = [(i, key, v) for i, (key, v) in enumerate(rows) if key is not None and v is not None and None not in v]
    out = []
    for i, key, v in rows:
        if key % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), other) for j, other, w in rows if j != i)
            out += [(key, rank, match, -score) for rank, (score, match) in enumerate(scores[:k], 1)]
    return sorted(out)


def matches(spark, rows, every, name):
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, vector array<bigint>, page int")
    found = nearest.top_matches(table, F.col("vec_id") % every == 0, RunFolder(spark, name))
    return sorted(map(tuple, found.collect()))


def clustered(n, dims, seed):
    chance = np.random.default_rng(seed)
    centres = chance.integers(-200, 200, (12, dims))
    return (centres[chance.integers(0, 12, n)] + chance.integers(-30, 30, (n, dims))).tolist()


def test_matches_are_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAGE_ROWS", 64)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    rows = list(enumerate(clustered(900, 6, 1)))
    # A third of all rows equal, unlike lengths, zero and missing values, repeated rows and keys.
    rows += [(1000 + i, [7, -3, 150, 2, 0, 9]) for i in range(500)]
    rows += [(2000, []), (2001, [5]), (2010, [0] * 6), (2020, None), (2030, [1, None]), (None, [1, 2])]
    rows += [(2040, [900, 900, -900]), (2040, [900, 900, -900]), (2050, [3] * 9)]
    random.Random(2).shuffle(rows)
    assert matches(spark, rows, 10, "exact") == brute(rows, 10)


def test_huge_components(spark):
    rows = [(i, [v, 1 << 29, i]) for i, v in enumerate([1 << 30, -(1 << 30), (1 << 30) + 1, 5, 0, 1 << 28])]
    assert matches(spark, rows, 1, "huge") == brute(rows, 1)


def test_few_or_no_rows(spark):
    assert matches(spark, [], 1, "none") == []
    assert matches(spark, [(1, [3])], 1, "one") == []
    assert matches(spark, [(1, [3]), (2, [4])], 2, "two") == [(2, 1, 1, 12)]


def test_bounds_save_work():
    """Of well separated groups, a query needs to look into few leaves."""
    import pyarrow as pa

    chance = np.random.default_rng(0)
    points = np.repeat(np.eye(10, dtype=np.int64) * 10_000, 50, axis=0) + chance.integers(-5, 5, (500, 10))
    leaf = np.repeat(np.arange(10), 50)
    rows = pa.table(
        {
            "vector": pa.array(points.tolist(), pa.list_(pa.int64())),
            "id": np.arange(500),
            "key": np.arange(500),
            "leaf": leaf,
            "to_leaf": np.linalg.norm(points - points[leaf * 50], axis=1),
            "routes": np.arange(500) % 50 == 0,
        }
    )
    page, computed, exact = nearest.Page(rows), [], nearest.inner

    def counted(a, b):
        computed.append(len(a) * len(b))
        return exact(a, b)

    nearest.inner = counted
    try:
        page.search(points[:1], np.array([0]), np.array([nearest.NO_SCORE]), np.array([nearest.LAST_KEY]), 5)
    finally:
        nearest.inner = exact
    assert sum(computed) <= 50
