"""Exact search for the vectors with the largest inner products, by a paged M-tree.

The tree is stored as a table of entries. A few routing vectors form its top; each
page below holds vectors at a similar distance from one of them, in leaves around
routing vectors of their own. Entries keep their distance to their parent, nodes
their covering radius. By the triangle inequality these bound a query's distance to
a page, a leaf or an entry, and so its score, before anything there is computed.

A query first searches the page it lies in, most promising leaf first. What it finds
there is its limit for all other pages that the bounds cannot exclude. A page is
loaded once, by one task, and all its visitors stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.workspace import RunFolder

TOPS, PAGE_ROWS, LEAF_ROWS = 32, 4096, 128
#: No score yet; any vector beats it.
NO_SCORE = -(1 << 63)
LAST_KEY = (1 << 63) - 1
#: Share of the squared lengths by which bounds are widened against rounding.
SLACK = 4e-6


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == lengths[0]).all():
        return flat.reshape(len(lengths), -1)
    rows = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = flat
    return rows


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, as 64-bit numbers; larger ones become the nearest such number."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = [max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) for x in (a, b)]
    if most[0] * most[1] * width < 1 << 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T if width else np.zeros((len(a), len(b)), object)
    return np.clip(exact, NO_SCORE + 1, LAST_KEY).astype(np.int64)


def sizes(a: np.ndarray) -> np.ndarray:
    return np.sqrt((a.astype(float) ** 2).sum(axis=1))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    products = a[:, :width].astype(float) @ b[:, :width].astype(float).T
    return np.sqrt(np.maximum(sizes(a)[:, None] ** 2 + sizes(b) ** 2 - 2 * products, 0))


def furthest(size, other, score):
    """How far a vector of length ``other`` may lie from a query and still reach ``score``."""
    return np.sqrt(np.maximum(size**2 + other**2 - 2 * score, 0) + SLACK * (size + other) ** 2)


class Page:
    """One page of the tree, searched by many queries at once."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks().sort_by([("leaf", "ascending"), ("to_leaf", "ascending")])
        self.vectors = matrix(rows.column("vector").combine_chunks())
        self.ids, self.keys, self.to_leaf, leaf, routes = (
            rows.column(c).to_numpy() for c in ("id", "key", "to_leaf", "leaf", "routes")
        )
        self.centres = self.vectors[routes]
        self.starts = np.searchsorted(leaf, leaf[routes])
        self.ends = np.searchsorted(leaf, leaf[routes], "right")
        self.radius = self.to_leaf[self.ends - 1]
        self.sizes = np.maximum.reduceat(sizes(self.vectors), self.starts)

    def search(self, vectors: np.ndarray, ids: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> tuple:
        """The up to ``k`` best entries of each query that beat its limit (score, key): (query, key, score)."""
        score, key = score.copy(), key.copy()
        size, to_centre = sizes(vectors), distances(vectors, self.centres)
        nearest = np.maximum(to_centre - self.radius, 0)
        promise = (size[:, None] ** 2 + self.sizes**2 - nearest**2) / 2
        found = [np.zeros(0, np.int64)] * 3
        for leaf in np.argsort(-promise.max(axis=0)):
            reach = furthest(size, self.sizes[leaf], score.astype(float))
            open_ = np.flatnonzero(nearest[:, leaf] <= reach)
            if not len(open_):
                continue
            start, end = self.starts[leaf], self.ends[leaf]
            at, reach = to_centre[open_, leaf], reach[open_]
            some = self.to_leaf[start:end]
            end = start + np.searchsorted(some, (at + reach).max(), "right")
            start += np.searchsorted(some, (at - reach).min())
            scores, keys = inner(vectors[open_], self.vectors[start:end]), self.keys[start:end]
            least, last = score[open_, None], key[open_, None]
            better = (scores > least) | ((scores == least) & (keys < last))
            better &= self.ids[start:end] != ids[open_, None]
            row, column = np.nonzero(better)
            if not len(row):
                continue
            new = (open_[row], keys[column], scores[row, column])
            query, key_, score_ = map(np.concatenate, zip(found, new))
            order = np.lexsort((key_, -score_, query))
            query, key_, score_ = query[order], key_[order], score_[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            found = [query[rank < k], key_[rank < k], score_[rank < k]]
            full = rank == k - 1
            score[query[full]], key[query[full]] = score_[full], key_[full]
        return tuple(found)


def _append(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *map(pa.array, columns.values())], [*batch.schema.names, *columns]
    )


def build_tree(vectors: DataFrame, tops: np.ndarray, run: RunFolder) -> DataFrame:
    """Store the tree of (key, vector, asks) below the routing vectors ``tops``.

    Pages are cut from the vectors in the order of their top and their distance to
    it, so a top with very many vectors, or many equal ones, has many pages.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"))
            away = distances(rows, tops)
            top = away.argmin(axis=1)
            yield _append(batch, top=top.astype(np.int32), to_top=away[np.arange(len(top)), top], size=sizes(rows))

    def page(rows: pa.Table, first: int) -> pa.RecordBatch:
        batch = rows.combine_chunks().to_batches()[0]
        points = matrix(batch.column("vector"))
        seeds = np.arange(0, len(points), LEAF_ROWS)
        away = distances(points, points[seeds])
        away[seeds, np.arange(len(seeds))] = 0
        leaf = away.argmin(axis=1)
        return _append(
            batch,
            page=np.full(len(leaf), first),
            id=first + np.arange(len(leaf)),
            leaf=leaf.astype(np.int32),
            to_leaf=away[np.arange(len(leaf)), leaf],
            routes=np.isin(np.arange(len(leaf)), seeds) & (leaf == np.arange(len(leaf)) // LEAF_ROWS),
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rest = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            top = rows.column("top").to_numpy()
            start = 0
            for end in [*(np.flatnonzero(np.diff(top)) + 1), None]:
                while (len(top) if end is None else end) - start >= PAGE_ROWS:
                    yield page(rows.slice(start, PAGE_ROWS), first)
                    start, first = start + PAGE_ROWS, first + PAGE_ROWS
                if end is not None and end > start:
                    yield page(rows.slice(start, end - start), first)
                    start, first = end, first + end - start
            rest = rows.slice(start) if start < len(top) else None
        if rest:
            yield page(rest, first)

    known = "key long, vector array<long>, asks boolean, top int, to_top double, size double"
    order = ["top", "to_top", "key"]
    ordered = vectors.mapInArrow(assign, known).repartitionByRange(*order).sortWithinPartitions(*order)
    tree = f"{known}, page long, id long, leaf int, to_leaf double, routes boolean"
    return run.store(ordered.mapInArrow(cut, tree), "tree")


def _visit(tree: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Search pages for visitors (page, id, vector, score, key): (id, key, score) of what beats their limits."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, loaded = None, [], None
        for batch in batches:
            page, visitor = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("page", "visitor"))
            edges = np.flatnonzero((np.diff(page) != 0) | (np.diff(visitor.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, len(page)]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if page[start] != at:
                    at, parts, loaded = page[start], [], None
                if not visitor[start]:
                    parts.append(rows)
                    continue
                loaded = loaded or Page(pa.Table.from_batches(parts))
                ids, score, key = (rows.column(c).to_numpy() for c in ("id", "score", "key"))
                query, key, score = loaded.search(matrix(rows.column("vector")), ids, score, key, k)
                yield pa.record_batch([pa.array(ids[query]), pa.array(key), pa.array(score)], ["id", "key", "score"])

    shared = ["page", "id", "vector", "key"]
    own = ["leaf", "to_leaf", "routes"]
    rows = tree.select(*shared, *own, F.lit(0).cast("long").alias("score"), F.lit(False).alias("visitor"))
    more = visits.select(*shared, "score", F.lit(True).alias("visitor"))
    return (
        rows.unionByName(more, allowMissingColumns=True)
        .repartition("page")
        .sortWithinPartitions("page", "visitor")
        .mapInArrow(search, "id long, key long, score long")
    )


def _further_visits(tree: DataFrame, found: DataFrame, tops: np.ndarray, k: int) -> DataFrame:
    """Each query with every other page that may hold something better than it has found."""
    worst = F.max(F.struct((-F.col("score")).alias("score"), "key"))
    limits = found.groupBy("id").agg(F.when(F.count("*") >= k, worst).alias("worst"))
    asking = tree.where("asks").select("id", "vector", "size", F.col("page").alias("own")).join(limits, "id", "left")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(matrix(batch.column("vector")), tops)
            yield pa.record_batch([*batch.columns, pa.array(list(away))], [*batch.schema.names, "away"])

    limited = asking.select(
        "id",
        "vector",
        "size",
        "own",
        F.coalesce(-F.col("worst.score"), F.lit(NO_SCORE)).alias("score"),
        F.coalesce("worst.key", F.lit(LAST_KEY)).alias("key"),
    )
    routed = limited.mapInArrow(
        route, "id long, vector array<long>, size double, own long, score long, key long, away array<double>"
    ).select("*", F.posexplode("away").alias("top", "to_top"))
    pages = tree.groupBy("top", "page").agg(
        F.min("to_top").alias("near"), F.max("to_top").alias("far"), F.max("size").alias("most")
    )
    slack = SLACK * F.pow(F.col("size") + F.col("most"), 2)
    squares = F.pow("size", F.lit(2)) + F.pow("most", F.lit(2))
    reach = F.sqrt(F.greatest(squares - 2 * F.col("score").cast("double"), F.lit(0.0)) + slack)
    within = (F.col("to_top") - F.col("far") <= reach) & (F.col("near") - F.col("to_top") <= reach)
    return routed.join(pages, "top").where((F.col("page") != F.col("own")) & within)


def top_matches(vectors: DataFrame, asks: Column, run: RunFolder, k: int = 5, key: str = "vec_id") -> DataFrame:
    """The ``k`` rows with the largest inner products for each row where ``asks`` holds: (query, rank, match, score).

    ``vectors`` has whole 64-bit numbers as keys and ``vector``, an array of whole
    numbers. Scores are exact; ties go to the smaller key. A row is never its own
    match, but rows with equal keys or vectors match each other. Rows without a
    key, a vector or one of its components take no part; a shorter vector counts
    as if it ended in zeros. With fewer than ``k`` other rows, all are returned.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    points = vectors.select(
        F.col(f"`{key}`").cast("long").alias("key"), F.col("vector").cast("array<long>").alias("vector"), asks.alias("asks")
    ).where(whole & F.col("key").isNotNull())
    chosen = points.orderBy(F.xxhash64("key"), "vector").limit(TOPS).select("vector").distinct().toArrow()
    tops = matrix(chosen.column("vector").combine_chunks()) if len(chosen) else np.zeros((1, 0), np.int64)
    tree = build_tree(points.withColumn("asks", F.coalesce("asks", F.lit(False))), tops, run)
    at_home = tree.where("asks").select(
        "page", "id", "vector", F.lit(LAST_KEY).alias("key"), F.lit(NO_SCORE).alias("score")
    )
    near = run.store(_visit(tree, at_home, k), "near")
    found = near.unionByName(_visit(tree, _further_visits(tree, near, tops, k), k))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "key"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    names = tree.where("asks").select("id", F.col("key").alias("query"))
    return best.withColumnRenamed("key", "match").join(names, "id").select("query", "rank", "match", "score")
