"""Dense id assignment in arrival order, without a single-partition window.

The shop hands out ``last_id + 1, last_id + 2, ...`` in arrival order. A global
``row_number()`` would pull every row into one task, so instead the rows are
cut into buckets of consecutive order values: the bucket edges are quantiles of
the ordering column (so buckets are even however the values cluster), each
bucket numbers its own rows with a window partitioned by bucket, and a small
table of per-bucket counts gives each bucket its starting offset. Only that
table (one row per bucket, bounded by ``max_buckets``) is broadcast. When all
rows fit one bucket (at most ``ROWS_PER_BUCKET``), one window numbers them
directly; no window ever holds more than one bucket of rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered by one window task; a bucket this size sorts comfortably in
# executor memory and spills gracefully beyond it.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 100_000


def counter_value(counters: DataFrame, table_name: str) -> int:
    """The last id handed out for ``table_name``; 0 when the counter is absent."""
    row = counters.filter(F.col("table_name") == table_name).agg(F.max("last_id")).first()
    return int(row[0]) if row and row[0] is not None else 0


def _bucket_edges(df: DataFrame, order_col: str, n_buckets: int) -> list[float]:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(10_000, 10 * n_buckets)
    row = df.agg(F.percentile_approx(F.col(order_col), probs, accuracy)).first()
    edges = sorted({float(v) for v in (row[0] or [])})
    return edges


def bucket_edges(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    n_rows: int | None = None,
) -> list[float]:
    """Edges that cut ``order_col`` into buckets of about ``rows_per_bucket`` rows.

    Empty when one bucket is enough. The edges are approximate quantiles, so
    buckets stay even however the values cluster.
    """
    n = df.count() if n_rows is None else n_rows
    n_buckets = min(max_buckets, max(1, math.ceil(n / rows_per_bucket)))
    if n_buckets == 1:
        return []
    return _bucket_edges(df, order_col, n_buckets)


def bucketize(df: DataFrame, order_col: str, edges: list[float], out_col: str = "_bucket") -> DataFrame:
    """Add ``out_col``, the index of the bucket of ``order_col`` between ``edges``.

    The index never decreases as ``order_col`` grows (the comparison is done
    on the value as a double, which preserves order), so sorting by
    (bucket, order_col) is sorting by order_col.
    """
    if not edges:
        return df.withColumn(out_col, F.lit(0.0))
    keyed = df.withColumn("_order_d", F.col(order_col).cast("double"))
    out = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol="_order_d", outputCol=out_col,
        handleInvalid="keep",
    ).transform(keyed)
    return out.drop("_order_d")


def with_bucket(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``_bucket``: buckets of consecutive ``order_col`` values of even size."""
    edges = bucket_edges(df, order_col, rows_per_bucket, max_buckets, n_rows)
    return bucketize(df, order_col, edges)


def assign_dense_ids(
    df: DataFrame,
    order_cols: list[str],
    last_id: int | Column,
    id_col: str = "new_id",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    n_rows: int | None = None,
) -> DataFrame:
    """Number the rows ``last_id + 1, ...`` by ``order_cols`` (first column buckets).

    The result does not depend on how the rows are split or stored; the
    ordering columns must identify a row uniquely for the ids to be
    deterministic.
    """
    base = last_id if isinstance(last_id, Column) else F.lit(int(last_id))
    edges = bucket_edges(df, order_cols[0], rows_per_bucket, max_buckets, n_rows)
    if not edges:
        # Few enough rows for one window task: no bucket offsets needed.
        one = Window.partitionBy(F.lit(0)).orderBy(*order_cols)
        return df.withColumn(id_col, (base + F.row_number().over(one)).cast("bigint"))
    bucketed = bucketize(df, order_cols[0], edges)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (base + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def advance_counter(counters: DataFrame, table_name: str, new_last_id: int) -> DataFrame:
    """The counters with ``table_name`` raised to ``new_last_id`` (added if absent).

    A counter never goes back, so the stored value wins when it is larger.
    """
    others = counters.filter(F.col("table_name") != table_name)
    current = counters.filter(F.col("table_name") == table_name).agg(F.max("last_id").alias("_old"))
    raised = current.select(
        F.lit(table_name).alias("table_name"),
        F.greatest(F.coalesce("_old", F.lit(0)), F.lit(int(new_last_id))).cast("bigint").alias("last_id"),
    )
    return others.unionByName(raised)
