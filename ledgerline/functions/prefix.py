"""Running sums per key in arrival order that do not put a hot key in one task.

A window partitioned by the key alone sends every row of a key to one task,
so a key holding a third of the rows would hold a third of the data in one
sort. Here the order column is first cut into buckets of consecutive values
(``ledgerline.functions.ids.bucketize``), and

    prefix(key, row) = sum of the key's totals in earlier buckets
                     + running sum within the row's (key, bucket)

The first term comes from a small table of per-(key, bucket) totals; the
second from a window partitioned by (key, bucket), whose partitions are at
most one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.ids import bucketize


def exclusive_prefix_sums(
    df: DataFrame,
    key: str | list[str],
    order_col: str,
    values: dict[str, str],
    bucket_col: str = "_bucket",
    single_bucket: bool = False,
    how: str = "sum",
) -> DataFrame:
    """Add, for each ``out: value`` pair, the sum of ``value`` over the key's earlier rows.

    Rows are ordered by ``order_col`` within a key (ties are not allowed);
    ``bucket_col`` must be a bucket index that never decreases with
    ``order_col``. With ``single_bucket`` (all rows in one bucket, as on small
    inputs) the bucket offsets are all zero and are not computed. With
    ``how="max"`` the running maximum is taken instead (NULL when the key has
    no earlier row).
    """
    keys = [key] if isinstance(key, str) else list(key)
    agg = F.sum if how == "sum" else F.max

    def empty(c):
        return F.coalesce(c, F.lit(0)) if how == "sum" else c

    def combine(a, b):
        return a + b if how == "sum" else F.greatest(a, b)

    earlier_rows = Window.partitionBy(*keys, bucket_col).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if single_bucket:
        return df.select(
            *df.columns, *[empty(agg(v).over(earlier_rows)).alias(out) for out, v in values.items()]
        )
    totals = df.groupBy(*keys, bucket_col).agg(
        *[agg(v).alias(f"_bt_{out}") for out, v in values.items()]
    )
    earlier_buckets = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys,
        bucket_col,
        *[empty(agg(f"_bt_{out}").over(earlier_buckets)).alias(f"_bo_{out}") for out in values],
    )
    within = df.select(
        "*", *[empty(agg(v).over(earlier_rows)).alias(f"_bw_{out}") for out, v in values.items()]
    )
    joined = within.join(offsets, [*keys, bucket_col], "left")
    return joined.select(
        *df.columns,
        *[combine(F.col(f"_bo_{out}"), F.col(f"_bw_{out}")).alias(out) for out in values],
    )


def exclusive_prefix_max(
    df: DataFrame, order_col: str, value_col: str, out: str, edges: list[float]
) -> DataFrame:
    """Add ``out``: the largest ``value_col`` over all rows with a smaller ``order_col``.

    A global running maximum without a single-partition window: the rows are
    cut into buckets of consecutive ``order_col`` (``edges``), a small table
    of per-bucket maxima gives the maximum of all earlier buckets, and a window
    partitioned by bucket gives the maximum earlier in the row's own bucket.
    NULL when no earlier row exists.
    """
    bucketed = bucketize(df, order_col, edges, "_pb")
    maxima = bucketed.groupBy("_pb").agg(F.max(value_col).alias("_bm"))
    earlier_buckets = Window.orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select("_pb", F.max("_bm").over(earlier_buckets).alias("_before_bucket"))
    earlier_rows = Window.partitionBy("_pb").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = bucketed.withColumn("_within", F.max(value_col).over(earlier_rows))
    return (
        within.join(F.broadcast(offsets), "_pb", "left")
        .withColumn(out, F.greatest("_before_bucket", "_within"))
        .drop("_pb", "_within", "_before_bucket")
    )
