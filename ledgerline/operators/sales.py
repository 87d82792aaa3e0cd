"""Sales reports: subtotals over every breakdown, and distinct buyers of any range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.operators.reads import dedupe_items

#: Size of a day's summary of buyers: 2**14 registers estimate within about 1%.
SUMMARY_BITS = 14


def utc_day(at: Column | str) -> Column:
    """The UTC calendar day of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def sales_subtotals(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and revenue for each of the eight breakdowns by category, status and month.

    An order has one status and one month but may have several categories. Orders are
    therefore counted twice over: per category, and once whole for the breakdowns without
    it. Both counts only add up, so no breakdown repeats the lines. A NULL quantity or price
    adds nothing.
    """
    of_product = products.select(F.col("id").alias("product_id"), "category")
    of_order = orders.select(F.col("id").alias("order_id"), "status", F.trunc(utc_day("created_at"), "month").alias("month"))
    sums = [F.sum(F.coalesce(c, F.lit(0))).alias(n) for n, c in (("units", F.col("units")), ("revenue", F.col("revenue")))]
    by_order = (
        dedupe_items(items)
        .join(of_product, "product_id", "left")
        .groupBy("order_id", "category")
        .agg(F.sum("quantity").alias("units"), F.sum(R.line_amount("quantity", "unit_price")).alias("revenue"))
        .join(of_order, "order_id")
    )
    counted = F.count("*").alias("orders")
    with_category = by_order.groupBy("category", "status", "month").agg(counted, *sums)
    whole = by_order.groupBy("order_id", "status", "month").agg(*sums).groupBy("status", "month").agg(counted, *sums)

    def subtotals(parts: DataFrame, category: Column, by_category: bool) -> DataFrame:
        status, month = F.col("status"), F.col("month")
        breakdowns = [[status, month], [status], [month], []]
        if by_category:
            breakdowns = [[category, *b] for b in breakdowns]
        columns = [category, status, month] if by_category else [status, month]
        return parts.groupingSets(breakdowns, *columns).agg(
            F.lit(by_category).alias("by_category"),
            (F.grouping("status") == 0).alias("by_status"),
            (F.grouping("month") == 0).alias("by_month"),
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            R.to_double(F.sum("revenue")).alias("revenue"),
        )

    names = ["by_category", "by_status", "by_month", "category", "status", "month", "orders", "units", "revenue"]
    others = subtotals(whole, F.lit(None), False).withColumn("category", F.lit(None).cast("string"))
    return subtotals(with_category, F.col("category"), True).select(*names).unionByName(others.select(*names))


SALES_SUBTOTALS_SQL = """
WITH sold AS (
  SELECT p.category, o.status, CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS month,
         i.order_id, i.quantity, CAST(i.unit_price AS DECIMAL(28,4)) AS price
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN shop_orders o ON o.id = i.order_id
  LEFT JOIN shop_products p ON p.id = i.product_id)
SELECT grouping(category) = 0 AS by_category, grouping(status) = 0 AS by_status, grouping(month) = 0 AS by_month,
       category, status, month,
       count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * price), 0) AS DOUBLE) AS revenue
FROM sold GROUP BY CUBE (category, status, month)
"""


def add_daily_buyers(orders: DataFrame, summaries: str) -> DataFrame:
    """Summarise the buyers of each day not yet in the ``summaries`` folder, and return all summaries.

    A summary (day, buyers) is a sketch that can be merged with others; up to some
    thousand buyers it is exact. Days before the last stored one are complete and not read again.
    """
    spark, day = orders.sparkSession, utc_day("created_at")
    try:
        last = spark.read.parquet(summaries).agg(F.max("day")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    # Compared as times, so that the scan can skip earlier orders.
    after = F.lit(None if last is None else dt.datetime.combine(last, dt.time(), dt.timezone.utc) + dt.timedelta(1))
    new = orders if last is None else orders.where(F.col("created_at") >= after)
    sketch = F.hll_sketch_agg("user_id", F.lit(SUMMARY_BITS)).alias("buyers")
    new.groupBy(day.alias("day")).agg(sketch).write.mode("append").parquet(summaries)
    return spark.read.parquet(summaries)


def buyers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many different customers ordered from one day to another, both included."""
    merged = summaries.where(F.col("day").between(first, last)).agg(F.hll_union_agg("buyers").alias("buyers"))
    return merged.select(F.hll_sketch_estimate("buyers")).first()[0] or 0


def active_buyers(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every day from the first to the last summary, the buyers of the ``days`` up to it."""
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    until = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    merged = summaries.select(until, "buyers").groupBy("day").agg(F.hll_union_agg("buyers").alias("merged"))
    return every.join(merged, "day", "left").select(
        "day", F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("bigint").alias("buyers")
    )
