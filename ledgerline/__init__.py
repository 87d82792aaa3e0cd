"""ledgerline: order processing and data-quality auditing for a web shop, on Spark.

The shop keeps four tables (users, products, orders, order_items) plus id
counters, and receives request logs (registrations, logins, product changes,
order requests, status changes, lookups). This package applies those logs as
set-based Spark jobs with one outcome per request, builds the enriched and
nested order views, and audits the tables for invalid values, duplicates,
orphans, wrong totals and oversold stock.

Every job is a function from DataFrames to DataFrames; ``ledgerline.jobs``
holds the ready-made ``(spark, folder)`` entry points that read a folder of
Parquet tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
