"""The nightly audit run and the quarantine split, as jobs over a folder.

``run_all_audits`` runs every row-level audit over one reading of the tables
(the DataFrames are created once, so every audit sees the same files),
writes each audit's rows and the two summaries stamped with one run time,
and commits the run by adding its report last. A rerun writes a fresh
attempt and then adds a report with the next run number. Readers take the
latest report, so they see one run's outputs as a whole, never a mix, and a
run that stops early leaves the report before it in use.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import audits as A
from ledgerline.operators import exposures as E
from ledgerline.operators.quarantine import split_invalid
from ledgerline.sources.tables import Shop, read_shop, read_table
from ledgerline.sources.workspace import RunFolder, intermediates, publish, run_dir

# Row-level audits reported by the nightly run, in report order.
ROW_AUDITS = (
    "invalid_emails",
    "plaintext_passwords",
    "short_passwords",
    "duplicate_emails",
    "nonpositive_prices",
    "invalid_stock",
    "invalid_status",
    "order_totals",
    "oversold_lines",
    "orphan_orders",
    "orphan_items",
)

REPORT_SCHEMA = "run bigint, audit_name string, violations bigint, run_at timestamp, attempt string"


def audit_frames(shop: Shop) -> dict[str, DataFrame]:
    """Every row-level audit and the two summaries over one reading of the tables."""
    return {
        "invalid_emails": A.invalid_emails(shop.users),
        "plaintext_passwords": A.plaintext_passwords(shop.users),
        "short_passwords": A.short_passwords(shop.users),
        "duplicate_emails": A.duplicate_emails(shop.users),
        "nonpositive_prices": A.nonpositive_prices(shop.products),
        "invalid_stock": A.invalid_stock(shop.products),
        "invalid_status": A.invalid_status(shop.orders),
        "order_totals": A.order_totals(shop.orders, shop.items),
        "oversold_lines": A.oversold_lines(shop.items, shop.products),
        "orphan_orders": A.orphan_orders(shop.orders, shop.users),
        "orphan_items": A.orphan_items(shop.items, shop.products),
        "catalog_summary": A.catalog_summary(shop.products),
        "health_summary": A.health_summary(shop.users, shop.products, shop.orders),
    }


def run_all_audits(
    spark: SparkSession, shop: Shop, target: str, run_at: dt.datetime | None = None
) -> DataFrame:
    """Write every audit under ``target`` and return the per-audit violation counts."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    attempt = f"{target}/attempts/{uuid.uuid4().hex}"
    run = (_reports(spark, target).agg(F.max("run")).first()[0] or 0) + 1
    counts = []
    for name, df in audit_frames(shop).items():
        path = f"{attempt}/{name}"
        df.withColumn("run_at", F.lit(run_at).cast("timestamp")).write.parquet(path)
        if name in ROW_AUDITS:
            counts.append((run, name, spark.read.parquet(path).count(), run_at, attempt))
    report = spark.createDataFrame(counts, REPORT_SCHEMA).coalesce(1)
    report.write.mode("append").parquet(f"{target}/report")
    return latest_report(spark, target)


def _reports(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(REPORT_SCHEMA).parquet(f"{target}/report")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REPORT_SCHEMA)


def latest_report(spark: SparkSession, target: str) -> DataFrame:
    """The violation counts of the last committed run of ``target``; no rows if there is none."""
    reports = _reports(spark, target)
    return reports.where(F.col("run") == reports.agg(F.max("run")).first()[0])


def read_audit_output(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One audit's rows from the run that the report of ``target`` names."""
    committed = latest_report(spark, target).select("attempt").first()
    if committed is None:
        raise FileNotFoundError(f"no committed audit run in {target}")
    return spark.read.parquet(f"{committed.attempt}/{name}")


def audit_run_all(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Nightly entry point: run every audit, store each, report violation counts.

    Runs with the same ``target`` replace one another; by default it is a new folder.
    """
    target = (target or run_dir(spark, "audit_run_all")).rstrip("/")
    return run_all_audits(spark, read_shop(spark, folder), target).select("audit_name", "violations")


def quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split the tables into clean and quarantined rows; the quarantine findings."""
    shop = read_shop(spark, folder)
    with intermediates(spark):
        split = split_invalid(shop.users, shop.products, shop.orders, shop.items)
        written = publish(
            spark,
            "quarantine_invalid_records",
            {"quarantine": split.findings, **{f"clean_{k}": v for k, v in split.clean.items()}},
        )
    return written["quarantine"]


def bug_exposures(spark: SparkSession, folder: str) -> DataFrame:
    """The logged requests that met a known bug; writes a summary of all bugs beside them."""
    shop = read_shop(spark, folder)
    logs = (
        "registrations",
        "login_attempts",
        "lookup_keys",
        "product_changes",
        "order_requests",
        "status_changes",
    )
    run = RunFolder(spark, "bug_exposures")
    found = run.store(
        E.bug_exposures(
            shop.users, shop.products, shop.orders, *[read_table(spark, folder, n) for n in logs]
        ),
        "exposures",
    )
    run.store(E.exposure_summary(found), "summary")
    return found


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS audit_name, count(*) AS violations FROM ({sql.strip()})"


# Violation counts of the nightly run, stated with the audits' own SQL.
AUDIT_RUN_ALL_SQL = "\nUNION ALL\n".join(
    _count_of(name, getattr(A, f"{name.upper()}_SQL")) for name in ROW_AUDITS
)
