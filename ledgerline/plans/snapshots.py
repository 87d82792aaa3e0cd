"""Snapshot jobs over a folder holding ``db_snapshots``: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import snapshots as SN
from ledgerline.sources.tables import read_table
from ledgerline.sources.workspace import RunFolder, intermediates, publish


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return SN.parse_documents(read_table(spark, folder, "db_snapshots"))


def snapshot_import(spark: SparkSession, folder: str) -> DataFrame:
    """Load snapshot documents into typed tables tagged by file; quarantine bad bodies.

    Writes the four typed tables, the per-file counters and the quarantined
    file names, and returns rows and counter per (file, table).
    """
    with intermediates(spark):
        # Parsed once; all seven outputs read the stored documents.
        parsed = RunFolder(spark, "snapshot_documents").store(_parsed(spark, folder), "documents")
        outputs = {t: SN.table_rows(parsed, t) for t in SN.TABLE_FIELDS}
        outputs["quarantine"] = SN.invalid_documents(parsed)
        outputs["summary"] = SN.import_summary(parsed)
        outputs["counters"] = SN.counters(parsed)
        return publish(spark, "snapshot_import", outputs)["summary"]


def snapshot_products(spark: SparkSession, folder: str) -> DataFrame:
    """The typed product rows of every valid snapshot document."""
    return SN.table_rows(_parsed(spark, folder), "products")


def audit_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid snapshot document, the health summary counts."""
    return SN.document_health(_parsed(spark, folder))


def snapshot_consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Merge valid documents into one set of tables with fresh ids; the id mapping."""
    with intermediates(spark):
        merged = SN.consolidate(_parsed(spark, folder))
        written = publish(
            spark,
            "snapshot_consolidate",
            {"id_map": merged.id_map, **merged.tables, "counters": merged.counters},
        )
    return written["id_map"]
