"""Stored tables leave no shuffle files behind."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.sources.workspace import RunFolder


def shuffle_files(spark) -> set[str]:
    """The shuffle files in the folders of this session's block manager."""
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {str(f) for folder in manager.localDirsString() for f in Path(folder).rglob("shuffle_*.data")}


def test_shuffle_files_of_stored_tables_are_removed(spark):
    before = shuffle_files(spark)
    rows = spark.range(20_000).withColumn("key", F.col("id") % 500)
    stored = RunFolder(spark, "test").store(rows.repartition("key").groupBy("key").count(), "counts")
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert stored.count() == 500
