"""Exactly-once micro-batch processing of a request log read as a stream.

The log is read with Spark's file stream source; each micro-batch is handed to
a function that applies the batch job to it, given the state left by earlier
micro-batches. Every output of micro-batch ``n`` goes to its own folder
``<output>/batch=<n>`` and is written with overwrite. The state left by micro-batch
``n`` is stored whole the same way, so the next one reads one folder, however
long the stream has run; older states are removed. Spark's checkpoint records which
micro-batches are committed, so after a stop the interrupted micro-batch is
replayed and rewrites the same folders with the same rows: nothing is lost,
nothing is repeated.

Requests must arrive in ``seq`` order across micro-batches (each batch is
handled in ``seq`` order inside); this is what makes the stream's result equal
the batch job over the whole log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schema as S
from ledgerline.sources.workspace import hadoop_path, intermediates


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One table of ``folder`` (a single Parquet file or a folder of them) as a stream."""
    reader = spark.readStream.schema(S.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source needs a folder or a glob; braces make the file name an exact glob.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def folder_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files with ``schema``, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class BatchLog:
    """Per-micro-batch outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._states: set[str] = set()

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def write_state(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Store the whole state after a micro-batch; every micro-batch must do so.

        A restart replays at most the micro-batch after the last committed one,
        so the state two back, if this object wrote it, is removed.
        """
        self.write(name, df, batch_id)
        self._states.add(f"{self.root}/{name}/batch={batch_id}")
        old = f"{self.root}/{name}/batch={batch_id - 2}"
        if old in self._states:
            files, path = hadoop_path(self.spark, old)
            files.delete(path, True)
            self._states.discard(old)

    def state(self, name: str, schema: T.StructType | str, batch_id: int) -> DataFrame | None:
        """The state that micro-batch ``batch_id`` starts from; None for the first."""
        if batch_id == 0:
            return None
        return self.written(name, schema, batch_id - 1)

    def written(self, name: str, schema: T.StructType | str, batch_id: int) -> DataFrame:
        """What micro-batch ``batch_id`` wrote to ``name``."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch={batch_id}")

    def final_state(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The state after the last micro-batch; empty if there was none."""
        states = self.read(name, schema)
        last = states.select(F.max("batch")).first()[0]
        return states.filter(F.col("batch") == last).drop("batch")

    def read(self, name: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
        """All batches of ``name`` (those before ``before`` if given); empty if none."""
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        try:
            df = self.spark.read.schema(full).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], full)
        if before is not None:
            df = df.filter(F.col("batch") < before)
        return df


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run ``handle(batch_df, batch_id)`` over everything available, then stop."""

    def handle_once(batch: DataFrame, batch_id: int) -> None:
        with intermediates(batch.sparkSession):
            handle(batch, batch_id)

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle_once)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class OutOfOrderError(RuntimeError):
    """A micro-batch holds requests older (by seq) than ones already applied."""


def guard_seq_order(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Record this micro-batch's seq range; stop if it reaches back before earlier batches.

    Jobs whose result depends on handling requests in seq order call this first,
    so a source that delivers out of order fails loudly instead of giving a
    different answer than the batch job.
    """
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    before = log.state("progress_seq", "max_seq bigint", batch_id)
    applied = None if before is None else before.first()[0]
    if None not in (low, applied) and low <= applied:
        raise OutOfOrderError(
            f"micro-batch {batch_id} starts at seq {low}, but seq {applied} was already applied"
        )
    reached = applied if high is None else high
    log.write_state(
        "progress_seq", batch.sparkSession.createDataFrame([(reached,)], "max_seq bigint"), batch_id
    )
