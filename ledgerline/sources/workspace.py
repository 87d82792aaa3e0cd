"""Where jobs write their outputs and cut lineage.

Jobs write to the shared folder that the cluster names in
``spark.checkpoint.dir``. Each run gets a fresh sub-folder, so a job never
writes over its input or over an earlier run. Only when the setting is absent
and Spark runs in local mode (tests, a laptop) is a private temporary folder
used instead; on a cluster an absent setting is an error, because a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF} is not set: set it to a folder that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/ledgerline/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` for its calls."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def publish(
    spark: SparkSession,
    job: str,
    outputs: dict,
    schemas: dict | None = None,
    target: str | None = None,
) -> dict:
    """Write each DataFrame of ``outputs`` as Parquet to ``target`` or a new run folder.

    They are written side by side, so small outputs do not leave the cluster idle. Returns the outputs read back from storage, so later work reuses the
    stored result instead of recomputing its lineage. An empty ``_SUCCESS``
    file is written last: a folder that has it holds all outputs.
    """
    base = target.rstrip("/") if target else run_dir(spark, job)

    def write(name: str) -> DataFrame:
        path = f"{base}/{name}"
        outputs[name].write.mode("errorifexists").parquet(path)
        reader = spark.read
        if schemas and name in schemas:
            reader = reader.schema(schemas[name])
        return reader.parquet(path)

    with ThreadPoolExecutor(max_workers=4) as pool:
        out = dict(zip(outputs, pool.map(inheritable_thread_target(spark)(write), outputs)))
    files, done = hadoop_path(spark, f"{base}/_SUCCESS")
    files.create(done).close()
    return out


# The folders written by ``materialize`` in the current ``intermediates`` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that ``materialize`` wrote in it.

    Results that outlive the block must be written elsewhere inside it.
    """
    outer = _written.set([])
    try:
        yield
    finally:
        folders = _written.get()
        _written.reset(outer)
        for folder in folders:
            files, path = hadoop_path(spark, folder)
            files.delete(path, True)
            run = path.getParent()
            if files.exists(run) and not files.listStatus(run):
                files.delete(run, False)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and read it back.

    This cuts lineage with one job (``checkpoint()`` computes its input twice
    unless it is cached) and leaves the data on shared storage, so a lost
    executor costs a re-read, not a recomputation. Nothing reads the shuffle files behind
    a stored table again, so Spark removes them after the write, not at some later garbage collection.
    """
    conf = df.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES, "false")
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(folder)
    finally:
        conf.set(_REMOVE_SHUFFLES, before)
    written = _written.get()
    if written is not None:
        written.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class RunFolder:
    """The folder of one run's intermediate tables, under the shared folder.

    ``store`` cuts lineage by writing a table and reading it back; ``remove``
    deletes tables this run stored, once nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)
        self._made: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        out = materialize(df, f"{self.path}/{name}")
        self._made.add(name)
        return out

    def remove(self, *names: str) -> None:
        for name in names:
            if name not in self._made:
                raise ValueError(f"{name} was not stored by this run")
            files, path = hadoop_path(self.spark, f"{self.path}/{name}")
            files.delete(path, True)
            self._made.discard(name)
