"""Keeping a shop up to date: each run applies new requests to the state the last one saved.

A shop kept this way has a folder of its own. Every run writes a complete new
state there (a folder that ``read_shop`` reads) with its answers, and then adds
one row to the folder's ``runs`` table. That row is the commit: a run that stops
earlier leaves the last saved state in use, and the next run starts from it.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.operators.replay import replay_logs
from ledgerline.sources.tables import read_shop, read_table
from ledgerline.sources.workspace import intermediates, run_dir

LOGS = ("registrations", "product_changes", "order_requests", "status_changes")
RUNS = "run bigint, last_seq bigint, state string"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedRun:
    """A committed run: its number, the last seq it applied, and the folder of its state."""

    run: int
    last_seq: int | None
    state: str


def saved_runs(spark: SparkSession, shop_folder: str) -> list[SavedRun]:
    """The committed runs of a shop folder, oldest first; none for a new folder."""
    try:
        rows = spark.read.schema(RUNS).parquet(f"{shop_folder}/runs").orderBy("run").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [SavedRun(*row) for row in rows]


def _requests_after(
    spark: SparkSession, requests: str, after: int | None, up_to: int | None = None
) -> dict[str, DataFrame]:
    """The logs of a folder, each with its requests after one seq and up to another."""
    wanted = F.lit(True)
    if after is not None:
        wanted &= F.col("seq") > after
    if up_to is not None:
        wanted &= F.col("seq") <= up_to
    return {name: read_table(spark, requests, name).filter(wanted) for name in LOGS}


def _seqs(logs: dict[str, DataFrame]) -> DataFrame:
    first, *others = [log.select("seq") for log in logs.values()]
    for other in others:
        first = first.unionByName(other)
    return first


def apply_requests(
    spark: SparkSession, start: str, requests: str, shop_folder: str, up_to: int | None = None
) -> SavedRun:
    """One run: apply the requests not yet applied, up to a seq, and save the new state.

    ``start`` holds the tables that the first run begins with, ``requests`` the
    logs. Later requests must have higher seqs than those already applied.
    """
    last = max(saved_runs(spark, shop_folder), key=lambda r: r.run, default=SavedRun(0, None, start))
    logs = _requests_after(spark, requests, last.last_seq, up_to)
    shop = read_shop(spark, last.state)
    run = last.run + 1
    state = f"{shop_folder}/states/{run:08d}-{uuid.uuid4().hex[:8]}"
    with intermediates(spark):
        final = replay_logs(
            shop.users, shop.products, shop.orders, shop.items, shop.counters, *logs.values()
        )
        tables = {
            "answers": final.answers,
            "shop_users": final.users,
            "shop_products": final.products,
            "shop_orders": final.orders,
            "order_items": final.items,
            "id_counters": final.counters,
        }
        for name, table in tables.items():
            columns = S.TABLES[name].names if name in S.TABLES else table.columns
            table.select(*columns).write.parquet(f"{state}/{name}.parquet")
    applied = spark.read.parquet(f"{state}/answers.parquet").agg(F.max("seq")).first()[0]
    saved = SavedRun(run, last.last_seq if applied is None else applied, state)
    spark.createDataFrame([(saved.run, saved.last_seq, saved.state)], RUNS).coalesce(1).write.mode(
        "append"
    ).parquet(f"{shop_folder}/runs")
    logger.info("run %d saved the shop's state in %s", run, state)
    return saved


def shop_apply_runs(
    spark: SparkSession, folder: str, shop_folder: str | None = None, runs: int = 2
) -> DataFrame:
    """Apply all change requests in ``runs`` runs of about equal size; every request's answer.

    The state lies in ``shop_folder`` (a new folder by default), where
    ``saved_runs`` finds it. Calling again with the same folder applies only
    requests that came since.
    """
    shop_folder = (shop_folder or run_dir(spark, "shop_apply_runs")).rstrip("/")
    earlier = saved_runs(spark, shop_folder)
    waiting = _seqs(_requests_after(spark, folder, earlier[-1].last_seq if earlier else None))
    shares = [i / runs for i in range(1, runs)]
    cuts = waiting.agg(F.percentile_approx("seq", shares)).first()[0] if shares else None
    for up_to in [*(cuts or []), None]:
        apply_requests(spark, folder, folder, shop_folder, up_to)
    return spark.read.parquet(
        *[f"{r.state}/answers.parquet" for r in saved_runs(spark, shop_folder)]
    )
