"""Weighted rendezvous hashing of records over shards.

Every shard draws a score for a record from a hash of the record's key and the
shard's number; the best score wins. Adding a shard therefore moves only the
records that the new shard wins, and a shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.workspace import RunFolder


def rendezvous_shard(keys: Sequence[Column], weights: Mapping[int, float]) -> Column:
    """The shard of a record: the smallest ``-ln(u) / weight``, u drawn per (key, shard).

    A NULL key is a key of its own: all records without a key share a shard.
    Equal keys always share a shard. Weights must be above zero.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a weight above zero")

    def score(shard: int, weight: float) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(shard).cast("long"), *keys), 11)
        return F.struct(
            (-F.log((draw + F.lit(0.5)) * F.lit(2.0**-53)) / F.lit(float(weight))).alias("score"),
            F.lit(shard).cast("int").alias("shard"),
        )

    return F.array_min(F.array(*[score(s, w) for s, w in sorted(weights.items())]))["shard"]


def place_records(
    records: DataFrame, key: str, weights: Mapping[int, float], run: RunFolder
) -> DataFrame:
    """Each record with its ``shard`` and its ``slot``, gapless from 0 within the shard.

    Columns of ``records`` named ``shard`` or ``slot`` are replaced. Repeated
    records each get a slot; an empty table gives an empty result. Slots follow
    the order in which the records are stored. They are numbered per (shard,
    written partition) and shifted by the counts of the partitions before, so no
    task holds more of a shard than one input partition had, whatever the keys.
    """
    kept = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    placed = run.store(
        records.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"),
            rendezvous_shard([F.col(f"`{key}`")], weights).alias("shard"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("at"),
        ),
        "placed",
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        placed.groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    numbered = placed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("shard", "part").orderBy("at"))
    )
    return numbered.join(bases, ["shard", "part"]).select(
        "record.*", "shard", (F.col("base") + F.col("rank") - 1).alias("slot")
    )
