"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles. Two fingerprints are linked when they differ in at most
``radius`` bits. The tables come from a covering construction: bit i gets a
vector c(i) of radius+1 bits, and table v keeps the bits whose vector has an odd
overlap with v. The vectors of any ``radius`` bits leave some v with which they
all overlap evenly, so every linked pair agrees on all kept bits of some table:
no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.sources.workspace import RunFolder

#: Most fingerprints of one bucket that a task compares at once, times two.
BLOCK = 8192


def fingerprint(text: str | None, width: int = 3) -> int:
    """The unsigned SimHash of a text; 0 if it has no words.

    A-Z are lower-cased, words are separated by ASCII white space, and repeated
    shingles count each time. A text of fewer than ``width`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(width, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array(
            [digest(joined[a:b], 42) for a, b in zip(starts[part], ends[part])], np.dtype("<u8")
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(majority.view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks of 64 bits; any two words within the radius agree under one of them."""
    vectors = 1 << (radius + 1)
    code = [1 + i % (vectors - 1) for i in range(64)]
    return [
        sum(1 << i for i in range(64) if (code[i] & v).bit_count() % 2) for v in range(1, vectors)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the given distinct fingerprints as all links within the radius would.

    Each fingerprint is compared only with those not yet reached, so a dense
    group takes a few passes and yields one link less than it has members.
    """
    rest, links = prints, []
    while rest.size > 1:
        front, rest = [rest[0]], rest[1:]
        while front and rest.size:
            x = front.pop()
            # Of signed values numpy would count the bits of the absolute value.
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= radius
            if near.any():
                found = rest[near]
                links.extend((int(x), int(y)) for y in found)
                front.extend(found)
                rest = rest[~near]
    return links


def _fingerprints(documents: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array(
                (_signed(fingerprint(t.as_py(), width)) for t in batch.column("text")), pa.int64()
            )
            yield pa.record_batch(
                [batch.column("document"), batch.column("id"), prints], ["document", "id", "print"]
            )

    schema = StructType([f for f in documents.schema if f.name != "text"] + [StructField("print", LongType())])
    return documents.mapInArrow(run, schema)


def _links(prints: DataFrame, radius: int, run: RunFolder) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within the radius.

    A bucket of more than ``BLOCK`` fingerprints is dealt into blocks, and every
    two blocks meet in a group of their own, so no task holds a whole hot bucket.
    """
    tables = prints.select(
        "print",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key")
                    )
                    for i, m in enumerate(covering_masks(radius))
                ]
            )
        ),
    )
    shared = run.store(
        tables.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets"
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    groups = (
        tables.join(shared, ["table", "key"])
        .withColumn("own", F.pmod(F.xxhash64("print"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy("table", "key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
        .agg(F.collect_list("print").alias("prints"))
        .select("prints")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("prints")
            values = column.values.to_numpy(zero_copy_only=False)
            ends = column.offsets.to_numpy()
            found = [
                x for a, b in zip(ends[:-1], ends[1:]) for x in spanning_links(values[a:b], radius)
            ]
            yield pa.record_batch(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    return groups.mapInArrow(link, "a long, b long").distinct()


def connected(links: DataFrame, run: RunFolder) -> DataFrame:
    """Each linked node with the smallest node it is connected to, as (node, root).

    Large-star and small-star steps alternate until the links no longer change:
    first every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. Each step's links are stored, so lineage stays short,
    and the minima are stored before they are joined, so hot nodes can be split.
    """

    def step(edges: DataFrame, name: str, large: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        seen = both if large else both.where("b < a")
        least = run.store(
            seen.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), f"{name}-least"
        )
        moved = (both.where("b > a") if large else seen).join(least, "a")
        ends = moved.select(F.col("b").alias("x"), F.col("least").alias("y"))
        if not large:
            ends = ends.unionByName(least.select(F.col("a").alias("x"), F.col("least").alias("y")))
        ends = ends.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
        out = run.store(ends.distinct(), name)
        run.remove(f"{name}-least")
        return out

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = run.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before, now, turn, last = None, mark(edges), 0, "links"
    while now != before and now[0]:
        large = step(edges, f"large-{turn}", True)
        edges = step(large, f"small-{turn}", False)
        run.remove(f"large-{turn}", last)
        before, now, last, turn = now, mark(edges), f"small-{turn}", turn + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def group_near_copies(
    documents: DataFrame,
    run: RunFolder,
    text: str = "text",
    keep: Sequence[str] | None = None,
    width: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Each document as (``document`` struct, ``print``, ``component_id``, ``first``).

    ``component_id`` is the smallest ``doc_id`` reachable over links, ``first``
    marks the one document of each group to keep: the smallest id, and of
    repeated rows the one stored first. NULL ids come last. Texts without words
    share fingerprint 0 and so one group. ``keep`` names the columns to carry.
    """
    carried = documents.columns if keep is None else list(keep)
    printed = run.store(
        _fingerprints(
            documents.select(
                F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"),
                F.struct(
                    F.col("doc_id").isNull().alias("missing"),
                    F.col("doc_id"),
                    F.monotonically_increasing_id().alias("row"),
                ).alias("id"),
                F.col(f"`{text}`").alias("text"),
            ),
            width,
        ),
        "prints",
    )
    nodes = run.store(printed.groupBy("print").agg(F.min("id").alias("id")), "nodes")
    roots = connected(_links(nodes.select("print"), radius, run), run)
    rooted = nodes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "id", F.coalesce("root", "print").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("id").alias("first"))
    groups = run.store(rooted.join(firsts, "root").select("print", "first"), "groups")
    return printed.join(groups, "print").select(
        "document",
        "print",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row") == F.col("id.row")).alias("first"),
    )
