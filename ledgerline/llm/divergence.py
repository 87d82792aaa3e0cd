"""How differently the sources of each language use words.

Sources are compared by their smoothed term shares. For every (source, count) the
terms with that count form a bitset. For two sources, AND and a population count
of their bitsets give the number of terms in each joint cell (count here, count
there); a cell's number times its difference in shares is its part of the total.
Terms that a source lacks are never stored: their cells follow by complement.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.workspace import RunFolder

#: Letters and all non-ASCII bytes belong to terms; A-Z become lower case.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Shares are whole numbers of billionths, plus one; every count is raised by PRIOR.
UNIT, PRIOR = 1_000_000_000, 5
#: Terms and sources that one comparing task holds, about.
CHUNK_TERMS, BLOCK_SOURCES = 1 << 15, 32
#: Distinct terms that a counting task gathers before it hands them on.
GATHERED = 300_000


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of every term in every group.

    ``documents`` has (text, lang, source), none of them NULL.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, docs = defaultdict(Counter), defaultdict(Counter)

        def gathered() -> Iterator[pa.RecordBatch]:
            while times:
                (lang, source), found = times.popitem()
                held = docs.pop((lang, source))
                columns = [
                    pa.repeat(pa.scalar(lang), len(found)),
                    pa.repeat(pa.scalar(source), len(found)),
                    pa.array(found, pa.binary()).cast(pa.string()),
                    pa.array(found.values(), pa.int64()),
                    pa.array((held[term] for term in found), pa.int64()),
                ]
                yield pa.record_batch(columns, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                terms = text.as_py().translate(_FOLD).split()
                times[lang, source].update(terms)
                docs[lang, source].update(set(terms))
            if sum(map(len, times.values())) > GATHERED:
                yield from gathered()
        yield from gathered()

    partial = documents.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, docs long"
    )
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` occurrences among ``total`` of ``terms`` terms, in exact arithmetic."""
    wide = [c.cast("decimal(19,0)") for c in (n, total, terms)]
    smoothed = F.lit(UNIT).cast("decimal(10,0)") * (wide[0] + PRIOR)
    return F.call_function("div", smoothed, wide[1] + PRIOR * wide[2]) + 1


def _pair_total(one: dict, two: dict, terms: int) -> int:
    """The sum of share differences over all terms of a chunk, for two sources."""
    begin = np.searchsorted(two["word"], one["word"])
    partners = np.searchsorted(two["word"], one["word"], "right") - begin
    a = np.repeat(np.arange(len(partners)), partners)
    b = np.arange(len(a)) + np.repeat(begin - (np.cumsum(partners) - partners), partners)
    joint = np.bitwise_count(one["bits"][a] & two["bits"][b]).astype(np.int64)
    total = int((joint * np.abs(one["p"][a] - two["p"][b])).sum())
    alone = []
    for here, there, at in ((one, two, a), (two, one, b)):
        left = np.bitwise_count(here["bits"]).astype(np.int64)
        np.subtract.at(left, at, joint)
        total += int((left * np.abs(here["p"] - there["p0"])).sum())
        alone.append(int(left.sum()))
    neither = terms - int(joint.sum()) - sum(alone)
    return total + neither * abs(one["p0"] - two["p0"])


def _compare(table: pa.Table) -> pa.Table:
    """All pairs of the sources of two blocks over one chunk of terms."""
    sources = []
    for row in table.to_pylist():
        entries = sorted(row["levels"] or [], key=lambda e: e["word"])
        sources.append(
            row
            | {
                "word": np.array([e["word"] for e in entries], np.int64),
                "bits": np.array([e["bits"] for e in entries], np.int64).view(np.uint64),
                "p": np.array([e["p"] for e in entries], np.int64),
            }
        )
    found = [
        (one["lang"], one["source"], two["source"], _pair_total(one, two, one["terms"]))
        for one in sources
        for two in sources
        if (one["block"], one["source"]) < (two["block"], two["source"])
        and (one["block"], two["block"]) == (one["low"], one["high"])
    ]
    columns = list(zip(*found)) or [()] * 4
    kinds = [pa.string()] * 3 + [pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "item", "value"])


def _pair_sums(cells: DataFrame, groups: DataFrame, chunks: DataFrame, run: RunFolder) -> DataFrame:
    """(lang, source, item, value) of every two sources of a language with kept terms, both ways round."""
    word, bit = F.floor(F.col("id") / 64), (F.col("id") % 64).cast("int")
    levels = run.store(
        cells.groupBy("lang", "source", "chunk", "n", "p", word.alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
        .groupBy("lang", "source", "chunk")
        .agg(F.collect_list(F.struct("word", "bits", "p")).alias("levels")),
        "levels",
    )
    blocks = F.ceil(F.col("sources") / BLOCK_SOURCES)
    # A source without any term of a chunk still differs from those that have some.
    every = (
        groups.where("kept > 0")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
        .join(chunks, "lang")
        .join(levels, ["lang", "source", "chunk"], "left")
    )
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = every.withColumn("partner", partner).select(
        "lang",
        "source",
        "chunk",
        "block",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "terms",
        share(F.lit(0), F.col("total"), F.col("kept")).alias("p0"),
        "levels",
    )
    compared = dealt.groupBy("lang", "chunk", "low", "high").applyInArrow(
        _compare, "lang string, source string, item string, value long"
    )
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return (
        compared.groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", F.explode(both).alias("pair"), "value")
        .select("lang", "pair.*", "value")
    )


def compare_sources(documents: DataFrame, run: RunFolder, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Every two sources of a language by difference, and the terms each source overuses most.

    Returns (lang, source, part, item, value, rank). Part ``pair``: ``item`` is
    another source of the language, ``value`` the sum of share differences over
    all terms that at least ``least_docs`` documents of the language hold. Part
    ``term``: ``item`` is such a term that the source uses more than the language
    as a whole, ``value`` by how much, to rank ``top_terms``. Ranks go by falling
    value, then by item in UTF-8 order.

    ``documents`` has (text, lang, source); NULL counts as an empty text. Repeated
    documents each count. A source without terms is compared too; an empty table
    gives an empty result.
    """
    known = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = run.store(count_terms(known), "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = run.store(kept.where(F.col("docs") >= least_docs).drop("docs"), "kept")
    languages = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))

    # Ids run by falling frequency inside each chunk, so that terms of like counts share words.
    parts = F.ceil(F.col("kept") / CHUNK_TERMS)
    dealt = kept.join(languages, "lang").withColumn("chunk", F.pmod(F.xxhash64("term"), parts))
    order = Window.partitionBy("lang", "chunk").orderBy(F.desc("lang_n"), "term")
    # Dealt by chunk, or one task would number all terms of a language.
    terms = dealt.repartition("lang", "chunk").withColumn("id", F.row_number().over(order) - 1)
    used = run.store(counts.join(terms, ["lang", "term"]).drop("docs"), "used")
    chunks = run.store(dealt.groupBy("lang", "chunk").agg(F.count("*").alias("terms")), "chunks")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = known.select("lang", "source").distinct()
    groups = run.store(
        groups.join(groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
        .join(languages, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .fillna(0, ["kept", "lang_total", "total"]),
        "groups",
    )
    cells = used.join(groups.select("lang", "source", "total"), ["lang", "source"]).withColumn(
        "p", share(F.col("n"), F.col("total"), F.col("kept"))
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select("lang", "source")
        .join(others, "lang")
        .where("source <> item")
        .join(_pair_sums(cells, groups, chunks, run), ["lang", "source", "item"], "left")
        .fillna(0, ["value"])
    )
    over = F.col("p") - share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    overused = cells.select("lang", "source", F.col("term").alias("item"), over.alias("value")).where("value > 0")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(overused, "term").where(F.col("rank") <= top_terms))
