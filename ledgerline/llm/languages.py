"""The language of web pages, from several kinds of evidence at once.

Bayes' rule combines four sources: how likely each language makes the page's
text (byte trigrams), how often pages of a language declare what this page
declares, how often they have this address suffix, and how common the language
is on the page's host. Declarations, suffixes and hosts are counted over all
pages by the language of their text alone. A host's counts are smoothed towards
its domain's, those towards the suffix's, and those towards all pages', so a
small host leans on its neighbours. A page does not count towards its own prior.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.workspace import RunFolder

BUCKETS = 1 << 13
_OPENING = re.compile(r"<(?:(!--)|(script|style)\b)?", re.I)
_CLOSING = {
    "!--": re.compile("-->"),
    "script": re.compile(r"</script\s*>", re.I),
    "style": re.compile(r"</style\s*>", re.I),
}
#: Trigrams overlap, so each character counts three times.
_OVERLAP = 3.0


def visible_text(page: str | None) -> str:
    """The text between the tags of a page, without comments, scripts and styles.

    Where one of these is never closed, only its opening tag is left out. What is
    known to be missing is not looked for again, so the time is linear.
    """
    page, parts, at, closing = page or "", [], 0, dict(_CLOSING)
    while opening := _OPENING.search(page, at):
        kind = (opening[1] or opening[2] or "").lower()
        end = closing[kind].search(page, opening.end()) if kind in closing else None
        if end is None:
            closing.pop(kind, None)
        after = end.end() if end else page.find(">", opening.start()) + 1
        if not after:
            break
        parts.append(page[at : opening.start()])
        at = after
    return markup.unescape(" ".join([*parts, page[at:]]))


def trigram_counts(text: str | None) -> np.ndarray:
    """How often the text has each byte trigram, by hash; white space counts as one space."""
    data = np.frombuffer(" ".join((text or "").lower().split()).encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(BUCKETS)
    mixed = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35).astype(np.uint32)
    return np.bincount(mixed >> 19, minlength=BUCKETS).astype(float)


def text_model(
    documents: DataFrame, languages: Sequence[str], most_documents: int = 200_000, parts: int = 16
) -> np.ndarray:
    """Log chances of each trigram in each language, from documents with a stated ``lang``.

    Beyond ``most_documents`` a share of the documents, chosen by hash, is read.
    """
    known = documents.where(F.col("lang").isin(*languages))
    share = min(1.0, most_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), BUCKETS))
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                sums[languages.index(lang)] += trigram_counts(text.as_py())
        if sums.any():
            yield pa.record_batch([pa.array([sums.tobytes()])], ["sums"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(languages) * BUCKETS)
        for batch in batches:
            for part in batch.column("sums"):
                sums += np.frombuffer(part.as_py())
        yield pa.record_batch([pa.array([sums.tobytes()])], ["sums"])

    # Every scan task adds up its own documents; the driver gets ``parts`` sums however many tasks there are.
    partial = chosen.select("lang", "text").mapInArrow(add_up, "sums binary")
    rows = partial.repartition(parts).mapInArrow(join_up, "sums binary").collect()
    sums = sum((np.frombuffer(r.sums) for r in rows), np.zeros(len(languages) * BUCKETS))
    sums = sums.reshape(len(languages), BUCKETS) + 0.5
    return np.log(sums / sums.sum(axis=1, keepdims=True))


def _declared(page: Column) -> Column:
    """The primary language tag that the page's ``html`` element declares, or an empty text."""
    tag = F.regexp_extract(page, r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-zA-Z]{2,3})""", 1)
    return F.lower(F.coalesce(tag, F.lit("")))


def identify_languages(
    pages: DataFrame,
    documents: DataFrame,
    run: RunFolder,
    languages: Sequence[str] = ("en", "de", "fr", "es"),
    strength: float = 5.0,
    key: str = "page_id",
) -> DataFrame:
    """Each page as (key, lang, probability, text_lang, declared, host).

    ``pages`` has (key, url, html), ``documents`` (text, lang). A page without
    text is judged by its declaration, suffix and host; NULL addresses share one
    empty host. Without documents the text tells nothing. Repeated pages each
    count. Ties go to the language named first. ``strength`` is how many pages a
    broader group's shares weigh in a narrower one.
    """
    languages = list(languages)
    logs = text_model(documents, languages)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (trigram_counts(visible_text(p.as_py())) for p in batch.column("html"))
            scores = [(logs @ c / _OVERLAP).tolist() for c in counts]
            others = [n for n in batch.schema.names if n != "html"]
            yield pa.record_batch(
                [*map(batch.column, others), pa.array(scores, pa.list_(pa.float64()))],
                [*others, "text"],
            )

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit("")))
    rows = pages.select(
        F.col(f"`{key}`").alias("key"),
        host.alias("host"),
        # A host without a dot is its own domain.
        F.regexp_extract(host, r"([^.]*(?:\.[^.]*)?)$", 1).alias("domain"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        _declared(F.col("html")).alias("declared"),
        "html",
    )
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(
        read, f"key {kind}, host string, domain string, suffix string, declared string, text array<double>"
    )
    # Without any trigram all languages stay at zero, and the text has no vote.
    best = F.when(F.array_min("text") < 0, F.array_position("text", F.array_max("text")).cast("int") - 1)
    read_pages = run.store(found.withColumn("vote", best), "pages")

    def counts(*by: str) -> DataFrame:
        sums = [F.count_if(F.col("vote") == i).cast("double") for i in range(len(languages))]
        return read_pages.groupBy(*by).agg(F.array(*sums).alias("votes"))

    def smoothed(votes: Column, prior: Column) -> Column:
        total = F.aggregate(votes, F.lit(0.0), lambda a, v: a + v)
        return F.zip_with(votes, prior, lambda v, p: (v + strength * p) / (total + strength))

    # Shares by suffix, then domain, then host, each leaning on the one before.
    everywhere = counts().first()
    votes = [v + 1 for v in everywhere.votes]
    overall = F.array(*[F.lit(v / sum(votes)) for v in votes])
    suffixes = counts("suffix").select("suffix", smoothed(F.col("votes"), overall).alias("wide"))
    domains = (
        counts("domain", "suffix")
        .join(suffixes, "suffix")
        .select("domain", smoothed(F.col("votes"), F.col("wide")).alias("near"))
    )
    hosts = run.store(
        counts("host", "domain")
        .join(domains, "domain")
        .select("host", F.col("votes").alias("host_votes"), "near"),
        "hosts",
    )

    def chance(column: str) -> DataFrame:
        """How often pages of each language have this value of the column."""
        each = F.transform(
            F.arrays_zip(F.col("votes").alias("v"), F.array(*map(F.lit, votes)).alias("n")),
            lambda x: F.log((x["v"] + 0.5) / (x["n"] + strength)),
        )
        return run.store(counts(column).select(column, each.alias(f"{column}_log")), f"{column}-chances")

    own = F.transform(F.array(*map(F.lit, range(len(languages)))), lambda i: F.coalesce((i == F.col("vote")).cast("double"), F.lit(0.0)))
    others = F.zip_with("host_votes", own, lambda v, o: v - o)
    fused = (
        read_pages.join(hosts, "host")
        .join(chance("declared"), "declared")
        .join(chance("suffix"), "suffix")
        .withColumn("prior", smoothed(others, F.col("near")))
        .withColumn(
            "total",
            F.array(
                *[
                    F.col("text")[i] + F.log(F.col("prior")[i]) + F.col("declared_log")[i] + F.col("suffix_log")[i]
                    for i in range(len(languages))
                ]
            ),
        )
        .withColumn("top", F.array_max("total"))
    )
    names = F.array(*map(F.lit, languages))
    weight = F.aggregate("total", F.lit(0.0), lambda a, t: a + F.exp(t - F.col("top")))
    return fused.select(
        F.col("key").alias(key),
        names[F.array_position("total", F.col("top")).cast("int") - 1].alias("lang"),
        (1 / weight).alias("probability"),
        F.get(names, F.col("vote")).alias("text_lang"),
        "declared",
        "host",
    )
