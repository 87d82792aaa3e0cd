"""The corpus operators applied to the corpus tables of a folder.

Every job is a function (spark, folder) -> DataFrame over all of its table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    divergence,
    languages,
    nearest,
    quality_model,
    quality_rules,
    secrets,
    sentencepieces,
    sharding,
    simhash,
    substrings,
    token_files,
)
from ledgerline.sources.workspace import RunFolder

SHARDS = 8
#: File names in the tokenizer folder, which TOKENIZER_DIR names by default.
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 8, its slot there, and its shard if a ninth were added."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
    )
    placed = sharding.place_records(
        rows, "doc_id", dict.fromkeys(range(SHARDS), 1.0), RunFolder(spark, "shard_documents")
    )
    grown = sharding.rendezvous_shard([F.col("doc_id")], dict.fromkeys(range(SHARDS + 1), 1.0))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        grown.alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition measures of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(
        _table(spark, folder, "documents"),
        _table(spark, folder, "labels"),
        RunFolder(spark, "judge_quality"),
        keep=["doc_id"],
    )
    return judged.select(
        "document.doc_id",
        "measures.words.n_words",
        "measures.words.word_chars",
        "measures.n_symbols",
        "measures.lines.n_dup_lines",
        "measures.words.n_repeat_words",
        "base_failed",
        "kept",
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secret spans of every document, with how many are copied examples."""
    found = secrets.find_secrets(
        _table(spark, folder, "documents"), RunFolder(spark, "scan_secrets"), keep=["doc_id"]
    )

    def listed(spans: Column) -> Column:
        names = F.array(*[F.lit(k) for k in secrets.KINDS])
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["from"], s["to"])), ","
        )

    def count(kind: str) -> Column:
        order = secrets.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == order)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < secrets.OWNED)
    return found.select(
        "document.doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["copied"])).cast("long").alias("n_copied"),
    )


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as flat token files and check each document read back from them."""
    run = RunFolder(spark, "write_token_files")
    manifest = token_files.write_tokens(
        _table(spark, folder, "documents"),
        tokenizer_file(BYTE_BPE, tokenizer_dir).read_text("utf-8"),
        run,
    )
    return token_files.read_tokens(manifest, run).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def encode_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = sentencepieces.encode_documents(
        documents.withColumn("sha", F.sha2("text", 256)),
        tokenizer_file(PIECES, tokenizer_dir).read_bytes(),
        keep=["doc_id", "sha"],
    )
    return encoded.select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "ids",
        (F.sha2("decoded", 256) == F.coalesce("document.sha", F.sha2(F.lit(""), 256))).alias(
            "round_trip"
        ),
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its near-duplicate group."""
    grouped = simhash.group_near_copies(
        _table(spark, folder, "documents"), RunFolder(spark, "group_near_copies"), keep=["doc_id"]
    )
    return grouped.select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = decontamination.find_benchmark(
        _table(spark, folder, "documents"),
        _table(spark, folder, "benchmark"),
        RunFolder(spark, "find_benchmark_text"),
        keep=["doc_id"],
    )
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one already holds, and a digest of the rest."""
    left = substrings.remove_repeats(
        _table(spark, folder, "documents"), RunFolder(spark, "remove_repeated_passages"), keep=["doc_id"]
    )
    return left.select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def identify_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, with its probability."""
    return languages.identify_languages(
        _table(spark, folder, "pages"),
        _table(spark, folder, "documents"),
        RunFolder(spark, "identify_page_languages"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, learnt from the labels that are not held out."""
    scored = quality_model.score_documents(
        _table(spark, folder, "documents"),
        _table(spark, folder, "labels"),
        RunFolder(spark, "score_quality"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words."""
    return divergence.compare_sources(
        _table(spark, folder, "documents"), RunFolder(spark, "compare_sources")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by the inner product of their 1/256 steps."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(finite, steps).alias("vector"))
    matches = nearest.top_matches(vectors, F.col("vec_id") % 50 == 0, RunFolder(spark, "nearest_vectors"))
    return matches.select(F.col("query").alias("query_id"), "rank", F.col("match").alias("vec_id"), "score")
