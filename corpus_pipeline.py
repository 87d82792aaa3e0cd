"""The corpus preparation pipeline: five stages from raw documents to token ids.

``run`` applies the stages to a folder's documents. Each stage is written as
Parquet and read back, so a lost executor costs at most its part of one stage.
All stages but the last return documents with their own columns.

Every stage takes NULL as an empty text, judges repeated rows each by itself and
accepts an empty table, which stays empty. Other columns are carried along
unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, jobs, quality_rules, secrets, sentencepieces, simhash
from ledgerline.sources.workspace import RunFolder, intermediates, run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep; empty ones go."""
    judged = quality_rules.judge_documents(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), RunFolder(spark, "pipeline-quality")
    )
    return judged.where("kept").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, of repeated rows one."""
    grouped = simhash.group_near_copies(docs, RunFolder(spark, "pipeline-copies"))
    return grouped.where("first").select("document.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without any passage of the benchmark; all, if that has no words."""
    found = decontamination.find_benchmark(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), RunFolder(spark, "pipeline-benchmark")
    )
    return found.where("n_hit = 0").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their text masked and ``n_chars`` brought up to date."""
    found = secrets.find_secrets(docs, RunFolder(spark, "pipeline-secrets"))
    text = secrets.masked(F.col("document.text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    hit = F.size("spans") > 0
    return found.select(
        *[
            F.when(hit, changed[c]).otherwise(F.col(f"document.`{c}`")).alias(c)
            if c in changed
            else F.col(f"document.`{c}`")
            for c in docs.columns
        ]
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with its other columns but the text."""
    encoded = sentencepieces.encode_documents(
        docs,
        jobs.tokenizer_file(jobs.PIECES).read_bytes(),
        keep=[c for c in docs.columns if c != "text"],
    )
    return encoded.select("document.*", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("secret masking", mask_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    The result of every stage stays in the run's folder; what a stage stored for
    itself is removed when it ends.
    """
    folder = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        with intermediates(spark):
            stage(spark, docs, sf_dir.rstrip("/")).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
