"""The corpus pipeline and the jobs over a folder's tables, against plain versions."""

import os
import zlib

import brute
import corpus_pipeline
import numpy as np
import pytest
import sentencepiece
from ledgerline.llm import jobs
from tokenizers import Tokenizer


def text(seed, n=80):
    chance = np.random.default_rng(seed)
    return " ".join("".join(chance.choice(list("abcdefghiklmnoprstu"), 7)) for _ in range(n))


PASSAGE = text(99, 15)
# Made-up credential: it opens nothing.
ROWS = [
    (1, text(1)),
    (2, text(2) + " password: letmein99 " + text(3)),
    (3, text(1)),
    (4, text(1) + " "),
    (5, f"{text(5)} {PASSAGE} {text(6)}"),
    (6, None),
    (7, ""),
    (8, "too short"),
    (9, "again and again " * 60),
    (10, text(10, 60_000)),
    (11, text(11)),
    (11, text(11)),
]


def folder(spark, path, documents, benchmark):
    """Writes the three tables; the documents have columns named like the operators' own."""
    rows = [(*d, "en", "s1", len(d[1] or ""), d[0] * 2, "mine") for d in documents]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept bigint, document string"
    tables = {
        "documents": (rows, schema),
        "labels": ([(1, 1, 0), (9, 0, 0)], "doc_id bigint, quality int, toxic int"),
        "benchmark": (benchmark, "item_id bigint, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("benchmark,gone", [([(1, PASSAGE)], {5}), ([], set()), ([(1, None), (2, "?!")], set())])
def test_pipeline_decides_and_encodes(spark, tmp_path, benchmark, gone):
    found = corpus_pipeline.run(spark, folder(spark, tmp_path, ROWS, benchmark)).collect()
    assert sorted(r.doc_id for r in found) == sorted({1, 2, 5, 10, 11} - gone)
    codec = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECES))
    texts = dict(ROWS) | {2: text(2) + " <secret> " + text(3)}
    for r in found:
        assert r.ids == codec.encode(texts[r.doc_id])
        assert (r.kept, r.document, r.n_chars) == (r.doc_id * 2, "mine", len(texts[r.doc_id]))


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [], [(1, PASSAGE)])).count() == 0


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    """The odd tables' folder and its documents' texts in order of id."""
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip(f"no odd tables under {data_root}")
    return path, spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()


def by_row(frame, *columns):
    return sorted(tuple(r[c] for c in columns) for r in frame.collect())


def test_measuring_jobs(spark, corpus):
    path, documents = corpus
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    expected = sorted((d.doc_id, *brute.quality(d.text).values()) for d in documents)
    assert by_row(jobs.judge_quality(spark, path), "doc_id", *measures) == expected
    expected = sorted((d.doc_id, brute.secret_spans(d.text)[1]) for d in documents)
    assert by_row(jobs.scan_secrets(spark, path), "doc_id", "base_sha256") == expected


def test_copy_and_benchmark_jobs(spark, corpus):
    path, documents = corpus
    expected = sorted((d.doc_id, f"{brute.simhash(d.text):016x}") for d in documents)
    assert by_row(jobs.group_near_copies(spark, path), "doc_id", "fingerprint") == expected
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()]
    hits = [(d.doc_id, *brute.benchmark_hits(d.text, items)) for d in documents]
    expected = sorted((i, n, hit, len(found), hit > 0) for i, n, hit, found in hits)
    assert by_row(jobs.find_benchmark_text(spark, path), "doc_id", "n_words", "n_hit", "n_items", "contaminated") == expected


def test_sharding_job(spark, corpus):
    path, documents = corpus
    rows = jobs.shard_documents(spark, path).collect()
    sizes = sorted((d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in documents)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sizes
    assert all(r.grown_shard in (r.shard, 8) and 0 <= r.shard < 8 for r in rows)
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_token_job(spark, corpus):
    path, documents = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_BPE))
    encoded = [(d.doc_id, [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0]) for d in documents]
    expected = sorted((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in encoded)
    rows = jobs.write_token_files(spark, path).collect()
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == expected
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert [r.doc_id for r in rows] == sorted(d.doc_id for d in documents)


@pytest.mark.parametrize("job,table,key", [
    (jobs.score_quality, "documents", "doc_id"),
    (jobs.identify_page_languages, "pages", "page_id"),
    (jobs.encode_pieces, "documents", "doc_id"),
])
def test_every_row_gets_a_result(spark, corpus, job, table, key):
    expected = by_row(spark.read.parquet(f"{corpus[0]}/{table}.parquet"), key)
    assert by_row(job(spark, corpus[0]), key) == expected
