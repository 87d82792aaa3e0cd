"""The corpus operators against plain one-document-at-a-time versions, on small odd tables."""

import os
import zlib

import brute
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from ledgerline.llm import (
    decontamination,
    fm_index,
    languages,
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
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PASSAGE = " ".join(f"common{i}" for i in range(30))
# Made-up credentials: none of them opens anything.
KEY = "AKIA" + "ABCDEFGH12345678"
TEXTS = [
    None,
    "",
    " \t\n ",
    "one two",
    "Déjà vu — naïve\x0bcafé 𝒳 " + PASSAGE,
    "prefix words here " + PASSAGE + " and a tail of its own",
    f'password = "hunter22aa" token=ab secret=token:abcdefg {KEY} ' + "ab12" * 8,
    f"é é token: {KEY}x1 api_key='short1'",
    "line a b\nline a b\n\nline a b\nother ### line $$$",
    "the same words again and again " * 40,
    "word " * 3000,
    " ".join(f"w{i % 97}x{i % 89}" for i in range(4000)),
]
ROWS = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 7) for i, t in enumerate(TEXTS)]
ROWS += [(20, TEXTS[5], "en", "s1", 7), (21, TEXTS[4] + " more", "de", "s2", 7), (21, TEXTS[4] + " more", "de", "s2", 7)]
SCHEMA = "doc_id bigint, text string, lang string, source string, shard int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture
def run(spark):
    return RunFolder(spark, "test")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_measures(docs):
    m = quality_rules.measures(F.col("text")).alias("m")
    rows = docs.select("text", m, quality_rules.base_failed(quality_rules.measures(F.col("text"))).alias("f"))
    for r in rows.collect():
        words, lines = r.m.words, r.m.lines
        got = (words.n_words, words.word_chars, r.m.n_symbols, lines.n_dup_lines, words.n_repeat_words, r.f)
        assert got == tuple(brute.quality(r.text).values())


def test_binomial_tail(spark):
    from math import comb

    cases = spark.createDataFrame([(k, n) for n in (1, 20, 400) for k in (0, 1, 3)], "k bigint, n bigint")
    for r in cases.withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect():
        exact = sum(comb(r.n, i) * 0.02**i * 0.98 ** (r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(1.0 if r.k > r.n * 0.02 else exact)


def test_quality_rules_keep_good_documents(spark, run):
    """Symbols mark the bad documents here, so a cutoff on them is found and good ones stay."""
    good = " ".join(f"plain{i}" for i in range(80))
    bad = " ".join(f"###{i}$$$" for i in range(80))
    rows = [(i, bad if i % 4 == 0 else good, "en") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(4000)], "doc_id bigint, quality int")
    kept = quality_rules.judge_documents(table, labels, run, keep=["doc_id"]).where("kept").collect()
    assert sorted(r.document.doc_id for r in kept) == [i for i in range(4000) if i % 4]


def test_quality_rules_act_in_small_and_unusual_languages(spark, run):
    """300 good documents are enough; where good words are long, the other rules still act."""
    rows = []
    for lang, n, word in (("es", 300, "plain"), ("other", 3000, "plain" * 6)):
        good, bad = (" ".join(f"{mark}{word}{i}" for i in range(80)) for mark in ("", "##"))
        rows += [(len(rows) + i, good if i < n else bad, lang, int(i < n)) for i in range(n + 40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    judged = quality_rules.judge_documents(table, table.select("doc_id", "quality"), run)
    assert judged.where("kept <> (document.quality = 1)").count() == 0
    assert judged.where("kept").count() == 3300


def test_secrets(docs, run):
    found = secrets.find_secrets(docs, run).collect()
    assert len(found) == len(ROWS)
    for r in found:
        base = [(s["from"], s.kind, s.to) for s in r.spans if s.kind < secrets.OWNED]
        assert base == brute.secret_spans(r.document.text)[0]


def test_many_secrets_in_one_text(spark, run):
    """200,000 made-up secrets between accents and other planes: found and masked in linear time."""
    part = "é𝒳 token=abcdef1 " + "0a" * 12 + " Zq7xWZq7xWZq7xWZq7xWZ token:Zq7xWZq7xWZq7xWZq7xWZ\n"
    text = part * 50_000
    table = spark.createDataFrame([(1, text, "s")], "doc_id bigint, text string, source string")
    found = secrets.find_secrets(table, run).select("spans", secrets.masked(F.col("document.text"), F.col("spans")).alias("m"))
    (row,) = found.collect()
    base = [(s["from"], s.kind, s.to) for s in row.spans if s.kind < secrets.OWNED]
    assert base == brute.secret_spans(text)[0] and len(row.spans) == 200_000
    assert row.m == "é𝒳 <secret> <secret> <secret> <secret>\n" * 50_000


def test_copied_values_are_told_apart(spark, run):
    rows = [(i, f"token={'copied1' if i < 3 else 'unique9'}", f"s{i}") for i in range(4)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = secrets.find_secrets(table, run)
    masked = found.select("document.doc_id", secrets.masked(F.col("document.text"), F.col("spans")).alias("t"))
    assert dict(masked.collect()) == {**dict.fromkeys(range(3), "<example-secret>"), 3: "<secret>"}


def test_random_tokens_are_found_until_widely_copied(spark, run):
    # Made-up tokens: none of them opens anything.
    tokens = {n: f"Zq{n}xW" * 5 for n in (1, 2, 3)}
    rows = [(n, f"see {t} here", f"s{i}") for n, t in tokens.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = secrets.find_secrets(table, run).collect()
    assert sorted((r.document.doc_id, len(r.spans)) for r in found) == [(1, 1), (2, 1), (2, 1), (3, 0), (3, 0), (3, 0)]


def test_sharding_moves_rows_only_to_the_new_shard(spark, run):
    table = spark.createDataFrame([(i, "x") for i in range(2000)] + [(None, "y")] * 3, "doc_id bigint, shard string")
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    placed = sharding.place_records(table, "doc_id", weights, run)
    more = sharding.rendezvous_shard([F.col("doc_id")], weights | {3: 1.0})
    rows = placed.withColumn("grown", more).collect()
    assert len(rows) == 2003 and all(r.grown in (r.shard, 3) for r in rows)
    for shard in weights:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert 0.45 < sum(r.shard == 2 for r in rows) / 2003 < 0.55


def test_simhash_groups(docs, run):
    rows = simhash.group_near_copies(docs, run).collect()
    prints = {r.document.doc_id: brute.simhash(r.document.text) for r in rows}
    groups = brute.components(prints)
    assert len(rows) == len(ROWS)
    assert all(r.print % (1 << 64) == prints[r.document.doc_id] for r in rows)
    assert all(r.component_id == groups[r.document.doc_id] for r in rows)
    assert sum(r.first for r in rows) == len(set(groups.values()))


def test_masks_cover_the_radius():
    masks, random = simhash.covering_masks(3), np.random.default_rng(1)
    for _ in range(2000):
        flips = sum(1 << int(b) for b in random.choice(64, 3, replace=False))
        assert any(flips & m == 0 for m in masks)


def test_links_count_the_sign_bit():
    def linked(*bits):
        other = np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0]
        return simhash.spanning_links(np.array([0, other], np.int64), 3) == [(0, int(other))]

    assert linked(63, 0) and linked(63, 1, 0)
    assert not linked(60, 61, 62, 63)


ITEMS = [(1, PASSAGE), (2, "One, TWO"), (3, None), (4, "..."), (5, "again and"), (5, PASSAGE + " and a tail")]
ITEMS += [(6, "word " * 23), (7, " ".join(f"w{i % 97}x{i % 89}" for i in range(303, 317))), (None, "the same words again " * 4)]


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 100])
def test_benchmark_hits(spark, docs, run, monkeypatch, block):
    """In one pass, and in a pass for every few items."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    items = [("" if i is None else i, t) for i, t in ITEMS]
    for r in decontamination.find_benchmark(docs, benchmark, run).collect():
        assert (r.n_words, r.n_hit, r["items"]) == brute.benchmark_hits(r.document.text, items)
        for s in r.spans:
            assert brute.benchmark_hits(r.document.text[s["from"] : s.to], items)[1] > 0


def test_benchmark_without_words(spark, docs, run):
    for items in ([], [(1, None), (2, " ... ")]):
        benchmark = spark.createDataFrame(items, "item_id bigint, text string")
        found = decontamination.find_benchmark(docs, benchmark, run).collect()
        assert len(found) == len(ROWS) and not any(r.n_hit or r["items"] or r.spans for r in found)


def test_large_benchmark_is_found_once_built():
    """9 MB of benchmark text in one automaton; every window of a text between others is found."""
    items = [(str(i), " ".join(f"q{i}w{k}" for k in range(100))) for i in range(9000)]
    finder = decontamination.Finder(items, 10)
    words = decontamination.normal_words(items[4321][1])
    assert finder.find([b"before", *words[3:13], b"after"]) == ([(1, 11)], {"4321"})
    assert finder.find([b"before", *words[3:12], b"after"]) == ([], set())


def test_repeated_passages(spark, run):
    rows = {r[0]: r for r in ROWS}.values()
    table = spark.createDataFrame(list(rows), SCHEMA)
    expected = brute.without_repeats({r[0]: r[1] for r in rows})
    for r in substrings.remove_repeats(table, run).collect():
        assert (r.n_words, r.n_removed, r.kept) == expected[r.document.doc_id]


def test_fm_index_matches():
    random = np.random.default_rng(0)
    text, query = (random.integers(0, 6, n).astype(np.uint64) for n in (300, 100))
    index, whole = fm_index.FMIndex(text), text.tolist()
    length, low, high = index.matching_statistics(query, np.arange(100), 13)
    for i in range(100):
        best, places = 0, []
        for k in range(1, min(13, i + 1) + 1):
            part = query[i - k + 1 : i + 1].tolist()
            at = [s for s in range(301 - k) if whole[s : s + k] == part]
            if 0 in part or not at:
                break
            best, places = k, at
        assert length[i] == best
        assert not best or sorted(index.suffixes[low[i] : high[i]]) == places


def test_token_files_round_trip(docs, run):
    definition = open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read()
    reference = Tokenizer.from_str(definition)
    manifest = token_files.write_tokens(docs, definition, run)
    rows, at = sorted(token_files.read_tokens(manifest, run).collect()), 0
    for r, (doc_id, text) in zip(rows, sorted(((r[0], r[1]) for r in ROWS), key=lambda x: x[0]), strict=True):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.key, r.start, zlib.crc32(r.ids)) == (doc_id, at, zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_pieces_equal_the_library(docs):
    model = open(tokenizer("piece_bpe_32k.model"), "rb").read()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in sentencepieces.encode_documents(docs, model).collect():
        text = r.document.text or ""
        assert r.ids == reference.encode(text) and r.decoded == text


def test_unigram_pieces_equal_the_library():
    """A unigram model written by hand for the test: overlapping pieces with unlike scores."""
    from sentencepiece import sentencepiece_model_pb2 as form

    proto = form.ModelProto()
    proto.trainer_spec.model_type = form.TrainerSpec.UNIGRAM
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    kind = form.ModelProto.SentencePiece
    proto.pieces.add(piece="<unk>", score=0, type=kind.UNKNOWN)
    pieces = {"▁": -3, "a": -4, "b": -4.1, "c": -4.3, "ab": -5, "bc": -5.2, "abc": -9, "▁a": -5.5, "▁ab": -9.9, "ca": -6.1}
    for piece, score in pieces.items():
        proto.pieces.add(piece=piece, score=score, type=kind.NORMAL)
    model = proto.SerializeToString()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["abc", "ab cab abcabc", "bca ab", "aab", "cabbca ba"]
    ids = sentencepieces.PieceCodec(model).encode(pa.array(texts))
    assert [x.tolist() for x in ids] == reference.encode(texts)


def test_quality_model_on_held_out_rows(spark, run):
    random = np.random.default_rng(3)
    rows = [
        (i, " ".join(f"{'#$' * (i % 5 == 0)}w{x}" for x in random.integers(0, 500, 60)), int(i % 5 > 0))
        for i in range(1500)
    ]
    table = spark.createDataFrame([r[:2] for r in rows] + [(9999, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, quality int")
    scored = {r.doc_id: r for r in quality_model.score_documents(table, labels, run).collect()}
    assert len(scored) == 1501 and all(0 <= r.score <= 1 for r in scored.values())
    held = [(scored[i].score >= 0.3) == bool(q) for i, _, q in rows if scored[i].held_out]
    assert len(held) > 200 and sum(held) / len(held) > 0.98


def test_isotonic():
    assert quality_model.isotonic([1, 3, 2, 4], [1, 1, 3, 1]).tolist() == [1, 2.25, 2.25, 4]


def test_page_languages(spark, run):
    words = {"en": "the house and this water with", "de": "das haus und dieses wasser mit"}
    documents = spark.createDataFrame([(t, k) for k, t in words.items()] * 20, "text string, lang string")
    page = lambda lang, text: f'<html lang="{lang}"><script>das und</script><p>{text}</p></html>'
    rows = [(i, f"https://a.example.de/{i}", page("de", words["de"])) for i in range(20)]
    rows += [(100 + i, f"https://b.example.com/{i}", page("en", words["en"])) for i in range(20)]
    # Without text, the declaration and the host decide; a wrong declaration loses to the text.
    rows += [(200, "https://a.example.de/x", page("de", "")), (201, "https://b.example.com/y", page("de", words["en"] * 9)), (202, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.lang for r in languages.identify_languages(pages, documents, run, ("en", "de")).collect()}
    assert len(found) == len(rows) and found[200] == "de" and found[201] == "en"
    assert all(found[i] == ("de" if i < 100 else "en") for i in found if i < 200)


def language_shares(pages, logs, strength=5.0):
    """Probabilities of each page's languages, page by page, from (id, host, declared, text)."""
    n, votes = len(logs), {}
    for i, host, declared, text in pages:
        scores = logs @ languages.trigram_counts(text) / 3
        votes[i] = int(scores.argmax()) if scores.any() else None

    def count(match, without=None):
        found = np.zeros(n)
        for i, host, declared, text in pages:
            if votes[i] is not None and i != without and match(host, declared):
                found[votes[i]] += 1
        return found

    lean = lambda found, prior: (found + strength * prior) / (found.sum() + strength)
    everywhere, out = count(lambda h, d: True) + 1, {}
    for i, host, declared, text in pages:
        suffix, domain = host.split(".")[-1], ".".join(host.split(".")[-2:])
        in_suffix = count(lambda h, d: h.split(".")[-1] == suffix)
        prior = lean(in_suffix, everywhere / everywhere.sum())
        prior = lean(count(lambda h, d: ".".join(h.split(".")[-2:]) == domain), prior)
        # Its own vote counts in the groups around its host, not in the host's.
        in_host = count(lambda h, d: h == host, i)
        prior = (in_host + strength * prior) / (in_host.sum() + strength)
        declares = count(lambda h, d: d == declared)
        scores = logs @ languages.trigram_counts(text) / 3 + np.log(prior)
        scores += np.log((declares + 0.5) / (everywhere + strength)) + np.log((in_suffix + 0.5) / (everywhere + strength))
        shares = np.exp(scores - scores.max())
        out[i] = shares / shares.sum()
    return out


def test_page_languages_page_by_page(spark, run):
    known = {"en": "the house and this water with", "de": "das haus und dieses wasser mit"}
    documents = spark.createDataFrame([(t, k) for k, t in known.items()], "text string, lang string")
    hosts = ["localhost", "intranet", "", "a.example.de", "b.example.de", "example.com", "x.y.example.com"]
    chance = np.random.default_rng(4)
    pages = []
    for i in range(120):
        lang = str(chance.choice(["en", "de"]))
        text = " ".join(chance.choice(known[lang].split(), chance.integers(0, 4)))
        pages.append((i, hosts[i % len(hosts)], str(chance.choice(["en", "de", "xx", ""])), text))
    rows = [(i, f"http://{h}/{i}" if h else None, f'<html lang="{d}"><!-- das --><p>{t}</p>') for i, h, d, t in pages]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = languages.identify_languages(table, documents, run, ("en", "de")).collect()
    expected = language_shares(pages, languages.text_model(documents, ["en", "de"]))
    assert sorted(r.page_id for r in found) == list(range(120))
    for r in found:
        assert r.probability == pytest.approx(expected[r.page_id].max())
        assert expected[r.page_id][["en", "de"].index(r.lang)] == pytest.approx(r.probability)


def test_visible_text():
    page = "a<!-- x > y -->b<SCRIPT>c<b></script >d<style>e</style>f<i class='g'>h&amp;<!-- i<script>j > k < l"
    assert languages.visible_text(page).split() == "a b d f h& j > k < l".split()
    assert len(languages.visible_text("<!-- " * 400_000 + "<" * 400_000)) == 2_400_000
    assert languages.visible_text("<script> x" * 200_000).count("x") == 200_000


def test_empty_tables(spark, run, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality_rules.judge_documents(none, labels, RunFolder(spark, "a")).count() == 0
    assert secrets.find_secrets(none, RunFolder(spark, "b")).count() == 0
    assert simhash.group_near_copies(none, RunFolder(spark, "c")).count() == 0
    assert substrings.remove_repeats(none, RunFolder(spark, "d")).count() == 0
    assert quality_model.score_documents(none, labels, RunFolder(spark, "e")).count() == 0
    assert sharding.place_records(none, "doc_id", {0: 1.0}, RunFolder(spark, "f")).count() == 0
    definition = open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read()
    manifest = token_files.write_tokens(none, definition, run)
    assert token_files.read_tokens(manifest, run).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert languages.identify_languages(pages, none, RunFolder(spark, "g")).count() == 0
