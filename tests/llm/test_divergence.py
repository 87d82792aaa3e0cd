"""Comparing sources by their words, against a term-by-term version."""

import random
import re
from collections import Counter, defaultdict

from ledgerline.llm import divergence
from ledgerline.sources.workspace import RunFolder


def brute(rows, least_docs=30, top=50):
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs, used = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        terms = split.findall(fold(text))
        docs[lang or ""].update(set(terms))
        used[lang or ""][source or ""].update(terms)
    out = []
    for lang, sources in used.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in sources:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            term = [(q[t] - p[s][t], t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, item, -v, i) for i, (v, item) in enumerate(found[:most], 1)]
    return sorted(out)


def made_up_rows():
    chance = random.Random(5)
    words = [f"{a}{b}" for a in ("Ab", "cé", "de", "x𝒳", "ß") for b in ("one", "two", "OR", "q", "zu", "ya", "é")]
    rows = []
    for i in range(700):
        lang, source = chance.choice(["en", "de", None]), chance.choice(["a", "b", "c", "", None])
        text = " ".join(chance.choices(words[: 35 if source == "a" else 20], k=chance.randrange(60)))
        rows.append((text.replace(" ", chance.choice([" ", "-", "1", "\n"])), lang, source))
    # Groups without words, and a language without frequent words.
    return rows + [(None, "en", "silent"), ("...", "en", "mute"), ("rare words", "fr", "a"), ("", "fr", "b"), (None, "fr", "b")]


def compared(spark, rows, name):
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, p int")
    return sorted(map(tuple, divergence.compare_sources(table, RunFolder(spark, name)).collect()))


def test_sources_are_compared_exactly(spark):
    rows = made_up_rows()
    assert compared(spark, rows, "sources") == brute(rows)


def test_blocks_and_chunks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK_TERMS", 8)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    rows = made_up_rows()
    assert compared(spark, rows, "blocks") == brute(rows)


def test_no_documents(spark):
    assert compared(spark, [], "none") == []
