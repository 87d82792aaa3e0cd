"""Plain one-document-at-a-time versions of the corpus measures, for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = (
    (
        "assign",
        re.compile(
            r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)


def words(text):
    return WORD.findall(text or "")


def quality(text):
    text = text or ""
    w = words(text)
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    hit = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(w),
        "word_chars": sum(map(len, w)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(hit),
        "base_failed": len(w) < 50 or 100 * len(hit) > 50 * len(w),
    }


def secret_spans(text):
    """Base spans (start, kind order, end) and their digest."""
    found = sorted(
        (m.start(), order, m.end())
        for order, (_, pattern, group, least) in enumerate(SECRETS)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    )
    listed = ",".join(f"{SECRETS[k][0]}:{a}:{b}" for a, k, b in found)
    return found, hashlib.sha256(listed.encode()).hexdigest()


def simhash(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    n = min(3, len(w))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(w[i : i + n]).encode(), 42) for i in range(len(w) - n + 1)
    ]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius=3):
    """Smallest id reachable per id, comparing all pairs of distinct fingerprints."""
    parent = {p: p for p in set(prints.values())}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    distinct = list(parent)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= radius:
                parent[top(a)] = top(b)
    least = {}
    for doc, p in prints.items():
        least[top(p)] = min(doc, least.get(top(p), doc))
    return {doc: least[top(p)] for doc, p in prints.items()}


def benchmark_hits(text, items, width=10):
    """(words, words hit, items found) of one text, trying every window everywhere."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = lambda t: split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, found = fold(text), set(), set()
    places = {}
    for n in {min(width, len(fold(t))) for _, t in items} - {0}:
        for i in range(len(w) - n + 1):
            places.setdefault(tuple(w[i : i + n]), []).append(i)
    for item, t in items:
        x = fold(t)
        for i in range(max(1, len(x) - width + 1) if x else 0):
            window = tuple(x[i : i + width])
            for at in places.get(window, []):
                hit.update(range(at, at + len(window)))
                found.add(str(item))
    return len(w), len(hit), sorted(found)


def without_repeats(texts, width=13):
    """Per id: (words, words removed, text left), from the first holder of every window."""
    split, first = {i: words(t) for i, t in texts.items()}, {}
    for i in sorted(split):
        for k in range(len(split[i]) - width + 1):
            first.setdefault(tuple(split[i][k : k + width]), i)
    out = {}
    for i, w in split.items():
        gone = {
            k + j
            for k in range(len(w) - width + 1)
            if first[tuple(w[k : k + width])] < i
            for j in range(width)
        }
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out
