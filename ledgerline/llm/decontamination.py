"""Finding benchmark questions and answers inside documents.

One Aho-Corasick automaton holds all normalised benchmark texts, cut into pieces of
half a window, and reads each normalised document once. Every window holds a whole
piece, so where a piece occurs, comparing the words around it finds every window.
Hits are mapped back to positions in the original text.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerline.sources.workspace import RunFolder

#: Bytes that belong to words: digits, letters (made lower case) and all non-ASCII.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text in one automaton, which takes about 40 times as much memory.
BLOCK_BYTES = 4 << 20


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


class Finder:
    """Finds all windows of ``width`` words that documents share with the items (id, text).

    An item of fewer words is one window; one without words has none.
    """

    def __init__(self, items: Sequence[tuple[str, str | None]], width: int):
        self.width, piece = width, max(1, width // 2)
        self.items = [(item, normal_words(text)) for item, text in items]
        pieces = defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            size = piece if len(words) >= width else len(words)
            for start in range(0, len(words) - size + 1, size) if words else ():
                pieces[b" ".join(words[start : start + size])].append((i, start))
        self.automaton = ahocorasick.Automaton() if pieces else None
        for text, places in pieces.items():
            # Latin-1 gives one character per byte.
            self.automaton.add_word(f" {text.decode('latin-1')} ", (text.count(b" ") + 1, places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The word runs (from, to) that belong to some window, and the items with such a window."""
        runs, found, done, ends = [], set(), {}, None
        if not words or not self.automaton:
            return runs, found
        for end, (size, places) in self.automaton.iter(f" {b' '.join(words).decode('latin-1')} "):
            if ends is None:
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            at = int(np.searchsorted(ends, end)) - size + 1
            for i, start in places:
                # Words that match along one alignment are compared once.
                if at < done.get((i, at - start), 0):
                    continue
                item, own = self.items[i]
                back, on = 0, size
                while back < min(at, start) and words[at - back - 1] == own[start - back - 1]:
                    back += 1
                while at + on < len(words) and start + on < len(own) and words[at + on] == own[start + on]:
                    on += 1
                done[i, at - start] = at + on
                if back + on >= min(self.width, len(own)):
                    runs.append((at - back, at + on))
                    found.add(item)
        return runs, found


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs in order, overlapping and touching ones joined."""
    out = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


_built: dict[str, Finder] = {}


def _finder(block: Broadcast) -> Finder:
    """The finder of a block of items; a worker builds it once and keeps the last one."""
    key, items, width = block.value
    if key not in _built:
        _built.clear()
        _built[key] = Finder(items, width)
    return _built[key]


def _blocks(benchmark: DataFrame, width: int) -> Iterator[Broadcast]:
    """The benchmark's items, broadcast in blocks of bounded size; at least one block."""
    context, items, size, any_yet = benchmark.sparkSession.sparkContext, [], 0, False
    for item, text in benchmark.toLocalIterator():
        if items and size + len(text or "") > BLOCK_BYTES:
            yield context.broadcast((uuid.uuid4().hex, items, width))
            items, size, any_yet = [], 0, True
        items.append((item, text))
        size += len(text or "")
    if items or not any_yet:
        yield context.broadcast((uuid.uuid4().hex, items, width))


_RUNS = ArrayType(StructType([StructField("from", IntegerType()), StructField("to", IntegerType())]))
_ARROW_RUNS = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    run: RunFolder,
    text: str = "text",
    keep: Sequence[str] | None = None,
    width: int = 10,
) -> DataFrame:
    """Each document as (``document`` struct, ``n_words``, ``n_hit``, ``items``, ``spans``).

    ``benchmark`` has (item_id, text). ``n_hit`` counts words inside any
    occurrence of a window, ``items`` lists the items with such a window as
    sorted strings (an item without an id as an empty one), ``spans`` the hit
    passages in code points, the end exclusive. A NULL text has no
    words; repeated documents are each scanned; items that share a window are
    all reported. Without benchmark words nothing is hit. ``keep`` names the columns to carry.

    A benchmark above ``BLOCK_BYTES`` is looked for block by block, each in one
    pass over the documents that stores what it found for the next.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    carried = documents.columns if keep is None else list(keep)
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"),
        F.col(f"`{text}`").alias("text"),
        F.array().cast(_RUNS).alias("runs"),
        F.array().cast("array<string>").alias("items"),
    )
    blocks = _blocks(items, width)
    block, number = next(blocks), 0
    for following in blocks:
        rows = run.store(rows.mapInArrow(_pass(block), rows.schema), f"pass-{number}")
        block, number = following, number + 1

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pass(block)(batches):
            out = []
            for value, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
                value, n = value.as_py() or "", len(normal_words(value.as_py()))
                places = [m.span() for m in _WORD.finditer(value)] if runs else []
                spans = [{"from": places[r["from"]][0], "to": places[r["to"] - 1][1]} for r in runs]
                out.append((n, sum(r["to"] - r["from"] for r in runs), spans))
            n_words, n_hit, spans = zip(*out) if out else ((), (), ())
            columns = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), batch.column("items")]
            yield pa.record_batch(
                [batch.column("document"), *columns, pa.array(spans, _ARROW_RUNS)],
                ["document", "n_words", "n_hit", "items", "spans"],
            )

    found = StructType(
        [
            rows.schema["document"],
            StructField("n_words", LongType()),
            StructField("n_hit", LongType()),
            StructField("items", ArrayType(StringType())),
            StructField("spans", _RUNS),
        ]
    )
    return rows.mapInArrow(finish, found)


def _pass(block: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what one block of items hits to the ``runs`` of words and ``items`` found before."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            finder, runs, items = _finder(block), [], []
            before = zip(batch.column("runs").to_pylist(), batch.column("items").to_pylist())
            for text, (old_runs, old_items) in zip(batch.column("text"), before):
                new, found = finder.find(normal_words(text.as_py()))
                both = merged(new + [(r["from"], r["to"]) for r in old_runs])
                runs.append([{"from": a, "to": b} for a, b in both])
                items.append(sorted(found.union(old_items)))
            columns = [pa.array(runs, _ARROW_RUNS), pa.array(items, pa.list_(pa.string()))]
            yield pa.record_batch(
                [batch.column("document"), batch.column("text"), *columns], ["document", "text", "runs", "items"]
            )

    return look
