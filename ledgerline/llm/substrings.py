"""Removing passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words. Words covered by a window that also
starts in a document with a smaller id are removed. Shards of the corpus are
compared through an FM-index each, and documents are streamed past it by backward
search. To compare a window only with the shard that can hold it, shards are cut
by content: the smallest hash among a window's four-word runs is its anchor, and
equal windows have equal anchors.

1. Anchors seen in one document only are dropped; nothing there can repeat.
2. Runs of windows with the same shared anchor become segments. Equal segments
   collapse to one with the smallest document id, so copies cost no more than one text.
3. Each shard indexes its segments and finds, for every window, the smallest
   document that holds it.
4. Documents drop the words of windows with a smaller holder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.fm_index import FMIndex
from ledgerline.sources.workspace import RunFolder

WINDOW = 13
RUN = 4
#: Words in one index; a shard with more is indexed in several, cut between anchors.
INDEX_WORDS = 100_000
#: Bytes of a word's hash that segments carry.
CODE = 5
#: Documents with one anchor per sub-shard; the windows of a busier anchor are dealt over more.
DOCUMENTS_PER_SHARD = 20_000
#: The id of a document without one: no document comes after it.
NO_ID = (1 << 63) - 1

_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTE[_WHITE] = 0
_STEP = [int(x) | 1 for x in _random.integers(1, 1 << 63, WINDOW, np.uint64)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of all texts in a row, never 0, and the text each word is in."""
    data = [(t or "").encode() for t in texts]
    flat = np.frombuffer(b"\n".join([b"", *data, b""]), np.uint8)
    white = _WHITE[flat]
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = np.arange(len(flat)) - np.repeat(
        np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(flat)])))
    )
    longest = int((np.flatnonzero(~white[:-1] & white[1:]) + 1 - starts).max())
    powers = np.full(longest + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTE[flat] * powers[np.minimum(inside, longest)]
    first = np.cumsum([1, *(len(d) + 1 for d in data)])
    owner = np.searchsorted(first, starts, "right") - 1
    return _mixed(np.add.reduceat(values, starts)) | np.uint64(1), owner


def _rolling(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k : k + n] * np.uint64(_STEP[k])
    return _mixed(total)


def window_anchors(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window that lies in one text, and the window's anchor."""
    n = max(0, len(words) - WINDOW + 1)
    runs = _rolling(words, RUN)
    least = runs[:n].copy()
    for k in range(1, WINDOW - RUN + 1):
        np.minimum(least, runs[k : k + n], out=least)
    at = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :][:n])
    return at, least[at].view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few MB of text."""
    for batch in batches:
        sizes = np.cumsum([len(t) for t in map(_plain, batch.column("text"))] or [0])
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + (4 << 20), "right")))
            yield batch.slice(start, end - start)
            start = end


def _plain(value: pa.Scalar) -> str:
    """A text, which may be packed."""
    value = value.as_py() or ""
    return value if isinstance(value, str) else _unpack(value).decode()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before they are shuffled: a text packs better by itself than among rows."""
    pack = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = pa.array([pack(_plain(t).encode()) for t in batch.column(at)], pa.binary())
        yield batch.set_column(at, "text", texts)


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _read_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        words, owner = word_hashes([_plain(t) for t in batch.column("text")])
        at, anchors = window_anchors(words, owner)
        texts = owner[at]
        new = np.ones(len(at), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1])
        texts, anchors = texts[new], anchors[new]
        bounds = np.searchsorted(texts, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.record_batch(
            [batch.column("id"), batch.column("print"), pa.ListArray.from_arrays(bounds, anchors)],
            ["id", "print", "anchors"],
        )


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        words, owner = word_hashes([_plain(t) for t in batch.column("text")])
        at, anchors = window_anchors(words, owner)
        lists = batch.column("shared")
        shared, places = np.unique(
            lists.flatten().field("anchor").to_numpy(zero_copy_only=False), return_index=True
        )
        shards = lists.flatten().field("shards").to_numpy(zero_copy_only=False)[places]
        known = np.searchsorted(shared, anchors)
        known[known == len(shared)] = 0
        held = shared[known] == anchors if len(shared) else np.zeros(len(at), bool)
        at, anchors, known = at[held], anchors[held], known[held]
        sub = (_rolling(words, WINDOW)[at] % shards[known].astype(np.uint64)).astype(np.int32)
        new = np.ones(len(at), bool)
        new[1:] = (
            (at[1:] != at[:-1] + 1)
            | (anchors[1:] != anchors[:-1])
            | (sub[1:] != sub[:-1])
            | (owner[at[1:]] != owner[at[:-1]])
        )
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(at))[: len(starts)]
        first = np.searchsorted(owner, np.arange(batch.num_rows))
        texts = owner[at[starts]]
        codes = words.view(np.uint8).reshape(-1, 8)[:, :CODE].tobytes()
        content = [
            codes[a * CODE : b * CODE]
            for a, b in zip(at[starts].tolist(), (at[ends - 1] + WINDOW).tolist())
        ]
        yield pa.record_batch(
            [
                batch.column("id").take(pa.array(texts)),
                batch.column("print").take(pa.array(texts)),
                pa.array((at[starts] - first[texts]).astype(np.int32)),
                pa.array(anchors[starts]),
                pa.array(sub[starts]),
                pa.array([hashlib.blake2b(c, digest_size=16).digest() for c in content], pa.binary()),
                pa.array(content, pa.binary()),
            ],
            ["id", "print", "at", "anchor", "sub", "segment", "words"],
        )


def earliest_holders(segments: Sequence[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For each window of each segment: the smallest id among the segments that hold it."""
    codes = np.frombuffer(bytes(CODE).join([*segments, b""]), np.uint8).reshape(-1, CODE)
    text = np.zeros((len(codes), 8), np.uint8)
    text[:, :CODE] = codes
    text = text.view(np.uint64).ravel()
    sizes = np.fromiter(map(len, segments), np.int64, len(segments)) // CODE + 1
    index = FMIndex(text)
    owners = np.repeat(ids, sizes)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.flatnonzero((inside >= WINDOW - 1) & (text != 0))
    length, low, high = index.matching_statistics(text, ends, WINDOW, copies=2)
    shared = length == WINDOW
    found = owners[ends]
    if not shared.any():
        return np.split(found, np.cumsum(sizes - WINDOW)[:-1])
    low, high = low[shared], high[shared]
    # Equal windows share one interval of suffixes, and intervals do not overlap.
    holders = np.append(owners, NO_ID)[index.suffixes]
    bounds, which = np.unique(low, return_inverse=True)
    tops = np.zeros(len(bounds), np.int64)
    tops[which] = high
    edges = np.stack((bounds, tops), 1).ravel()
    least = np.minimum.reduceat(np.append(holders, NO_ID), edges)[::2]
    found[shared] = least[which]
    return np.split(found, np.cumsum(sizes - WINDOW)[:-1])


def _match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments arrive sorted by shard key; an index holds whole keys."""

    def matched(rows: pa.Table) -> pa.RecordBatch:
        found = earliest_holders(rows["words"].to_pylist(), rows["id"].to_numpy())
        return pa.record_batch(
            [
                rows["segment"].combine_chunks(),
                pa.array([f.min() for f in found], pa.int64()),
                pa.array([f.tobytes() for f in found], pa.binary()),
            ],
            ["segment", "least", "holders"],
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.column("words").nbytes for b in held) < CODE * INDEX_WORDS:
            continue
        rows = pa.Table.from_batches(held)
        keys = np.stack([rows[k].to_numpy() for k in ("anchor", "sub")], 1)
        new = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        sizes = np.cumsum([len(w) // CODE for w in rows["words"].to_pylist()])
        start = 0
        for end, following in zip(new, [*new[1:], len(rows)]):
            done = sizes[start - 1] if start else 0
            if sizes[following - 1] - done > INDEX_WORDS:
                yield matched(rows.slice(start, end - start))
                start = end
        held = rows.slice(start).to_batches()
    if sum(map(len, held)):
        yield matched(pa.Table.from_batches(held))


def covered_words(starts: np.ndarray, n_words: int) -> np.ndarray:
    """Which of a text's words lie in a window that begins at one of ``starts``."""
    edges = np.zeros(n_words + WINDOW + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return np.cumsum(edges)[:n_words] > 0


def _drop_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts, removed = [], [], []
        for text, id_, segments in zip(
            map(_plain, batch.column("text")), batch.column("id").to_pylist(), batch.column("repeats")
        ):
            words = text.encode().split()
            gone = 0
            if segments.is_valid:
                starts = [
                    s["at"] + np.flatnonzero(np.frombuffer(s["holders"], np.int64) < id_)
                    for s in segments.as_py()
                ]
                hit = covered_words(np.concatenate(starts), len(words))
                gone = int(hit.sum())
                words = [w for w, h in zip(words, hit.tolist()) if not h]
            kept.append(b" ".join(words).decode())
            counts.append(len(words) + gone)
            removed.append(gone)
        yield pa.record_batch(
            [batch.column("document"), *(pa.array(x, pa.int64()) for x in (counts, removed)), pa.array(kept, pa.string())],
            ["document", "n_words", "n_removed", "kept"],
        )


def remove_repeats(
    documents: DataFrame, run: RunFolder, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Each document as (``document`` struct, ``n_words``, ``n_removed``, ``kept``).

    ``kept`` is the text that is left: its words joined by one space. Windows
    are judged on the input. NULL and short texts lose nothing. A document
    without ``doc_id`` comes after all others; repeated rows and rows that share
    an id never remove each other's words. ``keep`` names the columns to carry.
    """
    carried = documents.columns if keep is None else list(keep)
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(f"`{text}`").alias("print"),
        F.col(f"`{text}`").alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"),
    )
    kind = rows.schema["document"].dataType.simpleString()
    texts = rows.select("id", "print", "text")
    read = run.store(
        texts.mapInArrow(_read_anchors, "id long, print long, anchors array<long>").withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "anchors",
    )
    anchored = read.select("row", "id", F.explode("anchors").alias("anchor"))
    shared = run.store(
        anchored.groupBy("anchor")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
        .where("low < high")
        .select("anchor", F.ceil(F.col("n") / DOCUMENTS_PER_SHARD).cast("int").alias("shards")),
        "shared",
    )
    candidates = (
        anchored.select("row", "anchor")
        .join(shared, "anchor")
        .groupBy("row")
        .agg(F.collect_list(F.struct("anchor", "shards")).alias("shared"))
        .join(read.select("row", "id", "print"), "row")
        .dropDuplicates(["id", "print"])
        .select("id", "print", "shared")
    )
    segments = run.store(
        texts.mapInArrow(_pack, "id long, print long, text binary")
        .join(candidates, ["id", "print"])
        .mapInArrow(
            _read_segments,
            "id long, print long, at int, anchor long, sub int, segment binary, words binary",
        ),
        "segments",
    )
    run.remove("anchors", "shared")
    distinct = segments.groupBy("anchor", "sub", "segment").agg(
        F.min("id").alias("id"), F.first("words").alias("words")
    )
    holders = run.store(
        distinct.repartition("anchor", "sub")
        .sortWithinPartitions("anchor", "sub")
        .select("anchor", "sub", "id", "segment", "words")
        .mapInArrow(_match_shards, "segment binary, least long, holders binary"),
        "holders",
    )
    repeats = (
        segments.select("id", "print", "at", "segment")
        .join(holders, "segment")
        .where("least < id")
        .groupBy("id", "print")
        .agg(F.collect_list(F.struct("at", "holders")).alias("repeats"))
    )
    packed = rows.mapInArrow(_pack, f"id long, print long, text binary, document {kind}")
    joined = packed.join(repeats, ["id", "print"], "left")
    result = "n_words long, n_removed long, kept string"
    return joined.mapInArrow(_drop_repeats, f"document {kind}, {result}")
