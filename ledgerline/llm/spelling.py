"""Spelling variants: words that one edit turns into a much more frequent word.

Every word's neighbourhood (all words one deletion or replacement away) is
generated and probed against Bloom filters of the vocabulary, one per word
length, whose keys each lie in one 64-bit block. Only edits that a filter lets
through are shuffled, to an exact join with the vocabulary that removes the false
ones. An insertion is a deletion seen from the longer word, so it is never tried.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.workspace import RunFolder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of this length or more share a filter.
LONGEST_SHARD = 40
#: Filter blocks that one group of keys fills.
SLICE = 1 << 13
#: Edits tried at once.
EDITS = 1 << 21

# Odd, so that it has an inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def letter_runs(text: Column, least: int = 1) -> Column:
    """Maximal runs of at least ``least`` letters (A-Z, a-z, U+00C0 to U+00FF). NULL has none."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def lower_ascii(word: Column) -> Column:
    """The word with A-Z in lower case and all else unchanged."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(length - 1, _BASE))), dtype=np.uint64)


def _weigh(codes: np.ndarray) -> np.ndarray:
    """Each letter's share of its word's hash; the hash is their sum."""
    return codes.astype(np.uint64) * _powers(codes.shape[1])


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and its bits there. ``blocks`` is a power of two."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    bits = np.zeros_like(mixed)
    for shift in (0, 6, 12, 18, 24):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return (mixed >> np.uint64(32)) & np.uint64(blocks - 1), bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of the words of each length, and their letters as a matrix."""
    lengths = np.array([len(w) for w in words.to_pylist()], np.int64)
    flat = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        yield at, flat[starts[at][:, None] + np.arange(length)]


def neighbours(
    codes: np.ndarray, letters: np.ndarray, filters: dict[int, np.ndarray]
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Edits of equally long words that a filter lets through: (rows, edited words).

    Replacements put in a later letter only: the other word of a pair finds the
    earlier one's. Of equal letters in a row only the last is deleted. So every
    pair of neighbours is found once.
    """
    length = codes.shape[1]
    same = filters.get(min(length, LONGEST_SHARD))
    shorter = filters.get(min(length - 1, LONGEST_SHARD))
    powers = _powers(length)
    step = max(1, EDITS // (length * len(letters)))
    for first in range(0, len(codes), step):
        some = codes[first : first + step]
        shares = _weigh(some)
        whole = shares.sum(axis=1, dtype=np.uint64)
        if same is not None:
            change = letters.astype(np.uint64) - some[:, :, None].astype(np.uint64)
            hashes = whole[:, None, None] + change * powers[None, :, None]
            block, bits = _place(hashes, len(same))
            hit = (same[block] & bits == bits) & (letters > some[:, :, None])
            row, place, letter = np.nonzero(hit)
            edited = some[row]
            edited[np.arange(len(row)), place] = letters[letter]
            yield first + row, [e.tobytes() for e in edited]
        if shorter is not None and length > 1:
            before = np.cumsum(shares, axis=1, dtype=np.uint64)
            hashes = before - shares + (whole[:, None] - before) * _BASE_INVERSE
            block, bits = _place(hashes, len(shorter))
            hit = shorter[block] & bits == bits
            hit[:, :-1] &= some[:, :-1] != some[:, 1:]
            row, place = np.nonzero(hit)
            left = np.arange(length - 1) + (np.arange(length - 1) >= place[:, None])
            yield first + row, [e.tobytes() for e in np.take_along_axis(some[row], left, 1)]


def bloom_filters(vocabulary: DataFrame, bits_per_word: int, most_bytes: int) -> dict[int, Broadcast]:
    """A broadcast filter for the words of each length, built in slices by the cluster.

    ``vocabulary`` has ``letters``. No filter is larger than ``most_bytes``: with
    more words it lets more false edits through, which cost time and no result.
    """
    shard = F.least(F.octet_length("letters"), F.lit(LONGEST_SHARD))
    counts = dict(vocabulary.groupBy(shard.alias("shard")).count().collect())
    most = 1 << (max(64, most_bytes) // 8).bit_length() - 1
    blocks = {s: min(most, 1 << (n * bits_per_word // 64).bit_length()) for s, n in counts.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column("letters")):
                shard = min(codes.shape[1], LONGEST_SHARD)
                block, bits = _place(_weigh(codes).sum(axis=1, dtype=np.uint64), blocks[shard])
                columns = [
                    pa.array(np.full(len(codes), shard, np.int32)),
                    pa.array((block // SLICE).astype(np.int64)),
                    pa.array((block % SLICE).astype(np.int64)),
                    pa.array(bits.view(np.int64)),
                ]
                yield pa.record_batch(columns, ["shard", "slice", "block", "bits"])

    def fill(table: pa.Table) -> pa.Table:
        shard, part = table.column("shard")[0].as_py(), table.column("slice")[0].as_py()
        slots = np.zeros(min(SLICE, blocks[shard]), np.uint64)
        np.bitwise_or.at(slots, table.column("block").to_numpy(), table.column("bits").to_numpy().view(np.uint64))
        return pa.table({"shard": pa.array([shard], pa.int32()), "slice": [part], "bits": [slots.tobytes()]})

    slices = (
        vocabulary.select("letters")
        .mapInArrow(place, "shard int, slice long, block long, bits long")
        .groupBy("shard", "slice")
        .applyInArrow(fill, "shard int, slice long, bits binary")
    )
    filters = {s: np.zeros(n, np.uint64) for s, n in blocks.items()}
    for shard, part, bits in slices.toLocalIterator():
        filled = np.frombuffer(bits, np.uint64)
        filters[shard][part * SLICE : part * SLICE + len(filled)] = filled
    context = vocabulary.sparkSession.sparkContext
    return {s: context.broadcast(f) for s, f in filters.items()}


def near_words(vocabulary: DataFrame, bits_per_word: int = 32, most_bytes: int = 64 << 20) -> DataFrame:
    """Pairs of vocabulary words one edit apart, each pair once: (letters, n, near, near_n).

    ``vocabulary`` is a stored table of distinct words (``letters``: one byte a
    letter, ``n``: occurrences).
    """
    filters = bloom_filters(vocabulary, bits_per_word, most_bytes)
    used = vocabulary.select(F.explode(F.split(F.decode("letters", "ISO-8859-1"), "")).alias("letter"))
    letters = np.array(sorted(ord(r.letter) for r in used.distinct().collect() if r.letter), np.uint8)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, codes in _by_length(batch.column("letters")):
                lengths = {min(codes.shape[1] - k, LONGEST_SHARD) for k in (0, 1)}
                own = {n: filters[n].value for n in lengths if n in filters}
                for rows, edited in neighbours(codes, letters, own):
                    words = batch.take(pa.array(at[rows]))
                    yield pa.record_batch([*words.columns, pa.array(edited, pa.binary())], ["letters", "n", "near"])

    edits = vocabulary.select("letters", "n").mapInArrow(probe, "letters binary, n long, near binary")
    known = vocabulary.select(F.col("letters").alias("near"), F.col("n").alias("near_n"))
    return edits.join(known, "near").select("letters", "n", "near", "near_n")


def _roots(forms: DataFrame, hops: int, run: RunFolder) -> DataFrame:
    """Follow (letters, form) to the last form, doubling the steps each time."""
    reached, steps = forms.select("letters", F.col("form").alias("root")), 1
    while steps < hops:
        onward = reached.select(F.col("letters").alias("root"), F.col("root").alias("further"))
        joined = reached.join(onward, "root", "left")
        reached = run.store(joined.select("letters", F.coalesce("further", "root").alias("root")), f"roots-{steps}")
        steps *= 2
    return reached


def group_variants(
    words: DataFrame, run: RunFolder, least_length: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Each frequent enough word as (word, form, root, n, n_near, form_n).

    ``words`` has (word, n): words of letters up to U+00FF and how often each
    occurs; counts of repeated rows add up. Words that are NULL, hold anything
    else, are shorter than ``least_length`` or rarer than ``least_count`` take no
    part. ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it is at least ``ratio`` (2 or more) times as frequent,
    ``root`` the end of the chain of forms. An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or chains of forms could be endless")
    letters = F.encode("word", "ISO-8859-1")
    vocabulary = run.store(
        words.where(F.col("word").rlike(f"^[A-Za-zÀ-ÿ]{{{least_length},}}\\z"))
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
        .where(F.col("n") >= least_count)
        .select(letters.alias("letters"), "n"),
        "vocabulary",
    )
    pairs = near_words(vocabulary)
    ends = [
        F.struct(F.col(a).alias("letters"), F.col(m).alias("n"), F.col(b).alias("near"), F.col(k).alias("near_n"))
        for a, m, b, k in (("letters", "n", "near", "near_n"), ("near", "near_n", "letters", "n"))
    ]
    around = (
        pairs.select(F.explode(F.array(*ends)).alias("end"))
        .groupBy("end.letters")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("end.near_n")).alias("order"), "end.near")).alias("best"))
        .select("letters", "n_near", F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n"))
    )
    far = F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))
    judged = run.store(
        vocabulary.join(around, "letters", "left").select(
            "letters",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(far, F.col("form")).alias("form"),
            F.when(far, F.col("form_n")).alias("form_n"),
        ),
        "judged",
    )
    # A form is at least ratio times as frequent, so chains are short.
    most, hops = judged.agg(F.max("form_n")).first()[0] or 0, 0
    while most >= least_count * ratio ** (hops + 1):
        hops += 1
    roots = _roots(judged.where("form IS NOT NULL"), hops, run)
    text = [F.decode(c, "ISO-8859-1") for c in ("letters", "form", "root")]
    return judged.join(roots, "letters", "left").select(
        text[0].alias("word"),
        text[1].alias("form"),
        F.coalesce(text[2], text[0]).alias("root"),
        "n",
        "n_near",
        "form_n",
    )
