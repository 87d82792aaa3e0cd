"""Token ids in flat binary files that training jobs can memory-map.

Each written partition is three flat little-endian files: ``.ids`` (unsigned 16-
or 32-bit token ids), ``.offsets`` (64-bit positions of the documents in them,
one more than there are documents) and ``.keys`` (the documents' 64-bit keys).
A manifest names the files in key order; prefix sums over its counts give each
partition's base, so a document's global position is base plus offset.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.sources.workspace import RunFolder

#: A NULL key in a ``.keys`` file.
NO_KEY = -(1 << 63)
#: Token bytes handed to Spark at once when files are read.
READ_BYTES = 8 << 20
#: Documents encoded at once.
SLICE = 4096

#: White space of any script.
_WHITE = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Marks after the last letter or digit of a word; they are always split off.
_TAIL, _STEM = r"[^\pL\pN]+$", r"(?s)^.*[\pL\pN]"


def _pick(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these starts and lengths, in a row."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class ChunkEncoder:
    """Encodes texts by their space-separated words and remembers each word's ids.

    Byte-level BPE splits a text before every space that follows a visible
    character, whatever stands around it, so a text's ids are those of its words
    in a row. Words repeat, so most are looked up instead of encoded again: all of
    a batch at once, as Arrow arrays. Texts with other white space before a space,
    or with the name of a special token, are encoded whole.
    """

    def __init__(self, definition: str, most_words: int = 2_000_000):
        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self._after_space = np.array(
            [(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)]
        )
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._most = most_words
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._ends = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of all texts in a row, and how many each has."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), self.dtype, lengths.sum()), lengths

    def _learn(self, words: pa.Array) -> None:
        """Remember the ids of words as they are after a space.

        They are encoded as lines of words; every word's first id, and no other,
        belongs to a token that starts with the space.
        """
        spoken = words.to_pylist()
        lines = [" " + " ".join(spoken[at : at + 256]) for at in range(0, len(spoken), 256)]
        ids, _ = self._encode(lines)
        starts = np.flatnonzero(self._after_space[ids])
        lengths = np.diff(np.append(starts, len(ids)))
        if len(starts) != len(spoken):
            ids, lengths = self._encode([" " + w for w in spoken])
        self._known = pa.concat_arrays([self._known, words])
        self._ids = np.concatenate([self._ids, ids])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words in the memory, new ones learnt first."""
        at = pc.index_in(words, value_set=self._known)
        if at.null_count:
            if len(self._known) + at.null_count > self._most:
                self._forget()
                at = pa.nulls(len(at), pa.int32())
            unknown, before = at.is_null(), len(self._known)
            self._learn(words.filter(unknown))
            at = pc.replace_with_mask(at, unknown, pa.array(np.arange(before, len(self._known)), pa.int32()))
        return at.to_numpy()

    def _after_spaces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words after a space, in a row, and how many each has."""
        stems = pc.replace_substring_regex(words, _TAIL, "")
        only_marks = pc.equal(stems, "")
        stems = pc.if_else(only_marks, words, stems).dictionary_encode()
        tails = pc.if_else(only_marks, "", pc.replace_substring_regex(words, _STEM, "")).dictionary_encode()
        stem = self._look_up(stems.dictionary)[stems.indices.to_numpy()]
        ids, lengths = self._encode(tails.dictionary.to_pylist())
        ends, tail = np.concatenate(([0], np.cumsum(lengths))) + len(self._ids), tails.indices.to_numpy()
        # Every word is its stem's ids and then its tail's.
        starts = np.column_stack([self._ends[stem], ends[tail]])
        sizes = np.column_stack([self._ends[stem + 1], ends[tail + 1]]) - starts
        return _pick(np.concatenate([self._ids, ids]), starts.ravel(), sizes.ravel()), sizes.sum(axis=1)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for NULL."""
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        which = words.indices.to_numpy().astype(np.int64)
        ids, lengths = self._after_spaces(words.dictionary)
        # A text's first word follows no space.
        first = bounds[:-1]
        first_ids, first_lengths = self._encode(words.dictionary.take(pa.array(which[first])).to_pylist())
        which[first] = len(lengths) + np.arange(len(first))
        ids, lengths = np.concatenate([ids, first_ids]), np.concatenate([lengths, first_lengths])
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate(([0], np.cumsum(lengths[which])))[bounds]
        found = _pick(ids, starts[which], lengths[which])
        encoded = [found[a:b] for a, b in zip(ends, ends[1:])]
        whole = pc.match_substring_regex(texts, f"[{_WHITE}] ")
        for name in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            encoded[i] = self._encode([texts[int(i)].as_py()])[0]
        return encoded


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI (file:, hdfs:, s3: ...)."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    # Hadoop's names for S3.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


_encoders: dict[str, ChunkEncoder] = {}


def write_tokens(
    documents: DataFrame, definition: str, run: RunFolder, end: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Encode ``text`` of every document and write the ids in ascending key order.

    ``definition`` is the tokenizer's JSON. The id ``end`` follows each document.
    Returns the manifest (part, file, dtype, documents, tokens, base). A NULL
    key sorts first, equal keys by text; an empty table gives an empty manifest.

    A task writes files under a name of its own and reports them in its result,
    so files of a lost or repeated attempt are never part of the manifest.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    folder = f"{run.path}/tokens"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        store, path = _open_folder(folder)
        name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
        if definition_key not in _encoders:
            _encoders.clear()
            _encoders[definition_key] = ChunkEncoder(shared.value)
        encoder = _encoders[definition_key]
        last = np.array([end], encoder.dtype).tobytes()
        documents, at = 0, 0
        store.create_dir(path, recursive=True)
        with (
            store.open_output_stream(f"{path}/{name}.ids") as ids,
            store.open_output_stream(f"{path}/{name}.offsets") as offsets,
            store.open_output_stream(f"{path}/{name}.keys") as keys,
        ):
            offsets.write(np.array([0], "<i8").tobytes())
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE):
                    part = batch.slice(start, SLICE)
                    encoded = encoder.encode(part.column("text"))
                    ends = at + np.cumsum([len(e) + 1 for e in encoded])
                    ids.write(b"".join(x for e in encoded for x in (e.tobytes(), last)))
                    offsets.write(ends.astype("<i8").tobytes())
                    keys.write(part.column("key").fill_null(NO_KEY).to_numpy().astype("<i8").tobytes())
                    documents, at = documents + part.num_rows, int(ends[-1])
        row = (TaskContext.get().partitionId(), name, encoder.dtype.str, documents, at)
        if documents:
            yield pa.record_batch([pa.array([x]) for x in row], manifest_names)

    definition_key = uuid.uuid4().hex
    manifest_names = ["part", "file", "dtype", "documents", "tokens"]
    ordered = (
        documents.select(F.col(f"`{key}`").cast("long").alias("key"), "text")
        .repartitionByRange("key", F.xxhash64("text"))
        .sortWithinPartitions("key", "text")
    )
    written = run.store(
        ordered.mapInArrow(
            write, "part long, file string, dtype string, documents long, tokens long"
        ),
        "manifest",
    )
    # One row per written partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame, run: RunFolder) -> DataFrame:
    """Every document of the files: (key, start, ids), ids as little-endian unsigned 32-bit integers.

    ``start`` is the number of ids of all documents before it. Local files are
    memory-mapped, others read by range, so a task holds a few documents at a time.
    """
    folder = f"{run.path}/tokens"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)

        def open_file(name: str):
            if isinstance(store, fs.LocalFileSystem):
                return pa.memory_map(f"{path}/{name}")
            return store.open_input_file(f"{path}/{name}")

        for row in (r for b in batches for r in b.to_pylist()):
            dtype = np.dtype(row["dtype"])
            with open_file(row["file"] + ".offsets") as f:
                offsets = np.frombuffer(f.read(), "<i8")
            with open_file(row["file"] + ".keys") as f:
                keys = np.frombuffer(f.read(), "<i8")
            with open_file(row["file"] + ".ids") as f:
                first = 0
                while first < len(keys):
                    until = offsets[first] + READ_BYTES // dtype.itemsize
                    last = max(first + 1, int(np.searchsorted(offsets, until, "right")) - 1)
                    f.seek(int(offsets[first]) * dtype.itemsize)
                    size = int(offsets[last] - offsets[first])
                    ids = np.frombuffer(f.read(size * dtype.itemsize), dtype).astype("<u4")
                    cuts = offsets[first : last + 1] - offsets[first]
                    some = keys[first:last]
                    yield pa.record_batch(
                        [
                            pa.array(some, mask=some == NO_KEY),
                            pa.array(row["base"] + offsets[first:last]),
                            pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        ],
                        ["key", "start", "ids"],
                    )
                    first = last

    # One task for each few files: the manifest is small, what it names is not.
    return manifest.repartition(max(1, manifest.count()), "part").mapInArrow(read, "key long, start long, ids binary")
