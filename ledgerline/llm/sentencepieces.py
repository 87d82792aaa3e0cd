"""SentencePiece encoding and decoding with one forward pass shared by common prefixes.

The distinct marked words of a batch are sorted, which lays them out as a trie
in depth-first order: each word continues the forward table of the previous one
from their common prefix on. The table holds, for every prefix, the last piece
of its segmentation (and for unigram models its score), so a prefix is worked
out once for all words that share it.

In a unigram model the best last piece maximises the summed scores. In a BPE
model a prefix's segmentation ends with the one piece that the merge order
leaves unmerged next to the piece before it; that gives the same ids as merging.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from ledgerline.llm.gather import Memory, encode_words, gather

MARK = "▁"
_ID = np.dtype("i4")
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceCodec:
    """Encodes and decodes texts with the pieces of a SentencePiece model.

    The model must keep text as it is (identity normalisation, no removal of
    extra white space) and put a space before it.
    """

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("the model must keep text unchanged and add a leading space")
        kind = model_format.ModelProto.SentencePiece
        self._ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        self._scores = {p.piece: p.score for p in proto.pieces if p.type == kind.NORMAL}
        self._byte_ids = {
            int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE
        }
        self._plain = [p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        for value, i in self._byte_ids.items():
            self._plain[i] = bytes([value])
        self._unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kind.UNKNOWN)
        self._merging = proto.trainer_spec.model_type == model_format.TrainerSpec.BPE
        self._worst = min(self._scores.values()) - 10
        self._longest = max(map(len, self._ids))
        self._stays: dict[tuple[str, str], bool] = {}
        self._memory = Memory()
        if self._merging:
            # Pieces that merging never leaves whole can end no segmentation.
            self._ids = {p: i for p, i in self._ids.items() if self._merge(p) == [p]}

    def _merge(self, text: str) -> list[str]:
        """The pieces that merging the best pair again and again leaves."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self._scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the boundary between two neighbouring pieces."""
        if len(self._stays) > 500_000:
            self._stays.clear()
        apart = left not in self._ids or self._merge(left + right) == [left, right]
        self._stays[left, right] = apart
        return apart

    def _extend_merged(self, word: str, table: list[str]) -> None:
        """Add the last piece of each further prefix of a BPE segmentation."""
        ids, stays, reach = self._ids, self._stays, self._longest
        for end in range(len(table), len(word) + 1):
            for start in range(end - 1, max(-1, end - 1 - reach), -1):
                piece = word[start:end]
                if piece in ids:
                    apart = stays.get((table[start], piece))
                    if apart is None:
                        apart = self._stay_apart(table[start], piece)
                    if apart:
                        break
            else:
                piece = word[end - 1]
            table.append(piece)

    def _extend_scored(self, word: str, table: list[str], scores: list[float]) -> None:
        """Add the last piece and the score of each further prefix of a unigram segmentation."""
        for end in range(len(table), len(word) + 1):
            best = (scores[end - 1] + self._scores.get(word[end - 1], self._worst), word[end - 1])
            for start in range(end - 2, max(-1, end - 1 - self._longest), -1):
                score = self._scores.get(word[start:end])
                if score is not None and scores[start] + score > best[0]:
                    best = (scores[start] + score, word[start:end])
            scores.append(best[0])
            table.append(best[1])

    def _segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """(word, ids) of distinct words in sorted order."""
        ids, before, table, scores = self._ids, "", [""], [0.0]
        for word in words:
            shared = len(commonprefix((before, word)))
            del table[shared + 1 :]
            if self._merging:
                self._extend_merged(word, table)
            else:
                del scores[shared + 1 :]
                self._extend_scored(word, table, scores)
            found, at = [], len(word)
            while at:
                piece = table[at]
                at -= len(piece)
                if piece in ids:
                    found.append(ids[piece])
                elif self._byte_ids:
                    found.extend(self._byte_ids[b] for b in reversed(piece.encode()))
                else:
                    found.append(self._unknown)
            before = word
            yield word, found[::-1]

    def _look_up(self, words: list[str], starts: list[str]) -> list[bytes]:
        return self._packed([MARK + w for w in (*words, *starts)])

    def _packed(self, marked: list[str]) -> list[bytes]:
        for word, found in self._segment(sorted(set(self._memory.unknown(marked)))):
            self._memory.add(word, array("i", found).tobytes())
        return [self._memory.known[w] for w in marked]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for an empty or NULL one."""
        self._memory.turn()
        found = encode_words(texts, self._look_up, _ID)
        for i, text in enumerate(texts.to_pylist()):
            if not text:
                found[i] = found[i][:0]
            elif text[0] in " ▁" or "  " in text or MARK in text:
                # Runs of marks can merge into one piece, so they stay in one word.
                words = _WORD.findall(MARK + text.replace(" ", MARK))
                found[i] = np.concatenate([np.frombuffer(x, _ID) for x in self._packed(words)])
        return found

    def decode(self, ids: Sequence[np.ndarray]) -> list[str]:
        """The text of each row of ids, without the leading space that encoding adds."""
        flat = np.concatenate([np.empty(0, _ID), *ids])
        data, lengths = gather(self._plain, np.dtype("u1"), flat)
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([0, *map(len, ids)])]
        whole = data.tobytes()
        return [whole[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


_codecs: dict[int, PieceCodec] = {}


def encode_documents(
    documents: DataFrame, model: bytes, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Each document as (``document`` struct, ``ids``, ``decoded``).

    ``decoded`` is the text the ids stand for: the original, except that the
    mark U+2581 becomes a space. NULL and empty texts have no ids and decode to
    an empty text. Every row is encoded by itself, so repeated rows repeat.
    ``keep`` names the columns to carry (all by default).
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    carried = documents.columns if keep is None else list(keep)
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"),
        F.col(f"`{text}`").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _codecs:
            _codecs.clear()
            _codecs[key] = PieceCodec(shared.value)
        codec = _codecs[key]
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                ids = codec.encode(part.column("text"))
                yield pa.record_batch(
                    [
                        part.column("document"),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array(codec.decode(ids), pa.string()),
                    ],
                    ["document", "ids", "decoded"],
                )

    schema = StructType(
        [
            rows.schema["document"],
            StructField("ids", ArrayType(IntegerType())),
            StructField("decoded", StringType()),
        ]
    )
    return rows.mapInArrow(run, schema)
