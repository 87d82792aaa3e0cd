"""Assembling documents from remembered parts, without a Python step per word."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Memory:
    """Remembers the packed ids of words, and forgets those not met for a while.

    Two generations hold up to ``chars`` characters of words each; a word met
    again moves to the newer one.
    """

    def __init__(self, chars: int = 5_000_000):
        self.known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._chars, self._most = 0, chars

    def turn(self) -> None:
        """Start a new generation if the current one is full; call between batches."""
        if self._chars > self._most:
            self._older, self.known, self._chars = self.known, {}, 0

    def unknown(self, words: list[str]) -> list[str]:
        """The words without remembered ids."""
        new = []
        for word in words:
            if word not in self.known:
                ids = self._older.get(word)
                if ids is None:
                    new.append(word)
                else:
                    self.add(word, ids)
        return new

    def add(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self._chars += len(word)


def gather(parts: Sequence[bytes], dtype: np.dtype, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen parts in a row, as one flat array, and the length of each choice."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // dtype.itemsize
    flat = np.frombuffer(b"".join(parts), dtype)
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[which]
    ends = np.cumsum(lengths)
    at = np.repeat(starts[which] - (ends - lengths), lengths)
    at += np.arange(len(at))
    return flat[at], lengths


def encode_words(
    texts: pa.Array, look_up: Callable[[list[str], list[str]], list[bytes]], dtype: np.dtype
) -> list[np.ndarray]:
    """The ids of each text, put together from the ids of its space-separated words.

    ``look_up`` gets the distinct words that follow a space and the words that
    start a text, and returns the packed ids of all of them in that order.
    """
    split = pc.split_pattern(texts.fill_null(""), " ")
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    which = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    firsts = bounds[:-1]
    starts = [distinct[i] for i in which[firsts]]
    which[firsts] = len(distinct) + np.arange(len(starts))
    ids, lengths = gather(look_up(distinct, starts), dtype, which)
    ends = np.concatenate(([0], np.cumsum(lengths)))[bounds]
    return [ids[a:b] for a, b in zip(ends, ends[1:])]
