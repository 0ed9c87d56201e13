"""Helpers for functions that work on Arrow batches of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters that a function handles at once; a longer text is handled alone.
CHARS_AT_ONCE = 1 << 21


def slices(texts: pa.Array, chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """The texts as lists of Python strings of about ``chars`` bytes each; null becomes empty."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + chars, side="right")))
        yield [t or "" for t in texts.slice(start, stop - start).to_pylist()]
        start = stop


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs of the given lengths, from 0 to their sum."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs one after another: starts[0], starts[0] + 1, ..."""
    out = bounds(lengths)
    return np.repeat(starts - out[:-1], lengths) + np.arange(out[-1])


class WordIds:
    """Token ids of words, encoded once and kept for later texts of the same task.

    ``encode`` takes distinct words and returns their ids one after another and the
    number of ids of each. At most ``limit`` words are kept: beyond it the store starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.starts = np.zeros(1 << 16, np.int32), np.zeros(1 << 12, np.int64)

    def add(self, words: list[str]) -> None:
        ids, lengths = self.encode(words)
        n, used = len(self.rows), int(self.starts[len(self.rows)])
        self.ids = grown(self.ids, used + len(ids))
        self.starts = grown(self.starts, n + len(words) + 1)
        self.ids[used : used + len(ids)] = ids
        self.starts[n : n + len(words) + 1] = used + bounds(lengths)
        self.rows.update(zip(words, range(n, n + len(words)), strict=True))

    def lookup(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a sequence of words, one after another, and the number of ids of each word."""
        rows = list(map(self.rows.get, words))
        if None in rows:
            new = list({w for w, r in zip(words, rows, strict=True) if r is None})
            if len(self.rows) + len(new) > self.limit:
                self.clear()
                new = list(set(words))
            self.add(sorted(new, key=str.isalpha))
            rows = list(map(self.rows.__getitem__, words))
        at = np.array(rows, dtype=np.int64)
        lengths = self.starts[at + 1] - self.starts[at]
        return self.ids[runs(self.starts[at], lengths)], lengths


def grown(array: np.ndarray, size: int) -> np.ndarray:
    """``array`` with room for at least ``size`` values."""
    if size <= len(array):
        return array
    more = np.zeros(max(size, 2 * len(array)), array.dtype)
    more[: len(array)] = array
    return more
