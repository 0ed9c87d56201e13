"""Sets of word shingles as 64-bit hashes, worked out for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit numbers that spreads every bit."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def stream(n: int, seed: int) -> np.ndarray:
    """n odd pseudo-random numbers, the same for the same seed."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTES = stream(256, 1)
_PLACES = stream(WORDS, 2)
_WITHIN = stream(256, 3)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words of each text.

    Words are what white space (space, and 9 to 13) separates, with A-Z in lower case.
    """
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1 if len(data) else np.zeros(0, np.int64)
    edges = np.concatenate([[0], edges]) if len(data) and inside[0] else edges
    starts, ends = edges[::2], edges[1::2]  # the text ends with white space
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    longest = int((ends - starts).max())
    within = _WITHIN if longest <= len(_WITHIN) else stream(longest, 3)
    values = np.where(inside, _BYTES[data] * within[np.minimum(place, longest - 1)], np.uint64(0))
    limits = np.cumsum([len(r) + 1 for r in raw])
    return mix(np.add.reduceat(values, starts)), np.diff(np.searchsorted(starts, limits), prepend=0)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text in ascending order.

    A text of fewer than five words has its whole sequence of words as its one shingle; without words it has none.
    """
    words, counts = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(WORDS - 1, np.uint64)])
    full = sum((padded[k : k + len(words)] * _PLACES[k] for k in range(WORDS)), np.zeros(len(words), np.uint64))
    full = mix(full)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= WORDS:
            sets.append(np.unique(full[start : start + n - WORDS + 1]))
        else:
            own = words[start : start + n]
            sets.append(mix(np.array([(own * _PLACES[:n]).sum()], np.uint64)) if n else own)
        start += n
    return sets
