"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters becomes the
product of its letters' vectors, each rotated by its place, and a text becomes the sum
of its runs. A language's profile is the mean direction of its texts; a text gets the
language whose profile has the highest cosine with its own vector.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.llm.text_batches import bounds, slices

DIMENSIONS = 1024
TEXTS_PER_LANGUAGE = 5000
UNDETERMINED = "und"
_ROWS_AT_ONCE = 4096
# Bytes of text that a task works on at once, several arrays of eight times that size; a longer text is handled alone.
CHARS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class Profiles:
    """Learned languages, in ascending order, and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point the lower-case letter it stands for, 0 if it is none."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The fixed random +1/-1 vector of each letter, derived from its code point."""
    x = letters.astype(np.uint64)[:, None] * np.uint64(1 << 20) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64)
    x = x * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return np.unpackbits(x.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def run_vectors(keys: np.ndarray) -> np.ndarray:
    """Vectors of three-letter runs: the letters' vectors, rotated by place and multiplied."""
    parts = [(keys >> shift) & 0x1FFFFF for shift in (42, 21, 0)]
    letters = np.unique(np.concatenate(parts))
    vectors = letter_vectors(letters)
    out = np.ones((len(keys), DIMENSIONS), np.int8)
    for place, part in enumerate(parts):
        out *= np.roll(vectors, 2 - place, axis=1)[np.searchsorted(letters, part)]
    return out.astype(np.float32)


def text_vectors(texts: list[str]) -> np.ndarray:
    """One unit vector for each text, zero for texts without letters."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    letters = letter_table()[codes]
    doc = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    keep = (letters > 0) | np.concatenate([[True], letters[:-1] > 0])  # other characters act as one gap
    letters, doc = letters[keep], doc[keep]
    keys = (letters[:-2] << 42) | (letters[1:-1] << 21) | letters[2:]
    same = (doc[:-2] == doc[2:]) & (keys > 0)
    keys, owners = keys[same], doc[:-2][same]
    # A text's only letter, between gaps, is a run too.
    real = letters > 0
    alone = real & (np.bincount(doc[real], minlength=len(texts)) == 1)[doc]
    at = np.searchsorted(owners, doc[alone])
    keys, owners = np.insert(keys, at, letters[alone] << 21), np.insert(owners, at, doc[alone])
    edges = np.searchsorted(owners, np.arange(len(texts) + 1))
    found = [np.unique(keys[a:b], return_counts=True) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    every = np.unique(np.concatenate([k for k, _ in found]))
    for start in range(0, len(every), _ROWS_AT_ONCE):
        part = every[start : start + _ROWS_AT_ONCE]
        rows = run_vectors(part)
        for i, (own, counts) in enumerate(found):
            a, b = np.searchsorted(own, part[0]), np.searchsorted(own, part[-1], side="right")
            if b > a:
                vectors[i] += counts[a:b].astype(np.float32) @ rows[np.searchsorted(part, own[a:b])]
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def learn_profiles(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Profiles:
    """Profiles of the languages of ``labelled`` (doc_id, text, lang).

    About ``texts_per_language`` texts of each language are used, chosen by a hash of
    doc_id, or all where a language has fewer. Rows without a language or a letter teach nothing.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.zeros((0, DIMENSIONS), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def summed(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, start = batch.column("lang").to_pylist(), 0
            for texts in slices(batch.column("text"), CHARS_AT_ONCE):
                vectors, names = text_vectors(texts), np.array(langs[start : start + len(texts)], dtype=object)
                for name in set(names):
                    sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
                start += len(texts)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    parts = chosen.select("text", "lang").mapInArrow(summed, "lang string, vector array<double>")
    sums = (parts.select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("vector")))
    learned = sorted((r["lang"], np.array(r["vector"])) for r in sums.collect() if any(r["vector"]))
    vectors = np.array([v / np.linalg.norm(v) for _, v in learned], dtype=np.float32)
    return Profiles([name for name, _ in learned], vectors.reshape(-1, DIMENSIONS))


def identify(text: Column, profiles: Profiles) -> Column:
    """struct<lang string, score double>: the language of each text and its cosine, within 0 and 1.

    Null, empty and letterless texts are ``und`` with score 0, as is everything when no
    language was learned. Of equally similar languages the first in alphabetical order wins.
    """

    @F.arrow_udf("struct<lang string, score double>")
    def predict(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for texts in slices(column, CHARS_AT_ONCE):
            vectors = text_vectors(texts)
            cosines = vectors @ profiles.vectors.T if profiles.languages else np.zeros((len(texts), 1))
            best, known = cosines.argmax(axis=1), vectors.any(axis=1) & bool(profiles.languages)
            langs += [profiles.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())], ["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that profiles are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def is_held_out(doc_id: int) -> bool:
    """The same rule for a single id."""
    return zlib.crc32(str(doc_id).encode()) % 5 == 0
