"""Packing of tokenised documents into training sequences of a fixed length, with as little room left as possible.

Sequences are filled by minimum bin slack: each takes the longest piece left and, of all sums
that the lengths left can make, the one that fills the rest best. Which lengths go together depends only on how
many pieces of each length there are, so that is all that has to be gathered, and a combination is
used for as many sequences as the pieces allow. The pieces themselves find their places in parallel.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturalake.llm.text_batches import bounds, slices
from facturalake.llm.token_orc import task_words, words_of
from facturalake.session import write_and_read

CAPACITY = 2048
END_ID = 0


def fullest(counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """(length, number) of the pieces whose lengths come closest to ``room``, the longest pieces first.

    ``counts`` holds the number of pieces of each length. Bit s of a set stands for a reachable sum s.
    """
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in (np.flatnonzero(counts[1 : room + 1])[::-1] + 1).tolist():
        steps.append((length, reached))
        for _ in range(min(int(counts[length]), room // length)):
            more = reached | (reached << length) & mask
            if more == reached:
                break
            reached = more
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        number = 0
        while not before >> total & 1:
            total, number = total - length, number + 1
        if number:
            taken.append((length, number))
    return taken[::-1]


@dataclass
class Places:
    """Where pieces go: entry k holds for pieces of ``length[k]`` from number ``first[k]`` on the first of their sequences,
    how many of them each sequence takes, and the offset of the first one."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    together: np.ndarray
    offset: np.ndarray


def combine(counts: np.ndarray, capacity: int) -> Places:
    """Combinations of lengths for all pieces; ``counts`` holds the number of pieces of each length up to ``capacity``.

    Every combination uses up one of its lengths as far as it can, so their number is bounded by the capacity, not by the pieces.
    """
    left, used, rows, sequence = counts.copy(), np.zeros_like(counts), [], 0
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        taken = dict(fullest(left, capacity - longest))
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(int(left[length]) // number for length, number in taken.items()), 0
        for length, number in taken.items():
            rows.append((length, int(used[length]), sequence, number, offset))
            offset += length * number
            used[length] += times * number
            left[length] -= times * number
        sequence += times
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of each document's ids: those of more than ``capacity`` ids are cut.

    ``task`` and ``number`` tell pieces of the same length apart.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, number bigint"

    def cut(batches):
        store, task, seen = task_words(tokenizer_path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row = 0
            for texts in slices(batch.column("text")):
                words = [words_of(t) for t in texts]
                found, sizes = store.lookup([w for own in words for w in own])
                ends = bounds(sizes)[bounds(np.array([len(own) for own in words]))]
                ids, ends = np.insert(found, ends[1:], end_id).astype("<u4"), ends + np.arange(len(ends))
                counts = -(-np.diff(ends) // capacity)
                piece = np.arange(counts.sum()) - np.repeat(bounds(counts)[:-1], counts)
                starts = np.repeat(ends[:-1], counts) + piece * capacity
                lengths = np.minimum(starts + capacity, np.repeat(ends[1:], counts)) - starts
                data = memoryview(ids.tobytes())
                sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
                order = np.argsort(lengths, kind="stable")
                same = bounds(np.bincount(lengths, minlength=capacity + 1))
                number = np.zeros(len(lengths), np.int64)
                number[order] = np.arange(len(lengths)) - same[lengths[order]] + seen[lengths[order]]
                seen += np.diff(same)
                doc_ids = batch.column("doc_id").slice(row, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), counts)))
                columns = [doc_ids.cast(pa.int64()), piece.astype(np.int32), piece * capacity, lengths, pa.array(sums, pa.int64()), np.full(len(lengths), task, np.int32), number]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in schema.split(", ")])
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of all pieces of ``docs`` (doc_id, text).

    Each document's ids and the end id stay together in one sequence, unless they are more than ``capacity``: then they are
    cut into pieces of that many, the last one shorter. Null and empty texts are the end id alone. Rows that
    repeat a doc_id or have none are packed like others. ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit numbers.
    """
    cut = write_and_read(pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    by_task = write_and_read(cut.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # a row for each length
        counts[length] = n
    places = combine(counts, capacity)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def placed(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = np.asarray(length), np.asarray(number)
        span = counts.max() + 1
        at = np.searchsorted(places.length * span + places.first, length * span + number, side="right") - 1
        further = number - places.first[at]
        return pa.StructArray.from_arrays([pa.array(places.sequence[at] + further // places.together[at]), pa.array(places.offset[at] + further % places.together[at] * length)],
                                          names=["sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    firsts = by_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("first"))
    numbered = cut.join(firsts, ["length", "task"]).withColumn("place", placed("length", F.col("first") + F.col("number")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
