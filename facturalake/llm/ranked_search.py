"""Ranked search of documents for whole texts as queries, exact, best document first.

Each task holds some thousand documents at a time as posting lists: for each term, the documents that have it
and what it adds to their scores. A sparse table over each list tells its largest score between any two
documents at once. The sum of these over a query's terms bounds every score in that interval of documents.
The search takes the intervals with the highest bounds first, splits each at the document where a single term adds
most, and ends when no interval can still hold one of the documents asked for.
"""

from __future__ import annotations

import heapq
import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturalake.llm.table_sums import summed_table

RESULTS = 50
# Documents, and postings of the queries' terms, that a task searches at once.
SHARD_DOCUMENTS = 1 << 13
SHARD_POSTINGS = 1 << 21
# Intervals split in one step.
WIDTH = 64
# Bytes of queries answered in one pass over the documents.
QUERY_BYTES = 32 << 20
# ASCII letters and digits, and all bytes of other characters, make terms. Only A-Z are lowered.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_TERM_BYTES).split()


def postings(texts: pa.Array, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then term, text and frequency for each text and term of the vocabulary, by term."""
    sizes, rows, found = [], [], []
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = terms(text or b"")
        sizes.append(len(words))
        known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        term, counts = np.unique(known[known >= 0], return_counts=True)
        rows.append(np.full(len(term), row))
        found.append(np.stack([term, counts]))
    term, counts = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    order = np.argsort(term, kind="stable")
    return np.array(sizes, np.int64), term[order], np.concatenate([np.zeros(0, np.int64), *rows])[order], counts[order]


class Shard:
    """Documents with the posting lists of all terms, and the largest score of each run of postings."""

    def __init__(self, documents: int, term: np.ndarray, row: np.ndarray, score: np.ndarray, vocabulary_size: int):
        self.documents, self.row = documents, row
        self.starts = np.searchsorted(term, np.arange(vocabulary_size + 1))
        self.score = np.append(score, 0)  # the last stands for a term that an interval lacks
        best = np.arange(len(score))
        self.best = [best]  # level j: the place of the largest score among 2**j postings
        longest = int(np.diff(self.starts).max(initial=0))
        while (step := 1 << (len(self.best) - 1)) * 2 <= longest:
            left, right = best[:-step], best[step:]
            best = np.where(score[left] >= score[right], left, right)
            self.best.append(best)
        self.levels = np.concatenate(self.best)
        self.level_starts = np.concatenate([[0], np.cumsum([len(b) for b in self.best])])

    def largest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The place of the largest score among the postings from ``first`` to before ``last``; the last place of all if there are none."""
        level = np.frexp(np.maximum(last - first, 1))[1] - 1
        some = last > first
        left = self.levels[np.where(some, self.level_starts[level] + first, 0)]
        right = self.levels[np.where(some, self.level_starts[level] + last - (1 << level), 0)]
        return np.where(some, np.where(self.score[left] >= self.score[right], left, right), len(self.score) - 1)

    def search(self, query: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """(score, row) of the k documents with the highest scores of ``least`` or more for the query's terms; of equal ones, the first rows."""
        query = query[self.starts[query + 1] > self.starts[query]]
        if not len(query):
            return []
        # before[d, t]: where the postings of documents from d on start in the list of term t.
        has = np.zeros((self.documents + 1, len(query)), np.int32)
        for t, q in enumerate(query.tolist()):
            has[self.row[self.starts[q] : self.starts[q + 1]] + 1, t] = 1
        before = np.cumsum(has, axis=0) + self.starts[query]

        def bounded(low, high):
            """Intervals of documents with the bound of their scores and the document to split at."""
            at = self.largest(before[low], before[high])
            scores = self.score[at]
            middle = self.row[at[np.arange(len(at)), scores.argmax(axis=1)] % len(self.row)]
            return np.stack([scores.sum(axis=1), low, high, middle], axis=1)

        def top(rows):
            return rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:k]]

        found = np.zeros((0, 2), np.int64)
        waiting = [bounded(np.array([0]), np.array([self.documents]))]
        heap = [(-int(waiting[0][0, 0]), 0, 0)]
        while heap:
            taken = []
            while heap and len(taken) < WIDTH:
                bound, batch, i = heapq.heappop(heap)
                if -bound < least:
                    heap = []
                    break
                taken.append(waiting[batch][i])
            if not taken:
                break
            _, low, high, middle = np.array(taken).T
            exact = self.score[self.largest(before[middle], before[middle + 1])].sum(axis=1)
            found = top(np.concatenate([found, np.stack([exact, middle], axis=1)[exact >= least]]))
            if len(found) == k:
                least = max(least, int(found[-1, 0]))
            low, high = np.concatenate([low, middle + 1]), np.concatenate([middle, high])
            some = high > low
            if some.any():
                rest = bounded(low[some], high[some])
                for i in np.flatnonzero(rest[:, 0] >= least).tolist():
                    heapq.heappush(heap, (-int(rest[i, 0]), len(waiting), i))
                waiting.append(rest)
        return [(int(s), int(r)) for s, r in found]


def answer(docs: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """(query, doc_id, score): the best k documents of each task for each query, by its place in the list."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for q in queries for t in q}))}
    size = len(vocabulary)

    def add(table, batch):
        """Counts documents with terms, all terms, and documents for each term of the vocabulary."""
        sizes, term, _, _ = postings(batch.column("text"), vocabulary)
        table[0] += np.count_nonzero(sizes)
        table[1] += sizes.sum()
        table[2:] += np.bincount(term, minlength=size)

    with_terms, all_terms, *having = summed_table(docs.select("text"), add, 2 + size).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df + 1))) for df in having], np.int64)
    wanted = [np.array(sorted({vocabulary[t] for t in q}), np.int64) for q in queries]

    def searched(batches):
        best: list[list[tuple[int, int, int]]] = [[] for _ in queries]  # (score, -doc_id, 0), the worst first; documents without an id come last

        def look(ids, parts):
            ids = np.array(ids, object)
            order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0)), np.int64)
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            sizes, term, row, count = (np.concatenate(p) for p in zip(*parts, strict=True))
            row = place[row]
            by_term = np.lexsort((row, term))
            term, row, count = term[by_term], row[by_term], count[by_term]
            longer = 100 - 50 + 50 * sizes[order] * with_terms // max(all_terms, 1)
            score = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * longer[row]))
            shard = Shard(len(ids), term, row, score, size)
            for own, query in zip(best, wanted, strict=True):
                for value, r in shard.search(query, k, own[0][0] if len(own) == k else 1):
                    i = ids[order[r]]
                    entry = (value, i is not None, -(i or 0))
                    heapq.heappush(own, entry) if len(own) < k else heapq.heappushpop(own, entry)

        ids, parts, held = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_DOCUMENTS // 8):
                some = batch.slice(start, SHARD_DOCUMENTS // 8)
                sizes, term, row, count = postings(some.column("text"), vocabulary)
                parts.append((sizes, term, row + len(ids), count))
                ids += some.column("doc_id").to_pylist()
                held += len(term)
                if len(ids) >= SHARD_DOCUMENTS or held >= SHARD_POSTINGS:
                    look(ids, parts)
                    ids, parts, held = [], [], 0
        if ids:
            look(ids, parts)
        rows = [(q, -i if named else None, value) for q, own in enumerate(best) for value, named, i in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.int64()))], names=["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(searched, "query int, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``docs`` (doc_id, text) that match each item (item_id, text) best.

    Scores weigh a term by how few documents have it, and its frequency against the document's length; only scores
    above 0 count. Equal scores rank by ascending doc_id, documents without one last. Null texts have no
    terms. Rows that repeat an item are one; different texts with the same item_id are ranked apart.
    """
    items = items.select("item_id", "text").distinct()
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()  # about QUERY_BYTES
        if not part:
            continue
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(part)], "query int, item_id bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = answer(docs, [terms((r.text or "").encode()) for r in part], k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.union(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return found
