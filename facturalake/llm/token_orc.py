"""Tokenised corpora as ORC files, for training jobs that read by stripe.

Documents lie in ascending doc_id order, over the files and within each. ORC stores the
ids run-length encoded and keeps minima and maxima of doc_id for every stripe and row
group and a Bloom filter on it, so a reader of some documents skips most stripes.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facturalake.llm.text_batches import WordIds, bounds, slices

END_ID = 1
STRIPE_BYTES = 16 << 20
_WORDS_AT_ONCE = 256
# A run of letters, or whatever else comes before the next space. Letters end a token's text
# unless a combining mark follows or composition joins them; capital sigma has a lower case that depends on its place.
_WORDS = re.compile(r"[^\W\d_]+|[^ \n]+")
_BEYOND_LATIN = re.compile("[^\x00-\u02ff]")


@lru_cache(maxsize=1)
def marks() -> frozenset[str]:
    """All combining marks and the capital sigma."""
    return frozenset(c for c in map(chr, range(0x300, 0x110000)) if unicodedata.category(c)[0] == "M" or c == "\u03a3")


def words_of(text: str) -> list[str]:
    """Parts of a text that a lower-casing tokenizer encodes independently of each other."""
    if not text.isascii() and _BEYOND_LATIN.search(text) and not (marks().isdisjoint(text) and unicodedata.is_normalized("NFC", text)):
        return text.replace("\n", " ").split(" ")
    return _WORDS.findall(text.lower())


@lru_cache(maxsize=2)
def task_words(path: str) -> WordIds:
    """Encoded words of this Python worker.

    The tokenizer must lower its text, drop white space, keep letters, white space and other
    characters apart and mark the last token of each of its words with ``</w>``. Words of
    letters are then encoded together and told apart by those marks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_AT_ONCE):
            part = words[start : start + _WORDS_AT_ONCE]
            found = np.array(tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.int32)
            ends = np.flatnonzero(last[found]) + 1
            if len(ends) != len(part) or not all(map(str.isalpha, part)):
                own = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                found, ends = np.array([i for e in own for i in e], np.int32), np.cumsum([len(e) for e in own])
            ids.append(found)
            sizes.append(np.diff(ends, prepend=0))
        return np.concatenate(ids), np.concatenate(sizes)

    return WordIds(encode, limit=600_000)


def encode(text: Column, tokenizer_path: str, end_id: int = END_ID) -> Column:
    """array<int>: the ids of each text and the end id; null and empty texts have the end id alone."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        store, values, lengths = task_words(tokenizer_path), [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for texts in slices(column):
            words = [words_of(t) for t in texts]
            found, sizes = store.lookup([w for own in words for w in own])
            ends = bounds(sizes)[bounds(np.array([len(own) for own in words]))]
            values.append(np.insert(found, ends[1:], end_id))
            lengths.append(np.diff(ends) + 1)
        offsets = bounds(np.concatenate(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))

    return ids(text)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write (doc_id, file_no, ids) of ``docs`` (doc_id, text) to ORC files in doc_id order.

    ``file_no`` ascends with doc_id. Rows that repeat a doc_id are written one after
    another, ordered by their text. An empty table writes files without rows.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.select("doc_id", F.spark_partition_id().alias("file_no"), encode(F.col("text"), tokenizer_path, end_id).alias("ids"))
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.create.index", "true").option("orc.row.index.stride", "1000")
     .option("orc.stripe.size", str(STRIPE_BYTES)).option("compression", "zstd").orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: doc_id, file_no, ids. Filters on doc_id skip files' stripes."""
    return spark.read.schema("doc_id bigint, file_no int, ids array<int>").orc(folder)


def ids_crc32(ids: Column) -> Column:
    """bigint: unsigned CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def crc(column: pa.Array) -> pa.Array:
        data, offsets = np.asarray(column.values).astype("<u4").tobytes(), (np.asarray(column.offsets) * 4).tolist()
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())

    return crc(ids)


def token_index(stored: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of stored documents; ``start`` counts the ids of all before it."""
    rows = stored.select("doc_id", "file_no", F.size("ids").cast("bigint").alias("n_tokens"), ids_crc32(F.col("ids")).alias("ids_crc32"))
    within = Window.partitionBy("file_no").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("file_no").agg(F.sum(F.size("ids")).alias("file_tokens"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.select("file_no", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    return rows.withColumn("own_start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(starts, "file_no").select(
        "doc_id", (F.col("file_start") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32")
