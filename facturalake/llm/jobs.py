"""Corpus operators applied to a folder of tables: each job takes (spark, tables folder).

``documents`` has doc_id, text, lang and source, ``embeddings`` has vec_id and embedding.
Tokenizer files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturalake.llm import (epsilon_join, language_profiles, ngram_join, pfair_mix, piece_rounds, ranked_search, secret_scan,
                             sequence_packing, simhash, surrogates, token_orc, whitening)
from facturalake.session import scratch_folder, write_and_read
from facturalake.tables import read_table

# Session setting with the key of the surrogates. Without it they are only as secret as this code.
SURROGATE_KEY = "spark.facturalake.surrogateKey"


def surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_KEY, "set " + SURROGATE_KEY).encode()[:64]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of each document: the number of each known shape, a digest of their places, and all spans."""
    found = read_table(spark, tables, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "novel")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in secret_scan.SHAPES]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(known), 256).alias("base_sha256"), secret_scan.span_text(F.col("found")).alias("spans"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how alike they and the next document's are.

    n_near counts the other documents within the search radius, for documents whose id is divisible by 100.
    """
    texts = simhash.with_edited(read_table(spark, tables, "documents").select("doc_id", "text"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "version"]
    versions = texts.select("doc_id", "next_id", "n_chars", F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"),
                            F.posexplode(F.array("text", "edited")).alias("version", "text"))
    both = simhash.fingerprints(versions, keys).groupBy(*keys[:4]).agg(*[
        F.max(F.when(F.col("version") == n, F.col("fingerprint"))).alias(name) for n, name in enumerate(("own", "edited"))])
    both = write_and_read(both, "fingerprints")

    stored = both.groupBy(F.col("own").alias("fingerprint")).agg(F.count("*").alias("copies"))
    asked = both.where("doc_id % 100 = 0").select(F.col("own").alias("fingerprint")).distinct()
    near = simhash.within_radius(asked, stored.select("fingerprint")).join(stored, F.col("match") == F.col("fingerprint"))
    near = near.groupBy("query").agg((F.sum("copies") - 1).alias("n_near"))
    queries = both.where("doc_id % 100 = 0").join(near, F.col("own") == F.col("query"), "left").select("doc_id", "n_near")

    following = both.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return both.join(following, "next_id").join(queries, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", simhash.as_text(F.col("own")).alias("fingerprint"), simhash.as_text(F.col("edited")).alias("edited_fingerprint"),
        simhash.likeness(F.col("own"), F.col("edited")).alias("near_edited"), simhash.likeness(F.col("own"), F.col("next")).alias("near_next"), "n_near")


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate vectors: links, component and the one to keep of each."""
    return epsilon_join.link_vectors(read_table(spark, tables, "embeddings"))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document lies."""
    folder = scratch_folder(spark, "token-files")
    token_orc.write_token_files(read_table(spark, tables, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return token_orc.token_index(token_orc.read_token_files(spark, folder))


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document into pieces, decode them again, and return digests of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = piece_rounds.encode(F.col("text"), model)
    return read_table(spark, tables, "documents").select("doc_id", piece_rounds.round_trip_digest(ids, model).alias("d")).select("doc_id", "d.*")


def source_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """The place of each document in a mixture in which each source weighs as the square root of its volume."""
    return pfair_mix.schedule(read_table(spark, tables, "documents"))


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with surrogates in place of personal data, and the places of these in the original."""
    docs = read_table(spark, tables, "documents").select("doc_id", surrogates.pseudonymise(F.col("text"), surrogate_key(spark)).alias("d"))
    return docs.select("doc_id", "d.text", F.size("d.entities").cast("bigint").alias("n_entities"), "d.entities")


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate documents by their word shingles: the size of each set and its component."""
    return ngram_join.link_documents(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, by profiles learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    out = language_profiles.held_out(F.col("doc_id"))
    profiles = language_profiles.learn_profiles(docs.where(~out))
    found = docs.select("doc_id", out.alias("held_out"), language_profiles.identify(F.col("text"), profiles).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable vector projected on the four principal components of all distinct ones, each scaled to unit variance."""
    return whitening.whiten(read_table(spark, tables, "embeddings"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2,048 tokens."""
    return sequence_packing.pack(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
