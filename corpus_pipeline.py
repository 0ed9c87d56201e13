"""From raw documents to a deduplicated, pseudonymised, mixed and tokenised training corpus.

Each stage takes (spark, docs, tables folder) and works on all documents that the stage before
it kept. ``run`` writes every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facturalake.llm import jobs, language_profiles, ngram_join, pfair_mix, piece_rounds, surrogates
from facturalake.session import write_and_read
from facturalake.tables import read_table

# Texts less like every language's profile than this are in none of them. Few letters say little, so
# the bound is lower by the allowance over the root of their number, and texts of up to 25 letters always stay.
LEAST_LANGUAGE_SCORE = 0.1
SHORTNESS_ALLOWANCE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and those clearly in none of the languages of the labelled documents."""
    profiles = language_profiles.learn_profiles(docs.where(~language_profiles.held_out(F.col("doc_id"))))
    found = language_profiles.identify(F.col("text"), profiles)
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    least = LEAST_LANGUAGE_SCORE - SHORTNESS_ALLOWANCE / F.sqrt(letters)
    return docs.where((found["lang"] != language_profiles.UNDETERMINED) & ((found["score"] >= LEAST_LANGUAGE_SCORE) | (found["score"] >= least)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document, by doc_id, of each group of near copies; those without a doc_id come last."""
    rows = write_and_read(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")
    links = ngram_join.link_documents(rows.select(F.col("row_id").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_id"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    kept = rows.select("doc_id", "row_id").join(links, "row_id").groupBy("component_id").agg(F.min(order)["row_id"].alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    text = surrogates.pseudonymise(F.col("text"), jobs.surrogate_key(spark))["text"]
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put all documents in the order of the mixture, over the files and within each, and tell their ``mixture_slot``."""
    slots = pfair_mix.schedule(docs).groupBy("doc_id", "source", "n_chars").agg(F.min("slot").alias("mixture_slot")).alias("s")
    same = F.expr("d.doc_id <=> s.doc_id and d.source <=> s.source and length(coalesce(d.text, '')) = s.n_chars")
    placed = docs.alias("d").join(slots, same).select("d.*", "mixture_slot")
    return placed.repartitionByRange("mixture_slot").sortWithinPartitions("mixture_slot")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The ids of each document's pieces, and where they start when all are read for training in the order of the mixture."""
    encoded = docs.select("doc_id", "source", "mixture_slot", piece_rounds.encode(F.col("text"), jobs.tokenizer_file("piece_bpe_32k.model")).alias("ids"))
    encoded = write_and_read(encoded.withColumn("n_tokens", F.size("ids").cast("bigint")), "encoded-documents")
    # A stretch holds the documents of one slot, which is about one block of text.
    stretch, place = F.floor("mixture_slot").alias("stretch"), ["mixture_slot", "doc_id", "n_tokens"]
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block of text
    stretches = encoded.groupBy(stretch).agg(F.sum("n_tokens").alias("tokens")).select("stretch", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("stretch").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("first") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return encoded.withColumn("stretch", stretch).join(stretches, "stretch").select("doc_id", "source", "ids", "n_tokens", start.alias("start"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("mixture", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a tables folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, tables), "corpus-" + name.replace(" ", "-"))
    return docs
