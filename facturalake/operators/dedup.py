"""Duplicate handling: within a run, against the stored ledger, and across chains of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturalake.plans_common import IDENTITY_COLS
from facturalake.session import scratch_folder, write_and_read


def dedup_documents(records: DataFrame) -> DataFrame:
    """Keep one document per tenant and identity: the one with the smallest ``source_name`` wins.

    Adds ``kept`` and ``kept_source`` (the survivor's name, for every member of the group).
    Identity groups are copies of one document, so partitions stay small even when a
    tenant or a supplier is very large.
    """
    w = Window.partitionBy(*IDENTITY_COLS).orderBy("source_name")
    first = F.first("source_name").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (records.withColumn("kept_source", first)
            .withColumn("kept", F.col("source_name") == F.col("kept_source")))


def _third_key(sender: Column, doc_type: Column, number: Column) -> Column:
    """(sender NIT, type, number) as one comparable text; a null NIT equals another null NIT."""
    return F.to_json(F.struct(sender.alias("s"), doc_type.alias("t"), number.alias("n")))


def incoming_keys(records: DataFrame) -> DataFrame:
    """One row per (document, key kind, key value): non-empty CUFE, non-empty CUDE, third key."""
    keys = F.array(
        F.struct(F.lit("cufe").alias("kind"), F.col("cufe").alias("value")),
        F.struct(F.lit("cude").alias("kind"), F.col("cude").alias("value")),
        F.struct(F.lit("third").alias("kind"),
                 _third_key(F.col("sender_nit"), F.col("doc_type"), F.col("doc_number")).alias("value")))
    out = records.select("tenant_id", "source_name", F.inline(keys))
    return out.filter(F.col("value").isNotNull() & (F.col("value") != ""))


def ledger_keys(stored: DataFrame) -> DataFrame:
    """The same keys for stored ledger documents, with their ids."""
    keys = F.array(
        F.struct(F.lit("cufe").alias("kind"), F.col("cufe").alias("value")),
        F.struct(F.lit("cude").alias("kind"), F.col("cude").alias("value")),
        F.struct(F.lit("third").alias("kind"),
                 _third_key(F.col("sender_nit"), F.col("document_type"), F.col("document_id")).alias("value")))
    out = stored.select("tenant_id", "id", F.inline(keys))
    return out.filter(F.col("value").isNotNull() & (F.col("value") != ""))


def match_ledger(records: DataFrame, stored: DataFrame) -> DataFrame:
    """For each record, the smallest stored id sharing a key (null when none), and the key kind."""
    hits = (incoming_keys(records).join(ledger_keys(stored), ["tenant_id", "kind", "value"])
            .groupBy("tenant_id", "source_name")
            .agg(F.min_by(F.struct("id", "kind", "value"), F.col("id")).alias("hit")))
    return (records.join(hits, ["tenant_id", "source_name"], "left")
            .withColumn("existing_id", F.col("hit.id"))
            .withColumn("existing_key", F.concat(F.col("hit.kind"), F.lit("="), F.col("hit.value")))
            .drop("hit"))


def load_new_documents(deduped: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Status of each kept incoming document: ``error`` (no number), ``existing`` or ``new``.

    ``stored`` is None as long as the ledger has no documents.
    """
    kept = deduped.filter(F.col("kept"))
    matched = kept.withColumn("existing_id", F.lit(None).cast("bigint")) if stored is None else match_ledger(kept, stored)
    status = (F.when(F.col("doc_number").isNull(), F.lit("error"))
              .when(F.col("existing_id").isNotNull(), F.lit("existing")).otherwise(F.lit("new")))
    return matched.select("tenant_id", "source_name", status.alias("status"),
                          F.when(status == "existing", F.col("existing_id")).alias("existing_id"))


def first_come(keys: DataFrame) -> DataFrame:
    """(tenant_id, source_name) of the documents that load when each one blocks all later ones sharing a key with it.

    ``keys`` has a row for each key of a document: tenant_id, source_name, ``place`` (its place in the order), kind, value.
    A blocked document blocks nothing. In rounds, every undecided document that comes first on all of
    its keys loads, and those sharing a key with it are decided too. Only undecided ones go into the next round.
    """
    spark, key, document = keys.sparkSession, ["tenant_id", "kind", "value"], ["tenant_id", "source_name"]
    folder, undecided, number = scratch_folder(spark, "first-come"), keys, 0
    while number == 0 or not undecided.isEmpty():
        firsts = undecided.groupBy(*key).agg(F.min("place").alias("first"))
        marked = write_and_read(undecided.join(firsts, key), "keys-and-firsts")
        loaded = marked.groupBy(*document).agg(F.every(F.col("place") == F.col("first")).alias("loads")).where("loads")
        loaded.select(*document).write.parquet(f"{folder}/round={number}")
        loaded = spark.read.parquet(f"{folder}/round={number}")
        taken = marked.where("place = first").join(loaded, document, "left_semi").select(*key).distinct()
        decided = marked.join(taken, key, "left_semi").select(*document).distinct()
        undecided = write_and_read(marked.drop("first").join(decided, document, "left_anti"), "undecided-keys")
        number += 1
    return spark.read.parquet(folder).select(*document)


def resolve_dedup_chains(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Order-independent outcome per document when keys chain (A shares a CUFE with B, B a number with C).

    Rows sharing a key with the ledger are ``already_loaded``. The others load by ``source_name``, unless they share
    a key with one that has loaded: those are ``duplicate``.
    """
    document = ["tenant_id", "source_name"]
    keys = write_and_read(incoming_keys(records), "chain-keys")
    stored_keys = ledger_keys(stored).select("tenant_id", "kind", "value")
    known = write_and_read(keys.join(stored_keys, ["tenant_id", "kind", "value"], "left_semi").select(*document).distinct(), "stored-documents")
    loaded = first_come(keys.join(known, document, "left_anti").withColumn("place", F.col("source_name")))
    decided = known.withColumn("outcome", F.lit("already_loaded")).unionByName(loaded.withColumn("outcome", F.lit("loaded")))
    return keys.select(*document).distinct().join(decided, document, "left").select(*document, F.coalesce("outcome", F.lit("duplicate")).alias("outcome"))
