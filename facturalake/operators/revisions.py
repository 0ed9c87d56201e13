"""Replace stored documents by incoming revisions, whole documents at a time.

A stored and an incoming document match on (tenant, sender NIT, type, trimmed number),
with null NITs equal.  Matching is an anti join plus a union on that key, so a replaced
document keeps none of its old parties, lines or taxes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturalake.operators.ledger_model import Ledger

REVISION_KEY = ["tenant_id", "rev_sender", "rev_type", "rev_number"]


def _key(sender: Column, doc_type: Column, number: Column) -> list[Column]:
    return [F.coalesce(sender, F.lit("\u0000null")).alias("rev_sender"), doc_type.alias("rev_type"),
            F.trim(number).alias("rev_number")]


def latest_revisions(records: DataFrame) -> DataFrame:
    """One incoming record per revision key: the smallest ``source_name`` wins."""
    keyed = records.select("*", *_key(F.col("sender_nit"), F.col("doc_type"), F.col("doc_number")))
    w = Window.partitionBy(*REVISION_KEY).orderBy("source_name")
    return keyed.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def upsert_documents(ledger: Ledger, incoming: Ledger, incoming_keys: DataFrame) -> tuple[Ledger, DataFrame]:
    """Merge ``incoming`` (ledger-shaped rows of the winning revisions) into ``ledger``.

    ``incoming_keys`` has (tenant_id, id, rev_sender, rev_type, rev_number) of the incoming
    documents.  Returns the merged ledger and the ids of stored documents it replaced.
    """
    stored_keys = ledger.documents.select(
        "tenant_id", "id", *_key(F.col("sender_nit"), F.col("document_type"), F.col("document_id")))
    replaced = stored_keys.join(incoming_keys.select(*REVISION_KEY), REVISION_KEY, "left_semi").select(
        "tenant_id", "id")
    gone = replaced.select("tenant_id", F.col("id").alias("document_id"))
    merged = Ledger(
        ledger.documents.join(replaced, ["tenant_id", "id"], "left_anti").unionByName(incoming.documents),
        ledger.parties.join(gone, ["tenant_id", "document_id"], "left_anti").unionByName(incoming.parties),
        ledger.lines.join(gone, ["tenant_id", "document_id"], "left_anti").unionByName(incoming.lines),
        ledger.taxes.join(gone, ["tenant_id", "document_id"], "left_anti").unionByName(incoming.taxes),
        ledger.batches)
    return merged, replaced


def preview_revisions(ledger: Ledger, records: DataFrame) -> DataFrame:
    """Each field of a stored document that its incoming revision would change, with both values as text.

    Matches and winners are those of ``upsert_documents`` and ``latest_revisions``. Empty text equals null, and a missing amount equals 0.
    """
    def text(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name))

    def money(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(24,2)").cast("string")

    def fields(subtotal: str, total: str, payable: str, lines: Column) -> Column:
        return F.struct(F.date_format("issue_date", "yyyy-MM-dd").alias("issue_date"), *[text(n).alias(n) for n in ("receiver_nit", "cufe", "cude")],
                        money(subtotal).alias("subtotal"), money(total).alias("total"), money(payable).alias("payable"), lines.cast("string").alias("lines"))

    new = fields("totals.subtotal", "totals.tax_inclusive", "totals.payable", F.size("lines"))
    incoming = latest_revisions(records).select(*REVISION_KEY, "source_name", new.alias("new"))
    counts = ledger.lines.groupBy(F.col("document_id").alias("id")).agg(F.count("*").alias("line_count"))
    keyed = ledger.documents.select("*", *_key(F.col("sender_nit"), F.col("document_type"), F.col("document_id")))
    old = fields("lm_subtotal_sin_impuestos", "lm_total_con_impuestos", "lm_total_a_pagar", F.coalesce("line_count", F.lit(0)))
    pairs = keyed.join(incoming, REVISION_KEY).join(counts, "id", "left").select("tenant_id", "id", "source_name", old.alias("old"), "new")
    names = pairs.schema["old"].dataType.names
    changes = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"old.{n}").alias("old_value"), F.col(f"new.{n}").alias("new_value")) for n in names])
    return pairs.select("tenant_id", "id", "source_name", F.inline(changes)).where("not old_value <=> new_value")
