"""Credit and debit notes applied to the invoices that they cite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVOICE_TYPES = ("invoice", "invoice_pos")


def invoices_net_of_notes(records: DataFrame, stored: DataFrame) -> DataFrame:
    """What each cited invoice is still worth: its amount less credit notes, plus debit notes.

    ``records`` holds a folder's documents without duplicates, ``stored`` the ledger's documents. An invoice is
    looked for among the tenant's documents in the folder, then in the ledger, by its CUFE. The amount and the net are
    null where it is in neither. Notes that cite no invoice are left out.
    """
    payable = F.col("totals.payable")
    notes = (records.where(F.col("doc_type").isin("credit_note", "debit_note") & F.col("cited_cufe").isNotNull())
             .groupBy("tenant_id", F.col("cited_cufe").alias("cufe"))
             .agg(F.count(F.lit(1)).alias("notes"), *[
                 F.coalesce(F.sum(F.when(F.col("doc_type") == kind, payable)), F.lit(0)).cast("decimal(24,2)").alias(name)
                 for kind, name in (("credit_note", "credited"), ("debit_note", "debited"))]))
    arrived = (records.where(F.col("doc_type").isin(*INVOICE_TYPES) & F.col("cufe").isNotNull())
               .groupBy("tenant_id", "cufe").agg(F.min_by(F.struct(payable), F.col("source_name")).alias("arrived")))
    cited = notes.join(arrived, ["tenant_id", "cufe"], "left")
    # Only stored invoices that a note cites take part in the aggregation.
    known = (stored.where(F.col("document_type").isin(*INVOICE_TYPES)).select("tenant_id", "cufe", "id", "lm_total_a_pagar")
             .join(notes.select("tenant_id", "cufe"), ["tenant_id", "cufe"], "left_semi")
             .groupBy("tenant_id", "cufe").agg(F.min_by("lm_total_a_pagar", "id").alias("stored")))
    amount = F.when(F.col("arrived").isNotNull(), F.col("arrived.payable")).otherwise(F.col("stored")).cast("decimal(18,2)")
    return cited.join(known, ["tenant_id", "cufe"], "left").withColumn("invoice_amount", amount).select(
        "tenant_id", "cufe", "notes", "invoice_amount", "credited", "debited",
        (F.col("invoice_amount") - F.col("credited") + F.col("debited")).cast("decimal(24,2)").alias("net"))
