"""Audits of the stored ledger: totals that don't add up, what each load wrote, and the removal of failed loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.functions.tax import fold_batch_status
from facturalake.operators.ledger_model import Ledger
from facturalake.operators.reports import MONEY24

WITHHOLDING_CODES = ("6", "7", "8")


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def totals_check(documents: DataFrame, lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Documents whose header totals differ from the sums of their own lines and line taxes, with each difference.

    Withholdings are left out of the taxed total. Missing amounts, lines and taxes count as 0.
    """
    line_sums = lines.groupBy(F.col("document_id").alias("id")).agg(F.sum("base").alias("base"), F.sum("total").alias("total"))
    charged = taxes.where(F.col("line_id").isNotNull() & ~F.coalesce(F.col("tax_code").isin(*WITHHOLDING_CODES), F.lit(False)))
    tax_sums = charged.groupBy(F.col("document_id").alias("id")).agg(F.sum("tax_amount").alias("tax"))
    differences = {"subtotal_diff": _zero("lm_subtotal_sin_impuestos") - _zero("base"),
                   "taxed_diff": _zero("lm_total_con_impuestos") - _zero("base") - _zero("tax"),
                   "payable_diff": _zero("lm_total_a_pagar") - _zero("total")}
    found = documents.join(line_sums, "id", "left").join(tax_sums, "id", "left").select(
        "id", "tenant_id", "document_id", *[d.cast(MONEY24).alias(name) for name, d in differences.items()])
    return found.where(" or ".join(f"{name} != 0" for name in differences))


def load_parts(ledger: Ledger) -> DataFrame:
    """Four rows per load batch, one for each table it writes: its rows, and its documents that lack some.

    A document needs a supplier and a customer, a line and a tax, though some rightly have no tax. Batches without
    documents and documents of unknown batches are listed too; the latter never count as committed.
    """
    role = {r: F.count_if(F.col("role") == r) > 0 for r in ("supplier", "customer")}
    written = {"parties": ledger.parties.groupBy("document_id").agg(F.count("*").alias("parties"), (role["supplier"] & role["customer"]).alias("has_parties")),
               "lines": ledger.lines.groupBy("document_id").agg(F.count("*").alias("lines"), F.lit(True).alias("has_lines")),
               "taxes": ledger.taxes.groupBy("document_id").agg(F.count("*").alias("taxes"), F.lit(True).alias("has_taxes"))}
    docs = ledger.documents.select("tenant_id", "batch_id", F.col("id").alias("document_id"))
    for part in written.values():
        docs = docs.join(part, "document_id", "left")
    rows = [F.sum(_zero(part)).alias(part) for part in written]
    lacking = [F.count_if(~F.coalesce(f"has_{part}", F.lit(False))).alias(f"no_{part}") for part in written]
    sums = docs.groupBy("tenant_id", "batch_id").agg(F.count("*").alias("documents"), F.lit(0).cast("bigint").alias("no_documents"), *rows, *lacking)

    done = (fold_batch_status(F.col("status")) == "done").alias("committed")
    batches = ledger.batches.select("tenant_id", F.col("id").alias("batch_id"), done)
    parts = [F.struct(F.lit(part).alias("part"), _zero(part).alias("row_count"), _zero(f"no_{part}").alias("incomplete")) for part in ("documents", *written)]
    return sums.join(batches, ["tenant_id", "batch_id"], "full").select(
        "tenant_id", "batch_id", F.inline(F.array(*parts)), F.coalesce("committed", F.lit(False)).alias("committed")).select(
        "tenant_id", "batch_id", "part", "row_count", "incomplete", "committed")


def undo_failed_loads(ledger: Ledger, folder: str) -> DataFrame:
    """Write the ledger without anything that failed batches loaded to ``folder``, and list the removed documents.

    ``ledger`` itself stays as it is. A document goes with all its parties, lines and taxes. The removed documents
    are kept in ``removed_documents`` beside the cleaned tables, with the number of rows that went with each.
    """
    failed = ledger.batches.where(fold_batch_status(F.col("status")) == "error").select("tenant_id", F.col("id").alias("batch_id"))
    removed = ledger.documents.join(failed, ["tenant_id", "batch_id"], "left_semi").select("id", "tenant_id", "batch_id", "document_id", "file_name")
    gone = removed.select(F.col("id").alias("document_id"))
    parts = {"party_rows": ledger.parties, "line_rows": ledger.lines, "tax_rows": ledger.taxes}
    for name, table in parts.items():
        counts = table.join(gone, "document_id", "left_semi").groupBy(F.col("document_id").alias("id")).agg(F.count("*").alias(name))
        removed = removed.join(counts, "id", "left")
    listing = f"{folder.rstrip('/')}/removed_documents.parquet"
    removed.select("id", "tenant_id", "batch_id", "document_id", "file_name", *[_zero(n).alias(n) for n in parts]).write.parquet(listing)

    removed = ledger.documents.sparkSession.read.parquet(listing)
    gone = removed.select(F.col("id").alias("document_id"))
    Ledger(ledger.documents.join(removed.select("id"), "id", "left_anti"), *[t.join(gone, "document_id", "left_anti") for t in parts.values()],
           ledger.batches).write(folder)
    return removed
