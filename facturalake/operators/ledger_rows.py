"""Normalise nested document records into the four ledger tables.

Ids are deterministic hashes of (tenant, payload name) and positions, so a retried or
repeated write produces the same rows and never a second copy under new ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.operators.ledger_model import Ledger

POSITIVE = 0x7FFFFFFFFFFFFFFF


def stable_id(*parts: Column) -> Column:
    """A non-negative 64-bit id derived from ``parts``."""
    return F.xxhash64(*parts).bitwiseAND(F.lit(POSITIVE))


def _doc_id() -> Column:
    return stable_id(F.col("tenant_id"), F.col("source_name"))


def document_rows(records: DataFrame, batch_id: Column) -> DataFrame:
    return records.select(
        _doc_id().alias("id"), "tenant_id", batch_id.cast("bigint").alias("batch_id"),
        F.col("doc_number").alias("document_id"), F.col("doc_type").alias("document_type"), "profile_id",
        "issue_date", F.substring("issue_time", 1, 8).alias("issue_time"), "cufe", "cude", "sender_nit",
        "receiver_nit", F.col("source_name").alias("file_name"),
        F.col("totals.subtotal").alias("lm_subtotal_sin_impuestos"), F.col("totals.discounts").alias("lm_descuentos"),
        F.col("totals.tax_inclusive").alias("lm_total_con_impuestos"),
        F.col("totals.payable").alias("lm_total_a_pagar"))


def party_rows(records: DataFrame) -> DataFrame:
    both = records.select(_doc_id().alias("document_id"), "tenant_id", F.inline(F.array(
        F.struct(F.lit("supplier").alias("role"), F.col("supplier").alias("p")),
        F.struct(F.lit("customer").alias("role"), F.col("customer").alias("p")))))
    return both.select(
        stable_id(F.col("document_id"), F.col("role")).alias("id"), "tenant_id", "document_id", "role",
        F.col("p.legal_name").alias("razon_social"), F.col("p.nit").alias("nit"), F.col("p.email").alias("correo"),
        F.col("p.country").alias("pais"), F.col("p.city").alias("municipio"))


def line_rows(records: DataFrame) -> DataFrame:
    lines = records.select(_doc_id().alias("document_id"), "tenant_id", F.explode("lines").alias("l"))
    return lines.select(
        stable_id(F.col("document_id"), F.col("l.line_no")).alias("id"), "tenant_id", "document_id",
        F.col("l.line_no").alias("line_no"), F.col("l.product").alias("producto"), F.col("l.sku").alias("sku"),
        F.col("l.quantity").alias("cantidad"), F.col("l.unit_price").alias("precio_unitario"),
        F.col("l.base").alias("base"), F.col("l.discount").alias("descuento"), F.col("l.total").alias("total"))


def tax_rows(records: DataFrame, with_flags: bool = False) -> DataFrame:
    taxes = records.select(_doc_id().alias("document_id"), "tenant_id", F.posexplode("taxes").alias("pos", "t"))
    cols = [
        stable_id(F.col("document_id"), F.lit("tax"), F.col("pos")).alias("id"), "tenant_id", "document_id",
        F.when(F.col("t.line_no").isNotNull(), stable_id(F.col("document_id"), F.col("t.line_no"))).alias("line_id"),
        F.col("t.tax_name").alias("tax_name"), F.col("t.tax_code").alias("tax_code"),
        F.col("t.tax_rate").alias("tax_rate"),
        F.coalesce(F.col("t.tax_rate"), F.lit(0).cast("decimal(12,6)")).alias("tax_rate_key"),
        F.col("t.tax_amount").alias("tax_amount")]
    if with_flags:
        cols.append(F.col("t.is_withholding").alias("is_withholding"))
    return taxes.select(*cols)


def ledger_from_records(records: DataFrame, batches: DataFrame, batch_id: Column) -> Ledger:
    """The four ledger tables for ``records``, with ``batches`` as the batch table."""
    return Ledger(document_rows(records, batch_id), party_rows(records), line_rows(records), tax_rows(records),
                  batches)
