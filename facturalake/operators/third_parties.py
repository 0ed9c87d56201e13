"""Third parties of each tenant: one master record per NIT, and what was bought from and sold to them each year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.functions.dates import report_sign
from facturalake.operators.reports import MONEY24, NO_NIT

BLANKS = " \t\r\n"
# Catalogue codes of the taxes that the yearly report lists, by column.
REPORTED_TAXES = {"vat": "1", "income_withheld": "6", "ica_withheld": "7", "vat_withheld": "8"}
MASTER_FIELDS = {"legal_name": "razon_social", "email": "correo", "city": "municipio"}


def party_master(parties: DataFrame) -> DataFrame:
    """One record per tenant and NIT with the name, mail and city that most of its rows carry.

    Each column is chosen on its own; ties go to the value that sorts first. Rows are first counted per value,
    so that a party of very many documents arrives at its record as a few counts.
    """
    named = parties.where(F.btrim("nit", F.lit(BLANKS)) != "")
    cells = [F.struct(F.lit(field).alias("field"), F.btrim(source, F.lit(BLANKS)).alias("value")) for field, source in MASTER_FIELDS.items()]
    counts = named.select("tenant_id", "nit", F.inline(F.array(*cells))).groupBy("tenant_id", "nit", "field", "value").agg(F.count("*").alias("n"))

    def is_value(field: str) -> Column:
        return (F.col("field") == field) & (F.col("value") != "")

    usual = [F.min(F.when(is_value(field), F.struct(-F.col("n"), "value")))["value"].alias(field) for field in MASTER_FIELDS]
    records = counts.groupBy("tenant_id", "nit").agg(*usual, F.count_if(is_value("legal_name")).alias("spellings"))
    roles = named.select("tenant_id", "nit", "role", "document_id").distinct().groupBy("tenant_id", "nit").agg(
        F.count_if(F.col("role") == "supplier").alias("as_supplier"), F.count_if(F.col("role") == "customer").alias("as_customer"))
    return records.join(roles, ["tenant_id", "nit"])


def annual_report(documents: DataFrame, lines: DataFrame, taxes: DataFrame, tenants: DataFrame) -> DataFrame:
    """Purchases from and sales to each third party per tenant and year, with VAT and what was withheld.

    The tenant is the receiver of a purchase and the sender of a sale. Credit notes count negative.
    Undated documents are left out.
    """
    bases = lines.groupBy(F.col("document_id").alias("id")).agg(F.sum("base").alias("base"))
    amounts = [F.sum(F.when(F.col("tax_code") == code, F.col("tax_amount"))).alias(name) for name, code in REPORTED_TAXES.items()]
    withheld = taxes.where(F.col("tax_code").isin(*REPORTED_TAXES.values())).groupBy(F.col("document_id").alias("id")).agg(*amounts)
    own = tenants.select(F.col("id").alias("tenant_id"), F.col("nit").alias("own_nit"))
    docs = documents.where("issue_date is not null").join(own, "tenant_id").join(bases, "id", "left").join(withheld, "id", "left")

    sides = F.array(F.struct(F.lit("purchase").alias("direction"), F.col("receiver_nit").alias("own_side"), F.col("sender_nit").alias("nit")),
                    F.struct(F.lit("sale").alias("direction"), F.col("sender_nit").alias("own_side"), F.col("receiver_nit").alias("nit")))
    sums = ["base", *REPORTED_TAXES]
    rows = docs.select("tenant_id", "own_nit", F.year("issue_date").alias("year"), report_sign(F.col("document_type")).alias("sign"), *sums, F.inline(sides))
    rows = rows.where("own_side = own_nit").withColumn("nit", F.when(F.col("nit") != "", F.col("nit")).otherwise(NO_NIT))
    return rows.groupBy("tenant_id", "year", "direction", "nit").agg(
        F.count("*").alias("documents"), *[F.coalesce(F.sum(F.col(c) * F.col("sign")), F.lit(0)).cast(MONEY24).alias(c) for c in sums])
