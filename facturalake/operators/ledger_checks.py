"""Directory, tenant views, batch states and integrity checks over the stored ledger."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facturalake.functions.tax import fold_batch_status
from facturalake.operators.ledger_model import LEDGER_TABLES, Ledger


def party_index(parties: DataFrame) -> DataFrame:
    """Distinct (tenant, NIT, legal name, role) with a non-empty name, kept exactly as stored."""
    return (parties.filter(F.col("razon_social").isNotNull() & (F.trim(F.col("razon_social")) != ""))
            .select("tenant_id", "nit", "razon_social", "role").distinct())


def normalize_batch_status(batches: DataFrame) -> DataFrame:
    """Fold each recorded batch's free-text status into queued, processing, done or error."""
    return batches.select("id", "tenant_id", fold_batch_status(F.col("status")).alias("status"))


def register_tenant_views(spark: SparkSession, ledger: Ledger, tenant_id: str, prefix: str) -> dict[str, str]:
    """Register ``<prefix>_<table>`` temporary views holding only ``tenant_id``'s rows.

    Views scope data for ad-hoc SQL; they are not access control.
    """
    names = {}
    scoped = ledger.for_tenant(tenant_id)
    for table in LEDGER_TABLES:
        view = f"{prefix}_{table}"
        scoped.table(table).createOrReplaceTempView(view)
        names[table] = view
    return names


def view_prefix(tenant_id: str) -> str:
    """``tenant_<id>`` as a name that no other id has, also where letter case does not count.

    Small letters and digits stay; every other character is written as ``_<code in base 16>_``.
    """
    return "tenant_" + re.sub("[^a-z0-9]", lambda m: f"_{ord(m[0]):x}_", tenant_id)


def tenant_view_counts(spark: SparkSession, ledger: Ledger, tenants: DataFrame) -> DataFrame:
    """Register the views of every tenant and count their rows: one row per tenant and table.

    Views are named ``<view_prefix(id)>_<table>``. ``tenants`` is a catalogue: there is one set of views
    for each. Rows are counted by one pass over each table, whatever the number of tenants.
    """
    known = tenants.filter(F.col("id").isNotNull()).select(F.col("id").alias("tenant_id")).distinct()
    for (tenant,) in known.collect():
        register_tenant_views(spark, ledger, tenant, view_prefix(tenant))
    counts = [ledger.table(t).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(t)) for t in LEDGER_TABLES]
    listed = known.select("tenant_id", F.explode(F.array(*map(F.lit, LEDGER_TABLES))).alias("table_name"))
    return listed.join(reduce(DataFrame.unionByName, counts), ["tenant_id", "table_name"], "left").select(
        "tenant_id", "table_name", F.coalesce("n", F.lit(0)).alias("row_count"))


INTEGRITY_RULES = ("orphan_party", "orphan_line", "orphan_tax", "orphan_tax_line", "unknown_tax_code",
                   "tenant_mismatch", "party_count", "orphan_batch", "duplicate_line_no")


def integrity_violations(ledger: Ledger, tax_schemes: DataFrame) -> dict[str, DataFrame]:
    """The violating rows of each integrity rule, as one DataFrame per rule."""
    docs = ledger.documents.select(F.col("id").alias("document_id"), F.col("tenant_id").alias("doc_tenant"))
    out: dict[str, DataFrame] = {}
    out["orphan_party"] = ledger.parties.join(docs, "document_id", "left_anti")
    out["orphan_line"] = ledger.lines.join(docs, "document_id", "left_anti")
    out["orphan_tax"] = ledger.taxes.join(docs, "document_id", "left_anti")
    line_keys = ledger.lines.select(F.col("id").alias("line_id"), F.col("document_id"))
    out["orphan_tax_line"] = ledger.taxes.filter(F.col("line_id").isNotNull()).join(
        line_keys, ["line_id", "document_id"], "left_anti")
    codes = tax_schemes.select("tax_code")
    out["unknown_tax_code"] = ledger.taxes.filter(F.col("tax_code").isNotNull()).join(codes, "tax_code", "left_anti")
    mism = []
    for name, df in (("inv_parties", ledger.parties), ("inv_lines", ledger.lines), ("inv_taxes", ledger.taxes)):
        mism.append(df.join(docs, "document_id").filter(~F.col("tenant_id").eqNullSafe(F.col("doc_tenant")))
                    .select(F.lit(name).alias("table_name"), "id", "tenant_id", "document_id", "doc_tenant"))
    out["tenant_mismatch"] = mism[0].unionByName(mism[1]).unionByName(mism[2])
    roles = ledger.parties.groupBy("document_id").agg(
        F.count_if(F.col("role") == "supplier").alias("suppliers"),
        F.count_if(F.col("role") == "customer").alias("customers"))
    out["party_count"] = (ledger.documents.select("id", "tenant_id")
                          .join(roles, F.col("id") == F.col("document_id"), "left")
                          .filter(~((F.coalesce("suppliers", F.lit(0)) == 1) & (F.coalesce("customers", F.lit(0)) == 1)))
                          .select("id", "tenant_id", "suppliers", "customers"))
    batch_ids = ledger.batches.select(F.col("id").alias("batch_id"))
    out["orphan_batch"] = ledger.documents.join(batch_ids, "batch_id", "left_anti")
    w = Window.partitionBy("document_id", "line_no").orderBy("id")
    out["duplicate_line_no"] = (ledger.lines.withColumn("_n", F.row_number().over(w)).filter("_n > 1").drop("_n"))
    return out


def integrity_counts(violations: dict[str, DataFrame]) -> DataFrame:
    """One row per rule with its violation count (0 when clean)."""
    parts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")
             for rule, df in violations.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_quarantine(violations: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the violating rows of every rule to ``folder/<rule>`` as Parquet and return them as read back."""
    written = {}
    for rule, df in violations.items():
        path = f"{folder.rstrip('/')}/{rule}"
        df.write.parquet(path)
        written[rule] = df.sparkSession.read.schema(df.schema).parquet(path)
    return written
