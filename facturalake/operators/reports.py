"""Four-month tax reports over the ledger, and checks that the reports agree.

Reports stay in long form (one row per group and period); ``wide`` pivots one for
presentation with an explicit, collected list of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturalake.functions.dates import fiscal_period, report_sign
from facturalake.functions.tax import rate_label, tax_label_name

MONEY24 = "decimal(24,2)"
NO_NIT = "Sin NIT"
NO_NAME = "Sin Razón Social"
KEEP_THRESHOLD = "0.01"


def assign_fiscal_periods(documents: DataFrame) -> DataFrame:
    """Each document's four-month period ``YYYY-Cn`` and the sign its amounts carry in reports."""
    return documents.select("id", "tenant_id", fiscal_period(F.col("issue_date")).alias("period"),
                            report_sign(F.col("document_type")).cast("int").alias("sign"))


def dated_documents(documents: DataFrame) -> DataFrame:
    """Documents with an issue date, with their period and report sign."""
    return (documents.filter(F.col("issue_date").isNotNull())
            .select("tenant_id", F.col("id").alias("document_id"), "document_type", "sender_nit", "receiver_nit",
                    fiscal_period(F.col("issue_date")).alias("period"),
                    report_sign(F.col("document_type")).alias("sign")))


def tenant_periods(docs: DataFrame) -> DataFrame:
    """Distinct (tenant, period) pairs having at least one dated document: a small grid side."""
    return docs.select("tenant_id", "period").distinct()


def line_tax_breakdown(taxes: DataFrame) -> DataFrame:
    """Per ledger line: taxes summed per upper-cased name, and per name and non-null rate.

    One grouping-sets aggregate produces both levels; ``grouping`` tells the name-only
    rollup from a rate that happens to be null.
    """
    t = (taxes.filter(F.col("line_id").isNotNull())
         .select("tenant_id", "line_id", tax_label_name(F.col("tax_name")).alias("name"), "tax_rate", "tax_amount"))
    g = t.groupingSets([["tenant_id", "line_id", "name"], ["tenant_id", "line_id", "name", "tax_rate"]],
                       "tenant_id", "line_id", "name", "tax_rate").agg(
        F.sum("tax_amount").alias("amount"), F.grouping("tax_rate").alias("by_name"))
    g = g.filter((F.col("by_name") == 1) | F.col("tax_rate").isNotNull())
    label = F.when(F.col("by_name") == 1, F.col("name")).otherwise(rate_label(F.col("name"), F.col("tax_rate")))
    return g.select("tenant_id", "line_id", label.alias("label"), F.col("amount").cast(MONEY24).alias("amount"))


def _line_tax_concepts(taxes: DataFrame) -> DataFrame:
    """Per document: line-level taxes summed per concept (name and name with rate)."""
    t = (taxes.filter(F.col("line_id").isNotNull())
         .select("tenant_id", "document_id", tax_label_name(F.col("tax_name")).alias("name"), "tax_rate", "tax_amount"))
    g = t.groupingSets([["tenant_id", "document_id", "name"], ["tenant_id", "document_id", "name", "tax_rate"]],
                       "tenant_id", "document_id", "name", "tax_rate").agg(
        F.sum("tax_amount").alias("amount"), F.grouping("tax_rate").alias("by_name"))
    g = g.filter((F.col("by_name") == 1) | F.col("tax_rate").isNotNull())
    label = F.when(F.col("by_name") == 1, F.col("name")).otherwise(rate_label(F.col("name"), F.col("tax_rate")))
    return g.select("tenant_id", "document_id", label.alias("concept"), "amount")


def _line_total_per_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy("tenant_id", "document_id").agg(
        F.sum(F.coalesce(F.col("total"), F.lit(0).cast("decimal(18,2)"))).alias("amount"))


def _period_cells(sums: DataFrame, periods: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group: its amounts as a period map, and its tenant's sorted periods.

    A group holds at most one amount per period of its tenant (a few dozen), and the
    periods side has one small row per tenant.
    """
    cells = sums.groupBy("tenant_id", *group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("period", "amount"))).alias("cells"))
    per_tenant = periods.select("tenant_id", "period").groupBy("tenant_id").agg(
        F.sort_array(F.collect_set("period")).alias("periods"))
    return cells.join(per_tenant, "tenant_id")


def _spread(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    zero = F.lit(0).cast(MONEY24)
    filled = F.transform("periods", lambda p: F.struct(
        p.alias("period"), F.coalesce(F.col("cells")[p], zero).cast(MONEY24).alias("amount")))
    return rows.select("tenant_id", *group_cols, F.inline(filled))


def fill_grid(sums: DataFrame, periods: DataFrame, group_cols: list[str]) -> DataFrame:
    """Give every group a row for each period of its tenant, with 0 where it has no amount.

    ``sums`` has one row per (tenant, group, period).  It is read once: each group's
    amounts are gathered into a small map and spread over the tenant's periods, with no
    join of the sums back to a grid.
    """
    return _spread(_period_cells(sums, periods, group_cols), group_cols)


def period_concept_sums(documents: DataFrame, lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Signed sums per (tenant, concept, period): line taxes per name and rate, plus ``Total``.

    Taxes and line totals are first reduced to one row per document and concept, joined to
    the dated documents, then summed per period.  The result has a few rows per tenant and
    period, so sums of separate batches can be added later (see ``declaration_from_sums``).
    """
    docs = dated_documents(documents).select("tenant_id", "document_id", "period", "sign")
    per_doc = _line_tax_concepts(taxes).unionByName(
        _line_total_per_document(lines).withColumn("concept", F.lit("Total")))
    return (per_doc.join(docs, ["tenant_id", "document_id"])
            .groupBy("tenant_id", "concept", "period").agg(F.sum(F.col("amount") * F.col("sign")).alias("amount")))


def declaration_from_sums(sums: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """The declaration from concept sums that may come in several rows per group (one per batch).

    ``periods`` lists each tenant's periods having a dated document; by default they are
    the periods present in ``sums`` (right when every document has lines, hence a
    ``Total`` row).  Missing cells become 0, and concepts whose absolute period sums add
    to 0.01 or less are dropped.
    """
    totals = sums.groupBy("tenant_id", "concept", "period").agg(F.sum("amount").alias("amount"))
    rows = _period_cells(totals, tenant_periods(totals if periods is None else periods), ["concept"])
    weight = F.aggregate(F.map_values("cells"), F.lit(0).cast("decimal(38,2)"),
                         lambda acc, v: (acc + F.abs(v)).cast("decimal(38,2)"))
    kept = rows.filter(weight > F.lit(KEEP_THRESHOLD).cast(MONEY24))
    return _spread(kept, ["concept"])


def period_tax_summary(documents: DataFrame, lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """The four-month tax declaration: line taxes per name and rate, plus ``Total``, net of credit notes.

    Concepts whose absolute period sums add to 0.01 or less are dropped.
    """
    return declaration_from_sums(period_concept_sums(documents, lines, taxes), dated_documents(documents))


def _party_names(parties: DataFrame, role: str) -> DataFrame:
    w = Window.partitionBy("tenant_id", "document_id").orderBy("id")
    return (parties.filter(F.col("role") == role).withColumn("_n", F.row_number().over(w)).filter("_n = 1")
            .select("tenant_id", "document_id", F.col("razon_social").alias("party_name")))


def _by_party(documents: DataFrame, lines: DataFrame, parties: DataFrame, role: str) -> DataFrame:
    nit_col = "sender_nit" if role == "supplier" else "receiver_nit"
    docs = dated_documents(documents)
    line_totals = _line_total_per_document(lines)
    names = _party_names(parties, role)
    rows = (docs.join(line_totals, ["tenant_id", "document_id"], "left")
            .join(names, ["tenant_id", "document_id"], "left"))
    nit = F.when(F.col(nit_col).isNull() | (F.col(nit_col) == ""), F.lit(NO_NIT)).otherwise(F.col(nit_col))
    name = F.when(F.col("party_name").isNull() | (F.trim(F.col("party_name")) == ""), F.lit(NO_NAME)).otherwise(
        F.col("party_name"))
    sums = (rows.select("tenant_id", nit.alias("nit"), name.alias("name"), "period",
                        (F.coalesce(F.col("amount"), F.lit(0)) * F.col("sign")).alias("amount"))
            .groupBy("tenant_id", "nit", "name", "period").agg(F.sum("amount").alias("amount")))
    return fill_grid(sums, tenant_periods(docs), ["nit", "name"]).select("tenant_id", "nit", "name", "period", "amount")


def purchases_by_supplier(documents: DataFrame, lines: DataFrame, parties: DataFrame) -> DataFrame:
    """Signed line totals per supplier NIT and name and four-month period, gaps filled with 0."""
    return _by_party(documents, lines, parties, "supplier")


def sales_by_customer(documents: DataFrame, lines: DataFrame, parties: DataFrame) -> DataFrame:
    """Signed line totals per customer NIT and name and four-month period, gaps filled with 0."""
    return _by_party(documents, lines, parties, "customer")


def reconcile_reports(purchases: DataFrame, sales: DataFrame, declaration: DataFrame) -> DataFrame:
    """Per tenant and period, compare purchases, sales and the declaration's ``Total`` row."""
    p = purchases.groupBy("tenant_id", "period").agg(F.sum("amount").cast(MONEY24).alias("purchases"))
    s = sales.groupBy("tenant_id", "period").agg(F.sum("amount").cast(MONEY24).alias("sales"))
    t = (declaration.filter(F.col("concept") == "Total")
         .select("tenant_id", "period", F.col("amount").cast(MONEY24).alias("total")))
    out = p.join(s, ["tenant_id", "period"], "full").join(t, ["tenant_id", "period"], "left")
    z = F.lit(0).cast(MONEY24)
    out = out.select("tenant_id", "period", F.coalesce("purchases", z).alias("purchases"),
                     F.coalesce("sales", z).alias("sales"), F.coalesce("total", z).alias("total"))
    return out.withColumn("balanced", (F.col("purchases") == F.col("sales")) & (F.col("sales") == F.col("total")))


def wide(report: DataFrame, index_cols: list[str], column: str = "period", value: str = "amount",
         values: list[str] | None = None) -> DataFrame:
    """Pivot a long report to one column per ``column`` value, sorted; missing cells are 0.

    The distinct values are collected first (a few per tenant) so the pivot needs no
    extra pass to discover them; pass ``values`` when they are known already.
    """
    if values is None:
        values = pivot_values(report, column)
    return (report.groupBy(*index_cols).pivot(column, values).agg(F.first(value)).fillna(0, subset=values))


def pivot_values(report: DataFrame, column: str = "period") -> list[str]:
    """The sorted distinct values of ``column``: the columns of the wide form (none for an empty report)."""
    return sorted(r[0] for r in report.select(column).distinct().collect())
