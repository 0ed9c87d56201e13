"""Report exports and the per-tenant battery of billing questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturalake.operators import questions as Q, reports
from facturalake.operators.ledger_model import Ledger

REPORTS = ("line_detail", "declaration", "purchases", "sales")


def ledger_reports(lg: Ledger) -> dict[str, DataFrame]:
    """The reports of the whole ledger: line detail long, the summaries wide by period; those without rows are left out."""
    declaration = reports.period_tax_summary(lg.documents, lg.lines, lg.taxes)
    purchases = reports.purchases_by_supplier(lg.documents, lg.lines, lg.parties)
    sales = reports.sales_by_customer(lg.documents, lg.lines, lg.parties)
    summaries = {"declaration": (declaration, ["tenant_id", "concept"]), "purchases": (purchases, ["tenant_id", "nit", "name"]),
                 "sales": (sales, ["tenant_id", "nit", "name"])}
    found = {name: (long_form, index, reports.pivot_values(long_form)) for name, (long_form, index) in summaries.items()}
    return {"line_detail": lg.lines} | {
        name: reports.wide(long_form, index, values=periods) for name, (long_form, index, periods) in found.items() if periods}


def export_ledger_reports(lg: Ledger, tenants: DataFrame, folder: str) -> DataFrame:
    """Write each report to ``folder/<report>`` partitioned by tenant; return row counts per tenant.

    Summaries with no rows for a tenant write nothing for it and count 0.
    """
    ids = tenants.select(F.col("id").alias("tenant_id"))
    manifest, found = None, ledger_reports(lg)
    for name in REPORTS:
        written = found.get(name, tenants.limit(0).select(F.col("id").alias("tenant_id")))
        if name in found and not written.isEmpty():
            path = f"{folder.rstrip('/')}/{name}"
            written.write.mode("errorifexists").partitionBy("tenant_id").parquet(path)
            written = written.sparkSession.read.parquet(path)
        counts = written.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("row_count"))
        part = ids.join(counts, "tenant_id", "left").select(
            "tenant_id", F.lit(name).alias("report"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def export_folder_reports(lg: Ledger, declaration: DataFrame, folder: str) -> list[str]:
    """Write one folder's reports under ``folder``: line detail, then the declaration, purchases and
    sales pivoted wide by period.  A summary with no rows is not written.  Returns the names written.
    """
    summaries = {
        "declaration": (declaration, ["tenant_id", "concept"]),
        "purchases": (reports.purchases_by_supplier(lg.documents, lg.lines, lg.parties), ["tenant_id", "nit", "name"]),
        "sales": (reports.sales_by_customer(lg.documents, lg.lines, lg.parties), ["tenant_id", "nit", "name"]),
    }
    lg.lines.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/line_detail")
    written = ["line_detail"]
    for name, (long_form, index) in summaries.items():
        periods = reports.pivot_values(long_form)
        if not periods:
            continue
        reports.wide(long_form, index, values=periods).write.mode("errorifexists").parquet(
            f"{folder.rstrip('/')}/{name}")
        written.append(name)
    return written


# The fixed battery of everyday billing questions, in order, with the query answering each.
QUESTIONS = [
    ("Invoices with withholding at source", "documents_with_tax"),
    ("Invoices whose VAT exceeds 500,000", "documents_tax_above"),
    ("Invoices with INC at 8%", "documents_with_tax"),
    ("Invoices issued in the first quarter of 2025", "invoice_count"),
    ("Invoices of March 2024", "documents_in_period"),
    ("Week with the highest billing in 2025", "peak_week"),
    ("Suppliers that invoiced more than three times", "frequent_suppliers"),
    ("All documents of NIT 860555017", "documents_by_nit"),
    ("Supplier with the highest invoiced total", "top_parties"),
    ("Products with a unit price above 200,000", "products_above_price"),
    ("Documents with a line describing rice", "documents_with_product"),
    ("Product with the lowest turnover in 2024", "slowest_products"),
    ("Total billed in 2025", "billed_total"),
    ("Invoices with a payable amount above one million", "invoice_count"),
    ("Average invoice amount in the last month (May 2026)", "average_invoice"),
]


def question_battery(lg: Ledger, tenants: DataFrame) -> list[DataFrame]:
    """The answer rows of each question, in ``QUESTIONS`` order, each with ``tenant_id``."""
    d = lg.documents
    return [
        Q.documents_with_tax(d, lg.taxes, "6"),
        Q.documents_tax_above(d, lg.taxes, "1", "500000.00"),
        Q.documents_with_tax(d, lg.taxes, "4", "0.08"),
        Q.invoice_count(d, tenants, "2025-01-01", "2025-04-01", "1000000.00").select("tenant_id", "in_period"),
        Q.documents_in_period(d, "2024-03-01", "2024-04-01"),
        Q.peak_week(d, "2025-01-01", "2026-01-01"),
        Q.frequent_suppliers(d, tenants, 3),
        Q.documents_by_nit(d, "860555017", limit=None),
        Q.top_parties(d, "supplier", k=1),
        Q.products_above_price(lg.lines, "200000.00"),
        Q.documents_with_product(d, lg.lines, "arroz"),
        Q.slowest_products(d, lg.lines, 1, "2024-01-01", "2025-01-01"),
        Q.billed_total(d, tenants, "2025-01-01", "2026-01-01"),
        Q.invoice_count(d, tenants, "2025-01-01", "2025-04-01", "1000000.00").select("tenant_id", "above"),
        Q.average_invoice(d, tenants, "2026-05-01", "2026-06-01"),
    ]


def answer_questions(lg: Ledger, tenants: DataFrame, answers: list[DataFrame]) -> DataFrame:
    """Every answer row of every (tenant, question) as JSON, with the query used.

    A question without an answer has one row whose ``answer`` is null.
    """
    ids = tenants.select(F.col("id").alias("tenant_id"))
    out = None
    for no, ((text, query), ans) in enumerate(zip(QUESTIONS, answers), start=1):
        rows = ans.select("tenant_id", F.to_json(F.struct(*[F.col(c) for c in ans.columns if c != "tenant_id"])).alias("answer"))
        part = ids.join(rows, "tenant_id", "left").select(
            "tenant_id", F.lit(no).alias("question_no"), F.lit(text).alias("question"), F.lit(query).alias("query"), "answer")
        out = part if out is None else out.unionByName(part)
    return out
