"""Jobs over the stored ledger: reports, checks, matching and the billing questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facturalake.operators import ledger_checks, load_audit, matching, numbering, questions, reports, third_parties, vat_returns
from facturalake.operators.ledger_model import Ledger
from facturalake.session import scratch_folder
from facturalake.tables import read_table

# The party, period and thresholds the everyday questions ask about.
TOP_NIT = "860555017"
PARTY_NAME_TEXT = "mayorista el trebol"
PRODUCT_TEXT = "arroz"
PRICE_THRESHOLD = "200000.00"
VAT_CODE = "1"
VAT_THRESHOLD = "500000.00"
INC_CODE = "4"
INC_RATE = "0.08"
AMOUNT_THRESHOLD = "1000000.00"


def _ledger(spark: SparkSession, root: str) -> Ledger:
    return Ledger.read(spark, root)


def assign_fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    """Four-month period and report sign of every ledger document."""
    return reports.assign_fiscal_periods(read_table(spark, root, "inv_documents"))


def normalize_batch_status(spark: SparkSession, root: str) -> DataFrame:
    """Recorded load batches with their status folded into the four ledger states."""
    return ledger_checks.normalize_batch_status(read_table(spark, root, "load_batches"))


def line_tax_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger line's taxes per name and per name and rate."""
    return reports.line_tax_breakdown(read_table(spark, root, "inv_taxes"))


def party_index(spark: SparkSession, root: str) -> DataFrame:
    """Per-tenant directory of party names with NIT and role."""
    return ledger_checks.party_index(read_table(spark, root, "inv_parties"))


def period_tax_summary(spark: SparkSession, root: str) -> DataFrame:
    """Four-month tax declaration of the whole ledger, long form."""
    lg = _ledger(spark, root)
    return reports.period_tax_summary(lg.documents, lg.lines, lg.taxes)


def purchases_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Signed purchases per supplier and four-month period."""
    lg = _ledger(spark, root)
    return reports.purchases_by_supplier(lg.documents, lg.lines, lg.parties)


def sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Signed sales per customer and four-month period."""
    lg = _ledger(spark, root)
    return reports.sales_by_customer(lg.documents, lg.lines, lg.parties)


def reconcile_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and period: purchases, sales and the declaration's Total, and whether they agree."""
    lg = _ledger(spark, root)
    return reports.reconcile_reports(
        reports.purchases_by_supplier(lg.documents, lg.lines, lg.parties),
        reports.sales_by_customer(lg.documents, lg.lines, lg.parties),
        reports.period_tax_summary(lg.documents, lg.lines, lg.taxes))


def tenant_ledger_views(spark: SparkSession, root: str) -> DataFrame:
    """Register each tenant's view of each ledger table, and return their row counts."""
    return ledger_checks.tenant_view_counts(spark, _ledger(spark, root), read_table(spark, root, "tenants"))


def ledger_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows that violate each ledger integrity rule to a quarantine table, and count them."""
    v = ledger_checks.integrity_violations(_ledger(spark, root), read_table(spark, root, "tax_schemes"))
    return ledger_checks.integrity_counts(ledger_checks.write_quarantine(v, scratch_folder(spark, "quarantine")))


def latest_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's newest invoice."""
    return questions.latest_invoice(read_table(spark, root, "inv_documents")).drop("lm_total_a_pagar")


def latest_invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Base, tax and payable totals of each tenant's newest invoice."""
    lg = _ledger(spark, root)
    return questions.latest_invoice_totals(lg.documents, lg.lines, lg.taxes)


def top_parties(spark: SparkSession, root: str) -> DataFrame:
    """Top five suppliers per tenant by invoiced payable amount."""
    return questions.top_parties(read_table(spark, root, "inv_documents"), role="supplier", k=5)


def peak_week(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's week with the highest invoiced amount in 2025."""
    return questions.peak_week(read_table(spark, root, "inv_documents"), "2025-01-01", "2026-01-01")


def slowest_products(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's product with the lowest quantity sold in 2024."""
    lg = _ledger(spark, root)
    return questions.slowest_products(lg.documents, lg.lines, k=1, start="2024-01-01", end="2025-01-01")


def documents_by_nit(spark: SparkSession, root: str) -> DataFrame:
    """The 200 newest documents of the most active supplier NIT, per tenant."""
    return questions.documents_by_nit(read_table(spark, root, "inv_documents"), TOP_NIT, role=None, limit=200)


def documents_by_type(spark: SparkSession, root: str) -> DataFrame:
    """All credit and debit notes."""
    return questions.documents_by_type(read_table(spark, root, "inv_documents"), ["credit_note", "debit_note"])


def documents_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Invoices issued in March 2024."""
    return questions.documents_in_period(read_table(spark, root, "inv_documents"), "2024-03-01", "2024-04-01")


def products_above_price(spark: SparkSession, root: str) -> DataFrame:
    """Products sold at a unit price above 200,000."""
    return questions.products_above_price(read_table(spark, root, "inv_lines"), PRICE_THRESHOLD)


def documents_by_party_name(spark: SparkSession, root: str) -> DataFrame:
    """Documents of parties whose legal name contains a text, newest first."""
    lg = _ledger(spark, root)
    return questions.documents_by_party_name(lg.documents, lg.parties, PARTY_NAME_TEXT)


def documents_with_tax(spark: SparkSession, root: str) -> DataFrame:
    """Invoices carrying INC at 8%."""
    lg = _ledger(spark, root)
    return questions.documents_with_tax(lg.documents, lg.taxes, INC_CODE, INC_RATE)


def documents_with_product(spark: SparkSession, root: str) -> DataFrame:
    """Documents with a line describing rice."""
    lg = _ledger(spark, root)
    return questions.documents_with_product(lg.documents, lg.lines, PRODUCT_TEXT)


def base_plus_tax(spark: SparkSession, root: str) -> DataFrame:
    """Summed line base and summed taxes of every document."""
    lg = _ledger(spark, root)
    return questions.base_plus_tax(lg.documents, lg.lines, lg.taxes)


def totals_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and total per customer municipality."""
    lg = _ledger(spark, root)
    return questions.totals_by_city(lg.documents, lg.parties, role="customer")


def tax_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed tax amounts per tax code over each tenant's invoices."""
    lg = _ledger(spark, root)
    return questions.tax_totals(lg.documents, lg.taxes, read_table(spark, root, "tax_schemes"))


def vat_by_direction(spark: SparkSession, root: str) -> DataFrame:
    """VAT collected on sales and deductible on purchases, per tenant."""
    lg = _ledger(spark, root)
    return questions.vat_by_direction(lg.documents, lg.taxes, read_table(spark, root, "tenants"))


def vat_return(spark: SparkSession, root: str) -> DataFrame:
    """VAT return per tenant and four-month period, with credits carried forward."""
    return vat_returns.vat_return(read_table(spark, root, "inv_documents"), read_table(spark, root, "inv_taxes"), read_table(spark, root, "tenants"))


def late_documents_vat(spark: SparkSession, root: str) -> DataFrame:
    """VAT per filing period and period of loading, to correct returns that were filed before late documents came."""
    lg = _ledger(spark, root)
    return vat_returns.late_vat(lg.documents, lg.taxes, read_table(spark, root, "tenants"), lg.batches)


def third_party_annual_report(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, sales, VAT and withholdings per third party and year."""
    lg = _ledger(spark, root)
    return third_parties.annual_report(lg.documents, lg.lines, lg.taxes, read_table(spark, root, "tenants"))


def party_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per tenant and NIT, with the spelling, mail and city used most."""
    return third_parties.party_master(read_table(spark, root, "inv_parties"))


def ledger_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents whose header totals disagree with their lines and taxes."""
    lg = _ledger(spark, root)
    return load_audit.totals_check(lg.documents, lg.lines, lg.taxes)


def ledger_load_parts(spark: SparkSession, root: str) -> DataFrame:
    """What each load batch wrote to each ledger table, and whether it was committed."""
    return load_audit.load_parts(_ledger(spark, root))


def undo_failed_loads(spark: SparkSession, root: str) -> DataFrame:
    """Write a copy of the ledger without the documents of failed batches, and list these for another load."""
    return load_audit.undo_failed_loads(_ledger(spark, root), scratch_folder(spark, "cleaned-ledger"))


def missing_invoice_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Runs of numbers that the tenants' own document series skip."""
    return numbering.missing_numbers(read_table(spark, root, "inv_documents"), read_table(spark, root, "tenants"))


def documents_tax_above(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose VAT exceeds 500,000."""
    lg = _ledger(spark, root)
    return questions.documents_tax_above(lg.documents, lg.taxes, VAT_CODE, VAT_THRESHOLD)


def invoice_count(spark: SparkSession, root: str) -> DataFrame:
    """Invoices in the first quarter of 2025, and invoices above one million, per tenant."""
    return questions.invoice_count(read_table(spark, root, "inv_documents"), read_table(spark, root, "tenants"),
                                   "2025-01-01", "2025-04-01", AMOUNT_THRESHOLD)


def billed_total(spark: SparkSession, root: str) -> DataFrame:
    """Total billed in 2025, per tenant."""
    return questions.billed_total(read_table(spark, root, "inv_documents"), read_table(spark, root, "tenants"),
                                  "2025-01-01", "2026-01-01")


def average_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Average invoice payable amount in May 2026, per tenant."""
    return questions.average_invoice(read_table(spark, root, "inv_documents"), read_table(spark, root, "tenants"),
                                     "2026-05-01", "2026-06-01")


def frequent_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers that invoiced a tenant more than three times."""
    return questions.frequent_suppliers(read_table(spark, root, "inv_documents"), read_table(spark, root, "tenants"), 3)


def match_parties(spark: SparkSession, root: str) -> DataFrame:
    """Five best trigram matches per typed party name."""
    return matching.match_parties(read_table(spark, root, "party_lookups"), read_table(spark, root, "inv_parties"))


def match_parties_approx(spark: SparkSession, root: str) -> DataFrame:
    """Five best trigram matches per typed party name, through prefix filtering."""
    return matching.match_parties_approx(read_table(spark, root, "party_lookups"),
                                         read_table(spark, root, "inv_parties"))


def match_parties_approx_recall(spark: SparkSession, root: str) -> DataFrame:
    """Share of the exact party matches that the approximate matcher finds, per tenth of the score."""
    return matching.recall_by_score(match_parties(spark, root), match_parties_approx(spark, root))


def documents_by_fuzzy_party(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the best-matching party of each typed name scoring at least 0.30."""
    return matching.documents_by_fuzzy_party(read_table(spark, root, "party_lookups"),
                                             read_table(spark, root, "inv_parties"),
                                             read_table(spark, root, "inv_documents"))


def resolve_tax_terms(spark: SparkSession, root: str) -> DataFrame:
    """Typed tax names or codes resolved to a catalogue code and name."""
    return matching.resolve_tax_terms(read_table(spark, root, "tax_terms"), read_table(spark, root, "tax_schemes"))


def totals_by_period_phrase(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and total in the range of each Spanish period phrase."""
    return matching.totals_by_period_phrase(read_table(spark, root, "period_requests"),
                                            read_table(spark, root, "inv_documents"))


def export_ledger_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write line detail, declaration, purchases and sales for every tenant; return the manifest.

    Reports go to a fresh folder under the session's checkpoint folder, one folder per
    report partitioned by tenant.
    """
    import uuid

    from facturalake.operators import exports
    from facturalake.session import ensure_checkpoint_dir

    lg = _ledger(spark, root)
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledger-reports-{uuid.uuid4().hex}"
    return exports.export_ledger_reports(lg, read_table(spark, root, "tenants"), folder)


def answer_business_questions(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen everyday billing questions answered per tenant, each through its query."""
    from facturalake.operators import exports

    lg = _ledger(spark, root)
    tenants = read_table(spark, root, "tenants")
    return exports.answer_questions(lg, tenants, exports.question_battery(lg, tenants))
