"""Jobs over a folder of invoice files: payloads, extraction, deduplication and run outcomes.

Each job runs the same staged plan (scan, expand, repair, parse once) over the
``invoice_files`` table and projects what it reports.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturalake.functions.amounts import parse_amount, to_money
from facturalake.functions.dates import parse_issue_date, parse_issue_time
from facturalake.functions.tax import percent_to_rate, tax_code_digits
from facturalake.operators import dedup, documents as D, exports, ledger_rows, notes, reports, revisions
from facturalake.operators.ledger_model import Ledger
from facturalake.plans import ingest, ledger_copy, ledger_load
from facturalake.plans.folder_run import FolderRun, extracted_payloads, extracted_run, prepare_run
from facturalake.plans_common import IDENTITY_COLS
from facturalake.session import scratch_folder, write_and_read
from facturalake.sources import files as S
from facturalake.sources.ledger_store import LedgerStore
from facturalake.sources.payloads import sanitize_payloads
from facturalake.sources.upload_folders import read_upload_folders
from facturalake.tables import read_table

logger = logging.getLogger(__name__)

PAYABLE_ELEMENT = r"<(?:[A-Za-z_][A-Za-z0-9._-]*:)?PayableAmount(?:\s[^>]*)?>([^<]*)</"


def _run(spark: SparkSession, root: str, materialize: bool = False) -> FolderRun:
    """The folder's run; with ``materialize`` its records are written once, and its parsed documents are not kept."""
    files, type_map = read_table(spark, root, "invoice_files"), read_table(spark, root, "document_type_map")
    if materialize:
        return extracted_run(write_and_read(extracted_payloads(files, type_map), "records"))
    return prepare_run(files, type_map)


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return D.kept_documents(_run(spark, root).parsed)


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Invoice files and archives ingestion must read, with their kind and size."""
    return S.scan_files(read_table(spark, root, "invoice_files")).select(
        "file_id", "tenant_id", "source_name", "kind", "length")


def expand_archives(spark: SparkSession, root: str) -> DataFrame:
    """XML payloads of loose files and nested ZIP members, with unreadable and too-deep archives marked."""
    scanned = S.scan_files(read_table(spark, root, "invoice_files"))
    return S.expand_archives(scanned).select("file_id", "tenant_id", "source_name", "depth", "status", "bytes")


def sanitize_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Repaired payload text and whether repair changed it."""
    scanned = S.scan_files(read_table(spark, root, "invoice_files"))
    ok = S.expand_archives(scanned).filter(F.col("status") == "ok")
    return sanitize_payloads(ok).select("tenant_id", "source_name", "xml", "changed")


def route_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Kind of UBL document each payload holds."""
    scanned = S.scan_files(read_table(spark, root, "invoice_files"))
    ok = S.expand_archives(scanned).filter(F.col("status") == "ok")
    return sanitize_payloads(ok).select("tenant_id", "source_name", "root_kind")


def unwrap_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Wrapped document kind, envelope NITs and inner number of every well-formed envelope."""
    parsed = _run(spark, root).parsed.filter(F.col("env_ok"))
    sender, receiver = D.envelope_nits()
    kind = F.when(F.col("doc_kind").isin("Invoice", "CreditNote", "DebitNote"), F.col("doc_kind")).otherwise(
        F.lit("unsupported"))
    return parsed.select("tenant_id", "source_name", kind.alias("inner_root_kind"), sender.alias("sender_nit"),
                         receiver.alias("receiver_nit"), D.text_at(F.col("doc"), "ID").alias("inner_number"))


def parse_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed payload with lines, as one parsed document."""
    kept = _kept(spark, root)
    return kept.select("tenant_id", "source_name", D.text_at(F.col("doc"), "ID").alias("doc_number"),
                       F.col("doc_kind").alias("root_kind"),
                       parse_issue_date(D.text_at(F.col("doc"), "IssueDate")).alias("issue_date"),
                       F.col("line_count").cast("int").alias("line_count"),
                       D.block_payable().alias("payable"))


def normalize_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every PayableAmount text of the parsed documents, read as an exact decimal."""
    kept = _kept(spark, root)
    raw = kept.select("tenant_id", "source_name",
                      F.posexplode(F.regexp_extract_all(F.col("doc_xml"), F.lit(PAYABLE_ELEMENT), 1)).alias("pos", "raw"))
    return raw.select("tenant_id", "source_name", (F.col("pos") + 1).cast("int").alias("ordinal"), "raw",
                      to_money(parse_amount(F.col("raw"))).alias("amount"))


def normalize_tax_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every TaxSubtotal's raw scheme code and percent, normalised to a digit code and a fractional rate."""
    kept = _kept(spark, root)
    line_taxes = F.flatten(F.transform(D.document_lines(F.col("doc")), lambda ln: D.tax_rows_of(ln)))
    rows = kept.select("tenant_id", "source_name",
                       F.posexplode(F.concat(D.tax_rows_of(F.col("doc")), line_taxes)).alias("pos", "t"))
    return rows.select("tenant_id", "source_name", (F.col("pos") + 1).cast("int").alias("ordinal"),
                       F.col("t.raw_code").alias("raw_code"), tax_code_digits(F.col("t.raw_code")).alias("code"),
                       F.col("t.raw_percent").alias("raw_percent"),
                       percent_to_rate(F.col("t.raw_percent")).alias("rate"))


def normalize_issue_times(spark: SparkSession, root: str) -> DataFrame:
    """Issue date and time texts of every parsed document, as a date and a zone-free clock time."""
    kept = _kept(spark, root)
    staged = kept.select("tenant_id", "source_name", D.text_at(F.col("doc"), "IssueDate").alias("raw_date"),
                         D.text_at(F.col("doc"), "IssueTime").alias("raw_time"))
    return staged.select("tenant_id", "source_name", "raw_date", "raw_time",
                         parse_issue_date(F.col("raw_date")).alias("issue_date"),
                         parse_issue_time(F.col("raw_time")).alias("issue_time"))


def extract_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header fields of every parsed document."""
    return D.extract_headers(_kept(spark, root))


def extract_parties(spark: SparkSession, root: str) -> DataFrame:
    """Supplier and customer of every parsed document."""
    return D.extract_parties(_kept(spark, root))


def extract_fiscal_ids(spark: SparkSession, root: str) -> DataFrame:
    """CUFE and CUDE of every parsed document."""
    return D.extract_fiscal_ids(_kept(spark, root))


def extract_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monetary totals of every parsed document."""
    return D.extract_totals(_kept(spark, root))


def extract_header_taxes(spark: SparkSession, root: str) -> DataFrame:
    """Document-level taxes and withholdings, one row per name, code, rate and kind."""
    kept = _kept(spark, root)
    return kept.select("tenant_id", "source_name", F.inline(D.header_tax_column())).select(
        "tenant_id", "source_name", "tax_name", "tax_code", "tax_rate", "is_withholding", "tax_amount")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).records


def extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every parsed document."""
    return _records(spark, root).select("tenant_id", "source_name", F.inline("lines")).select(
        "tenant_id", "source_name", "line_no", "sku", "product", "quantity", "unit_price", "base", "discount")


def line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each line's base plus its own taxes minus its discount."""
    return _records(spark, root).select("tenant_id", "source_name", F.inline("lines")).select(
        "tenant_id", "source_name", "line_no", "total")


def flat_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line detail with header, parties, totals and fiscal ids repeated on each line."""
    rec = _records(spark, root)
    return rec.select("tenant_id", "source_name", "doc_number", "issue_date", "doc_type", "sender_nit",
                      "receiver_nit", F.col("supplier.legal_name").alias("supplier_name"),
                      F.col("customer.legal_name").alias("customer_name"), "cufe", "cude",
                      F.col("totals.payable").alias("payable"), F.inline("lines")).select(
        "tenant_id", "source_name", "line_no", "doc_number", "issue_date", "doc_type", "sender_nit", "receiver_nit",
        "supplier_name", "customer_name", "cufe", "cude", "payable", "product", "quantity", "base", "total")


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ledger type of every parsed document."""
    return _records(spark, root).select("tenant_id", "source_name", "doc_type")


def merge_tax_levels(spark: SparkSession, root: str) -> DataFrame:
    """Line and document-level taxes merged so each tax counts once."""
    return _records(spark, root).select("tenant_id", "source_name", F.inline("taxes")).select(
        "tenant_id", "source_name", "line_no", "tax_name", "tax_code", "tax_rate", "tax_amount", "is_withholding")


def dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """In-run duplicates by fiscal identity; the smallest payload name survives."""
    out = dedup.dedup_documents(_records(spark, root))
    return out.select("tenant_id", "source_name", "identity_kind", "kept", "kept_source")


def invoices_net_of_notes(spark: SparkSession, root: str) -> DataFrame:
    """What each invoice that the folder's credit and debit notes cite is still worth."""
    needed = _records(spark, root).select(*IDENTITY_COLS, "source_name", "doc_type", "cufe", "cited_cufe", "totals")  # without lines and taxes
    records = write_and_read(dedup.dedup_documents(needed).where("kept"), "kept-records")
    return notes.invoices_net_of_notes(records, read_table(spark, root, "inv_documents"))


def load_new_documents(spark: SparkSession, root: str, store: LedgerStore | None = None) -> DataFrame:
    """Append the incoming documents that the ledger lacks, and tell for each kept one whether it was new.

    They go to ``store``, by default a new one under the checkpoint folder. Loading the same files
    into the same store again adds nothing.
    """
    store = store or LedgerStore(spark, scratch_folder(spark, "ledger"))
    batch = ledger_load.run_key(read_table(spark, root, "invoice_files"))
    return ledger_load.append_new_documents(_run(spark, root, materialize=True).records, store, batch, read_table(spark, root, "inv_documents"))


def resolve_dedup_chains(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent loaded, duplicate or already-loaded outcome when keys chain."""
    return dedup.resolve_dedup_chains(_records(spark, root), read_table(spark, root, "inv_documents"))


def _outcomes(spark: SparkSession, root: str) -> tuple[FolderRun, DataFrame]:
    run = _run(spark, root, materialize=True)
    return run, ingest.payload_outcomes(run, read_table(spark, root, "inv_documents"))


def load_folder(spark: SparkSession, root: str, store: LedgerStore | None = None) -> tuple[LedgerStore, DataFrame]:
    """Load the folder's files into ``store`` (a new store under the checkpoint folder by default).

    The stored ``inv_documents`` table is the ledger loaded before; the store receives the
    new rows, committed as one batch numbered after the file listing.
    """
    store = store or LedgerStore(spark, scratch_folder(spark, "ledger"))
    files = read_table(spark, root, "invoice_files")
    outcomes = ledger_load.load_batch(files, read_table(spark, root, "document_type_map"), store,
                                      ledger_load.run_key(files), read_table(spark, root, "inv_documents"))
    return store, outcomes


def ingest_invoice_folder(spark: SparkSession, root: str) -> DataFrame:
    """Load the upload folder into the ledger and return the outcome of every payload and unusable archive."""
    _, outcomes = load_folder(spark, root)
    return outcomes.select("tenant_id", "source_name", "outcome")


def upload_folder_accounting(spark: SparkSession, uploads: str, type_map: DataFrame, stored: DataFrame, store: LedgerStore | None = None) -> DataFrame:
    """Load the upload folders below ``uploads``, one for each tenant, and account for every file in them.

    Each file has one row with the number of its payloads and what became of them: the file itself, members of
    its archives, and archives that cannot be used. Other files, and archives without anything to read, have none.
    """
    store = store or LedgerStore(spark, scratch_folder(spark, "ledger"))
    listed = read_upload_folders(spark, uploads, content=False)
    outcomes = ledger_load.load_batch(read_upload_folders(spark, uploads), type_map, store, ledger_load.run_key(listed), stored)
    kinds = {"loaded": ["loaded"], "duplicates": ["duplicate", "already_loaded"], "rejected": ["rejected"]}
    counts = outcomes.groupBy("file_id").agg(F.count(F.lit(1)).alias("payloads"), *[F.count_if(F.col("outcome").isin(k)).alias(n) for n, k in kinds.items()])
    return listed.join(counts, "file_id", "left").select(
        "tenant_id", "path", "length", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("payloads", *kinds)])


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Every payload or archive not loaded, with its reason, as quarantined by the load."""
    store, _ = load_folder(spark, root)
    return store.read("rejects").select("tenant_id", "source_name", "reason", "detail")


def batch_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """The batch rows the load appended: one per tenant with the run's counts and final state."""
    store, _ = load_folder(spark, root)
    return store.read("load_batches").select("tenant_id", "status", "found", "loaded", "duplicates", "rejected")


def ledger_tables(spark: SparkSession, root: str) -> DataFrame:
    """Party, line and tax rows the load wrote for each document, counted from the written tables."""
    store, _ = load_folder(spark, root)

    def per_document(name: str, alias: str) -> DataFrame:
        return store.read(name).groupBy("tenant_id", "document_id").agg(
            F.count(F.lit(1)).cast("int").alias(alias))

    docs = store.read("inv_documents").select("tenant_id", F.col("id").alias("document_id"),
                                              F.col("file_name").alias("source_name"))
    out = docs
    for name, alias in (("inv_parties", "party_rows"), ("inv_lines", "line_rows"), ("inv_taxes", "tax_rows")):
        out = out.join(per_document(name, alias), ["tenant_id", "document_id"], "left")
    zero = F.lit(0).cast("int")
    return out.select("tenant_id", "source_name", F.coalesce("party_rows", zero).alias("party_rows"),
                      F.coalesce("line_rows", zero).alias("line_rows"), F.coalesce("tax_rows", zero).alias("tax_rows"))


def ledger_write_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Load the folder into a copy of the ledger, and compare what storage gives back with the documents that went in.

    Fails when a row that the ledger held before has changed in the copy, which lies in a new folder under the checkpoint folder.
    """
    run, outcomes = _outcomes(spark, root)
    records = write_and_read(ingest.loaded_records(run, outcomes), "loaded-records")
    batch = ledger_load.tenant_batch_id(ledger_load.run_key(read_table(spark, root, "invoice_files")))
    stored = Ledger.read(spark, root)
    copy = ledger_copy.append_to_copy(stored, records, batch, scratch_folder(spark, "ledger-copy"))
    if changed := ledger_copy.changed_tables(stored, copy, records):
        raise RuntimeError(f"the load changed earlier rows of {', '.join(changed)}")
    return ledger_copy.verify_documents(copy, records)


def folder_ledger(run: FolderRun) -> tuple[Ledger, DataFrame]:
    """Ledger-shaped tables of the documents one folder would load, ignoring the stored ledger,
    and those documents' records (written once and read back)."""
    outcomes = ingest.payload_outcomes(run, None)
    recs = write_and_read(ingest.loaded_records(run, outcomes), "folder-records")
    spark = recs.sparkSession
    empty_batches = spark.createDataFrame([], "id bigint, tenant_id string, filename string, status string")
    return ledger_rows.ledger_from_records(recs, empty_batches, F.lit(0)), recs


def export_folder_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write line detail, declaration, purchases and sales of the folder's documents, one folder each,
    without touching the ledger; return the declaration in long form.

    The job's signature names no output folder, so the reports go to a new folder under
    the checkpoint folder.
    """
    lg, recs = folder_ledger(_run(spark, root, materialize=True))
    declaration = reports.declaration_from_sums(ledger_load.declaration_sums(recs))
    exports.export_folder_reports(lg, declaration, scratch_folder(spark, "folder-reports"))
    return declaration


def _arrived_records(spark: SparkSession, root: str, run: FolderRun | None = None) -> DataFrame:
    """Records of the folder's documents that are new or in the ledger already: those that may revise stored ones."""
    run = run or _run(spark, root, materialize=True)
    outcomes = ingest.payload_outcomes(run, read_table(spark, root, "inv_documents"))
    arrived = outcomes.filter(F.col("outcome").isin("loaded", "already_loaded")).select("tenant_id", "source_name")
    return write_and_read(run.records.join(arrived, ["tenant_id", "source_name"], "left_semi"), "revisions")


def preview_document_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What the folder's documents would change in stored ones, field by field; nothing is written to the ledger."""
    run = _run(spark, root)
    # Of the lines only their number is compared, and parsing has counted them.
    headers = run.records.select(
        *IDENTITY_COLS, "source_name", "file_id", "modification_time", "doc_number", "doc_type", "cufe", "cude", "sender_nit", "receiver_nit",
        "issue_date", "totals", F.array_repeat(F.lit(True), F.col("line_count")).alias("lines"))
    run = replace(run, records=write_and_read(headers, "headers"))
    return revisions.preview_revisions(Ledger.read(spark, root), _arrived_records(spark, root, run))


def upsert_revised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger in which incoming revisions replace stored documents with the same key, and list its documents.

    The merged ledger goes to a new folder under the checkpoint folder, with the ids of the replaced
    documents beside it in ``replaced_documents``; their number is logged.
    """
    revised = _arrived_records(spark, root)
    folder = scratch_folder(spark, "merged-ledger")
    merged, incoming = write_merged_ledger(Ledger.read(spark, root), revised, folder)
    counts = merged.lines.groupBy("tenant_id", F.col("document_id").alias("id")).agg(F.count(F.lit(1)).alias("line_count"))
    docs = (merged.documents.join(incoming.withColumn("origin", F.lit("incoming")), ["tenant_id", "id"], "left")
            .join(counts, ["tenant_id", "id"], "left"))
    return docs.select("tenant_id", "sender_nit", F.col("document_type").alias("doc_type"),
                       F.col("document_id").alias("doc_number"),
                       F.coalesce(F.col("origin"), F.lit("ledger")).alias("origin"),
                       F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"))


def write_merged_ledger(stored: Ledger, revised: DataFrame, folder: str) -> tuple[Ledger, DataFrame]:
    """Merge the records ``revised`` into ``stored`` and write the result to ``folder``.

    Returns the written ledger and the (tenant_id, id) of the documents that came in.
    """
    spark = revised.sparkSession
    latest = revisions.latest_revisions(revised)
    new_rows = ledger_rows.ledger_from_records(latest, stored.batches, F.lit(0))
    keys = latest.select("tenant_id", ledger_rows.stable_id(F.col("tenant_id"), F.col("source_name")).alias("id"),
                         *revisions.REVISION_KEY[1:])
    merged, replaced = revisions.upsert_documents(stored, new_rows, keys)
    merged.write(folder)
    replaced.write.parquet(f"{folder}/replaced_documents.parquet")
    logger.info("%d stored documents replaced in %s", read_table(spark, folder, "replaced_documents").count(), folder)
    return Ledger.read(spark, folder), keys.select("tenant_id", "id")


def consolidate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line detail of the folder run and of the stored ledger in one wide table, a column per tax and rate."""
    from facturalake.operators import consolidation

    recs = write_and_read(_records(spark, root).select("tenant_id", "source_name", "lines"), "line-records")  # read three times
    folder_lines = recs.select("tenant_id", "source_name", F.posexplode("lines").alias("place", "line")).select(
        "tenant_id", "source_name", F.col("place").cast("bigint").alias("line_id"), "line.*").select(
        F.lit("folder").alias("origin"), "tenant_id", F.col("source_name").alias("document"), "line_id", "line_no", "product",
        "quantity", "base", "total", "taxes")
    folder_taxes = folder_lines.select("origin", "tenant_id", "document", "line_id", F.inline("taxes")).filter(
        ~F.col("is_withholding"))
    stored = Ledger.read(spark, root)
    ledger_lines = stored.lines.select(
        F.lit("ledger").alias("origin"), "tenant_id", F.col("document_id").cast("string").alias("document"),
        "line_no", F.col("producto").alias("product"), F.col("cantidad").alias("quantity"), "base", "total",
        F.col("id").alias("line_id"))
    ledger_taxes = (stored.taxes.filter(F.col("line_id").isNotNull())
                    .join(ledger_lines.select("tenant_id", "line_id", "origin", "document"),
                          ["tenant_id", "line_id"]))
    return consolidation.consolidate(
        [(folder_lines.drop("taxes"), folder_taxes), (ledger_lines, ledger_taxes)])
