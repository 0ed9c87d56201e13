"""Load invoice files into a batch-committed ledger store, resumable after a stop.

One call loads one batch: a folder upload, or one trigger of continuous ingestion.  The
batch is written in parts, each recorded as finished once written in full:

1. ``records``: a row for every payload, with the nested record of its document, extracted once;
2. ``payload_outcomes``: the outcome of every payload (loaded, duplicate, already
   loaded, rejected with its reason) and ``rejects``, the payloads set aside;
3. ``loaded_records``: the records of the loaded documents;
4. the ledger tables ``inv_documents``, ``inv_parties``, ``inv_lines``, ``inv_taxes``;
5. ``period_tax_deltas``: the batch's contribution to the four-month declaration,
   already summed per (tenant, concept, period);
6. ``load_batches``: one row per tenant with the counts and the final status ``done``.

Then the batch commits; until it does, none of its rows is visible to readers of the
store.  Rerunning a batch that stopped skips its finished parts and redoes the rest.
Decisions depend only on the batch's files and on committed batches, and row ids derive
from (tenant, payload name), so the rewritten parts equal those of an uninterrupted run.
Staged parts are also where lineage is cut: later parts read them back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.operators import ledger_rows, reports
from facturalake.operators.dedup import dedup_documents, load_new_documents as new_or_existing
from facturalake.operators.ledger_rows import stable_id
from facturalake.plans import ingest
from facturalake.plans.folder_run import extracted_payloads, extracted_run
from facturalake.session import write_and_read
from facturalake.sources.ledger_store import LedgerStore

DOCUMENT_KEY_COLS = ("tenant_id", "id", "cufe", "cude", "sender_nit", "document_type", "document_id")


def run_key(files: DataFrame) -> int:
    """A batch number derived from the file listing (tenant, path, time, length), independent of order.

    Rerunning the same upload therefore resumes (or finds committed) the same batch.  Only
    two numbers reach the driver: the sum of per-file hashes and the file count.
    """
    h = F.xxhash64("tenant_id", "path", "modification_time", "length").cast("decimal(38,0)")
    row = files.agg(F.sum(h).alias("s"), F.count(F.lit(1)).alias("n")).first()
    digest = hashlib.sha256(f"{row['s']}|{row['n']}".encode()).digest()
    return int.from_bytes(digest[:8], "big") & ledger_rows.POSITIVE


def stored_documents(store: LedgerStore, base_documents: DataFrame | None) -> DataFrame | None:
    """Ledger documents already stored: an existing ledger plus the store's committed batches."""
    parts = [d.select(*DOCUMENT_KEY_COLS) for d in (base_documents, store.read("inv_documents")) if d is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_rows(outcomes: DataFrame, batch: int) -> DataFrame:
    """One ``load_batches`` row per tenant of the batch, with its counts and final state."""
    summary = ingest.batch_summary(outcomes, status="done")
    return summary.select(
        tenant_batch_id(batch).alias("id"), "tenant_id",
        F.lit(f"batch-{batch}").alias("filename"), "status", F.current_timestamp().alias("created_at"),
        "found", "loaded", "duplicates", "rejected")


def tenant_batch_id(batch: int) -> Column:
    """The ledger ``batch_id`` of a tenant's documents in batch ``batch`` (and its ``load_batches`` id)."""
    return stable_id(F.lit(batch), F.col("tenant_id"))


def declaration_sums(records: DataFrame) -> DataFrame:
    """Declaration sums per (tenant, concept, period) of ``records``: line taxes other than
    withholdings, and line totals, credit notes negative."""
    taxes = ledger_rows.tax_rows(records, with_flags=True).filter(~F.col("is_withholding")).drop("is_withholding")
    return reports.period_concept_sums(ledger_rows.document_rows(records, F.lit(0)), ledger_rows.line_rows(records),
                                       taxes)


def load_batch(files: DataFrame, type_map: DataFrame, store: LedgerStore, batch: int,
               base_documents: DataFrame | None = None, arrival_order: bool = False) -> DataFrame:
    """Load ``files`` as batch ``batch`` of ``store`` and return the outcome of every payload.

    ``base_documents`` is a ledger documents table loaded before the store existed.  With
    ``arrival_order`` payloads count one by one by modification time and name, and the documents
    that earlier batches loaded count as arrived before (see ``ingest.arrival_outcomes``).
    """
    if store.is_committed(batch):
        return store.read_part(batch, "payload_outcomes")
    done = store.finished_parts(batch)
    if not {"records", "payload_outcomes", "rejects", "loaded_records"} <= done:
        if "records" not in done:
            store.write_part(batch, "records", extracted_payloads(files, type_map))
        run = extracted_run(store.read_part(batch, "records"))
        if "payload_outcomes" not in done:
            stored = stored_documents(store, base_documents)
            if arrival_order:
                earlier = store.read("payload_outcomes")
                outcomes = ingest.arrival_outcomes(run, stored, None if earlier is None else earlier.where("outcome = 'loaded'"))
            else:
                outcomes = ingest.payload_outcomes(run, stored)
            store.write_part(batch, "payload_outcomes", outcomes)
        outcomes = store.read_part(batch, "payload_outcomes")
        if "rejects" not in done:
            store.write_part(batch, "rejects", outcomes.filter(F.col("outcome") != "loaded").select(
                "tenant_id", "source_name", "file_id", "modification_time", "outcome", "reason", "detail"))
        if "loaded_records" not in done:
            store.write_part(batch, "loaded_records", ingest.loaded_records(run, outcomes))
    outcomes = store.read_part(batch, "payload_outcomes")
    write_ledger_parts(store, batch, outcomes)
    return outcomes


def write_ledger_parts(store: LedgerStore, batch: int, outcomes: DataFrame) -> None:
    """Write the ledger tables of the batch's loaded records, leaving out finished ones, and commit the batch."""
    done, records = store.finished_parts(batch), store.read_part(batch, "loaded_records")
    builders = {
        "inv_documents": lambda: ledger_rows.document_rows(records, tenant_batch_id(batch)),
        "inv_parties": lambda: ledger_rows.party_rows(records),
        "inv_lines": lambda: ledger_rows.line_rows(records),
        "inv_taxes": lambda: ledger_rows.tax_rows(records),
        "period_tax_deltas": lambda: declaration_sums(records),
        "load_batches": lambda: batch_rows(outcomes, batch),
    }
    for name, build in builders.items():
        if name not in done:
            store.write_part(batch, name, build())
    store.commit(batch)


def append_new_documents(records: DataFrame, store: LedgerStore, batch: int, base_documents: DataFrame | None = None) -> DataFrame:
    """Append the documents of ``records`` that the ledger lacks as batch ``batch``, and return each one's status.

    The status is the one found before the append. A batch that is already committed is not written
    again; its documents are then ``existing``.
    """
    if "records" not in store.finished_parts(batch):
        store.write_part(batch, "records", records)
    records = store.read_part(batch, "records")
    statuses = new_or_existing(dedup_documents(records), stored_documents(store, base_documents))
    statuses = write_and_read(statuses, "document-statuses")
    if not store.is_committed(batch):
        new = statuses.filter(F.col("status") == "new").select("tenant_id", "source_name")
        if "loaded_records" not in store.finished_parts(batch):
            store.write_part(batch, "loaded_records", records.join(new, ["tenant_id", "source_name"], "left_semi"))
        outcome = (F.when(F.col("status") == "new", F.lit("loaded"))
                   .when(F.col("status") == "existing", F.lit("already_loaded")).otherwise(F.lit(ingest.REJECTED)))
        write_ledger_parts(store, batch, statuses.select("tenant_id", outcome.alias("outcome")))
    return statuses


def committed_declaration(store: LedgerStore) -> DataFrame | None:
    """The four-month declaration of every document the store's committed batches loaded.

    Reads only the per-batch sums, a few rows per tenant, period and batch.
    """
    deltas = store.read("period_tax_deltas")
    return None if deltas is None else reports.declaration_from_sums(deltas.drop("load_batch"))
