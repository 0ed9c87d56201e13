"""Outcome of every payload of a run: loaded, duplicate, already loaded or rejected (with a reason)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.operators.dedup import dedup_documents, first_come, incoming_keys, match_ledger
from facturalake.plans.folder_run import FolderRun, identity_text
from facturalake.plans_common import IDENTITY_COLS
from facturalake.session import write_and_read

REJECTED = "rejected"


def _reject_rows(run: FolderRun) -> DataFrame:
    """Archives and payloads set aside before deduplication, with their reason."""
    archives = run.payloads.filter(F.col("status") != "ok").select(
        "tenant_id", "source_name", "file_id", "modification_time", F.col("status").alias("reason"),
        F.concat(F.lit("archive "), F.col("status"), F.lit(" at level "), F.col("depth").cast("string")).alias("detail"))
    parsed = run.parsed.select(
        "tenant_id", "source_name", "file_id", "modification_time", "parse_status", "line_count", "root_kind",
        "doc_kind", "doc_number")
    reason = (F.when(F.col("parse_status") != "parsed", F.col("parse_status"))
              .when(F.col("doc_number").isNull(), F.lit("missing_number"))
              .when(F.col("line_count") == 0, F.lit("no_lines")))
    detail = F.concat_ws(" ", F.lit("root"), F.col("root_kind"), F.lit("document"), F.coalesce("doc_kind", F.lit("-")))
    rejected = parsed.select("tenant_id", "source_name", "file_id", "modification_time", reason.alias("reason"),
                             detail.alias("detail")).filter(F.col("reason").isNotNull())
    return archives.unionByName(rejected)


def candidate_records(run: FolderRun) -> DataFrame:
    """Document records that pass every rejection rule (they have a number and lines)."""
    return run.records.filter(F.col("doc_number").isNotNull())


def identity_key() -> Column:
    """The in-run identity as one comparable text (null parts are left out, so nulls equal nulls)."""
    return F.to_json(F.struct(*[F.col(c) for c in IDENTITY_COLS]))


def _rejected(run: FolderRun) -> DataFrame:
    """Outcome rows of the archives and payloads set aside."""
    return _reject_rows(run).select(
        "tenant_id", "source_name", "file_id", "modification_time", F.lit(REJECTED).alias("outcome"), "reason", "detail",
        F.lit(None).cast("string").alias("identity"))


def _match_stored(records: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``records`` with the stored document that each matches (nulls without a ledger)."""
    if stored is None:
        return records.withColumn("existing_id", F.lit(None).cast("bigint")).withColumn("existing_key", F.lit(None).cast("string"))
    return match_ledger(records, stored)


def _stored_as() -> Column:
    """Which stored document a payload matches, and by which key."""
    return F.concat("existing_key", F.lit(" stored as id "), F.col("existing_id").cast("string"))


def payload_outcomes(run: FolderRun, stored: DataFrame | None) -> DataFrame:
    """One row per payload and per unusable archive of a folder: outcome, reason, detail and identity.

    Among copies the smallest ``source_name`` survives. ``stored`` is the ledger's documents table; with None
    only the rules within the folder apply.
    """
    deduped = dedup_documents(candidate_records(run)).withColumn("identity", identity_key())
    dupes = deduped.filter(~F.col("kept")).select(
        "tenant_id", "source_name", "file_id", "modification_time", F.lit("duplicate").alias("outcome"),
        F.lit("duplicate").alias("reason"),
        F.concat(identity_text(), F.lit(" kept in "), F.col("kept_source")).alias("detail"), "identity")
    matched = _match_stored(deduped.filter("kept"), stored)
    known = F.col("existing_id").isNotNull()
    decided = matched.select(
        "tenant_id", "source_name", "file_id", "modification_time",
        F.when(known, F.lit("already_loaded")).otherwise(F.lit("loaded")).alias("outcome"),
        F.when(known, F.lit("already_loaded")).alias("reason"), F.when(known, _stored_as()).alias("detail"), "identity")
    return _rejected(run).unionByName(dupes).unionByName(decided)


def arrival_outcomes(run: FolderRun, stored: DataFrame | None, earlier: DataFrame | None = None) -> DataFrame:
    """The rows of ``payload_outcomes`` when payloads count one by one, by modification time and then name.

    A payload is a duplicate if one with its identity has loaded before it, in this batch or in
    ``earlier`` (the ``identity`` texts that earlier batches loaded). It is already loaded if it shares a CUFE, CUDE or
    (sender, type, number) with a document of ``stored`` or one that loaded before it. Payloads that
    don't load block no later ones, so the rows don't depend on how files are grouped into batches.
    """
    document = ["tenant_id", "source_name"]
    found = _match_stored(candidate_records(run), stored).withColumn("identity", identity_key())
    if earlier is None:
        found = found.withColumn("seen", F.lit(False))
    else:
        # The history is only scanned: the batch is the smaller side, and few of its documents are in both.
        known = earlier.select("identity").join(found.select("identity"), "identity", "left_semi").distinct()
        found = found.join(known.withColumn("known", F.lit(True)), "identity", "left").withColumn("seen", F.col("known").isNotNull())
    found = write_and_read(found.select(
        *document, "file_id", "modification_time", "identity", "seen", "existing_id", "existing_key", identity_text().alias("shown"),
        F.struct("modification_time", "source_name").alias("place"), "cufe", "cude", "sender_nit", "doc_type", "doc_number"), "arrived-documents")

    new = found.where("existing_id is null and not seen")
    keys = incoming_keys(new).unionByName(new.select(*document, F.lit("identity").alias("kind"), F.col("identity").alias("value")))
    loaded = first_come(keys.join(new.select(*document, "place"), document)).withColumn("loads", F.lit(True))
    found = found.join(loaded, document, "left")
    copied = found.where("loads").groupBy("identity").agg(F.min("place").alias("first"))
    found = found.join(copied, "identity", "left")
    outcome = (F.when(F.col("loads"), "loaded").when(F.col("seen") | (F.col("first") < F.col("place")), "duplicate").otherwise("already_loaded"))
    detail = (F.when(F.col("outcome") == "duplicate", F.concat("shown", F.lit(" loaded from "), F.coalesce("first.source_name", F.lit("an earlier batch"))))
              .when(F.col("outcome") == "already_loaded", F.coalesce(_stored_as(), F.lit("shares a key with a document that arrived earlier"))))
    decided = found.withColumn("outcome", outcome).select(
        *document, "file_id", "modification_time", "outcome", F.when(F.col("outcome") != "loaded", F.col("outcome")).alias("reason"),
        detail.alias("detail"), "identity")
    return _rejected(run).unionByName(decided)


def loaded_records(run: FolderRun, outcomes: DataFrame) -> DataFrame:
    """Records of the payloads whose outcome is ``loaded``."""
    loaded = outcomes.filter(F.col("outcome") == "loaded").select("tenant_id", "source_name")
    return run.records.join(loaded, ["tenant_id", "source_name"], "left_semi")


def batch_summary(outcomes: DataFrame, status: str = "done") -> DataFrame:
    """One row per tenant: payloads found, loaded, duplicated and rejected, and the run state."""
    return outcomes.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("outcome") == "loaded").alias("loaded"),
        F.count_if(F.col("outcome").isin("duplicate", "already_loaded")).alias("duplicates"),
        F.count_if(F.col("outcome") == REJECTED).alias("rejected"),
    ).select("tenant_id", F.lit(status).alias("status"), "found", "loaded", "duplicates", "rejected")
