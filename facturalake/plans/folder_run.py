"""One ingestion run over a set of invoice files, from bytes to nested document records.

files -> scan -> expand archives -> sanitize and route -> unwrap envelopes and parse ->
document records.  Everything up to the records is narrow (no shuffle).  Records carry
the whole document in one row (header, parties, totals, taxes, lines), so a header can
never be stored without its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.operators import classify, documents as D
from facturalake.session import ensure_checkpoint_dir, write_and_read
from facturalake.sources import files as S
from facturalake.sources.payloads import sanitize_payloads

REJECT_ORDER = ("unreadable", "too_deep", "unsupported", "malformed", "missing_number", "no_lines")


@dataclass
class FolderRun:
    """The stages of one run; ``records`` holds one nested row per parsed document with lines."""

    payloads: DataFrame
    parsed: DataFrame
    records: DataFrame


_COLUMN_SETS: dict[tuple[int, str], list[Column]] = {}


def built_once(spark, name: str, build) -> list[Column]:
    """Column expressions built once per Spark context and reused.

    The extraction expressions do not depend on the data, but building their nested
    lambdas from Python takes thousands of calls into the JVM; reusing the built
    expressions keeps planning of every later run to a fraction of a second.
    """
    key = (id(spark.sparkContext), name)
    if key not in _COLUMN_SETS:
        _COLUMN_SETS[key] = build()
    return _COLUMN_SETS[key]


def _record_columns() -> list[Column]:
    ids = D.fiscal_id_column()
    return [
        *D.header_columns(),
        D.text_at(F.col("doc"), "IssueDate").alias("raw_date"),
        D.text_at(F.col("doc"), "IssueTime").alias("raw_time"),
        ids["cufe"].alias("cufe"), ids["cude"].alias("cude"),
        D.cited_cufe().alias("cited_cufe"),
        *D.party_columns(),
        D.totals_column().alias("totals"),
        D.header_tax_column().alias("header_taxes"),
        D.line_column().alias("lines")]


def document_records(parsed: DataFrame, catalogue, *also: str) -> DataFrame:
    """Nested document records from parsed rows, with the columns ``also`` of these."""
    spark = parsed.sparkSession
    staged = parsed.select(
        "file_id", "tenant_id", "source_name", "modification_time", "root_kind", "doc_kind", "line_count", *also,
        *built_once(spark, "records", _record_columns))
    staged = staged.withColumn("doc_type", classify.classify_expression(
        F.col("doc_kind"), F.col("raw_type"), F.col("profile_id"), catalogue))
    merged_taxes = built_once(spark, "merged_taxes",
                              lambda: [D.merged_tax_column(F.col("lines"), F.col("header_taxes")).alias("taxes")])
    staged = staged.select("*", F.col("supplier.nit").alias("sender_nit"), F.col("customer.nit").alias("receiver_nit"),
                           *merged_taxes)
    return with_identity(staged)


def with_identity(records: DataFrame) -> DataFrame:
    """Add the in-run identity: CUFE, else CUDE, else (number, raw date, sender, receiver)."""
    kind = (F.when(F.col("cufe").isNotNull(), F.lit("cufe")).when(F.col("cude").isNotNull(), F.lit("cude"))
            .otherwise(F.lit("composite")))
    composite = F.col("identity_kind") == "composite"
    return (records.withColumn("identity_kind", kind)
            .withColumn("id_value", F.coalesce(F.col("cufe"), F.col("cude")))
            .withColumn("id_number", F.when(composite, F.col("doc_number")))
            .withColumn("id_date", F.when(composite, F.col("raw_date")))
            .withColumn("id_sender", F.when(composite, F.col("sender_nit")))
            .withColumn("id_receiver", F.when(composite, F.col("receiver_nit"))))




def identity_text() -> Column:
    """Readable identity for reports."""
    return F.when(F.col("identity_kind") == "composite", F.concat_ws(
        "|", F.lit("composite"), F.coalesce("id_number", F.lit("")), F.coalesce("id_date", F.lit("")),
        F.coalesce("id_sender", F.lit("")), F.coalesce("id_receiver", F.lit("")))).otherwise(
        F.concat(F.col("identity_kind"), F.lit("="), F.col("id_value")))


def parsed_payloads(files: DataFrame) -> DataFrame:
    """A parsed row for each payload in ``files`` (rows shaped like ``invoice_files``), and a row for each unusable archive."""
    # Files are spread before archives are opened, while they are small. Their number of partitions is fixed, as the
    # work lies in what comes out of them.
    scanned = S.scan_files(files).repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_id")
    parsed = D.parse_payloads(sanitize_payloads(S.expand_archives(scanned))).drop("content", "xml", "changed", "has_doctype")
    return parsed.withColumn("doc_number", D.text_at(F.col("doc"), "ID"))


def prepare_run(files: DataFrame, type_map: DataFrame, materialize: bool = False) -> FolderRun:
    """Build the stages of a run over ``files`` (rows shaped like ``invoice_files``).

    Parsed payloads, and a row for each unusable archive, are written once as a Parquet table under the session's checkpoint
    folder and read back: each payload is parsed once, later stages read plain columns
    (which keeps their plans small), and a lost executor recomputes nothing upstream of
    that table.  With ``materialize`` the document records are written the same way, for
    runs that derive several outputs from them.  Runs that need whole records but no parsed
    documents take ``extracted_payloads`` instead.
    """
    ensure_checkpoint_dir(files.sparkSession)
    everything = write_and_read(parsed_payloads(files), "parsed")
    parsed = everything.filter(F.col("status") == "ok")
    records = document_records(D.kept_documents(parsed), classify.load_type_catalogue(type_map))
    if materialize:
        records = write_and_read(records, "records")
    return FolderRun(payloads=everything, parsed=parsed, records=records)


PAYLOAD_STATE = ("status", "depth", "parse_status")


def extracted_payloads(files: DataFrame, type_map: DataFrame) -> DataFrame:
    """The state of each payload and unusable archive in ``files``, beside the record of its document.

    Payloads are parsed and extracted in one pass, so parsed documents, which are larger than their records, are not stored.
    Write the rows before filtering them: a filter would parse each payload again.
    """
    return document_records(parsed_payloads(files), classify.load_type_catalogue(type_map), *PAYLOAD_STATE)


def extracted_run(extracted: DataFrame) -> FolderRun:
    """The run whose ``extracted_payloads`` were written and read back; its ``parsed`` rows hold no parsed documents."""
    parsed = extracted.filter(F.col("status") == "ok")
    return FolderRun(payloads=extracted, parsed=parsed, records=D.kept_documents(parsed).drop(*PAYLOAD_STATE))
