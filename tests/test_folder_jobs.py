"""What folder jobs read and write on their way, with small records made up for the tests."""

from decimal import Decimal
from types import SimpleNamespace

from facturalake.jobs import ingest_jobs
from facturalake.plans.folder_run import FolderRun

TAX = "array<struct<tax_name: string, tax_rate: decimal(12,6), tax_amount: decimal(18,2), is_withholding: boolean>>"
LINES = f"array<struct<line_no: int, product: string, quantity: decimal(18,4), base: decimal(18,2), total: decimal(18,2), taxes: {TAX}>>"
RECORD = ("tenant_id string, source_name string, file_id long, modification_time timestamp, identity_kind string, id_value string, id_number string, id_date string, "
          "id_sender string, id_receiver string, doc_number string, doc_type string, cufe string, cude string, cited_cufe string, sender_nit string, receiver_nit string, "
          f"issue_date date, totals struct<payable: decimal(18,2)>, line_count int, lines {LINES}")
ONE = [(1, "arroz", Decimal(1), Decimal(100), Decimal(119), [("IVA", Decimal("0.19"), Decimal(19), False)])]


def records(spark):
    def row(name, kind, cufe, cited, payable):
        return ("t", name, 1, None, "cufe", cufe, None, None, None, None, name, kind, cufe, None, cited, "900", "1", None, (Decimal(payable),), 1, ONE)

    return spark.createDataFrame([row("a.xml", "invoice", "c1", None, 119), row("b.xml", "credit_note", "c2", "c1", 19), row("c.xml", "credit_note", "c2", "c1", 19)], RECORD)


def spy(monkeypatch):
    """The types of the columns of each table that a job writes, by name."""
    written, write = {}, ingest_jobs.write_and_read
    monkeypatch.setattr(ingest_jobs, "write_and_read", lambda df, name: written.update({name: dict(df.dtypes)}) or write(df, name))
    return written


def test_invoices_are_netted_without_lines(spark, monkeypatch):
    stored = spark.createDataFrame([], "tenant_id string, document_type string, cufe string, id long, lm_total_a_pagar decimal(18,2)")
    monkeypatch.setattr(ingest_jobs, "_records", lambda *_: records(spark))
    monkeypatch.setattr(ingest_jobs, "read_table", lambda *_: stored)
    written = spy(monkeypatch)
    found = ingest_jobs.invoices_net_of_notes(spark, "").collect()
    assert [(r.cufe, r.notes, r.invoice_amount, r.net) for r in found] == [("c1", 1, 119, 100)]
    assert "lines" not in written["kept-records"]


def test_revisions_are_previewed_from_headers(spark, monkeypatch):
    monkeypatch.setattr(ingest_jobs, "_run", lambda *_, **__: FolderRun(None, None, records(spark)))
    monkeypatch.setattr(ingest_jobs, "_arrived_records", lambda *args: args[2].records)
    monkeypatch.setattr(ingest_jobs.Ledger, "read", lambda *_: None)
    monkeypatch.setattr(ingest_jobs.revisions, "preview_revisions", lambda _, rows: rows)
    written = spy(monkeypatch)
    assert [len(r.lines) for r in ingest_jobs.preview_document_revisions(spark, "").collect()] == [1, 1, 1]
    assert written["headers"]["lines"] == "array<boolean>"


def test_consolidation_extracts_lines_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    source = records(spark).select("tenant_id", "source_name", "lines")
    monkeypatch.setattr(ingest_jobs, "_run", lambda *_, **__: FolderRun(None, None, source.mapInArrow(counted, source.schema)))
    line = "tenant_id string, document_id long, line_no int, producto string, cantidad decimal(18,4), base decimal(18,2), total decimal(18,2), id long"
    stored = SimpleNamespace(lines=spark.createDataFrame([], line), taxes=spark.createDataFrame([], "tenant_id string, line_id long, tax_name string, tax_rate decimal(12,6), tax_amount decimal(18,2)"))
    monkeypatch.setattr(ingest_jobs.Ledger, "read", lambda *_: stored)
    rows = ingest_jobs.consolidate_lines(spark, "").collect()
    assert sorted((r.document, r["IVA (19%)"]) for r in rows) == [("a.xml", 19), ("b.xml", 19), ("c.xml", 19)]
    assert read.value == 3
