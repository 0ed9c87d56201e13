"""Upload folders on disk, and notes applied to invoices. All documents and parties are made up for the test."""

from decimal import Decimal

import pytest

from facturalake.jobs import ingest_jobs
from facturalake.operators import dedup, notes
from facturalake.plans.folder_run import prepare_run
from facturalake.sources.payloads import decode_payload
from facturalake.sources.upload_folders import UploadReader, read_upload_folders
from tests.test_ingest import document, zipped
from tests.test_ledger_load import file_rows

STORED = "id long, tenant_id string, document_id string, document_type string, sender_nit string, cufe string, cude string, lm_total_a_pagar decimal(18,2)"


@pytest.fixture
def type_map(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/document_type_map.parquet")


def test_every_file_of_an_upload_folder_is_accounted_for(spark, tmp_path, type_map):
    inner = zipped([("x.xml", document(number="N5", uuid="U-5").encode()), ("y.txt", b"notes")])
    files = {
        "t1/a.xml": document(number="N1", uuid="U-1").encode(), "t1/copy/B.XML": document(number="N1", uuid="U-1").encode(),
        "t1/_hidden.xml": document(number="N2", uuid="U-2").encode(), "t1/.dot/c.xml": document(number="N3", uuid="U-3").encode(),
        "t1/empty.xml": b"", "t1/empty.bin": b"", "t1/scan.pdf": b"%PDF", "t1/none.zip": zipped([("a.pdf", b"x")]), "t1/bad.zip": b"PK broken",
        "t1/all.zip": zipped([("in.zip", inner), ("d.xml", document(number="N4", uuid="U-4").encode()), ("e.xml", b"<other/>")]),
        "t2/a.xml": document(number="N1", uuid="U-1").encode(), "stray.xml": b"<x/>"}
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    stored = spark.createDataFrame([(9, "t1", "N4", "invoice", "1", "U-4", None, Decimal(5))], STORED)
    found = ingest_jobs.upload_folder_accounting(spark, str(tmp_path), type_map, stored).collect()
    assert {(r.tenant_id + "/" + r.path): (r.length, r.payloads, r.loaded, r.duplicates, r.rejected) for r in found} == {
        path: (len(files[path]), *counts) for path, counts in {
            "t1/a.xml": (1, 1, 0, 0), "t1/copy/B.XML": (1, 0, 1, 0), "t1/_hidden.xml": (1, 1, 0, 0), "t1/.dot/c.xml": (1, 1, 0, 0),
            "t1/empty.xml": (1, 0, 0, 1), "t1/empty.bin": (0, 0, 0, 0), "t1/scan.pdf": (0, 0, 0, 0), "t1/none.zip": (0, 0, 0, 0), "t1/bad.zip": (1, 0, 0, 1),
            "t1/all.zip": (3, 1, 1, 1), "t2/a.xml": (1, 1, 0, 0)}.items()}
    (tmp_path / "empty").mkdir()
    assert read_upload_folders(spark, str(tmp_path / "empty")).count() == 0


def test_small_files_go_to_spark_together(tmp_path):
    (tmp_path / "t1").mkdir()
    for i in range(1001):
        (tmp_path / "t1" / f"{i}.xml").write_bytes(b"%d" % i)
    for content in (True, False):
        reader = UploadReader(str(tmp_path), content)
        batches = [batch for part in reader.partitions() for batch in reader.read(part)]
        assert len(batches) < 20
        found = {row["path"]: row["content"] for batch in batches for row in batch.to_pylist()}
        assert found == {f"{i}.xml": b"%d" % i if content else None for i in range(1001)}


def citing(kind, number, cufe, amount, uuid):
    reference = f"<cac:BillingReference><cac:InvoiceDocumentReference><cbc:ID>X</cbc:ID><cbc:UUID> {cufe} </cbc:UUID></cac:InvoiceDocumentReference></cac:BillingReference>" if cufe else ""
    text = document(root=kind, number=number, uuid=uuid, scheme="CUDE-SHA384", type_code=None).replace("2.380,00", amount)
    return text.replace("<cac:AccountingSupplierParty>", reference + "<cac:AccountingSupplierParty>", 1).encode()


def test_notes_change_what_invoices_are_worth(spark, type_map):
    files = [("i1.xml", document(number="F1", uuid="IN-1").encode()), ("c1.xml", citing("CreditNote", "C1", "IN-1", "380", "D-1")), ("c1copy.xml", citing("CreditNote", "C1", "IN-1", "380", "D-1")),
             ("c2.xml", citing("CreditNote", "C2", "IN-1", "3000", "D-2")), ("d1.xml", citing("DebitNote", "B1", "IN-1", "50", "D-3")),
             ("c3.xml", citing("CreditNote", "C3", "OLD-1", "1", "D-4")), ("c4.xml", citing("CreditNote", "C4", "GONE", "9", "D-5")), ("c5.xml", citing("CreditNote", "C5", None, "9", "D-6"))]
    records = dedup.dedup_documents(prepare_run(file_rows(spark, files), type_map).records).where("kept")
    tenant = records.first().tenant_id
    stored = spark.createDataFrame([(8, tenant, "O", "invoice", "1", "OLD-1", None, Decimal(70)), (7, tenant, "O", "invoice_pos", "1", "OLD-1", None, Decimal(60)),
                                    (6, tenant, "O", "credit_note", "1", "OLD-1", None, Decimal(50)), (5, "other", "O", "invoice", "1", "GONE", None, Decimal(40)),
                                    (4, tenant, "O", "invoice", "1", "IN-1", None, Decimal(30))], STORED)
    found = {r.cufe: tuple(r)[2:] for r in notes.invoices_net_of_notes(records, stored).collect()}
    assert found == {"IN-1": (3, Decimal(2380), Decimal(3380), Decimal(50), Decimal(-950)),
                     "OLD-1": (1, Decimal(60), Decimal(1), Decimal(0), Decimal(59)), "GONE": (1, None, Decimal(9), Decimal(0), None)}


def test_only_invalid_bytes_are_dropped(spark):
    rows = spark.createDataFrame([(bytearray("a�b".encode() + b"\xff\xc3c\xed\xa0\x80"),), (bytearray(b"plain"),), (None,)], "content binary")
    assert [r[0] for r in rows.select(decode_payload(rows.content)).collect()] == ["a�bc", "plain", None]


def test_valid_text_stays_as_it_is(spark):
    # Made up for the test: two code points that repair uses as marks, in a text without invalid bytes.
    text = "a\ufdd0b\ufffdc"
    rows = spark.createDataFrame([(bytearray(text.encode()),)], "content binary")
    assert [r[0] for r in rows.select(decode_payload(rows.content)).collect()] == [text]
