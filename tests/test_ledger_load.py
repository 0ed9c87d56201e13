"""Batch-committed ledger loads: visibility, stops and reruns, repeated uploads, later batches.

The invoice files are the hand-written ones of ``test_ingest`` (all made up for the test).
"""

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from facturalake.operators import reports
from facturalake.plans import ledger_load
from facturalake.sources.ledger_store import LedgerStore
from tests.test_ingest import ARCHIVES, FILES, T, document

FILE_SCHEMA = "file_id bigint, tenant_id string, path string, modification_time timestamp, length bigint, content binary"
LEDGER = ("inv_documents", "inv_parties", "inv_lines", "inv_taxes")


class Stopped(RuntimeError):
    pass


class StopWhileWriting(LedgerStore):
    """Writes a few rows of ``part`` and fails before the part is recorded, as a lost job would."""

    def __init__(self, spark, path, part):
        super().__init__(spark, path)
        self.part = part

    def write_part(self, batch, name, df):
        if name == self.part:
            df.limit(2).write.mode("overwrite").parquet(self._folder(name, batch))
            raise Stopped(name)
        super().write_part(batch, name, df)


def file_rows(spark, items, when=datetime.datetime(2026, 1, 1), first_id=0):
    rows = [(first_id + i, T, path, when, len(data), bytearray(data)) for i, (path, data) in enumerate(items)]
    return spark.createDataFrame(rows, FILE_SCHEMA)


@pytest.fixture(scope="module")
def files(spark):
    items = [(p, b.encode()) for p, b in FILES.items()] + list(ARCHIVES.items())
    return file_rows(spark, items)


@pytest.fixture(scope="module")
def type_map(spark, sf001):
    return spark.read.parquet(f"{sf001}/document_type_map.parquet")


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame(
        [(7, T, "OLD9", "invoice", "LEDGER-CUFE", None, "800100200")],
        "id bigint, tenant_id string, document_id string, document_type string, cufe string, cude string, "
        "sender_nit string")


def ledger_rows(store):
    return {name: sorted(tuple(r) for r in store.read(name).drop("load_batch").collect()) for name in LEDGER}


@pytest.fixture(scope="module")
def loaded(spark, files, type_map, stored, tmp_path_factory):
    store = LedgerStore(spark, str(tmp_path_factory.mktemp("ledger")))
    outcomes = ledger_load.load_batch(files, type_map, store, 1, stored)
    return store, {r["source_name"]: r["outcome"] for r in outcomes.collect()}


def test_load_writes_the_ledger(loaded):
    store, outcomes = loaded
    assert sorted(o for o in outcomes.values() if o != "rejected") == (
        ["already_loaded", "duplicate"] + ["loaded"] * 6)
    docs = store.read("inv_documents")
    assert sorted(r["file_name"] for r in docs.collect()) == sorted(s for s, o in outcomes.items() if o == "loaded")
    assert store.read("inv_parties").count() == 2 * docs.count()
    lines_per_doc = {r["document_id"]: r["n"] for r in store.read("inv_lines").groupBy("document_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert set(lines_per_doc) == {r["id"] for r in docs.collect()}
    batch = store.read("load_batches").collect()
    assert [(b["status"], b["found"], b["loaded"], b["duplicates"], b["rejected"]) for b in batch] == [
        ("done", 15, 6, 2, 7)]
    assert store.read("rejects").count() == 9


def test_payloads_are_stored_with_their_records_only(loaded):
    store, _ = loaded
    written = store.read_part(1, "records")
    assert written.count() == store.read_part(1, "payload_outcomes").count()
    assert not {"doc", "doc_xml", "env"} & set(written.columns)


def test_uncommitted_batch_is_invisible(spark, loaded):
    store, _ = loaded
    other = LedgerStore(spark, store.path)
    other.write_part(99, "inv_documents", store.read("inv_documents").drop("load_batch"))
    assert other.read("inv_documents").filter(F.col("load_batch") == 99).count() == 0
    assert not other.is_committed(99) and other.is_committed(1)


@pytest.mark.parametrize("part", ["records", "payload_outcomes", "inv_parties", "inv_lines", "load_batches"])
def test_rerun_after_stop_equals_one_run(spark, files, type_map, stored, loaded, part, tmp_path):
    path = str(tmp_path / "ledger")
    with pytest.raises(Stopped):
        ledger_load.load_batch(files, type_map, StopWhileWriting(spark, path, part), 1, stored)
    store = LedgerStore(spark, path)
    assert store.read("inv_documents") is None or store.read("inv_documents").count() == 0
    ledger_load.load_batch(files, type_map, store, 1, stored)
    assert ledger_rows(store) == ledger_rows(loaded[0])


def test_same_upload_again_adds_nothing(spark, files, type_map, stored, loaded):
    store, _ = loaded
    before = ledger_rows(store)
    again = ledger_load.load_batch(files, type_map, store, 2, stored)
    assert again.filter(F.col("outcome") == "loaded").count() == 0
    assert ledger_rows(store) == before


def test_later_batches_remember_documents(spark, type_map, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    early = file_rows(spark, [("a/FE1.xml", FILES["a/FE1.xml"].encode()),
                              ("a/NC1.xml", FILES["a/NC1.xml"].encode())], datetime.datetime(2026, 1, 1))
    # A late copy of FE1, and an invoice issued years before it arrives.
    late = file_rows(spark, [("b/FE1-copy.xml", FILES["a/FE1.xml"].encode()),
                             ("b/OLD.xml", document(number="FE70", uuid="CUFE-70", date="2022-02-01").encode())],
                     datetime.datetime(2026, 2, 1), first_id=10)
    for batch, f in ((0, early), (1, late)):
        ledger_load.load_batch(f, type_map, store, batch, None, arrival_order=True)
    got = {r["source_name"]: r["outcome"] for r in store.read("payload_outcomes").collect()}
    assert got == {"a/FE1.xml": "loaded", "a/NC1.xml": "loaded", "b/FE1-copy.xml": "duplicate",
                   "b/OLD.xml": "loaded"}
    declaration = ledger_load.committed_declaration(store)
    full = reports.period_tax_summary(store.read("inv_documents"), store.read("inv_lines"), store.read("inv_taxes"))
    assert sorted(map(tuple, declaration.collect())) == sorted(map(tuple, full.collect()))
    periods = {r["period"] for r in declaration.collect()}
    assert periods == {"2022-C1", "2025-C1"}


def test_arrival_order_does_not_depend_on_batches(spark, type_map, tmp_path):
    # Same supplier, type and number under two fiscal ids, in files arriving a day apart.
    first = ("up/a.xml", document(number="FE80", uuid="CUFE-80A").encode(), datetime.datetime(2026, 3, 1))
    second = ("up/b.xml", document(number="FE80", uuid="CUFE-80B").encode(), datetime.datetime(2026, 3, 2))

    def frame(items, first_id):
        rows = [(first_id + i, T, p, when, len(d), bytearray(d)) for i, (p, d, when) in enumerate(items)]
        return spark.createDataFrame(rows, FILE_SCHEMA)

    one = LedgerStore(spark, str(tmp_path / "one"))
    ledger_load.load_batch(frame([first, second], 0), type_map, one, 0, None, arrival_order=True)
    two = LedgerStore(spark, str(tmp_path / "two"))
    for batch, item in enumerate((first, second)):
        ledger_load.load_batch(frame([item], batch), type_map, two, batch, None, arrival_order=True)
    expected = {"up/a.xml": "loaded", "up/b.xml": "already_loaded"}
    for store in (one, two):
        assert {r["source_name"]: r["outcome"] for r in store.read("payload_outcomes").collect()} == expected
    folder = LedgerStore(spark, str(tmp_path / "folder"))
    outcomes = ledger_load.load_batch(frame([first, second], 0), type_map, folder, 0, None)
    assert {r["outcome"] for r in outcomes.collect()} == {"loaded"}


def test_only_loaded_documents_block_later_ones(spark, type_map, tmp_path):
    # Made up: a copy of a stored document, a chain of shared keys, and an archive with one number twice.
    stored = spark.createDataFrame([(7, T, "FE90", "invoice", "CUFE-90", None, "800100200")],
                                   "id bigint, tenant_id string, document_id string, document_type string, cufe string, cude string, sender_nit string")
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as members:
        members.writestr("1.xml", document(number="FE95", uuid="CUFE-95A"))
        members.writestr("2.xml", document(number="FE95", uuid="CUFE-95B"))
    items = [("a.xml", document(number="FE90", uuid="CUFE-90").encode()), ("b.xml", document(number="FE90", uuid="CUFE-90").encode()),
             ("c.xml", document(number="FE91", uuid="CUFE-91").encode()), ("d.xml", document(number="FE91", uuid="CUFE-92").encode()),
             ("e.xml", document(number="FE92", uuid="CUFE-92").encode()), ("f.xml", document(number="FE92", uuid="CUFE-93").encode()),
             ("g.xml", document(number="FE99", uuid="CUFE-91").encode()), ("h.zip", archive.getvalue())]
    expected = {"a.xml": "already_loaded", "b.xml": "already_loaded", "c.xml": "loaded", "d.xml": "already_loaded", "e.xml": "loaded",
                "f.xml": "already_loaded", "g.xml": "duplicate", "h.zip::1.xml": "loaded", "h.zip::2.xml": "already_loaded"}
    for name, cuts in (("one", [0, 8]), ("three", [0, 3, 5, 8])):
        store = LedgerStore(spark, str(tmp_path / name))
        for batch, (start, end) in enumerate(zip(cuts, cuts[1:])):
            ledger_load.load_batch(file_rows(spark, items[start:end], first_id=start), type_map, store, batch, stored, arrival_order=True)
        assert {r["source_name"]: r["outcome"] for r in store.read("payload_outcomes").collect()} == expected
