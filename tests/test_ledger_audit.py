"""Audits, removal of failed loads, revision previews and party records on small ledgers made up for the tests."""

import datetime
from decimal import Decimal

import pytest

from facturalake.operators import load_audit, matching, revisions, third_parties, vat_returns
from facturalake.operators.ledger_model import Ledger

DOCUMENT = ("id long, tenant_id string, batch_id long, document_id string, document_type string, issue_date date, sender_nit string, receiver_nit string, cufe string, "
            "cude string, file_name string, lm_subtotal_sin_impuestos decimal(18,2), lm_total_con_impuestos decimal(18,2), lm_total_a_pagar decimal(18,2)")
DAY = datetime.date(2024, 4, 30)


@pytest.fixture(scope="module")
def ledger(spark):
    docs = [(1, "t", 7, " F1 ", "invoice", DAY, "900", "1", "c1", None, "a.xml", Decimal(100), Decimal(119), None),
            (2, "t", 8, "F2", "credit_note", DAY, None, "900", "", None, None, None, None, None),
            (3, "u", 7, "F1", "invoice", None, "900", "1", None, None, "c.xml", Decimal(5), Decimal(5), Decimal(5)),
            (4, "t", 9, "F4", "invoice", DAY, "900", "900", None, None, "d.xml", Decimal(0), Decimal(0), Decimal(0))]
    parties = [(1, "t", "supplier", " Uno\n", "900"), (1, "x", "customer", "Dos", "1"), (2, "t", "supplier", "UNO", "900"), (77, "t", "supplier", None, "2"), (77, "t", "supplier", "Uno", " ")]
    lines = [(1, "t", Decimal(100), Decimal(119)), (77, "t", Decimal(1), None)]
    taxes = [(1, "t", 5, "1", Decimal(19)), (1, "t", 5, "6", Decimal(4)), (1, "t", None, "1", Decimal(3)), (2, "t", None, "1", Decimal(8))]
    batches = [(7, "t", " FAILED ", datetime.datetime(2024, 5, 1)), (8, "t", "ok", datetime.datetime(2024, 4, 30, 23)), (10, "t", "done", None)]
    return Ledger(spark.createDataFrame(docs, DOCUMENT),
                  spark.createDataFrame(parties, "document_id long, tenant_id string, role string, razon_social string, nit string").selectExpr("*", "razon_social correo", "string(null) municipio"),
                  spark.createDataFrame(lines, "document_id long, tenant_id string, base decimal(18,2), total decimal(18,2)"),
                  spark.createDataFrame(taxes, "document_id long, tenant_id string, line_id long, tax_code string, tax_amount decimal(18,2)"),
                  spark.createDataFrame(batches, "id long, tenant_id string, status string, created_at timestamp"))


def test_header_totals_are_held_against_lines(ledger):
    found = load_audit.totals_check(ledger.documents, ledger.lines, ledger.taxes).collect()
    assert {tuple(map(str, r[:1] + r[3:])) for r in found} == {("1", "0.00", "0.00", "-119.00"), ("3", "5.00", "5.00", "5.00")}


def test_each_batch_lists_its_parts(ledger):
    found = {(r.tenant_id, r.batch_id, r.part): (r.row_count, r.incomplete, r.committed) for r in load_audit.load_parts(ledger).collect()}
    assert len(found) == 4 * 5
    assert [found["t", 7, p] for p in ("documents", "parties", "lines", "taxes")] == [(1, 0, False), (2, 0, False), (1, 0, False), (3, 0, False)]
    assert [found["t", 8, p] for p in ("documents", "parties", "lines", "taxes")] == [(1, 0, True), (1, 1, True), (0, 1, True), (1, 0, True)]
    assert found["t", 10, "lines"] == (0, 0, True) and found["u", 7, "lines"] == (0, 1, False)


def test_failed_loads_leave_the_copy_alone_and_whole(spark, ledger, tmp_path):
    removed = load_audit.undo_failed_loads(ledger, str(tmp_path / "clean")).collect()
    assert [tuple(r) for r in removed] == [(1, "t", 7, " F1 ", "a.xml", 2, 1, 3)]
    clean = Ledger.read(spark, str(tmp_path / "clean"))
    kept = [[r for r in t.collect() if r[0] != 1] for t in (ledger.documents, ledger.parties, ledger.lines, ledger.taxes)]
    found = [t.collect() for t in (clean.documents, clean.parties, clean.lines, clean.taxes)]
    assert [sorted(map(repr, t)) for t in found] == [sorted(map(repr, t)) for t in kept]
    assert load_audit.undo_failed_loads(clean, str(tmp_path / "again")).count() == 0


def test_late_vat_adds_up_to_the_return(spark, ledger):
    tenants = spark.createDataFrame([("t", "900"), ("u", "901")], "id string, nit string")
    found = vat_returns.late_vat(ledger.documents, ledger.taxes, tenants, ledger.batches)
    assert {tuple(r) for r in found.collect()} == {("t", "2024-C1", "2024-C2", 1, 22, 0, True), ("t", "2024-C1", "2024-C1", 1, 0, -8, False), ("t", "2024-C1", "unknown", 1, 0, 0, False)}
    yearly = third_parties.annual_report(ledger.documents, ledger.lines, ledger.taxes, tenants).collect()
    assert {tuple(r) for r in yearly} == {("t", 2024, "sale", "1", 1, 100, 22, 4, 0, 0), ("t", 2024, "purchase", "Sin NIT", 1, 0, -8, 0, 0, 0),
                                          ("t", 2024, "sale", "900", 1, 0, 0, 0, 0, 0), ("t", 2024, "purchase", "900", 1, 0, 0, 0, 0, 0)}


def test_party_records_take_the_usual_spelling(ledger):
    found = {(r.tenant_id, r.nit): tuple(r)[2:] for r in third_parties.party_master(ledger.parties).collect()}
    assert found == {("t", "900"): ("UNO", "UNO", None, 2, 2, 0), ("x", "1"): ("Dos", "Dos", None, 1, 0, 1), ("t", "2"): (None, None, None, 0, 1, 0)}


def test_preview_names_each_changed_field(spark, ledger):
    rows = [("t", "b.xml", "900", "invoice", "F1", "1", "c1", "", DAY, (Decimal(100), Decimal("119.5"), None), [1]),
            ("t", "z.xml", "900", "invoice", "F1", "2", "c2", "", DAY, (Decimal(1), Decimal(1), None), [1]),
            ("t", "c.xml", None, "credit_note", "F2 ", "900", None, None, None, (None, None, Decimal(0)), [1, 2]),
            ("t", "d.xml", "900", "credit_note", "F4", "1", None, None, DAY, (None, None, None), [])]
    records = spark.createDataFrame(rows, "tenant_id string, source_name string, sender_nit string, doc_type string, doc_number string, receiver_nit string, cufe string, cude string, "
                                          "issue_date date, totals struct<subtotal: decimal(18,2), tax_inclusive: decimal(18,2), payable: decimal(18,2)>, lines array<int>")
    found = {tuple(r) for r in revisions.preview_revisions(ledger, records).collect()}
    assert found == {("t", 1, "b.xml", "total", "119.00", "119.50"), ("t", 2, "c.xml", "issue_date", "2024-04-30", None), ("t", 2, "c.xml", "lines", "0", "2")}


def test_recall_per_tenth_of_the_score(spark):
    columns = "lookup_id long, rank int, nit string, razon_social string, role string, score double"
    exact = [(1, 1, None, "A", "supplier", 1.0), (1, 2, "2", "B", "supplier", 9 / 10), (2, 1, "2", "B", "supplier", 3 / 10), (3, 1, "2", "B", "supplier", 29 / 97), (4, 1, "2", "B", "customer", 7 / 10)]
    near = [exact[0], (1, 1, "2", "B", "customer", 0.9), (2, 4, "2", "B", "supplier", 0.3)]
    found = matching.recall_by_score(spark.createDataFrame(exact, columns), spark.createDataFrame(near, columns)).collect()
    assert {(str(r.band), r.expected, r.found, r.recall) for r in found} == {("0.9", 2, 1, 0.5), ("0.3", 1, 1, 1.0), ("0.2", 1, 0, 0.0), ("0.7", 1, 0, 0.0)}
