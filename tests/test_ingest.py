"""A folder of hand-written invoice files, from bytes to outcomes, extraction and ledger rows.

All parties, numbers, amounts and fiscal ids below are made up for the test.
"""

import datetime
import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from facturalake.operators import dedup, documents
from facturalake.operators.ledger_rows import ledger_from_records
from facturalake.operators.ubl_schema import DOCUMENT, FROM_XML_OPTIONS
from facturalake.plans import ingest
from facturalake.plans.folder_run import prepare_run
from facturalake.sources.payloads import sanitize_payloads

NS = ('xmlns:cac="urn:oasis:names:specification:ubl:schema:xsd:CommonAggregateComponents-2" '
      'xmlns:cbc="urn:oasis:names:specification:ubl:schema:xsd:CommonBasicComponents-2"')


def party(nit, name):
    return (f"<cac:Party><cac:PartyName><cbc:Name>{name}</cbc:Name></cac:PartyName>"
            f"<cac:PartyTaxScheme><cbc:CompanyID>{nit}</cbc:CompanyID></cac:PartyTaxScheme>"
            f"<cac:PhysicalLocation><cac:Address><cbc:CityName>Pasto</cbc:CityName></cac:Address></cac:PhysicalLocation>"
            f"</cac:Party>")


def document(root="Invoice", number="FE1", uuid="CUFE-1", scheme="CUFE-SHA384", type_code="01", lines=2,
             amount="1.000,00", tax="190,00", product="Arroz blanco", supplier="800100200", prefix="",
             date="2025-03-04", time="10:15:00-05:00", header_tax=True, withholding=None):
    line_tag = {"Invoice": "InvoiceLine", "CreditNote": "CreditNoteLine", "DebitNote": "DebitNoteLine"}[root]
    qty_tag = {"Invoice": "InvoicedQuantity", "CreditNote": "CreditedQuantity", "DebitNote": "DebitedQuantity"}[root]
    type_el = f"<cbc:{root}TypeCode>{type_code}</cbc:{root}TypeCode>" if type_code else ""
    id_el = f"<cbc:ID>{number}</cbc:ID>" if number else ""
    uuid_el = f'<cbc:UUID schemeName="{scheme}">{uuid}</cbc:UUID>' if uuid else ""
    tax_el = ("<cac:TaxTotal><cac:TaxSubtotal><cbc:TaxAmount>{t}</cbc:TaxAmount><cac:TaxCategory>"
              "<cbc:Percent>19.00</cbc:Percent><cac:TaxScheme><cbc:ID>01</cbc:ID><cbc:Name>IVA</cbc:Name>"
              "</cac:TaxScheme></cac:TaxCategory></cac:TaxSubtotal></cac:TaxTotal>")
    wh = ""
    if withholding:
        wh = ("<cac:WithholdingTaxTotal><cac:TaxSubtotal><cbc:TaxAmount>" + withholding + "</cbc:TaxAmount>"
              "<cac:TaxCategory><cbc:Percent>2.50</cbc:Percent><cac:TaxScheme><cbc:ID>06</cbc:ID>"
              "<cbc:Name>ReteRenta</cbc:Name></cac:TaxScheme></cac:TaxCategory></cac:TaxSubtotal>"
              "</cac:WithholdingTaxTotal>")
    body = "".join(
        f"<cac:{line_tag}><cbc:ID>{i * 10}</cbc:ID><cbc:{qty_tag}>2</cbc:{qty_tag}>"
        f"<cbc:LineExtensionAmount>{amount}</cbc:LineExtensionAmount>{tax_el.format(t=tax)}"
        f"<cac:Item><cbc:Description>{product}</cbc:Description>"
        f"<cac:SellersItemIdentification><cbc:ID>77{i}</cbc:ID></cac:SellersItemIdentification></cac:Item>"
        f"<cac:Price><cbc:PriceAmount>500</cbc:PriceAmount></cac:Price></cac:{line_tag}>"
        for i in range(1, lines + 1))
    total_tag = "RequestedMonetaryTotal" if root == "DebitNote" else "LegalMonetaryTotal"
    p = f"{prefix}:" if prefix else ""
    xmlns = f'xmlns:{prefix}="urn:x"' if prefix else 'xmlns="urn:x"'
    return (f'<?xml version="1.0" encoding="UTF-8"?>\n<{p}{root} {xmlns} {NS}>{id_el}{uuid_el}'
            f"<cbc:IssueDate>{date}</cbc:IssueDate><cbc:IssueTime>{time}</cbc:IssueTime>{type_el}"
            f"<cac:AccountingSupplierParty>{party(supplier, 'Proveedor Uno SAS')}</cac:AccountingSupplierParty>"
            f"<cac:AccountingCustomerParty>{party('900000001', 'Cliente Dos Ltda')}</cac:AccountingCustomerParty>"
            f"{tax_el.format(t=tax) if header_tax else ''}{wh}"
            f"<cac:{total_tag}><cbc:LineExtensionAmount>2000</cbc:LineExtensionAmount>"
            f"<cbc:PayableAmount>2.380,00</cbc:PayableAmount></cac:{total_tag}>{body}</{p}{root}>")


def envelope(inner, sender="900123456", receiver="900000001"):
    return (f'<?xml version="1.0"?><AttachedDocument xmlns="urn:y" {NS}><cbc:ID>AD1</cbc:ID>'
            f"<cac:SenderParty><cac:PartyTaxScheme><cbc:CompanyID>{sender}</cbc:CompanyID></cac:PartyTaxScheme>"
            f"</cac:SenderParty><cac:ReceiverParty><cac:PartyTaxScheme><cbc:CompanyID>{receiver}</cbc:CompanyID>"
            f"</cac:PartyTaxScheme></cac:ReceiverParty><cac:Attachment><cac:ExternalReference><cbc:Description>"
            f"<![CDATA[{inner}]]></cbc:Description></cac:ExternalReference></cac:Attachment></AttachedDocument>")


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def nested(levels, leaf_name, leaf):
    data, name = leaf.encode(), leaf_name
    for level in range(levels, 0, -1):
        data = zipped([(name, data)])
        name = f"nivel{level}.zip"
    return data


T = "tenant-a"
FILES = {
    "a/FE1.xml": document(),
    "zcopy/FE1.xml": document(),
    "a/NC1.xml": document(root="CreditNote", number="NC1", uuid="CUDE-1", scheme="CUDE-SHA384", type_code=None,
                          amount="300", tax="57", header_tax=False),
    "a/ENV2.xml": envelope(document(number="FE2", uuid="CUFE-2", supplier="900.123.456-7", withholding="50,00")),
    "a/FE3.xml": "﻿\x01" + document(number="FE3", uuid="CUFE-3", prefix="fe"),
    "a/FE4.xml": document(number="FE4", uuid="CUFE-4", product="Arroz & frijol"),
    "a/FE5.xml": document(number="FE5", uuid="CUFE-5")[:-300],
    "a/FE6.xml": '<!DOCTYPE x [<!ENTITY e "e">]>' + document(number="FE6", uuid="CUFE-6"),
    "a/AR.xml": '<?xml version="1.0"?><ApplicationResponse xmlns="urn:z"><ID>1</ID></ApplicationResponse>',
    "a/FE7.xml": document(number="FE7", uuid="CUFE-7", lines=0),
    "a/FE8.xml": document(number=None, uuid="CUFE-8"),
    "a/FE9.XML": document(number="FE9", uuid="LEDGER-CUFE"),
    "a/doc.pdf": "%PDF-1.4 not an invoice",
}
ARCHIVES = {
    "a/deep5.zip": nested(5, "FE10.xml", document(number="FE10", uuid="CUFE-10")),
    "a/deep6.zip": nested(6, "FE11.xml", document(number="FE11", uuid="CUFE-11")),
    "a/broken.zip": zipped([("FE12.xml", document(number="FE12", uuid="CUFE-12"))])[:40],
}


@pytest.fixture(scope="module")
def run(spark, sf001):
    rows = [(i, T, path, datetime.datetime(2026, 1, 1), len(body.encode()), bytearray(body.encode()))
            for i, (path, body) in enumerate(FILES.items())]
    rows += [(100 + i, T, path, datetime.datetime(2026, 1, 1), len(data), bytearray(data))
             for i, (path, data) in enumerate(ARCHIVES.items())]
    files = spark.createDataFrame(
        rows, "file_id bigint, tenant_id string, path string, modification_time timestamp, length bigint, content binary")
    type_map = spark.read.parquet(f"{sf001}/document_type_map.parquet")
    return prepare_run(files, type_map, materialize=True)


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame([(7, T, "OLD9", "invoice", "LEDGER-CUFE", None, "800100200")],
                                 "id bigint, tenant_id string, document_id string, document_type string, cufe string, "
                                 "cude string, sender_nit string")


@pytest.fixture(scope="module")
def outcomes(run, stored):
    return {r["source_name"]: (r["outcome"], r["reason"]) for r in ingest.payload_outcomes(run, stored).collect()}


def test_every_payload_has_one_outcome(outcomes):
    expected = {
        "a/FE1.xml": ("loaded", None), "zcopy/FE1.xml": ("duplicate", "duplicate"), "a/NC1.xml": ("loaded", None),
        "a/ENV2.xml": ("loaded", None), "a/FE3.xml": ("loaded", None), "a/FE4.xml": ("loaded", None),
        "a/FE5.xml": ("rejected", "malformed"), "a/FE6.xml": ("rejected", "malformed"),
        "a/AR.xml": ("rejected", "unsupported"), "a/FE7.xml": ("rejected", "no_lines"),
        "a/FE8.xml": ("rejected", "missing_number"), "a/FE9.XML": ("already_loaded", "already_loaded"),
        "a/deep5.zip::nivel2.zip::nivel3.zip::nivel4.zip::nivel5.zip::FE10.xml": ("loaded", None),
        "a/deep6.zip::nivel2.zip::nivel3.zip::nivel4.zip::nivel5.zip::nivel6.zip": ("rejected", "too_deep"),
        "a/broken.zip": ("rejected", "unreadable"),
    }
    assert outcomes == expected


def test_archive_depths(run):
    depth = {r["source_name"]: r["depth"] for r in run.payloads.collect()}
    assert not {"content", "xml", "changed"} & set(run.parsed.columns)  # each would store the whole text once more
    assert depth["a/FE1.xml"] == 0
    assert depth["a/deep5.zip::nivel2.zip::nivel3.zip::nivel4.zip::nivel5.zip::FE10.xml"] == 5
    assert depth["a/deep6.zip::nivel2.zip::nivel3.zip::nivel4.zip::nivel5.zip::nivel6.zip"] == 6


def test_extraction_values(run):
    rec = {r["source_name"]: r for r in run.records.collect()}
    fe1 = rec["a/FE1.xml"]
    assert (fe1["doc_number"], fe1["doc_type"], fe1["cufe"], fe1["cude"]) == ("FE1", "invoice", "CUFE-1", None)
    assert fe1["issue_date"] == datetime.date(2025, 3, 4) and fe1["issue_time"] == "10:15:00.000000"
    assert fe1["totals"]["payable"] == Decimal("2380.00")
    assert [ln["line_no"] for ln in fe1["lines"]] == [1, 2]
    assert fe1["lines"][0]["base"] == Decimal("1000.00") and fe1["lines"][0]["total"] == Decimal("1190.00")
    # Header IVA repeats the line IVA, so it must not be added again.
    assert len(fe1["taxes"]) == 2 and all(t["line_no"] is not None for t in fe1["taxes"])
    nc = rec["a/NC1.xml"]
    assert (nc["doc_type"], nc["cude"], nc["cufe"]) == ("credit_note", "CUDE-1", None)
    env = rec["a/ENV2.xml"]
    assert env["sender_nit"] == "900123456" and env["doc_number"] == "FE2"
    # The header withholding has a code and name of its own, so it is kept once with no line.
    header_only = [t for t in env["taxes"] if t["line_no"] is None]
    assert [(t["tax_code"], t["tax_amount"], t["is_withholding"]) for t in header_only] == [("6", Decimal("50.00"), True)]
    assert env["lines"][0]["total"] == Decimal("1190.00")
    assert rec["a/FE4.xml"]["lines"][0]["product"] == "Arroz & frijol"
    assert rec["a/FE3.xml"]["doc_number"] == "FE3"


def test_dedup_and_ledger_rules(run, stored):
    deduped = dedup.dedup_documents(ingest.candidate_records(run))
    copies = {r["source_name"]: (r["kept"], r["kept_source"]) for r in deduped.collect()
              if r["source_name"].endswith("FE1.xml")}
    assert copies == {"a/FE1.xml": (True, "a/FE1.xml"), "zcopy/FE1.xml": (False, "a/FE1.xml")}
    status = {r["source_name"]: (r["status"], r["existing_id"]) for r in dedup.load_new_documents(deduped, stored).collect()}
    assert status["a/FE9.XML"] == ("existing", 7) and status["a/FE1.xml"] == ("new", None)


def test_reload_adds_nothing(spark, run, stored):
    first = ingest.payload_outcomes(run, stored)
    loaded = ingest.loaded_records(run, first)
    batches = spark.createDataFrame([], "id bigint, tenant_id string, filename string, status string")
    written = ledger_from_records(loaded, batches, F.lit(1))
    ledger_after = stored.unionByName(written.documents.select(*stored.columns))
    again = ingest.payload_outcomes(run, ledger_after)
    assert again.filter(F.col("outcome") == "loaded").count() == 0
    assert written.parties.count() == 2 * written.documents.count()


def test_chain_resolution_is_order_free(spark):
    # A shares a CUFE with B; B shares (sender, type, number) with C.
    rows = [("t", "a.xml", "X", None, "s1", "invoice", "N1"), ("t", "b.xml", "X", None, "s1", "invoice", "N2"),
            ("t", "c.xml", "Y", None, "s1", "invoice", "N2")]
    schema = "tenant_id string, source_name string, cufe string, cude string, sender_nit string, doc_type string, " \
             "doc_number string"
    recs = spark.createDataFrame(rows, schema)
    empty = spark.createDataFrame([], "id bigint, tenant_id string, cufe string, cude string, sender_nit string, "
                                      "document_type string, document_id string")
    got = {r["source_name"]: r["outcome"] for r in dedup.resolve_dedup_chains(recs, empty).collect()}
    assert got == {"a.xml": "loaded", "b.xml": "duplicate", "c.xml": "loaded"}


def test_payloads_are_cropped_to_their_document(spark):
    """Texts with and without the plain shape of a document; all of them are made up for the test."""
    texts = {
        '<?xml version="1.0"?>\n<Invoice a="1"><ID>ñ</ID></Invoice>': '<Invoice a="1"><ID>ñ</ID></Invoice>',
        'x <Invoice a="1">A & B</Invoice>': '<Invoice a="1">A &amp; B</Invoice>',
        '<fe:Invoice a="1"><Invoice b="2"/></fe:Invoice> rest': '<fe:Invoice a="1"><Invoice b="2"/></fe:Invoice>',
        '<Invoice>\x01<Invoice a="1"></Invoice>': '<Invoice><Invoice a="1"></Invoice>',
        '<Invoice a="1"><ID>cut': '<Invoice a="1"><ID>cut',
    }
    rows = sanitize_payloads(spark.createDataFrame([(t, t.encode()) for t in texts], "t string, content binary")).collect()
    assert {r["t"]: r["xml"] for r in rows} == texts
    assert {r["root_kind"] for r in rows} == {"Invoice"}


def test_first_value_among_repeated_elements(spark):
    """A later element gives the value where earlier ones lack it, but an empty element counts as the first."""
    scheme = "<PartyTaxScheme><{0}>{1}</{0}></PartyTaxScheme>"
    parties = [scheme.format("TaxLevelCode", "R") + scheme.format("CompanyID", " 12 "), scheme.format("CompanyID", "") + scheme.format("CompanyID", "34")]
    docs = [f"<Invoice><AccountingSupplierParty/><AccountingSupplierParty><Party>{p}</Party></AccountingSupplierParty></Invoice>" for p in parties]
    parsed = spark.createDataFrame([(d,) for d in docs], "x string").select(F.from_xml("x", DOCUMENT, FROM_XML_OPTIONS).alias("doc"))
    path = "AccountingSupplierParty/Party/PartyTaxScheme/CompanyID"
    assert [r[0] for r in parsed.select(documents.text_at(F.col("doc"), path)).collect()] == ["12", None]


def test_parsed_payloads_hold_wrapped_documents_once(run):
    """The text of a wrapped document is kept as the document's own, not in its envelope as well."""
    assert "Attachment" not in run.parsed.select("env.*").columns
