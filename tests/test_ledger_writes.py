"""What the checks, views, appends and merges write. The invoices are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from facturalake.jobs.ingest_jobs import write_merged_ledger
from facturalake.operators import documents, ledger_checks
from facturalake.operators.ledger_model import LEDGER_TABLES, Ledger
from facturalake.plans import ledger_load
from facturalake.plans.folder_run import prepare_run
from facturalake.session import write_and_read
from facturalake.sources.ledger_store import LedgerStore
from tests.test_ingest import T, document
from tests.test_ledger_load import file_rows


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return Ledger.read(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def run(spark, data_dir):
    items = [("a.xml", document(number="W1", uuid="W-1")), ("b.xml", document(number="W2", uuid="W-2", lines=3)),
             ("c.xml", document(number="W2", uuid="W-3", lines=1)),
             ("d.xml", document(number="W4", uuid="W-4").replace("PayableAmount", "Payable")),
             ("e.xml", document(number="W5", uuid="W-5").replace("<cac:LegalMonetaryTotal>", "<cac:Other><cac:RequestedMonetaryTotal><cbc:PayableAmount>7</cbc:PayableAmount>"
                                                                 "</cac:RequestedMonetaryTotal><cac:LegalMonetaryTotal>").replace("</cac:LegalMonetaryTotal>", "</cac:LegalMonetaryTotal></cac:Other>"))]
    return prepare_run(file_rows(spark, [(p, x.encode()) for p, x in items]), spark.read.parquet(f"{data_dir}/odd/document_type_map.parquet"))


def test_views_hold_their_tenant_alone(spark, ledger, data_dir):
    tenants = spark.read.parquet(f"{data_dir}/odd/tenants.parquet").select("id").unionByName(spark.createDataFrame([("no-rows",)], "id string"))
    found = {(r.tenant_id, r.table_name): r.row_count for r in ledger_checks.tenant_view_counts(spark, ledger, tenants).collect()}
    ids = {r.id for r in tenants.collect() if r.id is not None}
    counts = {t: {r.tenant_id: r["count"] for r in ledger.table(t).groupBy("tenant_id").count().collect()} for t in LEDGER_TABLES}
    assert found == {(i, t): counts[t].get(i, 0) for i in ids for t in LEDGER_TABLES}
    assert spark.table("tenant_no_2d_rows_inv_lines").count() == 0


def test_views_of_similar_ids_stay_apart(spark, ledger):
    ids = ["a-b", "a_b", "A_b", "a_2d_b", "a b", "ab"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ids)], "id long, tenant_id string")
    small = Ledger(docs, *[docs] * 4)
    ledger_checks.tenant_view_counts(spark, small, spark.createDataFrame([(i,) for i in ids], "id string"))
    assert [[r.tenant_id for r in spark.table(f"{ledger_checks.view_prefix(i)}_inv_documents").collect()] for i in ids] == [[i] for i in ids]


def test_violating_rows_are_written(spark, ledger, data_dir, tmp_path):
    gone = ledger.lines.join(ledger.documents.select(F.col("id").alias("document_id")), "document_id").first().document_id
    broken = Ledger(ledger.documents.filter(F.col("id") != gone), ledger.parties, ledger.lines, ledger.taxes, ledger.batches)
    found = ledger_checks.integrity_violations(broken, spark.read.parquet(f"{data_dir}/odd/tax_schemes.parquet"))
    written = ledger_checks.write_quarantine(found, str(tmp_path / "quarantine"))
    assert set(written) == set(ledger_checks.INTEGRITY_RULES)
    orphans = spark.read.parquet(str(tmp_path / "quarantine" / "orphan_line")).filter(F.col("document_id") == gone)
    assert orphans.count() == ledger.lines.filter(F.col("document_id") == gone).count() > 0
    counts = {r.rule: r.violations for r in ledger_checks.integrity_counts(written).collect()}
    assert counts == {rule: df.count() for rule, df in found.items()}


def test_new_documents_are_appended_once(spark, run, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "store"))
    first = {r.source_name: r.status for r in ledger_load.append_new_documents(run.records, store, 1).collect()}
    assert first == dict.fromkeys(["a.xml", "b.xml", "c.xml", "d.xml", "e.xml"], "new")
    assert store.read("inv_documents").count() == 5 and store.read("inv_parties").count() == 10
    for batch in (1, 2):
        again = ledger_load.append_new_documents(run.records, store, batch).collect()
        assert {r.status for r in again} == {"existing"} and all(r.existing_id for r in again)
        assert store.read("inv_documents").count() == 5


def test_revisions_replace_whole_documents(spark, run, ledger, tmp_path):
    records = write_and_read(run.records, "test-records")
    merged, incoming = write_merged_ledger(ledger, records, str(tmp_path / "one"))
    assert incoming.count() == 4  # b.xml stands for W2
    assert merged.documents.count() == ledger.documents.count() + 4
    longer = records.filter(F.col("source_name") == "c.xml")
    again, _ = write_merged_ledger(merged, longer, str(tmp_path / "two"))
    replaced = spark.read.parquet(str(tmp_path / "two" / "replaced_documents.parquet")).collect()
    assert len(replaced) == 1 and again.documents.count() == merged.documents.count()
    assert again.lines.filter(F.col("document_id") == replaced[0].id).count() == 0
    assert again.lines.count() == merged.lines.count() - 2
    same, _ = write_merged_ledger(again, longer, str(tmp_path / "three"))
    assert sorted(same.documents.collect(), key=str) == sorted(again.documents.collect(), key=str)


def test_payable_is_that_of_the_monetary_totals(run):
    found = {r.source_name: r.p for r in run.parsed.select("source_name", documents.block_payable().alias("p")).collect()}
    assert found["d.xml"] == 0 and found["a.xml"] > 0


def test_totals_elsewhere_are_the_first_in_the_document(run):
    found = {r.source_name: r.payable for r in documents.extract_totals(run.parsed).collect()}
    assert found["e.xml"] == 7
