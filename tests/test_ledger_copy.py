"""A ledger copy that a load went into: sound as written, and every changed, lost or doubled row shows.

The invoices are made up for the test.
"""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from facturalake.operators.ledger_model import Ledger
from facturalake.plans import ledger_copy
from facturalake.plans.folder_run import prepare_run
from facturalake.session import write_and_read
from tests.test_ingest import document
from tests.test_ledger_load import file_rows


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    files = [("a.xml", document(number="FE1", uuid="CUFE-1", lines=3, withholding="50,00").encode()),
             ("b.xml", document(number="FE2", uuid="CUFE-2", lines=1).encode())]
    records = write_and_read(prepare_run(file_rows(spark, files), spark.read.parquet(f"{sf001}/document_type_map.parquet")).records, "records")
    stored = Ledger.read(spark, sf001)
    return stored, records, ledger_copy.append_to_copy(stored, records, F.lit(1), str(tmp_path_factory.mktemp("copy") / "ledger"))


def complete(copy, records):
    return {r["source_name"]: r["complete"] for r in ledger_copy.verify_documents(copy, records).collect()}


def test_sound_copy(loaded):
    stored, records, copy = loaded
    rows = {r["source_name"]: tuple(r)[2:] for r in ledger_copy.verify_documents(copy, records).collect()}
    assert {k: (r[0], r[1], float(r[2]), r[3], float(r[4]), r[5]) for k, r in rows.items()} == {
        "a.xml": (2, 3, 3000.0, 4, 620.0, True), "b.xml": (2, 1, 1000.0, 1, 190.0, True)}
    assert ledger_copy.changed_tables(stored, copy, records) == []


def test_damage_shows(loaded):
    stored, records, copy = loaded
    first = F.col("document_id") == ledger_copy.with_document_id(records).where("source_name = 'a.xml'").first()["document_id"]
    one_line = first & (F.col("line_no") == 2)
    damaged = [replace(copy, lines=copy.lines.where(~one_line)), replace(copy, lines=copy.lines.unionByName(copy.lines.where(one_line))),
               replace(copy, taxes=copy.taxes.withColumn("tax_amount", F.when(first, F.lit(1).cast("decimal(18,2)")).otherwise(F.col("tax_amount"))))]
    for ledger in damaged:
        assert complete(ledger, records) == {"a.xml": False, "b.xml": True}
    earlier = replace(copy, lines=copy.lines.withColumn("base", F.when(F.col("id") == copy.lines.agg(F.min("id")).first()[0], F.lit(7).cast("decimal(18,2)")).otherwise(F.col("base"))))
    assert ledger_copy.changed_tables(stored, earlier, records) == ["inv_lines"]
