"""Hand-computed results of exports, consolidation and repair."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from facturalake.operators import consolidation, exports
from facturalake.operators.ledger_model import Ledger
from facturalake.sources import payloads


def ledger(spark, data_dir):
    return Ledger.read(spark, f"{data_dir}/sf0.001")


def test_every_document_of_a_nit_is_in_the_answer(spark, data_dir):
    lg = ledger(spark, data_dir)
    tenant = "t-made-up"
    row = lg.documents.limit(1).withColumns({"tenant_id": F.lit(tenant), "sender_nit": F.lit("860555017"), "issue_date": F.lit(datetime.date(2025, 1, 5))})
    many = row.crossJoin(spark.range(250).select(F.col("id").alias("n"))).withColumn("id", F.col("n")).drop("n")
    own = Ledger(**{**vars(lg), "documents": many})
    tenants = spark.createDataFrame([(tenant, "860555017", "A")], "id string, nit string, nombre string")
    found = exports.answer_questions(own, tenants, exports.question_battery(own, tenants)).where("question_no = 8")
    assert found.count() == 250


def test_an_empty_ledger_exports_no_summaries(spark, data_dir, tmp_path):
    lg = ledger(spark, data_dir)
    empty = Ledger(**{name: table.limit(0) for name, table in vars(lg).items()})
    tenants = spark.createDataFrame([("t",)], "id string")
    found = exports.export_ledger_reports(empty, tenants, str(tmp_path / "reports")).collect()
    assert {r.report: r.row_count for r in found} == dict.fromkeys(exports.REPORTS, 0)


def test_lines_that_repeat_a_number_keep_their_own_taxes(spark):
    lines = spark.createDataFrame([("a", "t", "d", 1, 1), ("a", "t", "d", 2, 1)], "origin string, tenant_id string, document string, line_id bigint, line_no int")
    taxes = spark.createDataFrame([("a", "t", "d", 1, "IVA", None, Decimal(19)), ("a", "t", "d", 2, "IVA", None, Decimal(5))],
                                  "origin string, tenant_id string, document string, line_id bigint, tax_name string, tax_rate decimal(12,6), tax_amount decimal(18,2)")
    out = consolidation.consolidate([(lines, taxes)]).orderBy("line_id").collect()
    assert [r[-1] for r in out] == [Decimal(19), Decimal(5)]


def test_only_the_leading_declaration_is_left_out_of_the_comparison(spark):
    text = '<?xml version="1.0"?><AttachedDocument><D><![CDATA[<?xml version="1.0"?><Invoice></Invoice>]]></D></AttachedDocument>'
    rows = spark.createDataFrame([(bytearray(text.encode()),), (bytearray(text.replace("</D>", "</D>\x01").encode()),)], "content binary")
    assert [r.changed for r in payloads.sanitize_payloads(rows).collect()] == [False, True]
