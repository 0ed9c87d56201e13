"""Invoice totals per Spanish period phrase against a brute-force range join."""

import pytest
from pyspark.sql import functions as F

from facturalake.operators import matching
from facturalake.operators.ledger_model import invoices
from tests.helpers import norm


def brute_force(requests, documents):
    start, end = matching.phrase_range(F.col("phrase"), F.col("as_of"))
    req = requests.select("request_id", "tenant_id", start.alias("start"), end.alias("end"))
    inv = invoices(documents).select(F.col("tenant_id").alias("t"), "issue_date", "lm_total_a_pagar")
    bounded = F.col("start").isNotNull() & F.col("end").isNotNull()
    hit = (req.tenant_id == F.col("t")) & (~bounded | ((F.col("issue_date") >= F.col("start"))
                                                       & (F.col("issue_date") < F.col("end"))))
    return req.join(inv, hit, "left").groupBy("request_id", "start", "end").agg(
        F.count("t").alias("count"), F.coalesce(F.sum("lm_total_a_pagar"), F.lit(0)).alias("total"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_running_totals_equal_range_join(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    requests = spark.read.parquet(f"{folder}/period_requests.parquet")
    documents = spark.read.parquet(f"{folder}/inv_documents.parquet")
    got = sorted(tuple(norm(v) for v in r) for r in matching.totals_by_period_phrase(requests, documents).collect())
    want = sorted(tuple(norm(v) for v in r) for r in brute_force(requests, documents).collect())
    assert got == want and len(got) == requests.count()


def test_ranges_outside_the_data(spark):
    docs = spark.createDataFrame(
        [(1, "t", "invoice", "2024-03-05", "10.00"), (2, "t", "invoice", "2024-03-07", "5.00"),
         (3, "t", "invoice", None, "1.00"), (4, "t", "credit_note", "2024-03-05", "99.00")],
        "id bigint, tenant_id string, document_type string, issue_date string, lm_total_a_pagar string",
    ).select("id", "tenant_id", "document_type", F.col("issue_date").cast("date").alias("issue_date"),
             F.col("lm_total_a_pagar").cast("decimal(18,2)").alias("lm_total_a_pagar"))
    reqs = spark.createDataFrame(
        [(1, "t", "este año", "2024-06-01"), (2, "t", "hoy", "2024-03-07"), (3, "t", "ayer", "2024-03-07"),
         (4, "t", "del 2030", "2024-01-01"), (5, "t", "nada", "2024-01-01"), (6, "u", "este mes", "2024-03-09"),
         (7, "t", "últimos 0 días", "2024-03-07")],
        "request_id bigint, tenant_id string, phrase string, as_of string",
    ).withColumn("as_of", F.col("as_of").cast("date"))
    got = {r["request_id"]: (r["count"], float(r["total"])) for r in
           matching.totals_by_period_phrase(reqs, docs).collect()}
    assert got == {1: (2, 15.0), 2: (1, 5.0), 3: (0, 0.0), 4: (0, 0.0), 5: (3, 16.0), 6: (0, 0.0), 7: (0, 0.0)}
