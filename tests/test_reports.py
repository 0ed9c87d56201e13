"""Report grids and the declaration keep rule against brute-force joins over small made-up sums."""

from decimal import Decimal

from pyspark.sql import functions as F

from facturalake.operators import reports

SUMS = [("t1", "IVA", "2024-C1", "10.00"), ("t1", "IVA", "2024-C3", "-10.00"), ("t1", "INC", "2024-C2", "0.01"),
        ("t1", "Total", "2024-C1", "5.00"), ("t2", "IVA", "2025-C1", "1.50"), ("t2", None, "2025-C1", "2.00"),
        ("t2", "ICA", "2025-C2", "0.00")]


def sums_df(spark):
    return spark.createDataFrame(SUMS, "tenant_id string, concept string, period string, amount string").withColumn(
        "amount", F.col("amount").cast("decimal(24,2)"))


def brute_grid(sums):
    groups = sums.select("tenant_id", "concept").distinct()
    periods = sums.select("tenant_id", "period").distinct()
    grid = groups.join(periods, "tenant_id").alias("g")
    s = sums.alias("s")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("tenant_id", "concept", "period")]
    keys = grid.join(s, same[0] & same[1] & same[2], "left")
    return keys.select("g.tenant_id", "g.concept", "g.period",
                       F.coalesce("s.amount", F.lit(0)).cast("decimal(24,2)"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fill_grid_equals_grid_join(spark):
    sums = sums_df(spark)
    got = reports.fill_grid(sums, sums.select("tenant_id", "period"), ["concept"])
    assert rows(got) == rows(brute_grid(sums))
    assert got.count() == 3 * 3 + 3 * 2


def test_keep_rule_drops_concepts_that_sum_to_a_cent_or_less(spark):
    got = rows(reports.declaration_from_sums(sums_df(spark)))
    kept = {(t, c) for t, c, _, _ in got}
    assert kept == {("t1", "IVA"), ("t1", "Total"), ("t2", "IVA"), ("t2", None)}
    assert ("t1", "IVA", "2024-C2", Decimal("0.00")) in got


def test_folder_export_writes_each_report_and_omits_empty_summaries(spark, tmp_path):
    from facturalake.operators import exports
    from facturalake.operators.ledger_model import Ledger

    docs = spark.createDataFrame(
        [(1, "t1", "FE1", "invoice", "2024-03-05", "800", "900"), (2, "t1", "NC1", "credit_note", "2024-06-01", "800", "900")],
        "id bigint, tenant_id string, document_id string, document_type string, issue_date string, sender_nit string, "
        "receiver_nit string").withColumn("issue_date", F.col("issue_date").cast("date"))
    lines = spark.createDataFrame([(10, "t1", 1, "10.00"), (11, "t1", 2, "4.00")],
                                  "id bigint, tenant_id string, document_id bigint, total string").withColumn(
        "total", F.col("total").cast("decimal(18,2)"))
    parties = spark.createDataFrame(
        [(20, "t1", 1, "supplier", "Proveedor", "800"), (21, "t1", 1, "customer", "Cliente", "900"),
         (22, "t1", 2, "supplier", "Proveedor", "800"), (23, "t1", 2, "customer", "Cliente", "900")],
        "id bigint, tenant_id string, document_id bigint, role string, razon_social string, nit string")
    empty_taxes = spark.createDataFrame([], "tenant_id string, document_id bigint")
    lg = Ledger(docs, parties, lines, empty_taxes, spark.createDataFrame([], "id bigint"))
    declaration = spark.createDataFrame([], "tenant_id string, concept string, period string, amount decimal(24,2)")
    folder = str(tmp_path / "reports")
    written = exports.export_folder_reports(lg, declaration, folder)
    assert written == ["line_detail", "purchases", "sales"]
    purchases = spark.read.parquet(f"{folder}/purchases").collect()
    assert [(r["nit"], r["2024-C1"], r["2024-C2"]) for r in purchases] == [("800", Decimal("10.00"), Decimal("-4.00"))]
