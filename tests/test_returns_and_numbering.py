"""VAT returns and number gaps on small hand-made ledgers."""

import datetime
from decimal import Decimal

from facturalake.operators import numbering, vat_returns

TENANTS = [("t", "900"), ("u", "901")]


def test_vat_return_equals_a_plain_loop(spark):
    # (month, sender, receiver, type, VAT): credits build up, are used up in part, and cross empty periods.
    rows = [("2023-01-15", "1", "900", "invoice", 100), ("2023-05-01", "900", "1", "invoice", 30), ("2024-12-31", "900", "1", "debit_note", 20),
            ("2025-02-01", "900", "1", "invoice", 90), ("2025-03-01", "900", "1", "credit_note", 10), ("2025-04-30", "900", "900", "invoice", 7),
            ("2025-05-01", "1", "2", "invoice", 999), (None, "900", "1", "invoice", 500)]
    docs = [(i, "t", d and datetime.date.fromisoformat(d), s, r, kind) for i, (d, s, r, kind, _) in enumerate(rows)]
    taxes = [("t", i, "1", Decimal(r[4])) for i, r in enumerate(rows)] + [("t", 0, "4", Decimal(5000))]
    found = vat_returns.vat_return(
        spark.createDataFrame([*docs, (99, "w", datetime.date(2024, 6, 1), "5", "6", "invoice")], "id long, tenant_id string, issue_date date, sender_nit string, receiver_nit string, document_type string"),
        spark.createDataFrame(taxes, "tenant_id string, document_id long, tax_code string, tax_amount decimal(18,2)"),
        spark.createDataFrame(TENANTS, "id string, nit string")).collect()
    assert sum(r.tenant_id == "w" for r in found) == 1
    found = sorted((r for r in found if r.tenant_id == "t"), key=lambda r: r.period)
    assert [r.period for r in found] == [f"{y}-C{n}" for y in (2023, 2024) for n in (1, 2, 3)] + ["2025-C1", "2025-C2"]
    sums, credit = {"2023-C1": (0, 100), "2023-C2": (30, 0), "2024-C3": (20, 0), "2025-C1": (87, 7)}, 0
    for r in found:
        collected, deductible = sums.get(r.period, (0, 0))
        balance = collected - deductible - credit
        assert (r.collected, r.deductible, r.credit_in, r.payable) == (collected, deductible, credit, max(balance, 0))
        credit = max(-balance, 0)
        assert r.credit_out == credit


def test_gaps_across_many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    numbers = [n for n in range(1, 4000) if n % 7 and not 1000 < n < 1500]
    rows = [("t", "900", "invoice", f" FE{n:05d} ") for n in numbers] + [("t", "900", "invoice", "FE00001"), ("t", "900", "credit_note", "12"), ("t", "900", "credit_note", "9"),
            ("t", "900", "invoice", "FE"), ("t", "900", "invoice", "FE" + "9" * 19), ("t", "800", "invoice", "FE9999"), ("u", "901", "invoice", "FE1"), ("u", "901", "invoice", "A-1"), ("u", "901", "invoice", None)]
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = numbering.missing_numbers(spark.createDataFrame(rows, "tenant_id string, sender_nit string, document_type string, document_id string"),
                                          spark.createDataFrame(TENANTS, "id string, nit string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    missing = [n for r in found if r.prefix == "FE" for n in range(r.first_missing, r.last_missing + 1)]
    assert sorted(missing) == sorted(set(range(1, numbers[-1])) - set(numbers))
    assert {(r.prefix, r.first_missing, r.last_missing, r.missing) for r in found if r.document_type == "credit_note"} == {("", 10, 11, 2)}
    assert all(r.tenant_id == "t" and r.missing == r.last_missing - r.first_missing + 1 for r in found)
    assert len({r.first_missing - 1 for r in found} & {r.last_missing for r in found}) == 0
