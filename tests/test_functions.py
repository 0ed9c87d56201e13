"""Value cases for the normalising expressions and the matching helpers."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from facturalake.functions.amounts import parse_amount, to_money
from facturalake.functions.dates import fiscal_period, parse_issue_date, parse_issue_time
from facturalake.functions.tax import fold_batch_status, percent_to_rate, rate_label, tax_code_digits
from facturalake.functions.trigram import jaccard, trigrams
from facturalake.operators.matching import phrase_range


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("text,expected", [
    ("1.234,56", "1234.56"), ("1,234.56", "1234.56"), ("1,234", "1234"), ("12,5", "12.5"), ("1.234", "1.23"),
    ("0,125", "125"), ("1.234.567", "0"), ("abc", "0"), ("", "0"), (None, "0"), ("  -7,50 ", "-7.5"),
    ("1.234.567,891", "1234567.89"), ("2,345,678", "2345678"), ("0.005", "0.01"),
])
def test_amount_rule(spark, text, expected):
    got = one_column(spark, [text], lambda c: to_money(parse_amount(c)))[0]
    assert got == Decimal(expected)


def test_tax_codes_and_rates(spark):
    assert one_column(spark, ["01", "035", "ZZ", "00", None], tax_code_digits) == ["1", "35", None, None, None]
    assert one_column(spark, ["19", "19.00", "5,00", "x", None], percent_to_rate) == [
        Decimal("0.19"), Decimal("0.19"), Decimal("0.05"), None, None]


def test_rate_labels(spark):
    df = spark.createDataFrame([("IVA", Decimal("0.19")), ("X", Decimal("0.025")), ("IVA", Decimal("0"))],
                               "n string, r decimal(12,6)")
    got = [r[0] for r in df.select(rate_label(F.col("n"), F.col("r"))).collect()]
    assert got == ["IVA (19%)", "X (2.5%)", "IVA (0%)"]


def test_issue_dates_and_times(spark):
    assert one_column(spark, ["2025-02-30", "2025-2-3", " 2024-12-31 ", "31/12/2024"], parse_issue_date) == [
        None, datetime.date(2025, 2, 3), datetime.date(2024, 12, 31), None]
    assert one_column(spark, ["10:15:00-05:00", "10:15:00Z", "25:00:00", "7:5:9.25", None, "10:15"],
                      parse_issue_time) == ["10:15:00.000000", "10:15:00.000000", None, "07:05:09.250000", None, None]


def test_fiscal_periods(spark):
    days = [datetime.date(2026, 4, 30), datetime.date(2026, 5, 1), datetime.date(2026, 8, 31),
            datetime.date(2026, 9, 1), None]
    assert one_column(spark, days, fiscal_period, "date") == ["2026-C1", "2026-C2", "2026-C2", "2026-C3", None]


def test_batch_status(spark):
    raw = ["queued", "UPLOADED", "Running", "ok", " finished ", "FAILED", "pendiente", "", None, "start"]
    assert one_column(spark, raw, fold_batch_status) == [
        "queued", "queued", "processing", "done", "done", "error", "queued", "queued", "queued", "queued"]


@pytest.mark.parametrize("typed,score", [("ferreteria andina", 15 / 25), ("andina", 7 / 22), ("andna", 4 / 24)])
def test_trigram_similarity(spark, typed, score):
    df = spark.createDataFrame([(typed, "Ferretería Andina SAS")], "a string, b string")
    got = df.select(jaccard(trigrams(F.col("a")), trigrams(F.col("b")))).first()[0]
    assert got == pytest.approx(score, rel=1e-12)


def test_trigrams_of_text_without_words(spark):
    df = spark.createDataFrame([("  -- ",), ("",)], "a string")
    assert [r[0] for r in df.select(F.size(trigrams(F.col("a")))).collect()] == [0, 0]


@pytest.mark.parametrize("phrase,start,end", [
    ("mes pasado", "2000-12-01", "2001-01-01"),
    ("últimos 7 días", "2001-01-04", "2001-01-11"),
    ("ULTIMOS 7 DÍAS", "2001-01-04", "2001-01-11"),
    ("este año", "2001-01-01", "2002-01-01"),
    ("el año pasado", "2000-01-01", "2001-01-01"),
    ("este mes", "2001-01-01", "2001-02-01"),
    ("ayer", "2001-01-09", "2001-01-10"),
    ("Hoy", "2001-01-10", "2001-01-11"),
    ("facturas del 2024", "2024-01-01", "2025-01-01"),
    ("para el 2023", "2023-01-01", "2024-01-01"),
    ("este ano", None, None),
    ("sin periodo", None, None),
    ("hoyos", None, None),
])
def test_period_phrases(spark, phrase, start, end):
    df = spark.createDataFrame([(phrase, datetime.date(2001, 1, 10))], "p string, d date")
    s, e = phrase_range(F.col("p"), F.col("d"))
    got = df.select(s.cast("string"), e.cast("string")).first()
    assert (got[0], got[1]) == (start, end)
