"""Comparison helpers shared by the tests."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ("inv_documents", "inv_parties", "inv_lines", "inv_taxes", "load_batches", "tenants", "tax_schemes",
          "document_type_map", "party_lookups", "tax_terms", "period_requests")


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duckdb(sql: str, folder: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr)
