"""The stored ledger: documents, parties, lines, taxes and load batches, per tenant."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturalake.functions.dates import time_sort_key
from facturalake.tables import read_table

LEDGER_TABLES = ("inv_documents", "inv_parties", "inv_lines", "inv_taxes", "load_batches")


@dataclass(frozen=True)
class Ledger:
    """The five ledger tables as DataFrames."""

    documents: DataFrame
    parties: DataFrame
    lines: DataFrame
    taxes: DataFrame
    batches: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Ledger":
        return cls(*(read_table(spark, root, name) for name in LEDGER_TABLES))

    def write(self, folder: str) -> None:
        """Write every table to ``folder``, a new location that ``read`` takes."""
        for name in LEDGER_TABLES:
            self.table(name).write.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return dict(zip(LEDGER_TABLES, (self.documents, self.parties, self.lines, self.taxes, self.batches)))[name]

    def for_tenant(self, tenant_id: str) -> "Ledger":
        """The tenant's slice of every table; the filter reaches the Parquet scan."""
        return Ledger(*(t.filter(F.col("tenant_id") == F.lit(tenant_id)) for t in
                        (self.documents, self.parties, self.lines, self.taxes, self.batches)))


def newest_first(prefix: str = "") -> list[Column]:
    """Ordering for "newest first": issue date (nulls last), time (null as midnight), number, id."""
    p = prefix
    return [
        F.col(f"{p}issue_date").desc_nulls_last(),
        time_sort_key(F.col(f"{p}issue_time")).desc(),
        F.col(f"{p}document_id").desc(),
        F.col(f"{p}id").desc(),
    ]


def invoices(documents: DataFrame) -> DataFrame:
    """Ledger documents of type invoice (POS documents and notes excluded)."""
    return documents.filter(F.col("document_type") == "invoice")


def in_period(col: Column, start: str | None, end: str | None) -> Column:
    """Half-open date range test ``start <= col < end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (col < F.lit(end).cast("date"))
    return cond
